"""The load into the trip table: expected rows, replays, stops, corrected files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripline.functions import geo
from tripline.operators import quantiles, rollups
from tripline.plans import ingest, publish
from tripline.plans.warehouse import (Warehouse, read_quarantine, read_sketches, read_summary, read_trips,
                                      read_trips_stored)

from conftest import (LOG_SCHEMA, LOOKUP_SCHEMA, MODERN_SCHEMA, PRE_2011_SCHEMA, SHAPES_SCHEMA,
                      small_lookup_rows, small_shapes_rows, ts, write_tables)

JAN = "raw/Post2011/yellow_tripdata_2011-01.parquet"
FEB = "raw/Post2011/yellow_tripdata_2011-02.parquet"
Y2010 = "raw/Pre2011/yellow_tripdata_2010-03.parquet"
Y2009 = "raw/Pre2011/yellow_tripdata_2009-05.parquet"


def _degrees(spark, x, y):
    lon, lat = geo.unproject(F.lit(float(x)), F.lit(float(y)))
    row = spark.range(1).select(lon.alias("lon"), lat.alias("lat")).first()
    return row["lon"], row["lat"]


def modern_rows():
    t = ts
    return [
        # VendorID, pickup, dropoff, passengers, distance, PU, DO, fare, file
        (1, t("2011-01-05 10:00:00.700000"), t("2011-01-05 10:20:00"), 1.0, 2.5, 1, 2, 10.0, JAN),
        (1, t("2011-01-05 10:00:00.700000"), t("2011-01-05 10:20:00"), 1.0, 2.5, 1, 2, 10.0, JAN),  # copy
        (2, t("2011-01-06 08:00:00"), t("2011-01-06 08:10:00"), 0.0, 9.0, 1, 3, -2.0, JAN),
        (2, t("2011-01-06 09:00:00"), None, 1.0, 1.0, 1, 1, None, JAN),                         # no dropoff
        (2, t("2011-01-07 09:00:00"), t("2011-01-07 09:30:00"), 2.0, None, 0, 2, 5.0, JAN),     # id 0
        (2, t("2011-01-07 09:00:00"), t("2011-01-07 09:30:00"), 2.0, 4.0, 264, 2, 5.0, JAN),    # unknown
        (2, t("2011-01-07 09:00:00"), t("2011-01-07 09:30:00"), 2.0, 4.0, None, 2, 5.0, JAN),   # NULL id
        (2, t("2011-01-08 09:00:00"), t("2011-01-08 09:30:00"), float("nan"), 4.0, 2, 2, 5.0, JAN),
        (1, t("2011-02-02 12:00:00"), t("2011-02-02 12:05:00"), 3.0, 0.5, 2, 1, 4.5, FEB),
        (1, t("2011-01-31 23:59:00"), t("2011-02-01 00:10:00"), 1.0, 3.0, 2, 1, 12.0, FEB),     # stray
    ]


def pre2011_rows(spark):
    inside1 = _degrees(spark, 983250, 11000)
    inside2 = _degrees(spark, 985250, 11000)
    border = _degrees(spark, 984250, 11000)
    nan = float("nan")
    r2010 = [
        ("2010-03-03 10:00:00", "2010-03-03 10:10:00", 1, 1.5, *inside1, *inside2, 7.0, Y2010),
        ("2010-03-03 11:00:00", "2010-03-03 11:10:00", 2, 2.5, *border, *inside1, 8.0, Y2010),  # 2 rows
        ("2010-03-04 11:00:00", "2010-03-04 11:10:00", 2, 2.5, 0.0, 0.0, *inside1, 8.0, Y2010),  # outside
        ("2010-03-04 12:00:00", "2010-03-04 12:10:00", 2, 2.5, nan, nan, *inside1, 8.0, Y2010),  # NaN
        ("2010-02-30 25:61:00", "2010-03-04 12:10:00", 2, 2.5, *inside1, *inside1, 8.0, Y2010),  # bad time
    ]
    r2009 = [
        ("2009-05-01 07:00:00", "", 1, 3.5, *inside2, *inside2, 9.0, Y2009),                     # no dropoff
        ("2009-05-01 08:00:00", "2009-05-01 08:30:00", 4, 3.5, *inside2, *border, 9.0, Y2009),   # 2 rows
    ]
    return r2009, r2010


def write_raw(spark, folder, modern=None, log=None):
    r2009, r2010 = pre2011_rows(spark)
    log = log or [(1, JAN, ts("2011-03-01 00:00:00"), 10), (2, FEB, ts("2011-04-01 00:00:00"), 10),
                  (3, Y2010, ts("2010-05-01 00:00:00"), 10), (4, Y2009, ts("2009-07-01 00:00:00"), 10),
                  (5, "raw/Post2011/_SUCCESS", ts("2011-04-02 00:00:00"), 1),
                  (6, "raw/Archive/yellow_tripdata_2011-01.parquet", ts("2011-04-03 00:00:00"), 1)]
    return write_tables(spark, folder, {
        "yellow_trips": (modern or modern_rows(), MODERN_SCHEMA),
        "yellow_trips_2009": (r2009, PRE_2011_SCHEMA["yellow_trips_2009"]),
        "yellow_trips_2010": (r2010, PRE_2011_SCHEMA["yellow_trips_2010"]),
        "zone_lookup": (small_lookup_rows(), LOOKUP_SCHEMA),
        "zone_shapes": (small_shapes_rows(), SHAPES_SCHEMA),
        "trip_files": (log, LOG_SCHEMA),
    })


def _load(spark, folder, wh, **kw):
    raw = ingest.RawInputs.from_folder(spark, folder)
    log = spark.read.parquet(f"{folder}/trip_files.parquet")
    return ingest.load_deliveries(spark, raw, log, wh, **kw)


def bag(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def loaded(spark, scratch):
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)
    return spark, folder, wh, scratch


def test_trip_table_holds_the_expected_rows(loaded):
    spark, folder, wh, _ = loaded
    trips = read_trips(spark, wh)
    got = Counter((r.source_month, r.PULocationID, r.DOLocationID, r.pickup_datetime) for r in trips.collect())
    want = Counter({
        ("2011-01", 1, 2, ts("2011-01-05 10:00:00")): 2,   # identical trips kept twice, fraction dropped
        ("2011-01", 1, 3, ts("2011-01-06 08:00:00")): 1,   # zero passengers and negative fare kept
        ("2011-02", 2, 1, ts("2011-02-02 12:00:00")): 1,
        ("2011-02", 2, 1, ts("2011-01-31 23:59:00")): 1,   # stray pickup keeps its file's month
        ("2010-03", 1, 2, ts("2010-03-03 10:00:00")): 1,
        ("2010-03", 1, 1, ts("2010-03-03 11:00:00")): 1,   # shared border: both zones
        ("2010-03", 2, 1, ts("2010-03-03 11:00:00")): 1,
        ("2009-05", 2, 1, ts("2009-05-01 08:00:00")): 1,
        ("2009-05", 2, 2, ts("2009-05-01 08:00:00")): 1,
    })
    assert got == want
    inserted = {r.source_month: r.inserted_at for r in trips.collect()}
    assert inserted["2011-02"] == ts("2011-04-01 00:00:00") and inserted["2009-05"] == ts("2009-07-01 00:00:00")
    keys = [r.trip_key for r in read_trips_stored(spark, wh).collect()]
    assert len(keys) == len(set(keys))
    q = read_quarantine(spark, wh).collect()
    assert [(r.PULocationID, r.reason) for r in q] == [(0, "unknown_pickup_zone")]
    rejected = {r.path: r.reason for r in spark.read.parquet(wh.rejected).collect()}
    assert rejected == {"raw/Archive/yellow_tripdata_2011-01.parquet": "unknown_folder"}


def test_aggregates_equal_a_full_recompute(loaded):
    spark, _, wh, _ = loaded
    trips = read_trips(spark, wh)
    assert bag(read_summary(spark, wh)) == bag(rollups.pickup_daily_summary(trips))
    n_by_day = {r.day: r.n for r in read_sketches(spark, wh).collect()}
    want = {r.day: r.n for r in quantiles.daily_sketches(trips).collect()}
    assert n_by_day == want


def test_rerun_changes_nothing(loaded):
    spark, folder, wh, _ = loaded
    before = bag(read_trips_stored(spark, wh))
    result = _load(spark, folder, wh)
    assert result.months == []
    assert bag(read_trips_stored(spark, wh)) == before


@pytest.mark.parametrize("step", ingest.STEPS)
def test_stop_at_any_step_then_restart(spark, scratch, step):
    folder = write_raw(spark, f"{scratch}/raw")
    expected = Warehouse(f"{scratch}/expected")
    _load(spark, folder, expected)
    wh = Warehouse(f"{scratch}/wh")
    with pytest.raises(ingest.LoadInterrupted):
        _load(spark, folder, wh, stop_after=step)
    _load(spark, folder, wh)
    assert bag(read_trips_stored(spark, wh)) == bag(read_trips_stored(spark, expected))
    assert bag(read_summary(spark, wh)) == bag(read_summary(spark, expected))


def test_corrected_delivery_replaces_only_its_source(loaded):
    spark, folder, wh, scratch = loaded
    before = read_trips(spark, wh)
    others = bag(before.where("source_month <> '2011-02'"))
    # February is delivered again: the stray January trip is gone and a trip is added.
    fixed = [r for r in modern_rows() if not (r[8] == FEB and r[1] == ts("2011-01-31 23:59:00"))]
    fixed.append((1, ts("2011-02-09 12:00:00"), ts("2011-02-09 12:30:00"), 1.0, 6.0, 1, 1, 20.0, FEB))
    log = [(1, JAN, ts("2011-03-01 00:00:00"), 10), (2, FEB, ts("2011-04-01 00:00:00"), 10),
           (3, Y2010, ts("2010-05-01 00:00:00"), 10), (4, Y2009, ts("2009-07-01 00:00:00"), 10),
           (7, FEB, ts("2011-06-01 00:00:00"), 11)]
    write_raw(spark, folder, modern=fixed, log=log)
    result = _load(spark, folder, wh)
    assert result.months == ["2011-02"]
    after = read_trips(spark, wh)
    feb = after.where("source_month = '2011-02'").collect()
    assert sorted(r.pickup_datetime for r in feb) == [ts("2011-02-02 12:00:00"), ts("2011-02-09 12:00:00")]
    assert {r.inserted_at for r in feb} == {ts("2011-04-01 00:00:00")}
    # rows of other sources are unchanged apart from keys of the rewritten raw file
    assert bag(after.where("source_month <> '2011-02'")) == others
    summary_days = {r.day for r in read_summary(spark, wh).collect()}
    assert ts("2011-01-31 00:00:00") not in summary_days
    assert bag(read_summary(spark, wh)) == bag(rollups.pickup_daily_summary(after))


def test_replay_in_delivery_order_equals_one_load(loaded):
    spark, folder, wh, scratch = loaded
    replayed = Warehouse(f"{scratch}/replayed")
    raw = ingest.RawInputs.from_folder(spark, folder)
    log = spark.read.parquet(f"{folder}/trip_files.parquet")
    results = ingest.load_in_delivery_order(spark, raw, log, replayed)
    assert len(results) == 3
    assert bag(read_trips_stored(spark, replayed)) == bag(read_trips_stored(spark, wh))
    assert bag(read_summary(spark, replayed)) == bag(read_summary(spark, wh))


def test_months_appear_one_at_a_time_with_their_aggregates(loaded):
    spark, _, wh, scratch = loaded
    target, area = Warehouse(f"{scratch}/monthly"), f"{scratch}/monthly/_publish/run"
    rows = read_trips_stored(spark, wh).withColumn("reason", F.lit(None).cast("string"))
    publish.prepare(spark, area, rows)
    order = ["2009-05", "2010-03", "2011-02", "2011-01"]
    publish.record(spark, area, order)
    seen = []
    for month in publish.move_in(spark, target, area):
        seen.append(month)
        trips = read_trips(spark, target)
        assert {r[0] for r in trips.select("source_month").distinct().collect()} == set(seen)
        assert bag(read_summary(spark, target)) == bag(rollups.pickup_daily_summary(trips))
    assert seen == order
    # January and February both hold trips of January 31 or earlier; emptying one leaves the other's share.
    area = f"{scratch}/monthly/_publish/empty"
    publish.prepare(spark, area, rows.limit(0))
    publish.record(spark, area, ["2011-02"])
    publish.finish(spark, target)
    left = read_trips(spark, wh).where("source_month <> '2011-02'")
    assert bag(read_trips(spark, target)) == bag(left)
    assert bag(read_summary(spark, target)) == bag(rollups.pickup_daily_summary(left))
