"""Chunk reads and compaction, exports, staged CSV, the database round trip, streams."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripline import jobs
from tripline.operators import export, rollups
from tripline.plans import chunks, ingest
from tripline.plans.staged_load import load_staged
from tripline.plans.warehouse import Warehouse, read_summary, read_trips, read_trips_stored
from tripline.sources import staged
from tripline.streaming.aggregates_stream import run_aggregate_stream
from tripline.streaming.ingest_stream import run_ingest_stream

from conftest import ts
from test_ingest import _load, bag, write_raw


@pytest.fixture(scope="module")
def world(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)
    return spark, folder, wh, scratch


def test_time_range_reads_only_overlapping_chunks(world):
    spark, _, wh, _ = world
    df = chunks.read_time_range(spark, wh, "2011-01-05 10:00:00", "2011-02-01 00:00:00")
    got = sorted(r.pickup_datetime for r in df.collect())
    assert got == [ts("2011-01-05 10:00:00")] * 2 + [ts("2011-01-06 08:00:00"), ts("2011-01-31 23:59:00")]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "chunk_start" in plan
    scanned = df._jdf.queryExecution().executedPlan().collectLeaves().head().toString()
    assert "chunk_start" in scanned


def test_chunk_inventory(world):
    spark, _, wh, _ = world
    rows = {(r.source_month, r.chunk_start): r for r in chunks.list_chunks(spark, wh).collect()}
    # the chunk of 2011-01-27 .. 2011-02-02 holds the February file's stray January pickup
    leaf = rows[("2011-02", ts("2011-01-27 00:00:00"))]
    assert (leaf.rows, leaf.min_pickup) == (2, ts("2011-01-31 23:59:00"))
    assert sum(r.rows for r in rows.values()) == read_trips(spark, wh).count()


def test_compaction_keeps_rows_and_orders_leaves(spark, scratch):
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)
    before = bag(read_trips_stored(spark, wh))
    old_only = chunks.compact(spark, wh, as_of="2011-01-20 00:00:00", age_days=1).collect()
    # chunks ending by 2011-01-19 qualify; February's chunk (2011-01-27 .. 02-02) does not
    assert {r.source_month for r in old_only} == {"2009-05", "2010-03", "2011-01"}
    first = chunks.compact(spark, wh).collect()
    assert {r.source_month for r in first} == {"2011-02"}
    assert chunks.compact(spark, wh).count() == 0
    assert bag(read_trips_stored(spark, wh)) == before
    files = glob.glob(f"{wh.trips}/source_month=2010-03/*/*.parquet")
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    ordered = chunks.read_in_stored_order(spark, wh.trips).where("source_month = '2010-03'").collect()
    keys = [(r.PULocationID, r.DOLocationID, -r.pickup_datetime.timestamp()) for r in ordered]
    assert keys == sorted(keys)


def test_trip_files_hold_no_keys_that_can_be_made_again(spark, scratch):
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)
    made = {r.trip_key for r in ingest.with_trip_keys(read_trips_stored(spark, wh).drop("trip_key")).collect()}
    for _ in ("loaded", "compacted"):
        files = spark.read.schema("trip_key string").parquet(wh.trips)
        assert files.count() == len(made) and files.where("trip_key IS NOT NULL").isEmpty()
        assert {r.trip_key for r in read_trips_stored(spark, wh).collect()} == made
        chunks.compact(spark, wh)


def test_compaction_keeps_the_keys_that_staged_trips_bring(world):
    spark, folder, _, scratch = world
    stage, target = f"{scratch}/stage_keys", Warehouse(f"{scratch}/staged_keys_wh")
    staged.write_staged(jobs.normalize_all_layouts(spark, folder), stage)
    load_staged(spark, target, stage, spark.read.parquet(f"{folder}/zone_lookup.parquet"),
                spark.read.parquet(f"{folder}/trip_files.parquet"))
    keys = {r.trip_key for r in read_trips_stored(spark, target).collect()}
    assert None not in keys and len(keys) == read_trips(spark, target).count()
    assert chunks.compact(spark, target).count() > 0
    assert {r.trip_key for r in read_trips_stored(spark, target).collect()} == keys


def test_exports_have_stable_unique_keys(spark, scratch):
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)
    target = f"{scratch}/exports"
    stored = read_trips_stored(spark, wh)
    first, last = dt.date(2009, 1, 1), dt.date(2011, 12, 31)
    rows = export.export_rows(stored, first, last)
    export.replace_dates(spark, rows, target, first, last)
    once = Counter(r.trip_key for r in spark.read.parquet(target).collect())
    export.replace_dates(spark, export.export_rows(read_trips_stored(spark, wh), first, last), target, first, last)
    twice = Counter(r.trip_key for r in spark.read.parquet(target).collect())
    assert once == twice and set(once.values()) == {1} and sum(once.values()) == stored.count()
    day = export.export_rows(stored, dt.date(2011, 4, 1), dt.date(2011, 4, 1)).collect()
    assert {r.source_month for r in day} == {"2011-02"} and {r.export_date for r in day} == {dt.date(2011, 4, 1)}
    append_only = f"{scratch}/append_only"
    export.append_unseen(rows, None, append_only)
    export.append_unseen(rows, spark.read.parquet(append_only), append_only)
    assert spark.read.parquet(append_only).count() == stored.count()
    counts = {r.export_date: r for r in export.day_counts(stored).collect()}
    assert sum(r.n_rows for r in counts.values()) == stored.count()


def test_staged_csv_round_trip(spark, scratch, world):
    _, folder, wh, _ = world
    rows = spark.createDataFrame(
        [(1.25, None, 1, 5, 6, ts("2012-01-01 02:30:00"), None, "2012-01"),
         (0.1 + 0.2, -3.5, 0, 5, 6, ts("2012-01-01 02:30:00"), ts("2012-01-01 02:40:00"), "2012-01"),
         (7.0, 2.0, 3, 7, 8, ts("2012-02-01 00:00:00"), ts("2012-02-01 00:00:01"), "2012-02")],
        "trip_distance double, fare_amount double, passenger_count int, PULocationID int, DOLocationID int, "
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, source_month string")
    root = f"{scratch}/stage"
    staged.write_staged(rows, root, max_rows=1)
    folders = sorted(n for n in os.listdir(root) if not n.startswith(("_", ".")))
    assert folders == ["source_month=2012-01", "source_month=2012-02"]
    files = [f for f in glob.glob(f"{root}/source_month=2012-01/*.csv")]
    assert len(files) == 2
    first_line = open(sorted(files)[0]).readline().strip()
    assert first_line.count(",") == 6 and "2012-01-01 02:30:00" in first_line
    back = staged.read_staged(spark, root).drop("staged_file")
    assert bag(back) == bag(rows)


def test_staged_load_matches_the_direct_load(world):
    spark, folder, wh, scratch = world
    from tripline import jobs
    stage = f"{scratch}/stage_all"
    staged.write_staged(jobs.normalize_all_layouts(spark, folder), stage)
    target = Warehouse(f"{scratch}/staged_wh")
    report = load_staged(spark, target, stage, spark.read.parquet(f"{folder}/zone_lookup.parquet"),
                         spark.read.parquet(f"{folder}/trip_files.parquet"))
    cols = ["trip_distance", "fare_amount", "passenger_count", "PULocationID", "DOLocationID",
            "pickup_datetime", "dropoff_datetime", "source_month"]
    assert bag(read_trips(spark, target), cols) == bag(read_trips(spark, wh), cols)
    assert sum(r.rows_loaded for r in report.collect()) == read_trips(spark, wh).count()


def test_streams_end_like_the_batch_load(world):
    spark, folder, wh, scratch = world
    raw = ingest.RawInputs.from_folder(spark, folder)
    log = spark.read.parquet(f"{folder}/trip_files.parquet")
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/ckpt_ingest"
    streamed = Warehouse(f"{scratch}/streamed")
    for year in (2009, 2010):
        log.where(F.year("delivered_at") == year).coalesce(1).write.mode("append").parquet(landing)
    run_ingest_stream(spark, raw, landing, streamed, checkpoint)
    log.where(F.year("delivered_at") == 2011).coalesce(1).write.mode("append").parquet(landing)
    run_ingest_stream(spark, raw, landing, streamed, checkpoint)      # restart from the checkpoint
    assert bag(read_trips_stored(spark, streamed)) == bag(read_trips_stored(spark, wh))
    target = Warehouse(f"{scratch}/stream_aggregates")
    run_aggregate_stream(spark, streamed, target, f"{scratch}/ckpt_aggregates", files_per_batch=2)
    run_aggregate_stream(spark, streamed, target, f"{scratch}/ckpt_aggregates", files_per_batch=2)
    assert bag(read_summary(spark, target)) == bag(rollups.pickup_daily_summary(read_trips(spark, wh)))


def test_aggregate_stream_follows_a_corrected_source(spark, scratch):
    from test_ingest import FEB, JAN, Y2009, Y2010, modern_rows
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)
    target = Warehouse(f"{scratch}/stream_aggregates")
    checkpoint = f"{scratch}/ckpt"
    run_aggregate_stream(spark, wh, target, checkpoint)
    assert ts("2011-01-31 00:00:00") in {r.day for r in read_summary(spark, target).collect()}
    # February is delivered again without its stray January trip (made-up correction).
    fixed = [r for r in modern_rows() if not (r[8] == FEB and r[1] == ts("2011-01-31 23:59:00"))]
    log = [(1, JAN, ts("2011-03-01 00:00:00"), 10), (2, FEB, ts("2011-04-01 00:00:00"), 10),
           (3, Y2010, ts("2010-05-01 00:00:00"), 10), (4, Y2009, ts("2009-07-01 00:00:00"), 10),
           (7, FEB, ts("2011-06-01 00:00:00"), 11)]
    write_raw(spark, folder, modern=fixed, log=log)
    _load(spark, folder, wh)
    run_aggregate_stream(spark, wh, target, checkpoint)          # restart from the checkpoint
    days = {r.day for r in read_summary(spark, target).collect()}
    assert ts("2011-01-31 00:00:00") not in days
    assert bag(read_summary(spark, target)) == bag(rollups.pickup_daily_summary(read_trips(spark, wh)))


def test_export_reads_only_the_months_that_arrived(world):
    spark, _, wh, _ = world
    stored = read_trips_stored(spark, wh)
    for day in [r[0] for r in stored.select(F.col("inserted_at").cast("date")).distinct().collect()]:
        pruned = jobs._trips_inserted(spark, wh, day, day)
        assert bag(export.export_rows(pruned, day, day)) == bag(export.export_rows(stored, day, day))
        assert pruned.select("source_month").distinct().count() == 1
        assert "PartitionFilters: [isnotnull(source_month" in pruned._jdf.queryExecution().executedPlan().toString()
    assert jobs._trips_inserted(spark, wh, dt.date(1999, 1, 1), dt.date(1999, 1, 2)).count() == 0
    lo, hi = stored.agg(F.min("inserted_at").cast("date"), F.max("inserted_at").cast("date")).first()
    assert jobs._insert_dates(spark, wh) == (lo, hi)
