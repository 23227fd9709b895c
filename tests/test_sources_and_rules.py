"""Delivery log classification, dimension rules, schema checks and oracle statements."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tripline import jobs
from tripline.operators import normalize, quality
from tripline.schemas import SchemaMismatch, validate_schema
from tripline.sources import delivery

from conftest import LOG_SCHEMA, ts


def test_discover_classifies_paths(spark):
    # Delivery paths made up for the test, one per kind of stray.
    paths = ["raw/Pre2011/yellow_tripdata_2009-07.parquet", "raw/Post2011/yellow_tripdata_2016-13.parquet",
             "raw/Pre2011/yellow_tripdata_2008-12.parquet", "raw/Archive/yellow_tripdata_2014-02.parquet",
             "raw/yellow_tripdata_2012-01.parquet", "raw/Post2011/yellow_tripdata_2021-09 (1).parquet",
             "raw/Post2011/Yellow_TripData_2018-04.PARQUET", "raw/Post2011/_SUCCESS",
             "raw/Pre2011/yellow_tripdata_2009-07.csv", "raw/Post2011/yellow_tripdata_2015-06.parquet",
             "raw/Post2011/yellow_tripdata_2015-06.parquet"]
    log = spark.createDataFrame([(i, p, ts(f"2020-01-{i + 1:02d} 00:00:00"), 1) for i, p in enumerate(paths)],
                                LOG_SCHEMA)
    got = {r.path: r for r in delivery.discover_trip_files(log).collect()}
    assert set(got) == {p for p in paths if p.endswith(".parquet")}
    assert (got[paths[0]].status, got[paths[0]].layout, got[paths[0]].source_month) == ("accepted", "2009", "2009-07")
    assert got[paths[1]].reason == "bad_month" and got[paths[1]].source_month is None
    assert got[paths[2]].reason == "unknown_year"
    assert got[paths[3]].reason == "unknown_folder" and got[paths[4]].reason == "unknown_folder"
    assert got[paths[5]].reason == "bad_month"
    twice = got[paths[9]]
    assert (twice.deliveries, twice.layout, twice.first_delivered_at) == (2, "modern", ts("2020-01-10 00:00:00"))
    missing = {r.source_month for r in delivery.missing_months(spark, log, "2009-06", "2009-08").collect()}
    assert missing == {"2009-06", "2009-08"}


def test_location_rules(spark):
    long_text = "x" * 51
    lookup = spark.createDataFrame(
        [(1, "A", "Zone", "Yellow Zone"), (1, "B", "Zone", "Boro Zone"), (None, "C", None, "N/A"),
         (2, long_text, "é" * 50, "Boro Zone")], "LocationID bigint, Borough string, Zone string, service_zone string")
    got = Counter((r.rule, r.LocationID, r.column_name) for r in quality.location_violations(lookup).collect())
    assert got == Counter({("repeated_id", 1, "LocationID"): 1, ("null_id", None, "LocationID"): 1,
                           ("too_long", 2, "Borough"): 1})
    with pytest.raises(ValueError):
        quality.check_location_key(lookup)


def test_unknown_zone_counts_and_reasons(spark):
    trips = spark.createDataFrame([(0, 5), (0, 5), (7, 0), (None, 5), (5, None)],
                                  "PULocationID int, DOLocationID int")
    location = spark.createDataFrame([(5,)], "LocationID int")
    counts = {(r.column_name, r.location_id): r.n_rows for r in quality.unknown_zone_counts(trips, location).collect()}
    assert counts == {("PULocationID", 0): 2, ("PULocationID", 7): 1, ("DOLocationID", 0): 1}
    reasons = Counter(r.reason for r in quality.quarantine_rows(trips, location).collect())
    assert reasons == Counter({"unknown_pickup_zone": 4, "unknown_dropoff_zone": 1})


def test_schema_validation(spark):
    good = spark.createDataFrame([(1.0, 2.0, 1, 1, 2, ts("2020-01-01 00:00:00"), None, "extra")],
                                 "TRIP_DISTANCE double, fare_amount double, passenger_count int, PULocationID int, "
                                 "DOLocationID int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, x string")
    assert validate_schema(good).columns == ["trip_distance", "fare_amount", "passenger_count", "PULocationID",
                                             "DOLocationID", "pickup_datetime", "dropoff_datetime"]
    bad = good.drop("fare_amount").withColumn("passenger_count", F.col("passenger_count").cast("double"))
    with pytest.raises(SchemaMismatch, match="fare_amount: missing.*passenger_count: double"):
        validate_schema(bad)


def test_layouts_with_different_types_both_normalize(spark):
    # passenger_count is double in one delivery and bigint in another.
    a = spark.createDataFrame([(1.0, 2.0, 1.0, 1, 1, ts("2012-01-01 00:00:00"), ts("2012-01-01 00:10:00"))],
                              "trip_distance double, fare_amount double, passenger_count double, PULocationID bigint, "
                              "DOLocationID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    b = a.withColumn("passenger_count", F.lit(2).cast("bigint"))
    rows = normalize.normalize_modern(a).unionByName(normalize.normalize_modern(b)).collect()
    assert sorted(r.passenger_count for r in rows) == [1, 2]


def test_pickup_window_bounds(spark):
    times = ["2008-12-31 23:59:59", "2009-01-01 00:00:00", "2023-03-31 00:00:00", "2023-03-31 00:00:01"]
    raw = spark.createDataFrame([(1.0, 1.0, 1.0, 263, 1, ts(t), ts(t)) for t in times] +
                                [(1.0, 1.0, 1.0, 264, 1, ts(times[1]), ts(times[1])),
                                 (1.0, 1.0, 1.0, 0, 1, ts(times[1]), ts(times[1]))],
                                "trip_distance double, fare_amount double, passenger_count double, PULocationID bigint, "
                                "DOLocationID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    got = sorted((r.PULocationID, str(r.pickup_datetime)) for r in normalize.normalize_modern(raw).collect())
    assert got == [(0, "2009-01-01 00:00:00"), (263, "2009-01-01 00:00:00"), (263, "2023-03-31 00:00:00")]


def _norm(value):
    if isinstance(value, float):
        return "NaN" if value != value else round(value, 6)
    return value


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duck(folder, names):
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(jobs.ORACLE_SQL))
def test_jobs_match_their_statements(spark, sf0001, name):
    con = _duck(sf0001, ["yellow_trips", "yellow_trips_2009", "yellow_trips_2010", "zone_lookup",
                         "zone_shapes", "trip_files"])
    want = _bag(con.execute(jobs.ORACLE_SQL[name]).fetchall())
    df = getattr(jobs, name)(spark, sf0001)
    got = _bag(df.collect())
    assert sum(got.values()) == sum(want.values())
    assert got == want


def test_raw_layout_report(spark, sf0001):
    rows = {(r.table_name, r.role): r for r in jobs.check_raw_layouts(spark, sf0001).collect()}
    assert len(rows) == 21 and all(r.found for r in rows.values())
    assert rows[("yellow_trips_2009", "pickup_place")].raw_columns == ["Start_Lon", "Start_Lat"]
    assert rows[("yellow_trips", "pickup_time")].raw_types == ["timestamp_ntz"]
    assert rows[("yellow_trips_2010", "passengers")].raw_types == ["bigint"]


def test_sort_by_pickup_orders_rows(spark, sf0001):
    times = [r.pickup_datetime for r in jobs.sort_by_pickup(spark, sf0001).collect()]
    assert times == sorted(times) and len(times) > 0


def test_location_load_fails_without_writing(spark, scratch):
    import os

    from tripline.plans.ingest import load_location
    from tripline.plans.warehouse import Warehouse
    lookup = spark.createDataFrame([(1, "A", "Z", "Yellow Zone"), (1, "B", "Z", "Boro Zone")],
                                   "LocationID bigint, Borough string, Zone string, service_zone string")
    wh = Warehouse(f"{scratch}/wh")
    with pytest.raises(ValueError, match="repeats"):
        load_location(spark, lookup, wh)
    assert not os.path.exists(wh.location)


def test_degree_wkt_parses_back_to_the_reprojected_vertices(spark, sf0001):
    from tripline.operators import zones
    text = jobs.zone_shapes_to_wkt(spark, sf0001)
    again = {(r.OBJECTID, r.part, r.ring, r.vertex): (r.x, r.y) for r in zones.zone_vertices(text).collect()}
    want = {(r.OBJECTID, r.part, r.ring, r.vertex): (r.lon, r.lat)
            for r in jobs.reproject_zone_shapes(spark, sf0001).collect()}
    assert again.keys() == want.keys()
    assert max(max(abs(a[0] - b[0]), abs(a[1] - b[1])) for a, b in
               ((again[k], want[k]) for k in want)) <= 1e-7
    kinds = {r.wkt.split(" ", 1)[0] for r in text.collect()}
    assert kinds == {"POLYGON", "MULTIPOLYGON"}
