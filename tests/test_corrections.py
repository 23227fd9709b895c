"""Corrections of an export, and keys that stay; all trips are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripline.operators import corrections
from tripline.plans.ingest import with_trip_keys
from tripline.schemas import CANONICAL_NAMES

from conftest import LOOKUP_SCHEMA, MODERN_SCHEMA, small_lookup_rows, ts

SCHEMA = ("trip_distance double, fare_amount double, passenger_count int, PULocationID int, DOLocationID int, "
          "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, source_month string")


def bag(spark, seed: int, n: int):
    rng = random.Random(seed)
    rows = [(rng.choice([1.5, None, -0.0, 0.0]), rng.choice([2.0, None]), 1, 1, rng.choice([1, 2]), ts("2012-01-01 10:00:00"),
             ts("2012-01-01 11:00:00"), rng.choice(["2012-01", "2012-02"])) for _ in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def counted(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def exported(df):
    keyed = df.withColumn("inserted_at", F.lit(0)).withColumn("source_file", F.lit("f"))
    return counted(with_trip_keys(keyed), corrections.COLUMNS)


@pytest.mark.parametrize("seeds", [(1, 2), (3, 3), (4, None), (None, 5)])
def test_export_follows_the_corrected_content(spark, scratch, seeds):
    before, after = (bag(spark, seed or 0, 60 if seed else 0) for seed in seeds)
    rows = corrections.corrections(before, after).cache()
    columns = [*CANONICAL_NAMES, "source_month"]
    added, withdrawn = (counted(rows.where(F.col("action") == a), columns) for a in ("add", "withdraw"))
    old, new = counted(before, columns), counted(after, columns)
    assert (added, withdrawn) == (new - old, old - new)
    assert rows.select("trip_key").distinct().count() == rows.count()
    target = f"{scratch}/export"
    corrections.write_export(corrections.corrections(before.limit(0), before), target)
    schema = rows.select(*corrections.COLUMNS).schema
    if seeds[0]:
        assert counted(spark.read.schema(schema).parquet(target), corrections.COLUMNS) == exported(before)
    changed = corrections.apply_corrections(spark, rows, target)
    assert changed == sorted({r.source_month for r in rows.collect()})
    if seeds[1]:
        assert counted(spark.read.schema(schema).parquet(target), corrections.COLUMNS) == exported(after)
    assert corrections.apply_corrections(spark, rows, target) == []


def test_only_exportable_trips_count(spark):
    noon, file = ts("2012-01-01 10:00:00.25"), "raw/Post2011/yellow_tripdata_2012-01.parquet"
    raw = spark.createDataFrame([(1, noon, noon, 1.0, 1.0, 1, 2, 3.0, file), (1, noon, None, 1.0, 1.0, 1, 2, 3.0, file),
                                 (1, noon, noon, 1.0, 1.0, 77, 2, 3.0, file)], MODERN_SCHEMA)
    found = corrections.exportable(raw, spark.createDataFrame(small_lookup_rows(), LOOKUP_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(1.0, 3.0, 1, 1, 2, *[ts("2012-01-01 10:00:00")] * 2, "2012-01")]


def test_equal_trips_of_two_files_keep_their_keys(spark):
    trip = bag(spark, 1, 1).crossJoin(spark.createDataFrame(
        [(ts("2012-03-01 00:00:00"), "b"), (ts("2012-04-01 00:00:00"), "a")], "inserted_at timestamp_ntz, source_file string"))
    first, second = ({r.source_file: r.trip_key for r in with_trip_keys(rows).collect()}
                     for rows in (trip.repartition(2), trip.orderBy("source_file").coalesce(1)))
    assert first == second and first["a"] != first["b"]
    assert with_trip_keys(trip.where("source_file = 'b'")).first().trip_key == first["b"]
