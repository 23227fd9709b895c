"""Trip files with differing schemas, read as one table; rows made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripline import storage
from tripline.operators import normalize
from tripline.schemas import SchemaMismatch
from tripline.sources import drifting

from conftest import MODERN_SCHEMA, ts


def rows(month, pax, distance):
    noon = ts(f"{month}-05 12:00:00.5")
    return [(1, noon, noon, pax, distance, 1, 2, 9.5, f"raw/Post2011/yellow_tripdata_{month}.parquet")] * 2


def test_types_and_names_drift_from_file_to_file(spark, scratch):
    plain = spark.createDataFrame(rows("2013-01", 1.9, 2.5) + rows("2013-01", float("nan"), None), MODERN_SCHEMA)
    whole = (spark.createDataFrame(rows("2014-02", 3.0, 4.0), MODERN_SCHEMA)
             .withColumn("passenger_count", F.col("passenger_count").cast("bigint"))
             .withColumnRenamed("trip_distance", "Trip_distance").withColumn("extra", F.lit("x")))
    texts = (spark.createDataFrame(rows("2015-03", 2.0, 7.0), MODERN_SCHEMA).withColumnRenamed("PULocationID", "pulocationid")
             .withColumn("DOLocationID", F.col("DOLocationID").cast("int")).withColumn("fare_amount", F.lit("9.5")))
    for name, df in (("a", plain), ("b", whole), ("c/d", texts)):
        df.coalesce(1).write.parquet(f"{scratch}/{name}")
    files = storage.list_files(spark, scratch)
    assert len(files) == 3 and len(drifting.files_by_schema(spark, files)) == 3
    found = drifting.normalize_drifting(spark, files)
    noon = lambda month: [ts(f"{month}-05 12:00:00")] * 2
    assert Counter(map(tuple, found.collect())) == Counter([
        (2.5, 9.5, 1, 1, 2, *noon("2013-01"), "2013-01"), (None, 9.5, None, 1, 2, *noon("2013-01"), "2013-01"),
        (4.0, 9.5, 3, 1, 2, *noon("2014-02"), "2014-02"), (7.0, 9.5, 2, 1, 2, *noon("2015-03"), "2015-03")] * 2)


def test_a_file_without_a_field_is_named(spark, scratch):
    df = spark.createDataFrame(rows("2013-01", 1.0, 2.5), MODERN_SCHEMA).drop("fare_amount", "DOLocationID")
    df.coalesce(1).write.parquet(f"{scratch}/short")
    file, = storage.list_files(spark, scratch)
    with pytest.raises(SchemaMismatch) as error:
        drifting.normalize_drifting(spark, [file])
    assert file.split("/")[-1] in str(error.value) and "fare_amount, DOLocationID" in str(error.value)


def test_equal_to_one_read_of_the_given_table(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    years = F.substring(normalize.source_month("source_file"), 1, 4).cast("int") % 2 == 0
    raw.where(years).withColumn("passenger_count", F.when(~F.isnan("passenger_count"), F.col("passenger_count"))
                                .cast("bigint")).coalesce(1).write.parquet(f"{scratch}/even")
    raw.where(~years).repartition(3).write.parquet(f"{scratch}/odd")
    want = normalize.normalize_modern(raw, keep=("source_file",)).withColumn(
        "source_month", normalize.source_month("source_file")).drop("source_file")
    got = drifting.normalize_drifting(spark, storage.list_files(spark, scratch))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
