"""Which data files of the trip table hold trips to which zones.

A manifest lists the dropoff zones of every data file. Data files never change: loads and
compactions write new ones under new names. So the manifest is brought up to date by reading
one column of the files it does not know, and entries of files that are gone are ignored. A
query for a few zones then opens only files that hold a trip to one of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import storage
from tripline.plans.warehouse import TRIP_STORED, Warehouse, read_or_empty
from tripline.schemas import TRIP_TABLE_COLUMNS
from tripline.session import broadcast_if_small

MANIFEST = "file string, zones array<int>"


def _read_files(spark: SparkSession, wh: Warehouse, files: list[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], TRIP_STORED)
    return spark.read.schema(TRIP_STORED).option("basePath", wh.trips).parquet(*(f"{wh.trips}/{f}" for f in files))


def _below_table(path: Column) -> Column:
    """A data file's place below the table's folder, from the encoded address Spark reports."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring_index(plain, "/", -3)  # source month, chunk, file


def refresh_manifest(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(file, zones) of the table's current data files, after adding those not listed yet."""
    path = wh.path("dropoff_zone_files")
    current = spark.createDataFrame([("/".join(f.split("/")[-3:]),) for f in storage.list_files(spark, wh.trips)],
                                    "file string")
    known = read_or_empty(spark, path, spark.createDataFrame([], MANIFEST).schema)
    new = [r["file"] for r in current.join(known, "file", "left_anti").collect()]  # bounded by the number of files
    if new:
        (_read_files(spark, wh, new).groupBy(_below_table(F.col("_metadata.file_path")).alias("file")).agg(F.collect_set("DOLocationID").alias("zones"))
         .coalesce(1).write.mode("append").parquet(path))
        known = read_or_empty(spark, path, known.schema)
    return known.join(broadcast_if_small(current), "file", "left_semi").dropDuplicates(["file"])


def trips_to_zones(spark: SparkSession, wh: Warehouse, zones: Iterable[int]) -> DataFrame:
    """All trips whose dropoff zone is one of ``zones``; other data files are not opened."""
    zones = sorted(set(zones))
    wanted = F.array(*(F.lit(z) for z in zones)).cast("array<int>")
    files = [r["file"] for r in refresh_manifest(spark, wh).where(F.arrays_overlap("zones", wanted)).collect()]
    return _read_files(spark, wh, files).where(F.col("DOLocationID").isin(zones)).select(*TRIP_TABLE_COLUMNS)
