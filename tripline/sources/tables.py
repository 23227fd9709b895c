"""Named input tables of a data folder: one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MODERN = "yellow_trips"
SUPERSEDED = "yellow_trips_superseded"
TRIPS_2009 = "yellow_trips_2009"
TRIPS_2010 = "yellow_trips_2010"
ZONE_LOOKUP = "zone_lookup"
ZONE_SHAPES = "zone_shapes"
REVISED_SHAPES = "zone_shapes_revised"
TRIP_FILES = "trip_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; its schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names) -> None:
    """Name each table as a temporary view so SQL can query it."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
