"""The three raw trip layouts and the raw columns that fill each canonical role."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripline.sources import tables

ROLES = ("distance", "fare", "passengers", "pickup_time", "dropoff_time",
         "pickup_place", "dropoff_place")


@dataclass(frozen=True)
class Layout:
    name: str
    table: str
    # role -> raw column names, spelled as delivered
    columns: dict

    def resolve(self, df: DataFrame, role: str) -> list[str]:
        """The actual column names of ``df`` for a role, matched without regard to case."""
        by_lower = {c.lower(): c for c in df.columns}
        return [by_lower.get(c.lower(), c) for c in self.columns[role]]


# Raw column names per role for each layout, as in the delivered files.
MODERN_LAYOUT = Layout("modern", tables.MODERN, {
    "distance": ["trip_distance"],
    "fare": ["fare_amount"],
    "passengers": ["passenger_count"],
    "pickup_time": ["tpep_pickup_datetime"],
    "dropoff_time": ["tpep_dropoff_datetime"],
    "pickup_place": ["PULocationID"],
    "dropoff_place": ["DOLocationID"],
})

LAYOUT_2009 = Layout("2009", tables.TRIPS_2009, {
    "distance": ["Trip_Distance"],
    "fare": ["Fare_Amt"],
    "passengers": ["Passenger_Count"],
    "pickup_time": ["Trip_Pickup_DateTime"],
    "dropoff_time": ["Trip_Dropoff_DateTime"],
    "pickup_place": ["Start_Lon", "Start_Lat"],
    "dropoff_place": ["End_Lon", "End_Lat"],
})

LAYOUT_2010 = Layout("2010", tables.TRIPS_2010, {
    "distance": ["trip_distance"],
    "fare": ["fare_amount"],
    "passengers": ["passenger_count"],
    "pickup_time": ["pickup_datetime"],
    "dropoff_time": ["dropoff_datetime"],
    "pickup_place": ["pickup_longitude", "pickup_latitude"],
    "dropoff_place": ["dropoff_longitude", "dropoff_latitude"],
})

LAYOUTS = (MODERN_LAYOUT, LAYOUT_2009, LAYOUT_2010)
LAYOUT_BY_NAME = {layout.name: layout for layout in LAYOUTS}


def layout_report(spark: SparkSession, frames: dict) -> DataFrame:
    """Which raw columns fill each canonical role, with their types as read.

    ``frames`` maps table name to its raw DataFrame. Only schemas are read,
    so the report costs no scan.
    """
    rows = []
    for layout in LAYOUTS:
        df = frames[layout.table]
        types = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
        for role in ROLES:
            wanted = layout.columns[role]
            present = [c.lower() in types for c in wanted]
            rows.append((layout.table, role, layout.resolve(df, role),
                         [types.get(c.lower()) for c in wanted], all(present)))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("raw_columns", T.ArrayType(T.StringType())),
        T.StructField("raw_types", T.ArrayType(T.StringType())),
        T.StructField("found", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)
