"""Layout of a warehouse folder and typed readers for its tables.

    location/         the zone dimension (replaced on every load)
    rejected_files/   delivered paths that are not trip files, with the reason
    trips/            source_month=YYYY-MM/chunk_start=.../  the trip table
    quarantine/       source_month=YYYY-MM/  cleaned rows with unknown zone ids
    ledger/           source_month=YYYY-MM/batch_id=.../  one row per loaded path and delivery
    summary/          source_month=YYYY-MM/  the month's share of the daily pickup summary
    sketches/         source_month=YYYY-MM/  the month's distance and duration sketches of each day
    compacted/        ledger of compacted trip leaves

The trip table is partitioned first by source month, so reloading a source
replaces one folder and no other source's files, then by 7-day pickup
chunk, so a time filter reads only the chunks it overlaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline import storage
from tripline.operators.export import trip_content, trip_key
from tripline.operators.quantiles import merge_daily_sketches
from tripline.operators.rollups import merge_summary_parts
from tripline.schemas import TRIP_TABLE_COLUMNS

# A trip's key is longer than the rest of it and follows from its values and its number among equal
# trips, so files hold that number. Only trips with keys of another kind (staged ones) store them.
TRIP_STORED = T.StructType([
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
    T.StructField("trip_key", T.StringType()),
    T.StructField("trip_number", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_month", T.StringType()),
    T.StructField("chunk_start", T.TimestampNTZType()),
])

QUARANTINE_STORED = T.StructType([
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_month", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("source_month", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("first_delivered_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# A source month's share of the daily summary: sums and counts instead of averages, so shares add up.
SUMMARY_PARTS = T.StructType([
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("day", T.TimestampNTZType()),
    T.StructField("passengers", T.LongType()),
    T.StructField("passenger_counts", T.LongType()),
    T.StructField("min_passenger_count", T.IntegerType()),
    T.StructField("max_passenger_count", T.IntegerType()),
    T.StructField("fares", T.DoubleType()),
    T.StructField("fare_amounts", T.LongType()),
    T.StructField("min_fare_amount", T.DoubleType()),
    T.StructField("max_fare_amount", T.DoubleType()),
    T.StructField("num_trips", T.LongType()),
    T.StructField("source_month", T.StringType()),
])

SKETCH_PARTS = T.StructType([
    T.StructField("day", T.TimestampNTZType()),
    T.StructField("n", T.LongType()),
    T.StructField("sketch", T.BinaryType()),
    T.StructField("n_trips", T.LongType()),
    T.StructField("n_reversed", T.LongType()),
    T.StructField("n_multi_day", T.LongType()),
    T.StructField("duration_sketch", T.BinaryType()),
    T.StructField("source_month", T.StringType()),
])

COMPACTED = T.StructType([
    T.StructField("chunk_start", T.TimestampNTZType()),
    T.StructField("source_month", T.StringType()),
    T.StructField("compacted_at", T.TimestampNTZType()),
])


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def trips(self) -> str:
        return self.path("trips")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def ledger(self) -> str:
        return self.path("ledger")

    @property
    def summary(self) -> str:
        return self.path("summary")

    @property
    def sketches(self) -> str:
        return self.path("sketches")

    @property
    def location(self) -> str:
        return self.path("location")

    @property
    def rejected(self) -> str:
        return self.path("rejected_files")

    @property
    def compacted(self) -> str:
        return self.path("compacted")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema; an absent table reads as empty."""
    if storage.is_table(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return spark.createDataFrame([], schema)


def with_stored_keys(rows: DataFrame) -> DataFrame:
    """Complete ``trip_key`` of rows read as ``TRIP_STORED`` and drop the numbers it is made from."""
    made = trip_key(trip_content(), "trip_number")
    return rows.withColumn("trip_key", F.coalesce("trip_key", made)).drop("trip_number")


def read_trips_stored(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The trip table with its storage columns (partition values, trip key)."""
    return with_stored_keys(read_or_empty(spark, wh.trips, TRIP_STORED))


def read_trips(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The trip table with its public columns."""
    return read_trips_stored(spark, wh).select(*TRIP_TABLE_COLUMNS)


def read_ledger(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_or_empty(spark, wh.ledger, LEDGER)


def read_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The daily pickup summary: the shares of all source months, added up."""
    return merge_summary_parts(read_or_empty(spark, wh.summary, SUMMARY_PARTS))


def read_sketch_parts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Distance sketches per source month and day, for callers that merge days anyway."""
    return read_or_empty(spark, wh.sketches, SKETCH_PARTS)


def read_sketches(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One distance sketch per day."""
    return merge_daily_sketches(read_sketch_parts(spark, wh))


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_or_empty(spark, wh.quarantine, QUARANTINE_STORED)


def month_filter(months) -> F.Column:
    return F.col("source_month").isin(list(months))
