"""Headerless positional CSV staging of canonical trips, one folder per source month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline import config
from tripline.functions.numeric import to_int
from tripline.functions.timefn import TEXT_TIMESTAMP_FORMAT, parse_text_timestamp
from tripline.schemas import CANONICAL_NAMES

# Positional text columns of a staged file, plus the folder's source month.
STAGED_TEXT = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(CANONICAL_NAMES))]
                           + [T.StructField("source_month", T.StringType())])


def write_staged(df: DataFrame, root: str, max_rows: int = config.STAGED_ROWS_PER_FILE) -> None:
    """Write ``df`` (canonical columns + source_month) below ``root``.

    Each source month gets its folder ``source_month=YYYY-MM``; rerunning a
    month replaces only its folder (dynamic overwrite). Files hold at most
    ``max_rows`` rows, no header, the seven columns in canonical order, times
    as 'yyyy-MM-dd HH:mm:ss' and NULL as an empty field.
    """
    (df.select(*CANONICAL_NAMES, "source_month").hint("rebalance", "source_month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", "false").option("maxRecordsPerFile", max_rows)
     .option("timestampNTZFormat", TEXT_TIMESTAMP_FORMAT)
     .partitionBy("source_month").csv(root))


def read_staged_text(spark: SparkSession, root: str) -> DataFrame:
    """The staged fields as text, by position, with source month and file name."""
    raw = spark.read.schema(STAGED_TEXT).option("header", "false").csv(root)
    return raw.withColumn("staged_file", F.col("_metadata.file_name"))


def coerce_staged(text: DataFrame) -> DataFrame:
    """Canonical types from the positional text fields.

    Numbers that do not parse give NULL; passenger counts go through double
    and are truncated toward zero; times must match 'yyyy-MM-dd HH:mm:ss'.
    """
    c = [F.col(f"_c{i}") for i in range(len(CANONICAL_NAMES))]
    return text.select(
        c[0].try_cast("double").alias("trip_distance"),
        c[1].try_cast("double").alias("fare_amount"),
        to_int(c[2]).alias("passenger_count"),
        to_int(c[3]).alias("PULocationID"),
        to_int(c[4]).alias("DOLocationID"),
        parse_text_timestamp(c[5]).alias("pickup_datetime"),
        parse_text_timestamp(c[6]).alias("dropoff_datetime"),
        "source_month", "staged_file")


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    return coerce_staged(read_staged_text(spark, root))
