"""Time chunks of the trip table: pruned reads, inventory, clustered compaction.

A leaf is one (source_month, chunk_start) folder. Compaction rewrites a
leaf's rows grouped by (PULocationID, DOLocationID) and ordered by both
times descending, as zstd Parquet, so that runs of equal ids and close
times compress well. The rewrite is staged in full and swapped in leaf by
leaf; a small ledger records the compacted leaves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline import config
from tripline.functions.timefn import ntz
from tripline.plans import swap
from tripline.plans.warehouse import (COMPACTED, TRIP_STORED, Warehouse, read_or_empty,
                                      read_ledger, read_trips_stored, with_stored_keys)
from tripline.schemas import TRIP_TABLE_COLUMNS
from tripline.session import broadcast_if_small


EPOCH = dt.date(1970, 1, 1)


def chunk_of(day: dt.date, width_days: int = config.CHUNK_DAYS) -> dt.date:
    return EPOCH + dt.timedelta(days=((day - EPOCH).days // width_days) * width_days)


def cluster_order():
    """Order of rows inside a leaf: zone pair, then both times descending."""
    return [F.col("PULocationID"), F.col("DOLocationID"),
            F.col("pickup_datetime").desc(), F.col("dropoff_datetime").desc()]


LEAF_REPORT = T.StructType([
    T.StructField("chunk", T.StringType()),
    T.StructField("chunk_start", T.TimestampNTZType()),
    T.StructField("source_month", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def _parse(ts: str) -> dt.datetime:
    return dt.datetime.fromisoformat(ts)


def read_time_range(spark: SparkSession, wh: Warehouse, start: str, end: str,
                    width_days: int = config.CHUNK_DAYS) -> DataFrame:
    """Trips with start <= pickup < end.

    The chunk predicate is derived from the range and applied to the
    partition column, so only the overlapping chunk folders are listed and
    read; the exact pickup predicate is pushed into the Parquet scan.
    """
    first_chunk = chunk_of(_parse(start).date(), width_days)
    trips = read_trips_stored(spark, wh).where(
        (F.col("chunk_start") >= ntz(f"{first_chunk} 00:00:00")) & (F.col("chunk_start") < ntz(end))
        & (F.col("pickup_datetime") >= ntz(start)) & (F.col("pickup_datetime") < ntz(end)))
    return trips.select(*TRIP_TABLE_COLUMNS)


def list_chunks(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per leaf with rows: count and pickup range."""
    return (read_trips_stored(spark, wh).groupBy("chunk_start", "source_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("pickup_datetime").alias("min_pickup"),
                 F.max("pickup_datetime").alias("max_pickup")))


def leaf_name(source_month: str, chunk_start: dt.datetime) -> str:
    """Folder of a leaf below the table root (':' is escaped as Spark writes it)."""
    stamp = chunk_start.strftime("%Y-%m-%d %H:%M:%S").replace(":", "%3A")
    return f"source_month={source_month}/chunk_start={stamp}"


def chunk_label(table: str, source_month, chunk_start) -> F.Column:
    """'table/source_month=.../chunk_start=...' naming a leaf in reports."""
    return F.concat_ws("/", F.lit(table), F.concat(F.lit("source_month="), source_month),
                       F.concat(F.lit("chunk_start="), F.date_format(chunk_start, "yyyy-MM-dd HH:mm:ss")))


def clustered(df: DataFrame, partitions: int) -> DataFrame:
    """The rows dealt by leaf and zone pair and ordered by both times descending.

    Range partitioning on (leaf, order keys) splits a large leaf over several
    tasks while keeping its files in order, so no single task holds a hot leaf.
    Trip keys are hexadecimal text; as bytes they take half the room in the shuffle.
    """
    keys = [F.col("source_month"), F.col("chunk_start")] + cluster_order()
    return (df.withColumn("trip_key", F.unhex("trip_key")).repartitionByRange(partitions, *keys)
            .sortWithinPartitions(*keys).withColumn("trip_key", F.lower(F.hex("trip_key"))))


def write_clustered(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write leaves grouped by zone pair and ordered by both times descending, zstd-compressed."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (clustered(df, n).write.mode("overwrite").option("compression", "zstd")
     .partitionBy("source_month", "chunk_start").parquet(path))


def read_in_stored_order(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a clustered table, leaf by leaf, in the order they are stored."""
    df = spark.read.schema(TRIP_STORED).parquet(path)
    ordered = df.select("*", F.col("_metadata.file_name").alias("_f"),
                        F.col("_metadata.row_index").alias("_i"))
    return with_stored_keys(ordered.orderBy("source_month", "chunk_start", "_f", "_i").drop("_f", "_i"))


def compact(spark: SparkSession, wh: Warehouse, as_of: str | None = None, age_days: float = 1.0,
            width_days: int = config.CHUNK_DAYS) -> DataFrame:
    """Rewrite the leaves not yet compacted (and, with ``as_of``, old enough); list them.

    A leaf qualifies for the age rule when chunk_start + width <= as_of - age.
    """
    swap.recover(spark, wh.trips, wh.path("_swap"), "trips")
    # A month loaded again after its compaction has new files that are not compacted.
    loaded = read_ledger(spark, wh).groupBy("source_month").agg(F.max("loaded_at").alias("loaded_at"))
    ledger = (read_or_empty(spark, wh.compacted, COMPACTED).join(loaded, "source_month", "left")
              .where("loaded_at IS NULL OR compacted_at > loaded_at"))
    leaves = list_chunks(spark, wh).select("chunk_start", "source_month", "rows")
    todo = leaves.join(ledger.select("chunk_start", "source_month"), ["chunk_start", "source_month"],
                       "left_anti")
    if as_of is not None:
        cutoff = _parse(as_of) - dt.timedelta(days=age_days) - dt.timedelta(days=width_days)
        todo = todo.where(F.col("chunk_start") <= ntz(cutoff.strftime("%Y-%m-%d %H:%M:%S")))
    # One row per leaf to rewrite: bounded by the number of leaves, not rows.
    chosen = todo.collect()
    report = spark.createDataFrame(
        [("", r["chunk_start"], r["source_month"], r["rows"]) for r in chosen], LEAF_REPORT)
    report = report.withColumn("chunk", chunk_label("trip", F.col("source_month"), F.col("chunk_start")))
    if not chosen:
        return report
    keys = broadcast_if_small(spark.createDataFrame(
        [(r["chunk_start"], r["source_month"]) for r in chosen], "chunk_start timestamp_ntz, source_month string"))
    months = sorted({r["source_month"] for r in chosen})
    # Files are rewritten as they are: keys that they don't hold are not made here either.
    rows = (read_or_empty(spark, wh.trips, TRIP_STORED).where(F.col("source_month").isin(months))
            .join(keys, ["chunk_start", "source_month"], "left_semi"))
    new_root, old_root = swap.staging_folder(wh.path("_swap"), "trips")
    # As many tasks as the rows to rewrite need, whatever the session's shuffle setting.
    tasks = -(-sum(r["rows"] for r in chosen) // config.CLUSTERED_ROWS_PER_TASK)
    write_clustered(rows, new_root, max(tasks, spark.sparkContext.defaultParallelism))
    swap.swap_in(spark, wh.trips, new_root, old_root,
                 [leaf_name(r["source_month"], r["chunk_start"]) for r in chosen])
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(r["chunk_start"], r["source_month"], now) for r in chosen], COMPACTED) \
        .coalesce(1).write.mode("append").parquet(wh.compacted)
    return report
