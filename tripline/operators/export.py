"""Daily exports of newly inserted trips, with stable keys and safe backfill.

Every stored trip carries ``trip_key``: a hash of its source month, its
values and its number among equal trips, so identical trips get different
keys and a redelivered file gives unchanged trips the same keys. ``inserted_at`` is the first
delivery time of the trip's file and never moves, so a trip belongs to one
export date for good. Replacing a date's partition, or appending only keys
the target lacks, therefore never delivers a trip twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import storage
from tripline.schemas import CANONICAL_NAMES, TRIP_TABLE_COLUMNS

EXPORT_COLUMNS = TRIP_TABLE_COLUMNS + ["trip_key", "export_date"]


def trip_content() -> Column:
    """A hash of a trip's source month and values; equal trips of a month share it."""
    # Adding zero makes 0.0 of -0.0, which equals it.
    values = [F.col(c) + F.lit(0.0) if c in ("trip_distance", "fare_amount") else F.col(c)
              for c in ("source_month", *CANONICAL_NAMES)]
    parts = [F.coalesce(v.cast("string"), F.lit("")) for v in values]
    return F.sha2(F.concat_ws("|", *parts), 256)


def trip_key(content: Column | str, number: Column | str) -> Column:
    """The key of a trip: its content and its number among equal trips, from 1."""
    return F.sha2(F.concat_ws("|", content, number), 256)


def export_rows(trips_stored: DataFrame, first_date: dt.date, last_date: dt.date) -> DataFrame:
    """Trips inserted on dates first_date..last_date, with key and export date."""
    lo = F.lit(f"{first_date} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{last_date + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
    rows = trips_stored.where((F.col("inserted_at") >= lo) & (F.col("inserted_at") < hi))
    return rows.select(*TRIP_TABLE_COLUMNS, "trip_key", F.col("inserted_at").cast("date").alias("export_date"))


def replace_dates(spark: SparkSession, rows: DataFrame, target: str, first_date: dt.date,
                  last_date: dt.date) -> None:
    """Replace the target's partitions of every date in the range with ``rows``.

    Dates of the range without rows lose their partition; dates outside the
    range are left as they were.
    """
    (rows.hint("rebalance", "export_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("export_date").parquet(target))
    filled = {str(r["export_date"]) for r in rows.select("export_date").distinct().collect()}
    for name in storage.list_dirs(spark, target):
        day = name.split("=", 1)[1] if name.startswith("export_date=") else None
        if day and str(first_date) <= day <= str(last_date) and day not in filled:
            storage.delete(spark, f"{target}/{name}")


def append_unseen(rows: DataFrame, existing: DataFrame | None, target: str) -> DataFrame:
    """Append to an append-only target only the keys it does not hold yet."""
    fresh = rows if existing is None else rows.join(existing.select("trip_key"), "trip_key", "left_anti")
    fresh.write.mode("append").partitionBy("export_date").parquet(target)
    return fresh


def day_counts(trips_stored: DataFrame) -> DataFrame:
    """Per insertion date: trips due and distinct source months among them."""
    return (trips_stored.groupBy(F.col("inserted_at").cast("date").alias("export_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("source_month").alias("n_sources")))
