"""The delivery log: which delivered files are trip files, and which months are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Parent folders that hold trip files, and the years the pre-2011 folder may hold.
ERA_PRE_2011 = "Pre2011"
ERA_POST_2011 = "Post2011"
PRE_2011_YEARS = (2009, 2010)

MONTH_TOKEN_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def classify_paths(log: DataFrame) -> DataFrame:
    """Tag each delivery row of a '.parquet' path with era, month, layout and status."""
    path = F.col("path")
    name = F.regexp_extract(path, r"([^/]+)$", 1)
    stem = F.regexp_replace(name, r"\.parquet$", "")
    token = F.regexp_extract(stem, r"([^_]*)$", 1)
    era = F.when(path.contains("/"), F.regexp_extract(path, r"([^/]+)/[^/]+$", 1))
    valid_month = token.rlike(MONTH_TOKEN_PATTERN)
    year = F.substring(token, 1, 4).try_cast("int")
    known_era = era.isin(ERA_PRE_2011, ERA_POST_2011)
    reason = (F.when(~known_era | era.isNull(), F.lit("unknown_folder"))
              .when(~valid_month, F.lit("bad_month"))
              .when((era == ERA_PRE_2011) & ~year.isin(*PRE_2011_YEARS), F.lit("unknown_year")))
    layout = (F.when(reason.isNotNull(), F.lit(None).cast("string"))
              .when(era == ERA_POST_2011, F.lit("modern"))
              .otherwise(year.cast("string")))
    return (log.where(path.endswith(".parquet"))
            .select("*",
                    era.alias("era"),
                    F.when(valid_month, token).alias("source_month"),
                    layout.alias("layout"),
                    F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                    reason.alias("reason")))


def discover_trip_files(log: DataFrame) -> DataFrame:
    """One row per delivered '.parquet' path: era, month, layout, status and deliveries.

    Accepted files are those in a known era folder with a valid 'YYYY-MM'
    month token (and, before 2011, a year of that era); the rest carry the
    first failing check as ``reason``.
    """
    return (classify_paths(log)
            .groupBy("path", "era", "source_month", "layout", "status", "reason")
            .agg(F.min("delivered_at").alias("first_delivered_at"),
                 F.max("delivered_at").alias("last_delivered_at"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.max_by("delivery_id", "delivered_at").alias("latest_delivery_id"))
            .select("path", "era", "source_month", "layout", "status", "reason",
                    "first_delivered_at", "last_delivered_at", "deliveries", "latest_delivery_id"))


def month_range(spark: SparkSession, first_month: str, last_month: str) -> DataFrame:
    """Every 'YYYY-MM' from ``first_month`` to ``last_month`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")),
        F.expr("INTERVAL 1 MONTH"))).alias("m")).select(
        F.date_format("m", "yyyy-MM").alias("source_month"))


def missing_months(spark: SparkSession, log: DataFrame, first_month: str = "2009-01",
                   last_month: str = "2023-03") -> DataFrame:
    """Months of the range for which no accepted trip file was delivered."""
    present = (classify_paths(log).where(F.col("status") == "accepted")
               .select("source_month").distinct())
    return month_range(spark, first_month, last_month).join(present, "source_month", "left_anti")
