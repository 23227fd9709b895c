"""Corrections for an external system after a delivered file was replaced.

The earlier and the corrected content of a file are compared as bags: equal trips are counted
with a sign, not joined, so a file with thousands of equal trips costs no more than any other.
Each copy too many or too few becomes one row with the key it has in the daily export, where
equal trips are numbered; the copies that stay keep their numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.export import trip_content, trip_key
from tripline.operators.filters import drop_incomplete
from tripline.operators.normalize import normalize_modern, source_month
from tripline.operators.quality import tag_unknown_zones
from tripline.plans import swap
from tripline.schemas import CANONICAL_NAMES

COLUMNS = [*CANONICAL_NAMES, "source_month", "trip_key"]


def exportable(raw: DataFrame, location: DataFrame) -> DataFrame:
    """The 2011+ rows that reach the trip table, with their ``source_month``."""
    rows = drop_incomplete(normalize_modern(raw, keep=("source_file",)))
    known = tag_unknown_zones(rows, location).where("reason IS NULL")
    return known.select(*CANONICAL_NAMES, source_month("source_file").alias("source_month"))


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per trip to ``add`` or ``withdraw`` so that ``before`` becomes ``after``.

    Both hold the exportable trips of the same source months. Trips are equal if all their
    columns are, NULL equalling NULL.
    """
    signed = (before.select("*", F.lit(1).alias("old"), F.lit(0).alias("new"))
              .unionByName(after.select("*", F.lit(0).alias("old"), F.lit(1).alias("new"))))
    changed = (signed.groupBy(*CANONICAL_NAMES, "source_month").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
               .where("old <> new"))
    copies = F.explode(F.sequence(F.least("old", "new") + 1, F.greatest("old", "new")))
    return (changed.select("*", copies.alias("number"))
            .select(F.when(F.col("new") > F.col("old"), "add").otherwise("withdraw").alias("action"),
                    *CANONICAL_NAMES, "source_month", trip_key(trip_content(), "number").alias("trip_key")))


def apply_corrections(spark: SparkSession, rows: DataFrame, target: str) -> list[str]:
    """Apply corrections to the export in ``target`` and return the source months that changed.

    The target is a table of ``COLUMNS`` partitioned by source month. Only months with a trip
    still to withdraw or to add are written, each replaced whole, so applying the same rows
    again changes nothing, and a run that stopped can simply be repeated.
    """
    area, name = f"{target}_swap", "export"
    swap.recover(spark, target, area, name)
    live = spark.read.schema(rows.select(*COLUMNS).schema).parquet(target)
    # The month in the join lets Spark skip all others.
    keys = ["source_month", "trip_key"]
    due = (rows.join(live.select(*keys, F.lit(True).alias("held")), keys, "left")
           .where("(action = 'add') = (held IS NULL)"))
    months = sorted(r[0] for r in due.select("source_month").distinct().collect())
    if months:
        touched = F.col("source_month").isin(months)
        stay = live.where(touched).join(rows.where("action = 'withdraw'").select(*keys), keys, "left_anti")
        fresh = rows.where((F.col("action") == "add") & touched).join(live.where(touched).select(*keys), keys, "left_anti")
        new_root, old_root = swap.staging_folder(area, name)
        (stay.select(*COLUMNS).unionByName(fresh.select(*COLUMNS)).hint("rebalance", "source_month")
         .write.partitionBy("source_month").parquet(new_root))
        swap.swap_in(spark, target, new_root, old_root, [f"source_month={m}" for m in months])
    return months


def write_export(trips: DataFrame, target: str) -> None:
    """Export trips as a new table that ``apply_corrections`` can keep up to date."""
    trips.select(*COLUMNS).hint("rebalance", "source_month").write.partitionBy("source_month").parquet(target)
