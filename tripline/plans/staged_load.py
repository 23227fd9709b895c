"""Load staged positional CSV into the trip table.

The staged folders are read by position and coerced to the canonical
types, incomplete rows are dropped and unknown zone ids quarantined. Each
source month's rows replace that month's folders of the trip table, the
quarantine and the aggregates, one month after another, and a per-file count
of loaded rows is written next to them. Trips name the staged file they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import config, storage
from tripline.functions.timefn import chunk_start
from tripline.operators.filters import drop_incomplete
from tripline.operators.quality import tag_unknown_zones
from tripline.plans import publish
from tripline.plans.ingest import load_location
from tripline.plans.warehouse import QUARANTINE_STORED, TRIP_STORED, Warehouse, read_or_empty
from tripline.schemas import CANONICAL_NAMES
from tripline.session import broadcast_if_small
from tripline.sources.delivery import discover_trip_files
from tripline.sources.staged import read_staged


def load_staged(spark: SparkSession, wh: Warehouse, stage_root: str, lookup: DataFrame,
                log: DataFrame, chunk_days: int = config.CHUNK_DAYS) -> DataFrame:
    """Load every staged month; returns the per-file report (staged_file, rows_loaded)."""
    location = load_location(spark, lookup, wh)
    rows = read_staged(spark, stage_root)
    first_seen = (discover_trip_files(log).where(F.col("status") == "accepted")
                  .groupBy("source_month").agg(F.min("first_delivered_at").alias("inserted_at")))
    clean = drop_incomplete(rows).join(broadcast_if_small(first_seen), "source_month", "left")
    # REBALANCE lets AQE split a hot leaf over several tasks and merge small ones. Keys are made after it,
    # because they are longer than the rest of a trip.
    dealt = (tag_unknown_zones(clean, location).withColumn("_id", F.monotonically_increasing_id())
             .withColumn("chunk_start", chunk_start("pickup_datetime", chunk_days))
             .hint("rebalance", "source_month", "chunk_start"))
    tagged = dealt.withColumn(
        "trip_key", F.sha2(F.concat_ws("|", "source_month", "staged_file", F.col("_id").cast("string")), 256))
    rows = tagged.select(*CANONICAL_NAMES, "inserted_at", "trip_key", "reason", F.col("staged_file").alias("source_file"),
                         "source_month", "chunk_start")
    publish.finish(spark, wh)
    area = publish.new_area(wh)
    publish.prepare(spark, area, rows)
    trips, quarantined = (read_or_empty(spark, f"{area}/{name}", schema).groupBy("source_file", "source_month")
                          .agg(F.count(F.lit(1)).alias(count)) for name, schema, count in (
                              ("trips", TRIP_STORED, "rows_loaded"), ("quarantine", QUARANTINE_STORED, "rows_quarantined")))
    report = trips.join(quarantined, ["source_file", "source_month"], "full_outer").na.fill(0)
    (report.withColumnRenamed("source_file", "staged_file").coalesce(1)
     .write.mode("overwrite").parquet(wh.path("staged_report")))
    loaded = spark.read.parquet(wh.path("staged_report"))
    publish.record(spark, area, sorted(r[0] for r in loaded.select("source_month").distinct().collect()))
    for _ in publish.move_in(spark, wh, area):
        pass
    storage.delete(spark, area)
    return loaded
