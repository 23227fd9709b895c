"""Load delivered trip files into the time-partitioned trip table, exactly once.

The unit of loading is a source month: the accepted files of one
'YYYY-MM'. A month is (re)loaded when one of its paths has a delivery the
ledger does not hold. One run loads all pending months together as one set
of Spark jobs:

1. load the location dimension (fails on a NULL or repeated id);
2. classify the delivery log, report rejected paths;
3. anti-join the ledger to find pending months;
4. normalize their rows from all three layouts, drop incomplete rows, tag
   unknown zone ids, attach ``inserted_at`` (the path's first delivery) and
   the number that a stable ``trip_key`` is made from; write them, their months' daily aggregates and the
   ledger entries to a folder of the run;
5. publish the months one at a time in order of first delivery, each with its
   aggregates and its ledger entry (``tripline.plans.publish``).

A stop during step 4 leaves the tables as they were, and the months are
loaded again. A stop during step 5 is completed by the next run, before it
looks for pending months. Running again with no new delivery changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline import config, storage
from tripline.functions.timefn import chunk_start
from tripline.operators.export import trip_content, trip_key
from tripline.operators.filters import drop_incomplete
from tripline.operators.normalize import normalize_all, source_month
from tripline.operators.quality import check_location_key, location_violations, tag_unknown_zones
from tripline.operators.zones import ZoneIndex, build_zone_index, prepare_zones
from tripline.plans import publish, swap
from tripline.plans.warehouse import LEDGER, Warehouse, month_filter, read_ledger
from tripline.schemas import CANONICAL_NAMES, LOCATION
from tripline.sources import tables
from tripline.sources.delivery import discover_trip_files
from tripline.sources.layouts import LAYOUT_2009, LAYOUT_2010, MODERN_LAYOUT, Layout
from tripline.session import broadcast_if_small, run_together


log = logging.getLogger(__name__)


@contextmanager
def _step(name: str):
    started = time.monotonic()
    yield
    log.info("load step %s took %.2f s", name, time.monotonic() - started)


@dataclass
class RawInputs:
    """The raw tables a load reads."""

    modern: DataFrame
    trips_2009: DataFrame
    trips_2010: DataFrame
    lookup: DataFrame
    shapes: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "RawInputs":
        names = (tables.MODERN, tables.TRIPS_2009, tables.TRIPS_2010, tables.ZONE_LOOKUP,
                 tables.ZONE_SHAPES)
        return cls(*[tables.read_table(spark, data_dir, name) for name in names])


class LoadInterrupted(RuntimeError):
    """Raised by ``load_deliveries(stop_after=...)`` to rehearse a stop at a given step."""


STEPS = ("prepare", "record", "first month")


@dataclass
class LoadResult:
    batch_id: str | None
    months: list
    paths: int


def load_location(spark: SparkSession, lookup: DataFrame, wh: Warehouse) -> DataFrame:
    """Write the location dimension from the lookup after checking its key.

    Texts are kept exactly as stored; LocationID becomes int. The table is
    replaced on every call.
    """
    check_location_key(lookup)
    location = lookup.select(F.col("LocationID").cast("int").alias("LocationID"),
                             "Borough", "Zone", "service_zone")
    location.coalesce(1).write.mode("overwrite").parquet(wh.location)
    # Texts over the length limit are kept whole and reported next to the table.
    location_violations(lookup).coalesce(1).write.mode("overwrite").parquet(wh.path("location_report"))
    return spark.read.schema(LOCATION).parquet(wh.location)


def with_trip_keys(rows: DataFrame, dealt_by=()) -> DataFrame:
    """Add ``trip_number``, a trip's number among equal trips, and ``trip_key``: a hash of it, the source month and the values.

    Neither the order of a file's rows nor rows that a corrected file adds or
    drops change the key of another trip. Equal trips are numbered among
    themselves only, so no task holds more than they are. Those of the file that came first
    have the lower numbers, so keys don't move between files when a month is loaded again.
    ``dealt_by`` names columns that equal trips share and by which the rows are partitioned already:
    they are numbered where they are, without another shuffle.
    """
    same = dict.fromkeys((*dealt_by, "source_month", "pickup_datetime", *CANONICAL_NAMES))
    number = F.row_number().over(Window.partitionBy(*same).orderBy("inserted_at", "source_file"))
    return rows.withColumn("trip_number", number).withColumn("trip_key", trip_key(trip_content(), "trip_number"))


def _month_slices(files: DataFrame, slice_rows: int) -> F.Column:
    """In how many slices the source month of a row is dealt, from its number of raw rows."""
    counts = files.groupBy(source_month("source_file").alias("month")).count().where(F.col("count") > slice_rows)
    large = {r["month"]: -(-r["count"] // slice_rows) for r in counts.collect()}  # at most one row per month
    if not large:
        return F.lit(1)
    slices = F.create_map(*(F.lit(v) for item in large.items() for v in item))
    return F.coalesce(F.try_element_at(slices, F.col("source_month")), F.lit(1))


def cleaned_rows(raw: RawInputs, paths: dict[str, list[str]], index: ZoneIndex, location: DataFrame,
                 month_paths: DataFrame, chunk_days: int = config.CHUNK_DAYS,
                 slice_rows: int = config.TRIP_ROWS_PER_FILE) -> DataFrame:
    """Normalized, complete rows of the given paths (by layout) with reason, inserted_at and keys.

    Trips are shuffled once, by the leaf that they are stored in; that also brings equal trips
    together. The leaves of a month with more than ``slice_rows`` rows are dealt to several tasks.
    """
    def only(df: DataFrame, layout: Layout) -> DataFrame:
        # Without paths the filter is constant, and the optimizer drops the layout's scan and joins.
        return df.where(F.col("source_file").isin(paths.get(layout.name, [])))

    layouts = (only(raw.modern, MODERN_LAYOUT), only(raw.trips_2009, LAYOUT_2009), only(raw.trips_2010, LAYOUT_2010))
    modern, older, old = (df.select("source_file") for df in layouts)
    slices = _month_slices(modern.unionByName(older).unionByName(old), slice_rows)
    rows = normalize_all(*layouts, index, keep=("source_file",))
    rows = drop_incomplete(rows)
    stamped = rows.join(broadcast_if_small(month_paths.select(
        F.col("path").alias("source_file"), "inserted_at")), "source_file")
    tagged = tag_unknown_zones(stamped, location)
    part = F.pmod(F.xxhash64("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"), slices)
    leaf = ("source_month", "chunk_start", "_slice")
    dealt = (tagged.withColumn("chunk_start", chunk_start("pickup_datetime", chunk_days))
             .withColumn("_slice", part).repartition(*leaf))
    return with_trip_keys(dealt, leaf).select(
        *CANONICAL_NAMES, "inserted_at", "trip_key", "trip_number", "reason", "source_file", "source_month", "chunk_start")


def pending_sources(spark: SparkSession, deliveries: DataFrame, wh: Warehouse, force_paths=()):
    """Accepted paths of months that have a delivery not yet in the ledger.

    Returns (months, month_paths) where month_paths has path, layout,
    source_month, delivery_id and inserted_at (the first delivery of the
    path, kept from the ledger across reloads).
    """
    found = discover_trip_files(deliveries)
    accepted = found.where(F.col("status") == "accepted")
    ledger = read_ledger(spark, wh)
    pending = accepted.join(
        ledger.select("path", F.col("delivery_id").alias("latest_delivery_id")),
        ["path", "latest_delivery_id"], "left_anti")
    if force_paths:
        pending = pending.unionByName(accepted.where(F.col("path").isin(list(force_paths))))
    months = sorted(r["source_month"] for r in pending.select("source_month").distinct().collect())
    if not months:
        return months, None
    known = (ledger.where(month_filter(months)).groupBy("path")
             .agg(F.min("first_delivered_at").alias("ledger_first"),
                  F.max_by("delivery_id", "loaded_at").alias("ledger_delivery"),
                  F.first("layout").alias("ledger_layout"),
                  F.first("source_month").alias("ledger_month")))
    current = accepted.where(month_filter(months)).select(
        "path", "source_month", "layout", F.col("latest_delivery_id").alias("delivery_id"),
        F.col("first_delivered_at"))
    month_paths = current.join(known, "path", "full_outer").select(
        "path",
        F.coalesce("source_month", "ledger_month").alias("source_month"),
        F.coalesce("layout", "ledger_layout").alias("layout"),
        F.coalesce("delivery_id", "ledger_delivery").alias("delivery_id"),
        F.least("first_delivered_at", "ledger_first").alias("inserted_at"))
    return months, month_paths


def stored_zone_index(spark: SparkSession, raw: RawInputs, wh: Warehouse,
                      service_zones=config.YELLOW_SERVICE_ZONES) -> ZoneIndex:
    """The zone index, written once so that the joins of one or more loads read it instead of building it anew."""
    built = build_zone_index(prepare_zones(raw.shapes, raw.lookup, service_zones))
    path = wh.path(f"zone_index/{uuid.uuid4().hex[:12]}")
    built.cells.write.parquet(path)
    return ZoneIndex(broadcast_if_small(spark.read.parquet(path)), built.cell_degrees)


def load_deliveries(spark: SparkSession, raw: RawInputs, deliveries: DataFrame, wh: Warehouse,
                    chunk_days: int = config.CHUNK_DAYS, index: ZoneIndex | None = None,
                    force_paths=(), stop_after: str | None = None,
                    rejected_mode: str = "overwrite") -> LoadResult:
    """Load every month with an unloaded delivery among ``deliveries`` (see module doc).

    ``force_paths`` reloads the months of these accepted paths even when the
    ledger holds their delivery (a corrected file). ``stop_after`` names a
    step of ``STEPS`` after which the run stops with ``LoadInterrupted``,
    to rehearse restarts. ``rejected_mode`` 'append' keeps earlier rejected
    paths, as a stream of delivery batches needs.
    """
    def checkpoint(step: str) -> None:
        if stop_after == step:
            raise LoadInterrupted(f"load stopped after step {step}")

    with _step("pending"):
        swap.recover(spark, wh.trips, wh.path("_swap"), "trips")
        publish.finish(spark, wh)
        months, month_paths = pending_sources(spark, deliveries, wh, force_paths)
    if not months and rejected_mode == "overwrite" and storage.is_table(spark, wh.location):
        return LoadResult(None, [], 0)
    found = discover_trip_files(deliveries)
    rejected = found.where(F.col("status") == "rejected").select("path", "reason", "last_delivered_at")
    with _step("location"):
        location, _ = run_together(
            lambda: load_location(spark, raw.lookup, wh),
            lambda: rejected.coalesce(1).write.mode(rejected_mode).parquet(wh.rejected))
    if not months:
        return LoadResult(None, [], 0)

    batch_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S") + "-" + uuid.uuid4().hex[:8]
    # Small driver-side list: one entry per delivered path of the pending months.
    paths_info = month_paths.collect()
    paths: dict[str, list[str]] = {}
    for row in paths_info:
        paths.setdefault(row["layout"], []).append(row["path"])
    if index is None:
        index = stored_zone_index(spark, raw, wh)

    # 4. write all that the months bring; nothing is visible yet.
    area = publish.new_area(wh)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ledger = spark.createDataFrame([(r["path"], r["delivery_id"], r["source_month"], r["layout"], r["inserted_at"],
                                     batch_id, now) for r in paths_info], LEDGER)
    with _step("prepare"):
        known_paths = spark.createDataFrame(paths_info, month_paths.schema)
        rows = cleaned_rows(raw, paths, index, location, known_paths, chunk_days)
        publish.prepare(spark, area, rows.drop("trip_key"), ledger)  # readers make the keys from the numbers
    checkpoint("prepare")

    # 5. one month after another, in order of first delivery.
    first_seen: dict[str, dt.datetime] = {}
    for row in paths_info:
        month = row["source_month"]
        first_seen[month] = min(first_seen.get(month, row["inserted_at"]), row["inserted_at"])
    with _step("publish"):
        publish.record(spark, area, sorted(months, key=lambda m: (first_seen[m], m)), batch_id)
        checkpoint("record")
        for _ in publish.move_in(spark, wh, area):
            checkpoint("first month")
    storage.delete(spark, area)
    return LoadResult(batch_id, months, len(paths_info))


def load_in_delivery_order(spark: SparkSession, raw: RawInputs, log: DataFrame, wh: Warehouse,
                           period: str = "year", chunk_days: int = config.CHUNK_DAYS) -> list[LoadResult]:
    """Replay the delivery log in order of delivery, one load per ``period`` of deliveries.

    Each load sees the log up to the end of its period, so late files,
    stray dates and corrected re-deliveries arrive in their historical order.
    """
    unit = {"year": "yyyy", "month": "yyyy-MM"}[period]
    cuts = sorted(r["p"] for r in log.select(F.date_format("delivered_at", unit).alias("p"))
                  .distinct().collect())
    index = stored_zone_index(spark, raw, wh)
    results = []
    for cut in cuts:
        upto = log.where(F.date_format("delivered_at", unit) <= cut)
        results.append(load_deliveries(spark, raw, upto, wh, chunk_days, index=index))
    return results
