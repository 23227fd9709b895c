"""Publish prepared source months one after another, each with its own share of the daily aggregates.

``prepare`` writes everything a set of source months brings to a folder of the run: trips,
quarantined rows, ledger entries, and per source month the mergeable parts of the daily summary
and of the distance sketches. Those parts are computed from that month's trips alone. ``record``
then writes down the folders to move, which decides the load: a run that stops later is completed
by the next one (``finish``), a run that stopped earlier leaves no trace. ``move_in`` moves the
months in, in the given order, without another Spark job.

Readers of the aggregates merge the parts of all months (``warehouse.read_summary``), so days that
a reloaded month no longer fills lose its share, and days it never touched stay as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import config, storage
from tripline.operators.quantiles import daily_trip_sketches
from tripline.operators.rollups import daily_summary_parts
from tripline.plans.warehouse import TRIP_STORED, Warehouse, read_or_empty
from tripline.session import run_together

TABLES = ("trips", "quarantine", "summary", "sketches")


def new_area(wh: Warehouse) -> str:
    """A folder of its own for one run."""
    return f"{wh.path('_publish')}/{uuid.uuid4().hex[:12]}"


def write_aggregates(trips: DataFrame, folder: str, sketch_k: int = config.SKETCH_K) -> None:
    """Write the aggregate parts of each source month among ``trips`` below ``folder``.

    Two column-pruned scans, one per table: a single one would need a large sketch per zone and day.
    """
    def write(parts: DataFrame, table: str) -> None:
        parts.hint("rebalance", "source_month").write.partitionBy("source_month").parquet(f"{folder}/{table}")

    run_together(lambda: write(daily_summary_parts(trips, "source_month"), "summary"),
                 lambda: write(daily_trip_sketches(trips, "source_month", k=sketch_k), "sketches"))


def prepare(spark: SparkSession, area: str, rows: DataFrame, ledger: DataFrame | None = None) -> None:
    """Write ``rows`` (the stored columns, with ``trip_key`` or ``trip_number``, and ``reason``) and what is derived from them to ``area``.

    Each task writes a file per leaf it has rows of, so the caller brings a leaf's rows together.
    """
    table = F.when(F.col("reason").isNull(), "trips").otherwise("quarantine")
    keys = ("stored_in", "source_month", "chunk_start")
    (rows.withColumn("stored_in", table).write
     .option("maxRecordsPerFile", config.TRIP_ROWS_PER_FILE).partitionBy(*keys).parquet(f"{area}/rows"))
    for name in ("trips", "quarantine"):
        if storage.exists(spark, f"{area}/rows/stored_in={name}"):
            storage.rename(spark, f"{area}/rows/stored_in={name}", f"{area}/{name}")
    steps = [lambda: write_aggregates(read_or_empty(spark, f"{area}/trips", TRIP_STORED), area)]
    if ledger is not None:
        steps.append(lambda: ledger.coalesce(1).write.partitionBy("source_month", "batch_id").parquet(f"{area}/ledger"))
    run_together(*steps)


def record(spark: SparkSession, area: str, months, batch_id: str | None = None, tables=TABLES) -> None:
    """Write down which folders to move in, month by month; a month's ledger entry comes last.

    A month without rows for a table gets an empty folder, which replaces its earlier rows.
    """
    names = []
    written = {f"{table}/{child}" for table in tables for child in storage.list_dirs(spark, f"{area}/{table}")}
    for month in months:
        own = [f"{table}/source_month={month}" for table in tables]
        for name in own:
            if name not in written:
                storage.make_folder(spark, f"{area}/{name}")
        names += own + ([f"ledger/source_month={month}/batch_id={batch_id}"] if batch_id else [])
    storage.write_text(spark, f"{area}/unfinished_names", "\n".join(names))
    storage.rename(spark, f"{area}/unfinished_names", f"{area}/names")


def move_in(spark: SparkSession, wh: Warehouse, area: str) -> Iterator[str]:
    """Replace the live folders by those recorded in ``area``; yields each month when it is complete.

    What was moved already is no longer in ``area``, so a stopped run can simply be repeated.
    Replaced folders are kept below ``_replaced``, where a retention rule can remove them later.
    """
    # One name per table and source month. A text file this small is one partition, in order.
    names = [r[0] for r in spark.read.text(f"{area}/names").collect()]
    months = [name.split("source_month=")[1].split("/")[0] for name in names]
    folders = sorted({name.rsplit("/", 1)[0] for name in names})
    # Only this run moves folders, so one listing per table tells what is there.
    staged, present = ({f"{folder}/{child}" for folder in folders for child in storage.list_dirs(spark, f"{root}/{folder}")}
                       for root in (area, wh.root))
    for i, name in enumerate(names):
        new, live = f"{area}/{name}", wh.path(name)
        if name in staged:
            if name in present:
                storage.rename(spark, live, f"{wh.path('_replaced')}/{area.rsplit('/', 1)[1]}/{name}")
            storage.rename(spark, new, live)
        if months[i] != (months + [None])[i + 1]:
            yield months[i]
    storage.write_text(spark, f"{area}/done", "")


def finish(spark: SparkSession, wh: Warehouse) -> None:
    """Complete the loads that stopped after ``record``. What others prepared is left where it is."""
    root = wh.path("_publish")
    for run in storage.list_dirs(spark, root):
        area = f"{root}/{run}"
        if storage.exists(spark, f"{area}/names") and not storage.exists(spark, f"{area}/done"):
            for _ in move_in(spark, wh, area):
                pass
