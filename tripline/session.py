"""Session settings and the shared work folder of the jobs."""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import config

# Settings every job relies on: UTC so that no time-zone shift can leak into
# wall-clock timestamps, AQE for runtime re-planning and skew splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # The driver lists up to so many partition folders itself; a job for a few hundred costs more.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
}


def build_session(master: str = "local[*]", app_name: str = "tripline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def run_together(*steps: Callable) -> list:
    """Results of independent steps whose Spark jobs share the cluster; all end before an error is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(step)) for step in steps]
    return [step.result() for step in running]


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it so that any executor can
    read them after a loss. A session without the setting cannot run the
    stateful jobs; tests set it explicitly.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; the stateful jobs need a shared folder")
    return folder.rstrip("/")


def warehouse_for(spark: SparkSession, data_dir: str, job: str = "main") -> str:
    """Folder holding the tables built from the raw tables in ``data_dir``.

    One folder per session and input folder, so that jobs in one session
    reuse the trip table another job already loaded, while jobs that change
    a table (compaction, reloads, streams) get a folder of their own.
    """
    slug = re.sub(r"[^A-Za-z0-9]+", "_", data_dir.strip("/")).strip("_")[-80:]
    app = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/tripline/{app}/{slug}/{job}"


def broadcast_if_small(df: DataFrame, limit: int = config.BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring the size of its rows.

    Dimension tables (zones, the delivery log) are small by nature, but their
    size is verified rather than assumed; above the limit the join falls back
    to a shuffle join and AQE decides at run time. Rows are measured as JSON
    text, which is longer than their stored form.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= limit:
        return F.broadcast(df)
    return df
