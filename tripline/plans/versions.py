"""Versions of a trip table: drop it and build it anew without disturbing its readers.

Every version is a warehouse of its own: trips, quarantine, aggregates and ledger. Small
pointer files, numbered upwards, name the versions in the order they were published; the
last one is the current table. A rebuild works in a new folder and becomes visible with one
rename, together with all that was derived from it. The dropped version is no longer found
by name, but its files stay, so DataFrames that read it go on working. A retention rule for
the folder can remove old versions later.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripline import config, storage
from tripline.plans.ingest import RawInputs, load_deliveries, stored_zone_index
from tripline.plans.warehouse import Warehouse


def _pointers(root: str) -> str:
    return f"{root}/_published"


def current_version(spark: SparkSession, root: str) -> Warehouse | None:
    """The warehouse published last, or None."""
    names = sorted(storage.list_dirs(spark, _pointers(root)))
    if not names:
        return None
    return Warehouse(spark.read.text(f"{_pointers(root)}/{names[-1]}/root").first()[0])


def publish(spark: SparkSession, root: str, wh: Warehouse) -> int:
    """Make ``wh`` the current version. Fails if another version was published meanwhile."""
    number = len(storage.list_dirs(spark, _pointers(root))) + 1
    prepared = f"{root}/_prepared/{uuid.uuid4().hex}"
    storage.write_text(spark, f"{prepared}/root", wh.root)
    storage.rename(spark, prepared, f"{_pointers(root)}/{number:08d}", new=True)
    return number


def rebuild(spark: SparkSession, root: str, raw: RawInputs, deliveries: DataFrame,
            service_zones=config.YELLOW_SERVICE_ZONES, chunk_days: int = config.CHUNK_DAYS) -> Warehouse:
    """Drop the current trip table and load every accepted file anew.

    Trips with coordinates may start and end in any outline of the given service zones. If the
    load stops, the earlier version stays current.
    """
    wh = Warehouse(f"{root}/{uuid.uuid4().hex}")
    index = stored_zone_index(spark, raw, wh, service_zones)
    load_deliveries(spark, raw, deliveries, wh, chunk_days, index=index)
    publish(spark, root, wh)
    return wh
