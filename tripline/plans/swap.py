"""Replace whole partition folders of a table with staged ones.

New content is first written in full to a staging folder. Then, for each
partition, the live folder is moved aside and the staged one moved in, and
the old folders are removed at the end. Readers never see a half-written
partition. The names to swap are written down before the first move. If a
run stops between the two moves of a partition, ``recover`` (called before
the table is next read for a load or a compaction) moves exactly these old
folders back, so the table always holds, per partition, either the old or
the new content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tripline import storage


def _area(swap_root: str, table_name: str) -> str:
    return f"{swap_root}/{table_name}"


def staging_folder(swap_root: str, table_name: str) -> tuple[str, str]:
    """A fresh (new, old) pair of folders for one swap of ``table_name``."""
    run = uuid.uuid4().hex[:12]
    base = f"{_area(swap_root, table_name)}/{run}"
    return f"{base}/new", f"{base}/old"


def recover(spark: SparkSession, table: str, swap_root: str, table_name: str) -> None:
    """Undo swaps of ``table`` that stopped between moving out and moving in."""
    area = _area(swap_root, table_name)
    for run in storage.list_dirs(spark, area):
        old, names = f"{area}/{run}/old", f"{area}/{run}/names"
        # Without the list no folder was moved yet. It is bounded by the table's partitions.
        for row in spark.read.text(names).collect() if storage.exists(spark, names) else ():
            if storage.exists(spark, f"{old}/{row[0]}") and not storage.exists(spark, f"{table}/{row[0]}"):
                storage.rename(spark, f"{old}/{row[0]}", f"{table}/{row[0]}")
        storage.delete(spark, f"{area}/{run}")


def swap_in(spark: SparkSession, table: str, new_root: str, old_root: str, names) -> None:
    """Move each staged ``new_root/name`` into ``table/name``, replacing the live folder.

    A name missing from ``new_root`` means the partition has no rows any
    more: its live folder is removed.
    """
    names = list(names)
    storage.write_text(spark, old_root.rsplit("/", 1)[0] + "/names", "\n".join(names))
    for name in names:
        live, new, old = f"{table}/{name}", f"{new_root}/{name}", f"{old_root}/{name}"
        if storage.exists(spark, live):
            storage.rename(spark, live, old)
        if storage.exists(spark, new):
            storage.rename(spark, new, live)
    storage.delete(spark, old_root.rsplit("/", 1)[0])
