"""Dropping and rebuilding a trip table under its readers."""

from __future__ import annotations

import pytest

from tripline.plans import ingest, versions
from tripline.plans.warehouse import read_ledger, read_quarantine, read_summary, read_trips
from tripline.sources import tables

from test_ingest import bag, write_raw


def test_rebuild_with_more_zones_leaves_readers_alone(spark, scratch):
    folder = write_raw(spark, f"{scratch}/raw")
    raw = ingest.RawInputs.from_folder(spark, folder)
    log = tables.read_table(spark, folder, tables.TRIP_FILES)
    root = f"{scratch}/trips"
    assert versions.current_version(spark, root) is None
    first = versions.rebuild(spark, root, raw, log, ["Yellow Zone"])
    assert versions.current_version(spark, root) == first
    old = read_trips(spark, first)
    before = bag(old)
    # Without a zone for coordinates only the trips from 2011 on are left.
    second = versions.rebuild(spark, root, raw, log, ["Airports"])
    assert versions.current_version(spark, root) == second != first
    assert bag(old) == before  # a DataFrame of the dropped version still reads it
    now = bag(read_trips(spark, second))
    assert now and all(before[row] >= n for row, n in now.items()) and now != before
    months = {r.source_month for r in read_trips(spark, second).collect()}
    assert months == {"2011-01", "2011-02"}
    for read in (read_summary, read_quarantine, read_ledger):
        assert read(spark, second).count() > 0
    assert sum(r.num_trips for r in read_summary(spark, second).collect()) == sum(now.values())


def test_two_rebuilds_at_once_do_not_overwrite_each_other(spark, scratch, monkeypatch):
    one, two = (versions.Warehouse(f"{scratch}/{name}") for name in "ab")
    versions.publish(spark, scratch, one)
    monkeypatch.setattr(versions.storage, "list_dirs", lambda *_: [])  # as seen before the first was published
    with pytest.raises(OSError, match="exists"):
        versions.publish(spark, scratch, two)
    monkeypatch.undo()
    assert versions.current_version(spark, scratch) == one
