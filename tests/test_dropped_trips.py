"""The account of dropped trips on rows whose fate is known; all rows are made up for the test."""

from __future__ import annotations

from tripline.operators import drops, zones

from conftest import (LOG_SCHEMA, LOOKUP_SCHEMA, MODERN_SCHEMA, PRE_2011_SCHEMA, SHAPES_SCHEMA, small_lookup_rows,
                      small_shapes_rows, ts)

FILE = "raw/Post2011/yellow_tripdata_2011-01.parquet"
OLD = "raw/Pre2011/yellow_tripdata_2009-05.parquet"


def test_each_row_has_its_first_failure(spark):
    noon, late = ts("2011-01-05 12:00:00"), ts("2030-01-01 00:00:00")
    modern = [  # pickup, dropoff, passengers, pickup zone, dropoff zone
        (noon, noon, 1.0, 1, 2), (noon, noon, 1.0, 1, 2), (late, None, None, None, None), (noon, None, None, None, None),
        (noon, noon, 1.0, 264, 2), (noon, noon, 1.0, 77, 2), (noon, None, None, 1, 265), (noon, noon, 1.0, 1, None),
        (noon, None, 1.0, 1, 2), (noon, noon, float("nan"), 1, 2)]
    modern = [(1, a, b, p, 1.0, pu, do, 1.0, FILE) for a, b, p, pu, do in modern]
    modern += [(1, noon, noon, 1.0, 1.0, 1, 2, 1.0, "raw/Elsewhere/yellow_tripdata_2011-01.parquet")]
    shapes, lookup = (spark.createDataFrame(*t) for t in (
        (small_shapes_rows(), SHAPES_SCHEMA), (small_lookup_rows(), LOOKUP_SCHEMA)))
    index = zones.build_zone_index(zones.prepare_zones(shapes, lookup))
    box = index.cells.where("LocationID = 1").first()
    inside = ((box.min_lon + box.max_lon) / 2, (box.min_lat + box.max_lat) / 2)
    border = (box.edges[1].x1, (box.edges[1].y1 + box.edges[1].y2) / 2)  # also of zone 2
    nowhere, good, bad = (0.0, 0.0), "2009-05-01 10:00:00", "2010-02-30 25:61:00"
    old = [(good, good, 1, inside, inside), (good, good, 1, border, border), (bad, good, 1, inside, inside),
           (good, good, 1, nowhere, nowhere), (good, good, 1, (None, 1.0), inside), (good, good, 1, (float("nan"), 1.0), inside),
           (good, good, 1, inside, nowhere), (good, bad, 1, inside, inside), (good, good, None, inside, inside)]
    old = [(a, b, p, 1.0, *start, *end, 1.0, OLD) for a, b, p, start, end in old]
    log = [(i, path, noon, 1) for i, path in enumerate([FILE, OLD, OLD, modern[-1][-1]])]
    found = drops.explain_dropped(
        spark.createDataFrame(modern, MODERN_SCHEMA), spark.createDataFrame(old, PRE_2011_SCHEMA["yellow_trips_2009"]),
        spark.createDataFrame([], PRE_2011_SCHEMA["yellow_trips_2010"]), spark.createDataFrame(log, LOG_SCHEMA), lookup, index)
    assert sorted(map(tuple, found.collect())) == sorted([
        (FILE, "loaded", 2), (FILE, "pickup_time", 1), (FILE, "pickup_zone", 3), (FILE, "dropoff_zone", 2),
        (FILE, "incomplete", 2), ("raw/Elsewhere/yellow_tripdata_2011-01.parquet", "file_rejected", 1),
        (OLD, "loaded", 2), (OLD, "pickup_time", 1), (OLD, "pickup_zone", 3), (OLD, "dropoff_zone", 1),
        (OLD, "incomplete", 2)])
