"""Grid cells that keep only the edges they need place points like the whole outline does."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tripline.functions import geo
from tripline.operators import zones
from tripline.sources import tables


def _star(rng, x, y, radius, corners):
    """A closed ring around (x, y) with corners at uneven distances."""
    turns = sorted(rng.random() for _ in range(corners))
    return [[x + math.cos(2 * math.pi * t) * r, y + math.sin(2 * math.pi * t) * r]
            for t in turns for r in [radius * rng.uniform(0.5, 1)]]


def _matches(points, edges_per_zone):
    return sorted((r.px, r.py, r.OBJECTID) for r in points.join(F.broadcast(edges_per_zone)).where(
        geo.contains("edges", "nparts", "px", "py")).select("px", "py", "OBJECTID").collect())


def _compare(spark, outlines, points):
    boxed = outlines.select("*", *zones.outline_box())
    whole = boxed.select("OBJECTID", F.size("outline").alias("nparts"), zones.outline_edges(F.col("outline")).alias("edges"))
    index = zones.build_zone_index(boxed)
    placed = zones.match_points(points, "px", "py", index, object_col="OBJECTID")
    assert sorted(map(tuple, placed.select("px", "py", "OBJECTID").collect())) == _matches(points, whole)
    assert placed.count() > 50
    return index, whole


def test_made_up_outlines_with_holes_islands_and_borders_on_cell_lines(spark):
    rng = random.Random(5)
    rows = []
    for i in range(12):
        x, y = rng.uniform(-74.03, -73.97), rng.uniform(40.7, 40.74)
        rows.append((i, i, [[_star(rng, x, y, 0.03, 40), _star(rng, x, y, 0.012, 9)],
                            [_star(rng, x, y, 0.004, 5)], [_star(rng, x + 0.05, y, 0.001, 3)]]))
    # A square whose sides run along the lines between cells.
    rows.append((99, 99, [[[[-74.02, 40.70], [-73.99, 40.70], [-73.99, 40.73], [-74.02, 40.73]]]]))
    corners = [tuple(p) for r in rows for part in r[2] for ring in part for p in ring]
    points = corners + [(-74.0, 40.70), (-74.02, 40.715), (-73.99, 40.715), (-74.005, 40.73)]
    # Points level with a corner are where counting crossings goes wrong first.
    points += [(rng.uniform(-74.07, -73.9), rng.choice(corners)[1]) for _ in range(300)]
    points += [(rng.uniform(-74.07, -73.9), rng.uniform(40.66, 40.78)) for _ in range(1500)]
    _compare(spark, spark.createDataFrame(rows, "OBJECTID int, LocationID int, outline array<array<array<array<double>>>>"),
             spark.createDataFrame(sorted(set(points)), "px double, py double"))


@pytest.mark.parametrize("table", [tables.ZONE_SHAPES, tables.REVISED_SHAPES])
def test_zone_maps_need_fewer_edges_per_point(spark, sf0001, table):
    outlines = zones.outlines_in_degrees(tables.read_table(spark, sf0001, table)).select("OBJECTID", "LocationID", "outline")
    points = tables.read_table(spark, sf0001, tables.TRIPS_2010).select(
        F.col("pickup_longitude").alias("px"), F.col("pickup_latitude").alias("py")).where("px < 0 AND py > 0").distinct()
    index, whole = _compare(spark, outlines, points)
    per_cell = index.cells.agg(F.avg(F.size("edges"))).first()[0]
    assert per_cell < whole.agg(F.avg(F.size("edges"))).first()[0] / 4
