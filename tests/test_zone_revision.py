"""Comparison of zone maps in SQL, against a plain point-in-polygon test."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripline import jobs
from tripline.functions import geo
from tripline.operators import zones
from tripline.operators.zone_revision import zone_revision_impact
from tripline.sources import tables

from test_spatial_brute_force import _contains

ENDS = {tables.TRIPS_2009: (("Start_Lon", "Start_Lat"), ("End_Lon", "End_Lat")),
        tables.TRIPS_2010: (("pickup_longitude", "pickup_latitude"), ("dropoff_longitude", "dropoff_latitude"))}


def plain_impact(spark, folder):
    maps = []
    for name in (tables.ZONE_SHAPES, tables.REVISED_SHAPES):
        outlines = defaultdict(lambda: defaultdict(lambda: defaultdict(dict)))
        for v in zones.reproject_vertices(tables.read_table(spark, folder, name)).collect():
            outlines[v.LocationID, v.OBJECTID][v.part][v.ring][v.vertex] = (v.lon, v.lat)
        maps.append(outlines)
    found = Counter()
    for table, ends in ENDS.items():
        for row in tables.read_table(spark, folder, table).collect():
            for end, (lon, lat) in zip(("pickup", "dropoff"), ends, strict=True):
                x, y = row[lon], row[lat]
                real = x is not None and y is not None and not math.isnan(x) and not math.isnan(y)
                ids = [{zone for (zone, _), parts in outlines.items() if real and _contains(parts, x, y)} or {None}
                       for outlines in maps]
                found.update((end, a, b) for a in ids[0] for b in ids[1])
    return found


def test_given_maps(spark, sf0001):
    got = {(r.trip_end, r.LocationID, r.revised_LocationID): r.num_trips
           for r in jobs.zone_revision_impact(spark, sf0001).collect()}
    assert got == plain_impact(spark, sf0001)


def test_islands_in_holes_and_repeated_ids(spark, scratch):
    """A square ring around an island, in a made-up map near the projection's origin."""
    square = lambda a, b: f"({a} {a}, {b} {a}, {b} {b}, {a} {b}, {a} {a})"
    at = 984250
    ring, island = f"({square(at, at + 900)}, {square(at + 300, at + 600)})", f"({square(at + 400, at + 500)})"
    now = [(1, 7, f"POLYGON {ring}"), (2, 7, f"POLYGON (({at} {at}, {at + 100} {at}, {at} {at + 100}, {at} {at}))")]
    revised = [(1, 8, f"MULTIPOLYGON ({ring}, {island})")]
    for view, rows in (("zone_shapes", now), ("zone_shapes_revised", revised)):
        spark.createDataFrame(rows, "OBJECTID bigint, LocationID bigint, wkt string").createOrReplaceTempView(view)
    points = [at + 20, at + 450, at + 350, at + 300, at - 99]  # in both outlines of 7, island, gap, hole's border, outside
    degrees = [tuple(spark.range(1).select(*geo.unproject(F.lit(float(p)), F.lit(float(p)))).first()) for p in points]
    (spark.createDataFrame([(*p, *p) for p in [*degrees, degrees[0]]] + [(None, 1.0, math.nan, 1.0)],
                           "Start_Lon double, Start_Lat double, End_Lon double, End_Lat double")
     .createOrReplaceTempView("yellow_trips_2009"))
    (spark.createDataFrame([], "pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
                               "dropoff_latitude double").createOrReplaceTempView("yellow_trips_2010"))
    got = {tuple(r) for r in zone_revision_impact(spark).collect()}
    assert got == {(end, *row) for end in ("pickup", "dropoff") for row in (
        (7, 8, 3), (None, 8, 1), (None, None, 3))}


def test_sql_functions_equal_the_columns(spark, sf0001):
    geo.register_sql_functions(spark)
    shapes = tables.read_table(spark, sf0001, tables.REVISED_SHAPES)
    shapes.createOrReplaceTempView("shapes")
    found = spark.sql("""
        SELECT OBJECTID, st_astext(st_transform(st_geomfromtext(wkt))) AS wkt,
               st_flipcoordinates(st_flipcoordinates(st_geomfromtext(wkt))) = st_geomfromtext(wkt) AS same,
               st_flipcoordinates(st_geomfromtext(wkt))[0][0][0][0] = st_geomfromtext(wkt)[0][0][0][1] AS swapped,
               st_intersects(st_geomfromtext(wkt), st_point(st_geomfromtext(wkt)[0][0][0][0], st_geomfromtext(wkt)[0][0][0][1])) AS corner,
               st_intersects(st_geomfromtext(wkt), st_point(0, 0)) AS far FROM shapes""").collect()
    numbers = lambda text: [float(n) for n in text.translate(str.maketrans("(),", "   ", "POLYGNMUTI")).split()]
    want = {r.OBJECTID: r.wkt for r in zones.zone_shapes_to_wkt(shapes).collect()}
    for r in found:
        assert numbers(r.wkt) == pytest.approx(numbers(want[r.OBJECTID]), abs=1e-12)
        assert r.wkt.count("(") == want[r.OBJECTID].count("(") or r.wkt.startswith("POLYGON")
        assert r.same and r.swapped and r.corner and not r.far
    assert spark.sql("SELECT st_geomfromtext('POINT (1 2)') AS g").first().g is None
