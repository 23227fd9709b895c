"""The grid-indexed spatial join equals a brute-force point-in-polygon over all outlines."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from tripline import jobs
from tripline.operators import filters
from tripline.sources import tables

TOL = 1e-9


def _on_segment(px, py, x1, y1, x2, y2):
    if not (min(x1, x2) - TOL <= px <= max(x1, x2) + TOL and min(y1, y2) - TOL <= py <= max(y1, y2) + TOL):
        return False
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return abs(cross) <= TOL * math.hypot(x2 - x1, y2 - y1)


def _contains(parts, px, py):
    for rings in parts.values():
        crossings = 0
        for ring in rings.values():
            pts = [ring[k] for k in sorted(ring)]
            for (x1, y1), (x2, y2) in zip(pts, pts[1:] + pts[:1]):
                if _on_segment(px, py, x1, y1, x2, y2):
                    return True
                if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                    crossings += 1
        if crossings % 2 == 1:
            return True
    return False


def test_pickups_match_brute_force(spark, sf0001):
    lookup = tables.read_table(spark, sf0001, tables.ZONE_LOOKUP)
    yellow = {r.LocationID for r in filters.filter_service_zone(lookup).collect()}
    outlines = defaultdict(lambda: defaultdict(lambda: defaultdict(dict)))
    location_of = {}
    for v in jobs.reproject_zone_shapes(spark, sf0001).collect():
        if v.LocationID in yellow:
            outlines[v.OBJECTID][v.part][v.ring][v.vertex] = (v.lon, v.lat)
            location_of[v.OBJECTID] = v.LocationID
    trips = tables.read_table(spark, sf0001, tables.TRIPS_2010).select(
        "pickup_longitude", "pickup_latitude").collect()
    want = Counter()
    for t in trips:
        x, y = t.pickup_longitude, t.pickup_latitude
        if x is None or y is None or math.isnan(x) or math.isnan(y):
            continue
        for oid, parts in outlines.items():
            if _contains(parts, x, y):
                want[(x, y, oid, location_of[oid])] += 1
    got = Counter((r.pickup_longitude, r.pickup_latitude, r.OBJECTID, r.LocationID)
                  for r in jobs.spatial_join_pickups(spark, sf0001).collect())
    assert sum(want.values()) > 100
    assert got == want
