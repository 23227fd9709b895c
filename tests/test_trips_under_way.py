"""Trips under way at once, counted second by second; trips made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from tripline.operators.rollups import trips_under_way

SCHEMA = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def test_peaks_equal_a_count_of_every_second(spark):
    rng, midnight = random.Random(3), dt.datetime(2012, 2, 28)
    at = lambda s: midnight + dt.timedelta(seconds=s)
    trips = [(s := rng.randrange(86_000, 87_000), s + rng.randrange(-50, 900)) for _ in range(80)]
    trips += [(100, 86_400 * 3), (86_400, 86_400), (86_400 * 2, 86_400 * 2 + 1), trips[0], trips[0]]
    under_way = defaultdict(Counter)
    for start, end in trips:
        for s in range(start, end):
            under_way[s // 86_400][s] += 1
    want = []
    for day, seconds in under_way.items():
        peak = max(seconds.values())
        want.append((at(day * 86_400), peak, at(min(s for s, n in seconds.items() if n == peak)), sum(seconds.values())))
    rows = [(at(a), at(b)) for a, b in trips]
    found = trips_under_way(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == sorted(want)
    assert trips_under_way(spark.createDataFrame([], SCHEMA)).count() == 0
