"""Demand series and trip durations against plain counts; rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from tripline.operators.quantiles import daily_trip_sketches, durations_by_horizon
from tripline.operators.rollups import demand_trend

FIRST = dt.datetime(2012, 1, 20)


def test_demand_series_has_no_gaps_and_skips_undelivered_months(spark):
    rng = random.Random(2)
    day = lambda i: FIRST + dt.timedelta(days=i)
    counts = {(zone, day(i)): rng.randrange(1, 50) for zone, start in ((1, 0), (2, 30)) for i in range(start, 420)
              if rng.random() < 0.6 or i == start}
    counts[(3, day(425))] = 7  # A zone with a single day, the last of all.
    missing = {"2012-03", "2012-04"}
    found = demand_trend(spark.createDataFrame([(z, d, n) for (z, d), n in counts.items()],
                                               "PULocationID int, day timestamp_ntz, num_trips bigint"),
                         spark.createDataFrame([(m,) for m in missing], "source_month string")).collect()
    want = {}
    for zone in (1, 2, 3):
        at = min(d for z, d in counts if z == zone)
        while at <= day(425):
            window = [at - dt.timedelta(days=k) for k in range(28)]
            used = [counts.get((zone, d), 0) for d in window
                    if (zone, d) in want or d == at if d.strftime("%Y-%m") not in missing]
            before = want.get((zone, at - dt.timedelta(days=364)))
            want[zone, at] = (counts.get((zone, at), 0), at.strftime("%Y-%m") not in missing,
                              sum(used) / len(used) if used else None, before and before[2])
            at += dt.timedelta(days=1)
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == want and len(found) == len(want)
    empty = spark.createDataFrame([], "PULocationID int, day timestamp_ntz, num_trips bigint")
    assert demand_trend(empty, spark.createDataFrame([], "source_month string")).count() == 0


def test_durations_are_within_the_rank_bound(spark):
    rng = random.Random(4)
    trips = []
    for _ in range(6000):
        start = FIRST + dt.timedelta(seconds=rng.randrange(40 * 86_400))
        trips.append((None, start, start + dt.timedelta(seconds=rng.choice([-60, 0, 86_400, rng.randrange(4000)]))))
    frame = spark.createDataFrame(trips, "trip_distance double, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    sketches = daily_trip_sketches(frame)
    starts = {"day": lambda d: d, "week": lambda d: d - dt.timedelta(days=d.weekday()), "month": lambda d: d.replace(day=1)}
    for horizon, start_of in starts.items():
        periods: dict = {}
        for _, start, end in trips:
            midnight = start.replace(hour=0, minute=0, second=0)
            periods.setdefault(start_of(midnight), []).append((end - start).total_seconds())
        rows = durations_by_horizon(sketches, horizon).collect()
        assert {r.period_start for r in rows} == set(periods)
        for r in rows:
            values = periods[r.period_start]
            n = len(values)
            assert (r.n_trips, r.n_reversed, r.n_multi_day) == (
                n, sum(v < 0 for v in values), sum(v >= 86_400 for v in values))
            for p, q in ((0.5, r.p50), (0.9, r.p90)):
                assert sum(v < q for v in values) / n <= p + 0.01 and sum(v <= q for v in values) / n >= p - 0.01
