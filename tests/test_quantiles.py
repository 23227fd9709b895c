"""Exact percentile against a brute-force answer; sketches against the rank bound."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripline.operators import quantiles

from conftest import ts


def brute_percentile(values, p):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    h = p * (len(v) - 1)
    i = int(np.floor(h))
    f = h - i
    return v[i] if f == 0 or i + 1 >= len(v) else v[i] + f * (v[i + 1] - v[i])


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "trip_distance double")


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from([0.0, -1.5, 2.25, 2.25, 7.0, 300000.0]),
                          st.floats(-50, 50, allow_nan=False)), min_size=0, max_size=60),
       st.sampled_from([0.0, 0.5, 0.9, 1.0]))
def test_exact_percentile_matches_brute_force(spark, values, p):
    n, got = quantiles.exact_percentile(_frame(spark, values), p=p)
    want = brute_percentile(values, p)
    assert n == sum(v is not None for v in values)
    assert (got is None and want is None) or abs(got - want) <= 1e-9 * max(1.0, abs(want))


def test_histogram_passes_find_the_rank(spark):
    rng = random.Random(7)
    values = [round(rng.expovariate(0.3), 2) for _ in range(3000)] + [0.0] * 1500 + [250000.0] * 3
    df = _frame(spark, values).select(F.col("trip_distance").alias("v"))
    ranks = [0, 1499, 1500, 2700, 4502]
    got = quantiles.select_ranks(df, ranks, read_limit=50, buckets=16)
    s = sorted(values)
    assert got == {r: s[r] for r in ranks}


def test_threshold_edge_cases_do_not_fail(spark):
    for values in ([], [None, None], [3.0, 3.0, 3.0]):
        trips = _frame(spark, values)
        _, p90 = quantiles.exact_percentile(trips)
        assert quantiles.rows_above(trips, p90).count() == 0


def _rank_ok(values, q, p, tol=0.01):
    v = np.sort(np.array(values))
    lo = np.searchsorted(v, q, side="left") / len(v)
    hi = np.searchsorted(v, q, side="right") / len(v)
    return lo <= p + tol and hi >= p - tol


def test_daily_sketches_meet_rank_bound(spark):
    rng = random.Random(3)
    rows = []
    for day in range(1, 4):
        for _ in range(4000):
            rows.append((ts(f"2020-05-0{day} 10:00:00"), round(rng.lognormvariate(1, 1), 2)))
    rows.append((ts("2020-05-04 10:00:00"), None))
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, trip_distance double")
    sketches = quantiles.daily_sketches(trips)
    by_day = {r["day"]: r for r in sketches.collect()}
    assert by_day[ts("2020-05-04 00:00:00")]["n"] == 0
    merged = quantiles.merge_sketches(sketches)
    everything = [v for _, v in rows if v is not None]
    for p in (0.0, 0.1, 0.5, 0.9, 0.99, 1.0):
        q = merged.select(quantiles.sketch_quantile("sketch", "n", p)).first()[0]
        assert _rank_ok(everything, q, p)
    empty_day = sketches.where(F.col("n") == 0).select(quantiles.sketch_quantile("sketch", "n", 0.9)).first()[0]
    assert empty_day is None
    weeks = quantiles.percentile_by_horizon(sketches, "week").collect()
    assert sum(r["n"] for r in weeks) == len(everything)
    assert {r["period_start"] for r in weeks} == {ts("2020-05-04 00:00:00"), ts("2020-04-27 00:00:00")}


def test_unknown_horizon_is_rejected(spark):
    with pytest.raises(ValueError):
        quantiles.percentile_by_horizon(_frame(spark, [1.0]), "fortnight")


def test_sketch_hint_gives_the_same_exact_value(spark):
    rng = random.Random(11)
    values = [round(rng.uniform(0, 40), 2) for _ in range(5000)] + [None] * 10
    rows = [(ts("2021-03-0%d 08:00:00" % (1 + i % 5)), v) for i, v in enumerate(values)]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, trip_distance double")
    sketches = quantiles.daily_sketches(trips)
    for p in (0.1, 0.9, 0.999):
        assert quantiles.exact_percentile(trips, p=p, sketches=sketches) == quantiles.exact_percentile(trips, p=p)


def test_maintained_sketches_meet_the_bound_on_real_tables(spark, sf0001):
    from collections import defaultdict

    from tripline import jobs
    values = defaultdict(list)
    for r in jobs.ingest_trips(spark, sf0001).select("pickup_datetime", "trip_distance").collect():
        if r.trip_distance is not None:
            values[r.pickup_datetime.date()].append(r.trip_distance)
    sketches = jobs.distance_daily_sketch(spark, sf0001)
    probes = sketches.select("day", "n", *[quantiles.sketch_quantile("sketch", "n", p).alias(f"q{int(p * 100)}")
                                          for p in (0.1, 0.5, 0.9)]).collect()
    assert len(probes) > 100
    for row in probes:
        day_values = values.get(row.day.date(), [])
        assert row.n == len(day_values)
        for p in (0.1, 0.5, 0.9):
            q = row[f"q{int(p * 100)}"]
            assert (q is None) == (row.n == 0)
            if q is not None:
                assert _rank_ok(day_values, q, p)
    merged = jobs.distance_p90_threshold(spark, sf0001).first()
    everything = [v for vs in values.values() for v in vs]
    assert merged.n == len(everything) and _rank_ok(everything, merged.p90, 0.9)
