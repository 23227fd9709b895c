"""Distance quantiles: mergeable daily KLL sketches and an exact percentile.

Daily sketches are built with Spark's ``kll_sketch_agg_double`` and merged
with ``kll_merge_agg_double``; both are ordinary partial/final aggregates, so
any span of days is answered from the small daily table without rescanning
trips.

The exact percentile never gathers the values in one place. It narrows the
value range that holds the wanted ranks with histogram passes (each a
distributed ``groupBy`` on a bucket number returning at most ``buckets``
rows to the driver) until the range holds few enough values to read, or a
single distinct value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline import config
from tripline.functions.timefn import day_start, month_start, week_start


def _distance_measures(k: int) -> list[F.Column]:
    return [F.count("trip_distance").alias("n"), F.kll_sketch_agg_double("trip_distance", int(k)).alias("sketch")]


def daily_sketches(trips: DataFrame, k: int = config.SKETCH_K) -> DataFrame:
    """One row per pickup day: count of non-NULL distances and their KLL sketch."""
    return trips.groupBy(day_start("pickup_datetime").alias("day")).agg(*_distance_measures(k))


def daily_trip_sketches(trips: DataFrame, *sources: str, k: int = config.SKETCH_K) -> DataFrame:
    """Sketches of distances and durations per source and pickup day, from one scan.

    Durations are in seconds, negative for reversed trips.
    """
    seconds = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / 1e6
    return (trips.groupBy(*sources, day_start("pickup_datetime").alias("day"))
            .agg(*_distance_measures(k), F.count(F.lit(1)).alias("n_trips"), F.count_if(seconds < 0).alias("n_reversed"),
                 F.count_if(seconds >= 86400).alias("n_multi_day"),
                 F.kll_sketch_agg_double(seconds, int(k)).alias("duration_sketch")))


def merge_daily_sketches(parts: DataFrame) -> DataFrame:
    """One sketch per day from those of several sources."""
    return parts.groupBy("day").agg(F.sum("n").alias("n"), F.expr("kll_merge_agg_double(sketch)").alias("sketch"))


def merge_sketches(sketches: DataFrame, first_day: str | None = None,
                   last_day: str | None = None) -> DataFrame:
    """One row: summed n and the merged sketch of the days in [first_day, last_day]."""
    rows = sketches
    if first_day is not None:
        rows = rows.where(F.col("day") >= F.lit(first_day).cast("timestamp_ntz"))
    if last_day is not None:
        rows = rows.where(F.col("day") <= F.lit(last_day).cast("timestamp_ntz"))
    return rows.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
                    F.expr("kll_merge_agg_double(sketch)").alias("sketch"))


def sketch_quantile(sketch: str, n: str, p: float) -> F.Column:
    """p-quantile read from a sketch; NULL when it summarizes no value."""
    return F.when(F.col(n) > 0, F.expr(f"kll_sketch_get_quantile_double({sketch}, {float(p)!r})"))


def threshold_from_sketches(sketches: DataFrame, p: float = config.DEFAULT_PERCENTILE) -> DataFrame:
    """One row: n and the approximate p-quantile over all days."""
    merged = merge_sketches(sketches)
    return merged.select("n", sketch_quantile("sketch", "n", p).alias("p90"))


def _period_start(horizon: str) -> F.Column:
    starts = {"day": F.col, "week": week_start, "month": month_start}
    if horizon not in starts:
        raise ValueError(f"horizon must be one of {sorted(starts)}, not {horizon!r}")
    return starts[horizon]("day")


def durations_by_horizon(sketches: DataFrame, horizon: str) -> DataFrame:
    """Median and 0.9-quantile of trip durations per day, week or month, and how many are implausible."""
    merged = (sketches.groupBy(_period_start(horizon).alias("period_start"))
              .agg(*(F.sum(c).alias(c) for c in ("n_trips", "n_reversed", "n_multi_day")),
                   F.expr("kll_merge_agg_double(duration_sketch)").alias("sketch")))
    return merged.select(F.lit(horizon).alias("horizon"), "period_start", "n_trips", "n_reversed", "n_multi_day",
                         sketch_quantile("sketch", "n_trips", 0.5).alias("p50"),
                         sketch_quantile("sketch", "n_trips", 0.9).alias("p90"))


def percentile_by_horizon(sketches: DataFrame, horizon: str,
                          p: float = config.DEFAULT_PERCENTILE) -> DataFrame:
    """Approximate p-quantile per day, week (from Monday) or month, from daily sketches."""
    merged = (sketches.groupBy(_period_start(horizon).alias("period_start"))
              .agg(F.sum("n").cast("bigint").alias("n"),
                   F.expr("kll_merge_agg_double(sketch)").alias("sketch")))
    return merged.select(F.lit(horizon).alias("horizon"), "period_start", "n",
                         sketch_quantile("sketch", "n", p).alias("value"))


def _count_range(values: DataFrame, lo: float | None, hi: float | None):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("v") >= lo)
    if hi is not None:
        cond = cond & (F.col("v") <= hi)
    return values.where(cond)


def _locate(values: DataFrame, rank: int, lo, hi, below: int, read_limit: int, buckets: int) -> float:
    """Value at ``rank`` given that [lo, hi] holds it and ``below`` values lie under lo."""
    while True:
        window = _count_range(values, lo, hi)
        stats = window.agg(F.count("v").alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx")).first()
        if stats["c"] == 0:
            raise RuntimeError("rank outside the value range")
        if stats["mn"] == stats["mx"]:
            return float(stats["mn"])
        if stats["c"] <= read_limit:
            # bounded read: at most read_limit doubles, sorted by Spark
            got = [r["v"] for r in window.orderBy("v").select("v").collect()]
            return float(got[rank - below])
        # Infinite values get buckets of their own; the finite ones share equal-width buckets.
        finite = window.where(~F.col("v").isin(-math.inf, math.inf) & ~F.isnan("v"))
        ends = finite.agg(F.min("v").alias("mn"), F.max("v").alias("mx")).first()
        mn, mx = ends["mn"] or 0.0, ends["mx"] or 0.0
        width = mx / buckets - mn / buckets
        inside = F.least(F.floor(F.col("v") / width - mn / width), F.lit(buckets - 1)) if width > 0 else F.lit(0)
        bucket = (F.when(F.isnan("v"), buckets + 1).when(F.col("v") == math.inf, buckets)
                  .when(F.col("v") == -math.inf, -1).otherwise(inside))
        hist = (window.groupBy(bucket.alias("b"))
                .agg(F.count("v").alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx"))
                .orderBy("b").collect())
        acc = below
        for row in hist:
            if acc + row["c"] > rank:
                lo, hi, below = float(row["mn"]), float(row["mx"]), acc
                break
            acc += row["c"]


def select_ranks(values: DataFrame, ranks: list[int], read_limit: int = 200_000, buckets: int = 1024,
                 lo: float | None = None, hi: float | None = None, below: int = 0) -> dict[int, float]:
    """Exact values at 0-based ``ranks`` of the non-NULL column ``v`` sorted ascending.

    Each pass counts the values per equal-width bucket of the current range;
    the bucket holding the rank (with its true min and max) becomes the next
    range. A range that holds at most ``read_limit`` values is read sorted.
    [lo, hi] may name a range known to hold the ranks, with ``below`` values
    under it. The value after a found rank takes one more pass, not a search.
    """
    found: dict[int, float] = {}
    for r in sorted(set(ranks)):
        if r - 1 in found:
            v = found[r - 1]
            after = values.agg(F.count(F.when(F.col("v") <= v, 1)), F.min(F.when(F.col("v") > v, F.col("v")))).first()
            found[r] = v if after[0] > r else float(after[1])
        else:
            found[r] = _locate(values, r, lo, hi, below, read_limit, buckets)
    return found


def _ranks_for(n: int, p: float):
    h = p * (n - 1)
    i = int(math.floor(h))
    f = h - i
    return i, f, [i] + ([i + 1] if f > 0 and i + 1 < n else [])


def exact_percentile(trips: DataFrame, column: str = "trip_distance",
                     p: float = config.DEFAULT_PERCENTILE, sketches: DataFrame | None = None,
                     read_limit: int = 200_000):
    """(n, value): linear-interpolated p-percentile of the non-NULL values, copies counted.

    With h = p (n - 1), i = floor(h), f = h - i, the value is
    v[i] + f (v[i+1] - v[i]); NULL when n = 0. When daily ``sketches`` of the
    same values are given, their merged quantiles at p -/+ 0.02 give a value
    range that one counting pass verifies (it also counts n exactly), and the
    search starts from there. Otherwise, or without sketches, it starts from
    the range of all values.
    """
    values = trips.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    got = None
    if sketches is not None:
        merged = merge_sketches(sketches)
        bounds = merged.select(sketch_quantile("sketch", "n", max(p - 0.02, 0.0)).alias("lo"),
                               sketch_quantile("sketch", "n", min(p + 0.02, 1.0)).alias("hi")).first()
        lo, hi = bounds["lo"], bounds["hi"]
        if lo is None or hi is None:
            n = values.count()
        else:
            c = values.agg(F.count("v").alias("n"), F.count(F.when(F.col("v") < lo, 1)).alias("below"),
                           F.count(F.when(F.col("v").between(lo, hi), 1)).alias("inside")).first()
            n = c["n"]
            if n > 0:
                i, f, wanted = _ranks_for(n, p)
                if c["below"] <= wanted[0] and wanted[-1] < c["below"] + c["inside"]:
                    got = select_ranks(values, wanted, read_limit, lo=float(lo), hi=float(hi), below=c["below"])
    else:
        n = values.count()
    if n == 0:
        return 0, None
    i, f, wanted = _ranks_for(n, p)
    if got is None:
        got = select_ranks(values, wanted, read_limit)
    if len(wanted) == 1:
        return n, got[i]
    return n, got[i] + f * (got[i + 1] - got[i])


def percentile_row(spark: SparkSession, n: int, value) -> DataFrame:
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("p90", T.DoubleType())])
    return spark.createDataFrame([(int(n), None if value is None else float(value))], schema)


def rows_above(trips: DataFrame, threshold, column: str = "trip_distance") -> DataFrame:
    """Rows with ``column`` strictly above ``threshold``; none when it is NULL.

    The threshold is a literal, so the predicate reaches the Parquet scan.
    """
    if threshold is None:
        return trips.where(F.lit(False))
    return trips.where(F.col(column) > F.lit(float(threshold)))


def long_trips_by_zone(trips: DataFrame, threshold) -> DataFrame:
    """Per pickup zone: all trips, trips above ``threshold`` and their share."""
    is_long = (F.col("trip_distance") > F.lit(float(threshold))) if threshold is not None else F.lit(False)
    return (trips.groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.count(F.when(is_long, 1)).alias("num_long_trips"))
            .select("PULocationID", "num_trips", "num_long_trips",
                    (F.col("num_long_trips") / F.col("num_trips")).cast("double").alias("long_share")))
