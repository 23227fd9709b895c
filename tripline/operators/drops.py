"""Why raw trip rows never reached the trip table.

Every raw row gets the first rule it fails, in one pass over its table. A trip with
coordinates is matched against all zones of its grid cell at once, so it stays one row
whether it lies in no zone, in one, or on the border of several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline import config
from tripline.functions.numeric import to_int
from tripline.functions.timefn import ntz, parse_text_timestamp
from tripline.operators.quality import tag_unknown_zones
from tripline.operators.zones import ZoneIndex, with_zone_ids, zone_cells
from tripline.sources.delivery import classify_paths
from tripline.sources.layouts import LAYOUT_2009, LAYOUT_2010, MODERN_LAYOUT, Layout


def _first_failure(in_window: Column, pickup_known: Column, dropoff_known: Column, complete: Column) -> Column:
    failed = lambda rule: ~F.coalesce(rule, F.lit(False))
    return (F.when(failed(in_window), "pickup_time").when(failed(pickup_known), "pickup_zone")
            .when(failed(dropoff_known), "dropoff_zone").when(failed(complete), "incomplete").otherwise("loaded"))


def modern_outcomes(raw: DataFrame, lookup: DataFrame, max_zone: int = config.MAX_ZONE_ID,
                    lo: str = config.PICKUP_WINDOW_START, hi: str = config.PICKUP_WINDOW_END) -> DataFrame:
    """(source_file, outcome) of every 2011+ row."""
    (pax,), (pu_t,), (do_t,), (pu,), (do,) = (MODERN_LAYOUT.resolve(raw, role) for role in (
        "passengers", "pickup_time", "dropoff_time", "pickup_place", "dropoff_place"))
    rows = raw.select(
        "source_file", F.col(pu_t).between(ntz(lo), ntz(hi)).alias("in_window"),
        (to_int(pax).isNotNull() & F.col(do_t).isNotNull()).alias("complete"),
        *(F.when(F.col(c) <= max_zone, to_int(c)).alias(name) for c, name in ((pu, "PULocationID"), (do, "DOLocationID"))))
    reason = F.col("reason")
    return tag_unknown_zones(rows, lookup).select("source_file", _first_failure(
        F.col("in_window"), ~reason.eqNullSafe("unknown_pickup_zone"), reason.isNull(), F.col("complete")).alias("outcome"))


def coordinate_outcomes(raw: DataFrame, layout: Layout, index: ZoneIndex, cells: DataFrame,
                        lo: str = config.PICKUP_WINDOW_START, hi: str = config.PICKUP_WINDOW_END) -> DataFrame:
    """(source_file, outcome) of every row of a layout with coordinates."""
    (pax,), (pu_t,), (do_t,) = (layout.resolve(raw, r) for r in ("passengers", "pickup_time", "dropoff_time"))
    rows = raw.select(
        "source_file", parse_text_timestamp(pu_t).between(ntz(lo), ntz(hi)).alias("in_window"),
        (to_int(pax).isNotNull() & parse_text_timestamp(do_t).isNotNull()).alias("complete"),
        *(F.col(c).alias(name) for role, names in (("pickup_place", ("px", "py")), ("dropoff_place", ("dx", "dy")))
          for c, name in zip(layout.resolve(raw, role), names, strict=True)))
    placed = with_zone_ids(rows, "px", "py", cells, index.cell_degrees, pickup_zones="zones")
    placed = with_zone_ids(placed, "dx", "dy", cells, index.cell_degrees, dropoff_zones="zones")
    return placed.select("source_file", _first_failure(
        F.col("in_window"), F.size("pickup_zones") > 0, F.size("dropoff_zones") > 0, F.col("complete")).alias("outcome"))


def explain_dropped(modern: DataFrame, trips_2009: DataFrame, trips_2010: DataFrame, deliveries: DataFrame,
                    lookup: DataFrame, index: ZoneIndex) -> DataFrame:
    """(source_file, outcome, n_rows): how many rows of each file were loaded or failed which rule first.

    Outcomes are ``file_rejected``, ``pickup_time``, ``pickup_zone``, ``dropoff_zone``,
    ``incomplete`` and ``loaded``; a file's counts add up to its raw rows.
    """
    cells = zone_cells(zones=index)
    rows = (modern_outcomes(modern, lookup)
            .unionByName(coordinate_outcomes(trips_2009, LAYOUT_2009, index, cells))
            .unionByName(coordinate_outcomes(trips_2010, LAYOUT_2010, index, cells)))
    counts = rows.groupBy("source_file", "outcome").agg(F.count(F.lit(1)).alias("n"))
    # Whether a file is accepted is looked up for the counts, not for every row.
    accepted = (classify_paths(deliveries).where("status = 'accepted'")
                .select(F.col("path").alias("source_file"), F.lit(True).alias("accepted")).distinct())
    outcome = F.when(F.col("accepted"), F.col("outcome")).otherwise("file_rejected").alias("outcome")
    return (counts.join(accepted, "source_file", "left").groupBy("source_file", outcome)
            .agg(F.sum("n").alias("n_rows")))
