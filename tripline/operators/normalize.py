"""Map each raw layout to the canonical trip columns.

Each layout is read with its own schema and cast on its own (the layouts
disagree on types, so one merged schema would fail); the results are
validated and combined with a bag union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline import config
from tripline.functions.numeric import nan_to_null, to_int
from tripline.functions.timefn import ntz, parse_text_timestamp, whole_seconds
from tripline.operators.filters import filter_known_zones, filter_pickup_window
from tripline.operators.zones import ZoneIndex, match_points
from tripline.schemas import CANONICAL_NAMES, validate_schema
from tripline.sources.layouts import LAYOUT_2009, LAYOUT_2010, MODERN_LAYOUT, Layout

SOURCE_MONTH_PATTERN = r"([0-9]{4}-[0-9]{2})\.[A-Za-z]+$"


def source_month(source_file) -> F.Column:
    """The 'YYYY-MM' that ends a delivered file name."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    token = F.regexp_extract(col, SOURCE_MONTH_PATTERN, 1)
    return F.when(token != "", token)


def normalize_modern(raw: DataFrame, max_zone: int = config.MAX_ZONE_ID,
                     lo: str = config.PICKUP_WINDOW_START, hi: str = config.PICKUP_WINDOW_END,
                     keep=()) -> DataFrame:
    """2011+ layout: zone ids given; keep known ids inside the pickup window.

    Filters run on the raw columns (pushed into the scan); measures lose NaN,
    counts and ids are truncated to int, times lose their fraction of a
    second. ``keep`` names extra raw columns carried after the canonical ones.
    """
    L = MODERN_LAYOUT
    (dist,), (fare,), (pax,) = (L.resolve(raw, r) for r in ("distance", "fare", "passengers"))
    (pu_t,), (do_t,) = L.resolve(raw, "pickup_time"), L.resolve(raw, "dropoff_time")
    (pu,), (do,) = L.resolve(raw, "pickup_place"), L.resolve(raw, "dropoff_place")
    rows = filter_pickup_window(filter_known_zones(raw, pu, do, max_zone), pu_t, lo, hi)
    canonical = rows.select(
        nan_to_null(dist).alias("trip_distance"),
        nan_to_null(fare).alias("fare_amount"),
        to_int(pax).alias("passenger_count"),
        to_int(pu).alias("PULocationID"),
        to_int(do).alias("DOLocationID"),
        whole_seconds(pu_t).alias("pickup_datetime"),
        whole_seconds(do_t).alias("dropoff_datetime"),
        *keep)
    validate_schema(canonical, label="normalized 2011+ trips")
    return canonical


def normalize_coordinates(raw: DataFrame, layout: Layout, index: ZoneIndex,
                          lo: str = config.PICKUP_WINDOW_START, hi: str = config.PICKUP_WINDOW_END,
                          keep=(), with_objects: bool = False) -> DataFrame:
    """Pre-2011 layouts: parse the time text, keep the window, place both ends in zones.

    Every pair of a zone row holding the pickup and one holding the dropoff
    gives a row (m x n); a trip with no match at either end is dropped.
    """
    (dist,), (fare,), (pax,) = (layout.resolve(raw, r) for r in ("distance", "fare", "passengers"))
    (pu_t,), (do_t,) = layout.resolve(raw, "pickup_time"), layout.resolve(raw, "dropoff_time")
    plon, plat = layout.resolve(raw, "pickup_place")
    dlon, dlat = layout.resolve(raw, "dropoff_place")
    base = raw.select(
        nan_to_null(dist).alias("trip_distance"),
        nan_to_null(fare).alias("fare_amount"),
        to_int(pax).alias("passenger_count"),
        parse_text_timestamp(pu_t).alias("pickup_datetime"),
        parse_text_timestamp(do_t).alias("dropoff_datetime"),
        F.col(plon).alias("_plon"), F.col(plat).alias("_plat"),
        F.col(dlon).alias("_dlon"), F.col(dlat).alias("_dlat"),
        *keep,
    ).where(F.col("pickup_datetime").between(ntz(lo), ntz(hi)))
    picked = match_points(base, "_plon", "_plat", index, "_pu_object", "_pu_zone")
    placed = match_points(picked, "_dlon", "_dlat", index, "_do_object", "_do_zone")
    canonical = placed.select(
        "trip_distance", "fare_amount", "passenger_count",
        F.col("_pu_zone").cast("int").alias("PULocationID"),
        F.col("_do_zone").cast("int").alias("DOLocationID"),
        "pickup_datetime", "dropoff_datetime", *keep,
        *([F.col("_pu_object").alias("pu_object"), F.col("_do_object").alias("do_object")]
          if with_objects else []))
    validate_schema(canonical, label=f"normalized {layout.name} trips")
    return canonical


def normalize_2009(raw: DataFrame, index: ZoneIndex, **kw) -> DataFrame:
    return normalize_coordinates(raw, LAYOUT_2009, index, **kw)


def normalize_2010(raw: DataFrame, index: ZoneIndex, **kw) -> DataFrame:
    return normalize_coordinates(raw, LAYOUT_2010, index, **kw)


def normalize_all(modern: DataFrame, trips_2009: DataFrame, trips_2010: DataFrame,
                  index: ZoneIndex, keep=("source_file",), max_zone: int = config.MAX_ZONE_ID,
                  lo: str = config.PICKUP_WINDOW_START, hi: str = config.PICKUP_WINDOW_END,
                  with_objects: bool = False) -> DataFrame:
    """Bag union of the three normalized layouts, tagged with the file's source month.

    With ``with_objects`` the matched outline ids (``pu_object``,
    ``do_object``; NULL for the 2011+ layout) are carried along; they tell
    apart the rows one coordinate trip yields on shared borders.
    """
    modern_rows = normalize_modern(modern, max_zone, lo, hi, keep=keep)
    if with_objects:
        modern_rows = (modern_rows.withColumn("pu_object", F.lit(None).cast("bigint"))
                       .withColumn("do_object", F.lit(None).cast("bigint")))
    parts = [modern_rows,
             normalize_2009(trips_2009, index, lo=lo, hi=hi, keep=keep, with_objects=with_objects),
             normalize_2010(trips_2010, index, lo=lo, hi=hi, keep=keep, with_objects=with_objects)]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.withColumn("source_month", source_month("source_file"))


def canonical_with_month(df: DataFrame) -> DataFrame:
    return df.select(*CANONICAL_NAMES, "source_month")
