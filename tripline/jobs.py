"""Runnable jobs: each takes a session and the folder of raw tables, returns a DataFrame.

Jobs that need the trip table load it first into a warehouse folder below
``spark.checkpoint.dir`` (see ``tripline.session.warehouse_for``). The load
is idempotent, so jobs of one session share one loaded table and only the
first pays for it. Jobs that change a table (reloads, compaction, streams,
database loads) work in a folder of their own.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline import config, storage
from tripline.functions import geo
from tripline.operators import drops, filters, normalize, quality, quantiles, rollups, zone_revision, zones
from tripline.plans import ingest as ingest_plan
from tripline.plans.warehouse import (Warehouse, month_filter, read_ledger, read_quarantine, read_sketch_parts,
                                      read_sketches, read_summary, read_trips, read_trips_stored)
from tripline.schemas import CANONICAL_NAMES, TRIP_TABLE_COLUMNS, validate_schema
from tripline.session import apply_settings, broadcast_if_small, warehouse_for
from tripline.sources import delivery, layouts, tables


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)


def _yellow_index(spark: SparkSession, data_dir: str) -> zones.ZoneIndex:
    prepared = zones.prepare_zones(_read(spark, data_dir, tables.ZONE_SHAPES),
                                   _read(spark, data_dir, tables.ZONE_LOOKUP))
    return zones.build_zone_index(prepared)


_LOADED: set = set()


def loaded_warehouse(spark: SparkSession, data_dir: str, job: str = "main", check: bool = False) -> Warehouse:
    """The warehouse of ``data_dir`` with every delivered file loaded.

    A session loads each folder once; later jobs of the session reuse the
    table. With ``check`` the delivery log is read again for new deliveries.
    """
    apply_settings(spark)
    wh = Warehouse(warehouse_for(spark, data_dir, job))
    if check or wh.root not in _LOADED:
        raw = ingest_plan.RawInputs.from_folder(spark, data_dir)
        ingest_plan.load_deliveries(spark, raw, _read(spark, data_dir, tables.TRIP_FILES), wh)
        _LOADED.add(wh.root)
    return wh


# ---------------------------------------------------------------- delivery log

def discover_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered '.parquet' paths with era, month, layout, and accepted/rejected status."""
    found = delivery.discover_trip_files(_read(spark, data_dir, tables.TRIP_FILES))
    return found.drop("latest_delivery_id")


def missing_months(spark: SparkSession, data_dir: str, first_month: str = "2009-01",
                   last_month: str = "2023-03") -> DataFrame:
    """Months of the range without an accepted delivery."""
    return delivery.missing_months(spark, _read(spark, data_dir, tables.TRIP_FILES),
                                   first_month, last_month)


def check_raw_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns and types filling each canonical role, per layout."""
    frames = {layout.table: _read(spark, data_dir, layout.table) for layout in layouts.LAYOUTS}
    return layouts.layout_report(spark, frames)


# ---------------------------------------------------------------- filters and normalization

def filter_known_zones(spark: SparkSession, data_dir: str, max_zone: int = config.MAX_ZONE_ID) -> DataFrame:
    return filters.filter_known_zones(_read(spark, data_dir, tables.MODERN), max_zone=max_zone)


def filter_pickup_window(spark: SparkSession, data_dir: str, lo: str = config.PICKUP_WINDOW_START,
                         hi: str = config.PICKUP_WINDOW_END) -> DataFrame:
    return filters.filter_pickup_window(_read(spark, data_dir, tables.MODERN), lo=lo, hi=hi)


def filter_service_zone(spark: SparkSession, data_dir: str, zones_=config.YELLOW_SERVICE_ZONES) -> DataFrame:
    return filters.filter_service_zone(_read(spark, data_dir, tables.ZONE_LOOKUP), zones_)


def normalize_modern_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_modern(_read(spark, data_dir, tables.MODERN))


def normalize_2009_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_2009(_read(spark, data_dir, tables.TRIPS_2009), _yellow_index(spark, data_dir))


def normalize_2010_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_2010(_read(spark, data_dir, tables.TRIPS_2010), _yellow_index(spark, data_dir))


def _all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.normalize_all(_read(spark, data_dir, tables.MODERN),
                                   _read(spark, data_dir, tables.TRIPS_2009),
                                   _read(spark, data_dir, tables.TRIPS_2010),
                                   _yellow_index(spark, data_dir))


def normalize_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.canonical_with_month(_all_layouts(spark, data_dir))


def validate_trip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each layout validated on its own, then the bag union in canonical order."""
    index = _yellow_index(spark, data_dir)
    parts = [validate_schema(normalize.normalize_modern(_read(spark, data_dir, tables.MODERN)), label="2011+"),
             validate_schema(normalize.normalize_2009(_read(spark, data_dir, tables.TRIPS_2009), index),
                             label="2009"),
             validate_schema(normalize.normalize_2010(_read(spark, data_dir, tables.TRIPS_2010), index),
                             label="2010")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def drop_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.drop_incomplete(normalize_all_layouts(spark, data_dir))


# ---------------------------------------------------------------- zones

def parse_zone_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_vertices(_read(spark, data_dir, tables.ZONE_SHAPES))


def reproject_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.reproject_vertices(_read(spark, data_dir, tables.ZONE_SHAPES))


def zone_shapes_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_shapes_to_wkt(_read(spark, data_dir, tables.ZONE_SHAPES))


def enrich_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.enrich_zones(_read(spark, data_dir, tables.ZONE_SHAPES),
                              _read(spark, data_dir, tables.ZONE_LOOKUP))


def prepare_yellow_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow Zone outlines in degrees with names and box; also registers the SQL functions."""
    geo.register_sql_functions(spark)
    prepared = zones.prepare_zones(_read(spark, data_dir, tables.ZONE_SHAPES),
                                   _read(spark, data_dir, tables.ZONE_LOOKUP))
    return prepared.drop("outline")


def spatial_join_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 2010 trip's pickup point matched to every Yellow Zone outline holding it."""
    raw = _read(spark, data_dir, tables.TRIPS_2010).select(
        "pickup_datetime", "pickup_longitude", "pickup_latitude", "trip_distance", "fare_amount",
        "source_file")
    return zones.match_points(raw, "pickup_longitude", "pickup_latitude", _yellow_index(spark, data_dir),
                              object_col="OBJECTID", location_col="LocationID")


def assign_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """2009 trips with both ends placed in Yellow Zone outlines (m x n rows)."""
    index = _yellow_index(spark, data_dir)
    raw = _read(spark, data_dir, tables.TRIPS_2009).select(
        "Trip_Pickup_DateTime", "Start_Lon", "Start_Lat", "End_Lon", "End_Lat", "Trip_Distance",
        "Fare_Amt", "source_file")
    picked = zones.match_points(raw, "Start_Lon", "Start_Lat", index, location_col="_pu")
    placed = zones.match_points(picked, "End_Lon", "End_Lat", index, location_col="_do")
    return placed.select(*raw.columns, F.col("_pu").cast("int").alias("PULocationID"),
                         F.col("_do").cast("int").alias("DOLocationID"))


def zone_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How 2009 and 2010 trip ends would move if the revised zone outlines replaced the current ones."""
    tables.register_views(spark, data_dir, (tables.TRIPS_2009, tables.TRIPS_2010, tables.ZONE_SHAPES, tables.REVISED_SHAPES))
    return zone_revision.zone_revision_impact(spark)


# ---------------------------------------------------------------- location dimension

def check_location_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.location_violations(_read(spark, data_dir, tables.ZONE_LOOKUP))


def load_zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location table (after the key check) and read it back."""
    wh = Warehouse(warehouse_for(spark, data_dir, "location"))
    return ingest_plan.load_location(spark, _read(spark, data_dir, tables.ZONE_LOOKUP), wh)


def check_trip_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_zone_counts(drop_incomplete_trips(spark, data_dir),
                                       _read(spark, data_dir, tables.ZONE_LOOKUP))


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table the load writes: cleaned rows with unknown zone ids."""
    wh = loaded_warehouse(spark, data_dir)
    return read_quarantine(spark, wh).select(*CANONICAL_NAMES, "source_month", "reason")


# ---------------------------------------------------------------- trip table and rollups

def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, loaded_warehouse(spark, data_dir))


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table, after loading whatever the delivery log holds that it lacks."""
    return read_trips(spark, loaded_warehouse(spark, data_dir, check=True))


def pickup_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_summary(spark, loaded_warehouse(spark, data_dir))


def pickup_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.pickup_location_summary(_trips(spark, data_dir))


def round_pickup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.round_summary(pickup_daily_summary(spark, data_dir))


def pickup_daily_summary_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.name_summary(pickup_daily_summary(spark, data_dir),
                                _read(spark, data_dir, tables.ZONE_LOOKUP))


def dropoff_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger and fare statistics per dropoff zone and day, for arrival planning."""
    return rollups.dropoff_daily_summary(_trips(spark, data_dir))


def zone_pair_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.zone_pair_monthly_counts(_trips(spark, data_dir))


def trips_per_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.trips_per_hour_of_week(_trips(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest number of trips under way at once on each day, to size the fleet."""
    return rollups.trips_under_way(_trips(spark, data_dir))


def pickup_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's daily demand against its 28-day average and last year's."""
    return rollups.demand_trend(pickup_daily_summary(spark, data_dir), missing_months(spark, data_dir))


def trips_by_dropoff_zone(spark: SparkSession, data_dir: str, zone_ids=None) -> DataFrame:
    """All trips that ended in the given zones (default: the airports), from the files that hold them."""
    from tripline.plans.zone_files import trips_to_zones
    if zone_ids is None:
        airports = filters.filter_service_zone(_read(spark, data_dir, tables.ZONE_LOOKUP), ("Airports",))
        zone_ids = [r["LocationID"] for r in airports.collect()]
    return trips_to_zones(spark, loaded_warehouse(spark, data_dir), zone_ids)


def sort_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trips(spark, data_dir).orderBy("pickup_datetime")


def trips_in_time_range(spark: SparkSession, data_dir: str, start: str = "2015-01-01 00:00:00",
                        end: str = "2015-07-01 00:00:00") -> DataFrame:
    """Trips with start <= pickup < end, reading only the chunks that overlap the range."""
    from tripline.plans.chunks import read_time_range
    return read_time_range(spark, loaded_warehouse(spark, data_dir), start, end)


# ---------------------------------------------------------------- quantiles

def distance_daily_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sketches(spark, loaded_warehouse(spark, data_dir))


def _sketch_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sketch_parts(spark, loaded_warehouse(spark, data_dir))


def distance_sketch_rollup(spark: SparkSession, data_dir: str, first_day: str | None = None,
                           last_day: str | None = None) -> DataFrame:
    return quantiles.merge_sketches(_sketch_parts(spark, data_dir), first_day, last_day)


def distance_p90_threshold(spark: SparkSession, data_dir: str,
                           p: float = config.DEFAULT_PERCENTILE) -> DataFrame:
    return quantiles.threshold_from_sketches(_sketch_parts(spark, data_dir), p)


def trips_above_p90(spark: SparkSession, data_dir: str, p: float = config.DEFAULT_PERCENTILE) -> DataFrame:
    threshold = distance_p90_threshold(spark, data_dir, p).first()["p90"]
    return quantiles.rows_above(_trips(spark, data_dir), threshold)


def distance_percentile_by_horizon(spark: SparkSession, data_dir: str, horizons=("day", "week", "month"),
                                   p: float = config.DEFAULT_PERCENTILE) -> DataFrame:
    sketches = _sketch_parts(spark, data_dir)
    out = None
    for h in horizons:
        part = quantiles.percentile_by_horizon(sketches, h, p)
        out = part if out is None else out.unionByName(part)
    return out


def trip_duration_percentiles_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long trips take per day, week and month, read from the daily sketches."""
    parts = [quantiles.durations_by_horizon(_sketch_parts(spark, data_dir), h) for h in ("day", "week", "month")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _exact_p(spark: SparkSession, data_dir: str, p: float):
    """Exact percentile of the trip table's distances, searched within the sketches' range."""
    wh = loaded_warehouse(spark, data_dir)
    trips = read_trips(spark, wh)
    return trips, quantiles.exact_percentile(trips, "trip_distance", p, sketches=read_sketch_parts(spark, wh))


def distance_p90_exact(spark: SparkSession, data_dir: str, p: float = config.DEFAULT_PERCENTILE) -> DataFrame:
    _, (n, value) = _exact_p(spark, data_dir, p)
    return quantiles.percentile_row(spark, n, value)


def trips_above_p90_exact(spark: SparkSession, data_dir: str,
                          p: float = config.DEFAULT_PERCENTILE) -> DataFrame:
    trips, (_, value) = _exact_p(spark, data_dir, p)
    return quantiles.rows_above(trips, value)


def long_trips_by_pickup_zone(spark: SparkSession, data_dir: str,
                              p: float = config.DEFAULT_PERCENTILE) -> DataFrame:
    trips, (_, value) = _exact_p(spark, data_dir, p)
    return quantiles.long_trips_by_zone(trips, value)


def preview_results(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five repeatable rows each of location, trips, long trips and the daily summary, as JSON."""
    wh = loaded_warehouse(spark, data_dir)
    location = spark.read.parquet(wh.location)
    trips = read_trips(spark, wh)
    _, value = quantiles.exact_percentile(trips, "trip_distance")
    sections = [("location", location, ["LocationID"]),
                ("trip", trips, ["pickup_datetime", "trip_distance"]),
                ("long_trips", quantiles.rows_above(trips, value), ["trip_distance", "pickup_datetime"]),
                ("daily_summary", read_summary(spark, wh), ["day", "PULocationID"])]
    out = None
    for name, df, keys in sections:
        part = (df.orderBy(*keys).limit(n)
                .select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row")))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- table maintenance

def write_time_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table read back with its chunk partition value."""
    wh = loaded_warehouse(spark, data_dir)
    return read_trips_stored(spark, wh).select(*TRIP_TABLE_COLUMNS, "chunk_start")


def list_trip_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripline.plans.chunks import list_chunks
    return list_chunks(spark, loaded_warehouse(spark, data_dir))


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf rewritten clustered (zstd) and read back in stored order."""
    from tripline.plans.chunks import compact, read_in_stored_order
    wh = loaded_warehouse(spark, data_dir, "clustered")
    compact(spark, wh)
    return read_in_stored_order(spark, wh.trips).select(*TRIP_TABLE_COLUMNS, "chunk_start")


def compact_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact every leaf not compacted yet in a fresh copy of the table; list them."""
    from tripline.plans.chunks import compact
    wh = loaded_warehouse(spark, data_dir, "compact_all")
    return _materialize(spark, compact(spark, wh), wh.path("reports/compact"))


def compact_older_than(spark: SparkSession, data_dir: str, as_of: str | None = None,
                       age_days: float = 1.0) -> DataFrame:
    """Compact leaves whose chunk ended at least ``age_days`` before ``as_of``.

    ``as_of`` defaults to the last delivery time in the log.
    """
    from tripline.plans.chunks import compact
    if as_of is None:
        last = _read(spark, data_dir, tables.TRIP_FILES).agg(F.max("delivered_at")).first()[0]
        as_of = last.strftime("%Y-%m-%d %H:%M:%S")
    wh = loaded_warehouse(spark, data_dir, "compact_old")
    return _materialize(spark, compact(spark, wh, as_of=as_of, age_days=age_days),
                        wh.path("reports/compact_older_than"))


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a small result once so that reading it again does not rerun its job."""
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def refresh_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary of a table of its own, brought up to date source by source.

    Months are published in order of first delivery, each with its own share of the aggregates,
    so a refresh reads no trips of other months.
    """
    return read_summary(spark, loaded_warehouse(spark, data_dir, "replayed"))


def rebuild_trip_table(spark: SparkSession, data_dir: str, service_zones=None) -> DataFrame:
    """The trip table dropped and loaded anew with more zones for trips with coordinates.

    ``service_zones`` defaults to all of the lookup. The rebuilt table gets a version of its own;
    tables that other jobs read stay as they are.
    """
    from tripline.plans import versions
    root = warehouse_for(spark, data_dir, "versions")
    if versions.current_version(spark, root) is None:
        versions.publish(spark, root, loaded_warehouse(spark, data_dir))
    raw = ingest_plan.RawInputs.from_folder(spark, data_dir)
    if service_zones is None:
        service_zones = [r[0] for r in raw.lookup.select("service_zone").distinct().collect()]
    return read_trips(spark, versions.rebuild(spark, root, raw, _read(spark, data_dir, tables.TRIP_FILES), service_zones))


def _corrected_path(spark: SparkSession, data_dir: str) -> str:
    """The accepted path delivered most often (latest first among ties)."""
    found = delivery.discover_trip_files(_read(spark, data_dir, tables.TRIP_FILES))
    row = (found.where(F.col("status") == "accepted")
           .orderBy(F.col("deliveries").desc(), F.col("last_delivered_at").desc()).select("path").first())
    return row["path"]


def reload_corrected_source(spark: SparkSession, data_dir: str, source_file: str | None = None) -> DataFrame:
    """Reload one accepted source into a loaded table of its own; only its month's rows and days change.

    The tables hold each source's latest content, so the reloaded table equals
    the loaded one; the reload costs one month's work.
    """
    wh = loaded_warehouse(spark, data_dir, "reload")
    path = source_file or _corrected_path(spark, data_dir)
    raw = ingest_plan.RawInputs.from_folder(spark, data_dir)
    ingest_plan.load_deliveries(spark, raw, _read(spark, data_dir, tables.TRIP_FILES), wh,
                                force_paths=[path])
    return read_trips(spark, wh)


# ---------------------------------------------------------------- exports

def _insert_dates(spark: SparkSession, wh: Warehouse):
    """First and last insertion date, from the ledger: trips are inserted when their file first arrives."""
    row = read_ledger(spark, wh).agg(F.min("first_delivered_at").cast("date").alias("lo"),
                                     F.max("first_delivered_at").cast("date").alias("hi")).first()
    return row["lo"], row["hi"]


def _trips_inserted(spark: SparkSession, wh: Warehouse, first_date: dt.date, last_date: dt.date) -> DataFrame:
    """The stored trips of the source months with a file that first arrived in the range; others aren't read."""
    arrived = F.col("first_delivered_at").cast("date").between(F.lit(first_date), F.lit(last_date))
    months = [r[0] for r in read_ledger(spark, wh).where(arrived).select("source_month").distinct().collect()]
    return read_trips_stored(spark, wh).where(month_filter(months))


def daily_export(spark: SparkSession, data_dir: str, export_date: dt.date | None = None) -> DataFrame:
    """Export the trips inserted on ``export_date`` (default: the day before the run, in UTC)."""
    from tripline.operators import export
    wh = loaded_warehouse(spark, data_dir)
    if export_date is None:
        export_date = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    target = wh.path("exports")
    rows = export.export_rows(_trips_inserted(spark, wh, export_date, export_date), export_date, export_date)
    export.replace_dates(spark, rows, target, export_date, export_date)
    return spark.read.schema(rows.schema).parquet(target).where(F.col("export_date") == F.lit(export_date)) \
        .select(*export.EXPORT_COLUMNS)


def export_backfill(spark: SparkSession, data_dir: str, first_date: dt.date | None = None,
                    last_date: dt.date | None = None) -> DataFrame:
    """Re-export every date of the range (default: all insertion dates); no key twice.

    The dated export is replaced; an append-only feed beside it gets the trips it has not had yet.
    """
    from tripline.operators import export
    wh = loaded_warehouse(spark, data_dir)
    lo, hi = _insert_dates(spark, wh)
    first_date, last_date = first_date or lo, last_date or hi
    target = wh.path("exports")
    rows = export.export_rows(_trips_inserted(spark, wh, first_date, last_date), first_date, last_date)
    export.replace_dates(spark, rows, target, first_date, last_date)
    feed = wh.path("export_feed")
    sent = spark.read.schema(rows.schema).parquet(feed) if storage.is_table(spark, feed) else None
    export.append_unseen(rows, sent, feed)
    lo_lit, hi_lit = F.lit(first_date), F.lit(last_date)
    return (spark.read.schema(rows.schema).parquet(target).where(F.col("export_date").between(lo_lit, hi_lit))
            .select(*export.EXPORT_COLUMNS))


def export_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips to add to and withdraw from the external system after files were corrected.

    The export of the earlier content is brought up to date with the returned rows.
    """
    from tripline.operators import corrections
    location, earlier = _read(spark, data_dir, tables.ZONE_LOOKUP), _read(spark, data_dir, tables.SUPERSEDED)
    corrected = _read(spark, data_dir, tables.MODERN).join(
        broadcast_if_small(earlier.select("source_file").distinct()), "source_file", "left_semi")
    before = corrections.exportable(earlier, location)
    wh = Warehouse(f"{warehouse_for(spark, data_dir, 'corrections')}/{uuid.uuid4().hex}")
    rows = _materialize(spark, corrections.corrections(before, corrections.exportable(corrected, location)),
                        wh.path("corrections"))
    # What the external system got from the first content, as additions to nothing.
    exported = corrections.corrections(before.limit(0), before)
    corrections.write_export(exported, wh.path("export"))
    corrections.apply_corrections(spark, rows, wh.path("export"))
    return rows


def export_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripline.operators import export
    return export.day_counts(read_trips_stored(spark, loaded_warehouse(spark, data_dir)))


# ---------------------------------------------------------------- staged CSV

def stage_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all normalized rows as CSV folders per source month; read them back."""
    from tripline.sources import staged
    wh = Warehouse(warehouse_for(spark, data_dir, "staged"))
    staged.write_staged(normalize_all_layouts(spark, data_dir), wh.path("stage"))
    return staged.read_staged(spark, wh.path("stage")).select(*CANONICAL_NAMES, "source_month")


def load_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged CSV into a trip table: coerce, drop incomplete, quarantine unknown zones."""
    from tripline.plans.staged_load import load_staged
    stage_trips_csv(spark, data_dir)
    wh = Warehouse(warehouse_for(spark, data_dir, "staged"))
    load_staged(spark, wh, wh.path("stage"), _read(spark, data_dir, tables.ZONE_LOOKUP),
                _read(spark, data_dir, tables.TRIP_FILES))
    return read_trips(spark, wh).select(*CANONICAL_NAMES, "source_month")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: raw rows read and cleaned rows loaded."""
    read_counts = None
    for name in (tables.MODERN, tables.TRIPS_2009, tables.TRIPS_2010):
        part = _read(spark, data_dir, name).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_read"))
        read_counts = part if read_counts is None else read_counts.unionByName(part)
    read_counts = read_counts.groupBy("source_file").agg(F.sum("rows_read").alias("rows_read"))
    loaded = (read_trips_stored(spark, loaded_warehouse(spark, data_dir))
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded")))
    return (read_counts.join(loaded, "source_file", "left")
            .select("source_file", F.col("rows_read").cast("bigint"),
                    F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded")))


def explain_dropped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows that were loaded, and those that failed each rule first."""
    return drops.explain_dropped(*(_read(spark, data_dir, name) for name in (
        tables.MODERN, tables.TRIPS_2009, tables.TRIPS_2010, tables.TRIP_FILES, tables.ZONE_LOOKUP)),
        _yellow_index(spark, data_dir))


# ---------------------------------------------------------------- database

def _database_url(spark: SparkSession, data_dir: str) -> str:
    """An embedded in-memory database private to this process (for runs without a server)."""
    import re
    slug = re.sub(r"[^A-Za-z0-9]+", "_", data_dir)[-40:]
    return f"jdbc:derby:memory:tripline_{spark.sparkContext.applicationId.replace('-', '_')}_{slug};create=true"


def bulk_load_database(spark: SparkSession, data_dir: str, url: str | None = None,
                       table: str = "trip") -> DataFrame:
    """Load every source month into the database table (one commit per month); read it back."""
    from tripline.sources import database
    url = url or _database_url(spark, data_dir)
    database.write_trips(spark, _trips(spark, data_dir), url, table)
    return database.read_trips(spark, url, table, "2009-01-01 00:00:00", "2023-04-01 00:00:00")


def read_trip_table_from_database(spark: SparkSession, data_dir: str, url: str | None = None,
                                  table: str = "trip", partitions: int = 8,
                                  lower: str = "2009-01-01 00:00:00",
                                  upper: str = "2023-04-01 00:00:00") -> DataFrame:
    """Read the database table back in ``partitions`` parallel pickup-time ranges."""
    from tripline.sources import database
    url = url or _database_url(spark, data_dir)
    database.create_trip_table(spark, url, table)
    held = database.read_trips(spark, url, table, lower, upper, 1).limit(1).count()
    if held == 0:
        database.write_trips(spark, _trips(spark, data_dir), url, table)
    return database.read_trips(spark, url, table, lower, upper, partitions)


# ---------------------------------------------------------------- streams over the trip table

def _stream_aggregates(spark: SparkSession, data_dir: str) -> Warehouse:
    from tripline.streaming.aggregates_stream import run_aggregate_stream
    wh = loaded_warehouse(spark, data_dir)
    target = Warehouse(wh.path("stream_aggregates"))
    run_aggregate_stream(spark, wh, target, target.path("_checkpoint"))
    return target


def stream_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickup summary kept by a stream over the trip table's files."""
    return read_summary(spark, _stream_aggregates(spark, data_dir))


def stream_distance_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distance sketches kept by a stream over the trip table's files."""
    return read_sketches(spark, _stream_aggregates(spark, data_dir))


def stream_pickup_summary_watermarked(spark: SparkSession, data_dir: str, lateness: str = "1 day") -> DataFrame:
    """Daily pickup summary emitted once per closed one-day window under a watermark."""
    from tripline.streaming.aggregates_stream import start_watermarked_summary
    wh = loaded_warehouse(spark, data_dir)
    out = wh.path("stream_watermarked")
    query = start_watermarked_summary(spark, wh, out, wh.path("stream_watermarked_checkpoint"), lateness)
    query.awaitTermination()
    schema = T.StructType([f for f in read_summary(spark, wh).schema.fields])
    return spark.read.schema(schema).parquet(out)


# ---------------------------------------------------------------- statements of the results

# DuckDB statements over the raw tables (registered as views under their
# names) stating what some jobs return; tests compare the jobs with them.
FILTER_KNOWN_ZONES_SQL = """
SELECT * FROM yellow_trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND PULocationID <= 263 AND DOLocationID <= 263
"""

FILTER_PICKUP_WINDOW_SQL = """
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2023-03-31 00:00:00'
"""

FILTER_SERVICE_ZONE_SQL = "SELECT * FROM zone_lookup WHERE service_zone = 'Yellow Zone'"

NORMALIZE_MODERN_SQL = """
SELECT CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
       CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
       CASE WHEN isnan(passenger_count) THEN NULL ELSE CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count,
       CAST(PULocationID AS INTEGER) AS PULocationID,
       CAST(DOLocationID AS INTEGER) AS DOLocationID,
       date_trunc('second', tpep_pickup_datetime) AS pickup_datetime,
       date_trunc('second', tpep_dropoff_datetime) AS dropoff_datetime
FROM yellow_trips
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND PULocationID <= 263 AND DOLocationID <= 263
  AND tpep_pickup_datetime BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2023-03-31 00:00:00'
"""

ENRICH_ZONES_SQL = """
SELECT s.OBJECTID, s.LocationID, l.Borough, l.Zone, l.service_zone
FROM zone_shapes s LEFT JOIN zone_lookup l ON s.LocationID = l.LocationID
"""

MISSING_MONTHS_SQL = """
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS source_month
  FROM generate_series(DATE '2009-01-01', DATE '2023-03-01', INTERVAL 1 MONTH) t(m)),
accepted AS (
  SELECT regexp_extract(path, '_([0-9]{4}-(0[1-9]|1[0-2]))\\.parquet$', 1) AS source_month
  FROM trip_files
  WHERE path LIKE '%.parquet'
    AND regexp_matches(path, '(^|/)(Pre2011|Post2011)/[^/]*_[0-9]{4}-(0[1-9]|1[0-2])\\.parquet$')
    AND (regexp_extract(path, '([^/]+)/[^/]+$', 1) = 'Post2011'
         OR substr(regexp_extract(path, '_([0-9]{4})-[0-9]{2}\\.parquet$', 1), 1, 4) IN ('2009', '2010')))
SELECT source_month FROM months WHERE source_month NOT IN (SELECT source_month FROM accepted)
"""

CHECK_LOCATION_CONSTRAINTS_SQL = """
SELECT 'null_id' AS rule, CAST(NULL AS BIGINT) AS LocationID, 'LocationID' AS column_name,
       CAST(NULL AS VARCHAR) AS value
FROM zone_lookup WHERE LocationID IS NULL
UNION ALL
SELECT 'repeated_id', LocationID, 'LocationID', CAST(LocationID AS VARCHAR)
FROM zone_lookup WHERE LocationID IS NOT NULL GROUP BY LocationID HAVING count(*) > 1
UNION ALL
SELECT 'too_long', LocationID, c, v
FROM (SELECT LocationID, 'Borough' AS c, Borough AS v FROM zone_lookup
      UNION ALL SELECT LocationID, 'Zone', Zone FROM zone_lookup
      UNION ALL SELECT LocationID, 'service_zone', service_zone FROM zone_lookup)
WHERE length(v) > 50
"""

ORACLE_SQL = {
    "filter_known_zones": FILTER_KNOWN_ZONES_SQL,
    "filter_pickup_window": FILTER_PICKUP_WINDOW_SQL,
    "filter_service_zone": FILTER_SERVICE_ZONE_SQL,
    "normalize_modern_trips": NORMALIZE_MODERN_SQL,
    "enrich_zones": ENRICH_ZONES_SQL,
    "missing_months": MISSING_MONTHS_SQL,
    "check_location_constraints": CHECK_LOCATION_CONSTRAINTS_SQL,
}


def _trip_table_sql() -> str:
    """The DuckDB statement of the loaded trip table, with the projection constants filled in."""
    import os
    proj = geo.NY_LONG_ISLAND_FEET
    e, n, big_f, rho0 = proj.constants()
    with open(os.path.join(os.path.dirname(__file__), "trip_table.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return text.format(e=repr(e), n=repr(n), af=repr(proj.semi_major_m * big_f), rho0=repr(rho0),
                       fe=repr(proj.false_easting), unit=repr(proj.unit_m), lon0=repr(proj.origin_lon),
                       tol=repr(geo.EDGE_TOLERANCE))


TRIP_COLUMNS_SQL = ("trip_distance, fare_amount, passenger_count, PULocationID, DOLocationID, "
                    "pickup_datetime, dropoff_datetime")
TRIP_TABLE_SQL = _trip_table_sql()
LOADED_TRIPS_SQL = TRIP_TABLE_SQL + f"SELECT {TRIP_COLUMNS_SQL}, source_month, inserted_at FROM trip"
DAILY_SUMMARY_SQL = TRIP_TABLE_SQL + """
SELECT PULocationID, CAST(CAST(pickup_datetime AS DATE) AS TIMESTAMP) AS day,
       avg(passenger_count) AS avg_passenger_count, min(passenger_count) AS min_passenger_count,
       max(passenger_count) AS max_passenger_count, avg(fare_amount) AS avg_fare_amount,
       min(fare_amount) AS min_fare_amount, max(fare_amount) AS max_fare_amount,
       CAST(count(*) AS BIGINT) AS num_trips
FROM trip GROUP BY 1, 2"""
LOCATION_SUMMARY_SQL = TRIP_TABLE_SQL + """
SELECT PULocationID, avg(passenger_count), min(passenger_count), max(passenger_count),
       avg(fare_amount), min(fare_amount), max(fare_amount), CAST(count(*) AS BIGINT)
FROM trip GROUP BY 1"""
EXACT_P90_SQL = TRIP_TABLE_SQL + "SELECT CAST(count(trip_distance) AS BIGINT), quantile_cont(trip_distance, 0.9) FROM trip"
ABOVE_EXACT_P90_SQL = TRIP_TABLE_SQL + f"""
SELECT {TRIP_COLUMNS_SQL}, source_month, inserted_at FROM trip
WHERE trip_distance > (SELECT quantile_cont(trip_distance, 0.9) FROM trip)"""
LONG_TRIPS_BY_ZONE_SQL = TRIP_TABLE_SQL + """
SELECT PULocationID, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE trip_distance > t) AS BIGINT),
       CAST(count(*) FILTER (WHERE trip_distance > t) AS DOUBLE) / count(*)
FROM trip, (SELECT quantile_cont(trip_distance, 0.9) AS t FROM trip) GROUP BY PULocationID"""
NAMED_SUMMARY_SQL = TRIP_TABLE_SQL + """
SELECT s.PULocationID, s.day, l.Borough, l.Zone, s.a, s.b, s.c, s.d, s.e, s.f, s.g
FROM (SELECT PULocationID, CAST(CAST(pickup_datetime AS DATE) AS TIMESTAMP) AS day,
             avg(passenger_count) a, min(passenger_count) b, max(passenger_count) c, avg(fare_amount) d,
             min(fare_amount) e, max(fare_amount) f, CAST(count(*) AS BIGINT) g
      FROM trip GROUP BY 1, 2) s LEFT JOIN zone_lookup l ON l.LocationID = s.PULocationID"""
DAY_COUNTS_SQL = TRIP_TABLE_SQL + """
SELECT CAST(inserted_at AS DATE), CAST(count(*) AS BIGINT), CAST(count(DISTINCT source_month) AS BIGINT)
FROM trip GROUP BY 1"""
LOAD_AUDIT_SQL = TRIP_TABLE_SQL + """
SELECT r.source_file, CAST(r.n AS BIGINT), CAST(coalesce(t.n, 0) AS BIGINT)
FROM (SELECT source_file, count(*) AS n FROM (SELECT source_file FROM yellow_trips UNION ALL
      SELECT source_file FROM yellow_trips_2009 UNION ALL SELECT source_file FROM yellow_trips_2010)
      GROUP BY 1) r
LEFT JOIN (SELECT source_file, count(*) AS n FROM trip GROUP BY 1) t USING (source_file)"""
DROPPED_TRIPS_SQL = TRIP_TABLE_SQL + """
, outcomes AS (
  SELECT source_file, CASE
    WHEN NOT coalesce(tpep_pickup_datetime BETWEEN TIMESTAMP '2009-01-01' AND TIMESTAMP '2023-03-31', false) THEN 'pickup_time'
    WHEN PULocationID IS NULL OR PULocationID > 263 OR PULocationID NOT IN (SELECT LocationID FROM zone_lookup) THEN 'pickup_zone'
    WHEN DOLocationID IS NULL OR DOLocationID > 263 OR DOLocationID NOT IN (SELECT LocationID FROM zone_lookup) THEN 'dropoff_zone'
    WHEN passenger_count IS NULL OR isnan(passenger_count) OR tpep_dropoff_datetime IS NULL THEN 'incomplete'
    ELSE 'loaded' END AS outcome
  FROM yellow_trips
  UNION ALL
  SELECT source_file, CASE
    WHEN rid NOT IN (SELECT rid FROM windowed) THEN 'pickup_time'
    WHEN rid NOT IN (SELECT rid FROM matches WHERE side = 'pu') THEN 'pickup_zone'
    WHEN rid NOT IN (SELECT rid FROM matches WHERE side = 'do') THEN 'dropoff_zone'
    WHEN p IS NULL OR dropoff_ts IS NULL THEN 'incomplete' ELSE 'loaded' END
  FROM coord
  UNION ALL
  SELECT source_file, 'file_rejected' FROM raw_coord WHERE source_file NOT IN (SELECT path FROM accepted))
SELECT source_file, CASE WHEN source_file IN (SELECT path FROM accepted) THEN outcome ELSE 'file_rejected' END,
       CAST(count(*) AS BIGINT)
FROM outcomes GROUP BY 1, 2"""
CHUNK_START_SQL = ("CAST(DATE '1970-01-01' + INTERVAL (7 * CAST(floor(datediff('day', DATE '1970-01-01', "
                   "CAST(pickup_datetime AS DATE)) / 7) AS BIGINT)) DAY AS TIMESTAMP)")
PARTITIONED_TRIPS_SQL = TRIP_TABLE_SQL + f"""
SELECT {TRIP_COLUMNS_SQL}, source_month, inserted_at, {CHUNK_START_SQL} AS chunk_start FROM trip"""
TRIP_CHUNKS_SQL = TRIP_TABLE_SQL + f"""
SELECT {CHUNK_START_SQL} AS chunk_start, source_month, CAST(count(*) AS BIGINT),
       min(pickup_datetime), max(pickup_datetime) FROM trip GROUP BY 1, 2"""
TIME_RANGE_SQL = TRIP_TABLE_SQL + f"""
SELECT {TRIP_COLUMNS_SQL}, source_month, inserted_at FROM trip
WHERE pickup_datetime >= TIMESTAMP '2015-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2015-07-01 00:00:00'"""
NORMALIZED_ROWS_SQL = TRIP_TABLE_SQL + f"SELECT {TRIP_COLUMNS_SQL}, source_month FROM normalized"
COMPLETE_ROWS_SQL = TRIP_TABLE_SQL + f"SELECT {TRIP_COLUMNS_SQL}, source_month FROM complete"
STAGED_LOAD_SQL = TRIP_TABLE_SQL + f"SELECT {TRIP_COLUMNS_SQL}, source_month FROM trip"
QUARANTINE_SQL = TRIP_TABLE_SQL + f"""
SELECT {TRIP_COLUMNS_SQL}, source_month,
       CASE WHEN PULocationID NOT IN (SELECT LocationID FROM zone_lookup) THEN 'unknown_pickup_zone'
            ELSE 'unknown_dropoff_zone' END
FROM complete
WHERE PULocationID NOT IN (SELECT LocationID FROM zone_lookup) OR DOLocationID NOT IN (SELECT LocationID FROM zone_lookup)"""
DROPOFF_SUMMARY_SQL = TRIP_TABLE_SQL + """
SELECT DOLocationID, CAST(CAST(dropoff_datetime AS DATE) AS TIMESTAMP), avg(passenger_count), min(passenger_count),
       max(passenger_count), avg(fare_amount), min(fare_amount), max(fare_amount), CAST(count(*) AS BIGINT)
FROM trip GROUP BY 1, 2"""
ZONE_PAIRS_SQL = TRIP_TABLE_SQL + """
SELECT PULocationID, DOLocationID, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP), CAST(count(*) AS BIGINT),
       sum(trip_distance), sum(fare_amount)
FROM trip GROUP BY 1, 2, 3"""
HOURS_OF_WEEK_SQL = TRIP_TABLE_SQL + """
SELECT PULocationID, CAST((isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime) AS INTEGER), CAST(count(*) AS BIGINT)
FROM trip GROUP BY 1, 2"""
TO_AIRPORTS_SQL = TRIP_TABLE_SQL + f"""
SELECT {TRIP_COLUMNS_SQL}, source_month, inserted_at FROM trip
WHERE DOLocationID IN (SELECT LocationID FROM zone_lookup WHERE service_zone = 'Airports')"""
FOREIGN_KEYS_SQL = TRIP_TABLE_SQL + """
SELECT 'PULocationID', PULocationID, CAST(count(*) AS BIGINT) FROM complete
WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM zone_lookup) GROUP BY 2
UNION ALL
SELECT 'DOLocationID', DOLocationID, CAST(count(*) AS BIGINT) FROM complete
WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM zone_lookup) GROUP BY 2"""

ORACLE_SQL.update({
    "ingest_trips": LOADED_TRIPS_SQL,
    "reload_corrected_source": LOADED_TRIPS_SQL,
    "sort_by_pickup": LOADED_TRIPS_SQL,
    "bulk_load_database": LOADED_TRIPS_SQL,
    "read_trip_table_from_database": LOADED_TRIPS_SQL,
    "pickup_daily_summary": DAILY_SUMMARY_SQL,
    "refresh_daily_aggregates": DAILY_SUMMARY_SQL,
    "stream_daily_aggregates": DAILY_SUMMARY_SQL,
    "pickup_location_summary": LOCATION_SUMMARY_SQL,
    "pickup_daily_summary_named": NAMED_SUMMARY_SQL,
    "distance_p90_exact": EXACT_P90_SQL,
    "trips_above_p90_exact": ABOVE_EXACT_P90_SQL,
    "long_trips_by_pickup_zone": LONG_TRIPS_BY_ZONE_SQL,
    "export_day_counts": DAY_COUNTS_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "explain_dropped_trips": DROPPED_TRIPS_SQL,
    "dropoff_daily_summary": DROPOFF_SUMMARY_SQL,
    "zone_pair_monthly_counts": ZONE_PAIRS_SQL,
    "trips_per_hour_of_week": HOURS_OF_WEEK_SQL,
    "trips_by_dropoff_zone": TO_AIRPORTS_SQL,
    "rebuild_trip_table": LOADED_TRIPS_SQL.replace(
        "WHERE LocationID IN (SELECT LocationID FROM zone_lookup WHERE service_zone = 'Yellow Zone')",
        "WHERE LocationID IN (SELECT LocationID FROM zone_lookup)"),
    "write_time_partitioned": PARTITIONED_TRIPS_SQL,
    "list_trip_chunks": TRIP_CHUNKS_SQL,
    "trips_in_time_range": TIME_RANGE_SQL,
    "normalize_all_layouts": NORMALIZED_ROWS_SQL,
    "stage_trips_csv": NORMALIZED_ROWS_SQL,
    "drop_incomplete_trips": COMPLETE_ROWS_SQL,
    "load_staged_trips": STAGED_LOAD_SQL,
    "quarantine_invalid_trips": QUARANTINE_SQL,
    "check_trip_foreign_keys": FOREIGN_KEYS_SQL,
})

ORACLE_SQL.update({
    "validate_trip_schema": TRIP_TABLE_SQL + f"SELECT {TRIP_COLUMNS_SQL} FROM normalized",
    "write_clustered": PARTITIONED_TRIPS_SQL,
    "load_zone_dimension": "SELECT CAST(LocationID AS INTEGER), Borough, Zone, service_zone FROM zone_lookup",
})
