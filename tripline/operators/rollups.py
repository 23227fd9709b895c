"""Passenger and fare statistics per pickup zone.

Spark plans these as a partial aggregate before the shuffle and a final one
after it, so a hot pickup zone reaches the shuffle as one partial row per
task, not as its raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.numeric import round_half_even
from tripline.functions.timefn import day_start, month_start
from tripline.schemas import SUMMARY_COLUMNS
from tripline.session import broadcast_if_small


def summary_measures():
    """The aggregate columns of the pickup summaries."""
    return [F.avg("passenger_count").cast("double").alias("avg_passenger_count"),
            F.min("passenger_count").alias("min_passenger_count"),
            F.max("passenger_count").alias("max_passenger_count"),
            F.avg("fare_amount").cast("double").alias("avg_fare_amount"),
            F.min("fare_amount").alias("min_fare_amount"),
            F.max("fare_amount").alias("max_fare_amount"),
            F.count(F.lit(1)).alias("num_trips")]


def pickup_daily_summary(trips: DataFrame) -> DataFrame:
    """One row per pickup zone and calendar day (midnight, no time zone)."""
    return (trips.groupBy("PULocationID", day_start("pickup_datetime").alias("day"))
            .agg(*summary_measures()).select(*SUMMARY_COLUMNS))


def daily_summary_parts(trips: DataFrame, *sources: str) -> DataFrame:
    """The daily summary as sums and counts per source, zone and day; parts of a day can be added up."""
    return (trips.groupBy(*sources, "PULocationID", day_start("pickup_datetime").alias("day"))
            .agg(F.sum("passenger_count").alias("passengers"), F.count("passenger_count").alias("passenger_counts"),
                 F.min("passenger_count").alias("min_passenger_count"),
                 F.max("passenger_count").alias("max_passenger_count"),
                 F.sum("fare_amount").alias("fares"), F.count("fare_amount").alias("fare_amounts"),
                 F.min("fare_amount").alias("min_fare_amount"), F.max("fare_amount").alias("max_fare_amount"),
                 F.count(F.lit(1)).alias("num_trips")))


def merge_summary_parts(parts: DataFrame) -> DataFrame:
    """The daily pickup summary from the parts of all sources."""
    def mean(total: str, count: str) -> F.Column:
        return F.try_divide(F.sum(total).cast("double"), F.sum(count))

    return (parts.groupBy("PULocationID", "day")
            .agg(mean("passengers", "passenger_counts").alias("avg_passenger_count"),
                 F.min("min_passenger_count").alias("min_passenger_count"),
                 F.max("max_passenger_count").alias("max_passenger_count"),
                 mean("fares", "fare_amounts").alias("avg_fare_amount"),
                 F.min("min_fare_amount").alias("min_fare_amount"), F.max("max_fare_amount").alias("max_fare_amount"),
                 F.sum("num_trips").alias("num_trips")).select(*SUMMARY_COLUMNS))


def pickup_location_summary(trips: DataFrame) -> DataFrame:
    """One row per pickup zone over all days."""
    return trips.groupBy("PULocationID").agg(*summary_measures())


def round_summary(summary: DataFrame, digits: int = 2) -> DataFrame:
    """Round the double columns for display, ties to even; integers unchanged."""
    doubles = ["avg_passenger_count", "avg_fare_amount", "min_fare_amount", "max_fare_amount"]
    return summary.select([round_half_even(c, digits).alias(c) if c in doubles else F.col(c)
                           for c in summary.columns])


def name_summary(summary: DataFrame, location: DataFrame) -> DataFrame:
    """Attach the pickup zone's Borough and Zone from the location table (left join)."""
    names = location.select(F.col("LocationID").cast("int").alias("PULocationID"), "Borough", "Zone")
    joined = summary.join(broadcast_if_small(names), "PULocationID", "left")
    return joined.select("PULocationID", "day", "Borough", "Zone", *SUMMARY_COLUMNS[2:])


def demand_trend(summary: DataFrame, missing_months: DataFrame) -> DataFrame:
    """Daily trips per pickup zone without gaps, with the 28-day average now and 364 days before.

    A zone's series runs from its first day to the last day of any zone. Days of months that were
    never delivered are marked and left out of the averages; other days without trips count as
    zero. One task holds a zone's days, however many trips they had.
    """
    last = F.lit(summary.agg(F.max("day").cast("string")).first()[0]).cast("timestamp_ntz")
    days = (summary.groupBy("PULocationID").agg(F.min("day").alias("first"))
            .select("PULocationID", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 DAY"))).alias("day")))
    missing = missing_months.select(F.col("source_month").alias("month"), F.lit(False).alias("delivered"))
    series = (days.join(summary.select("PULocationID", "day", "num_trips"), ["PULocationID", "day"], "left")
              .withColumn("month", F.date_format("day", "yyyy-MM"))
              .join(broadcast_if_small(missing), "month", "left")
              .select("PULocationID", "day", F.coalesce("num_trips", F.lit(0)).alias("num_trips"),
                      F.coalesce("delivered", F.lit(True)).alias("month_delivered")))
    zone = Window.partitionBy("PULocationID").orderBy("day")
    recent = F.avg(F.when(F.col("month_delivered"), F.col("num_trips"))).over(zone.rowsBetween(-27, 0))
    return (series.withColumn("avg_28d", recent)
            .withColumn("avg_28d_year_ago", F.lag("avg_28d", 364).over(zone)))


def dropoff_daily_summary(trips: DataFrame) -> DataFrame:
    """One row per dropoff zone and calendar day of arrival, whatever day the trip began."""
    return trips.groupBy("DOLocationID", day_start("dropoff_datetime").alias("day")).agg(*summary_measures())


def zone_pair_monthly_counts(trips: DataFrame) -> DataFrame:
    """Trips, distance and fares per direction between two zones and month of pickup."""
    return (trips.groupBy("PULocationID", "DOLocationID", month_start("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("num_trips"), F.sum("trip_distance").alias("total_distance"),
                 F.sum("fare_amount").alias("total_fare")))


def trips_per_hour_of_week(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and whole hour since Monday midnight (0 to 167), all weeks together."""
    hour = F.weekday("pickup_datetime") * 24 + F.hour("pickup_datetime")
    return (trips.groupBy("PULocationID", hour.cast("int").alias("hour_of_week"))
            .agg(F.count(F.lit(1)).alias("num_trips")))


def trips_under_way(trips: DataFrame) -> DataFrame:
    """(day, peak_trips, peak_start, busy_seconds): the most trips under way at once on each day.

    A trip is under way from its pickup until just before its dropoff. It is cut at midnights
    into one piece per day, so days are counted independently of each other. Pieces become
    steps of +1 and -1 that are summed per instant before they are ordered, so one task holds
    at most a day's 86,400 seconds, however many trips there are.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    last = (end - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    pieces = (trips.where(end > start)
              .select(start.alias("start"), end.alias("end"), F.explode(F.sequence(start.cast("date"), last)).alias("date"))
              .select(F.col("date").cast("timestamp_ntz").alias("day"),
                      F.date_add("date", 1).cast("timestamp_ntz").alias("midnight"), "start", "end")
              .select("day", F.greatest("start", "day").alias("start"), F.least("end", "midnight").alias("end")))
    seconds = F.timestamp_diff("SECOND", F.col("start"), F.col("end"))
    steps = pieces.select("day", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step"), seconds.alias("busy")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("bigint").alias("busy")))))
    instants = steps.groupBy("day", "at").agg(F.sum("step").alias("step"), F.sum("busy").alias("busy"))
    running = instants.withColumn("under_way", F.sum("step").over(Window.partitionBy("day").orderBy("at")))
    return (running.groupBy("day").agg(F.max("under_way").alias("peak_trips"),
                                       F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_start"),
                                       F.sum("busy").alias("busy_seconds")))
