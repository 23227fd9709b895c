"""Daily aggregates maintained from the stream of trip-table files.

The trip table's Parquet files are read as a file stream. Each micro-batch
names the source months whose files it brings, and those months' shares of
the daily aggregates are computed anew from their trips. Shares of all months
are added up when the aggregates are read, so a late row for an old day counts,
and a reloaded month leaves the days it no longer fills.

``start_watermarked_summary`` is the event-time variant: one-day tumbling
windows under a lateness watermark, each emitted once when it closes; rows
later than the watermark are not counted there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline import storage
from tripline.functions.timefn import day_start
from tripline.plans import publish
from tripline.plans.warehouse import TRIP_STORED, Warehouse, month_filter, read_trips_stored

def apply_batch(spark: SparkSession, batch: DataFrame, trips: Warehouse, target: Warehouse) -> list[str]:
    """Replace the target's aggregate shares of the source months that a batch of trip files belongs to."""
    publish.finish(spark, target)
    months = sorted(r["source_month"] for r in batch.select("source_month").distinct().collect())
    if months:
        area = publish.new_area(target)
        publish.write_aggregates(read_trips_stored(spark, trips).where(month_filter(months)), area)
        publish.record(spark, area, months, tables=("summary", "sketches"))
        for _ in publish.move_in(spark, target, area):
            pass
        storage.delete(spark, area)
    return months


def start_aggregate_stream(spark: SparkSession, trips: Warehouse, target: Warehouse, checkpoint: str,
                           files_per_batch: int = 200, available_now: bool = True) -> StreamingQuery:
    stream = (spark.readStream.schema(TRIP_STORED).option("maxFilesPerTrigger", files_per_batch)
              .parquet(trips.trips))

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, batch, trips, target)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_aggregate_stream(spark: SparkSession, trips: Warehouse, target: Warehouse, checkpoint: str,
                         files_per_batch: int = 200) -> None:
    query = start_aggregate_stream(spark, trips, target, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_watermarked_summary(spark: SparkSession, trips: Warehouse, out_path: str, checkpoint: str,
                              lateness: str = "1 day") -> StreamingQuery:
    """Per pickup zone and day, emitted once when the day's window closes.

    All files present at the start form one batch: files hold days in no
    particular order, so smaller batches would let a recent file close the
    windows of older trips that are still to be read.
    """
    stream = spark.readStream.schema(TRIP_STORED).parquet(trips.trips)
    # Watermarks need zone-aware timestamps; the session runs in UTC, so the
    # cast keeps the wall-clock value.
    timed = stream.withColumn("event_time", F.col("pickup_datetime").cast("timestamp"))
    windows = (timed.withWatermark("event_time", lateness)
               .groupBy(F.window("event_time", "1 day"), "PULocationID")
               .agg(F.avg("passenger_count").alias("avg_passenger_count"),
                    F.min("passenger_count").alias("min_passenger_count"),
                    F.max("passenger_count").alias("max_passenger_count"),
                    F.avg("fare_amount").alias("avg_fare_amount"),
                    F.min("fare_amount").alias("min_fare_amount"),
                    F.max("fare_amount").alias("max_fare_amount"),
                    F.count(F.lit(1)).alias("num_trips")))
    out = windows.select("PULocationID", day_start(F.col("window.start").cast("timestamp_ntz")).alias("day"),
                         "avg_passenger_count", "min_passenger_count", "max_passenger_count",
                         "avg_fare_amount", "min_fare_amount", "max_fare_amount", "num_trips")
    return (out.writeStream.outputMode("append").format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
