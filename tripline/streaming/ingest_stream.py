"""Continuous ingest: a stream over the delivery log drives the idempotent load.

Each micro-batch holds newly logged deliveries; ``foreachBatch`` runs the
batch load for them. The stream checkpoint records which log files were
processed; the load's ledger makes a replayed batch a no-op, so every
source lands exactly once even when the query stops between committing a
load and committing its offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripline import config
from tripline.plans.ingest import RawInputs, load_deliveries, stored_zone_index
from tripline.plans.warehouse import Warehouse

DELIVERY_LOG_SCHEMA = "delivery_id bigint, path string, delivered_at timestamp_ntz, size_bytes bigint"


def start_ingest_stream(spark: SparkSession, raw: RawInputs, log_dir: str, wh: Warehouse,
                        checkpoint: str, files_per_batch: int = 1, available_now: bool = True,
                        chunk_days: int = config.CHUNK_DAYS) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops after the files present."""
    index = stored_zone_index(spark, raw, wh)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_deliveries(batch.sparkSession, raw, batch, wh, chunk_days, index=index,
                        rejected_mode="append")

    log = (spark.readStream.schema(DELIVERY_LOG_SCHEMA)
           .option("maxFilesPerTrigger", files_per_batch).parquet(log_dir))
    writer = log.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_ingest_stream(spark: SparkSession, raw: RawInputs, log_dir: str, wh: Warehouse,
                      checkpoint: str, files_per_batch: int = 1) -> None:
    """Process every log file present now, then stop."""
    query = start_ingest_stream(spark, raw, log_dir, wh, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
