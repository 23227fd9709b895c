"""Stopped folder swaps, repeated compaction, late days in the summary stream, stable trip keys."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from test_ingest import _load, write_raw
from tripline import storage
from tripline.operators import quantiles
from tripline.plans import chunks, swap
from tripline.plans.ingest import with_trip_keys
from tripline.plans.warehouse import Warehouse, read_summary, read_trips
from tripline.schemas import CANONICAL_NAMES
from tripline.streaming.aggregates_stream import start_watermarked_summary


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_compaction_stopped_between_moves_keeps_every_trip(spark, scratch, monkeypatch, stop_at):
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)
    before = rows_of(read_trips(spark, wh))
    moves, rename = [], storage.rename

    def stopping(session, source, target):
        moves.append(target)
        if len(moves) > stop_at:
            raise OSError("stopped")
        rename(session, source, target)

    monkeypatch.setattr(storage, "rename", stopping)
    with pytest.raises(OSError):
        chunks.compact(spark, wh)
    monkeypatch.setattr(storage, "rename", rename)
    if stop_at == 1:
        _load(spark, folder, wh)  # nothing is pending, yet the table is made whole
        assert rows_of(read_trips(spark, wh)) == before
    assert chunks.compact(spark, wh).count() > 0
    assert rows_of(read_trips(spark, wh)) == before
    assert chunks.compact(spark, wh).count() == 0


def test_recovery_leaves_partitions_that_the_new_content_dropped(spark, scratch):
    table, area = f"{scratch}/t", f"{scratch}/swap"
    made = spark.createDataFrame([(1, "a", 1), (2, "a", 2)], "v int, m string, c int")
    made.write.partitionBy("m", "c").parquet(table)
    new, old = swap.staging_folder(area, "t")
    made.where("c = 1").write.partitionBy("m", "c").parquet(new)
    swap.swap_in(spark, table, new, old, ["m=a"])
    swap.recover(spark, table, area, "t")
    assert [r.v for r in spark.read.parquet(table).collect()] == [1]


def test_watermarked_summary_counts_all_days_of_a_compacted_table(spark, scratch):
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)
    chunks.compact(spark, wh)
    start_watermarked_summary(spark, wh, f"{scratch}/out", f"{scratch}/check").awaitTermination()
    closed = spark.read.parquet(f"{scratch}/out").select("PULocationID", "day", "num_trips")
    daily = read_summary(spark, wh).select("PULocationID", "day", "num_trips")
    last = daily.agg(F.max("day")).first()[0]
    assert closed.count() > 0
    assert rows_of(closed.where(F.col("day") < F.date_sub(F.lit(last), 1))) == \
        rows_of(daily.where(F.col("day") < F.date_sub(F.lit(last), 1)))


def test_trip_keys_do_not_depend_on_order_or_other_rows(spark, scratch):
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)
    trips = read_trips(spark, wh).select(*CANONICAL_NAMES, "inserted_at", F.lit("2011-01").alias("source_month"),
                                         F.lit("a file").alias("source_file"))
    twice = trips.union(trips)
    keys = [r.trip_key for r in with_trip_keys(twice).collect()]
    other = {r.trip_key for r in with_trip_keys(twice.orderBy(F.desc("dropoff_datetime")).repartition(3)).collect()}
    assert len(set(keys)) == len(keys) and set(keys) == other
    assert {r.trip_key for r in with_trip_keys(trips).collect()} < set(keys)


@pytest.mark.parametrize("values", [[1.0, 2.0, math.inf], [-math.inf, 1.0, 2.0, 3.0, math.inf, math.inf],
                                    [-1.7e308, 1.7e308, 0.0, 5e-324], [7.0] * 5])
def test_exact_ranks_with_extreme_values_and_small_reads(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    found = quantiles.select_ranks(frame, list(range(len(values))), read_limit=1, buckets=4)
    assert [found[i] for i in range(len(values))] == sorted(values)
