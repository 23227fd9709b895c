"""Rules of the location dimension and the foreign keys of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline import config
from tripline.session import broadcast_if_small

TEXT_COLUMNS = ("Borough", "Zone", "service_zone")


def location_violations(lookup: DataFrame, max_length: int = config.MAX_TEXT_LENGTH) -> DataFrame:
    """One row per broken rule: NULL id, repeated id, or text over ``max_length`` code points."""
    ids = F.col("LocationID")
    null_id = lookup.where(ids.isNull()).select(
        F.lit("null_id").alias("rule"), ids.cast("bigint").alias("LocationID"),
        F.lit("LocationID").alias("column_name"), F.lit(None).cast("string").alias("value"))
    repeated = (lookup.where(ids.isNotNull()).groupBy("LocationID").count().where("count > 1")
                .select(F.lit("repeated_id").alias("rule"), ids.cast("bigint").alias("LocationID"),
                        F.lit("LocationID").alias("column_name"), ids.cast("string").alias("value")))
    # char_length counts Unicode code points; no trimming.
    too_long = lookup.select(ids.cast("bigint").alias("LocationID"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXT_COLUMNS
    ])).alias("t")).where(F.char_length("t.value") > max_length).select(
        F.lit("too_long").alias("rule"), "LocationID", "t.column_name", "t.value")
    return null_id.unionByName(repeated).unionByName(too_long)


def unknown_zone_counts(trips: DataFrame, location: DataFrame) -> DataFrame:
    """Per id column and non-NULL id missing from ``location``: the number of trips."""
    known = broadcast_if_small(location.select(F.col("LocationID").cast("int").alias("location_id")))
    out = None
    for column in ("PULocationID", "DOLocationID"):
        ids = (trips.where(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("location_id")).agg(F.count(F.lit(1)).alias("n_rows")))
        missing = ids.join(known, "location_id", "left_anti").select(
            F.lit(column).alias("column_name"), "location_id", "n_rows")
        out = missing if out is None else out.unionByName(missing)
    return out


def tag_unknown_zones(trips: DataFrame, location: DataFrame) -> DataFrame:
    """Add ``reason``: NULL when both ids exist in ``location``, else the first failing end."""
    known = broadcast_if_small(location.select(F.col("LocationID").cast("int").alias("_id"),
                                               F.lit(True).alias("_known")))
    pu = known.select(F.col("_id").alias("_pu_id"), F.col("_known").alias("_pu_ok"))
    do = known.select(F.col("_id").alias("_do_id"), F.col("_known").alias("_do_ok"))
    tagged = (trips.join(pu, F.col("PULocationID") == F.col("_pu_id"), "left")
              .join(do, F.col("DOLocationID") == F.col("_do_id"), "left"))
    reason = (F.when(F.col("_pu_ok").isNull(), F.lit("unknown_pickup_zone"))
              .when(F.col("_do_ok").isNull(), F.lit("unknown_dropoff_zone")))
    return tagged.withColumn("reason", reason).drop("_pu_id", "_pu_ok", "_do_id", "_do_ok")


def quarantine_rows(trips: DataFrame, location: DataFrame) -> DataFrame:
    """Rows whose pickup or dropoff id is non-NULL and absent from ``location``."""
    tagged = tag_unknown_zones(trips, location)
    return tagged.where(F.col("reason").isNotNull()
                        & (F.col("PULocationID").isNotNull() | F.col("DOLocationID").isNotNull()))


def check_location_key(lookup: DataFrame) -> None:
    """Raise unless every LocationID is non-NULL and unique (one small aggregate job)."""
    row = lookup.agg(F.count(F.lit(1)).alias("rows"), F.count("LocationID").alias("ids"),
                     F.countDistinct("LocationID").alias("distinct_ids")).first()
    if row["ids"] != row["rows"]:
        raise ValueError(f"location dimension has {row['rows'] - row['ids']} rows without LocationID")
    if row["distinct_ids"] != row["ids"]:
        raise ValueError(f"location dimension repeats {row['ids'] - row['distinct_ids']} LocationID values")
