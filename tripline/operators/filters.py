"""Row filters of the trip pipeline.

Each one compares the raw, uncast column with a literal so that Catalyst
pushes the predicate into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline import config
from tripline.functions.timefn import ntz


def filter_known_zones(df: DataFrame, pickup: str = "PULocationID", dropoff: str = "DOLocationID",
                       max_zone: int = config.MAX_ZONE_ID) -> DataFrame:
    """Keep rows whose pickup and dropoff zone ids are both non-NULL and at most ``max_zone``.

    There is no lower bound: id 0 passes here and is caught by the
    foreign-key check against the location table.
    """
    return df.where(F.col(pickup).isNotNull() & F.col(dropoff).isNotNull()
                    & (F.col(pickup) <= max_zone) & (F.col(dropoff) <= max_zone))


def filter_pickup_window(df: DataFrame, column: str = "tpep_pickup_datetime",
                         lo: str = config.PICKUP_WINDOW_START,
                         hi: str = config.PICKUP_WINDOW_END) -> DataFrame:
    """Keep rows with ``lo <= pickup <= hi``, compared with the fraction of a second."""
    return df.where(F.col(column).between(ntz(lo), ntz(hi)))


def filter_service_zone(lookup: DataFrame, zones=config.YELLOW_SERVICE_ZONES) -> DataFrame:
    """Keep lookup rows whose service zone equals one of ``zones`` exactly."""
    return lookup.where(F.col("service_zone").isin(*zones))


def drop_incomplete(trips: DataFrame) -> DataFrame:
    """Drop trips without a passenger count, a pickup time or a dropoff time."""
    return trips.dropna(subset=["passenger_count", "pickup_datetime", "dropoff_datetime"])
