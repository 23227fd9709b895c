"""Shared fixtures: one local session and small raw tables built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tripline.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


MODERN_SCHEMA = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                 "passenger_count double, trip_distance double, PULocationID bigint, DOLocationID bigint, "
                 "fare_amount double, source_file string")
PRE_2011_SCHEMA = {
    "yellow_trips_2009": ("Trip_Pickup_DateTime string, Trip_Dropoff_DateTime string, Passenger_Count bigint, "
                          "Trip_Distance double, Start_Lon double, Start_Lat double, End_Lon double, "
                          "End_Lat double, Fare_Amt double, source_file string"),
    "yellow_trips_2010": ("pickup_datetime string, dropoff_datetime string, passenger_count bigint, "
                          "trip_distance double, pickup_longitude double, pickup_latitude double, "
                          "dropoff_longitude double, dropoff_latitude double, fare_amount double, "
                          "source_file string"),
}
LOOKUP_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"
SHAPES_SCHEMA = "OBJECTID bigint, LocationID bigint, zone string, borough string, wkt string"
LOG_SCHEMA = "delivery_id bigint, path string, delivered_at timestamp_ntz, size_bytes bigint"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write each (rows, schema) pair as ``folder/name.parquet``; return the folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


# Two projected squares side by side, 2,000 ft wide, sharing the edge x = 984250,
# near the projection origin; zone 3 has no outline. Made up for the tests.
SQUARE_WKT = {
    1: "POLYGON ((982250 10000, 984250 10000, 984250 12000, 982250 12000, 982250 10000))",
    2: "POLYGON ((984250 10000, 986250 10000, 986250 12000, 984250 12000, 984250 10000))",
}


def small_lookup_rows():
    return [(1, "Borough A", "Zone One", "Yellow Zone"), (2, "Borough A", "Zone Two", "Yellow Zone"),
            (3, "Borough B", "Zone Three", "Boro Zone"), (263, "Borough B", "Last", "Boro Zone"),
            (264, "Unknown", "Not Valid", "N/A"), (265, "N/A", None, "N/A")]


def small_shapes_rows():
    return [(10, 1, "Zone One", "Borough A", SQUARE_WKT[1]), (20, 2, "Zone Two", "Borough A", SQUARE_WKT[2])]
