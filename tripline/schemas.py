"""The canonical trip schema and the check every normalized layout must pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CANONICAL_TRIP = T.StructType([
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
])

CANONICAL_NAMES = [f.name for f in CANONICAL_TRIP.fields]

# The stored trip table: canonical columns, the month of the delivered file
# and the time its file first arrived.
TRIP_TABLE_COLUMNS = CANONICAL_NAMES + ["source_month", "inserted_at"]

LOCATION = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

SUMMARY_COLUMNS = ["PULocationID", "day", "avg_passenger_count", "min_passenger_count",
                   "max_passenger_count", "avg_fare_amount", "min_fare_amount",
                   "max_fare_amount", "num_trips"]


class SchemaMismatch(ValueError):
    """A relation lacks canonical fields or carries them with other types."""


def validate_schema(df: DataFrame, expected: T.StructType = CANONICAL_TRIP,
                    label: str = "relation") -> DataFrame:
    """Return ``df`` reduced to the expected fields in canonical order.

    Fields match by name without regard to case and must have exactly the
    expected type; nullability, order and extra columns are not compared.
    Raises ``SchemaMismatch`` naming every missing or mistyped field. Only
    the schema is inspected, so the check costs no Spark job.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        found = actual.get(field.name.lower())
        if found is None:
            problems.append(f"{field.name}: missing")
        elif found.dataType != field.dataType:
            problems.append(f"{field.name}: {found.dataType.simpleString()} instead of "
                            f"{field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{label} does not meet the trip schema: " + "; ".join(problems))
    return df.select([df[actual[f.name.lower()].name].alias(f.name) for f in expected.fields])
