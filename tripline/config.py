"""Defaults shared by the jobs. Every value here is also a function parameter."""

# Canonical trip columns, in the order the staged CSV and the trip table use.
CANONICAL_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "passenger_count",
    "PULocationID",
    "DOLocationID",
    "pickup_datetime",
    "dropoff_datetime",
)

# Pickup window applied during normalization, both ends inclusive.
PICKUP_WINDOW_START = "2009-01-01 00:00:00"
PICKUP_WINDOW_END = "2023-03-31 00:00:00"

# Largest zone id accepted by the 2011+ layout (264 and 265 are "unknown" zones).
MAX_ZONE_ID = 263

# Service zones whose outlines are used to place coordinate trips.
YELLOW_SERVICE_ZONES = ("Yellow Zone",)

# Width of one time chunk of the trip table, counted from 1970-01-01 (a Thursday).
CHUNK_DAYS = 7

# Percentile answered by the long-trip queries.
DEFAULT_PERCENTILE = 0.9

# KLL sketch size. k = 4096 keeps the normalized rank error near 0.001,
# far inside the 0.01 rank bound the quantile queries promise.
SKETCH_K = 4096

# Largest number of staged rows written to one CSV file.
STAGED_ROWS_PER_FILE = 100_000

# Longest text a location column may hold.
MAX_TEXT_LENGTH = 50

# A table may be broadcast to every task only when it has at most this many rows.
BROADCAST_BYTE_LIMIT = 64 << 20

# Grid cell size, in degrees, of the zone index used by the spatial join.
GRID_CELL_DEGREES = 0.01

# Largest number of rows in one Parquet file of the trip table.
TRIP_ROWS_PER_FILE = 5_000_000

# Rows that one task sorts and writes when trips are clustered (about 150 MB).
CLUSTERED_ROWS_PER_TASK = 2_000_000
