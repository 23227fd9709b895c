"""tripline: trip-record analytics on Spark.

Normalizes monthly taxi-trip deliveries of three historical layouts into one
validated schema, assigns zones to coordinate trips with a distributed
point-in-polygon join, stores trips in a time-partitioned table that can be
reloaded safely, maintains daily rollups and mergeable distance sketches in
batch or streaming mode, and produces duplicate-free daily exports.

Everything runs as DataFrame / SQL / Structured Streaming jobs.
"""

__version__ = "0.1.0"
