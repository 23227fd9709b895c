"""Trips to given zones open only the data files that hold them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripline.plans import chunks, ingest
from tripline.plans.warehouse import Warehouse, read_trips
from tripline.plans.zone_files import refresh_manifest, trips_to_zones
from tripline.sources import tables

from test_ingest import JAN, _load, bag, write_raw


def test_same_trips_from_fewer_files(spark, scratch):
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)

    def check():
        trips = read_trips(spark, wh)
        for zones in ([1], [3], [1, 3], [2, 3], [77], []):
            found = trips_to_zones(spark, wh, zones)
            assert bag(found) == bag(trips.where(F.col("DOLocationID").isin(zones)))
        only = trips_to_zones(spark, wh, [3])
        assert len(only.inputFiles()) == 1 < len(trips.inputFiles())

    check()
    listed = refresh_manifest(spark, wh).count()
    assert listed == len(read_trips(spark, wh).inputFiles())
    chunks.compact(spark, wh).collect()
    check()
    ingest.load_deliveries(spark, ingest.RawInputs.from_folder(spark, folder),
                           tables.read_table(spark, folder, tables.TRIP_FILES), wh, force_paths=[JAN])
    check()
