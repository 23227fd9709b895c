"""Physical plans: broadcast spatial join, pushed filters, pruned chunks, no Python rows."""

from __future__ import annotations

from tripline import jobs
from tripline.operators.zones import build_zone_index, prepare_zones
from tripline.plans import chunks, ingest
from tripline.plans.warehouse import Warehouse, read_trips_stored
from tripline.sources.delivery import discover_trip_files
from tripline.sources.tables import TRIP_FILES, read_table

from test_ingest import _load, write_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_join_is_a_broadcast_equi_join(spark, sf0001):
    plan = _plan(jobs.assign_trip_zones(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.normalize_modern_trips(spark, sf0001))
    assert "PushedFilters" in plan
    pushed = plan[plan.index("PushedFilters"):].split("]", 1)[0]
    assert "PULocationID" in pushed and "tpep_pickup_datetime" in pushed
    scan = jobs.normalize_modern_trips(spark, sf0001)._jdf.queryExecution().executedPlan().collectLeaves().head()
    read_schema = scan.toString()
    assert "VendorID" not in read_schema and "tip_amount" not in read_schema


def test_no_python_evaluation_in_the_hot_paths(spark, sf0001):
    for df in (jobs.normalize_all_layouts(spark, sf0001), jobs.spatial_join_pickups(spark, sf0001),
               jobs.zone_shapes_to_wkt(spark, sf0001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_range_prunes_partitions(spark, scratch):
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)
    df = chunks.read_time_range(spark, wh, "2011-01-05 00:00:00", "2011-01-12 00:00:00")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().collectLeaves().head().toString()
    partition_filters = text[text.index("PartitionFilters: ["):].split("]", 1)[0]
    assert "chunk_start" in partition_filters


def test_a_load_shuffles_trips_once_and_before_their_keys_are_made(spark, scratch):
    folder = write_raw(spark, f"{scratch}/raw")
    raw = ingest.RawInputs.from_folder(spark, folder)
    found = [r.asDict() for r in discover_trip_files(read_table(spark, folder, TRIP_FILES)).where("status = 'accepted'").collect()]
    paths = {}
    for r in found:
        paths.setdefault(r["layout"], []).append(r["path"])
    known = spark.createDataFrame([(r["path"], r["first_delivered_at"]) for r in found],
                                  "path string, inserted_at timestamp_ntz")
    index = build_zone_index(prepare_zones(raw.shapes, raw.lookup))

    def rows(slice_rows):
        return ingest.cleaned_rows(raw, paths, index, raw.lookup, known, slice_rows=slice_rows)

    plan = _plan(rows(1_000_000))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(source_month" in line]
    assert len(shuffles) == 1 and plan.index("sha2(") < plan.index(shuffles[0])
    assert "hashpartitioning(" not in plan[:plan.index(shuffles[0])]
    # Months dealt to several tasks keep their trips and keys.
    whole, sliced = (sorted(map(str, rows(n).collect())) for n in (1_000_000, 2))
    assert whole == sliced and len(whole) > 5


def test_clustering_shuffles_keys_as_bytes_and_keeps_them(spark, scratch):
    folder = write_raw(spark, f"{scratch}/raw")
    wh = Warehouse(f"{scratch}/wh")
    _load(spark, folder, wh)
    stored = read_trips_stored(spark, wh)
    rows = chunks.clustered(stored, 3)
    plan = _plan(rows)
    assert plan.index("Exchange rangepartitioning") < plan.index("unhex(")
    assert sorted(map(str, rows.collect())) == sorted(map(str, stored.collect()))
