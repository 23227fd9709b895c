"""Column builders: time buckets, coercions, WKT, reprojection, point-in-polygon."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tripline.functions import geo, numeric, timefn
from tripline.operators import zones

from conftest import ts


def test_time_helpers(spark):
    df = spark.createDataFrame([(ts("2024-01-04 02:30:00.900000"),), (ts("1969-12-31 23:59:59"),)],
                               "t timestamp_ntz")
    got = df.select(timefn.whole_seconds("t").alias("w"), timefn.day_start("t").alias("d"),
                    timefn.chunk_start("t").alias("c"), timefn.week_start("t").alias("wk"),
                    timefn.month_start("t").alias("m")).collect()
    assert got[0]["w"] == ts("2024-01-04 02:30:00")
    assert got[0]["d"] == ts("2024-01-04 00:00:00")
    # 2024-01-04 is a Thursday, so a chunk counted from 1970-01-01 (a Thursday) starts on it.
    assert got[0]["c"] == ts("2024-01-04 00:00:00")
    assert got[0]["wk"] == ts("2024-01-01 00:00:00")
    assert got[0]["m"] == ts("2024-01-01 00:00:00")
    assert got[1]["c"] == ts("1969-12-25 00:00:00")
    assert df.schema["t"].dataType.simpleString() == "timestamp_ntz"


def test_parse_text_timestamp(spark):
    texts = ["2010-02-03 05:01:00", "2010-02-30 25:61:00", "", "   ", "NULL", "2010-02-03", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(timefn.parse_text_timestamp("s")).collect()]
    assert got == [ts("2010-02-03 05:01:00")] + [None] * 6


def test_to_int_and_rounding(spark):
    df = spark.createDataFrame([("1.9",), ("0",), ("abc",), (None,), ("NaN",), ("-2.7",)], "s string")
    assert [r[0] for r in df.select(numeric.to_int("s")).collect()] == [1, 0, None, None, None, -2]
    d = spark.createDataFrame([(0.125,), (0.135,), (2.675,), (None,), (-1.005,)], "x double")
    got = [r[0] for r in d.select(numeric.round_half_even("x")).collect()]
    assert got[0] == 0.12 and got[3] is None
    for value, rounded in zip([0.125, 0.135, 2.675, -1.005], [got[0], got[1], got[2], got[4]]):
        assert abs(rounded - round(value * 100) / 100) < 1e-9 or abs(value * 100 - round(value * 100)) > 0.49


def test_reprojection_check_values(spark):
    df = spark.createDataFrame([(984250.0, 0.0), (990618.795050933, 203105.532317926)], "x double, y double")
    lon, lat = geo.unproject("x", "y")
    got = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    assert abs(got[0]["lon"] + 74.0) < 1e-9 and abs(got[0]["lat"] - (40 + 10 / 60)) < 1e-7
    assert abs(got[1]["lon"] + 73.9770229) < 1e-6 and abs(got[1]["lat"] - 40.7241521) < 1e-6


def test_wkt_decoding_and_round_trip(spark):
    rows = [(1, 5, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 1))"),
            (2, 6, "MULTIPOLYGON (((0 0,1 0,1 1,0 0)),  ((5   5, 6 5, 6 6, 5 5)))"),
            (3, 7, "  polygon((1.5e1 2, 3 4, 5 6, 1.5e1 2))  ")]
    shapes = spark.createDataFrame(rows, "OBJECTID bigint, LocationID bigint, wkt string")
    v = zones.zone_vertices(shapes).orderBy("OBJECTID", "part", "ring", "vertex").collect()
    assert len(v) == 5 + 4 + 4 + 4 + 4
    assert [(r.part, r.ring, r.vertex) for r in v if r.OBJECTID == 1][5] == (1, 2, 1)
    assert {r.part for r in v if r.OBJECTID == 2} == {1, 2}
    assert [r.x for r in v if r.OBJECTID == 3][0] == 15.0
    decoded = zones.decode_outlines(shapes)
    text = decoded.select("OBJECTID", geo.outline_to_wkt("kind", "outline").alias("w")).orderBy("OBJECTID")
    again = zones.decode_outlines(text.select("OBJECTID", F.lit(0).alias("LocationID"), F.col("w").alias("wkt")))
    assert [r.outline for r in again.orderBy("OBJECTID").collect()] == \
        [r.outline for r in decoded.orderBy("OBJECTID").collect()]
    assert text.collect()[1]["w"].startswith("MULTIPOLYGON (((")


def test_unparseable_wkt_names_the_row(spark):
    shapes = spark.createDataFrame([(41, 1, "POLYGON ((0 0, 1 1 1, 0 0))")],
                                   "OBJECTID bigint, LocationID bigint, wkt string")
    with pytest.raises(Exception, match="OBJECTID 41"):
        zones.zone_vertices(shapes).collect()


def _degree_zone_rows(spark):
    # Outer square 0..4 with a hole 1..2, plus a second zone made of two parts. Made up for the tests.
    rows = [(1, 1, [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
                     [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]]),
            (2, 2, [[[[10.0, 0.0], [11.0, 0.0], [11.0, 1.0], [10.0, 1.0], [10.0, 0.0]]],
                    [[[20.0, 0.0], [21.0, 0.0], [21.0, 1.0], [20.0, 1.0], [20.0, 0.0]]]])]
    df = spark.createDataFrame(rows, "OBJECTID bigint, LocationID bigint, outline array<array<array<array<double>>>>")
    pts = F.flatten(F.flatten("outline"))
    return df.select("*", F.array_min(F.transform(pts, lambda p: p[0])).alias("min_lon"),
                     F.array_min(F.transform(pts, lambda p: p[1])).alias("min_lat"),
                     F.array_max(F.transform(pts, lambda p: p[0])).alias("max_lon"),
                     F.array_max(F.transform(pts, lambda p: p[1])).alias("max_lat"))


@pytest.mark.parametrize("x,y,expected", [
    (3.0, 3.0, {1}),          # interior
    (4.0, 2.5, {1}),          # on an edge
    (4.0, 4.0, {1}),          # on a vertex
    (1.5, 1.5, set()),        # inside the hole
    (1.5, 1.0, {1}),          # on the hole's edge
    (20.5, 0.5, {2}),         # second part of a multipolygon
    (15.0, 0.5, set()),       # between the parts
    (None, 1.0, set()),       # NULL
    (math.nan, 1.0, set()),   # NaN
])
def test_point_in_outline(spark, x, y, expected):
    index = zones.build_zone_index(_degree_zone_rows(spark), cell_degrees=0.5)
    pts = spark.createDataFrame([(x, y)], "lon double, lat double")
    got = {r["LocationID"] for r in zones.match_points(pts, "lon", "lat", index).collect()}
    assert got == expected


def test_contains_sql_function(spark):
    geo.register_sql_functions(spark)
    edges = zones.outline_edges(F.col("outline"))
    rows = _degree_zone_rows(spark).where("OBJECTID = 1").select(edges.alias("edges"),
                                                                 F.size("outline").alias("np"))
    rows.createOrReplaceTempView("outline_edges_probe")
    got = spark.sql("SELECT st_contains_edges(edges, np, 3.0, 3.0) AS a, st_contains_edges(edges, np, 1.5, 1.5) AS b,"
                    " st_point(1.0, 2.0).x AS px FROM outline_edges_probe").first()
    assert got["a"] is True and got["b"] is False and got["px"] == 1.0
