"""Comparison of two zone maps by the trips they would place differently, asked in SQL."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripline import config
from tripline.functions.geo import register_sql_functions
from tripline.operators.zones import build_zone_index, outline_box, zone_cells

QUERY = Path(__file__).with_name("zone_revision.sql")


def register_zone_cells(spark: SparkSession, cell_degrees: float = config.GRID_CELL_DEGREES, **maps: str) -> None:
    """Register the view ``zone_cells``: per grid cell, the outlines of each map that reach into it.

    ``maps`` names an array column for each view of outlines (OBJECTID, LocationID, wkt). Texts
    that do not parse fail with their OBJECTID.
    """
    indexes = {}
    for column, view in maps.items():
        outlines = spark.sql(f"""
            SELECT OBJECTID, LocationID, st_transform(coalesce(st_geomfromtext(wkt), raise_error(concat(
                'zone outline text does not parse for OBJECTID ', OBJECTID)))) AS outline FROM {view}""")
        indexes[column] = build_zone_index(outlines.select("*", *outline_box()), cell_degrees)
    zone_cells(**indexes).createOrReplaceTempView("zone_cells")


def zone_revision_impact(spark: SparkSession, cell_degrees: float = config.GRID_CELL_DEGREES) -> DataFrame:
    """Trips per end, current and revised zone, over the views of trips and both outline tables."""
    register_sql_functions(spark)
    register_zone_cells(spark, cell_degrees, current="zone_shapes", revised="zone_shapes_revised")
    return spark.sql(QUERY.read_text(encoding="utf-8").format(cell=repr(cell_degrees)))
