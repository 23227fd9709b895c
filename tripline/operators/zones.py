"""Zone outlines: decoding, reprojection, enrichment and the grid index of the spatial join.

The zone tables are small dimensions (a few hundred outlines); the trip side
is the large one. The spatial join therefore builds a grid index over the
outlines once, checks its size, broadcasts it, and joins every trip point to
the index by its single grid cell: an equi-join that needs no shuffle of the
trips and adds no duplicate rows. Only then the bounding box and the exact
point-in-polygon test run, on the few candidate outlines of that cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline import config
from tripline.functions import geo
from tripline.operators.filters import filter_service_zone
from tripline.session import broadcast_if_small


def decode_outlines(shapes: DataFrame) -> DataFrame:
    """Add ``kind`` and the nested ``outline`` of each shape row; fail on text that does not parse.

    The failure is raised inside the job (``raise_error``) and names the
    OBJECTID of the offending row.
    """
    outline = geo.wkt_to_outline("wkt")
    checked = F.when(geo.outline_is_valid(outline), outline).otherwise(
        F.raise_error(F.concat(F.lit("zone outline text does not parse for OBJECTID "),
                               F.col("OBJECTID").cast("string"))))
    return shapes.select("*", geo.wkt_kind("wkt").alias("kind"), checked.alias("outline"))


def zone_vertices(shapes: DataFrame) -> DataFrame:
    """One row per outline vertex with its part, ring and position, in stored units."""
    decoded = decode_outlines(shapes).select("OBJECTID", "LocationID", "outline")
    parts = decoded.select("OBJECTID", "LocationID", F.posexplode("outline").alias("pi", "p"))
    rings = parts.select("OBJECTID", "LocationID", (F.col("pi") + 1).alias("part"),
                         F.posexplode("p").alias("ri", "r"))
    points = rings.select("OBJECTID", "LocationID", "part", (F.col("ri") + 1).alias("ring"),
                          F.posexplode("r").alias("vi", "pt"))
    return points.select("OBJECTID", "LocationID", F.col("part").cast("int").alias("part"),
                         F.col("ring").cast("int").alias("ring"),
                         (F.col("vi") + 1).cast("int").alias("vertex"),
                         F.col("pt")[0].alias("x"), F.col("pt")[1].alias("y"))


def reproject_vertices(shapes: DataFrame, proj: geo.LambertConic = geo.NY_LONG_ISLAND_FEET) -> DataFrame:
    """Every vertex as longitude and latitude degrees."""
    vertices = zone_vertices(shapes)
    lon, lat = geo.unproject("x", "y", proj)
    return vertices.select("OBJECTID", "LocationID", "part", "ring", "vertex",
                           lon.alias("lon"), lat.alias("lat"))


def _outline_in_degrees(outline: Column, proj: geo.LambertConic) -> Column:
    def to_degrees(pt):
        lon, lat = geo.unproject(pt[0], pt[1], proj)
        return F.array(lon, lat)
    return F.transform(outline, lambda part: F.transform(
        part, lambda ring: F.transform(ring, to_degrees)))


def outlines_in_degrees(shapes: DataFrame, proj: geo.LambertConic = geo.NY_LONG_ISLAND_FEET) -> DataFrame:
    """Shape rows with ``outline`` reprojected to [lon, lat] degrees."""
    decoded = decode_outlines(shapes)
    return decoded.withColumn("outline", _outline_in_degrees(F.col("outline"), proj))


def zone_shapes_to_wkt(shapes: DataFrame, proj: geo.LambertConic = geo.NY_LONG_ISLAND_FEET) -> DataFrame:
    """Each outline as POLYGON / MULTIPOLYGON text in longitude-latitude degrees."""
    deg = outlines_in_degrees(shapes, proj)
    return deg.select("OBJECTID", "LocationID", geo.outline_to_wkt("kind", "outline").alias("wkt"))


def enrich_zones(shapes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of outline rows to the lookup on LocationID; texts unchanged."""
    names = lookup.select("LocationID", "Borough", "Zone", "service_zone")
    return (shapes.select("OBJECTID", "LocationID")
            .join(broadcast_if_small(names), "LocationID", "left")
            .select("OBJECTID", "LocationID", "Borough", "Zone", "service_zone"))


def _points(outline: Column) -> Column:
    return F.flatten(F.flatten(outline))


def outline_box() -> list[Column]:
    """The bounding box of ``outline``."""
    pts = _points(F.col("outline"))
    lon, lat = F.transform(pts, lambda p: p[0]), F.transform(pts, lambda p: p[1])
    return [F.array_min(lon).alias("min_lon"), F.array_min(lat).alias("min_lat"),
            F.array_max(lon).alias("max_lon"), F.array_max(lat).alias("max_lat")]


def prepare_zones(shapes: DataFrame, lookup: DataFrame, service_zones=config.YELLOW_SERVICE_ZONES,
                  proj: geo.LambertConic = geo.NY_LONG_ISLAND_FEET) -> DataFrame:
    """Outlines of the chosen service zones, in degrees, with lookup names and bounding box.

    Keeps the nested ``outline`` column for the index; ``geometry`` is its WKT text.
    """
    chosen = filter_service_zone(lookup, service_zones).select("LocationID", "Borough", "Zone", "service_zone")
    outlines = shapes.select("OBJECTID", "LocationID", "wkt")
    deg = outlines_in_degrees(outlines.join(broadcast_if_small(chosen), "LocationID"), proj)
    return deg.select(
        "OBJECTID", "LocationID", "Borough", "Zone", "service_zone", *outline_box(),
        geo.outline_to_wkt("kind", "outline").alias("geometry"),
        "outline")


def outline_edges(outline: Column) -> Column:
    """struct(part, x1, y1, x2, y2) for every edge of every ring, closing edge included."""
    def ring_edges(part_no, ring):
        n = F.size(ring)
        return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.named_struct(
            F.lit("part"), part_no.cast("int"),
            F.lit("x1"), ring[i][0], F.lit("y1"), ring[i][1],
            F.lit("x2"), ring[F.pmod(i + 1, n)][0], F.lit("y2"), ring[F.pmod(i + 1, n)][1]))
    return F.flatten(F.transform(outline, lambda part, pi: F.flatten(
        F.transform(part, lambda ring: ring_edges(pi + 1, ring)))))


# An edge may lie so far (in degrees) outside a cell and still count as touching it.
CELL_MARGIN = 1e-6


def edges_in_cell(edges: str, cx: str, cy: str, cell_degrees: float) -> Column:
    """The edges that decide whether a point of one grid cell lies in the outline.

    The containment test counts the edges that a ray to +x crosses. Edges left of the cell, above
    or below it are never crossed. Those to its right are crossed if their ends lie on different
    sides of the ray, wherever they run, so an end shared by two of them cancels out. What remains
    are the edges that touch the cell and a few upright ones to its right: a single one if the
    cell lies wholly inside the outline, none if it lies outside.
    """
    s, m = repr(cell_degrees), repr(CELL_MARGIN)
    left, right = f"({cx} * {s} - {m})", f"(({cx} + 1) * {s} + {m})"
    low, high = f"({cy} * {s} - {m})", f"(({cy} + 1) * {s} + {m})"
    touching = (f"filter({edges}, e -> greatest(e.x1, e.x2) >= {left} AND least(e.x1, e.x2) <= {right} "
                f"AND greatest(e.y1, e.y2) >= {low} AND least(e.y1, e.y2) <= {high})")
    # Heights beyond the cell are all alike.
    ends = (f"array_sort(flatten(transform(filter({edges}, e -> least(e.x1, e.x2) > {right}), e -> transform("
            f"array(e.y1, e.y2), y -> named_struct('part', e.part, 'y', greatest({low}, least({high}, y)))))))")
    single = (f"aggregate({ends}, CAST(array() AS ARRAY<STRUCT<part: INT, y: DOUBLE>>), (kept, v) -> "
              "CASE WHEN try_element_at(kept, -1) = v THEN slice(kept, 1, size(kept) - 1) "
              "ELSE array_append(kept, v) END, kept -> transform(filter(kept, (v, i) -> i % 2 = 0), (v, i) -> "
              f"named_struct('part', v.part, 'x1', {right} + {s}, 'y1', v.y, 'x2', {right} + {s}, "
              "'y2', kept[2 * i + 1].y)))")
    return F.expr(f"concat({touching}, {single})")


@dataclass
class ZoneIndex:
    """Grid index of zone outlines: one row per outline and grid cell it reaches into."""

    cells: DataFrame
    cell_degrees: float

    def joinable(self) -> DataFrame:
        return self.cells


def build_zone_index(zones: DataFrame, cell_degrees: float = config.GRID_CELL_DEGREES,
                     id_columns=("OBJECTID", "LocationID")) -> ZoneIndex:
    """One row per outline and grid cell it reaches into, with the edges that matter there.

    ``zones`` needs ``outline`` in degrees plus min/max lon/lat. The size of
    the index is checked before it is broadcast.
    """
    s = float(cell_degrees)
    cells = zones.select(
        *id_columns, "min_lon", "min_lat", "max_lon", "max_lat",
        F.size("outline").cast("int").alias("nparts"),
        outline_edges(F.col("outline")).alias("edges"),
        F.explode(F.sequence(F.floor(F.col("min_lon") / s), F.floor(F.col("max_lon") / s))).alias("cx"),
        F.sequence(F.floor(F.col("min_lat") / s), F.floor(F.col("max_lat") / s)).alias("cys"),
    ).select("*", F.explode("cys").alias("cy")).drop("cys")
    cells = cells.withColumn("edges", edges_in_cell("edges", "cx", "cy", s)).where(F.size("edges") > 0)
    return ZoneIndex(broadcast_if_small(cells), s)


def match_points(df: DataFrame, lon: str, lat: str, index: ZoneIndex,
                 object_col: str | None = None, location_col: str = "LocationID") -> DataFrame:
    """Join each row's point to every indexed outline that contains it.

    Inner join: rows whose point is NULL, NaN or outside every outline give
    no row; a point on a border shared by k outlines gives k rows. Adds the
    matched outline's LocationID (and OBJECTID when ``object_col`` is set).
    """
    s = index.cell_degrees
    tol = geo.EDGE_TOLERANCE
    idx = index.joinable().select(
        F.col("cx").alias("_cx"), F.col("cy").alias("_cy"),
        *([F.col("OBJECTID").alias(object_col)] if object_col else []),
        F.col("LocationID").alias(location_col),
        F.col("min_lon").alias("_x0"), F.col("min_lat").alias("_y0"),
        F.col("max_lon").alias("_x1"), F.col("max_lat").alias("_y1"),
        F.col("nparts").alias("_np"), F.col("edges").alias("_edges"))
    x, y = F.col(lon), F.col(lat)
    pts = (df.where(x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y))
           .withColumn("_px", x).withColumn("_py", y)
           .withColumn("_cx", F.floor(x / s)).withColumn("_cy", F.floor(y / s)))
    joined = pts.join(idx, ["_cx", "_cy"]).where(
        F.col("_px").between(F.col("_x0") - tol, F.col("_x1") + tol)
        & F.col("_py").between(F.col("_y0") - tol, F.col("_y1") + tol)
        & geo.contains("_edges", "_np", "_px", "_py"))
    return joined.drop("_cx", "_cy", "_x0", "_y0", "_x1", "_y1", "_np", "_edges", "_px", "_py")


def zone_cells(**indexes: ZoneIndex) -> DataFrame:
    """One row per grid cell with the outlines of each index that reach into it.

    Every index gives an array column of its name; all must share one cell size. The table
    is checked for its size and broadcast if it is small, like the index itself.
    """
    out = None
    for name, index in indexes.items():
        cells = index.cells.groupBy("cx", "cy").agg(F.collect_list(F.struct(
            F.col("LocationID").cast("bigint").alias("id"), "min_lon", "min_lat", "max_lon", "max_lat", "nparts",
            "edges")).alias(name))
        out = cells if out is None else out.join(cells, ["cx", "cy"], "full_outer")
    return broadcast_if_small(out)


def with_zone_ids(df: DataFrame, lon: str, lat: str, cells: DataFrame, cell_degrees: float, **named: str) -> DataFrame:
    """``df`` with the ids of all zones that hold each row's point, one row per row of ``df``.

    ``named`` maps new array columns to the columns of ``zone_cells`` they are looked up in. An
    id stands once in its array even if several of its outlines hold the point. A point that
    is NULL, NaN or outside every outline gets an empty array.
    """
    own = ["_cx", "_cy", "_px", "_py"]
    real = ~F.isnan(lon) & ~F.isnan(lat)
    x, y = F.when(real, F.col(lon)), F.when(real, F.col(lat))
    near = cells.select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"),
                        *(F.col(c).alias(f"_{c}") for c in named.values()))
    points = df.select("*", x.alias("_px"), y.alias("_py"), F.floor(x / cell_degrees).alias("_cx"),
                       F.floor(y / cell_degrees).alias("_cy"))
    found = {name: F.expr(geo.zones_at_sql(f"_{c}", "_px", "_py")) for name, c in named.items()}
    return (points.join(near, ["_cx", "_cy"], "left")
            .select(*df.columns, *(ids.alias(name) for name, ids in found.items())))
