"""Geometry as plain Spark columns: WKT decoding, reprojection, point-in-polygon.

Outlines are arrays nested as parts -> rings -> points. A point-in-polygon
test runs over an edge array with higher-order functions, so the whole
spatial join stays inside the JVM; no geometry library is involved.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripline.functions.timefn import as_column

# Nested outline type after decoding: parts -> rings -> points -> [x, y].
OUTLINE_JSON_TYPE = "array<array<array<array<double>>>>"

# Characters a WKT body may hold once the keyword is removed.
WKT_BODY_PATTERN = r"^[-+0-9.eE ,()]+$"

# Distance, in the units of the outline, within which a point counts as lying on an edge.
EDGE_TOLERANCE = 1e-9


def wkt_kind(wkt) -> Column:
    """Upper-case geometry keyword, such as POLYGON or MULTIPOLYGON."""
    text = F.trim(F.regexp_replace(as_column(wkt), r"\s+", " "))
    return F.upper(F.regexp_extract(text, r"^([A-Za-z]+)", 1))


def wkt_to_outline(wkt) -> Column:
    """POLYGON / MULTIPOLYGON text to parts -> rings -> [x, y] arrays.

    Whitespace is normalized, separators are compacted, pairs 'x y' become
    JSON arrays and ``from_json`` reads each number as the nearest double.
    Text that is not a polygon gives NULL (see ``outline_is_valid``).
    """
    text = F.trim(F.regexp_replace(as_column(wkt), r"\s+", " "))
    kind = F.upper(F.regexp_extract(text, r"^([A-Za-z]+)", 1))
    body = F.trim(F.regexp_replace(text, r"^[A-Za-z]+", ""))
    compact = F.regexp_replace(body, r"\s*([(),])\s*", "$1")
    pairs = F.regexp_replace(compact, r"([^(), ]+) ([^(), ]+)", "[$1,$2]")
    as_json = F.translate(pairs, "()", "[]")
    nested = (F.when(kind == "POLYGON", F.concat(F.lit("["), as_json, F.lit("]")))
              .when(kind == "MULTIPOLYGON", as_json))
    parsed = F.from_json(F.when(body.rlike(WKT_BODY_PATTERN), nested), OUTLINE_JSON_TYPE)
    return parsed


def outline_is_valid(outline) -> Column:
    """Every part has rings, every ring has points, every point two numbers."""
    o = as_column(outline)
    return (o.isNotNull() & (F.size(o) > 0)
            & F.forall(o, lambda part: (F.size(part) > 0) & F.forall(
                part, lambda ring: (F.size(ring) >= 3) & F.forall(
                    ring, lambda pt: (F.size(pt) == 2) & pt[0].isNotNull() & pt[1].isNotNull()))))


@dataclass(frozen=True)
class LambertConic:
    """Lambert conformal conic projection on an ellipsoid, two standard parallels.

    Angles in degrees; false easting and northing in the projected unit,
    ``unit_m`` metres per projected unit. The inverse follows Snyder,
    Map Projections: A Working Manual (1987), equations 15-5 to 15-11.
    """

    semi_major_m: float
    inverse_flattening: float
    parallel_1: float
    parallel_2: float
    origin_lat: float
    origin_lon: float
    false_easting: float
    false_northing: float
    unit_m: float

    def constants(self):
        f = 1.0 / self.inverse_flattening
        e2 = 2 * f - f * f
        e = math.sqrt(e2)

        def m(phi):
            return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

        def t(phi):
            s = math.sin(phi)
            return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

        p1, p2, p0 = (math.radians(v) for v in (self.parallel_1, self.parallel_2, self.origin_lat))
        n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
        big_f = m(p1) / (n * t(p1) ** n)
        rho0 = self.semi_major_m * big_f * t(p0) ** n
        return e, n, big_f, rho0


# New York Long Island State Plane (NAD83, US survey feet): GRS80 ellipsoid,
# standard parallels 41 deg 02 min and 40 deg 40 min, origin 40 deg 10 min N 74 deg W,
# false easting 984,250 ft (300,000 m), false northing 0.
NY_LONG_ISLAND_FEET = LambertConic(
    semi_major_m=6378137.0,
    inverse_flattening=298.257222101,
    parallel_1=41 + 2 / 60,
    parallel_2=40 + 40 / 60,
    origin_lat=40 + 10 / 60,
    origin_lon=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
    unit_m=1200 / 3937,
)


def unproject(x, y, proj: LambertConic = NY_LONG_ISLAND_FEET, iterations: int = 8):
    """Projected (x, y) to (lon, lat) degrees, as two columns."""
    e, n, big_f, rho0 = proj.constants()
    a = proj.semi_major_m
    xm = (as_column(x) - F.lit(proj.false_easting)) * F.lit(proj.unit_m)
    dy = F.lit(rho0) - (as_column(y) - F.lit(proj.false_northing)) * F.lit(proj.unit_m)
    sign = 1.0 if n > 0 else -1.0
    rho = F.lit(sign) * F.sqrt(xm * xm + dy * dy)
    t = F.pow(rho / F.lit(a * big_f), F.lit(1.0 / n))
    theta = F.atan2(F.lit(sign) * xm, F.lit(sign) * dy)
    lon = F.degrees(theta / F.lit(n)) + F.lit(proj.origin_lon)
    half_pi = math.pi / 2
    start = F.lit(half_pi) - F.lit(2.0) * F.atan(t)
    # Fixed-point iteration for the latitude, folded over a short sequence so
    # the expression does not grow with the number of steps.
    lat_rad = F.aggregate(
        F.sequence(F.lit(1), F.lit(iterations)), start,
        lambda phi, _: F.lit(half_pi) - F.lit(2.0) * F.atan(
            t * F.pow((F.lit(1.0) - F.lit(e) * F.sin(phi)) / (F.lit(1.0) + F.lit(e) * F.sin(phi)),
                      F.lit(e / 2))))
    return lon, F.degrees(lat_rad)


# Point-in-outline test over an edge array. ``edges`` holds
# struct(part, x1, y1, x2, y2) for every ring of every part. A point matches
# when it lies on an edge, or when a ray to +x crosses the edges of one part
# an odd number of times (holes flip the parity, so a point inside a hole of
# that part does not match). Written as SQL text so that the DataFrame code
# and the SQL function registered by ``register_sql_functions`` share it.
_ON_EDGE = (
    "exists({edges}, e -> {px} BETWEEN least(e.x1, e.x2) - {tol} AND greatest(e.x1, e.x2) + {tol}"
    " AND {py} BETWEEN least(e.y1, e.y2) - {tol} AND greatest(e.y1, e.y2) + {tol}"
    " AND abs((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1))"
    " <= {tol} * sqrt((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)))"
)
_ODD_CROSSINGS = (
    "exists(sequence(1, {nparts}), p -> size(filter({edges}, e -> e.part = p"
    " AND ((e.y1 > {py}) <> (e.y2 > {py}))"
    " AND {px} < e.x1 + ({py} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1))) % 2 = 1)"
)
CONTAINS_SQL = "(" + _ON_EDGE + " OR " + _ODD_CROSSINGS + ")"


def contains_sql(edges: str, nparts: str, px: str, py: str, tol: float = EDGE_TOLERANCE) -> str:
    return CONTAINS_SQL.format(edges=edges, nparts=nparts, px=px, py=py, tol=repr(tol))


def contains(edges: str, nparts: str, px: str, py: str) -> Column:
    """True when point (px, py) is inside or on the outline given by ``edges``."""
    return F.expr(contains_sql(edges, nparts, px, py))


def point(x, y) -> Column:
    """A point as struct(x, y), longitude first."""
    return F.struct(as_column(x).alias("x"), as_column(y).alias("y"))


def outline_to_wkt(kind, outline) -> Column:
    """Nested [x, y] arrays back to POLYGON / MULTIPOLYGON text.

    Numbers are written with Spark's shortest round-trip double text.
    """
    def ring_text(ring):
        return F.concat(F.lit("("), F.array_join(
            F.transform(ring, lambda pt: F.concat_ws(" ", pt[0].cast("string"), pt[1].cast("string"))),
            ", "), F.lit(")"))

    def part_text(part):
        return F.concat(F.lit("("), F.array_join(F.transform(part, ring_text), ", "), F.lit(")"))

    o = as_column(outline)
    parts = F.array_join(F.transform(o, part_text), ", ")
    return (F.when(as_column(kind) == "POLYGON", F.concat(F.lit("POLYGON "), part_text(o[0])))
            .otherwise(F.concat(F.lit("MULTIPOLYGON ("), parts, F.lit(")"))))


EDGE_STRUCT_SQL = "array<struct<part:int,x1:double,y1:double,x2:double,y2:double>>"
GEOMETRY_SQL = "ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>"
POINT_SQL = "STRUCT<x: DOUBLE, y: DOUBLE>"
# A zone outline as a grid cell lists it (``tripline.operators.zones.zone_cells``).
CANDIDATES_SQL = ("ARRAY<STRUCT<id: BIGINT, min_lon: DOUBLE, min_lat: DOUBLE, max_lon: DOUBLE, max_lat: DOUBLE, "
                  f"nparts: INT, edges: {EDGE_STRUCT_SQL}>>")


def zones_at_sql(candidates: str, px: str, py: str, tol: float = EDGE_TOLERANCE) -> str:
    """The distinct ids of the candidate outlines that hold a point; an empty array for none."""
    return (f"coalesce(array_distinct(transform(filter({candidates}, z -> {px} BETWEEN z.min_lon - {tol!r} AND "
            f"z.max_lon + {tol!r} AND {py} BETWEEN z.min_lat - {tol!r} AND z.max_lat + {tol!r} AND "
            f"{contains_sql('z.edges', 'z.nparts', px, py, tol)}), z -> z.id)), array())")


def _each_point(change: str) -> str:
    return f"transform(geom, part -> transform(part, ring -> transform(ring, p -> {change})))"


def _geometry_functions(proj: LambertConic) -> dict[str, tuple[str, str, str]]:
    """Name -> (parameters, result type, body) of the SQL functions."""
    e, n, big_f, rho0 = proj.constants()
    x = f"((p[0] - {proj.false_easting!r}D) * {proj.unit_m!r}D)"
    y = f"({rho0!r}D - (p[1] - {proj.false_northing!r}D) * {proj.unit_m!r}D)"
    t = f"pow(sqrt({x} * {x} + {y} * {y}) / {proj.semi_major_m * big_f!r}D, {1 / n!r}D)"
    latitude = (f"degrees(aggregate(sequence(1, 8), pi() / 2 - 2 * atan({t}), (phi, i) -> pi() / 2 - 2 * atan({t} * "
                f"pow((1 - {e!r}D * sin(phi)) / (1 + {e!r}D * sin(phi)), {e / 2!r}D))))")
    text = "trim(regexp_replace(wkt, r'\\s+', ' '))"
    nested = (f"translate(regexp_replace(regexp_replace(trim(regexp_replace({text}, '^[A-Za-z]+', '')), "
              "r'\\s*([(),])\\s*', '$1'), '([^(), ]+) ([^(), ]+)', '[$1,$2]'), '()', '[]')")
    part = ("concat('(', array_join(transform({part}, ring -> concat('(', array_join(transform(ring, "
            "p -> concat_ws(' ', CAST(p[0] AS STRING), CAST(p[1] AS STRING))), ', '), ')')), ', '), ')')")
    edges = ("flatten(transform(geom, (part, k) -> flatten(transform(part, ring -> transform(ring, (p, i) -> "
             "named_struct('part', k + 1, 'x1', p[0], 'y1', p[1], 'x2', ring[(i + 1) % size(ring)][0], "
             "'y2', ring[(i + 1) % size(ring)][1]))))))")
    return {
        "st_point": ("x DOUBLE, y DOUBLE", POINT_SQL, "named_struct('x', x, 'y', y)"),
        "st_geomfromtext": ("wkt STRING", GEOMETRY_SQL,
                            f"from_json(CASE upper(regexp_extract({text}, '^([A-Za-z]+)', 1)) WHEN 'POLYGON' THEN "
                            f"concat('[', {nested}, ']') WHEN 'MULTIPOLYGON' THEN {nested} END, '{OUTLINE_JSON_TYPE}')"),
        "st_astext": (f"geom {GEOMETRY_SQL}", "STRING",
                      f"CASE WHEN size(geom) = 1 THEN concat('POLYGON ', {part.format(part='geom[0]')}) ELSE concat("
                      f"'MULTIPOLYGON (', array_join(transform(geom, part -> {part.format(part='part')}), ', '), ')') END"),
        "st_transform": (f"geom {GEOMETRY_SQL}", GEOMETRY_SQL, _each_point(
            f"array(degrees(atan2({x}, {y}) / {n!r}D) + {proj.origin_lon!r}D, {latitude})")),
        "st_flipcoordinates": (f"geom {GEOMETRY_SQL}", GEOMETRY_SQL, _each_point("array(p[1], p[0])")),
        "st_edges": (f"geom {GEOMETRY_SQL}", EDGE_STRUCT_SQL, edges),
        "st_contains_edges": (f"edges {EDGE_STRUCT_SQL}, nparts INT, px DOUBLE, py DOUBLE", "BOOLEAN",
                              contains_sql("edges", "nparts", "px", "py")),
        "st_intersects": (f"geom {GEOMETRY_SQL}, point {POINT_SQL}", "BOOLEAN",
                          "size(geom) > 0 AND st_contains_edges(st_edges(geom), size(geom), point.x, point.y)"),
        "st_zones_at": (f"candidates {CANDIDATES_SQL}, point {POINT_SQL}", "ARRAY<BIGINT>",
                        zones_at_sql("candidates", "point.x", "point.y")),
    }


def register_sql_functions(spark: SparkSession, proj: LambertConic = NY_LONG_ISLAND_FEET) -> None:
    """Make geometry callable from SQL as temporary functions.

    A geometry is the nested array of an outline: parts, rings, points. ``st_geomfromtext`` and
    ``st_astext`` read and write WKT, ``st_transform`` turns projected units into degrees of
    longitude and latitude, ``st_flipcoordinates`` swaps the axes, ``st_point(x, y)`` builds a
    point, and ``st_intersects(geometry, point)`` is true for points inside or on the border.
    For many points, ``st_zones_at(candidates, point)`` gives the ids of all outlines that hold
    a point among those of its grid cell.
    """
    for name, (parameters, result, body) in _geometry_functions(proj).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {result} RETURN {body}")
