"""Parse a table's WKT geometry into the columns used by the spatial operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions import boxes, lines, wkt
from kerbline.functions.boxes import Box
from kerbline.functions.patches import TOLERANCE
from kerbline.functions.projection import (
    GRID_SRID,
    WGS84_SRID,
    grid_to_wgs84,
    wgs84_to_grid,
)
from kerbline.functions.sql import Sql, double, strings, struct
from kerbline.operators.columns import with_computed

IS_LINE = f"kind IN {strings(wkt.LINE_KINDS)}"
IS_AREA = f"kind IN {strings(wkt.POLYGON_KINDS)}"


def _with_parsed_vertices(df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    with_kind = df.selectExpr("*", f"{wkt.kind('geometry', kinds)} AS _kind")
    return with_kind.selectExpr(
        "*", f"IF(_kind IS NULL, NULL, {wkt.parts('geometry')}) AS _written"
    )


def with_grid_shape(
    layer: DataFrame, kinds: Sequence[str] = wkt.ALL_KINDS
) -> DataFrame:
    """Add `kind`, `parts` and `envelope` in grid metres, parsed from `geometry` and `srid`.

    A null SRID means grid metres, and WGS84 is reprojected. The new columns are null if the WKT is
    malformed or not one of `kinds`, a ring is unclosed, a coordinate is out of range or the SRID is unknown.
    """
    return _with_shape(
        _with_vertices_by_unit(layer, kinds),
        F.coalesce("_metres", wgs84_to_grid("_degrees")),
    )


def grid_shapes_in_bbox(layer: DataFrame, box: Box) -> DataFrame:
    """Return the rows of `with_grid_shape` whose envelope intersects the box, without clipping.

    Rows in grid metres are filtered right after parsing, so those outside the box are never sent to Python.
    """
    may_intersect = (
        f"_degrees IS NOT NULL OR {boxes.boxes_intersect('_bounds', box.sql)}"
    )
    with_bounds = _with_vertices_by_unit(layer, wkt.ALL_KINDS).selectExpr(
        "*", f"{boxes.envelope('_metres')} AS _bounds"
    )
    candidates = (
        with_computed(with_bounds, _near=may_intersect)
        .filter("_near")
        .drop("_near", "_bounds")
    )
    return filter_by_bbox(
        _with_shape(candidates, F.coalesce("_metres", wgs84_to_grid("_degrees"))), box
    )


def with_wgs84_shape(
    layer: DataFrame, kinds: Sequence[str] = wkt.ALL_KINDS
) -> DataFrame:
    """Add the same columns as `with_grid_shape`, in WGS84 degrees. Vertices already in degrees are unchanged."""
    return _with_shape(
        _with_vertices_by_unit(layer, kinds),
        F.coalesce("_degrees", grid_to_wgs84("_metres")),
    )


def _with_vertices_by_unit(layer: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Add the vertex columns `_metres` and `_degrees`. Exactly one is non-null for a valid row."""
    rings_closed = (
        f"(_kind NOT IN {strings(wkt.POLYGON_KINDS)} OR {wkt.rings_closed('_written')})"
    )
    in_metres = f"coalesce(srid, {GRID_SRID}) = {GRID_SRID} AND {rings_closed} AND {wkt.in_range('_written')}"
    in_degrees = (
        f"srid = {WGS84_SRID} AND {rings_closed} AND {wkt.in_lon_lat_range('_written')}"
    )
    return _with_parsed_vertices(layer, kinds).selectExpr(
        "*",
        f"IF({in_metres}, _written, NULL) AS _metres",
        f"IF({in_degrees}, _written, NULL) AS _degrees",
    )


def _with_shape(parsed: DataFrame, parts: Column) -> DataFrame:
    shapes = with_computed(
        parsed.withColumn("_parts", parts),
        kind="IF(_parts IS NULL, NULL, _kind)",
        parts="_parts",
        envelope=f"IF(_parts IS NULL, NULL, {boxes.envelope('_parts')})",
    )
    return shapes.drop("_kind", "_written", "_metres", "_degrees", "_parts")


def with_wgs84_parts(df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Add `parts` in degrees, parsed from `geometry`; null if it is malformed, out of range or not one of `kinds`."""
    parsed = _with_parsed_vertices(df, kinds)
    validated = parsed.selectExpr(
        "*", f"IF({wkt.in_lon_lat_range('_written')}, _written, NULL) AS parts"
    )
    return validated.drop("_kind", "_written")


def parse_lines(layer: DataFrame) -> DataFrame:
    """Return the line and multi-line rows, with their geometry in grid metres."""
    return with_grid_shape(layer, wkt.LINE_KINDS).filter("kind IS NOT NULL")


def parse_polygons(layer: DataFrame) -> DataFrame:
    """Return the polygon and multi-polygon rows, with their geometry in grid metres."""
    return with_grid_shape(layer, wkt.POLYGON_KINDS).filter("kind IS NOT NULL")


def filter_by_bbox(shapes: DataFrame, box: Box) -> DataFrame:
    """Return the shapes whose envelope intersects the box, without clipping."""
    return shapes.filter(boxes.boxes_intersect("envelope", box.sql))


def polygon_intersects(box: Box) -> Sql:
    """Test whether a polygon intersects the box: either its boundary does, or it contains the whole box."""
    edge_intersects = boxes.intersects_segment(box.grown(TOLERANCE).sql, "edge")
    boundary_intersects = (
        f"exists({lines.segments('parts')}, edge -> {edge_intersects})"
    )
    contains_corner = lines.contains_point("parts", double(box.xmin), double(box.ymin))
    may_intersect = boxes.boxes_intersect(box.sql, "envelope")
    is_inside = boxes.contains(box.sql, "envelope")
    return f"({may_intersect} AND ({is_inside} OR {boundary_intersects} OR {contains_corner}))"


def explode_segments(shapes: DataFrame) -> DataFrame:
    """Replace `parts` with one row per line or ring `_segment`. Avoids SQL lambdas so that codegen applies."""
    segment = struct(
        x1="_part[_end - 1].x",
        y1="_part[_end - 1].y",
        x2="_part[_end].x",
        y2="_part[_end].y",
    )
    exploded_parts = shapes.selectExpr("*", "explode(parts) AS _part")
    segment_ends = exploded_parts.selectExpr(
        "*", "explode(sequence(1, size(_part) - 1)) AS _end"
    )
    return with_computed(segment_ends, _segment=segment).drop("parts", "_part", "_end")


def with_single_line(shapes: DataFrame) -> DataFrame:
    """Add `line`, the shape reduced to a single valid line, and the `action` that produced it.

    A line is 'kept'. For a multi-line, zero-length parts are dropped; the rest are 'merged' if they form one
    continuous line, otherwise the 'longest' is used. Both columns are null if no valid line remains.
    """
    valid = shapes.selectExpr(
        "*", f"IF({IS_LINE}, {lines.valid_parts('parts')}, array()) AS _valid"
    )
    merged = valid.selectExpr(
        "*",
        f"IF(size(_valid) > 1, {lines.merge_line_parts('_valid')}, get(_valid, 0)) AS _merged",
    )
    action = f"""CASE
        WHEN size(_valid) = 0 THEN NULL
        WHEN kind = '{wkt.LINE}' THEN 'kept'
        WHEN _merged IS NOT NULL THEN 'merged'
        ELSE 'longest'
    END"""
    line = (
        f"IF(size(_valid) = 0, NULL, coalesce(_merged, {lines.longest_part('_valid')}))"
    )
    return with_computed(merged, action=action, line=line).drop("_valid", "_merged")
