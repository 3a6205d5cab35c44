"""Measurement and repair of planar line geometries.

A *line* is an array of vertices and a *segment* is `struct<x1, y1, x2, y2>`.
"""

from kerbline.functions.sql import Sql, let, struct


def _map_vertex_pairs(line: Sql, body: Sql) -> Sql:
    """Evaluate `body` for each consecutive vertex pair `a`, `b`; a single vertex is paired with itself."""
    count = f"greatest(size({line}) - 1, 1)"
    return f"zip_with(slice({line}, 1, {count}), slice({line}, -{count}, {count}), (a, b) -> {body})"


def total(values: Sql) -> Sql:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (so_far, term) -> so_far + term)"


def segments(parts: Sql) -> Sql:
    """Return all segments of a geometry. A point produces one zero-length segment."""
    segment = struct(x1="a.x", y1="a.y", x2="b.x", y2="b.y")
    return (
        f"flatten(transform({parts}, chain -> {_map_vertex_pairs('chain', segment)}))"
    )


def segment_length(segment: Sql) -> Sql:
    """Return the planar length of a segment."""
    return f"hypot({segment}.x2 - {segment}.x1, {segment}.y2 - {segment}.y1)"


def interpolate_coordinate(segment: Sql, axis: str, fraction: Sql) -> Sql:
    """Interpolate the 'x' or 'y' coordinate at the given fraction along a segment."""
    return (
        f"({segment}.{axis}1 + ({fraction}) * ({segment}.{axis}2 - {segment}.{axis}1))"
    )


def offset_from_segment(x: Sql, y: Sql, segment: Sql) -> tuple[Sql, Sql]:
    """Return the vector from the closest point on a segment to (x, y)."""
    dx = f"({segment}.x2 - {segment}.x1)"
    dy = f"({segment}.y2 - {segment}.y1)"
    px = f"({x} - {segment}.x1)"
    py = f"({y} - {segment}.y1)"
    fraction = f"least(1D, greatest(0D, try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})))"
    return f"({px} - {fraction} * {dx})", f"({py} - {fraction} * {dy})"


def distance_to_segment(x: Sql, y: Sql, segment: Sql) -> Sql:
    """Return the planar distance from (x, y) to the closest point on a segment."""
    return "sqrt(pow({}, 2D) + pow({}, 2D))".format(*offset_from_segment(x, y, segment))


def length(line: Sql) -> Sql:
    """Return the planar length of a line."""
    return total(_map_vertex_pairs(line, "hypot(b.x - a.x, b.y - a.y)"))


def total_length(parts: Sql) -> Sql:
    """Return the total planar length of all parts, excluding gaps between them."""
    return total(f"transform({parts}, measured -> {length('measured')})")


def area(rings: Sql, is_outer: Sql) -> Sql:
    """Return the planar area of the outer rings minus the area of the holes."""
    trapezoids = _map_vertex_pairs(
        "ring", "(b.x - a.x) * (a.y - ring[0].y + b.y - ring[0].y) / 2D"
    )
    signed_area = f"IF(adds, 1D, -1D) * abs({total(trapezoids)})"
    return total(f"zip_with({rings}, {is_outer}, (ring, adds) -> {signed_area})")


def contains_point(rings: Sql, x: Sql, y: Sql) -> Sql:
    """Run a point-in-polygon test by casting a ray east from (x, y) and applying the even-odd rule."""
    crosses = f"(e.y1 > {y}) != (e.y2 > {y}) AND {x} < e.x1 + ({y} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)"
    return f"(size(filter({segments(rings)}, e -> {crosses})) % 2 = 1)"


def valid_parts(parts: Sql) -> Sql:
    """Return the parts that have at least two distinct vertices."""
    return f"filter({parts}, tested -> exists(tested, v -> v != tested[0]))"


def longest_part(parts: Sql) -> Sql:
    """Return the longest part of a non-empty geometry, choosing the first on ties."""
    return let(
        "lengths",
        f"transform({parts}, measured -> {length('measured')})",
        f"element_at({parts}, int(array_position(lengths, array_max(lengths))))",
    )


def merge_line_parts(parts: Sql) -> Sql:
    """Merge parts of any order and direction into one line; return null if they branch or are disconnected."""
    endpoints = f"sort_array(flatten(transform({parts}, ended -> array(ended[0], element_at(ended, -1)))))"
    has_branch = let(
        "ends",
        endpoints,
        "array_contains(transform(ends, (v, i) -> v <=> get(ends, i + 2)), true)",
    )
    remaining = f"slice({parts}, 2, size({parts}))"
    initial = struct(line=f"{parts}[0]", unused=remaining)
    merged = f"aggregate({remaining}, {initial}, (walk, step) -> {_append_adjacent_part('walk')}, walk -> walk.line)"
    return f"IF({has_branch}, NULL, {merged})"


def _append_adjacent_part(acc: Sql) -> Sql:
    """Append the unused part that shares an endpoint with the line, or set the line to null if none does."""

    def touches_end(line: Sql) -> Sql:
        return f"(spare[0] = element_at({line}, -1) OR element_at(spare, -1) = element_at({line}, -1))"

    line, unused = f"{acc}.line", f"{acc}.unused"
    oriented_line = (
        f"IF(exists({unused}, spare -> {touches_end(line)}), {line}, reverse({line}))"
    )
    new_vertices = "slice(IF(spare[0] = element_at(turned, -1), spare, reverse(spare)), 2, size(spare))"
    extension = f"get(transform(filter({unused}, spare -> {touches_end('turned')}), spare -> {new_vertices}), 0)"
    remaining = f"filter({unused}, spare -> NOT {touches_end('turned')})"
    return let(
        "turned",
        oriented_line,
        struct(line=f"concat(turned, {extension})", unused=remaining),
    )
