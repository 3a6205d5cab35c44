"""Spherical centroids for geometries with coordinates in degrees."""

from kerbline.functions.sql import Sql, let, struct


def _norm(x: Sql, y: Sql, z: Sql) -> Sql:
    return f"sqrt(pow({x}, 2D) + pow({y}, 2D) + pow({z}, 2D))"


def _arc_moments(line: Sql) -> Sql:
    """Integrate position along each great-circle edge from a to b: tan(angle / 2) * (a + b)."""
    unit_vector = struct(
        x="cos(radians(v.y)) * cos(radians(v.x))",
        y="cos(radians(v.y)) * sin(radians(v.x))",
        z="sin(radians(v.y))",
    )
    chord = _norm("a.x - b.x", "a.y - b.y", "a.z - b.z")
    bisector = _norm("a.x + b.x", "a.y + b.y", "a.z + b.z")
    moment = struct(
        weight=f"coalesce(try_divide({chord}, {bisector}), 0D)",
        x="a.x + b.x",
        y="a.y + b.y",
        z="a.z + b.z",
    )
    return let(
        "units",
        f"transform({line}, v -> {unit_vector})",
        f"zip_with(slice(units, 1, size(units) - 1), slice(units, 2, size(units) - 1), (a, b) -> {moment})",
    )


def centroid(parts: Sql) -> Sql:
    """Return the length-weighted centroid of all edges as longitude (x) and latitude (y).

    Averaging in degrees would overweight east-west edges. For a zero-length geometry, the first vertex
    is returned.
    """
    weighted_sum = struct(
        **{axis: f"total.{axis} + arc.weight * arc.{axis}" for axis in "xyz"}
    )
    zero = struct(x="0D", y="0D", z="0D")
    lon_lat = struct(
        x="degrees(atan2(total.y, total.x))",
        y="degrees(atan2(total.z, hypot(total.x, total.y)))",
    )
    return f"""aggregate(
        flatten(transform({parts}, arcs -> {_arc_moments("arcs")})),
        {zero},
        (total, arc) -> {weighted_sum},
        total -> IF(total = {zero}, {parts}[0][0], {lon_lat}))"""
