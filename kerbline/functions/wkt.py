"""Parsing and serialization of 2D well-known text (WKT).

A geometry is represented by its *parts*, `array<array<struct<x, y>>>`: one array of vertices per line or
ring. A point is one part with one vertex. Malformed WKT produces null instead of raising an error.
"""

import sys
from collections.abc import Iterable

from kerbline.functions import boxes
from kerbline.functions.coercion import DECIMAL_PATTERN
from kerbline.functions.sql import Sql, let, struct

POINT = "POINT"
LINE = "LINESTRING"
MULTILINE = "MULTILINESTRING"
POLYGON = "POLYGON"
MULTIPOLYGON = "MULTIPOLYGON"
LINE_KINDS = (LINE, MULTILINE)
POLYGON_KINDS = (POLYGON, MULTIPOLYGON)


def _list_pattern(item: str, at_least: int = 1) -> str:
    # Possessive quantifiers prevent the regex engine from recursing once per vertex.
    return rf"\s*+\({item}(?:,{item}){{{at_least - 1},}}+\)\s*+"


_VERTEX_PATTERN = rf"\s*+{DECIMAL_PATTERN}\s++{DECIMAL_PATTERN}\s*+"
_BODY_PATTERNS = {
    LINE: _list_pattern(_VERTEX_PATTERN, at_least=2),
    MULTILINE: _list_pattern(_list_pattern(_VERTEX_PATTERN, at_least=2)),
    POINT: rf"\s*+\({_VERTEX_PATTERN}\)\s*+",
    POLYGON: _list_pattern(_list_pattern(_VERTEX_PATTERN, at_least=4)),
    MULTIPOLYGON: _list_pattern(
        _list_pattern(_list_pattern(_VERTEX_PATTERN, at_least=4))
    ),
}
ALL_KINDS = tuple(_BODY_PATTERNS)


def kind(text: Sql, allowed_kinds: Iterable[str] = ALL_KINDS) -> Sql:
    """Return the uppercase geometry type, or null if the WKT is malformed or its type is not allowed."""
    cases = (
        rf"WHEN {text} RLIKE r'^\s*+(?i:{name}){_BODY_PATTERNS[name]}\z' THEN '{name}'"
        for name in allowed_kinds
    )
    return f"CASE {' '.join(cases)} END"


def parts(text: Sql) -> Sql:
    """Parse the vertices of WKT that has already been validated by `kind`."""
    coordinates = r"CAST(regexp_extract_all(listed, r'[^\s,]+', 0) AS ARRAY<DOUBLE>)"
    vertex = struct(x="numbers[n]", y="numbers[n + 1]")
    vertices = let(
        "numbers",
        coordinates,
        f"transform(sequence(0, size(numbers) - 2, 2), n -> {vertex})",
    )
    return rf"transform(regexp_extract_all({text}, r'\(([^()]++)\)', 1), listed -> {vertices})"


def in_range(
    parts: Sql, max_x: float = sys.float_info.max, max_y: float = sys.float_info.max
) -> Sql:
    """Check that all absolute coordinate values are within the limits; by default, that they are finite."""
    return boxes.contains(
        boxes.Box(-max_x, -max_y, max_x, max_y).sql, boxes.envelope(parts)
    )


def in_lon_lat_range(parts: Sql) -> Sql:
    """Check whether every vertex has a valid longitude and latitude."""
    return in_range(parts, 180, 90)


def rings_closed(parts: Sql) -> Sql:
    """Check whether every part starts and ends at the same vertex."""
    return f"forall({parts}, ring -> ring[0] = element_at(ring, -1))"


def outer_ring_flags(text: Sql) -> Sql:
    """Flag each ring in polygon WKT as an outer ring (true) or a hole (false)."""
    return rf"transform(regexp_extract_all({text}, r'([(,])\s*+\([^()]++\)', 1), before -> before = '(')"


def point_to_wkt(x: Sql, y: Sql) -> Sql:
    """Serialize a point as POINT WKT without losing precision; return null if either coordinate is null."""
    return f"concat('{POINT} (', string({x}), ' ', string({y}), ')')"


def _format_vertices(line: Sql) -> Sql:
    return f"concat('(', array_join(transform({line}, v -> concat(string(v.x), ' ', string(v.y))), ', '), ')')"


def line_to_wkt(line: Sql) -> Sql:
    """Serialize a line as LINESTRING WKT without losing precision; return null for null input."""
    return f"concat('{LINE} ', {_format_vertices(line)})"


def multiline_to_wkt(parts: Sql) -> Sql:
    """Serialize parts as MULTILINESTRING WKT without losing precision; return null for null input."""
    formatted_parts = f"transform({parts}, written -> {_format_vertices('written')})"
    return f"concat('{MULTILINE} (', array_join({formatted_parts}, ', '), ')')"
