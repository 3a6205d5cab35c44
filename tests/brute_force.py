"""Brute-force geometry and graph reference implementations, using different algorithms from the library."""

import json
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tests.support import read_rows

AIRY = (6377563.396, 6356256.909)
WGS84 = (6378137.0, 6356752.314245)
SCALE = 0.9996012717
ORIGIN = (math.radians(-2), math.radians(49))
BOX = (503000, 155000, 561000, 200000)


class Shape(NamedTuple):
    kind: str
    parts: list

    @property
    def is_line(self):
        return self.kind.endswith("LINESTRING")

    @property
    def envelope(self):
        xs, ys = zip(*(vertex for part in self.parts for vertex in part), strict=True)
        return min(xs), min(ys), max(xs), max(ys)

    @property
    def segments(self):
        return [
            pair
            for part in self.parts
            for pair in pairwise(part if len(part) > 1 else part * 2)
        ]

    @property
    def length(self):
        return sum(map(length, self.parts))


def length(line):
    return sum(math.dist(a, b) for a, b in pairwise(line))


def boxes_overlap(a, b):
    return a[2] >= b[0] and a[0] <= b[2] and a[3] >= b[1] and a[1] <= b[3]


def parse_wkt(wkt, degrees=False):
    """Parse WKT by rewriting it as JSON. Return None if it is invalid."""
    depths = {
        "POINT": 1,
        "LINESTRING": 1,
        "MULTILINESTRING": 2,
        "POLYGON": 2,
        "MULTIPOLYGON": 3,
    }
    try:
        keyword, body = re.fullmatch(
            r"\s*([A-Za-z]+)\s*(\([-+.\deE\s,()]+\))\s*", wkt
        ).groups()
        kind = keyword.upper()
        pairs = re.sub(r"([^\s,()]+)\s+([^\s,()]+)", r'["\1", "\2"]', body)
        nested = json.loads(pairs.replace("(", "[").replace(")", "]"))
        raw_parts = {
            1: lambda: [nested],
            2: lambda: nested,
            3: lambda: sum(nested, []),
        }[depths[kind]]()
        parts = [[(float(x), float(y)) for x, y in part] for part in raw_parts]
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
    if any((len(part) == 1) != (kind == "POINT") for part in parts):
        return None
    if kind.endswith("POLYGON") and any(part[0] != part[-1] for part in parts):
        return None
    if degrees and any(abs(x) > 180 or abs(y) > 90 for part in parts for x, y in part):
        return None
    return Shape(kind, parts)


def parse_grid_shape(row):
    shape = parse_wkt(row["geometry"], degrees=row["srid"] == 4326)
    if shape is None or row["srid"] not in (None, 27700, 4326):
        return None
    if row["srid"] == 4326:
        return Shape(
            shape.kind, [[to_grid(*vertex) for vertex in part] for part in shape.parts]
        )
    return shape


def redfearn(longitude, latitude):
    """Apply the transverse Mercator projection using the Redfearn power series in longitude."""
    a, b = AIRY
    n, e2 = (a - b) / (a + b), 1 - (b / a) ** 2
    s = math.sin(latitude)
    c = math.cos(latitude)
    t2 = math.tan(latitude) ** 2
    nu = a * SCALE / math.sqrt(1 - e2 * s * s)
    eta2 = (1 - e2 * s * s) / (1 - e2) - 1
    lat_diff = latitude - ORIGIN[1]
    lat_sum = latitude + ORIGIN[1]
    w = (longitude - ORIGIN[0]) * c
    arc = (
        (1 + n + 1.25 * n**2 + 1.25 * n**3) * lat_diff
        - (3 * n + 3 * n**2 + 21 / 8 * n**3) * math.sin(lat_diff) * math.cos(lat_sum)
        + 15 / 8 * (n**2 + n**3) * math.sin(2 * lat_diff) * math.cos(2 * lat_sum)
        - 35 / 24 * n**3 * math.sin(3 * lat_diff) * math.cos(3 * lat_sum)
    )
    north = (
        w**2 / 2
        + w**4 / 24 * (5 - t2 + 9 * eta2 + 4 * eta2**2)
        + w**6 / 720 * (61 - 58 * t2 + t2**2 + 270 * eta2 - 330 * t2 * eta2)
        + w**8 / 40320 * (1385 - 3111 * t2 + 543 * t2**2 - t2**3)
    )
    east = (
        w
        + w**3 / 6 * (1 + eta2 - t2)
        + w**5 / 120 * (5 - 18 * t2 + t2**2 + 14 * eta2 - 58 * t2 * eta2)
        + w**7 / 5040 * (61 - 479 * t2 + 179 * t2**2 - t2**3)
    )
    return 400000 + nu * east, -100000 + b * SCALE * arc + nu * s / c * north


def helmert(longitude, latitude, source, target, sign):
    e2 = 1 - (source[1] / source[0]) ** 2
    nu = source[0] / math.sqrt(1 - e2 * math.sin(latitude) ** 2)
    xy_radius = nu * math.cos(latitude)
    position = [
        xy_radius * math.cos(longitude),
        xy_radius * math.sin(longitude),
        nu * (1 - e2) * math.sin(latitude),
    ]
    rx, ry, rz = (
        math.radians(arcseconds / 3600) for arcseconds in (0.1502, 0.2470, 0.8421)
    )
    s = -20.4894e-6
    matrix = np.eye(3) + sign * np.array([[s, -rz, ry], [rz, s, -rx], [-ry, rx, s]])
    x, y, z = matrix @ position + sign * np.array([446.448, -125.157, 542.060])
    e2 = 1 - (target[1] / target[0]) ** 2
    for _ in range(6):
        nu = target[0] / math.sqrt(1 - e2 * math.sin(latitude) ** 2)
        latitude = math.atan2(z + e2 * nu * math.sin(latitude), math.hypot(x, y))
    return math.atan2(y, x), latitude


def to_grid(longitude, latitude):
    return redfearn(
        *helmert(math.radians(longitude), math.radians(latitude), WGS84, AIRY, -1)
    )


@cache
def to_degrees(easting, northing):
    """Convert grid coordinates to WGS84 degrees by iteratively inverting the projection."""
    longitude, latitude = ORIGIN
    for _ in range(14):
        x, y = redfearn(longitude, latitude)
        latitude += (northing - y) / AIRY[0]
        longitude += (easting - x) / AIRY[0] / math.cos(latitude)
    return tuple(map(math.degrees, helmert(longitude, latitude, AIRY, WGS84, 1)))


def single_line(shape):
    """Reduce a shape to one line and return (cleaning action, line), or None if it has no valid line."""
    parts = (
        [part for part in shape.parts if len(set(part)) > 1]
        if shape and shape.is_line
        else []
    )
    if not parts:
        return None
    if shape.kind == "LINESTRING":
        return "kept", parts[0]
    node_degrees = Counter(node for part in parts for node in (part[0], part[-1]))
    is_connected = (
        len(set(components([(part[0], part[-1]) for part in parts]).values())) == 1
    )
    if not is_connected or max(node_degrees.values()) > 2:
        return "longest", max(parts, key=length)
    line = [min(node_degrees, key=node_degrees.get)]
    while parts:
        part = parts.pop(
            next(i for i, part in enumerate(parts) if line[-1] in (part[0], part[-1]))
        )
        line += part[1:] if part[0] == line[-1] else part[-2::-1]
    return "merged", line


def to_fractions(numbers):
    return [Fraction(str(number)) for number in numbers]


class Polygon:
    """Spatial predicates that scan all of a polygon's edges, using exact arithmetic on decimal coordinates."""

    def __init__(self, shape):
        self.envelope = shape.envelope
        self.edges = [to_fractions((*a, *b)) for a, b in shape.segments]
        endpoints = np.array(shape.segments)
        self.low = endpoints.min(axis=1) - 1e-6
        self.high = endpoints.max(axis=1) + 1e-6

    def edges_near(self, low, high):
        return [
            self.edges[i]
            for i in np.flatnonzero(
                ((self.high >= low) & (self.low <= high)).all(axis=1)
            )
        ]

    def side(self, x, y):
        """Return 1 if the point is inside, 0 if it is on the boundary, and -1 if it is outside."""
        crossings = 0
        for x1, y1, x2, y2 in self.edges_near(
            (float(x), float(y)), (math.inf, float(y))
        ):
            orientation = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if (
                orientation == 0
                and min(x1, x2) <= x <= max(x1, x2)
                and min(y1, y2) <= y <= max(y1, y2)
            ):
                return 0
            crossings += (y1 <= y < y2 and orientation > 0) or (
                y2 <= y < y1 and orientation < 0
            )
        return 1 if crossings % 2 else -1

    def holds(self, x, y):
        return (
            boxes_overlap(self.envelope, (x, y, x, y))
            and self.side(*to_fractions((x, y))) >= 0
        )

    def stretches(self, shape):
        """Split a shape where it intersects the boundary and return (side, length) for each piece."""
        bbox = shape.envelope
        if not boxes_overlap(self.envelope, bbox):
            return [(-1, shape.length)]
        if not self.edges_near(bbox[:2], bbox[2:]):
            return [(self.side(*to_fractions(bbox[:2])), shape.length)]
        return [piece for a, b in shape.segments for piece in self._cut(a, b)]

    def _cut(self, a, b):
        (x, y), (end_x, end_y), splits = (
            to_fractions(a),
            to_fractions(b),
            {Fraction(0), Fraction(1)},
        )
        dx, dy = end_x - x, end_y - y
        for x1, y1, x2, y2 in (
            self.edges_near(np.minimum(a, b), np.maximum(a, b)) if a != b else []
        ):
            if determinant := dx * (y2 - y1) - dy * (x2 - x1):
                splits.add(((x1 - x) * (y2 - y1) - (y1 - y) * (x2 - x1)) / determinant)
            else:
                splits |= {
                    ((u - x) * dx + (v - y) * dy) / (dx * dx + dy * dy)
                    for u, v in ((x1, y1), (x2, y2))
                }
        for start, end in pairwise(sorted(t for t in splits if 0 <= t <= 1)):
            midpoint = (start + end) / 2
            yield self.side(x + midpoint * dx, y + midpoint * dy), float(
                end - start
            ) * math.dist(a, b)

    def contains(self, shape):
        sides = {side for side, _ in self.stretches(shape)}
        return 1 in sides and -1 not in sides

    def length_held(self, shape):
        return sum(length_m for side, length_m in self.stretches(shape) if side >= 0)


def distances(point, segments):
    """Return the distance from a point to each segment in an array of shape (n, 2, 2)."""
    start = segments[:, 0] - point
    end = segments[:, 1] - point
    direction = end - start
    projects_inside = ((start * direction).sum(axis=1) < 0) & (
        (end * direction).sum(axis=1) > 0
    )
    perp_distance = abs(start[:, 0] * end[:, 1] - start[:, 1] * end[:, 0]) / np.maximum(
        np.hypot(*direction.T), 1e-300
    )
    return np.where(
        projects_inside, perp_distance, np.minimum(np.hypot(*start.T), np.hypot(*end.T))
    )


def components(edges):
    """Map each node to the first visited node of its connected component."""
    neighbours, labels = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in neighbours:
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def dead_ends(edges):
    """Iteratively prune edges with a degree-1 endpoint from a dict of edges and return the pruned keys."""
    remaining = dict(edges)
    while True:
        node_degrees = Counter(node for edge in remaining.values() for node in edge)
        retained = {
            key: (a, b)
            for key, (a, b) in remaining.items()
            if node_degrees[a] > 1 and node_degrees[b] > 1
        }
        if len(retained) == len(remaining):
            return set(edges) - set(remaining)
        remaining = retained


def route_costs(edges):
    """Return each (a, b, cost, is_source) edge's shortest-path cost to a source, using Bellman-Ford."""
    min_cost = defaultdict(
        lambda: math.inf,
        {node: 0.0 for a, b, _, is_source in edges if is_source for node in (a, b)},
    )
    changed = True
    while changed:
        changed = False
        for a, b, cost, _ in edges:
            for src, dst in ((a, b), (b, a)):
                if min_cost[src] + cost < min_cost[dst]:
                    min_cost[dst], changed = min_cost[src] + cost, True
    return [
        None if min_cost[a] == math.inf else min(min_cost[a], min_cost[b])
        for a, b, _, _ in edges
    ]


@cache
def links(data_dir):
    """Return the road layer's rows, each with its `shape` in grid metres."""
    return [
        row | {"shape": parse_grid_shape(row)}
        for row in read_rows(data_dir, "road_link")
    ]


def distinct_links(data_dir):
    return list({link["id"]: link for link in links(data_dir)}.values())


def distinct_lines(data_dir):
    return [
        link
        for link in distinct_links(data_dir)
        if link["shape"] and link["shape"].is_line
    ]


def links_in_box(data_dir):
    return [
        link
        for link in links(data_dir)
        if link["shape"] and boxes_overlap(link["shape"].envelope, BOX)
    ]


@cache
def polygons(data_dir, layer):
    """Return (ID, name, Polygon) for each parseable boundary in a layer, sorted by ID."""
    rows = sorted(read_rows(data_dir, "boundaries"), key=lambda row: row["boundary_id"])
    shapes = ((row, parse_grid_shape(row)) for row in rows if row["layer"] == layer)
    return [
        (row["boundary_id"], row["name"], Polygon(shape))
        for row, shape in shapes
        if shape
    ]


@cache
def boroughs(data_dir):
    borough_names = {
        row["borough"].title() for row in read_rows(data_dir, "borough_areas")
    }
    districts = polygons(data_dir, "district_borough_unitary")
    return [
        (key, name.title(), polygon)
        for key, name, polygon in districts
        if name and name.title() in borough_names
    ]


@cache
def assignments(data_dir):
    """Map each link ID to the (ID, name) of every borough containing it, or to [(None, None)] if unmatched."""
    return {
        link["id"]: [
            (key, name)
            for key, name, polygon in boroughs(data_dir)
            if link["shape"] and polygon.contains(link["shape"])
        ]
        or [(None, None)]
        for link in distinct_links(data_dir)
    }


def ingested_roads(data_dir):
    """Return (link, borough, `single_line` result) for each row produced by borough assignment."""
    return [
        (link, borough, single_line(link["shape"]))
        for link in links_in_box(data_dir)
        for _, borough in assignments(data_dir)[link["id"]]
    ]
