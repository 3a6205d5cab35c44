"""Distance joins between points and lines, and clustering of points, as equi-joins on grid cells.

Points have an `easting` and `northing` in whole metres and are deduplicated by position first.
Lines have the `parts` column added by `shapes.with_grid_shape`.

A segment is never compared with every position in a dense cell. It is tested against their bounding box,
and only if that is inconclusive is it joined to the cell's subcells, which are handled recursively.

Where points are dense, most matches are nearby. These are resolved first, and only the rest use the full radius.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import boxes, lines
from kerbline.functions.boxes import Box
from kerbline.functions.sql import Sql, double, let, struct
from kerbline.operators.columns import union_all, with_computed
from kerbline.operators.graph import with_component, z_order
from kerbline.operators.joins import (
    fits_broadcast,
    join_lookup,
    null_safe_join,
    possible_matches,
)
from kerbline.operators.materialize import Materialized, materialize
from kerbline.operators.shapes import explode_segments

POSITION_COLUMNS = ("easting", "northing")
_CELL_KEY = ("_cell_x", "_cell_y")
_JOIN_KEY = ("_level", *_CELL_KEY)

# A cell with more than DENSE_CELL_THRESHOLD positions is split into cells REFINEMENT_FACTOR times narrower.
DENSE_CELL_THRESHOLD = 32
REFINEMENT_FACTOR = 4

# A set of positions is dense if more than this fraction of them fall in dense cells.
_DENSE_SHARE = 0.1

_DISTANCE = lines.distance_to_segment("easting", "northing", "_segment")
_CORNERS = list(
    itertools.product(("_crowd.xmin", "_crowd.xmax"), ("_crowd.ymin", "_crowd.ymax"))
)

# Bounds are relaxed by this many metres, so that floating-point error never prunes a matching segment.
_TOLERANCE_M = 1e-4


@dataclass(frozen=True)
class Candidates:
    """Candidate segments and positions for a distance join, keyed by grid cell, with few positions per cell."""

    segments: DataFrame
    positions: Materialized

    def pairs(self, reach_m: Sql, how: str = "inner") -> DataFrame:
        """Join each `_segment` to the positions within `reach_m` of it. A pair appears once per shared cell."""
        return join_lookup(
            self.segments, self.positions, _JOIN_KEY, how, _within_distance(reach_m)
        )


def lines_near_points(
    shapes: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Return the distinct rows, without `parts`, of the lines within the radius of any point."""
    positions = materialize(points.select(*POSITION_COLUMNS).dropna().distinct()).rows
    prechecked = materialize(_with_near_start(shapes, positions, radius_m)).rows
    unresolved = prechecked.filter("NOT _near").drop("_near")
    matched = candidates_for_any(unresolved, positions, radius_m).pairs(
        double(radius_m), "left_semi"
    )
    return (
        prechecked.filter("_near")
        .drop("_near", "parts")
        .unionByName(matched.drop("_segment", *_JOIN_KEY))
        .distinct()
    )


def with_nearest_line(
    points: DataFrame,
    shapes: DataFrame,
    labels: Sequence[str],
    radius_m: float,
    tie_m: float,
) -> DataFrame:
    """Add `distance_m` to the nearest line and that line's labels, or nulls if no line is within the radius.

    Lines at most `tie_m` further away than the nearest count as ties, broken by the lowest labels. One join
    finds the minimum distances and a second the matching lines; pairs are aggregated without being materialized.
    """
    points = materialize(points).rows
    labelled_lines = materialize(shapes.select(*labels, "parts")).rows
    remaining = points.select(*POSITION_COLUMNS).dropna().distinct()
    matches = []
    if _are_dense(remaining, 2 * radius_m):
        nearby = materialize(
            _find_nearest_lines(
                remaining, labelled_lines, labels, radius_m / REFINEMENT_FACTOR, tie_m
            )
        )
        remaining = join_lookup(remaining, nearby, POSITION_COLUMNS, "left_anti")
        matches = [nearby.rows]
    matches.append(
        _find_nearest_lines(remaining, labelled_lines, labels, radius_m, tie_m)
    )
    return join_lookup(
        points, materialize(union_all(matches)), POSITION_COLUMNS, "left"
    )


def _find_nearest_lines(
    positions: DataFrame,
    shapes: DataFrame,
    labels: Sequence[str],
    radius_m: float,
    tie_m: float,
) -> DataFrame:
    """Return the positions with a line within the radius, with the tie-broken labels and minimum `distance_m`.

    Label columns are wide, so they are fetched only from cells where a position matched its nearest line or a tie.
    """
    candidates = candidates_for_nearest(shapes, positions, radius_m, tie_m)
    max_tie_distance = f"distance_m + {double(tie_m)}"
    nearest_cells = materialize(
        candidates.pairs(double(radius_m + tie_m))
        .groupBy(*POSITION_COLUMNS, *_JOIN_KEY)
        .agg(F.expr(f"min({_DISTANCE}) AS _least_in_cell"))
        .withColumn(
            "distance_m",
            F.min("_least_in_cell").over(Window.partitionBy(*POSITION_COLUMNS)),
        )
        .filter(
            f"distance_m <= {double(radius_m)} AND _least_in_cell <= {max_tie_distance}"
        )
        .drop("_least_in_cell")
    )
    segments = candidates.segments
    if not fits_broadcast(nearest_cells):
        segments = possible_matches(segments, nearest_cells, _JOIN_KEY)
    tied_pairs = Candidates(segments, nearest_cells).pairs(max_tie_distance)
    best_matches = tied_pairs.groupBy(*POSITION_COLUMNS).agg(
        F.min(F.struct(*labels, "distance_m")).alias("winner")
    )
    return best_matches.select(*POSITION_COLUMNS, "winner.*")


def _are_dense(positions: DataFrame, cell_m: float) -> bool:
    cell_counts = (
        _with_cell(positions, cell_m)
        .groupBy(*_CELL_KEY)
        .agg(F.expr("count(*) AS size"))
    )
    return bool(
        cell_counts.selectExpr(
            f"sum(IF(size > {DENSE_CELL_THRESHOLD}, size, 0)) > {double(_DENSE_SHARE)} * sum(size)"
        ).first()[0]
    )


def _within_distance(reach_m: Sql) -> Sql:
    """Test whether a position is within `reach_m` of `_segment`, using a cheaper envelope check as a prefilter."""
    margin = f"({reach_m} + {double(_TOLERANCE_M)})"
    envelope_checks = (
        f"{column} + {margin} >= least(_segment.{axis}1, _segment.{axis}2)"
        f" AND {column} - {margin} <= greatest(_segment.{axis}1, _segment.{axis}2)"
        for column, axis in zip(POSITION_COLUMNS, "xy", strict=True)
    )
    return " AND ".join([*envelope_checks, f"{_DISTANCE} <= {reach_m}"])


def _with_near_start(
    shapes: DataFrame, positions: DataFrame, radius_m: float
) -> DataFrame:
    """Add `_near`: whether a line's first segment is within the radius of a single candidate position.

    The candidate is the position nearest to the centre of the cell in which the line starts. A cell's diagonal
    equals the radius, so only lines that start in an empty cell can be unresolved. Only unresolved lines keep `parts`.
    """
    cell_m = radius_m / math.sqrt(2)
    width = double(cell_m)
    distance_to_centre = f"hypot(easting - (_cell_x + 0.5D) * {width}, northing - (_cell_y + 0.5D) * {width})"
    nearest = F.expr(f"min(struct({distance_to_centre}, easting, northing)) AS tried")
    cells = (
        _expand_to_neighbour_cells(positions, cell_m)
        .groupBy(*_CELL_KEY)
        .agg(nearest)
        .select(*_CELL_KEY, "tried.easting", "tried.northing")
    )
    first_segment = struct(
        x1="parts[0][0].x", y1="parts[0][0].y", x2="parts[0][1].x", y2="parts[0][1].y"
    )
    line_starts = with_computed(
        shapes,
        _segment=first_segment,
        **{f"_cell_{axis}": f"floor(parts[0][0].{axis} / {width})" for axis in "xy"},
    )
    joined = join_lookup(
        line_starts,
        materialize(cells),
        _CELL_KEY,
        "left",
        _within_distance(double(radius_m)),
    )
    flagged = joined.select(*shapes.columns, F.expr("easting IS NOT NULL AS _near"))
    return flagged.withColumn("parts", F.expr("IF(_near, NULL, parts)"))


def candidates_for_any(
    shapes: DataFrame, points: DataFrame, radius_m: float
) -> Candidates:
    """Return candidates that include at least one match for every segment within the radius of any point."""
    return _find_candidates(
        shapes, points, radius_m, partial(_drop_matched_segments, radius_m=radius_m)
    )


def candidates_for_nearest(
    shapes: DataFrame, points: DataFrame, radius_m: float, tie_m: float
) -> Candidates:
    """Return candidates that include each point's nearest segment within the radius, and any ties."""
    return _find_candidates(
        shapes, points, radius_m + tie_m, partial(_drop_dominated_segments, tie_m=tie_m)
    )


def _find_candidates(
    shapes: DataFrame,
    points: DataFrame,
    radius_m: float,
    prune_pairs: Callable[[DataFrame], DataFrame],
) -> Candidates:
    """Refine the grid until no dense cells remain, following only the segment-cell pairs that `prune_pairs` keeps."""
    positions = points.select(*POSITION_COLUMNS).dropna().distinct()
    cell_m = 2 * radius_m
    all_segments, all_entries = [], []
    for level in itertools.count():
        next_cell_m = cell_m / REFINEMENT_FACTOR if level else cell_m
        representatives, positions = _collapse_dense_cells(positions, next_cell_m)
        if level == 0:
            entries = _materialize_neighbour_cells(representatives, cell_m)
            segments = _assign_segment_cells(
                shapes, Box(*(bound or 0 for bound in entries.metrics["span"])), cell_m
            )
        else:
            entries = materialize(_with_cell(representatives, cell_m))
        all_segments.append(segments.withColumn("_level", F.lit(level)))
        all_entries.append(
            entries.rows.withColumn("_level", F.lit(level)).drop("_crowd")
        )
        if positions is None:
            return Candidates(
                union_all(all_segments), materialize(union_all(all_entries))
            )

        dense_pairs = _with_lower_bounds(
            join_lookup(segments, entries, _CELL_KEY, condition="_crowd IS NOT NULL")
        )
        in_range = materialize(
            dense_pairs.filter(f"array_min(_floors) <= {double(radius_m)}").drop(
                *_CELL_KEY
            )
        ).rows
        segments = materialize(
            prune_pairs(_with_cell(in_range, next_cell_m))
            .select(segments.columns)
            .distinct()
        ).rows
        cell_m = next_cell_m


def _with_cell(points: DataFrame, cell_m: float) -> DataFrame:
    return points.selectExpr(
        "*",
        f"floor(easting / {double(cell_m)}) AS _cell_x",
        f"floor(northing / {double(cell_m)}) AS _cell_y",
    )


def _collapse_dense_cells(
    positions: DataFrame, cell_m: float
) -> tuple[DataFrame, DataFrame | None]:
    """Replace the positions in each dense cell with one representative that has their bounding box as `_crowd`.

    Return the collapsed positions, and the original positions in dense cells (None if there are none).
    """
    indexed = materialize(_with_cell(positions, cell_m)).rows
    box = struct(
        xmin="min(easting)",
        ymin="min(northing)",
        xmax="max(easting)",
        ymax="max(northing)",
    )
    cells = indexed.groupBy(*_CELL_KEY).agg(
        F.expr("count(*) AS size"),
        F.min(F.struct(*POSITION_COLUMNS)).alias("first"),
        F.expr(f"{box} AS _crowd"),
    )
    dense_cells = materialize(cells.filter(F.col("size") > DENSE_CELL_THRESHOLD))
    sparse, dense = (
        join_lookup(indexed, dense_cells, _CELL_KEY, how).drop(*_CELL_KEY)
        for how in ("left_anti", "left_semi")
    )
    representatives = sparse.unionByName(
        dense_cells.rows.select("first.*", "_crowd"), allowMissingColumns=True
    )
    return representatives, dense if dense_cells.count else None


def _expand_to_neighbour_cells(positions: DataFrame, cell_m: float) -> DataFrame:
    """Replicate each position to its own cell and the eight neighbouring cells."""
    expanded = _with_cell(positions, cell_m)
    for column in _CELL_KEY:
        expanded = expanded.withColumn(
            column, F.expr(f"explode(sequence({column} - 1, {column} + 1))")
        )
    return expanded


def _materialize_neighbour_cells(positions: DataFrame, cell_m: float) -> Materialized:
    """Materialize `_expand_to_neighbour_cells`, recording the cells' extent in metres as the `span` metric."""
    expanded = _expand_to_neighbour_cells(positions, cell_m)
    bounds = (
        "min(_cell_x)",
        "min(_cell_y)",
        "(max(_cell_x) + 1)",
        "(max(_cell_y) + 1)",
    )
    return materialize(
        expanded,
        span=f"array({', '.join(f'{bound} * {double(cell_m)}' for bound in bounds)})",
    )


def _assign_segment_cells(shapes: DataFrame, span: Box, cell_m: float) -> DataFrame:
    """Assign each `_segment` to the cells of points sampled along it, leaving no point over half a cell from a sample.

    Only the portion within `span` is sampled, so that a distant outlier vertex adds no cost.
    """
    clip_start, clip_end = boxes.clip_fractions(span.sql, "_segment")
    sample_fraction = "_enters + (_leaves - _enters) * (_mark - 0.5D) / _marks"
    width = double(cell_m)
    return (
        explode_segments(shapes)
        .filter(boxes.intersects_segment(span.sql, "_segment"))
        .selectExpr("*", f"{clip_start} AS _enters", f"{clip_end} AS _leaves")
        .selectExpr(
            "*",
            f"1 + floor((_leaves - _enters) * {lines.segment_length('_segment')} / {width}) AS _marks",
        )
        .selectExpr("*", "explode(sequence(1L, _marks)) AS _mark")
        .selectExpr(
            "*",
            *(
                f"floor({lines.interpolate_coordinate('_segment', axis, sample_fraction)} / {width}) AS _cell_{axis}"
                for axis in "xy"
            ),
        )
        .drop("_enters", "_leaves", "_marks", "_mark")
    )


def _with_lower_bounds(pairs: DataFrame) -> DataFrame:
    """Add `_floors`: a planar lower bound on the distance to the segment, evaluated at the corners of `_crowd`.

    The distance function is convex, so its tangent plane at the centre of the box is such a bound.
    """
    x, y = (f"(_crowd.{axis}min + _crowd.{axis}max) / 2D" for axis in "xy")
    offset_x, offset_y = lines.offset_from_segment(x, y, "_segment")
    with_offsets = pairs.selectExpr(
        "*",
        f"{offset_x} AS _dx",
        f"{offset_y} AS _dy",
        "sqrt(_dx * _dx + _dy * _dy) AS _away",
    )
    deltas = (
        f"(({corner_x} - {x}) * _dx + ({corner_y} - {y}) * _dy) / _away"
        for corner_x, corner_y in _CORNERS
    )
    lower_bounds = (
        f"IF(_away < 1D, 0D, _away + {delta} - {double(_TOLERANCE_M)})"
        for delta in deltas
    )
    return with_computed(
        with_offsets, _floors=f"array({', '.join(lower_bounds)})"
    ).drop("_dx", "_dy")


def _drop_matched_segments(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Drop segments that are within the radius of any dense cell's representative position."""
    matched = (
        pairs.filter(f"{_DISTANCE} <= {double(radius_m)}").select("_segment").distinct()
    )
    return join_lookup(pairs, materialize(matched), ["_segment"], "left_anti")


def _drop_dominated_segments(pairs: DataFrame, tie_m: float) -> DataFrame:
    """Drop segments that, throughout a `_crowd` box, are over `tie_m` further away than the one nearest its centre.

    A convex distance that is below a plane at the corners of a box is below it everywhere in the box.
    """
    upper_bounds = ", ".join(
        lines.distance_to_segment(x, y, "_best._segment") for x, y in _CORNERS
    )
    nearest = pairs.groupBy(*_CELL_KEY, "_crowd").agg(
        F.expr("min(struct(_away, _segment)) AS _best")
    )
    cell_bounds = materialize(
        nearest.selectExpr(*_CELL_KEY, f"array({upper_bounds}) AS _ceilings")
    )
    is_candidate = " OR ".join(
        f"_floors[{corner}] <= _ceilings[{corner}] + {double(tie_m)}"
        for corner in range(4)
    )
    return join_lookup(pairs, cell_bounds, _CELL_KEY, "left_semi", is_candidate)


def with_cluster(points: DataFrame, within: str, radius_m: int) -> DataFrame:
    """Add a `cluster` ID shared by points connected by hops no longer than the radius (single linkage).

    Points are clustered separately for each value of the column `within`; it and the position must not be
    null. Points are never self-joined. Cells are small enough that all points in one are neighbours, and two
    cells are linked if any points on their facing boundaries are; a boundary has at most one point per metre.
    """
    cell_m = math.floor(radius_m / math.sqrt(2)) + 1
    cell_key = (within, *_CELL_KEY)
    indexed = materialize(_with_cell(points, cell_m)).rows
    occupied_cells = indexed.groupBy(*cell_key).agg(
        F.collect_set(F.struct(*POSITION_COLUMNS)).alias("positions")
    )
    node_id = (
        f"concat_ws(' ', {within}, {z_order('_cell_x', '_cell_y')}, _cell_x, _cell_y)"
    )
    cells = materialize(
        occupied_cells.selectExpr(
            *cell_key,
            f"{node_id} AS node",
            f"{_min_depth_per_strip('p.northing', 'p.easting')} AS west",
            f"{_min_depth_per_strip('p.northing', '-p.easting')} AS east",
            f"{_min_depth_per_strip('p.easting', 'p.northing')} AS south",
            f"{_min_depth_per_strip('p.easting', '-p.northing')} AS north",
        )
    ).rows
    self_loops = cells.selectExpr("node AS src", "node AS dst", *cell_key)
    edges = self_loops.unionByName(
        _cell_edges(cells, within, radius_m, cell_m), allowMissingColumns=True
    )
    clusters = (
        with_component(edges)
        .filter("src = dst")
        .selectExpr(*cell_key, "component AS cluster")
    )
    return join_lookup(indexed, materialize(clusters), cell_key).drop(*_CELL_KEY)


def _min_depth_per_strip(lane: Sql, depth: Sql) -> Sql:
    """Select the minimum-`depth` position per `lane` from a cell's `positions`; both are expressions over `p`."""
    ranked = f"sort_array(transform(positions, p -> {struct(lane=lane, depth=depth, at='p')}))"
    return let(
        "ranked",
        ranked,
        "filter(ranked, (p, i) -> NOT p.lane <=> get(ranked, i - 1).lane).at",
    )


def _cell_edges(cells: DataFrame, within: str, radius_m: int, cell_m: int) -> DataFrame:
    """Return a (`src`, `dst`) edge for each pair of cells with neighbouring points, searching east and north only."""
    max_offset = math.ceil(radius_m / cell_m)
    offsets = [
        (dx, dy)
        for dx in range(max_offset + 1)
        for dy in range(-max_offset, max_offset + 1)
        if (dx, dy) > (0, 0)
    ]
    offsets_sql = ", ".join(struct(dx=str(dx), dy=str(dy)) for dx, dy in offsets)
    src_cells = cells.selectExpr("*", f"inline(array({offsets_sql}))").selectExpr(
        within,
        "_cell_x + dx AS _cell_x",
        "_cell_y + dy AS _cell_y",
        "node AS src",
        "dx > 0 AS eastward",
        "IF(dx > 0, east, north) AS facing",
    )
    within_radius = f"pow(a.easting - b.easting, 2) + pow(a.northing - b.northing, 2) <= {radius_m**2}"
    is_connected = (
        f"exists(facing, a -> exists(IF(eastward, west, south), b -> {within_radius}))"
    )
    dst_cells = cells.selectExpr(within, *_CELL_KEY, "node AS dst", "west", "south")
    return null_safe_join(
        src_cells, dst_cells, (within, *_CELL_KEY), "inner", is_connected
    ).select("src", "dst")
