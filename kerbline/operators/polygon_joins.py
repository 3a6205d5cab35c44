"""Spatial joins of points, lines and areas to polygons.

Each is a single equi-join against the polygons' tiles, followed by an exact geometry test on the matches.
The tile count scales only with the polygons; when the tiles are small enough they are broadcast and the other
side is not shuffled. Polygons and shapes must have the columns added by `shapes.with_grid_shape`. `label_cols`
are the polygon columns to include in the output, and must uniquely identify a polygon.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import boxes, lines
from kerbline.functions.boxes import Box
from kerbline.functions.patches import relate
from kerbline.functions.sql import Sql, double, struct
from kerbline.operators.columns import with_computed
from kerbline.operators.joins import join_lookup
from kerbline.operators.materialize import Materialized, materialize
from kerbline.operators.shapes import IS_AREA
from kerbline.operators.tiles import CELL_KEY, TileGrid

LINE_GRID = TileGrid(cell_m=512, reach_m=512)
POINT_GRID = TileGrid(cell_m=512, reach_m=0)


def with_containing_polygons(
    shapes_df: DataFrame,
    polygons_df: DataFrame,
    label_cols: Sequence[str],
    grid: TileGrid = LINE_GRID,
) -> DataFrame:
    """Add `containers`, the labels of the polygons that fully contain each shape; empty if it has no geometry.

    A contained shape may touch the boundary, but not lie entirely on it or exit the polygon between vertices.
    """
    level = grid.level_for("envelope")
    cells = _group_tiles_by_cell(
        grid.tiles(polygons_df, label_cols, top_level=level), label_cols
    )
    relations_df = _with_polygon_relations(
        grid.with_cell(shapes_df, "envelope.xmin", "envelope.ymin", level),
        cells,
        "parts",
        IS_AREA,
    )
    containing_labels = "filter(_nearby, near -> near.relation.enters AND NOT near.relation.leaves).labels"
    return with_computed(
        relations_df, containers=f"coalesce({containing_labels}, array())"
    ).drop("_nearby")


def join_within(
    shapes_df: DataFrame,
    polygons_df: DataFrame,
    label_cols: Sequence[str],
    grid: TileGrid = LINE_GRID,
) -> DataFrame:
    """Left-join each shape to the labels of its containing polygons: one row per match, or one with null labels."""
    joined_df = with_containing_polygons(shapes_df, polygons_df, label_cols, grid)
    return joined_df.selectExpr("*", "inline_outer(containers)").drop("containers")


def with_covering_polygons(
    points_df: DataFrame,
    x: str,
    y: str,
    polygons_df: DataFrame,
    label_cols: Sequence[str],
    grid: TileGrid = POINT_GRID,
) -> DataFrame:
    """Add `holders`, the sorted labels of the polygons that cover each point, boundary included.

    The array is empty for null points and points outside all polygons. No rows are added or dropped.
    """
    cells = _group_tiles_by_cell(grid.tiles(polygons_df, label_cols), label_cols)
    point_parts = f"array(array({struct(x=f'double({x})', y=f'double({y})')}))"
    relations_df = _with_polygon_relations(
        grid.with_cell(points_df, x, y), cells, point_parts
    )
    covering_labels = (
        "sort_array(filter(_nearby, near -> NOT near.relation.leaves).labels)"
    )
    return with_computed(
        relations_df, holders=f"coalesce({covering_labels}, array())"
    ).drop("_nearby")


def overlay_lengths(
    shapes_df: DataFrame,
    polygons_df: DataFrame,
    label_cols: Sequence[str],
    grid: TileGrid = LINE_GRID,
) -> DataFrame:
    """Clip lines to polygons, returning the line columns, the labels and `held_m`, the intersection length in metres.

    A segment on a shared boundary counts towards both polygons. Long lines are split into segments, so
    there can be several rows per line and polygon; sum `held_m` over the groups of interest.
    """
    cells = _group_tiles_by_cell(grid.tiles(polygons_df, label_cols), label_cols)
    extent = Box(*(grid.cell_m * (cell or 0) for cell in cells.metrics["span"])).grown(
        2 * grid.cell_m
    )
    split_segments = boxes.split_long_segments(
        lines.segments("parts"), grid.reach_m, extent
    )
    segment_parts = (
        f"array(array({struct(x='s.x1', y='s.y1')}, {struct(x='s.x2', y='s.y2')}))"
    )
    fits_tile = f"{boxes.max_side_length('envelope')} <= {double(grid.reach_m)}"
    split_df = shapes_df.selectExpr(
        "*",
        f"explode(IF({fits_tile}, array(parts), transform({split_segments}, s -> {segment_parts}))) AS _piece",
    ).drop("parts", "envelope")
    bounds = boxes.envelope("_piece")
    indexed_df = grid.with_cell(split_df, f"{bounds}.xmin", f"{bounds}.ymin")
    relations_df = _with_polygon_relations(
        indexed_df, cells, "_piece", length_m=lines.total_length("_piece")
    )
    return (
        relations_df.selectExpr("*", "explode(_nearby) AS _near")
        .filter("_near.relation.held_m > 0")
        .select("*", "_near.labels.*", "_near.relation.held_m")
        .drop("_piece", "_nearby", "_near")
    )


def _group_tiles_by_cell(
    tiles_df: DataFrame, label_cols: Sequence[str]
) -> Materialized:
    """Aggregate tiles to one row per cell with the `_labels` of its polygons, so that joins do not fan out.

    `_patches` is null if the cell is in the interior of all those polygons, with no boundary edges nearby.
    """
    tile = F.struct(F.struct(*label_cols).alias("labels"), "patch")
    patches_expr = "IF(exists(_tiles, tile -> length(tile.patch.edges) > 0), _tiles.patch, NULL) AS _patches"
    cells_df = tiles_df.groupBy(*CELL_KEY).agg(F.collect_list(tile).alias("_tiles"))
    return materialize(
        cells_df.selectExpr(*CELL_KEY, "_tiles.labels AS _labels", patches_expr),
        span="array(min(_cell_x), min(_cell_y), max(_cell_x), max(_cell_y))",
    )


def _with_polygon_relations(
    indexed_df: DataFrame,
    cells: Materialized,
    parts: Sql,
    is_area: Sql = "false",
    length_m: Sql = "double(NULL)",
) -> DataFrame:
    """Add `_nearby`: for each polygon in the row's cell, its `labels` and the row's spatial `relation` to it.

    A shape in an interior cell counts as inside for its full `length_m`; the exact test receives only a null for it.
    """
    exact_relations = relate(
        F.expr(f"IF(_patches IS NULL, NULL, {parts})"), F.expr(is_area), "_patches"
    )
    interior_relations = F.expr(
        f"array_repeat({struct(leaves='false', enters='true', held_m=length_m)}, array_size(_labels))"
    )
    candidates = F.arrays_zip(
        F.col("_labels").alias("labels"),
        F.coalesce(exact_relations, interior_relations).alias("relation"),
    )
    return (
        join_lookup(indexed_df, cells, CELL_KEY, "left")
        .withColumn("_nearby", candidates)
        .drop(*CELL_KEY, "_labels", "_patches")
    )
