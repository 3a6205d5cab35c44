"""Split polygons into grid tiles, so that spatial joins become equi-joins on the cell key.

A tile is one polygon's patch (see `functions.patches`) for one cell. Its window extends past the cell to
the north and east, so it fully contains any small shape whose south-west corner is in the cell.
Such a shape joins on that one cell only: it is never exploded and produces no duplicate matches. Larger
shapes use coarser levels of the same grid. Cells outside a polygon get no tile, and interior cells
get a tile without edges, which resolves most rows without a geometry test.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import boxes
from kerbline.functions.patches import TOLERANCE, packed
from kerbline.functions.sql import Sql, double
from kerbline.operators.shapes import explode_segments
from kerbline.sources.tables import get_parallelism

CELL_KEY = ("_level", "_cell_x", "_cell_y")

# Each level's cells are this many times as wide as those of the level below.
LEVEL_RATIO = 8


@dataclass(frozen=True)
class TileGrid:
    """A multi-level grid, defined by the finest cells' width and how far their windows extend past them, in metres."""

    cell_m: float
    reach_m: float

    def level_for(self, envelope: Sql) -> Sql:
        """Return the finest level whose windows are guaranteed to contain a shape with this envelope."""
        size_ratio = (
            f"greatest(1D, {boxes.max_side_length(envelope)} / {double(self.reach_m)})"
        )
        return f"ceil(log({double(LEVEL_RATIO)}, {size_ratio}))"

    def with_cell(self, df: DataFrame, x: Sql, y: Sql, level: Sql = "0L") -> DataFrame:
        """Add the CELL_KEY columns for a position."""
        with_level = df.selectExpr("*", f"{level} AS _level")
        return with_level.selectExpr(
            "*",
            f"floor({x} / {self._side}) AS _cell_x",
            f"floor({y} / {self._side}) AS _cell_y",
        )

    def tiles(
        self, polygons: DataFrame, labels: Sequence[str], top_level: Sql = "0L"
    ) -> DataFrame:
        """Return one row per polygon and cell, with `labels`, CELL_KEY and `patch`. Labels must identify a polygon."""
        border_tiles = self._border_tiles(polygons, labels, top_level)
        north_to_south = Window.partitionBy(*labels, "_level", "_cell_x").orderBy(
            F.desc("_cell_y")
        )
        with_parity = border_tiles.withColumns(
            {
                "odd": (F.sum("exits").over(north_to_south) - F.col("exits")) % 2 == 1,
                "next_border": F.lag("_cell_y").over(north_to_south),
            }
        ).withColumnRenamed("_cell_y", "border")
        # If a border tile has odd parity, the empty cells between it and the next one north are inside the polygon.
        filled = with_parity.selectExpr(
            "*",
            "explode(sequence(border, IF(odd, next_border - 1, border))) AS _cell_y",
        )
        edges = packed(F.expr("IF(_cell_y = border, edges, array())")).alias("edges")
        return filled.select(
            *labels,
            *CELL_KEY,
            F.struct(edges, F.expr(self._east).alias("east"), "odd").alias("patch"),
        )

    def _border_tiles(
        self, polygons: DataFrame, labels: Sequence[str], top_level: Sql
    ) -> DataFrame:
        """Collect each window's `edges`, and count east-side crossings as `exits` in each edge's southernmost cell."""
        (first_x, last_x), (first_y, last_y) = self._cells_of_edge(
            "x"
        ), self._cells_of_edge("y")
        # Repartition whole polygons up front to avoid shuffling their many tiles twice.
        repartitioned = polygons.selectExpr(
            *labels, f"{top_level} AS top", "parts"
        ).repartition(get_parallelism(polygons), *labels)
        edge_cells = (
            explode_segments(repartitioned)
            .selectExpr(*labels, "_segment.*", "explode(sequence(0L, top)) AS _level")
            .selectExpr("*", f"explode(sequence({first_x}, {last_x})) AS _cell_x")
            .selectExpr("*", f"explode(sequence({first_y}, {last_y})) AS _cell_y")
        )
        return edge_cells.groupBy(*labels, *CELL_KEY).agg(
            F.expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
            F.expr(
                f"count_if(_cell_y = {first_y} AND (x1 > {self._east}) != (x2 > {self._east})) AS exits"
            ),
        )

    def _cells_of_edge(self, axis: str) -> tuple[Sql, Sql]:
        low = f"(least({axis}1, {axis}2) - {double(TOLERANCE)}) / {self._side}"
        high = f"(greatest({axis}1, {axis}2) + {double(TOLERANCE)}) / {self._side}"
        return f"floor({low} - {double(self.reach_m / self.cell_m)})", f"floor({high})"

    @property
    def _side(self) -> Sql:
        return f"({double(self.cell_m)} * pow({double(LEVEL_RATIO)}, _level))"

    @property
    def _east(self) -> Sql:
        return f"((_cell_x + {double(1 + self.reach_m / self.cell_m)}) * {self._side})"
