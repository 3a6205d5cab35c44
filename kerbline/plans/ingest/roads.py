"""Ingest the national road layer into the raw roads table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kerbline.functions import lines, wkt
from kerbline.functions.boxes import Box
from kerbline.functions.projection import grid_to_wgs84
from kerbline.operators.columns import conform_to_schema
from kerbline.operators.polygon_joins import join_within
from kerbline.operators.shapes import (
    IS_LINE,
    grid_shapes_in_bbox,
    parse_lines,
    with_grid_shape,
    with_single_line,
    with_wgs84_shape,
)
from kerbline.plans.ingest.boundaries import BOROUGH_LABELS
from kerbline.schemas import RAW_ROADS, ROAD_LAYER
from kerbline.sources.store import Table, Target
from kerbline.sources.tables import read_table, repartition_small_input

log = logging.getLogger(__name__)

# Source-to-warehouse column mapping, and the source label for rows from this layer.
WAREHOUSE_COLUMN_MAPPING = {
    "id": "road_id",
    "name_1": "road_name",
    "road_classification": "road_type",
    "length": "length_m",
}
SOURCE_LABEL = "os_open_roads"


@dataclass(frozen=True)
class GeometryReport:
    """Geometry cleaning metrics. Invalid means unparseable, or a line with a zero-length part."""

    rows_in: int
    null_geometries: int
    invalid_geometries: int
    dropped: int
    rows_out: int


@dataclass(frozen=True)
class RoadLoadStats:
    """Row counts for one road load, measured after borough assignment."""

    matched_rows: int
    geometry: GeometryReport
    rows_written: int


def road_attributes(layer: DataFrame) -> DataFrame:
    """Map the source layer to warehouse column names, filling missing columns with null."""
    return conform_to_schema(layer, ROAD_LAYER).withColumnsRenamed(
        WAREHOUSE_COLUMN_MAPPING
    )


def road_shapes(layer: DataFrame) -> DataFrame:
    """Return every source row with its parsed geometry in grid metres."""
    return with_grid_shape(repartition_small_input(road_attributes(layer)))


def road_lines(layer: DataFrame) -> DataFrame:
    """Return the source rows that parse as lines or multi-lines, with their geometry in grid metres."""
    return parse_lines(repartition_small_input(road_attributes(layer)))


def links_in_box(layer: DataFrame, box: Box) -> DataFrame:
    """Return the source rows whose envelope intersects the bounding box, with their parsed, unclipped geometry."""
    return grid_shapes_in_bbox(
        repartition_small_input(road_attributes(layer)), box
    ).withColumn("crs_source", F.lit(SOURCE_LABEL))


def read_extract(
    data_dir: str, target: Target, box: Box, edition: str = ""
) -> DataFrame:
    """Return `links_in_box` for `data_dir`, cached in the target so that later runs skip parsing.

    The layer is read only if the cached extract is missing, incomplete, or for a different box or `edition`.
    `edition` can be any string that changes with each release of the layer.
    """
    extract = target.table("road_extract")
    label = f"{box.label} {edition}"
    if extract.holds(label):
        return extract.read()
    return extract.replace(
        links_in_box(read_table(target.spark, data_dir, "road_link"), box), label=label
    )


def with_clean_line(shapes: DataFrame) -> DataFrame:
    """Add `action`, `line` and its length `line_m`; they are null for rows that yield no line.

    `length_m` is replaced by `line_m` only if it is null for every row with a line, so that source and
    computed lengths are never mixed. The check short-circuits on the first non-null length.
    """
    cleaned = with_single_line(shapes).selectExpr(
        "*", f"{lines.length('line')} AS line_m"
    )
    if cleaned.filter("length_m IS NOT NULL AND action IS NOT NULL").isEmpty():
        return cleaned.withColumn("length_m", F.col("line_m"))
    return cleaned


def _drop_null_lines(cleaned: DataFrame, observation: Observation) -> DataFrame:
    """Drop rows without a line, recording the GeometryReport metrics in `observation`."""
    is_degenerate = f"{IS_LINE} AND size({lines.valid_parts('parts')}) < size(parts)"
    observed = cleaned.observe(
        observation,
        F.expr("count(*) AS rows_in"),
        F.expr("count_if(geometry IS NULL) AS null_geometries"),
        F.expr(
            f"count_if(geometry IS NOT NULL AND (kind IS NULL OR {is_degenerate})) AS invalid_geometries"
        ),
        F.expr("count_if(action IS NULL) AS dropped"),
        F.expr("count(action) AS rows_out"),
    )
    return observed.filter("action IS NOT NULL")


def clean_layer(layer: DataFrame, target: Table) -> GeometryReport:
    """Write every link that yields a single valid line, as LINESTRING WKT in grid metres."""
    observation = Observation()
    valid = _drop_null_lines(with_clean_line(road_shapes(layer)), observation)
    target.replace(
        valid.selectExpr(
            "road_id",
            "action",
            "length_m",
            "line_m",
            f"{wkt.line_to_wkt('line')} AS geometry",
        )
    )
    report = GeometryReport(**observation.get)
    log.info("cleaned road geometry into %s: %s", target.path, report)
    return report


def load_roads(
    links: DataFrame,
    boroughs: DataFrame,
    target: Table,
    loaded_at: datetime,
    label: str = "",
) -> RoadLoadStats:
    """Overwrite the raw roads table with the extracted links, each with a single WGS84 line and its borough.

    Boroughs are assigned on the original geometry, so a multi-line with a part outside the borough stays
    unmatched even if cleaning drops that part. A link in two overlapping boroughs produces two rows.
    """
    join_obs = Observation()
    cleaning_obs = Observation()
    assigned = join_within(with_clean_line(links), boroughs, BOROUGH_LABELS)
    valid = _drop_null_lines(
        assigned.observe(join_obs, F.count("boundary_id").alias("matched")),
        cleaning_obs,
    )
    roads = valid.withColumn("degrees", grid_to_wgs84(F.array("line"))).withColumns(
        {
            "geometry": F.expr(wkt.line_to_wkt("degrees[0]")),
            "loaded_at": F.lit(loaded_at),
        }
    )
    written = target.replace(conform_to_schema(roads, RAW_ROADS), label=label)
    stats = RoadLoadStats(
        join_obs.get["matched"], GeometryReport(**cleaning_obs.get), written.count()
    )
    log.info("loaded %s: %s", target.path, stats)
    return stats


def convert_layer(layer: DataFrame, target: Table) -> DataFrame:
    """Reproject each distinct line or multi-line to WGS84 and write its `geometry` WKT and `parts`."""
    links = with_wgs84_shape(
        repartition_small_input(road_attributes(layer).distinct()), wkt.LINE_KINDS
    ).filter("kind IS NOT NULL")
    wkt_expr = f"IF(kind = '{wkt.LINE}', {wkt.line_to_wkt('parts[0]')}, {wkt.multiline_to_wkt('parts')})"
    return target.replace(
        links.selectExpr(
            *WAREHOUSE_COLUMN_MAPPING.values(), f"{wkt_expr} AS geometry", "parts"
        )
    )
