"""Ingest jobs and their stages. Without a `target`, a job writes to a new scratch directory."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions import boxes, wkt
from kerbline.functions.boxes import Box
from kerbline.operators.materialize import materialize
from kerbline.operators.polygon_joins import join_within
from kerbline.operators.shapes import polygon_intersects, parse_polygons
from kerbline.plans.ingest import roads
from kerbline.plans.ingest.boundaries import BOROUGH_LABELS, read_boroughs
from kerbline.plans.ingest.traffic import load_traffic_counts
from kerbline.region import CURRENT_YEAR, LOAD_TIME, REGION_BOX, REGION_NAME
from kerbline.sources.store import Target
from kerbline.sources.tables import read_table, repartition_small_input

log = logging.getLogger(__name__)


def ingest_traffic_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = CURRENT_YEAR,
    region: str = REGION_NAME,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Overwrite the raw counts table with the feed records that have coordinates, for one region and year."""
    table = Target(spark, target).table("traffic_counts_clean")
    load_traffic_counts(
        read_table(spark, data_dir, "traffic_pages"), table, year, region, loaded_at
    )
    return table.read()


def ingest_roads(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    box: Box = REGION_BOX,
    loaded_at: datetime = LOAD_TIME,
    edition: str = "",
) -> DataFrame:
    """Overwrite the raw roads table with the region's links, each with its borough and a single WGS84 line.

    Returns the table with each line's `max_latitude`, parsed from the stored WKT as a sanity check.
    """
    store = Target(spark, target)
    table = store.table("roads_clean")
    boroughs = read_boroughs(spark, data_dir, box)
    roads.load_roads(
        roads.read_extract(data_dir, store, box, edition), boroughs, table, loaded_at
    )
    return table.read().selectExpr(
        "*", f"array_max({wkt.parts('geometry')}[0].y) AS max_latitude"
    )


def road_box_extract(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    box: Box = REGION_BOX,
    edition: str = "",
) -> DataFrame:
    """Extract the national layer's links whose envelope intersects the bounding box, cached per target."""
    extract = roads.read_extract(data_dir, Target(spark, target), box, edition)
    return extract.select(
        *roads.WAREHOUSE_COLUMN_MAPPING.values(),
        "geometry",
        "srid",
        "crs_source",
        "envelope.*",
    )


def preview_road_links(
    spark: SparkSession, data_dir: str, box: Box = REGION_BOX, links: int = 5
) -> DataFrame:
    """Preview the source data: the region's first few links by id, with its total row count."""
    region_links = roads.links_in_box(read_table(spark, data_dir, "road_link"), box)
    extract = materialize(region_links.select(*roads.WAREHOUSE_COLUMN_MAPPING.values()))
    preview = extract.rows.distinct().orderBy("road_id").limit(links)
    return preview.withColumn("total_rows", F.lit(extract.count).cast("bigint"))


def road_geometry_qa(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each link that can be cleaned to a single valid line, and whether parts were merged or dropped."""
    table = Target(spark, target).table("road_lines")
    roads.clean_layer(read_table(spark, data_dir, "road_link"), table)
    return table.read()


def road_vertices_to_wgs84(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the full road layer in WGS84 and return one row per vertex for map rendering."""
    table = Target(spark, target).table("road_link_wgs84")
    return (
        roads.convert_layer(read_table(spark, data_dir, "road_link"), table)
        .selectExpr("road_id", "posexplode(parts) AS (part, line)")
        .selectExpr("road_id", "part", "posexplode(line) AS (place, vertex)")
        .selectExpr(
            "road_id",
            "part + 1 AS line_no",
            "place + 1 AS vertex_no",
            "vertex.x AS longitude",
            "vertex.y AS latitude",
        )
    )


def boundaries_meeting_box(
    spark: SparkSession, data_dir: str, box: Box = REGION_BOX
) -> DataFrame:
    """Return boundaries from all layers whose polygon, not just its envelope, intersects the bounding box."""
    polygons = parse_polygons(
        repartition_small_input(read_table(spark, data_dir, "boundaries"))
    )
    return polygons.filter(polygon_intersects(box)).selectExpr(
        "boundary_id",
        "layer",
        "name",
        f"{boxes.contains(box.sql, 'envelope')} AS wholly_inside",
    )


def borough_boundary_selection(
    spark: SparkSession, data_dir: str, box: Box = REGION_BOX
) -> DataFrame:
    """Return the boundaries that the road ingest uses as boroughs, with normalized names."""
    return read_boroughs(spark, data_dir, box).select("boundary_id", "layer", "borough")


def road_borough_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each distinct link in the full layer to every borough that fully contains it."""
    shapes = roads.road_shapes(read_table(spark, data_dir, "road_link"))
    joined = join_within(shapes, read_boroughs(spark, data_dir), BOROUGH_LABELS)
    assigned = materialize(
        joined.select("road_id", *BOROUGH_LABELS).distinct(),
        matched="count(boundary_id)",
    )
    log.info(
        "%d of %d rows found a borough", assigned.metrics["matched"], assigned.count
    )
    return assigned.rows
