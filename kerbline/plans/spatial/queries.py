"""Spatial reports over the staged counts, road layer and boundaries in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.joins import prefilter_by_keys
from kerbline.operators.proximity import POSITION_COLUMNS
from kerbline.plans.ingest.boundaries import read_boroughs, read_wards
from kerbline.plans.ingest.roads import road_lines
from kerbline.plans.spatial import areas, hotspots, monitoring
from kerbline.plans.warehouse.staging import read_counts
from kerbline.region import CURRENT_YEAR
from kerbline.sources.tables import read_table


def traffic_hotspot_cells(
    spark: SparkSession, data_dir: str, cell_m: int = 1000
) -> DataFrame:
    """Build a yearly traffic heat map on a square grid, smoothed over neighbouring cells."""
    return hotspots.smoothed_cells(read_counts(spark, data_dir), cell_m)


def traffic_hotspot_clusters(
    spark: SparkSession, data_dir: str, busy_flow: int = 20_000, radius_m: int = 500
) -> DataFrame:
    """Cluster nearby high-traffic count points into hotspots of arbitrary shape for each year."""
    return hotspots.cluster_hotspots(read_counts(spark, data_dir), busy_flow, radius_m)


def ward_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join counts to wards and compute traffic totals and cycle share per ward and year."""
    return areas.ward_traffic(read_counts(spark, data_dir), read_wards(spark, data_dir))


def ward_road_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road kilometres per square kilometre for each ward, clipping roads to its boundary."""
    links = road_lines(
        read_table(spark, data_dir, "road_link")
        .select("id", "geometry", "srid")
        .distinct()
    )
    return areas.ward_density(links, read_wards(spark, data_dir))


def border_road_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion road links that ingestion leaves unassigned among the boroughs they intersect."""
    links = road_lines(
        read_table(spark, data_dir, "road_link")
        .select("id", "geometry", "srid")
        .distinct()
    )
    return areas.border_shares(links, read_boroughs(spark, data_dir))


def count_point_nearest_road(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0
) -> DataFrame:
    """Match each count point to its nearest road link to attribute its traffic to a street and road class."""
    links = road_lines(read_table(spark, data_dir, "road_link"))
    candidate_keys = monitoring.latest_candidate_keys(
        read_table(spark, data_dir, "traffic_counts_clean")
    )
    return monitoring.nearest_links(
        prefilter_by_keys(read_counts(spark, data_dir), candidate_keys), links, radius_m
    ).drop(*POSITION_COLUMNS)


def road_monitoring_coverage(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    radius_m: float = 250.0,
) -> DataFrame:
    """Measure how much of each road class has a nearby count point in the given year."""
    links = road_lines(read_table(spark, data_dir, "road_link"))
    return monitoring.coverage(
        read_counts(spark, data_dir).filter(F.col("year") == year), links, radius_m
    )
