"""Network reports on the current roads in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.network import topology
from kerbline.sources.tables import read_table


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return topology.network_links(read_table(spark, data_dir, "roads_clean"))


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each link to a connected component, identifying those disconnected from the main network."""
    return topology.components(_read_links(spark, data_dir))


def named_street_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge links into streets, keeping disconnected streets with the same name separate."""
    return topology.assemble_streets(_read_links(spark, data_dir))


def distance_to_major_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance from each link to the nearest motorway or A road."""
    return topology.major_road_distances(_read_links(spark, data_dir))


def dead_end_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each borough's network consists of dead ends, which cannot carry through traffic."""
    return topology.dead_end_totals(_read_links(spark, data_dir))
