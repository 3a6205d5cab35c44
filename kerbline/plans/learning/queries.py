"""Queries that fit models to the staged counts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.ingest.roads import road_shapes
from kerbline.plans.learning.forecast import forecast_flows
from kerbline.plans.learning.imputation import impute_cycles
from kerbline.plans.learning.link_flows import estimate_link_flows
from kerbline.plans.learning.road_types import classify_road_types
from kerbline.plans.learning.road_use import cluster_vehicle_mixes
from kerbline.plans.warehouse.staging import read_counts
from kerbline.region import CURRENT_YEAR
from kerbline.sources.tables import read_table


def count_point_flow_forecast(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Forecast each count point's motor traffic for `year` from earlier years."""
    return forecast_flows(read_counts(spark, data_dir), year)


def count_point_mix_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster count points by vehicle mix into road use categories, such as freight or cycling."""
    return cluster_vehicle_mixes(read_counts(spark, data_dir), clusters)


def road_type_classifier(
    spark: SparkSession, data_dir: str, held_out_year: int = CURRENT_YEAR
) -> DataFrame:
    """Predict major or minor road type from traffic alone, for unlabelled counts and the held-out year."""
    return classify_road_types(read_counts(spark, data_dir), held_out_year)


def cycle_count_imputation(
    spark: SparkSession, data_dir: str, held_out_year: int = 2019
) -> DataFrame:
    """Impute missing cycle counts, which bias a borough's cycle share downwards, and score the held-out year."""
    return impute_cycles(read_counts(spark, data_dir), held_out_year)


def unmonitored_road_flow_estimate(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0
) -> DataFrame:
    """Estimate daily motor traffic per road link, using nearby counts where available and a model otherwise."""
    links = road_shapes(read_table(spark, data_dir, "road_link").distinct())
    return estimate_link_flows(read_counts(spark, data_dir), links, radius_m)
