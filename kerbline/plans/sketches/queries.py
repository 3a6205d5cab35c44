"""Approximate reports. If `target` is omitted, sketches are written to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.sketches import estimates
from kerbline.plans.warehouse.staging import read_counts
from kerbline.sources.store import Target
from kerbline.sources.tables import read_table


def approx_flow_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of daily flow per borough across all years."""
    return estimates.flow_quantiles(read_counts(spark, data_dir))


def approx_distinct_count_points(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate all-time distinct count points, per borough and overall, from persisted yearly sketches."""
    sketches = estimates.yearly_point_sketches(
        read_table(spark, data_dir, "traffic_counts_clean")
    )
    return estimates.estimate_distinct_points(
        Target(spark, target).table("count_point_sketches").replace(sketches)
    )


def approx_frequent_road_names(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the most frequent street names in the road layer, to detect skew before grouping or joining on name."""
    return estimates.frequent_names(read_table(spark, data_dir, "road_link"), share)
