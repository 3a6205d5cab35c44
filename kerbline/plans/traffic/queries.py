"""Traffic reports over the staged counts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.traffic import boroughs, series
from kerbline.plans.warehouse.marts import read_traffic_totals
from kerbline.plans.warehouse.staging import read_counts, read_roads


def borough_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year changes in each borough's motor traffic, cycling and number of count points."""
    return boroughs.year_over_year(read_traffic_totals(spark, data_dir))


def borough_like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report growth for count points present in both years, so wider coverage does not inflate it."""
    return boroughs.like_for_like_growth(read_counts(spark, data_dir))


def borough_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each borough's long-term trend in flow per count point, projected one year ahead."""
    return boroughs.trends(read_counts(spark, data_dir))


def busiest_roads(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the busiest numbered roads per borough and year."""
    return boroughs.top_roads(read_counts(spark, data_dir), places)


def traffic_by_road_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic flow and HGV share per road class and year."""
    return boroughs.road_class_profile(read_counts(spark, data_dir))


def vehicle_km_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annual vehicle kilometres on each borough's monitored roads."""
    return boroughs.distance_travelled(read_counts(spark, data_dir))


def borough_traffic_per_road_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each borough's traffic and number of count points, normalised by road network length."""
    return boroughs.traffic_per_road_km(
        read_counts(spark, data_dir), read_roads(spark, data_dir)
    )


def count_point_gap_fill(
    spark: SparkSession, data_dir: str, longest_gap: int = 5
) -> DataFrame:
    """Interpolate short gaps in each count point's yearly flows so that years can be compared."""
    return series.fill_gaps(read_counts(spark, data_dir), longest_gap)


def years_since_last_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staleness of each estimated flow, in years since the count point's last actual count."""
    return series.estimate_staleness(read_counts(spark, data_dir))


def count_point_flow_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find yearly flows far from their count point's median, which would distort borough totals."""
    return series.find_outliers(read_counts(spark, data_dir), factor)
