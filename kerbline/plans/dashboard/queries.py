"""Queries for the dashboard panels.

If `target` is set, the traffic panels read the mart built there; otherwise they compute it from the
raw table. If `borough` is set, results are filtered to that borough.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.dashboard import panels
from kerbline.plans.warehouse.marts import read_traffic_totals
from kerbline.plans.warehouse.models import TRAFFIC_MART
from kerbline.plans.warehouse.staging import read_counts, read_roads
from kerbline.region import CURRENT_YEAR, DEFAULT_BOROUGH
from kerbline.sources.store import Target
from kerbline.sources.tables import read_table


def _read_mart(
    spark: SparkSession, data_dir: str, target: str | None, borough: str | None = None
) -> DataFrame:
    mart = (
        TRAFFIC_MART.table(Target(spark, target)).read()
        if target
        else read_traffic_totals(spark, data_dir)
    )
    return panels.filter_by_borough(mart, borough)


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    borough: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return the KPIs for each year: motor vehicles, cycles, buses, count points and cycle share."""
    return panels.kpi_cards(_read_mart(spark, data_dir, target, borough))


def dashboard_top_boroughs(
    spark: SparkSession,
    data_dir: str,
    places: int = 10,
    borough: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return the boroughs with the most motor vehicles in each year."""
    return panels.top_boroughs(_read_mart(spark, data_dir, target, borough), places)


def dashboard_vehicle_mix(
    spark: SparkSession,
    data_dir: str,
    borough: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return the traffic breakdown by vehicle type for each year."""
    return panels.vehicle_mix(_read_mart(spark, data_dir, target, borough))


def dashboard_ranking_table(
    spark: SparkSession,
    data_dir: str,
    borough: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return each year's borough ranking, paginated for every sortable column in both directions."""
    return panels.all_rankings(_read_mart(spark, data_dir, target, borough))


def dashboard_ranking_page(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    sort_by: str = "total_motor_vehicles",
    direction: str = "desc",
    page: int = 1,
    borough: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return one page of a year's borough ranking, for server-side pagination."""
    return panels.ranking_page(
        _read_mart(spark, data_dir, target, borough), year, sort_by, direction, page
    )


def dashboard_borough_filter(
    spark: SparkSession,
    data_dir: str,
    borough: str = DEFAULT_BOROUGH,
    target: str | None = None,
) -> DataFrame:
    """Return the selected borough's KPIs and vehicle mix for each year."""
    return panels.borough_overview(_read_mart(spark, data_dir, target), borough)


def dashboard_vehicle_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the borough ranking for each vehicle type, with each borough's share of that type's traffic."""
    return panels.vehicle_rankings(_read_mart(spark, data_dir, target))


def dashboard_road_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return road density (km per square km) for each borough in `borough_areas`, with one column per road class."""
    return panels.density_by_class(
        read_roads(spark, data_dir), read_table(spark, data_dir, "borough_areas")
    )


def dashboard_traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute traffic metrics for every combination of the borough, year and road type filters."""
    return panels.subtotals(read_counts(spark, data_dir))
