"""Warehouse models and jobs. Without a `target`, a job writes to a new scratch directory."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.boxes import Box
from kerbline.operators.assertions import build_assertion_report
from kerbline.plans.warehouse import models
from kerbline.plans.warehouse.refresh import refresh
from kerbline.plans.warehouse.staging import read_counts, read_roads
from kerbline.region import CURRENT_YEAR, LOAD_TIME, REGION_BOX, REGION_NAME
from kerbline.sources.store import Target
from kerbline.sources.tables import read_table


def stg_traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the counts staging view: the latest row with coordinates per count point and year."""
    return models.STAGED_COUNTS.publish(partial(read_table, spark, data_dir))


def stg_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the roads staging view: the latest row with geometry per road, plus its centroid."""
    return models.STAGED_ROADS.publish(partial(read_table, spark, data_dir))


def mart_borough_traffic_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the mart of daily traffic totals, averages and cycle share per borough and year."""
    return _overwrite_mart(
        models.TRAFFIC_MART,
        read_counts(spark, data_dir),
        data_dir,
        Target(spark, target),
    )


def mart_road_density_by_borough(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the mart of road length and length per square kilometre, by borough and road type."""
    return _overwrite_mart(
        models.DENSITY_MART,
        read_roads(spark, data_dir),
        data_dir,
        Target(spark, target),
    )


def mart_borough_network_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the mart of road count, road types, total length and mean position per borough."""
    return _overwrite_mart(
        models.NETWORK_MART, stg_roads(spark, data_dir), data_dir, Target(spark, target)
    )


def _overwrite_mart(
    mart: models.Mart, staged: DataFrame, data_dir: str, target: Target
) -> DataFrame:
    return mart.table(target).replace(
        mart.rows(staged, partial(read_table, target.spark, data_dir))
    )


def build_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild both views and all three marts from the raw tables, and return their control totals."""
    return models.control_totals(
        models.build(partial(read_table, spark, data_dir), Target(spark, target))
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = CURRENT_YEAR,
    region: str = REGION_NAME,
    box: Box = REGION_BOX,
    loaded_at: datetime = LOAD_TIME,
    edition: str = "",
) -> DataFrame:
    """Ingest the feed and the road layer, build all downstream models, and return the control totals."""
    return models.control_totals(
        refresh(data_dir, Target(spark, target), year, region, box, loaded_at, edition)
    )


def data_test_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the result of every declared not-null and uniqueness test on raw tables, views and marts.

    If `target` is given, test the marts built there and any raw tables loaded there.
    """
    build_target = Target(spark, target) if target else None

    def read_source(name: str) -> DataFrame:
        return read_table(
            spark,
            (
                build_target.path
                if build_target and build_target.table(name).current()
                else data_dir
            ),
            name,
        )

    return build_assertion_report(
        models.get_relations_to_validate(spark, read_source, build_target),
        models.ASSERTIONS,
    )
