"""Incremental load and change history jobs. Without a `target`, a job writes to a new scratch directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.plans.history import backfill, current, versions
from kerbline.plans.ingest.traffic import load_traffic_counts
from kerbline.plans.warehouse.marts import DENSITY_GROUP, TRAFFIC_GROUP
from kerbline.region import CURRENT_YEAR, LOAD_TIME, REGION_NAME
from kerbline.sources.store import Target
from kerbline.sources.tables import read_table

LAST_MART_BUILD = datetime(2026, 1, 1, tzinfo=UTC)


def traffic_backfill_years(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    region: str = REGION_NAME,
    loaded_at: datetime = LOAD_TIME,
    reload_year: int | None = None,
) -> DataFrame:
    """Backfill missing years, then reload `reload_year` (by default the latest, which is still being revised).

    Returns totals per feed year and local authority, read back from the table.
    """
    pages = read_table(spark, data_dir, "traffic_pages")
    table = backfill.yearly_table(Target(spark, target))
    landed_years = backfill.backfill(pages, table, region, loaded_at)
    backfill.reload_years(
        pages,
        table,
        landed_years[-1:] if reload_year is None else [reload_year],
        region,
        loaded_at,
    )
    return (
        table.read()
        .groupBy("feed_year", "local_authority_name")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("count_point_id").alias("count_points"),
            F.sum("all_motor_vehicles").alias("motor_vehicles"),
            F.sum("pedal_cycles").alias("pedal_cycles"),
        )
    )


def traffic_counts_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = CURRENT_YEAR,
    region: str = REGION_NAME,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Initialize current counts from the raw table, upsert a new feed load, and return each row's outcome."""
    store = Target(spark, target)
    table = current.current_counts_table(
        store, read_table(spark, data_dir, "traffic_counts_clean")
    )
    batch_table = store.table("upserted_load")
    load_traffic_counts(
        read_table(spark, data_dir, "traffic_pages"),
        batch_table,
        year,
        region,
        loaded_at,
    )
    return current.upsert_counts(table, batch_table.read()).select(
        "count_point_id",
        "year",
        "outcome",
        "borough",
        "all_motor_vehicles",
        "pedal_cycles",
        "loaded_at",
    )


def traffic_mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: datetime = LAST_MART_BUILD,
) -> DataFrame:
    """Build the traffic mart as of `since`, apply later loads incrementally, and report each group's change."""
    raw, centroids = (
        read_table(spark, data_dir, name)
        for name in ("traffic_counts_clean", "borough_centroids")
    )
    old_mart, new_mart = current.refresh_traffic_mart(
        Target(spark, target), raw, centroids, since
    )
    return current.compare_versions(old_mart, new_mart, TRAFFIC_GROUP).selectExpr(
        *TRAFFIC_GROUP,
        "outcome",
        "old.count_points AS old_count_points",
        "new.count_points AS new_count_points",
        "old.total_motor_vehicles AS old_motor_vehicles",
        "new.total_motor_vehicles AS new_motor_vehicles",
    )


def road_density_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a road density snapshot as of the end of each load date, partitioned by date."""
    raw = read_table(spark, data_dir, "roads_clean")
    areas = read_table(spark, data_dir, "borough_areas")
    table = Target(spark, target).table(
        "road_density_history", "snapshot_date", cluster_by=DENSITY_GROUP
    )
    return table.replace(versions.density_snapshots(raw, areas))


def road_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each road with its validity period (SCD Type 2)."""
    return versions.road_versions(read_table(spark, data_dir, "roads_clean"))


def traffic_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions to previously published flows, with the percentage change."""
    return versions.flow_revisions(read_table(spark, data_dir, "traffic_counts_clean"))
