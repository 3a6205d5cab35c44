"""Run the streaming jobs over historical data from a data folder, replayed in `batches` micro-batches.

Each function returns its job's output table. Without a `target`, it is written to a new scratch folder.
To process a live folder, pass the same job a stream from `landing.read_landing` and `start` it.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.ingest.boundaries import read_boroughs
from kerbline.region import REGION_NAME
from kerbline.sources.store import Target
from kerbline.sources.tables import read_table
from kerbline.streaming import current, ingest, monitors
from kerbline.streaming.landing import replay

BATCHES = 3


def stream_traffic_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
    region: str = REGION_NAME,
) -> DataFrame:
    """Ingest feed pages as they arrive, emitting a pull's records once it is complete."""
    output = Target(spark, target)
    job = ingest.feed_records(
        replay(data_dir, "traffic_pages", output, batches), region, output
    )
    return job.catch_up().select(
        "pull_id",
        "page",
        "record_no",
        "count_point_id",
        "year",
        "local_authority_name",
        "latitude",
        "longitude",
        "pedal_cycles",
        "all_motor_vehicles",
    )


def stream_road_borough_assignment(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Assign boroughs to deduplicated road links as the layer's tiles arrive."""
    output = Target(spark, target)
    raw_links_df = replay(data_dir, "road_link", output, batches)
    return ingest.borough_assignment(
        raw_links_df, read_boroughs(spark, data_dir), output
    ).catch_up()


def stream_latest_traffic_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the latest record per count point and year as raw rows arrive."""
    output = Target(spark, target)
    job = current.latest_counts(
        replay(data_dir, "traffic_counts_clean", output, batches), output
    )
    return job.catch_up().selectExpr(
        "string(count_point_id) AS count_point_id",
        "year",
        "borough",
        "estimation_method",
        "pedal_cycles",
        "all_motor_vehicles",
        "loaded_at",
    )


def stream_borough_traffic_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update the dashboard's borough totals as counts arrive and are revised."""
    output = Target(spark, target)
    job = current.traffic_summary(
        replay(data_dir, "traffic_counts_clean", output, batches), output
    )
    return job.catch_up().select(
        "borough",
        "year",
        "count_points",
        "total_motor_vehicles",
        "total_pedal_cycles",
        "cycle_share_pct",
    )


def stream_road_density(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update road density per borough and road type as roads are added, changed or moved."""
    output = Target(spark, target)
    areas_df = read_table(spark, data_dir, "borough_areas")
    job = current.road_density(
        replay(data_dir, "roads_clean", output, batches), areas_df, output
    )
    return job.catch_up().select(
        "borough",
        "road_type",
        "road_count",
        "total_length_km",
        "road_density_km_per_km2",
    )


def stream_load_quality(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor the row volume and not-null check failures of raw counts per load date."""
    output = Target(spark, target)
    return monitors.load_quality(
        replay(data_dir, "traffic_counts_clean", output, batches), output
    ).catch_up()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor the feed's rate limiting and errors in sliding one-hour windows."""
    output = Target(spark, target)
    return monitors.feed_health(
        replay(data_dir, "traffic_pages", output, batches), output
    ).catch_up()
