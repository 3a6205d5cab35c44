"""Data quality reports. If `target` is omitted, quarantine tables are written to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.boxes import Box
from kerbline.operators.joins import prefilter_by_keys
from kerbline.plans.ingest.boundaries import read_boroughs
from kerbline.plans.quality import feed_checks, layer_checks, table_checks
from kerbline.plans.warehouse.staging import read_counts, read_roads
from kerbline.region import REGION_BOX, REGION_NAME
from kerbline.sources.store import Target
from kerbline.sources.tables import read_table


def traffic_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed download is complete, along with its stop page and stop reason."""
    return feed_checks.audit_pulls(read_table(spark, data_dir, "traffic_pages"))


def traffic_ingest_counters(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    region: str = REGION_NAME,
) -> DataFrame:
    """Reconcile feed record counts per year and quarantine the region's records with missing coordinates."""
    quarantine = Target(spark, target).table("unlocated_records")
    return feed_checks.reconcile_records(
        read_table(spark, data_dir, "traffic_pages"), region, quarantine
    )


def traffic_feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the feed per year: absent, new, null and non-numeric fields."""
    return feed_checks.profile_fields(read_table(spark, data_dir, "traffic_pages"))


def road_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each link's stated length against its geometry, flagging missing, zero and mismatched values."""
    return layer_checks.validate_lengths(read_table(spark, data_dir, "road_link"))


def road_geometry_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine links dropped by geometry cleaning, with a rejection reason to report to the supplier."""
    rejects = layer_checks.rejected_links(read_table(spark, data_dir, "road_link"))
    quarantined = Target(spark, target).table("rejected_links").replace(rejects)
    return quarantined.selectExpr("id AS road_id", "reason", "geometry", "copies")


def road_ingest_counters(
    spark: SparkSession, data_dir: str, box: Box = REGION_BOX
) -> DataFrame:
    """Report the link count at each stage of road ingestion and the borough match rate."""
    layer = read_table(spark, data_dir, "road_link")
    return layer_checks.reconcile_links(layer, read_boroughs(spark, data_dir, box), box)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the raw tables, separating exact duplicates and reloads from same-load conflicts."""
    return table_checks.find_duplicate_keys(
        read_table(spark, data_dir, "traffic_counts_clean"),
        read_table(spark, data_dir, "roads_clean"),
    )


def borough_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged borough spellings, showing which split groups in the marts or have no lookup match."""
    return table_checks.borough_spellings(
        {
            "stg_traffic_counts": read_counts(spark, data_dir),
            "stg_roads": read_roads(spark, data_dir),
        },
        read_table(spark, data_dir, "borough_areas"),
        read_table(spark, data_dir, "borough_centroids"),
    )


def vehicle_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts whose HGV or motor vehicle total does not match the sum of its components."""
    candidate_keys = table_checks.find_inconsistent_total_keys(
        read_table(spark, data_dir, "traffic_counts_clean")
    )
    return table_checks.find_inconsistent_totals(
        prefilter_by_keys(read_counts(spark, data_dir), candidate_keys)
    )


def count_point_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts whose latitude and longitude do not match their easting and northing."""
    return table_checks.find_position_mismatches(read_counts(spark, data_dir))


def count_point_borough_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counts located outside their stated borough."""
    return table_checks.find_borough_mismatches(
        read_counts(spark, data_dir), read_boroughs(spark, data_dir)
    )
