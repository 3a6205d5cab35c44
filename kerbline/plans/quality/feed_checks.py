"""Data quality checks for the landed feed: download completeness, record reconciliation and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.coercion import is_decimal
from kerbline.functions.sql import strings
from kerbline.operators.joins import join_lookup
from kerbline.operators.materialize import materialize
from kerbline.plans.ingest.traffic import (
    RECORD_OUTCOMES,
    materialize_pull_stops,
    with_record_outcome,
)
from kerbline.schemas import FEED_RECORD
from kerbline.sources import feed
from kerbline.sources.store import Table
from kerbline.sources.tables import repartition_small_input

EXPECTED_FIELDS = tuple(FEED_RECORD)
NUMERIC_FIELDS = tuple(
    name for name, sql_type in FEED_RECORD.items() if sql_type != "string"
)


def audit_pulls(pages: DataFrame) -> DataFrame:
    """Report each pull's stop page and reason, records up to that page, ignored later pages and retries."""
    statuses = feed.with_stop_reason(repartition_small_input(pages)).select(
        *feed.PAGE_KEY, "attempts", "entries", "stop_reason"
    )
    statuses = materialize(statuses.distinct()).rows
    stops = materialize(feed.pull_stops(statuses))
    # The stop page only has entries to count if the pull ended normally on its last page.
    return (
        join_lookup(statuses.drop("stop_reason"), stops, feed.PULL_KEY)
        .groupBy(*stops.rows.columns)
        .agg(
            F.expr("sum(IF(page BETWEEN 1 AND stop_page, entries, 0)) AS records"),
            F.expr("count_if(page > stop_page) AS ignored_pages"),
            F.expr("sum(attempts - 1) AS retries"),
        )
    )


def reconcile_records(pages: DataFrame, region: str, quarantine: Table) -> DataFrame:
    """Count pulls and record outcomes per year. Records with missing coordinates are quarantined unchanged."""
    stops = materialize_pull_stops(pages)
    classified = with_record_outcome(feed.pull_records(pages, stops), region)
    missing_coordinates = F.col("fate") == "missing_coordinates"
    records = materialize(
        classified.withColumn("record", F.when(missing_coordinates, F.col("record")))
    ).rows
    quarantine.replace(
        records.filter(missing_coordinates).selectExpr(
            "pull_id", "year AS feed_year", "page", "record_no", "record.*"
        )
    )
    pulls_and_records = stops.rows.select("year", "complete").unionByName(
        records.select("year", "fate"), allowMissingColumns=True
    )
    return pulls_and_records.groupBy("year").agg(
        F.expr("count(complete) AS pulls"),
        F.expr("count_if(NOT complete) AS failed_pulls"),
        F.expr("count(fate) AS records"),
        *(
            F.expr(f"count_if(fate = '{outcome}') AS {outcome}")
            for outcome in RECORD_OUTCOMES
        ),
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Count, per year, the records in which each field is present, absent, null or unexpectedly non-numeric."""
    unique_pages = repartition_small_input(
        pages.filter("status = 200")
        .select(*feed.PAGE_KEY, "status", "body")
        .dropDuplicates(feed.PAGE_KEY)
    )
    records = feed.with_content(unique_pages, "map<string, string>").selectExpr(
        "year", "explode(content.data) AS record"
    )
    # Append a null sentinel entry to each record, so the null-field row holds the year's record count.
    entries = records.selectExpr(
        "year", "inline(array_append(coalesce(map_entries(record), array()), NULL))"
    )
    stats = entries.groupBy("year", F.col("key").alias("field")).agg(
        F.expr("count(*) AS present"),
        F.expr("count_if(value IS NULL) AS null_values"),
        F.expr(
            f"count_if(key IN {strings(NUMERIC_FIELDS)} AND NOT {is_decimal('value')}) AS not_numeric"
        ),
    )
    # Explode the sentinel row across all expected fields, so fields that never appear still get a row.
    exploded = stats.selectExpr(
        "*",
        f"explode(IF(field IS NULL, array{strings(EXPECTED_FIELDS)}, array(field))) AS name",
    )
    metrics = ("present", "null_values", "not_numeric")
    profile = exploded.groupBy("year", "name").agg(
        F.expr("max(IF(field IS NULL, present, 0)) AS records"),
        *(
            F.expr(f"sum(IF(field IS NULL, 0, {metric})) AS {metric}")
            for metric in metrics
        ),
    )
    return profile.withColumn(
        "records", F.max("records").over(Window.partitionBy("year"))
    ).selectExpr(
        "year",
        "name AS field",
        f"name IN {strings(EXPECTED_FIELDS)} AS expected",
        "present",
        "records - present AS absent",
        "null_values",
        f"IF(name IN {strings(NUMERIC_FIELDS)}, not_numeric, NULL) AS not_numeric",
    )
