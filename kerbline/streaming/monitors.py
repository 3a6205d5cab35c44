"""Streaming ingest metrics. With only one row per day or 15 minutes, each batch rewrites the full result."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.dates import utc_date
from kerbline.sources.store import Target
from kerbline.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

COUNT_QUALITY_CHECKS = {
    "null_ids": "count_point_id IS NULL",
    "null_years": "year IS NULL",
    "null_boroughs": "local_authority_name IS NULL",
    "null_coordinates": "latitude IS NULL OR longitude IS NULL",
}


def load_quality(raw_counts_df: DataFrame, target: Target) -> StreamJob:
    """Build a job that counts raw traffic rows and data quality failures per UTC load date."""
    metrics_df = raw_counts_df.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.expr("count(*) AS row_count"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in COUNT_QUALITY_CHECKS.items()
        ),
        F.expr(
            f"count_if({' OR '.join(COUNT_QUALITY_CHECKS.values())}) AS failing_rows"
        ),
    )
    return _build_publish_job("load_quality", metrics_df, target)


def feed_health(pages_df: DataFrame, target: Target) -> StreamJob:
    """Build a job that counts requests, retries and errors in one-hour windows sliding every 15 minutes."""
    metrics_df = (
        pages_df.drop("body")
        .dropDuplicates(["pull_id", "page"])
        .groupBy(
            F.window("fetched_at", "1 hour", "15 minutes").start.alias("window_start")
        )
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("sum(attempts) AS requests"),
            F.expr("count_if(attempts > 1) AS retried_pages"),
            F.expr("count_if(status != 200) AS failed_pages"),
        )
    )
    return replace(
        _build_publish_job("feed_health", metrics_df, target),
        settings=ROCKSDB_STATE_SETTINGS,
    )


def _build_publish_job(name: str, metrics_df: DataFrame, target: Target) -> StreamJob:
    table = target.table(name)
    table.create(metrics_df.schema)
    writer = metrics_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return StreamJob(name, target, writer, table.read)
