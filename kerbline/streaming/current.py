"""Streaming jobs that maintain the latest counts and the marts from raw rows.

A revision has to retract the values it replaces, possibly from another borough, so the state is the
latest row per key. That state is as large as the table itself, so it is stored as a table and each
micro-batch is upserted into it. The upsert is idempotent, which makes replaying a batch safe.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from kerbline.operators.upsert import KeyedTable, Summary
from kerbline.plans.history.current import latest_counts_table, latest_roads_table
from kerbline.plans.warehouse import marts
from kerbline.plans.warehouse.staging import located_counts, select_road_attributes
from kerbline.sources.store import Target
from kerbline.streaming.job import StreamJob


def latest_counts(raw_df: DataFrame, target: Target) -> StreamJob:
    """Build a job that maintains the latest geolocated row per count point and year."""
    table = latest_counts_table(target, "latest_counts")
    return _build_upsert_job(
        "latest_counts", located_counts(raw_df), target, table, None, table.read
    )


def traffic_summary(raw_df: DataFrame, target: Target) -> StreamJob:
    """Build a job that maintains traffic totals per borough and year."""
    summary = Summary(
        target.table("live_traffic_summary"), marts.TRAFFIC_GROUP, marts.traffic_totals
    )
    table = latest_counts_table(target, "live_traffic_summary_counts")
    counts_df = located_counts(raw_df).drop("geometry")
    return _build_upsert_job(
        "traffic_summary", counts_df, target, table, summary, summary.table.read
    )


def road_density(raw_df: DataFrame, areas: DataFrame, target: Target) -> StreamJob:
    """Build a job that maintains road length and density per borough and road type."""
    aggregate_fn = partial(marts.density_totals, areas=areas)
    summary = Summary(
        target.table("live_road_density"), marts.DENSITY_GROUP, aggregate_fn
    )
    table = latest_roads_table(target, "live_road_density_roads")
    return _build_upsert_job(
        "road_density",
        select_road_attributes(raw_df),
        target,
        table,
        summary,
        summary.table.read,
    )


def _build_upsert_job(
    name: str,
    df: DataFrame,
    target: Target,
    table: KeyedTable,
    summary: Summary | None,
    read: Callable[[], DataFrame],
) -> StreamJob:
    if not table.exists():
        table.fill(target.spark.createDataFrame([], df.schema).limit(0), summary)
    return StreamJob(
        name,
        target,
        df.writeStream.foreachBatch(lambda batch_df, _: table.merge(batch_df, summary)),
        read,
    )
