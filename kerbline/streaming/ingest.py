"""Streaming versions of the traffic and road ingest jobs."""

from pyspark.sql import DataFrame

from kerbline.operators.joins import null_safe_join
from kerbline.operators.layers import LayeredTable
from kerbline.operators.materialize import Materialized, materialize
from kerbline.operators.polygon_joins import join_within
from kerbline.operators.shapes import with_grid_shape
from kerbline.plans.ingest.boundaries import BOROUGH_LABELS
from kerbline.plans.ingest.roads import road_attributes
from kerbline.plans.ingest.traffic import typed_fields, with_record_outcome
from kerbline.sources import feed
from kerbline.sources.store import Target
from kerbline.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob


def feed_records(pages_df: DataFrame, region: str, target: Target) -> StreamJob:
    """Build a job that appends a pull's geolocated records for the region in the batch that completes it.

    Pages are buffered in a table, not in per-pull state, because one pull can exceed an executor's memory.
    Once a pull completes or hits a bad page, it is finalised: its pages are evicted and only its key is kept,
    to filter out late pages. Each table records its last batch ID, so replaying a batch is idempotent.
    """
    buffer, output, finalised = (
        LayeredTable(target, name)
        for name in ("held_pages", "released_records", "settled_pulls")
    )

    def finalise_pulls(pending_df: DataFrame, batch_id: int) -> Materialized:
        stops = materialize(
            feed.pull_stops(pending_df).filter("stop_reason != 'missing_page'")
        )
        records_df = with_record_outcome(
            feed.pull_records(pending_df, stops), region
        ).filter("fate = 'loaded'")
        output.append(
            records_df.selectExpr("pull_id", "page", "record_no", *typed_fields()),
            batch_id,
        )
        finalised.append(stops.rows.select(*feed.PULL_KEY), batch_id)
        return stops

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffer.append(
            feed.with_stop_reason(
                null_safe_join(batch_df, finalised.read(), feed.PULL_KEY, "left_anti")
            ),
            batch_id,
        )
        buffer.remove(finalise_pulls(buffer.read(), batch_id), feed.PULL_KEY)

    if not finalised.exists():
        finalise_pulls(
            feed.with_stop_reason(
                target.spark.createDataFrame([], pages_df.schema).limit(0)
            ),
            batch_id=-1,
        )
    return StreamJob(
        "feed_records",
        target,
        pages_df.writeStream.foreachBatch(process_batch),
        output.read,
    )


def borough_assignment(
    raw_links_df: DataFrame, boroughs_df: DataFrame, target: Target
) -> StreamJob:
    """Build a job that deduplicates road links and appends each with every borough that fully contains it."""
    links_df = with_grid_shape(
        road_attributes(raw_links_df).dropDuplicates(["road_id"])
    )
    joined_df = join_within(links_df, boroughs_df, BOROUGH_LABELS).select(
        "road_id", *BOROUGH_LABELS, "road_type", "length_m"
    )
    path = f"{target.path}/assigned_links"
    writer = joined_df.writeStream.format("parquet").option("path", path)
    reader = target.spark.read.schema(joined_df.schema)
    return StreamJob(
        "borough_assignment",
        target,
        writer,
        lambda: reader.parquet(path),
        ROCKSDB_STATE_SETTINGS,
    )
