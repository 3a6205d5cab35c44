"""Backfill a raw counts table with all feed years, partitioned by the `feed_year` each pull requested."""

import logging
from collections.abc import Collection
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kerbline.plans.ingest.traffic import (
    as_raw_counts,
    materialize_pull_stops,
    with_record_outcome,
)
from kerbline.sources.feed import pull_records
from kerbline.sources.store import Table, Target

log = logging.getLogger(__name__)

# Larger batches improve cluster utilization; smaller ones lose less work if a run is interrupted.
YEARS_PER_COMMIT = 4


def yearly_table(target: Target) -> Table:
    """Return the raw counts table partitioned by `feed_year`."""
    return target.table("traffic_counts_by_year", partition_by="feed_year")


def reload_years(
    pages: DataFrame,
    table: Table,
    years: Collection[int],
    region: str,
    loaded_at: datetime,
) -> None:
    """Overwrite only the given years' partitions with the region's records that have coordinates.

    If a year's complete pulls have no records for the region, log a warning and leave its partition unchanged.
    """
    pages = pages.filter(F.col("year").isin(*years))
    observation = Observation()
    records = with_record_outcome(
        pull_records(pages, materialize_pull_stops(pages)), region
    )
    observed = records.observe(
        observation,
        F.expr("collect_set(IF(fate = 'other_region', NULL, year)) AS years"),
    )
    draft = table.draft(as_raw_counts(observed, loaded_at, "year AS feed_year"))
    received_years = observation.get["years"] if years else []
    if missing_years := sorted(set(years) - set(received_years)):
        log.warning(
            "the feed has no records of region %r for %s; kept what %s holds",
            region,
            missing_years,
            table.path,
        )
    table.publish(table.replacing_only(draft, received_years))


def backfill(
    pages: DataFrame,
    table: Table,
    region: str,
    loaded_at: datetime,
    years_per_commit: int = YEARS_PER_COMMIT,
) -> list[int]:
    """Load the landed years missing from the table, so an interrupted run can resume. Returns all landed years."""
    landed_years = sorted(row.year for row in pages.select("year").distinct().collect())
    stored_years = set(table.partitions())
    for years in batched(
        (year for year in landed_years if str(year) not in stored_years),
        years_per_commit,
    ):
        reload_years(pages, table, years, region, loaded_at)
    return landed_years
