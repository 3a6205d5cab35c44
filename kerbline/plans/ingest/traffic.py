"""Ingest landed feed pages into the raw counts table."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kerbline.functions import coercion, wkt
from kerbline.functions.sql import Sql
from kerbline.functions.text import normalize_text
from kerbline.operators.materialize import Materialized, materialize
from kerbline.schemas import FEED_RECORD
from kerbline.sources import feed
from kerbline.sources.store import Table
from kerbline.sources.tables import repartition_small_input

log = logging.getLogger(__name__)

RECORD_OUTCOMES = ("other_region", "missing_coordinates", "loaded")


class EmptyFeedError(RuntimeError):
    """Raised when no complete pull has records for the region, leaving nothing to overwrite the table with."""


@dataclass(frozen=True)
class TrafficLoadStats:
    """Record counts by outcome for one traffic load."""

    other_region: int
    missing_coordinates: int
    rows_written: int


def materialize_pull_stops(pages: DataFrame) -> Materialized:
    """Materialize the page at which each pull stops, along with the stop reason."""
    return materialize(
        feed.pull_stops(feed.with_stop_reason(repartition_small_input(pages)))
    )


def with_record_outcome(records: DataFrame, region: str) -> DataFrame:
    """Add `fate`, one of RECORD_OUTCOMES: a record is loaded if it is in the region and has numeric coordinates."""
    in_region = normalize_text("record.region_name").eqNullSafe(region.strip().lower())
    no_coords = " OR ".join(
        f"{coercion.to_double(f'record.{axis}')} IS NULL"
        for axis in ("latitude", "longitude")
    )
    outcome = (
        F.when(~in_region, "other_region")
        .when(F.expr(no_coords), "missing_coordinates")
        .otherwise("loaded")
    )
    return records.withColumn("fate", outcome)


def typed_fields(names: Iterable[str] = FEED_RECORD) -> list[Sql]:
    """Return expressions that cast the string fields of `record` to their schema types."""
    return [
        f"{coercion.to_type(f'record.{name}', FEED_RECORD[name])} AS {name}"
        for name in names
    ]


def as_raw_counts(
    records: DataFrame, loaded_at: datetime, *extra_exprs: Sql
) -> DataFrame:
    """Project the records marked 'loaded' onto the raw counts schema, with any extra columns first."""
    return (
        records.filter("fate = 'loaded'")
        .selectExpr(*extra_exprs, *typed_fields())
        .withColumns(
            {
                "geometry": F.expr(wkt.point_to_wkt("longitude", "latitude")),
                "loaded_at": F.lit(loaded_at),
            }
        )
    )


def load_traffic_counts(
    pages: DataFrame,
    target: Table,
    year: int,
    region: str,
    loaded_at: datetime,
    label: str = "",
) -> TrafficLoadStats:
    """Overwrite the raw counts table with a region's records from one year's complete pulls.

    Raises EmptyFeedError, leaving the table unchanged, if the feed has no records for the region.
    """
    pages = pages.filter(F.col("year") == year)
    records = with_record_outcome(
        feed.pull_records(pages, materialize_pull_stops(pages)), region
    )
    observation = Observation()
    observed = records.observe(
        observation,
        *(
            F.expr(f"count_if(fate = '{outcome}') AS {outcome}")
            for outcome in RECORD_OUTCOMES
        ),
    )
    draft = target.draft(as_raw_counts(observed, loaded_at), label=label)
    metrics = observation.get
    if metrics["loaded"] + metrics["missing_coordinates"] == 0:
        raise EmptyFeedError(
            f"the feed has no records of region {region!r} for {year}; kept {target.path}"
        )
    target.publish(draft)
    stats = TrafficLoadStats(
        metrics["other_region"],
        metrics["missing_coordinates"],
        target.read(draft).count(),
    )
    log.info("loaded %s: %s", target.path, stats)
    return stats
