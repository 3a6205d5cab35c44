"""Declarative warehouse models and data tests, and the job that builds them."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.assertions import Assertion
from kerbline.operators.columns import union_all
from kerbline.operators.latest import LatestRecordsFn, latest_rows, latest_wide_rows
from kerbline.operators.materialize import materialize
from kerbline.plans.warehouse import marts, staging
from kerbline.plans.warehouse.tasks import raise_failures, run_concurrently
from kerbline.sources.store import Table, Target

log = logging.getLogger(__name__)

# Reads a raw table or lookup table by name.
Reader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class View:
    """A staging view over one raw table. `figures` lists the columns that downstream marts read."""

    name: str
    source: str
    stage: Callable[..., DataFrame]
    figures: Sequence[str]

    def publish(self, read: Reader, latest: LatestRecordsFn = latest_rows) -> DataFrame:
        """Register the staged data as a temporary view and return its DataFrame."""
        df = self.stage(read(self.source), latest)
        df.createOrReplaceTempView(self.name)
        return df

    def publish_figures(self, read: Reader) -> DataFrame:
        """Register the view and return its `figures` columns, materialized for reuse within the run."""
        return materialize(
            self.publish(read, latest_wide_rows).select(*self.figures)
        ).rows


@dataclass(frozen=True)
class Mart:
    """A persisted table built from one staging view and optional lookup tables."""

    name: str
    view: View
    lookups: Sequence[str]
    summarise: Callable[..., DataFrame]
    cluster_by: Sequence[str] = ("borough",)
    partition_by: str | None = None

    def rows(self, staged: DataFrame, read: Reader) -> DataFrame:
        """Compute the mart from its staged input and lookup tables."""
        return self.summarise(staged, *map(read, self.lookups))

    def table(self, target: Target) -> Table:
        """Return the mart's output table in `target`, with its partitioning and clustering."""
        return target.table(self.name, self.partition_by, self.cluster_by)


COUNT_MART_INPUT_COLUMNS = (*marts.TRAFFIC_GROUP, *marts.TOTALS.values())
ROAD_MART_INPUT_COLUMNS = (
    *marts.DENSITY_GROUP,
    "length_m",
    "is_zero_length",
    "latitude",
    "longitude",
    "loaded_at",
)

STAGED_COUNTS = View(
    "stg_traffic_counts",
    "traffic_counts_clean",
    staging.stage_counts,
    COUNT_MART_INPUT_COLUMNS,
)
STAGED_ROADS = View(
    "stg_roads", "roads_clean", staging.stage_roads, ROAD_MART_INPUT_COLUMNS
)
VIEWS = (STAGED_COUNTS, STAGED_ROADS)

TRAFFIC_MART = Mart(
    "mart_borough_traffic_summary",
    STAGED_COUNTS,
    ["borough_centroids"],
    marts.traffic_summary,
)
DENSITY_MART = Mart(
    "mart_road_density_by_borough",
    STAGED_ROADS,
    ["borough_areas", "borough_centroids"],
    marts.road_density,
    cluster_by=marts.DENSITY_GROUP,
    partition_by="loaded_date",
)
NETWORK_MART = Mart(
    "mart_borough_network_summary", STAGED_ROADS, [], marts.network_summary
)
MARTS = (TRAFFIC_MART, DENSITY_MART, NETWORK_MART)

NOT_NULL_COLUMNS = {
    "roads_clean": ("road_id", "geometry"),
    "traffic_counts_clean": ("count_point_id", "year", "latitude", "longitude"),
    STAGED_ROADS.name: ("road_id", "geog"),
    STAGED_COUNTS.name: ("count_point_id", "year", "borough", "geog"),
    DENSITY_MART.name: ("borough", "road_type"),
    TRAFFIC_MART.name: ("borough", "year"),
    NETWORK_MART.name: ("borough",),
}
UNIQUE_COLUMNS = {
    "roads_clean": "road_id",
    STAGED_ROADS.name: "road_id",
    NETWORK_MART.name: "borough",
}
ASSERTIONS = (
    *(
        Assertion(name, column, "not_null")
        for name, columns in NOT_NULL_COLUMNS.items()
        for column in columns
    ),
    *(Assertion(name, column, "unique") for name, column in UNIQUE_COLUMNS.items()),
)

# Maps each relation to the (borough, measure) columns used for its control total.
CONTROL_COLUMNS = {
    "traffic_counts_clean": ("local_authority_name", "all_motor_vehicles"),
    "roads_clean": ("borough", "length_m"),
    STAGED_COUNTS.name: ("borough", "all_motor_vehicles"),
    STAGED_ROADS.name: ("borough", "length_m"),
    TRAFFIC_MART.name: ("borough", "total_motor_vehicles"),
    DENSITY_MART.name: ("borough", "total_length_km"),
    NETWORK_MART.name: ("borough", "total_road_length_km"),
}


def get_relations_to_validate(
    spark: SparkSession, read: Reader, target: Target | None = None
) -> dict[str, DataFrame]:
    """Return the raw tables, views and marts by name, with the columns that `ASSERTIONS` checks.

    Each view is staged once. Marts are read from `target` if given, otherwise computed from the views.
    """
    raw = {view.source: read(view.source) for view in VIEWS}

    def materialize_view(view: View) -> DataFrame:
        # Truncate the long geometry text, since the tests only check it for nulls.
        df = view.stage(raw[view.source]).withColumn("geog", F.substring("geog", 1, 1))
        return materialize(
            df.select(*dict.fromkeys([*NOT_NULL_COLUMNS[view.name], *view.figures]))
        ).rows

    staged, failures = run_concurrently(
        spark, {view.name: partial(materialize_view, view) for view in VIEWS}
    )
    raise_failures(failures)
    if target:
        return raw | staged | {mart.name: mart.table(target).read() for mart in MARTS}
    return (
        raw
        | staged
        | {mart.name: mart.rows(staged[mart.view.name], read) for mart in MARTS}
    )


def build(
    read: Reader, target: Target, label: str = "", attempts: int = 1
) -> dict[str, DataFrame]:
    """Register the views and overwrite the marts; return the views' `figures` columns and the stored marts.

    If a model fails, its existing table is preserved and its downstream marts are skipped. All other models
    are built before the failures are raised. If `label` is given, marts already tagged with it are not rebuilt.
    """
    staged, view_failures = run_concurrently(
        target.spark,
        {view.name: partial(view.publish_figures, read) for view in VIEWS},
        attempts,
    )

    def write_mart(mart: Mart) -> DataFrame:
        table = mart.table(target)
        if label and table.holds(label):
            return table.read()
        return table.replace(mart.rows(staged[mart.view.name], read), label=label)

    mart_tasks = {
        mart.name: partial(write_mart, mart)
        for mart in MARTS
        if mart.view.name in staged
    }
    if skipped := [mart.name for mart in MARTS if mart.name not in mart_tasks]:
        log.warning("skipping %s, because a view they read failed", ", ".join(skipped))
    stored_marts, mart_failures = run_concurrently(target.spark, mart_tasks, attempts)
    raise_failures(view_failures | mart_failures)
    return staged | stored_marts


def control_totals(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and sum the main measure per relation and borough, for reconciliation across layers."""
    return union_all(_control_total(name, df) for name, df in relations.items())


def _control_total(name: str, df: DataFrame) -> DataFrame:
    borough, measure = CONTROL_COLUMNS[name]
    return df.groupBy(
        F.lit(name).alias("relation"), F.col(borough).alias("borough")
    ).agg(F.count("*").alias("row_count"), F.sum(measure).cast("double").alias("total"))
