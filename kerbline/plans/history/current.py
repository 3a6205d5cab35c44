"""Current-state tables for counts and roads, maintained by batch upserts."""

import json
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import join_lookup
from kerbline.operators.latest import latest_rows
from kerbline.operators.materialize import materialize
from kerbline.operators.upsert import KeyedTable, Summary
from kerbline.plans.warehouse import marts
from kerbline.plans.warehouse.models import TRAFFIC_MART
from kerbline.plans.warehouse.staging import (
    COUNT_KEY,
    ROAD_KEY,
    located_counts,
    roads_with_geometry,
    stage_counts,
)
from kerbline.schemas import RAW_ROADS
from kerbline.sources.store import Target


def latest_counts_table(target: Target, name: str) -> KeyedTable:
    """Return a table that keeps the latest row per count point and year across all merged batches."""
    return KeyedTable(target, name, COUNT_KEY, partial(latest_rows, keys=COUNT_KEY))


def latest_roads_table(target: Target, name: str) -> KeyedTable:
    """Return a table that keeps the latest row per road across all merged batches."""
    return KeyedTable(target, name, ROAD_KEY, partial(latest_rows, keys=ROAD_KEY))


def merge_roads(target: Target, raw_batch: DataFrame) -> DataFrame:
    """Upsert raw roads into the current roads table, tracking each road's `first_loaded_at`.

    The merge is idempotent and accepts batches in any order. Returns the merged table.
    """
    table = KeyedTable(target, "current_roads", ROAD_KEY, _latest_with_first_load)
    valid_roads = roads_with_geometry(raw_batch).dropna(subset=ROAD_KEY)
    table.merge(valid_roads.withColumn("first_loaded_at", F.col("loaded_at")))
    return table.read()


def _latest_with_first_load(roads: DataFrame) -> DataFrame:
    value_cols = [name for name in RAW_ROADS if name not in (*ROAD_KEY, "loaded_at")]
    aggregated = roads.groupBy(*ROAD_KEY).agg(
        F.max(F.struct("loaded_at", *value_cols)).alias("latest"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    return aggregated.select("*", "latest.*").select(*roads.columns)


def _stage_keyed_counts(raw: DataFrame) -> DataFrame:
    return stage_counts(raw.dropna(subset=COUNT_KEY))


def current_counts_table(target: Target, raw: DataFrame) -> KeyedTable:
    """Return the table of staged counts with non-null keys, initializing it from the raw table on the first run."""
    table = latest_counts_table(target, "current_counts")
    if not table.exists():
        table.fill(_stage_keyed_counts(raw))
    return table


def upsert_counts(table: KeyedTable, raw_batch: DataFrame) -> DataFrame:
    """Stage a batch of raw counts and upsert it into the `current_counts_table`.

    An existing row is replaced in full, and only by a row with a later `loaded_at`. Returns the merged
    table with an `outcome` for each row: 'inserted', 'updated' or 'kept'.
    """
    staged = materialize(_stage_keyed_counts(raw_batch)).rows
    existing = table.look_up(staged).selectExpr(
        *COUNT_KEY, "loaded_at AS stored_at", "'updated' AS outcome"
    )
    upserts = staged.join(existing, list(COUNT_KEY), "left").filter(
        "outcome IS NULL OR loaded_at > stored_at"
    )
    outcomes = materialize(
        upserts.select(*COUNT_KEY, "outcome").fillna({"outcome": "inserted"})
    )
    table.merge(join_lookup(staged, outcomes, COUNT_KEY, "left_semi"))
    return join_lookup(table.read(), outcomes, COUNT_KEY, "left").fillna(
        {"outcome": "kept"}
    )


def apply_to_traffic_mart(
    target: Target, raw_batch: DataFrame, centroids: DataFrame, afresh: bool = False
) -> DataFrame:
    """Update the traffic mart groups that gain or lose counts in this batch, and return the mart.

    `afresh` rebuilds the mart from this batch alone. The mart covers exactly the batches applied since that rebuild.
    """
    mart = TRAFFIC_MART.table(target)
    counts = latest_counts_table(target, "mart_counts")
    summary = Summary(
        mart, marts.TRAFFIC_GROUP, partial(marts.traffic_summary, centroids=centroids)
    )
    (counts.fill if afresh else counts.merge)(
        located_counts(raw_batch).drop("geometry"), summary
    )
    return mart.read()


def refresh_traffic_mart(
    target: Target, raw: DataFrame, centroids: DataFrame, since: datetime
) -> tuple[DataFrame, DataFrame]:
    """Apply raw counts loaded at or after `since` to the mart, and return its before and after snapshots.

    Both snapshots are stored, labelled with the row count of each load they cover. Earlier loads are
    restaged only if neither snapshot matches them exactly, or if rows were deleted from the raw table.
    Reruns and runs that continue from the previous refresh therefore skip restaging.
    """
    before, after = (
        target.table(f"traffic_mart_{phase}_refresh") for phase in ("before", "after")
    )
    is_new = F.col("loaded_at") >= F.lit(since)
    loads = sorted(
        raw.groupBy(F.format_string("%d", F.unix_micros("loaded_at")), is_new)
        .count()
        .collect()
    )
    row_counts = {ts: n for ts, _, n in loads}
    baseline_label = json.dumps(
        {ts: n for ts, is_new_load, n in loads if not is_new_load}
    )
    applied_label = (version := after.current()) and version.label
    is_append_only = applied_label and all(
        n <= row_counts.get(ts, 0) for ts, n in json.loads(applied_label).items()
    )

    if applied_label == baseline_label:
        before.replace(after.read(), label=baseline_label)
    elif not (is_append_only and before.holds(baseline_label)):
        after.clear()
        before.replace(
            apply_to_traffic_mart(target, raw.filter(~is_new), centroids, afresh=True),
            label=baseline_label,
        )
    refreshed = apply_to_traffic_mart(target, raw.filter(is_new), centroids)
    return before.read(), after.replace(refreshed, label=json.dumps(row_counts))


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's `old` and `new` row as structs, with an `outcome` of added, removed, changed or same."""
    value_struct = F.struct(*(name for name in old_df.columns if name not in keys))
    combined = old_df.select(*keys, value_struct.alias("old")).unionByName(
        new_df.select(*keys, value_struct.alias("new")), allowMissingColumns=True
    )
    outcome = """CASE
        WHEN old IS NULL THEN 'added'
        WHEN new IS NULL THEN 'removed'
        WHEN old = new THEN 'same'
        ELSE 'changed'
    END"""
    paired = combined.groupBy(*keys).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    return paired.withColumn("outcome", F.expr(outcome))
