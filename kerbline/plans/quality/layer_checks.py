"""Data quality checks for the source road layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import lines
from kerbline.functions.boxes import Box
from kerbline.functions.numbers import percent
from kerbline.operators.columns import conform_to_schema
from kerbline.operators.polygon_joins import with_containing_polygons
from kerbline.operators.shapes import IS_LINE, with_grid_shape, with_single_line
from kerbline.plans.ingest.boundaries import BOROUGH_LABELS
from kerbline.plans.ingest.roads import links_in_box, road_lines
from kerbline.schemas import ROAD_LAYER
from kerbline.sources.tables import repartition_small_input

LENGTH_TOLERANCE_M = 1


def validate_lengths(layer: DataFrame) -> DataFrame:
    """Validate each distinct line's stated length against the length computed from its geometry."""
    verdict_expr = f"""CASE
        WHEN stated_m IS NULL THEN 'missing'
        WHEN stated_m = 0 THEN 'zero'
        WHEN abs(stated_m - measured_m) > {LENGTH_TOLERANCE_M} THEN 'off'
        ELSE 'ok'
    END"""
    # Deduplicate after computing lengths to avoid shuffling geometry.
    return (
        road_lines(layer)
        .groupBy("road_id", F.col("length_m").alias("stated_m"))
        .agg(F.expr(f"max({lines.total_length('parts')}) AS measured_m"))
        .withColumn("verdict", F.expr(verdict_expr))
    )


def rejected_links(layer: DataFrame) -> DataFrame:
    """Return distinct source rows with no valid line geometry, with the `reason` and row count (`copies`)."""
    reason_expr = f"""CASE
        WHEN geometry IS NULL THEN 'null'
        WHEN kind IS NULL THEN 'unreadable'
        WHEN NOT {IS_LINE} THEN 'not_a_line'
        WHEN size({lines.valid_parts("parts")}) = 0 THEN 'no_length'
    END"""
    return (
        with_grid_shape(repartition_small_input(conform_to_schema(layer, ROAD_LAYER)))
        .withColumn("reason", F.expr(reason_expr))
        .filter("reason IS NOT NULL")
        .groupBy(*ROAD_LAYER, "reason")
        .agg(F.count("*").alias("copies"))
    )


def reconcile_links(layer: DataFrame, boroughs: DataFrame, box: Box) -> DataFrame:
    """Return a single row with the link count at each stage of road ingestion."""
    links = with_containing_polygons(
        with_single_line(links_in_box(layer, box)), boroughs, BOROUGH_LABELS
    )
    join_counts = links.selectExpr(
        "action",
        "size(containers) AS matched",
        "greatest(size(containers), 1) AS joined",
    )
    action_counts = (
        f"coalesce(sum(joined) FILTER (WHERE coalesce(action, 'dropped') = '{action}'), 0) AS {action}_rows"
        for action in ("kept", "merged", "longest", "dropped")
    )
    counters = join_counts.selectExpr(
        "count(*) AS box_rows",
        "coalesce(sum(joined), 0) AS joined_rows",
        "coalesce(sum(matched), 0) AS matched_rows",
        *action_counts,
    )
    return counters.select(
        layer.agg(F.count("*")).scalar().alias("layer_rows"),
        "box_rows",
        "joined_rows",
        "matched_rows",
        percent(F.col("matched_rows"), F.col("joined_rows")).alias("matched_pct"),
        "kept_rows",
        "merged_rows",
        "longest_rows",
        "dropped_rows",
    )
