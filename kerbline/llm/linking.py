"""Helpers shared by the two near-duplicate operators: tiled pairwise comparison and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.sql import Sql
from kerbline.operators.graph import with_component
from kerbline.operators.joins import join_lookup
from kerbline.operators.materialize import materialize


def replicate_to_tiles(df: DataFrame, partners: Sql) -> DataFrame:
    """Replicate each row to every `tile` that pairs its `chunk` with one of the chunks 0 to `partners` - 1.

    Comparing the `on_left` rows with the `on_right` rows of every tile covers each pair of rows in only
    one tile. When a chunk is paired with itself, its rows are on both sides.
    """
    paired = df.withColumn("partner", F.expr(f"explode(sequence(0L, {partners} - 1L))"))
    return paired.selectExpr(
        "* EXCEPT (chunk, partner)",
        "shiftleft(least(chunk, partner), 32) + greatest(chunk, partner) AS tile",
        "chunk <= partner AS on_left",
        "chunk >= partner AS on_right",
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges (src, dst), with the minimum node of its connected component as `component`."""
    return (
        with_component(edges)
        .selectExpr("explode(array(src, dst)) AS node", "component")
        .distinct()
    )


def propagate_min_value(nodes: DataFrame, edges: DataFrame, value: Sql) -> DataFrame:
    """Return each `node` that has an edge, with the minimum `value` in its connected component as `least`."""
    node_values = materialize(
        find_connected_components(edges).join(
            nodes.selectExpr("node", f"{value} AS value"), "node"
        )
    ).rows
    min_values = materialize(
        node_values.groupBy("component").agg(F.min("value").alias("least"))
    )
    return join_lookup(node_values, min_values, ["component"]).select("node", "least")
