"""Connected components, dead ends and shortest paths on graphs too large for one machine.

Message passing needs one shuffle per hop, and road networks have a diameter of thousands of hops.
Instead, the edges are range-partitioned into blocks of bounded size, each task solves its block (see
`graph_blocks`), and only data that crosses block boundaries is shuffled into the next iteration. A
high-degree node is simply split across several blocks.

Edges are undirected, with non-null string node IDs in `src` and `dst`. Results are correct for any IDs,
but IDs that sort nearby nodes together, such as those prefixed with `z_order`, need few iterations.
"""

import itertools
import math

from pyspark.sql import DataFrame, PandasCogroupedOps, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.sql import Sql
from kerbline.operators import graph_blocks
from kerbline.operators.columns import union_all
from kerbline.operators.joins import join_lookup
from kerbline.operators.materialize import Materialized, materialize
from kerbline.sources.tables import get_parallelism

EDGES_PER_BLOCK_SETTING = "spark.kerbline.edgesPerBlock"
DEFAULT_EDGES_PER_BLOCK = 500_000

_Z_ORDER_BITS = 24
_PASSES_IN_SMALL_BLOCKS = 8


def z_order(cell_x: Sql, cell_y: Sql) -> Sql:
    """Return a grid cell's Z-order (Morton) code as a sortable string, so that a key range covers a compact area."""
    # Parsing a number's binary digits as base 4 interleaves them with zero bits.
    x, y = (
        f"bigint(conv(bin(pmod({index}, {2**_Z_ORDER_BITS})), 4, 10))"
        for index in (cell_x, cell_y)
    )
    return f"lpad(hex(2 * {x} + {y}), {_Z_ORDER_BITS // 2}, '0')"


def with_component(edges: DataFrame) -> DataFrame:
    """Add `component`, the minimum node ID in each edge's connected component. IDs may also be numeric here."""
    return _with_component(materialize(edges), get_parallelism(edges))


def _with_component(edges: Materialized, min_blocks: int) -> DataFrame:
    num_blocks = _block_count(edges.rows, edges.count, min_blocks)
    schema = StructType(list(edges.rows.schema)).add(
        "component", edges.rows.schema["src"].dataType
    )
    labelled_df = _partition_edges(edges.rows, num_blocks).mapInArrow(
        graph_blocks.label_components, schema
    )
    if num_blocks == 1:
        return labelled_df
    labelled_df = materialize(labelled_df).rows
    # Labels assigned to the same node in different blocks are equivalent, and form a smaller graph to recurse on.
    label_edges = materialize(
        _distinct_nodes(labelled_df, "component")
        .select(
            F.col("component").alias("src"),
            F.min("component").over(_node_window()).alias("dst"),
        )
        .where("src != dst")
        .distinct()
    )
    if label_edges.count == 0:
        return labelled_df
    mapping_df = _distinct_nodes(
        _with_component(label_edges, 1), "component"
    ).selectExpr("node AS component", "component AS _merged")
    joined_df = join_lookup(labelled_df, materialize(mapping_df), ["component"], "left")
    return joined_df.withColumn("component", F.coalesce("_merged", "component")).drop(
        "_merged"
    )


def with_dead_end(edges: DataFrame, key: str) -> DataFrame:
    """Add `dead_end`: whether an edge is removed by iteratively pruning leaf (degree-1) nodes.

    `key` is a string column that uniquely identifies an edge. Each iteration resolves the edges that can be
    classified within their own block; only the rest, which lie along block boundaries, enter the next.
    """
    edges = materialize(edges)
    pending_df = edges.rows.selectExpr(f"{key} AS edge", "src", "dst")
    num_blocks = _block_count(pending_df, edges.count, get_parallelism(pending_df))
    dead_end_dfs = []
    while True:
        partitioned_df = _assign_block_ids(pending_df, num_blocks)
        classified_df = _cogroup_by_block(
            partitioned_df, _find_boundary_nodes(partitioned_df)
        ).applyInArrow(
            graph_blocks.peel_dead_ends,
            "edge string, src string, dst string, dead boolean",
        )
        classified = materialize(classified_df, dead="count_if(dead)")
        dead_end_dfs.append(
            classified.rows.where("dead").selectExpr(
                f"edge AS {key}", "dead AS dead_end"
            )
        )
        if num_blocks == 1 or classified.metrics["dead"] == 0:
            return edges.rows.join(union_all(dead_end_dfs), key, "left").fillna(
                {"dead_end": False}
            )
        pending_df = classified.rows.where("NOT dead").drop("dead")
        num_blocks = _block_count(
            pending_df, classified.count - classified.metrics["dead"]
        )


def with_distance(edges: DataFrame) -> DataFrame:
    """Add `distance`: the shortest-path `cost` from either endpoint of an edge to an endpoint of an `is_source` edge.

    Costs must be non-negative. The distance is null for unreachable edges.
    """
    edges = materialize(edges)
    num_blocks = _block_count(edges.rows, edges.count, get_parallelism(edges.rows))
    partitioned_df = _assign_block_ids(edges.rows, num_blocks)
    boundary_df = materialize(_find_boundary_nodes(partitioned_df)).rows
    graph_df = partitioned_df.select("block", "src", "dst", "cost", "is_source")
    distances_df = _compute_boundary_distances(
        graph_df,
        boundary_df,
        blocks_per_task=num_blocks // _block_count(graph_df, edges.count),
    )
    schema = StructType(list(partitioned_df.schema)).add("distance", "double")
    result_df = _cogroup_by_block(
        partitioned_df, boundary_df.join(distances_df, "node")
    ).applyInArrow(graph_blocks.edge_distances, schema)
    return result_df.drop("block")


def _compute_boundary_distances(
    graph_df: DataFrame, boundary_df: DataFrame, blocks_per_task: int
) -> DataFrame:
    """Return each boundary `node` with its final `distance`.

    Blocks exchange these distances until they converge, and only blocks that receive a shorter one are recomputed.
    This takes one iteration per boundary that a path crosses. If winding paths slow convergence, blocks that
    were split further than necessary to increase parallelism are therefore merged again.
    """
    boundary_df = boundary_df.withColumn("distance", F.lit(math.inf))
    active_df = graph_df
    for iteration in itertools.count(1):
        local_distances_df = _cogroup_by_block(active_df, boundary_df).applyInArrow(
            graph_blocks.seam_distances, "block int, node string, distance double"
        )
        min_distances = materialize(
            local_distances_df.withColumn(
                "least", F.min("distance").over(_node_window())
            ),
            improved="collect_set(IF(least < distance, block, NULL))",
        )
        boundary_df = min_distances.rows.selectExpr(
            "block", "node", "least AS distance"
        )
        if not min_distances.metrics["improved"]:
            break
        active_df = graph_df.where(
            f"block IN ({', '.join(map(str, min_distances.metrics['improved']))})"
        )
        if iteration == _PASSES_IN_SMALL_BLOCKS and blocks_per_task > 1:
            merged_block_id = F.expr(f"int(block DIV {blocks_per_task})")
            active_df = graph_df = graph_df.withColumn("block", merged_block_id)
            boundary_df = boundary_df.withColumn("block", merged_block_id).distinct()
    return boundary_df.drop("block").distinct()


def _block_count(edges: DataFrame, count: int, min_blocks: int = 1) -> int:
    """Return the number of blocks needed for `count` edges so that each block fits in one task."""
    edges_per_block = int(
        edges.sparkSession.conf.get(
            EDGES_PER_BLOCK_SETTING, str(DEFAULT_EDGES_PER_BLOCK)
        )
    )
    return max(min_blocks, math.ceil(count / edges_per_block))


def _partition_edges(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition to one block per partition. The hash allows even parallel edges to be split across blocks."""
    if num_blocks == 1:
        return edges.repartition(1)
    return edges.repartitionByRange(
        num_blocks, F.greatest("src", "dst"), F.xxhash64(*edges.columns)
    )


def _assign_block_ids(edges: DataFrame, num_blocks: int) -> DataFrame:
    return materialize(
        _partition_edges(edges, num_blocks).withColumn("block", F.spark_partition_id())
    ).rows


def _distinct_nodes(edges: DataFrame, column: str) -> DataFrame:
    return edges.selectExpr(column, "explode(array(src, dst)) AS node").distinct()


def _node_window() -> WindowSpec:
    """Return a window partitioned by node. Each node has at most one row per block."""
    return Window.partitionBy("node")


def _find_boundary_nodes(partitioned_df: DataFrame) -> DataFrame:
    """Return the (`block`, `node`) pairs of nodes that occur in more than one block."""
    counts_df = _distinct_nodes(partitioned_df, "block").withColumn(
        "blocks", F.count("*").over(_node_window())
    )
    # Re-alias `block` so that Spark does not confuse it with the edges' column when the two are cogrouped.
    return counts_df.where("blocks > 1").selectExpr("block AS block", "node")


def _cogroup_by_block(edges: DataFrame, boundary_df: DataFrame) -> PandasCogroupedOps:
    return edges.groupBy("block").cogroup(boundary_df.groupBy("block"))
