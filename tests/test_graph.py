"""Tests for block-partitioned graph algorithms against brute force, including blocks much smaller than the graph."""

import random
import tracemalloc
from itertools import pairwise
from unittest import mock

import pyarrow as pa
import pytest

from kerbline.operators import graph, graph_blocks
from tests import brute_force as brute
from tests.support import assert_same_rows, group_by_key

SCHEMA = "edge string, src string, dst string, cost double, is_source boolean"


def make_test_edges():
    """Build a sparse random graph with no node ID locality, plus a long chain, a hub and self-loops."""
    rng = random.Random(11)
    pairs = [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(130)]
    pairs += pairwise(f"chain {step:03}" for step in range(120))
    pairs += [("hub", f"spoke {spoke}") for spoke in range(70)] + [("hub", "twin")] * 70
    pairs += [
        ("loop", "loop"),
        ("loop", "bridge"),
        ("bridge", "hub"),
        ("alone", "alone"),
        ("left", "right"),
    ]
    source_indices = {0, 60, 130}
    return [
        (f"e{i}", src, dst, float(rng.randrange(4)), i in source_indices)
        for i, (src, dst) in enumerate(pairs)
    ]


EDGES = make_test_edges()


def test_connected_components_are_labelled_by_min_node_id(spark, either_scale):
    labels = brute.components(edge[1:3] for edge in EDGES)
    min_node_by_label = {
        label: min(nodes) for label, nodes in group_by_key(labels, labels.get).items()
    }
    result_df = graph.with_component(spark.createDataFrame(EDGES, SCHEMA))
    assert_same_rows(
        result_df, [(*edge, min_node_by_label[labels[edge[1]]]) for edge in EDGES]
    )


def test_dead_ends_are_pruned_until_convergence(spark, either_scale):
    dead_end_ids = brute.dead_ends({edge[0]: edge[1:3] for edge in EDGES})
    result_df = graph.with_dead_end(spark.createDataFrame(EDGES, SCHEMA), key="edge")
    assert_same_rows(result_df, [(*edge, edge[0] in dead_end_ids) for edge in EDGES])


def test_distances_match_shortest_path_costs(spark, either_scale):
    costs = brute.route_costs([edge[1:] for edge in EDGES])
    result_df = graph.with_distance(spark.createDataFrame(EDGES, SCHEMA))
    assert_same_rows(
        result_df, [(*edge, cost) for edge, cost in zip(EDGES, costs, strict=True)]
    )


def test_path_spanning_all_blocks_converges_in_few_iterations(spark):
    nodes = [f"n{i:04}" for i in range(2000)]
    random.Random(1).shuffle(nodes)
    chain = [
        (str(step), src, dst, 1.0, step == 0)
        for step, (src, dst) in enumerate(pairwise(nodes))
    ]
    with mock.patch.object(
        graph, "materialize", wraps=graph.materialize
    ) as materialize_spy:
        result_df = graph.with_distance(spark.createDataFrame(chain, SCHEMA)).select(
            "edge", "distance"
        )
    assert materialize_spy.call_count < 20
    assert_same_rows(
        result_df, [(str(step), max(step - 1.0, 0.0)) for step in range(len(chain))]
    )


def test_block_search_uses_bounded_memory_per_edge():
    grid_size = 120
    grid_edges = [
        (x, y, x + dx, y + 1 - dx)
        for x in range(grid_size)
        for y in range(grid_size)
        for dx in (0, 1)
    ]
    rows = [
        {"src": f"{x} {y}", "dst": f"{u} {v}", "cost": 1.0, "is_source": False}
        for x, y, u, v in grid_edges
    ]
    edges = pa.Table.from_pylist(rows)
    initial_distances = pa.table({"node": ["0 0"], "distance": [0.5]})
    tracemalloc.start()
    try:
        result = graph_blocks.edge_distances(edges, initial_distances)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result["distance"].to_pylist() == [0.5 + x + y for x, y, _, _ in grid_edges]
    assert peak_bytes < 100 * len(grid_edges)


@pytest.mark.parametrize("corner", [0, 1024, -8])
def test_z_order_keeps_aligned_quadrants_contiguous(spark, corner):
    cells_df = spark.createDataFrame(
        [(corner + x, corner + y) for x in range(8) for y in range(8)], "x long, y long"
    )
    sorted_cells = (
        cells_df.selectExpr("*", f"{graph.z_order('x', 'y')} AS z")
        .orderBy("z")
        .collect()
    )
    quadrants = [(cell.x // 4, cell.y // 4) for cell in sorted_cells]
    assert sum(a != b for a, b in pairwise(quadrants)) == 3
