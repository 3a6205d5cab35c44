"""Graph algorithms that one task runs on one block; `graph` partitions the edges and combines the results."""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.functions.vectors import register_pickle_by_value

register_pickle_by_value(__name__)


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the block's sorted node IDs, and each edge's endpoints as indices into them."""
    node_ids = pc.unique(
        pa.chunked_array(edges["src"].chunks + edges["dst"].chunks, edges["src"].type)
    ).sort()
    return (
        node_ids,
        _positions(edges["src"], node_ids),
        _positions(edges["dst"], node_ids),
    )


def _positions(nodes: pa.ChunkedArray, node_ids: pa.Array) -> np.ndarray:
    return pc.index_in(nodes, node_ids).to_numpy()


def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `component`, the minimum node ID reachable from each edge within the block."""
    if not (block_batches := list(batches)):
        return
    edges = pa.Table.from_batches(block_batches)
    node_ids, src, dst = _index_nodes(edges)
    root = np.arange(len(node_ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    yield from edges.append_column("component", node_ids.take(root[src])).to_batches()


def peel_dead_ends(edges: pa.Table, seams: pa.Table) -> pa.Table:
    """Return the block's confirmed dead ends, flagged `dead`, and the edges whose status depends on other blocks.

    Edges that survive pruning regardless of other blocks are omitted. Where one touches a boundary node or an
    unresolved edge, a self-loop with a null `edge` replaces it, so that the shared node never becomes a leaf.
    """
    node_ids, src, dst = _index_nodes(edges)
    boundary_idx = _positions(seams["node"], node_ids)
    is_dead = _find_dead_end_edges(src, dst, len(node_ids), held=boundary_idx)
    is_candidate = _find_dead_end_edges(src, dst, len(node_ids), held=boundary_idx[:0])
    endpoints = np.array([src, dst])
    pinned_ids = node_ids.take(
        np.intersect1d(
            endpoints[:, ~is_candidate],
            np.append(endpoints[:, is_candidate & ~is_dead], boundary_idx),
        )
    )
    candidates = (
        edges.select(["edge", "src", "dst"])
        .append_column("dead", pa.array(is_dead))
        .filter(is_candidate)
    )
    self_loops = pa.table(
        {"src": pinned_ids, "dst": pinned_ids, "dead": np.zeros(len(pinned_ids), bool)}
    )
    return pa.concat_tables([candidates, self_loops], promote_options="default")


def _find_dead_end_edges(
    src: np.ndarray, dst: np.ndarray, num_nodes: int, held: np.ndarray
) -> np.ndarray:
    """Return a mask of the edges removed by iterative leaf pruning. Nodes in `held` never count as leaves."""
    endpoints = np.concatenate([src, dst])
    degree = np.bincount(np.concatenate([endpoints, held, held]), minlength=num_nodes)
    # Track the XOR of each node's remaining edge indices; at degree 1 it equals the index of the last edge.
    edge_xor = np.zeros(num_nodes, np.int64)
    np.bitwise_xor.at(edge_xor, endpoints, np.tile(np.arange(len(src)), 2))
    is_removed = np.zeros(len(src), bool)
    for node in np.flatnonzero(degree == 1):
        while degree[node] == 1:
            edge = edge_xor[node]
            is_removed[edge], degree[node] = True, 0
            node = src[edge] + dst[edge] - node
            degree[node] -= 1
            edge_xor[node] ^= edge
    return is_removed


def seam_distances(edges: pa.Table, seams: pa.Table) -> pa.Table:
    """Update each boundary node's `distance` with a shortest-path search of the block; a no-op without edges."""
    if edges.num_rows == 0:
        return seams
    _, boundary_distances = _search(edges, seams)
    return seams.drop("distance").append_column(
        "distance", pa.array(boundary_distances)
    )


def edge_distances(edges: pa.Table, seams: pa.Table) -> pa.Table:
    """Add the `distance` of each edge's nearer endpoint, given the final distances of the boundary nodes."""
    distances, _ = _search(edges, seams)
    return edges.append_column(
        "distance", pa.array(distances, mask=np.isinf(distances))
    )


def _search(edges: pa.Table, seams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Search from source edges and boundary nodes; return distances per edge (nearer endpoint) and boundary node."""
    # A dense rank indexes the nodes without copying their IDs or building a hash table.
    node_ids = pa.chunked_array(
        edges["src"].chunks + edges["dst"].chunks + seams["node"].chunks,
        edges["src"].type,
    )
    node_idx = pc.rank(node_ids, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    endpoints = node_idx[: 2 * edges.num_rows].reshape(2, -1)
    boundary_idx = node_idx[2 * edges.num_rows :]
    distances = np.full(node_idx.max(initial=0) + 1, np.inf)
    distances[boundary_idx] = seams["distance"].to_numpy()
    distances[endpoints[:, edges["is_source"].to_numpy()]] = 0
    _run_dijkstra(
        *map(
            memoryview,
            (
                distances,
                *_build_adjacency(endpoints, edges["cost"].to_numpy(), len(distances)),
            ),
        )
    )
    return distances[endpoints].min(axis=0), distances[boundary_idx]


def _build_adjacency(
    endpoints: np.ndarray, costs: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build CSR adjacency arrays (offsets, neighbours, costs), which avoid a Python object per edge."""
    sort_order = np.argsort(endpoints, axis=None)
    offsets = np.append(0, np.bincount(endpoints.ravel(), minlength=num_nodes).cumsum())
    return (
        offsets,
        endpoints[::-1].take(sort_order),
        costs.take(sort_order, mode="wrap"),
    )


def _run_dijkstra(
    distances: memoryview,
    offsets: memoryview,
    neighbours: memoryview,
    costs: memoryview,
) -> None:
    """Run multi-source Dijkstra from all nodes with a finite distance, updating `distances` in place."""
    queue = sorted(
        (distance, node) for node, distance in enumerate(distances) if distance < np.inf
    )
    while queue:
        distance, node = heapq.heappop(queue)
        if distance > distances[node]:
            continue
        for i in range(offsets[node], offsets[node + 1]):
            neighbour = neighbours[i]
            new_distance = distance + costs[i]
            if new_distance < distances[neighbour]:
                distances[neighbour] = new_distance
                heapq.heappush(queue, (new_distance, neighbour))
