"""Maximum inner product search between a query block and a data block, using dual cover tree traversal."""

from typing import NamedTuple

import numpy as np

from kerbline.functions.vectors import register_pickle_by_value
from kerbline.llm.arrays import concat_ranges

register_pickle_by_value(__name__)

NO_SCORE = np.iinfo(np.int64).min

_BASE = 1.3
_MAX_CHILDREN = 32
_MAX_LEAF_SIZE = 128
_MIN_POINTS_PER_CHILD = 16
_SCORE_BATCH_SIZE = 1024
_ROUNDING_TOLERANCE = 1e-9


class Balls(NamedTuple):
    """Bounding balls of point sets, each with a centre, a covering radius and the maximum norm of its points."""

    centre: np.ndarray
    radius: np.ndarray
    longest: np.ndarray

    @classmethod
    def of_points(cls, points: np.ndarray) -> "Balls":
        """Create a zero-radius ball for each point."""
        return cls(points, np.zeros(len(points)), np.linalg.norm(points, axis=1))

    def take(self, indices: np.ndarray | list[int]) -> "Balls":
        """Return the balls at the given indices."""
        return Balls(self.centre[indices], self.radius[indices], self.longest[indices])

    def upper_bounds(self, others: "Balls") -> np.ndarray:
        """Return an upper bound on the inner product between points of each ball here and each ball in `others`.

        Uses the smaller of two bounds. One applies Cauchy-Schwarz to the points' offsets from their centres. The
        other, tighter for vectors of equal norm, follows from the minimum distance between the two balls.
        """
        products = self.centre @ others.centre.T
        radius = self.radius[:, None]
        norm = np.linalg.norm(self.centre, axis=1, keepdims=True)
        other_norm = np.linalg.norm(others.centre, axis=1)
        sq_norm_sums = self.longest[:, None] ** 2 + others.longest**2
        centre_distances = np.sqrt(
            np.maximum(norm**2 + other_norm**2 - 2 * products, 0)
        )
        offset_bound = products + radius * other_norm + others.radius * (norm + radius)
        distance_bound = (
            sq_norm_sums - np.maximum(centre_distances - radius - others.radius, 0) ** 2
        ) / 2
        return (
            np.minimum(offset_bound, distance_bound)
            + _ROUNDING_TOLERANCE * sq_norm_sums
        )


def greedy_cover(
    points: np.ndarray, radius: float, most: int
) -> tuple[list[int], np.ndarray, float]:
    """Select centres until they cover all points within `radius` or the limit of `most` centres is reached.

    Uses farthest-first traversal from the first point. Returns the centre indices, each point's cluster
    assignment, and the resulting covering radius.
    """
    centres = [0]
    assignments = np.zeros(len(points), np.int64)
    distances = _euclidean_distances(points, points[0])
    while distances.max() > radius and len(centres) < most:
        centres.append(distances.argmax())
        new_distances = _euclidean_distances(points, points[centres[-1]])
        assignments[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, assignments, distances.max()


class CoverTree:
    """A hierarchy of bounding `balls` centred on input points. Node 0 is the root.

    A node's children cover it with a radius smaller by a fixed factor, and their centres are separated by more
    than that radius. The first child shares its parent's centre. In high dimensions this may require one child
    per point, in which case a large node shrinks the radius by less and a small node remains a leaf.
    """

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float64)
        self._order = np.arange(len(points))
        # Each node maps to a contiguous range of `_order`, with its centre first.
        nodes = [(0, len(points))]
        extents = []
        child_ranges = []
        for start, size in nodes:
            members = self.points[self._order[start : start + size]]
            radius = _euclidean_distances(members, members[0]).max()
            children = self._split(start, members, radius / _BASE) if radius else []
            extents.append((radius, np.linalg.norm(members, axis=1).max()))
            child_ranges.append((len(nodes), len(children)))
            nodes.extend(children)
        self._start, self.size = np.array(nodes).T
        self._first_child, self.child_count = np.array(child_ranges).T
        self.balls = Balls(self.points[self._order[self._start]], *np.array(extents).T)

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the direct children of the given nodes."""
        return concat_ranges(self._first_child[nodes], self.child_count[nodes])

    def members(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the indices of all points in the given nodes' subtrees."""
        return self._order[concat_ranges(self._start[nodes], self.size[nodes])]

    def _split(
        self, start: int, members: np.ndarray, radius: float
    ) -> list[tuple[int, int]]:
        size = len(members)
        centres, assignments, cover_radius = greedy_cover(
            members, radius, min(_MAX_CHILDREN, size // _MIN_POINTS_PER_CHILD)
        )
        if cover_radius > radius and size <= _MAX_LEAF_SIZE:
            return []
        sort_keys = 2 * assignments + 1
        sort_keys[centres] -= 1
        self._order[start : start + size] = self._order[start + sort_keys.argsort()]
        sizes = np.bincount(assignments)
        return list(zip(start + sizes.cumsum() - sizes, sizes, strict=True))


class DualTreeSearch:
    """Top-`k` inner product search over integer query and data vectors, with ties broken by lowest row index.

    `scores` and `rows` hold one row of results per query, best first, with scores padded by `NO_SCORE`. Data rows
    that score below a query's entry in `floors` may be omitted. `pairs_scored` counts the pairs not pruned.
    """

    def __init__(
        self,
        queries: np.ndarray,
        data: np.ndarray,
        k: int,
        floors: np.ndarray | int = NO_SCORE,
    ):
        # A tree cannot separate identical points, so deduplicate queries and keep the first k copies of a data row.
        queries, inverse_idx = np.unique(queries, axis=0, return_inverse=True)
        eligible_rows = _limit_duplicates(data, k)
        data = data[eligible_rows]
        self._to_reach = np.full(len(queries), ~NO_SCORE)
        np.minimum.at(self._to_reach, inverse_idx, floors)

        self._groups = CoverTree(queries)
        self._tree = CoverTree(data)
        # Doubles multiply much faster than integers, and are exact as long as all sums stay below 2^53.
        fits_double = (
            self._groups.balls.longest[0] * self._tree.balls.longest[0] < 2**52
        )
        self._queries, self._data = (
            (self._groups.points, self._tree.points) if fits_double else (queries, data)
        )
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.rows = np.zeros((len(queries), k), np.int64)
        self.pairs_scored = 0
        stack = [(0, np.array([0]))]
        while stack:
            stack.extend(self._visit(*stack.pop()))
        self.scores, self.rows = (
            self.scores[inverse_idx],
            eligible_rows[self.rows[inverse_idx]],
        )

    def _visit(
        self, query_node: int, nodes: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Prune data nodes against a query node, then score or split the rest.

        Returns the (query node, data nodes) pairs to push onto the stack; the last is visited next.
        """
        query_tree, data_tree = self._groups, self._tree
        queries = query_tree.members([query_node])
        radius = query_tree.balls.radius[query_node]
        [bounds] = query_tree.balls.take([query_node]).upper_bounds(
            data_tree.balls.take(nodes)
        )
        bound_order = np.argsort(-bounds)
        nodes = nodes[bound_order[bounds[bound_order] >= self._to_reach[queries].min()]]
        if len(nodes) == 0:
            return []

        query_children = query_tree.children([query_node])
        radii = data_tree.balls.radius[nodes]
        if len(query_children) and radius >= radii.max():
            return [(child, nodes) for child in query_children]
        exceeds_batch_size = data_tree.size[nodes].sum() > _SCORE_BATCH_SIZE
        if exceeds_batch_size and len(nodes) > 1:
            return [
                (query_node, nodes[len(nodes) // 2 :]),
                (query_node, nodes[: len(nodes) // 2]),
            ]
        should_expand = (data_tree.child_count[nodes] > 0) & (
            exceeds_batch_size | (radii > _BASE * radius)
        )
        if should_expand.any():
            return [
                (
                    query_node,
                    np.append(
                        nodes[~should_expand], data_tree.children(nodes[should_expand])
                    ),
                )
            ]
        if len(query_children):
            return [(child, nodes) for child in query_children]

        bounds = Balls.of_points(query_tree.points[queries]).upper_bounds(
            data_tree.balls.take(nodes)
        )
        is_candidate = bounds >= self._to_reach[queries, None]
        if is_candidate.any():
            self._score(
                queries[is_candidate.any(axis=1)],
                data_tree.members(nodes[is_candidate.any(axis=0)]),
            )
        return []

    def _score(self, queries: np.ndarray, rows: np.ndarray) -> None:
        k = self.scores.shape[1]
        products = (self._queries[queries] @ self._data[rows].T).astype(np.int64)
        self.pairs_scored += products.size
        thresholds = self._to_reach[queries]
        if len(rows) > k:
            thresholds = np.maximum(thresholds, np.partition(products, -k)[:, -k])
        query_idx, row_idx = np.nonzero(products >= thresholds[:, None])
        candidate_queries = np.concatenate(
            [np.arange(len(queries)).repeat(k), query_idx]
        )
        scores = np.concatenate(
            [self.scores[queries].ravel(), products[query_idx, row_idx]]
        )
        candidate_rows = np.concatenate([self.rows[queries].ravel(), rows[row_idx]])
        order = np.lexsort([candidate_rows, ~scores, candidate_queries])
        top_k = order[
            candidate_queries[order].searchsorted(np.arange(len(queries)))[:, None]
            + np.arange(k)
        ]
        self.scores[queries], self.rows[queries] = scores[top_k], candidate_rows[top_k]
        self._to_reach[queries] = np.maximum(thresholds, scores[top_k[:, -1]])


def _limit_duplicates(points: np.ndarray, most: int) -> np.ndarray:
    """Return the sorted row indices of the first `most` occurrences of each distinct point."""
    _, inverse_idx, counts = np.unique(
        points, axis=0, return_inverse=True, return_counts=True
    )
    return np.sort(
        inverse_idx.argsort(kind="stable")[
            concat_ranges(counts.cumsum() - counts, np.minimum(counts, most))
        ]
    )


def _euclidean_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
