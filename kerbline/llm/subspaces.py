"""Executor-side steps of the pigeonhole similarity join: vector rotation, per-tile range join and verification.

Rotated unit vectors are quantized to integer codes. Distances between codes are exact in every task,
so all tasks agree on the first subspace in which a pair matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kerbline.functions.vectors import register_pickle_by_value
from kerbline.llm.arrays import to_padded_matrix

register_pickle_by_value(__name__)

CODE_SCALE = 2**14

_ROWS_PER_STRIP = 128


def rotation(dimensions: int, width: int) -> np.ndarray:
    """Return a seeded random, distance-preserving matrix whose output dimension is padded to a multiple of `width`."""
    padded_dimensions = -(-dimensions // width) * width
    q, r = np.linalg.qr(
        np.random.default_rng(dimensions).normal(size=(padded_dimensions, dimensions))
    )
    return (q * np.sign(r.diagonal())).T


def encode_vectors(vectors: np.ndarray, rotation_matrix: np.ndarray) -> np.ndarray:
    """Normalize, rotate and quantize non-zero vectors to int16 codes."""
    vectors, norms = _rescale_vectors(vectors)
    return np.rint(vectors / norms[:, None] @ rotation_matrix * CODE_SCALE).astype(
        np.int16
    )


def with_partners(tile: pa.Table) -> pa.Table:
    """Filter a tile to the rows that appear in at least one candidate pair."""
    has_candidate = np.zeros(tile.num_rows, bool)
    for left, right, _ in _range_join(tile):
        has_candidate[left] = has_candidate[right] = True
    return tile.filter(has_candidate)


def verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs by cosine similarity.

    Returns each matched `node`, its number of matching rows (`links`) and the representative (`peer`) of its
    connected component within the tile.
    """
    vectors, norms = _rescale_vectors(to_padded_matrix(tile["vector"]))
    width = len(tile["part"][0])
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    subvectors = (
        to_padded_matrix(tile["code"])
        .astype(np.float64)
        .reshape(tile.num_rows, -1, width)
    )
    match_counts = np.zeros(tile.num_rows, np.int64)
    roots = np.arange(tile.num_rows)
    for left, right, pair_mask in _range_join(tile):
        for earlier_subspace in range(tile["subspace"][0].as_py()):
            if pair_mask.any():
                pair_mask &= ~_within_distance(
                    subvectors[left, earlier_subspace],
                    subvectors[right, earlier_subspace],
                    tile["reach"][0].as_py(),
                )
        if pair_mask.any():
            pair_mask &= (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
                >= threshold
            )
            match_counts[left] += pair_mask @ copy_counts[right]
            match_counts[right] += copy_counts[left] @ pair_mask
            i, j = np.nonzero(pair_mask & (roots[left, None] != roots[right]))
            roots = _union_components(roots, left[i], right[j])
    return pa.table(
        {"node": nodes, "links": match_counts, "peer": nodes[roots]}
    ).filter(match_counts > 0)


def _range_join(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, pair mask) per strip of left rows, for pairs within distance `reach`.

    Both sides are sorted along one axis, so a strip is only compared with nearby right rows. A pair that shares
    multiple cells is emitted only in the cell where no axis marks both rows as replicas (the `guest` bitmask).
    """
    subvectors = to_padded_matrix(tile["part"]).astype(np.float64)
    radius = tile["reach"][0].as_py()
    replica_bits, on_left, on_right = (
        tile[name].to_numpy() for name in ("guest", "on_left", "on_right")
    )
    order = subvectors[:, -1].argsort()
    sorted_left = order[on_left[order]]
    sorted_right = order[on_right[order]]
    right_coords = subvectors[sorted_right, -1]
    is_self_join = (on_left & on_right).all()
    for left_start in range(0, len(sorted_left), _ROWS_PER_STRIP):
        left = sorted_left[left_start : left_start + _ROWS_PER_STRIP]
        right_start = (
            left_start
            if is_self_join
            else right_coords.searchsorted(subvectors[left[0], -1] - radius)
        )
        right = sorted_right[
            right_start : right_coords.searchsorted(
                subvectors[left[-1], -1] + radius, "right"
            )
        ]
        in_range = _within_distance(subvectors[left], subvectors[right], radius)
        if is_self_join:
            in_range[:, : len(left)] = np.triu(in_range[:, : len(left)], 1)
        left_mask = in_range.any(axis=1)
        right_mask = in_range.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        yield left, right, in_range[left_mask][:, right_mask] & (
            replica_bits[left, None] & replica_bits[right] == 0
        )


def _within_distance(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    scores = left @ (2 * right.T)
    scores -= (right**2).sum(axis=1)
    return scores >= (left**2).sum(axis=1)[:, None] - radius**2


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Power-of-two scaling preserves cosines and keeps squares in range."""
    vectors = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
