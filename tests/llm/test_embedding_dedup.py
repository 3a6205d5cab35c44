"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from kerbline.llm import queries
from kerbline.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import min_per_component
from tests.support import assert_same_rows, group_by_key, read_rows


def brute_force_dedup(rows, threshold=0.98):
    def is_valid(vector, label):
        return (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    valid_indices = [
        i for i, (_, vector, label) in enumerate(rows) if is_valid(vector, label)
    ]
    edges = []
    for indices in group_by_key(
        valid_indices, lambda i: (rows[i][2], len(rows[i][1]))
    ).values():
        normalized = np.array(
            [np.array(rows[i][1]) / math.hypot(*rows[i][1]) for i in indices]
        )
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(normalized @ normalized.T >= threshold)
            if a != b
        ]
    ids = [row[0] for row in rows]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    min_ids = min_per_component(ids, edges)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, degrees, min_ids, strict=True)
    ]


def make_near_threshold_clusters(dimensions, threshold):
    """Generate clusters with pairwise similarity near the threshold. One cluster holds a third of all rows."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(80, dimensions))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    row_centroids = centroids[np.r_[rng.integers(80, size=400), np.zeros(200, int)]]
    vectors = (
        row_centroids
        + rng.normal(size=row_centroids.shape) * ((1 - threshold) / dimensions) ** 0.5
    )
    vectors *= rng.uniform(0.1, 9, size=(600, 1))
    return [
        (900 - i, vector, int(i % 10 == 0)) for i, vector in enumerate(vectors.tolist())
    ]


def test_embedding_duplicates_match_brute_force_on_full_table(spark, data_dir):
    rows = [tuple(row.values()) for row in read_rows(data_dir, "embeddings")]
    assert_same_rows(
        queries.embedding_duplicates(spark, data_dir), brute_force_dedup(rows)
    )


def test_counts_each_edge_once_across_subspaces_cells_and_tiles(corpus, any_scale):
    rows = make_near_threshold_clusters(11, 0.98)
    result_df = find_near_duplicate_vectors(
        corpus("embeddings", rows + rows[:20]),
        width=4,
        rows_per_chunk=60 if any_scale == "large" else 10_000,
    )
    assert_same_rows(result_df, brute_force_dedup(rows + rows[:20]))


def test_custom_threshold_with_high_dimensional_vectors(corpus):
    rows = make_near_threshold_clusters(64, 0.9)
    assert_same_rows(
        find_near_duplicate_vectors(
            corpus("embeddings", rows), 0.9, rows_per_chunk=200
        ),
        brute_force_dedup(rows, 0.9),
    )


def test_chain_forms_one_component_with_edges_only_between_neighbours(corpus):
    rows = [(i, [math.cos(0.15 * i), math.sin(0.15 * i)], 0) for i in range(4)]
    expected = [(0, 1, 0, True), (1, 2, 0, False), (2, 2, 0, False), (3, 1, 0, False)]
    assert_same_rows(find_near_duplicate_vectors(corpus("embeddings", rows)), expected)


def test_handles_edge_case_rows(corpus):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    rows += [
        (25, [1e300, 1e300], 1),
        (24, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
        (None, [1.0, -1.0], 1),
    ]
    rows += [(30, [0.0, 3.0], 1)] * 2 + [(40, [1.0] * 700, 1), (41, [2.0] * 700, 1)]
    assert_same_rows(
        find_near_duplicate_vectors(corpus("embeddings", rows)), brute_force_dedup(rows)
    )


def test_handles_empty_input_and_rejects_invalid_threshold(corpus):
    empty_df = corpus("embeddings", [])
    assert_same_rows(find_near_duplicate_vectors(empty_df), [])
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_vectors(empty_df, threshold=1.5)
