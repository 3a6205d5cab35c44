"""Test dual-tree top-k inner product search against brute-force scoring of all pairs."""

import math
from itertools import combinations

import numpy as np
import pytest

from kerbline.llm import queries, top_k
from kerbline.llm.cover_tree import CoverTree, DualTreeSearch
from kerbline.llm.top_k import top_inner_products
from tests.llm.support import assert_matches_statement, with_clashing_columns
from tests.support import assert_same_rows


def create_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(query_rows, data_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in data_rows
        ]
        candidates = sorted(pair for pair in scores if pair[1] != query_id)
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(candidates[:k], 1)
        )


def make_clustered_vectors(seed, count):
    centroids = np.random.default_rng(0).normal(size=(30, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    rng = np.random.default_rng(seed)
    return (
        centroids[rng.integers(30, size=count)] + rng.normal(size=(count, 16)) * 10
    ).astype(np.int64)


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    assert_matches_statement(
        queries.nearest_embeddings(spark, data_dir), data_dir, "nearest_embeddings"
    )


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree = CoverTree(np.random.default_rng(1).integers(-99, 99, size=(3000, 3)))
    for node in range(len(tree.balls.radius)):
        members, children = tree.members([node]), tree.children([node])
        distances = np.linalg.norm(
            tree.points[members] - tree.balls.centre[node], axis=1
        )
        assert distances.max() == pytest.approx(tree.balls.radius[node])
        if len(children):
            assert sorted(tree.members(children)) == sorted(members)
            assert (tree.balls.centre[children[0]] == tree.balls.centre[node]).all()
            sibling_distances = [
                math.dist(a, b) for a, b in combinations(tree.balls.centre[children], 2)
            ]
            assert min(sibling_distances) >= tree.balls.radius[children].max()


def test_prunes_clusters_without_missing_neighbours():
    query_vectors = make_clustered_vectors(1, 1500)
    data_vectors = make_clustered_vectors(2, 20_000)
    search = DualTreeSearch(query_vectors, data_vectors, k=5)
    scores = query_vectors @ data_vectors.T
    assert (search.rows == np.argsort(-scores, kind="stable")[:, :5]).all()
    assert search.pairs_scored < 0.15 * scores.size


def test_clustered_queries_probe_few_cells(spark, monkeypatch):
    original_search, probe_counts = top_k._search, []

    def search_spy(probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search(probes_df, *args)

    monkeypatch.setattr(top_k, "_search", search_spy)
    rows = list(enumerate(make_clustered_vectors(4, 2000).tolist()))
    result_df = top_inner_products(
        create_vectors_df(spark, rows[::20]),
        create_vectors_df(spark, rows),
        k=5,
        rows_per_block=50,
    )
    assert_same_rows(result_df, list(brute_force_top_k(rows[::20], rows, 5)))
    assert sum(probe_counts) < 3 * len(rows[::20])


def test_handles_ties_and_heavily_duplicated_vector_across_blocks(spark, any_scale):
    vectors = [
        *np.random.default_rng(3).integers(-2, 3, size=(400, 4)).tolist(),
        *[[2, 2, 2, 2]] * 200,
    ]
    rows = list(enumerate(vectors, -100))
    result_df = top_inner_products(
        create_vectors_df(spark, rows[::4]),
        create_vectors_df(spark, rows),
        k=3,
        rows_per_block=70,
    )
    assert_same_rows(result_df, list(brute_force_top_k(rows[::4], rows, 3)))


def test_handles_edge_case_vectors_and_scores_beyond_double_precision(spark):
    valid_rows = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 1, 2]),
        (3, [2**31 + 1, 3]),
        (4, []),
        (5, [0, -1, 7]),
        (6, [1] * 5000),
    ]
    invalid_rows = [(None, [1]), (7, None), (8, [1, None]), (9, [2**62]), (5, [0, 5])]
    df = create_vectors_df(spark, valid_rows * 2 + invalid_rows)
    assert_same_rows(
        top_inner_products(df, df, k=9, rows_per_block=3),
        list(brute_force_top_k(valid_rows, valid_rows, 9)),
    )


def test_nearest_embeddings_floors_components_and_skips_non_finite_vectors(
    spark, corpus, tmp_path
):
    rows = [
        (0, [-0.001, 0.5]),
        (50, [math.nan, 1.0]),
        (100, None),
        (1, [math.inf, 1.0]),
        (2, [1.0, 0.009]),
    ]
    corpus("embeddings", [*rows, (3, [None, 1.0]), (4, [1e300, 0.0])])
    assert_same_rows(
        queries.nearest_embeddings(spark, str(tmp_path)), [(0, 1, 2, -256 + 128 * 2)]
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    df = create_vectors_df(spark, [(1, [1])])
    for queries_df, data_df in ((df, df.limit(0)), (df.limit(0), df), (df, df)):
        assert_same_rows(top_inner_products(queries_df, data_df, k=5), [])
