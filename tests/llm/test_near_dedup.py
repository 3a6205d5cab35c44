"""Test MinHash signatures against weighted Jaccard similarity, and clusters against all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kerbline.llm import near_dedup, queries
from kerbline.llm.arrays import mix64
from kerbline.llm.bag_minhash import compute_signatures
from kerbline.llm.near_dedup import (
    SimilarityConfig,
    near_duplicates,
    remove_near_duplicates,
)
from tests.llm.support import replace_words, min_per_component, prose
from tests.support import assert_same_rows, read_rows, to_tuples


def count_shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def expected_duplicate_clusters(rows):
    """Return (doc ID, cluster ID) per row, skipping pairs whose shingle counts differ too much to match."""
    bags = [count_shingles(text) for _, text in rows]
    sizes = [bag.total() for bag in bags]
    edges = []
    for a, b in combinations(range(len(rows)), 2):
        if 5 * min(sizes[a], sizes[b]) >= 4 * max(sizes[a], sizes[b]):
            overlap = sum(
                min(bags[a][shingle], bags[b][shingle])
                for shingle in bags[a].keys() & bags[b].keys()
            )
            edges += [(a, b)] * (5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap))
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, min_per_component(ids, edges), strict=True))


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [7]),
        ([5, 1, 12, 0], [6, 2, 9, 3]),
        ([1_000_000, 5], [700_001, 300_000]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(first, second):
    def sample_signatures(weights):
        weights = np.tile(weights, 300)
        elements = mix64(np.arange(len(weights), dtype=np.uint64))[weights > 0]
        return compute_signatures(
            elements,
            weights[weights > 0],
            np.full(300, len(elements) // 300),
            slots=128,
        )

    expected = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    estimates = (sample_signatures(first) == sample_signatures(second)).mean(axis=1)
    assert estimates.mean() == pytest.approx(expected, abs=0.01)
    assert estimates.var() == pytest.approx(expected * (1 - expected) / 128, rel=0.3)


def test_signature_is_independent_of_other_bags_in_batch():
    elements = mix64(np.arange(500, dtype=np.uint64))
    weights = np.arange(500) % 9 + 1
    signatures = compute_signatures(elements, weights, np.array([1, 499]), slots=64)
    assert (
        signatures[0]
        == compute_signatures(elements[:1], weights[:1], np.array([1]), slots=64)
    ).all()
    assert (
        signatures.min(axis=0)
        == compute_signatures(elements[::-1], weights[::-1], np.array([500]), slots=64)
    ).all()


def test_clusters_match_brute_force_on_full_table(spark, data_dir):
    expected = expected_duplicate_clusters(
        [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    )
    result_df = queries.near_duplicate_classes(spark, data_dir)
    assert_same_rows(
        result_df,
        [(doc_id, cluster_id, doc_id == cluster_id) for doc_id, cluster_id in expected],
    )


def test_finds_all_duplicates_in_large_clusters_near_threshold(corpus, any_scale):
    original, passage = prose(1, 150), prose(2, 100)
    variants = [replace_words(original, seed, 2 + seed % 5) for seed in range(150)]
    texts = [
        *variants,
        *(
            replace_words(text, 500 + seed, 2)
            for seed, text in enumerate(variants[:60])
        ),
        *[variants[0]] * 50,
    ]
    texts += [f"{passage} {prose(seed, 8 + seed % 20)}" for seed in range(10, 90)]
    rows = list(enumerate(texts))
    config = SimilarityConfig(chunk_bytes=30_000 if any_scale == "large" else 2**21)
    assert_same_rows(
        near_duplicates(corpus("documents", rows), config).select("doc_id", "class_id"),
        expected_duplicate_clusters(rows),
    )


def test_texts_sharing_only_boilerplate_are_not_compared_across_chunks(
    corpus, monkeypatch
):
    original_outsider_tiles = near_dedup._outsider_tiles
    member_counts = []

    def outsider_tiles_spy(members, chunk_bytes):
        member_counts.append(members.count())
        return original_outsider_tiles(members, chunk_bytes)

    monkeypatch.setattr(near_dedup, "_outsider_tiles", outsider_tiles_spy)
    rows = [(i, f"{prose(-1, 100)} {prose(i + 2, 20)}") for i in range(300)]
    assert (
        near_duplicates(corpus("documents", rows), SimilarityConfig(chunk_bytes=20_000))
        .filter("kept")
        .count()
        == 300
    )
    assert member_counts == [0]


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(corpus):
    words = prose(1, 104).split()
    other_words = prose(2, 104).split()
    line = prose(3, 10) + " "
    texts = [
        words,
        words[:84],
        other_words,
        other_words[:83],
        (line * 2).split(),
        (line * 9).split(),
        (line * 10).split(),
    ]
    result_df = near_duplicates(
        corpus("documents", [(i, " ".join(text)) for i, text in enumerate(texts)])
    )
    assert_same_rows(
        result_df.select("doc_id", "class_id"), enumerate([0, 0, 2, 3, 4, 5, 5])
    )


def test_keeps_one_row_per_cluster_for_edge_case_rows(corpus, any_scale):
    long_text, text = prose(1, 120_000), prose(2, 80)
    retained = [
        (1, None),
        (4, "Two words"),
        (6, "two"),
        (7, long_text),
        (9, text),
        (9, prose(3, 80)),
        (None, prose(4, 80)),
    ]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, "two\tWORDS"),
        (8, replace_words(long_text, 0, 50)),
        (9, text),
        (None, text),
        retained[-1],
    ]
    docs_df = corpus("documents", duplicates + retained)
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text", "digest"),
        [(*row, "own") for row in retained],
    )


def test_handles_empty_input(spark, corpus, tmp_path):
    assert to_tuples(remove_near_duplicates(corpus("documents", []))) == []
    assert to_tuples(queries.near_duplicate_classes(spark, str(tmp_path))) == []
