"""Test mixing targets against iterative redistribution and verify that sources are interleaved evenly."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from kerbline.llm import mixing, queries
from tests.llm.support import prose
from tests.support import assert_same_rows, group_by_key, read_rows, to_tuples


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sources if source not in capped]
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 2.0 * sizes[source]
                for source in uncapped
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def assert_mixed(result_df, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += count_words(text)
    targets = redistributed_targets(sizes)
    expected = [
        (doc_id, count_words(text), sizes[source], targets[source], source)
        for doc_id, text, _, source in rows
    ]
    assert_same_rows(result_df.drop("taken"), expected)
    for source, documents in group_by_key(
        result_df.collect(), lambda row: row.source
    ).items():
        assert sum(row.taken for row in documents) == pytest.approx(
            targets[source], abs=0.51
        )
        epochs = targets[source] / max(sizes[source], 1)
        assert all(
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
            for row in documents
        )


def create_weights_df(spark, **weights):
    return spark.createDataFrame(weights.items(), "source string, weight int")


def test_mixed_words_meet_targets_on_full_table(spark, data_dir):
    rows = [tuple(row.values())[:4] for row in read_rows(data_dir, "documents")]
    assert_mixed(queries.mixed_words(spark, data_dir), rows)


def test_handles_edge_case_rows_and_source_skew(spark, corpus, tmp_path, any_scale):
    sources = ["hot"] * 6 + [None, "", "Z", "é", "\uffff", "𝄞"]
    rows = [(i, prose(i, 1 + i % 50), None, sources[i % 12]) for i in range(240)]
    rows += [
        (None, None, None, "silent"),
        (1, " \t\x0b\x0c\r\n", None, "silent"),
        (None, "a\u00a0b\x1cc", None, "Z"),
    ]
    rows += [*rows[:9], (999, prose(1, 30_000), None, "long")]
    corpus("documents", rows)
    assert_mixed(queries.mixed_words(spark, str(tmp_path)), rows)


def test_fills_blocks_and_interleaves_sources_proportionally(spark, corpus, any_scale):
    docs_df = corpus(
        "documents",
        [(i, prose(i, 20 + i % 21), None, "abcd"[i % 4]) for i in range(400)],
    )
    mix = mixing.plan_mix(
        docs_df,
        create_weights_df(spark, a=5, b=2, c=1, d=0, absent=9),
        0.6,
        block_words=3,
    )
    blocks = group_by_key(
        mix.pieces.orderBy("slot", "offset").collect(), lambda piece: piece.slot
    )
    assert list(blocks) == list(range(mix.slots))
    for pieces in blocks.values():
        assert len({piece.source for piece in pieces}) == 1
        assert [piece.offset for piece in pieces] == [
            0,
            *np.cumsum([piece.words for piece in pieces[:-1]]),
        ]
    assert (
        sum(sum(piece.words for piece in pieces) != 3 for pieces in blocks.values())
        <= 3
    )

    for source, fraction in (("a", 5 / 8), ("b", 2 / 8), ("c", 1 / 8)):
        assert (
            np.abs(
                np.cumsum(
                    [
                        (pieces[0].source == source) - fraction
                        for pieces in blocks.values()
                    ]
                )
            ).max()
            < 4
        )


def test_mix_depends_on_seed_but_not_row_order(spark, corpus):
    docs_df = corpus(
        "documents", [(i, prose(i, 10), None, "ab"[i % 2]) for i in range(60)]
    )

    def collect_mix_plan(df, seed):
        mix = mixing.plan_mix(
            df, create_weights_df(spark, a=3, b=1), block_words=16, seed=seed
        )
        return sorted(
            to_tuples(
                mix.pieces.select("slot", "offset", "doc_id", "first_word", "words")
            )
        )

    assert (
        collect_mix_plan(docs_df.repartition(5), 0)
        == collect_mix_plan(docs_df, 0)
        != collect_mix_plan(docs_df, 1)
    )


def test_apply_mix_emits_documents_in_plan_order_once_per_epoch(spark, corpus):
    rows = [(i, prose(i, 10), "en", "ab"[i % 2]) for i in range(38)] + [
        (None, prose(99, 10), "en", "a")
    ] * 2
    docs_df = corpus("documents", rows)
    mix = mixing.plan_mix(
        docs_df, create_weights_df(spark, a=9, b=1), volume=1.25, block_words=25
    )
    mixed_df = mixing.apply_mix(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    doc_starts_df = mix.pieces.filter("first_word = 0").orderBy("slot", "offset")
    assert to_tuples(mixed_df.select("doc_id", "source")) == to_tuples(
        doc_starts_df.select("doc_id", "source")
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 42, "b": 8}


@pytest.mark.parametrize("slots", [1, 2, 6, 1000, 2**20, 30_030 * 10**6])
def test_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(mixing.golden_stride(slots), slots) == 1


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_handles_corpus_with_no_words(spark, corpus, tmp_path, rows):
    corpus("documents", rows)
    assert_mixed(queries.mixed_words(spark, str(tmp_path)), rows)
