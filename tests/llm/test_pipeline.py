"""Test each pipeline stage on rows with known outputs, and the pipeline end to end on a full table."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbline.llm.tables import CORPUS_TABLES
from tests.llm.support import replace_words, prose
from tests.llm.test_near_dedup import expected_duplicate_clusters
from tests.llm.test_quality import junk, make_labelled_documents
from tests.llm.test_repeats import remove_byte_spans, expected_repeat_removal
from tests.support import assert_same_rows, read_rows

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def staged(spark, corpus, tmp_path):
    def run_stage(name, rows):
        result_df = STAGES[name](spark, corpus("documents", rows), str(tmp_path))
        assert name == "tokens" or result_df.dtypes == list(
            CORPUS_TABLES["documents"].items()
        )
        return result_df

    corpus(
        "labels",
        [*make_labelled_documents(90)[1], *((doc_id, 1) for doc_id in range(100, 110))],
    )
    return run_stage


def test_each_stage_consumes_previous_stage_output(
    spark, small_data, tmp_path, public_encoder
):
    tokens_df = corpus_pipeline.run_pipeline(spark, small_data, str(tmp_path))
    filtered, deduped, cleaned, mixed = (
        pq.read_table(tmp_path / name).to_pylist() for name in list(STAGES)[:-1]
    )

    accepted_ids = {row["doc_id"] for row in filtered}
    misclassified = [
        row
        for row in read_rows(small_data, "labels")
        if (row["doc_id"] in accepted_ids) != row["quality"]
    ]
    assert len(misclassified) <= 2

    cluster_ids = {
        cluster_id
        for _, cluster_id in expected_duplicate_clusters(
            [(row["doc_id"], row["text"]) for row in filtered]
        )
    }
    assert sorted(row["doc_id"] for row in deduped) == sorted(cluster_ids) and len(
        deduped
    ) < len(filtered)

    removals = zip(
        deduped,
        expected_repeat_removal([row["text"] for row in deduped], 200),
        strict=True,
    )
    texts = {
        row["doc_id"]: remove_byte_spans(row["text"], spans)
        for row, (spans, _) in removals
    }
    assert {row["doc_id"]: row["text"] for row in cleaned} == {
        key: text for key, text in texts.items() if text.strip()
    }

    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in (cleaned, mixed)
    )
    assert (
        1.5 <= words_after / words_before < 1.7
        and max(Counter(row["doc_id"] for row in mixed).values()) == 2
    )

    expected = [
        (row["doc_id"], public_encoder.encode_ordinary(texts[row["doc_id"]]), True)
        for row in mixed
    ]
    assert_same_rows(tokens_df.select("doc_id", "token_ids", "round_trips"), expected)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_pipeline(spark, small_data, str(tmp_path))


def test_quality_stage_drops_low_quality_documents(staged):
    training_rows = [
        *make_labelled_documents(90)[0],
        *((doc_id, "") for doc_id in range(100, 110)),
    ]
    clean_rows = [
        (None, prose(1, 50)),
        (200, None),
        (201, prose(2, 100_000)),
        *[(202, prose(3, 50))] * 2,
    ]
    filtered_df = staged(
        "quality",
        [*training_rows, *clean_rows, (None, junk(4, 50)), (203, junk(5, 50))],
    )
    assert_same_rows(
        filtered_df.filter("doc_id IS NULL OR doc_id >= 200").select("doc_id", "text"),
        clean_rows,
    )


def test_near_duplicates_stage_keeps_one_document_per_cluster(staged):
    text = prose(1, 50_000)
    rows = [
        (3, text),
        (3, text),
        (2, replace_words(text, 0, 9)),
        (None, text),
        (4, None),
        (5, ""),
    ]
    assert_same_rows(staged("near_duplicates", rows).select("doc_id"), [(2,), (4,)])


def test_repeated_passages_stage_removes_repeats_and_drops_emptied_documents(staged):
    passage = prose(1, 60)
    long_text = prose(2, 50_000)
    rows = [(1, f"a{passage}€", "en", "s", 7), (None, f"b{passage}{long_text}")]
    rows += [(3, None), (4, ""), (5, "hi", None, None, 7)]
    assert_same_rows(
        staged("repeated_passages", [*rows, *[(6, prose(3, 60))] * 2]).select(
            "doc_id", "text", "n_chars"
        ),
        [
            (1, "a€", 2),
            (None, f"b{long_text}", len(long_text) + 1),
            (3, None, None),
            (4, "", None),
            (5, "hi", 7),
        ],
    )


def test_mix_stage_upsamples_documents_by_source(staged):
    long_text = prose(1, 50_000)
    rows = [
        (1, long_text, None, "a"),
        (1, long_text, None, "a"),
        (None, f"{long_text} {long_text}"),
        (2, None, None, "a"),
        (3, ""),
    ]
    assert_same_rows(staged("mix", rows).select("doc_id"), [(1,)] * 4 + [(None,)])


def test_tokens_stage_tokenizes_every_row(staged):
    tokens_df = staged(
        "tokens",
        [(1, None), (2, ""), (None, "a b"), (None, "a b"), (3, " a" * 100_000)],
    )
    expected = [
        (1, 0, True),
        (2, 0, True),
        (None, 2, True),
        (None, 2, True),
        (3, 100_000, True),
    ]
    assert_same_rows(tokens_df.select("doc_id", "n_tokens", "round_trips"), expected)


def test_handles_empty_corpus(spark, corpus, tmp_path):
    corpus("documents", [])
    corpus("labels", [])
    assert_same_rows(corpus_pipeline.run_pipeline(spark, str(tmp_path)), [])
