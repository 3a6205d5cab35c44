"""Test joining results back to texts when the results are too large to broadcast but fit a bitmap prefilter."""

import pytest

from kerbline.llm import queries, repeats
from kerbline.llm.near_dedup import remove_near_duplicates
from kerbline.operators import joins
from tests.llm.support import replace_words, prose
from tests.support import assert_same_rows, settings

ORIGINAL_DOCUMENTS = [(doc_id, prose(doc_id, 120)) for doc_id in range(80)]
UNIQUE_DOCUMENTS = [*ORIGINAL_DOCUMENTS[40:], (None, prose(-100, 120)), (90, None)]


@pytest.fixture
def sifted(spark, monkeypatch):
    """Lower the broadcast limit to fit one bitmap and record the join keys of each prefilter call."""
    original_sift, recorded_keys = joins.sift, []

    def prefilter_spy(df, lookup, keys, most_bytes):
        recorded_keys.append(keys)
        return original_sift(df, lookup, keys, most_bytes)

    monkeypatch.setattr(joins, "sift", prefilter_spy)
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: "4096"}):
        yield recorded_keys


def test_removes_repeated_passages_with_prefilter(corpus, sifted):
    duplicates = ORIGINAL_DOCUMENTS[:40] * 2
    docs_df = corpus("documents", duplicates + UNIQUE_DOCUMENTS)
    cleaned_df = repeats.with_repeats_removed(
        docs_df, repeats.find_repeated_spans(docs_df)
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "cut.text"),
        [(doc_id, "") for doc_id, _ in duplicates] + UNIQUE_DOCUMENTS,
    )
    assert len(sifted) == 2


def test_removes_near_duplicates_with_prefilter(corpus, sifted):
    duplicates = [
        (100 + doc_id, replace_words(text, doc_id, 1))
        for doc_id, text in ORIGINAL_DOCUMENTS[:40]
    ] + UNIQUE_DOCUMENTS[-3:]
    deduped_df = remove_near_duplicates(
        corpus("documents", ORIGINAL_DOCUMENTS[:40] + UNIQUE_DOCUMENTS + duplicates)
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), ORIGINAL_DOCUMENTS[:40] + UNIQUE_DOCUMENTS
    )
    assert len(sifted) == 2


def test_archives_duplicate_pages_as_revisit_records_with_prefilter(
    spark, corpus, tmp_path, sifted
):
    corpus(
        "pages", [(page_id, None, f"<p>{page_id % 60}</p>") for page_id in range(100)]
    )
    records_df = queries.archived_pages(spark, str(tmp_path)).select(
        "page_id", "refers_to"
    )
    assert_same_rows(
        records_df,
        [(page_id, page_id + 60 if page_id < 40 else None) for page_id in range(100)],
    )
    assert len(sifted) == 1
