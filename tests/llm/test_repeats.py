"""Test suffix arrays against naive sorting, and repeated passage detection against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import queries, repeats
from kerbline.llm.segments import Segmenter
from kerbline.llm.suffix_array import build_suffix_arrays
from tests.llm.support import replace_words, prose
from tests.support import assert_same_rows, read_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\x00", b"\xff"]), max_size=40
).map(b"".join)


def expected_repeat_removal(texts, length):
    """Yield each text's repeated spans and the bytes that remain after removing them."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\x01" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", repeat_mask)
        ]
        yield spans, bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )


def assert_repeats_removed(docs_df, rows, length, **options):
    cleaned_df = repeats.with_repeats_removed(
        docs_df, repeats.find_repeated_spans(docs_df, length, **options)
    )
    expected = [
        (doc_id, spans, remaining, text and remove_byte_spans(text, spans), "own")
        for (doc_id, text), (spans, remaining) in zip(
            rows, expected_repeat_removal([row[1] for row in rows], length), strict=True
        )
    ]
    assert_same_rows(cleaned_df.select("doc_id", "cut.*", "spans"), expected)


def remove_byte_spans(text, spans):
    offsets = [0, *(offset for span in spans for offset in span.values()), None]
    return "".join(
        text.encode()[a:b].decode(errors="ignore")
        for a, b in zip(offsets[::2], offsets[1::2], strict=True)
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(REPETITIVE_BYTES | st.binary(max_size=40), min_size=1, max_size=6))
def test_suffix_arrays_are_sorted(strings):
    starts = np.cumsum([0, *map(len, strings)])
    expected = [
        start + offset
        for start, string in zip(starts, strings, strict=False)
        for _, offset in sorted((string[i:], i) for i in range(len(string)))
    ]
    assert (
        build_suffix_arrays(
            np.frombuffer(b"".join(strings), np.uint8), np.diff(starts)
        ).tolist()
        == expected
    )


def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor():
    text = bytes(random.Random(0).choices(b"ab", k=140_000)) + b"a" * 500
    anchors, expected_start = {}, 0
    for start, num_windows, anchor, _, is_periodic in (
        Segmenter(window=12, gram=3).cut(text).T.tolist()
    ):
        windows = [text[i : i + 12] for i in range(start, start + num_windows)]
        assert (
            start == expected_start
            and num_windows < 24
            and (is_periodic or len(set(windows)) == num_windows)
        )
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        expected_start += num_windows
    assert expected_start == len(text) - 11


def test_repeated_passages_match_brute_force_on_full_table(spark, data_dir):
    rows = read_rows(data_dir, "documents")
    expected = []
    for row, (spans, remaining) in zip(
        rows, expected_repeat_removal([row["text"] for row in rows], 200), strict=True
    ):
        size = len((row["text"] or "").encode())
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_handles_edge_case_rows_and_repeats_at_minimum_length(corpus):
    at_min, below_min, split = (
        prose(seed, 60).replace("é", "e")[:size]
        for seed, size in ((1, 200), (2, 199), (3, 200))
    )
    long_text = prose(4, 40_000)
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        f"<{at_min}>",
        f"[{at_min}]",
        f"<{below_min}>",
        f"[{below_min}]",
        "x" * 200,
        "y" * 201,
    ]
    texts += [
        split,
        split[:100],
        split[100:],
        f"é{prose(5, 60)}é",
        f"©{prose(5, 60)}è",
        "ab" * 40_000,
    ]
    texts += [
        long_text,
        long_text[59_000:62_000] + "|" + long_text[-300:],
        f"{prose(6, 70)} and {prose(6, 70)}",
    ]
    rows = [
        *enumerate(texts),
        *[(50, prose(7, 80))] * 2,
        (50, prose(8, 80)),
        (None, at_min),
        (None, prose(9, 80)),
    ]
    assert_repeats_removed(corpus("documents", rows), rows, 200)


def test_removes_thousands_of_spans_from_multi_megabyte_text(corpus):
    passages = [random.Random(seed).randbytes(150).hex() for seed in range(10_000)]
    docs_df = corpus("documents", [(1, "<".join(passages)), (2, ">".join(passages))])
    cleaned_df = repeats.with_repeats_removed(
        docs_df, repeats.find_repeated_spans(docs_df)
    )
    expected = [(1, 10_000, "<" * 9_999), (2, 10_000, ">" * 9_999)]
    assert_same_rows(
        cleaned_df.selectExpr("doc_id", "size(cut.spans)", "cut.text"), expected
    )


def test_splits_buckets_skewed_by_frequent_passage(corpus, any_scale, monkeypatch):
    monkeypatch.setattr(repeats, "_SAMPLED_SHARE", 0.5)
    passage, original = prose(0, 12), prose(1, 80)
    texts = [
        f"{prose(2 * i, 9)} {passage} {prose(2 * i + 1, 9)}" for i in range(10, 130)
    ]
    texts += (
        [replace_words(original, seed, 4) for seed in range(40)]
        + [original] * 60
        + ["z" * n for n in range(35, 99, 9)]
    )
    rows = list(enumerate(texts))
    assert_repeats_removed(corpus("documents", rows), rows, 40, bucket_bytes=300)


def test_handles_empty_input_and_rejects_invalid_length(spark, corpus, tmp_path):
    empty_df = corpus("documents", [])
    assert_same_rows(queries.repeated_passages(spark, str(tmp_path)), [])
    with pytest.raises(ValueError, match="bytes long"):
        repeats.find_repeated_spans(empty_df, length=1)
