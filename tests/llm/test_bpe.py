"""Test BPE encoding against tiktoken and verify that decoding round-trips."""

import hashlib
import struct
import sys
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import bpe, queries
from kerbline.llm.perfect_hash import PerfectHash
from tests.llm.support import prose
from tests.support import assert_same_rows, get_physical_plan, read_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  I'LL\r\n\n x\u00a0\u2003 \x1c\x85",
    "<|endoftext|>",
    "\x00\ufeff",
    "日本語 ٣½ 👩‍👩‍👧",
]


def encode_texts(vocabulary, texts):
    return vocabulary.encode(
        pa.array(texts, pa.binary()), bpe.MergeCache(vocabulary.ranks)
    ).to_pylist()


def test_token_digests_match_tiktoken_on_full_table(spark, data_dir, public_encoder):
    expected = []
    for row in read_rows(data_dir, "documents"):
        ids = public_encoder.encode_ordinary(text := row["text"] or "")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = queries.token_digests(spark, data_dir)
    assert get_physical_plan(result_df).count("[encode(") == 1
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("count", [1, 2, 3, 17, 50_256])
def test_perfect_hash_is_minimal_and_collision_free(vocabulary, count):
    keys = list(vocabulary.ranks)[:count]
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert all(
        0 <= slot < count for slot in perfect_hash.slots(prose(0, 200).encode().split())
    )


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(" \n\t'stdaeAé1٣.=日👧"), max_size=40),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_on_random_text(vocabulary, public_encoder, texts):
    assert encode_texts(vocabulary, texts) == [
        public_encoder.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points(
    vocabulary, public_encoder
):
    # Whether an apostrophe starts a contraction depends on the class of the preceding character.
    # Skip unassigned code points: libraries built on different Unicode versions disagree on their class.
    code_points = [
        cp
        for cp in range(sys.maxunicode)
        if unicodedata.category(chr(cp)) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    pairs = zip(texts, encode_texts(vocabulary, texts), strict=True)
    assert [
        hex(ord(text[0]))
        for text, ids in pairs
        if ids != public_encoder.encode_ordinary(text)
    ] == []


def test_edge_case_and_long_texts_round_trip(
    corpus, vocabulary, public_encoder, any_scale
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 20_001,
        " " * 5000 + "x",
        prose(1, 500_000),
    ]
    docs_df = corpus("documents", [(None, text) for text in texts])
    tokens_df = bpe.with_tokens(docs_df, vocabulary)
    assert tokens_df.columns == docs_df.columns
    assert_same_rows(
        tokens_df.select(
            "text", "tokens.ids", bpe.decode_tokens("tokens.ids", vocabulary)
        ),
        [
            (text, public_encoder.encode_ordinary(text or ""), (text or "").encode())
            for text in texts
        ],
    )


def test_invalid_utf8_is_replaced_and_unknown_ids_decode_to_null(spark, vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = bpe.with_tokens(
        spark.sql("SELECT string(X'61FF62') AS text"), vocabulary, forms=["decoded"]
    )
    assert_same_rows(malformed_df.select("tokens.*"), [("a\ufffdb".encode(),)])
    ids_df = spark.createDataFrame(
        zip([None, [], [64], [64, None], [-1], [50_256]]), "ids array<int>"
    )
    assert_same_rows(
        ids_df.select(bpe.decode_tokens("ids", vocabulary)),
        zip([None, b"", b"a", None, None, None]),
    )


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, corpus, tmp_path):
    corpus("documents", [])
    assert_same_rows(queries.token_digests(spark, str(tmp_path)), [])
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
