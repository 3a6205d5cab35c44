"""Byte-level BPE encoding and decoding with a two-tier lookup.

A regex splits each text into pre-tokens. Those already in the vocabulary are looked up in batches with a
minimal perfect hash. The rest are merged pairwise, lowest rank first, using a heap over a linked list of bytes.
The vocabulary is serialised with the tasks, and neither encoding nor decoding needs a shuffle.
"""

import base64
import struct
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.vectors import nest_like, register_pickle_by_value, unnest
from kerbline.llm.perfect_hash import PerfectHash
from kerbline.llm.texts import TEXT_BYTES, limit_arrow_batch_bytes, slice_by_bytes

register_pickle_by_value(__name__)

# Pre-tokenizer regex of the public 50k byte-level vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Tokens can be returned as an array of ids, as packed little-endian uint32 ids for trainers to memory-map, or as
# decoded bytes. Producing all requested formats in one UDF takes one Python worker per task instead of two.
OUTPUT_FORMATS = {"ids": "array<int>", "packed": "binary", "decoded": "binary"}

_MERGE_CACHE_SIZE = 300_000
_ENCODE_BATCH_BYTES = 2**20


class MergeCache(dict):
    """Cache of packed token ids by pre-token, computed on first access and cleared when full."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_ranks = [ranks[bytes([value])] for value in range(256)]

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= _MERGE_CACHE_SIZE:
            self.clear()
        self[piece] = ids = _pack_ids(self._merge(piece))
        return ids

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a pre-token in O(n log n), lowest rank first and leftmost on ties.

        Parts form a doubly linked list indexed by start offset. The heap uses lazy deletion: stale pairs
        are skipped when popped.
        """
        size = len(piece)
        get_rank = self._ranks.get
        ids = [self._byte_ranks[value] for value in piece]
        next_pos = [*range(1, size + 2)]
        prev_pos = [*range(-1, size)]
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(piece[pos : pos + 2])) is not None
        ]
        heapify(heap)
        while heap:
            rank, start, end = heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            ids[start], ids[middle] = rank, None
            next_pos[start], prev_pos[end], next_pos[middle] = end, start, size
            if (
                start > 0
                and (rank := get_rank(piece[prev_pos[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        return [rank for rank in ids if rank is not None]


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge order."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for every single byte"
            )
        self.ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        tokens = list(ranks)
        self._hash = PerfectHash(tokens)
        slot_order = self._hash.slots(tokens).argsort()
        self._token_in_slot = pa.array(tokens).take(slot_order)
        self._id_in_slot = pa.array(
            [_pack_ids([ranks[token]]) for token in tokens]
        ).take(slot_order)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._token_of_id = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)]
        )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a local file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array, cache: MergeCache) -> pa.ListArray:
        """Encode texts, given as bytes, into lists of token ids."""
        matches = [
            self._pattern.findall(text.decode(errors="replace"), concurrent=False)
            for text in texts.to_pylist()
        ]
        pieces = pa.array(matches, pa.list_(pa.binary()))
        dict_encoded = pieces.flatten().dictionary_encode()
        distinct = dict_encoded.dictionary.to_pylist()

        slots = self._hash.slots(distinct)
        is_miss = pc.not_equal(self._token_in_slot.take(slots), dict_encoded.dictionary)
        merged = pa.array(
            [
                cache[piece]
                for piece in compress(distinct, is_miss.to_numpy(False).tolist())
            ],
            pa.binary(),
        )
        ids = pc.replace_with_mask(self._id_in_slot.take(slots), is_miss, merged)

        packed_ids = pc.binary_join(
            nest_like(pieces, ids.take(dict_encoded.indices)), b""
        )
        return pa.array(
            [np.frombuffer(buffer, "<i4") for buffer in packed_ids.to_pylist()],
            pa.list_(pa.int32()),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes, returning null for a list that is null or contains an unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._token_of_id)))
        return pc.binary_join(
            nest_like(id_lists, self._token_of_id.take(masked_ids)), b""
        )


def with_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    forms: Sequence[str] = ("ids",),
    output_col: str = "tokens",
) -> DataFrame:
    """Tokenize `text` into a struct of the requested `OUTPUT_FORMATS`, adding or replacing `output_col`.

    Rows are encoded independently and without truncation. A null or empty text has no tokens, no string is
    treated as a special token, and invalid UTF-8 is read as the replacement character. Which characters count
    as letters or digits depends on the Unicode version of the installed `regex` package.
    """

    @F.arrow_udf(", ".join(f"{fmt} {OUTPUT_FORMATS[fmt]}" for fmt in forms))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = MergeCache(vocabulary.ranks)
        formatters = {
            "ids": lambda ids: ids,
            "packed": _pack_id_lists,
            "decoded": vocabulary.decode,
        }
        for texts in batches:
            ids = [
                vocabulary.encode(chunk, cache)
                for chunk in slice_by_bytes(texts, _ENCODE_BATCH_BYTES)
            ]
            yield pa.StructArray.from_arrays(
                [pa.concat_arrays(list(map(formatters[fmt], ids))) for fmt in forms],
                forms,
            )

    # Mark the UDF nondeterministic so Spark does not inline it into every expression that uses its result.
    return limit_arrow_batch_bytes(documents).withColumn(
        output_col, encode.asNondeterministic()(F.expr(TEXT_BYTES))
    )


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, returning null if it is null or contains a null or unknown id."""

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode(token_ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _pack_id_lists(id_lists: pa.ListArray) -> pa.Array:
    ids, sizes = unnest(id_lists)
    return pa.array(
        [
            part.tobytes()
            for part in np.split(ids.to_numpy().astype("<u4"), sizes.cumsum()[:-1])
        ]
    )
