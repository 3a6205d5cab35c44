"""Exact substring deduplication: find and remove all repeated passages in a corpus using suffix arrays.

A suffix array of the full corpus would not fit on one machine. Instead, texts are split into overlapping
segments so that identical substrings land in the same small bucket (see `segments`). Each bucket gets its
own suffix array, in which identical substrings are adjacent:

1. Shuffle only the segment hashes. A segment that is alone in its bucket has no repeats and is dropped.
2. Count the copies of each segment and fetch the bytes of one representative.
3. Sort each bucket. Oversized buckets are re-segmented with a longer n-gram to reduce skew.
4. Propagate the matches found in a segment to all its copies.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.sql import Sql, struct
from kerbline.functions.vectors import (
    extract_fields,
    parent_indices,
    register_pickle_by_value,
    unnest,
)
from kerbline.llm.arrays import slice_batches, concat_ranges, find_runs
from kerbline.llm.segments import Segmenter
from kerbline.llm.suffix_array import build_suffix_arrays
from kerbline.llm.texts import (
    TEXT_BYTES,
    TEXT_HASH,
    fetch_texts,
    limit_arrow_batch_bytes,
)
from kerbline.operators.joins import MAX_SALTED_KEYS, join_exceptions, join_lookup
from kerbline.operators.materialize import materialize

register_pickle_by_value(__name__)

_TEXT_KEY = ["text_id", "text_hash"]
_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENT_COLUMNS = ["first", "windows", "anchor", "digest", "periodic"]

_SEGMENTATION_BATCH_SIZE = 256
_SORT_BATCH_BYTES = 2**20
_COMPARISON_BATCH_SIZE = 2**14
_SAMPLED_SHARE, _HOT_IN_SAMPLE = 0.01, 10


def find_repeated_spans(
    documents: DataFrame, length: int = 200, bucket_bytes: int = 2**15
) -> DataFrame:
    """Return `text_id`, `text_hash` and `spans` for the documents (doc_id, text) with repeated substrings.

    A span (start, end) is a maximal range of UTF-8 bytes covered by `length`-byte substrings that also
    occur elsewhere, in the same row or another. All occurrences are reported, including the first. Null texts
    and texts shorter than `length` have no spans. Duplicate rows count as repeats. `text_id` is the
    doc_id, or -1 if null. `bucket_bytes` caps the size of each suffix array and does not affect the result.
    """
    texts = limit_arrow_batch_bytes(documents).selectExpr(
        *_text_key_exprs(), "1L AS copies", f"{TEXT_BYTES} AS text"
    )
    gram_sizes = sorted(
        {math.ceil(length * fraction) for fraction in (1 / 4, 7 / 8, 1)}
    )
    return _merge_into_spans(
        _find_repeated_windows(texts, length, gram_sizes, bucket_bytes),
        overhang=length - 1,
    )


def with_repeats_removed(
    documents: DataFrame, spans: DataFrame, output: str = "cut"
) -> DataFrame:
    """Add or replace the struct column `output`, holding each text with its `find_repeated_spans` spans removed.

    The fields are `spans`, `kept` (the remaining bytes) and `text` (those bytes decoded, dropping characters
    that were split by a span or already invalid). Texts without spans are unchanged. A null text has empty
    `spans` and `kept`, and its `text` stays null.
    """
    keyed = limit_arrow_batch_bytes(documents).selectExpr(
        "struct(*) AS document", *_text_key_exprs()
    )
    joined = join_exceptions(keyed, materialize(spans), _TEXT_KEY).selectExpr(
        "document", "document.text", "spans"
    )

    # Use a UDF because a SQL lambda would copy the full text for every span.
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "kept binary, text string"
    ).asNondeterministic()
    cleaned = joined.withColumn("rest", remove_spans_udf(F.expr(TEXT_BYTES), "spans"))
    output_struct = struct(
        spans="coalesce(spans, array())",
        kept=f"coalesce(rest.kept, {TEXT_BYTES})",
        text="coalesce(rest.text, text)",
    )
    passthrough_cols = [
        cleaned["document"][name].alias(name) for name in documents.drop(output).columns
    ]
    return cleaned.select(*passthrough_cols, F.expr(output_struct).alias(output))


def _text_key_exprs() -> list[Sql]:
    return ["coalesce(bigint(doc_id), -1L) AS text_id", f"{TEXT_HASH} AS text_hash"]


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Return each text with its spans removed, as bytes and as a decoded string, or null if it has no spans."""

    def strip_spans(text: bytes, spans: list[dict]) -> tuple[bytes, str]:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        pieces = [
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        return b"".join(pieces), "".join(
            piece.decode(errors="ignore") for piece in pieces
        )

    pairs = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
    cleaned = [strip_spans(text, spans) if spans else None for text, spans in pairs]
    return pa.array(cleaned, pa.struct({"kept": pa.binary(), "text": pa.string()}))


def _merge_into_spans(matches: DataFrame, overhang: int) -> DataFrame:
    """Extend each text's window runs by `overhang` and merge overlapping or adjacent intervals into `spans`."""
    interval_expr = struct(start="int(first)", end=f"int(first + windows + {overhang})")
    intervals = matches.groupBy(*_TEXT_KEY).agg(
        F.expr(f"sort_array(collect_set({interval_expr})) AS pieces")
    )
    # Intervals contain distinct windows, so sorting by start also sorts by end.
    starts_expr = (
        "filter(pieces, (piece, i) -> i = 0 OR piece.start > pieces[i - 1].end).start"
    )
    ends_expr = "filter(pieces, (piece, i) -> coalesce(get(pieces, i + 1).start > piece.end, true)).end"
    return intervals.selectExpr(
        *_TEXT_KEY,
        f"zip_with({starts_expr}, {ends_expr}, (start, end) -> struct(start, end)) AS spans",
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, gram_sizes: list[int], bucket_bytes: int
) -> DataFrame:
    """Find runs (first, windows) of repeated windows. Each input row represents `copies` identical texts."""
    candidates = materialize(
        _find_candidate_segments(texts, Segmenter(length, gram_sizes[0]))
    ).rows
    distinct_segments = materialize(
        candidates.groupBy(
            *_SEGMENT_KEY, (F.col("windows") + (length - 1)).alias("size")
        )
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*_TEXT_KEY, "first")).alias("place"),
        )
        .select(*_SEGMENT_KEY, "size", "copies", "place.*"),
        size="coalesce(sum(size), 0)",
    )
    # When the n-gram covers the full window, each bucket holds a single string and cannot be oversized.
    bucket_sizes = distinct_segments.rows.groupBy("anchor").agg(
        F.sum("size").alias("size")
    )
    oversized = materialize(
        bucket_sizes.filter(f"size > {bucket_bytes} AND {len(gram_sizes) > 1}").toDF(
            "anchor", "crowd"
        )
    )
    segments = _with_segment_text(
        join_lookup(distinct_segments.rows, oversized, ["anchor"], "left"), texts
    )
    if oversized.count:
        # Materialize so that regular and oversized buckets share a single scan of the texts.
        segments = materialize(segments).rows

    num_batches = distinct_segments.metrics["size"] // _SORT_BATCH_BYTES + 1
    matches = _search_bucket_batches(
        segments.filter("crowd IS NULL").drop("crowd"), length, num_batches
    )
    if oversized.count:
        segment_texts = materialize(
            segments.filter("crowd > 0")
            .drop("crowd")
            .toDF(*_TEXT_KEY, "copies", "text")
        ).rows
        # Finer segmentation produces many short runs, so merge them before propagating to every copy.
        merged = _merge_into_spans(
            _find_repeated_windows(segment_texts, length, gram_sizes[1:], bucket_bytes),
            overhang=0,
        )
        matches = matches.union(
            merged.selectExpr("*", "inline(spans)").selectExpr(
                *_TEXT_KEY, "start", "end - start"
            )
        )
    occurrences = candidates.selectExpr(*_SEGMENT_KEY, *_TEXT_KEY, "first AS origin")
    propagated = join_lookup(occurrences, materialize(matches), _SEGMENT_KEY)
    return propagated.selectExpr(*_TEXT_KEY, "origin + first AS first", "windows")


def _find_candidate_segments(texts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return segments that may contain a repeat. Hot anchors, detected by sampling, are salted to avoid skew."""
    sample_counts = (
        _segment_texts(texts.sample(_SAMPLED_SHARE, seed=0), segmenter)
        .groupBy("anchor")
        .count()
    )
    hot_anchors = (
        sample_counts.filter(F.col("count") >= _HOT_IN_SAMPLE)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
    )
    return (
        _segment_texts(texts, segmenter)
        .join(F.broadcast(materialize(hot_anchors).rows), "anchor", "left")
        .withColumn("salt", F.expr("IF(count IS NULL, NULL, spark_partition_id())"))
        .withColumn("company", F.count("*").over(Window.partitionBy("anchor", "salt")))
        .filter("company > 1 OR copies > 1 OR periodic = 1 OR salt IS NOT NULL")
        .select(*_SEGMENT_KEY, *_TEXT_KEY, "first", "windows", "copies")
    )


def _segment_texts(texts: DataFrame, segmenter: Segmenter) -> DataFrame:
    output_cols = [*_TEXT_KEY, "copies", *_SEGMENT_COLUMNS]

    def segment_batches(batches):
        for batch in slice_batches(batches, _SEGMENTATION_BATCH_SIZE):
            segments_per_text = [
                segmenter.cut(text) for text in batch["text"].to_pylist()
            ]
            parent_rows = batch.select([*_TEXT_KEY, "copies"]).take(
                parent_indices([segments.shape[1] for segments in segments_per_text])
            )
            yield pa.record_batch(
                [*parent_rows.columns, *np.concatenate(segments_per_text, axis=1)],
                output_cols,
            )

    return texts.mapInArrow(
        segment_batches, ", ".join(f"{name} bigint" for name in output_cols)
    )


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's `text`. Segments are grouped before the join to avoid copying the full text for each."""
    passthrough_cols = [*_SEGMENT_KEY, "crowd", "copies"]

    def extract_segments(batches):
        for batch in batches:
            full_texts, (segment_structs, counts) = batch["text"].to_pylist(), unnest(
                batch["wanted"]
            )
            locations = zip(
                parent_indices(counts).tolist(),
                *extract_fields(segment_structs, "first", "size").tolist(),
                strict=True,
            )
            segment_texts = pa.array(
                [
                    full_texts[row][start : start + size]
                    for row, start, size in locations
                ],
                pa.binary(),
            )
            yield pa.RecordBatch.from_struct_array(segment_structs).select(
                passthrough_cols
            ).append_column("text", segment_texts)

    segments_per_text = segments.groupBy(*_TEXT_KEY).agg(
        F.collect_list(F.struct(*passthrough_cols, "first", "size")).alias("wanted")
    )
    joined = (
        fetch_texts(texts.drop("copies"), segments, _TEXT_KEY)
        .join(segments_per_text, _TEXT_KEY)
        .select("text", "wanted")
    )
    return joined.mapInArrow(
        extract_segments,
        "".join(f"{name} bigint, " for name in passthrough_cols) + "text binary",
    )


def _search_bucket_batches(
    segments: DataFrame, length: int, num_batches: int
) -> DataFrame:
    """Hash-partition the buckets into batches of about 1 MB and search each batch in a single call."""

    def search_batch(batch: pa.Table) -> pa.Table:
        return _search_buckets(batch.sort_by("anchor"), length)

    batched = segments.withColumn(
        "pack", F.pmod(F.xxhash64("anchor"), F.lit(num_batches))
    )
    return batched.groupBy("pack").applyInArrow(
        search_batch, "anchor bigint, digest bigint, first bigint, windows bigint"
    )


def _search_buckets(segments: pa.Table, length: int) -> pa.Table:
    """Find runs of windows that occur more than once in their bucket, counting all copies of each segment."""
    texts = segments["text"].to_pylist()
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    offsets = sizes.cumsum() - sizes
    window_counts = sizes - length + 1
    copies = np.zeros(len(data), np.int8)
    copies[concat_ranges(offsets, window_counts)] = np.minimum(
        segments["copies"].to_numpy(), 2
    ).repeat(window_counts)

    bucket_starts, _ = find_runs(segments["anchor"].to_numpy())
    suffix_array = build_suffix_arrays(
        np.frombuffer(data, np.uint8), np.add.reduceat(sizes, bucket_starts)
    )
    suffix_array = suffix_array[copies[suffix_array] > 0]

    window_view = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=[1])
    is_group_start = np.ones(len(suffix_array), bool)
    for start in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        sorted_windows = window_view[
            suffix_array[start - 1 : start + _COMPARISON_BATCH_SIZE]
        ]
        is_group_start[start : start + _COMPARISON_BATCH_SIZE] = (
            sorted_windows[1:] != sorted_windows[:-1]
        )
    group_ids = is_group_start.cumsum()
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array] = (
        np.bincount(group_ids, copies[suffix_array])[group_ids] > 1
    )

    run_starts, run_lengths = find_runs(is_repeated)
    run_starts, run_lengths = (
        run_starts[is_repeated[run_starts]],
        run_lengths[is_repeated[run_starts]],
    )
    segment_indices = offsets.searchsorted(run_starts, "right") - 1
    keys = segments.select(_SEGMENT_KEY).take(segment_indices)
    return keys.append_column(
        "first", [run_starts - offsets[segment_indices]]
    ).append_column("windows", [run_lengths])
