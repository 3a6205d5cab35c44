"""Test that shards are balanced, have contiguous slots and form axis-aligned regions of the metadata space."""

import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline.llm import queries
from kerbline.llm.sharding import plan_shards, write_shards
from tests.llm.support import prose
from tests.support import assert_same_rows, group_by_key, read_rows


def group_by_shard(plan_df):
    shards = group_by_key(plan_df.collect(), lambda row: row.shard)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def assert_balanced(shards, num_shards, within):
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    assert sorted(shards) == list(range(num_shards))
    assert sizes == pytest.approx([sum(sizes) / num_shards] * num_shards, rel=within)


def test_document_shards_are_complete_and_balanced_on_full_table(spark, data_dir):
    plan_df = queries.document_shards(spark, data_dir)
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows(plan_df.drop("shard", "slot"), expected)
    assert_balanced(group_by_shard(plan_df), 8, within=0.05)


def test_splits_widest_dimension_at_weighted_median(corpus):
    # A 4x4 grid whose first column has the same weight as the other three combined.
    cells = [
        (x, y, f"{x}{y}".ljust(8 if x == 0 else 2)) for x in range(4) for y in range(4)
    ]
    docs_df = corpus("documents", [(10 * x + y, text) for x, y, text in cells])
    plan_df = plan_shards(
        docs_df, shards=4, dimensions=["doc_id DIV 10", "1000 * (doc_id % 10)"]
    )
    assert_same_rows(
        plan_df.select("doc_id", "shard"),
        [(10 * x + y, 2 * (x > 0) + (y > 1)) for x, y, _ in cells],
    )


def test_colocates_small_groups_and_splits_skewed_group(corpus, any_scale):
    texts = [prose(i % 300, 10 + i % 300 // 30) for i in range(600)] + [
        prose(-1, 15)
    ] * 300
    docs_df = corpus(
        "documents",
        [(doc_id, text, None, f"s{doc_id % 7}") for doc_id, text in enumerate(texts)],
    )
    shards = group_by_shard(
        plan_shards(docs_df, target_bytes=len(" ".join(texts).encode()) // 5 + 9)
    )
    assert_balanced(shards, 5, within=0.02)
    shard_by_doc_id = {
        row.doc_id: shard for shard, rows in shards.items() for row in rows
    }
    assert all(
        shard_by_doc_id[doc_id] == shard_by_doc_id[doc_id + 300]
        for doc_id in range(300)
    )
    assert len({shard_by_doc_id[doc_id] for doc_id in range(600, 900)}) > 1


def test_edge_case_rows_are_sharded_deterministically_and_written_in_slot_order(
    corpus, tmp_path
):
    rows = [
        (None, None),
        (None, ""),
        (1, prose(1, 100_000), "en", "s"),
        *[(2, "twice")] * 2,
    ]
    rows += [(doc_id, prose(doc_id, 30)) for doc_id in range(3, 40)]
    docs_df = corpus("documents", rows)
    plan_df = plan_shards(
        docs_df, shards=3, dimensions=["n_chars", "source", "double('NaN')"]
    )
    assert_same_rows(
        plan_df,
        plan_shards(
            docs_df.repartition(3), 3, dimensions=["n_chars", "source", "double('NaN')"]
        ),
    )

    write_shards(docs_df, plan_df, f"{tmp_path}/shards")
    files = [
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(tmp_path).glob("shards/shard=*/*.parquet")
    ]
    assert len(files) == len(group_by_shard(plan_df))
    assert all(
        [row["slot"] for row in file] == list(range(len(file))) for file in files
    )
    written_rows = [
        (row["doc_id"], row["text"], row["size"]) for file in files for row in file
    ]
    assert_same_rows(written_rows, [(*row[:2], "own") for row in rows])


def test_handles_empty_input_and_rejects_zero_shards(corpus):
    empty_df = corpus("documents", [])
    assert_same_rows(plan_shards(empty_df, shards=2), [])
    with pytest.raises(ValueError, match="positive"):
        plan_shards(empty_df, shards=0)
