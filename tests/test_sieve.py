"""Tests for the Bloom filter and the joins that use it to avoid shuffling unmatched rows."""

import pytest

from kerbline.operators.joins import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_SALT_SETTING,
    join_exceptions,
    possible_matches,
)
from kerbline.operators.materialize import materialize
from kerbline.operators.sieve import is_bloom_filter_effective, sift
from tests.support import assert_same_rows, get_physical_plan, settings, to_tuples


@pytest.mark.parametrize(
    ("most_bytes", "share_let_through"), [(2**20, 0.01), (8192, 0.25)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, most_bytes, share_let_through
):
    lookup = materialize(spark.range(0, 100_000, 5).selectExpr("int(id) AS id"))
    split_dfs = sift(spark.range(100_000), lookup, ["id"], most_bytes)
    assert all("hashpartitioning" not in get_physical_plan(df) for df in split_dfs)
    candidate_keys, unmatched_keys = (
        [key for (key,) in to_tuples(df)] for df in split_dfs
    )
    assert sorted(candidate_keys + unmatched_keys) == list(range(100_000))
    assert all(key % 5 for key in unmatched_keys)
    assert len(candidate_keys) - 20_000 < share_let_through * 80_000


def test_empty_filter_rejects_all_rows_and_saturated_filter_is_ineffective(spark):
    candidates_df, unmatched_df = sift(
        spark.range(3), materialize(spark.range(3).filter("id < 0")), ["id"], 4096
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 3)
    assert (
        is_bloom_filter_effective(10_000, 4096)
        and not is_bloom_filter_effective(11_000, 4096)
        and not is_bloom_filter_effective(0, 4095)
        and not is_bloom_filter_effective(0, -1)
    )


@pytest.mark.parametrize(
    ("limit", "is_sifted"), [(2**20, False), (4096, True), (-1, False)]
)
def test_join_exceptions_is_consistent_across_broadcast_bloom_filter_and_shuffle(
    spark, limit, is_sifted
):
    rows = (
        [(i, "cold") for i in range(300)]
        + [(0, "hot")] * 40
        + [(None, "hot"), (None, None), (1, None)]
    )
    notes = {
        key: f"note {i}"
        for i, key in enumerate([*rows[:60], (0, "hot"), (None, None), (-1, "unused")])
    }
    df = spark.createDataFrame(rows, "id int, kind string")
    lookup = materialize(
        spark.createDataFrame(
            [(*key, notes[key]) for key in notes], "id long, kind string, n string"
        )
    )
    with settings(
        spark, {BROADCAST_BYTES_SETTING: str(limit), ROWS_PER_SALT_SETTING: "5"}
    ):
        joined_df, candidates_df = (
            join_fn(df, lookup, ["id", "kind"])
            for join_fn in (join_exceptions, possible_matches)
        )
    assert ("_bitmap" in get_physical_plan(joined_df)) == is_sifted
    assert_same_rows(joined_df, [(*row, notes.get(row)) for row in rows])
    assert_same_rows(candidates_df, [row for row in rows if row in notes or limit < 0])
