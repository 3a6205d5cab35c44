"""Unit tests for deduplication, skew-safe joins, medians, data quality assertions and checkpoints."""

import random
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbline.operators.assertions import Assertion, build_assertion_report
from kerbline.operators.columns import conform_to_schema
from kerbline.operators.joins import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_SALT_SETTING,
    join_lookup,
)
from kerbline.operators.latest import latest_rows
from kerbline.operators.materialize import materialize
from kerbline.operators.median import aggregate_with_median
from kerbline.sources.scratch import new_scratch_path, get_checkpoint_dir
from tests.support import assert_same_rows, group_by_key, get_physical_plan, settings


def test_latest_rows_breaks_ties_by_greatest_row_regardless_of_input_order(spark):
    rows = [
        (1, "z", 9, 1),
        (1, None, 9, 2),
        (1, "B", 9, 2),
        (1, "a", None, 2),
        (1, "a", 0, 2),
        (1, "a", 0, 2),
    ]
    rows += [(None, "é", 1, 1), (None, "z", 1, 1)]
    for ordered_rows in (rows, rows[::-1]):
        df = spark.createDataFrame(
            ordered_rows, "id int, name string, flow int, loaded_at int"
        )
        assert_same_rows(latest_rows(df, ["id"]), [(1, "a", 0, 2), (None, "é", 1, 1)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_loses_no_rows_with_skewed_keys(spark, either_scale, how):
    rows = [
        (key, i)
        for i, key in enumerate(["hot"] * 60 + [None] * 20 + ["cold", "unlisted"])
    ]
    limits = {"hot": 50, None: 70, "cold": 99, "unused": 1}
    matched = [(key, i) for key, i in rows if i < limits.get(key, 0)]
    unmatched = [row for row in rows if row not in matched]
    expected = {
        "inner": [(*row, limits[row[0]]) for row in matched],
        "left": [(*row, limits[row[0]] if row in matched else None) for row in rows],
        "left_semi": matched,
        "left_anti": unmatched,
    }
    lookup = materialize(spark.createDataFrame(limits.items(), "key string, below int"))
    joined_df = join_lookup(
        spark.createDataFrame(rows, "key string, n int"),
        lookup,
        ["key"],
        how,
        "n < below",
    )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (
        either_scale == "large"
    )
    assert_same_rows(joined_df, expected[how])


def test_salting_distributes_hot_key_across_partitions(spark):
    salted_join_conf = {
        BROADCAST_BYTES_SETTING: "0",
        ROWS_PER_SALT_SETTING: "100",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, salted_join_conf):
        skewed_df = spark.range(3200, numPartitions=32).selectExpr(
            "id DIV 10000 AS key"
        )
        joined_df = join_lookup(
            skewed_df, materialize(spark.range(5).toDF("key")), ["key"]
        )
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 3200 / 3


def test_medians_from_frequencies_are_exact(spark):
    rng = random.Random(2)
    rows = [
        (group, rng.randint(-3, 6))
        for size, group in enumerate([None, *range(12)], 1)
        for _ in range(size)
    ]
    frequencies_df = (
        spark.createDataFrame(rows, "g int, v int")
        .groupBy("g", "v")
        .agg(F.count("*").alias("frequency"))
    )
    groups = group_by_key(rows, lambda row: row[0])
    expected = [
        (group, statistics.median(value for _, value in group_rows))
        for group, group_rows in groups.items()
    ]
    assert_same_rows(aggregate_with_median(frequencies_df, ["g"], "v"), expected)


def test_assertions_count_null_rows_and_duplicate_values(spark):
    df = spark.createDataFrame(zip(["a", "a", "a", "A", "", None, None]), "id string")
    assertions = [
        Assertion(table_name, "id", check)
        for table_name in ("full", "empty")
        for check in ("not_null", "unique")
    ]
    assert_same_rows(
        build_assertion_report({"full": df, "empty": df.limit(0)}, assertions),
        [
            ("full", "id", "not_null", 2, False),
            ("full", "id", "unique", 1, False),
            ("empty", "id", "not_null", 0, True),
            ("empty", "id", "unique", 0, True),
        ],
    )
    with pytest.raises(ValueError, match="positive"):
        build_assertion_report({"full": df}, [Assertion("full", "id", "positive")])


def test_conform_to_schema_reorders_casts_and_adds_missing_columns(spark):
    conformed_df = conform_to_schema(
        spark.createDataFrame([(1, "x")], "b int, extra string"),
        {"a": "string", "b": "double"},
    )
    assert conformed_df.dtypes == [("a", "string"), ("b", "double")]
    assert_same_rows(conformed_df, [(None, 1.0)])


def test_checkpoint_size_includes_strings_nested_in_arrays(spark):
    checkpoint = materialize(
        spark.range(10).selectExpr("id", "array(struct(repeat('x', 5000))) AS a"),
        top="max(id)",
    )
    assert (checkpoint.count, checkpoint.metrics) == (10, {"top": 9})
    assert 50_000 < checkpoint.size_bytes < 52_000


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
