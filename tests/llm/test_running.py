"""Test running totals across partition boundaries."""

from itertools import accumulate

from kerbline.llm.running import with_running_aggregates
from tests.support import assert_same_rows, group_by_key


def test_running_totals_carry_across_partitions_of_skewed_key(spark, any_scale):
    rows = [
        (None if i % 10 == 0 else "hot" if i % 3 else f"k{i % 7}", i)
        for i in range(400)
    ]
    expected = [
        (*row, total, row_number)
        for group in group_by_key(rows, lambda row: row[0]).values()
        for row_number, (row, total) in enumerate(
            zip(group, accumulate(value for _, value in group), strict=True), 1
        )
    ]
    reversed_df = spark.createDataFrame(rows[::-1], "key string, place bigint")
    assert_same_rows(
        with_running_aggregates(
            reversed_df, ["key"], ["place"], total="place", number="1L"
        ),
        expected,
    )
