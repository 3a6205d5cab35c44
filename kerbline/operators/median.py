"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_with_median(
    frequency_df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the exact `median` of a column per group, along with any additional aggregates.

    The input has one row per group and value, with that value's `frequency`. Spark's built-in median holds a
    group's values in one task's memory; a running total over the frequencies can spill to disk instead.
    """
    window = Window.partitionBy(*keys)
    cumulative_df = frequency_df.withColumns(
        {
            "_through": F.sum("frequency").over(window.orderBy(value_col)),
            "_all": F.sum("frequency").over(window),
        }
    )
    # Select the one or two values whose cumulative frequency range includes the group's midpoint.
    middle_values = f"IF(2 * (_through - frequency) <= _all AND _all <= 2 * _through, {value_col}, NULL)"
    return cumulative_df.groupBy(*keys).agg(
        F.expr(f"avg({middle_values}) AS median"), *extra_aggs
    )
