"""Distributed running aggregates for window partitions too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.sql import Sql
from kerbline.operators.materialize import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str = "sum",
    **exprs: Sql,
) -> DataFrame:
    """Add an inclusive running aggregate of each of `exprs`, partitioned by `keys` and ordered by `order_by`.

    Rows are range-partitioned evenly, so a hot key spans many partitions. Each partition is aggregated in
    its own window, seeded with an extra row that holds the total of all preceding partitions.
    `agg_func` must be able to merge its own partial results, as `sum` and `bit_xor` can.
    """
    with_values = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in exprs.items())
    )
    partitioned = materialize(
        with_values.repartitionByRange(*keys, *order_by).withColumn(
            "_slab", F.spark_partition_id()
        )
    ).rows
    aggregates = {name: F.expr(f"{agg_func}({name})") for name in exprs}

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slab")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy(*keys, "_slab")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {name: agg.over(preceding_window) for name, agg in aggregates.items()}
            | {"_carried": F.lit(True)}
        )
    )
    running_window = (
        Window.partitionBy("_slab", *keys)
        .orderBy(F.desc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(partition_offsets, allowMissingColumns=True)
        .withColumns(
            {name: agg.over(running_window) for name, agg in aggregates.items()}
        )
        .filter("_carried IS NULL")
        .drop("_slab", "_carried")
    )
