"""Deduplication to the latest row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from kerbline.operators.joins import split_by_bloom_filter
from kerbline.operators.materialize import materialize

# A function that returns the latest row per key: `latest_rows` or `latest_wide_rows`.
LatestRecordsFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def latest_rows(
    rows: DataFrame, keys: Sequence[str], newest_by: str = "loaded_at"
) -> DataFrame:
    """Return the latest row per key, ordered by `newest_by`. Null is treated as a regular key value.

    All rows in a load share one timestamp, so ties are common. The greatest row wins a tie, comparing
    columns from left to right with null lowest, which makes the result independent of row order.
    Trailing columns cannot affect the values selected for earlier ones, so drop unneeded ones beforehand.

    Spark also applies the window group limit in each task before the shuffle, so a skewed key reaches
    the window with at most one row per task.
    """
    columns = rows.columns
    order_cols = [
        name for name in dict.fromkeys([newest_by, *columns]) if name not in keys
    ]
    return (
        rows.selectExpr(*keys, f"struct({', '.join(order_cols)}) AS _row")
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("_row"))),
        )
        .filter("_rank = 1")
        .selectExpr(*(name if name in keys else f"_row.{name}" for name in columns))
    )


def latest_wide_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `latest_rows` to a full stored table without shuffling rows whose key is already unique.

    Duplicate keys are found eagerly, in a pass that shuffles only key hashes; a collision just sends a few
    more rows through the window. If most keys are duplicated, splitting off the rest is not worth a scan.
    `rows` is scanned up to three times, so it must be deterministic.
    """
    hashed_df = rows.withColumn("_key", F.xxhash64(*keys))
    observation = Observation()
    key_counts_df = (
        hashed_df.groupBy("_key")
        .count()
        .observe(observation, F.expr("count_if(count = 1) AS single_keys"))
    )
    duplicate_keys = materialize(key_counts_df.filter("count > 1").select("_key"))
    if duplicate_keys.count > observation.get["single_keys"]:
        return latest_rows(rows, keys)
    candidates_df, unique_df = (
        df.drop("_key")
        for df in split_by_bloom_filter(hashed_df, duplicate_keys, ["_key"])
    )
    return latest_rows(candidates_df, keys).unionByName(unique_df)
