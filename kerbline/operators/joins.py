"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.sql import Sql
from kerbline.operators.materialize import Materialized, materialize
from kerbline.operators.sieve import (
    is_bloom_filter_effective,
    sift,
    bloom_filter_with_pushdown,
)

BROADCAST_BYTES_SETTING = "spark.kerbline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Per-row overhead of a broadcast hash table: a copy of the key, plus its slots.
HASH_ENTRY_BYTES = 128

ROWS_PER_SALT_SETTING = "spark.kerbline.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 1_000_000

# Salt only the most frequent keys to bound the key list. Any other key has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000


def fits_broadcast(relation: Materialized) -> bool:
    """Return whether a materialized relation is small enough to broadcast."""
    return relation.size_bytes + relation.count * HASH_ENTRY_BYTES <= _broadcast_limit(
        relation
    )


def _broadcast_limit(relation: Materialized) -> int:
    return int(
        relation.rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Sql = "true",
) -> DataFrame:
    """Equi-join using null-safe equality. The join keys appear once, with the left side's values."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases),
        F.expr(f"{key_condition} AND ({condition})"),
        how,
    )
    return joined_df.drop(*right_aliases.values())


def join_lookup(
    rows: DataFrame,
    lookup: Materialized,
    keys: Sequence[str],
    how: str = "inner",
    condition: Sql = "true",
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup that has a bounded number of rows per key.

    A small lookup is broadcast, so `rows` is not shuffled. Otherwise each skewed key is salted to spread
    its rows across several tasks, and only the lookup rows for those keys are replicated.
    `how` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, F.broadcast(lookup.rows), keys, how, condition)
    if rows.isStreaming:
        # A stream's keys cannot be counted up front, and its trigger already bounds the micro-batch size.
        return null_safe_join(rows, lookup.rows.hint("merge"), keys, how, condition)
    skewed_keys_df = F.broadcast(_find_skewed_keys(rows, keys))
    salted_df = null_safe_join(rows, skewed_keys_df, keys, "left").withColumn(
        "_salt", F.expr("pmod(spark_partition_id(), coalesce(_salts, 1L))")
    )
    replicated_df = null_safe_join(
        lookup.rows, skewed_keys_df, keys, "left"
    ).withColumn("_salt", F.expr("explode(sequence(0L, coalesce(_salts, 1L) - 1L))"))
    salted_keys = [*keys, "_salt"]
    joined_df = null_safe_join(
        salted_df.drop("_salts"),
        replicated_df.drop("_salts").hint("merge"),
        salted_keys,
        how,
        condition,
    )
    return joined_df.drop("_salt")


def join_exceptions(
    rows: DataFrame, lookup: Materialized, keys: Sequence[str]
) -> DataFrame:
    """Run a left `join_lookup` optimized for wide rows that mostly have no match and are not worth shuffling.

    If the lookup is too large to broadcast, a Bloom filter within the broadcast limit is sent instead, and only
    the rows that pass it are shuffled. `rows` is then scanned twice, so it must be deterministic.
    """
    if fits_broadcast(lookup) or not is_bloom_filter_effective(
        lookup.count, _broadcast_limit(lookup)
    ):
        return join_lookup(rows, lookup, keys, "left")
    candidates_df, unmatched_df = sift(rows, lookup, keys, _broadcast_limit(lookup))
    return join_lookup(candidates_df, lookup, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def possible_matches(
    rows: DataFrame, lookup: Materialized, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in the lookup, with as few false positives as possible without a shuffle."""
    if fits_broadcast(lookup):
        return join_lookup(rows, lookup, keys, "left_semi")
    if is_bloom_filter_effective(lookup.count, _broadcast_limit(lookup)):
        return sift(rows, lookup, keys, _broadcast_limit(lookup))[0]
    return rows


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose keys are in `keys_df`, plus a few false positives. Matching is null-safe.

    If `rows` comes from a window over those keys, the filter is pushed below its shuffle. Only a Bloom filter
    within the broadcast limit is sent, and all rows are kept if there are too many keys even for that.
    """
    lookup = materialize(keys_df)
    if is_bloom_filter_effective(lookup.count, _broadcast_limit(lookup)):
        return bloom_filter_with_pushdown(
            rows, lookup, keys_df.columns, _broadcast_limit(lookup)
        )
    return rows


def split_by_bloom_filter(
    rows: DataFrame, lookup: Materialized, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches, using a Bloom filter within the broadcast limit."""
    if is_bloom_filter_effective(lookup.count, _broadcast_limit(lookup)):
        return sift(rows, lookup, keys, _broadcast_limit(lookup))
    return rows, rows.limit(0)


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that have too many rows for one task, with the number of salt buckets (`_salts`) each needs."""
    rows_per_salt = int(
        rows.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    salt_counts_df = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    return (
        salt_counts_df.filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
        .checkpoint()
    )


def join_ignoring_case(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup on a case-insensitive key, preserving the left side's casing.

    No join hint is set: Spark broadcasts the lookup when its files are small and shuffles it otherwise.
    """
    renamed_df = lookup.withColumnRenamed(key, "_listed")
    return rows.join(renamed_df, F.expr(f"lower({key}) = lower(_listed)"), "left").drop(
        "_listed"
    )
