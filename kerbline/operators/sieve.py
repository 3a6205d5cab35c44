"""A Bloom filter in Spark SQL, for key sets that are too large to broadcast directly.

The filter is a small table of bitmaps. A key's hash selects one bitmap and a few bits in it, so the
membership test is a broadcast join. It has no false negatives and a low false positive rate.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.materialize import Materialized, materialize

# Size of the bitmaps produced by `bitmap_construct_agg`.
_BITMAP_BYTES = 4096
_BITMAP_BITS = 8 * _BITMAP_BYTES

# The false positive rate is about 0.5% at 16 bits per key and 25% at 3 bits per key.
_MOST_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 16, 3
_BIT_POSITIONS = [
    f"int(pmod(xxhash64(_hash, {probe}), {_BITMAP_BITS}))" for probe in range(3)
]


def is_bloom_filter_effective(keys: int, most_bytes: int) -> bool:
    """Return whether a filter with this many keys, limited to `most_bytes`, would reject most non-matching keys."""
    return most_bytes // _BITMAP_BYTES * _BITMAP_BITS > keys * _FEWEST_BITS_PER_KEY


def sift(
    rows: DataFrame, lookup: Materialized, keys: Sequence[str], most_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against the lookup, using null-safe key equality.

    The rows are not shuffled. The broadcast bitmaps are limited to `most_bytes`, which must be
    large enough to satisfy `is_bloom_filter_effective`.
    """
    hashed, bitmaps = _build_hashes_and_bitmaps(rows, lookup, keys, most_bytes)
    might_match = _might_contain()
    joined = hashed.join(F.broadcast(bitmaps), "_number", "left")
    candidates, unmatched = (
        joined.filter(condition).drop("_number", "_hash", "_bitmap")
        for condition in (might_match, ~might_match)
    )
    return candidates, unmatched


def bloom_filter_with_pushdown(
    rows: DataFrame, lookup: Materialized, keys: Sequence[str], most_bytes: int
) -> DataFrame:
    """Return the same possible matches as `sift`, using a predicate Spark pushes below windows over the keys."""
    hashed, bitmaps = _build_hashes_and_bitmaps(rows, lookup, keys, most_bytes)
    matching_bitmaps = F.broadcast(bitmaps).filter(
        (F.col("_number") == F.col("_sought").outer()) & _might_contain()
    )
    return (
        hashed.withColumnRenamed("_number", "_sought")
        .filter(matching_bitmaps.exists())
        .drop("_sought", "_hash")
    )


def _build_hashes_and_bitmaps(
    rows: DataFrame, lookup: Materialized, keys: Sequence[str], most_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their key `_hash` and bitmap `_number`, and the `_bitmap` table built from the lookup."""
    num_bitmaps = min(
        math.ceil(max(lookup.count, 1) * _MOST_BITS_PER_KEY / _BITMAP_BITS),
        most_bytes // _BITMAP_BYTES,
    )
    key_hash = _key_hash(rows, lookup.rows, keys)

    def with_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", key_hash).withColumn(
            "_number", F.pmod("_hash", F.lit(num_bitmaps))
        )

    # Repartition the hashes before aggregating, or every task would shuffle a partial copy of every bitmap.
    lookup_hashes = (
        with_hash_columns(lookup.rows).select("_number", "_hash").repartition("_number")
    )
    bits = lookup_hashes.selectExpr(
        "_number", f"explode(array({', '.join(_BIT_POSITIONS)})) AS bit"
    )
    bitmaps = materialize(
        bits.groupBy("_number").agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
    ).rows
    return with_hash_columns(rows), bitmaps


def _might_contain() -> Column:
    bit_checks = (
        f"getbit(int(conv(hex(substring(_bitmap, {bit} DIV 8 + 1, 1)), 16, 10)), {bit} % 8) = 1"
        for bit in _BIT_POSITIONS
    )
    return F.expr(f"coalesce({' AND '.join(bit_checks)}, false)")


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys cast to both sides' common types, since equal values of different types hash differently."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )
