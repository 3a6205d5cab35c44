"""Shared helpers for operators on the `text` column. Null text is always treated as an empty string."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbline.functions.vectors import register_pickle_by_value
from kerbline.operators.joins import possible_matches
from kerbline.operators.materialize import materialize

register_pickle_by_value(__name__)

TEXT_BYTES = "CAST(coalesce(text, '') AS binary)"

# SHA-256 truncated to 128 bits: collisions are negligible at any corpus size, so digests can be compared for equality.
TEXT_DIGEST = f"substring(unhex(sha2({TEXT_BYTES}, 256)), 1, 16)"

# Ids may be null or duplicated, so results are joined back to documents on both the id and a hash of the text.
TEXT_HASH = "xxhash64(text)"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_bytes(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size to `BATCH_BYTES` and return `df` unchanged.

    Spark's default suits narrow rows; with whole documents, the JVM and Python copies of each worker's batch
    add up to hundreds of megabytes of off-heap memory. A user-configured limit is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df


def fetch_texts(
    texts: DataFrame, requested: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate `texts` on the join keys in preparation for a join with `requested`.

    If the requested keys or a Bloom filter of them can be broadcast, other texts are dropped before the shuffle.
    """
    requested_keys = materialize(requested.select(*keys).distinct())
    return possible_matches(texts, requested_keys, keys).dropDuplicates(list(keys))


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of non-null texts, each holding at most `target_bytes` bytes plus one text."""
    end_offsets = pc.binary_length(texts).to_numpy().cumsum(dtype=np.int64)
    boundaries = [
        *np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=-1)),
        len(texts),
    ]
    for start, stop in zip(boundaries, boundaries[1:], strict=False):
        yield texts[start:stop]
