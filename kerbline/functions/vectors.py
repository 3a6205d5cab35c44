"""Helpers for Arrow UDFs that process nested lists as flat NumPy arrays."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

PAIRS_PER_CHUNK = 500_000


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the size of each list, treating null lists as empty."""
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def nest_like(lists: pa.Array, values: pa.Array) -> pa.Array:
    """Group flat values into lists with the same sizes and null mask as `lists` (the inverse of `unnest`)."""
    offsets = np.concatenate([[0], unnest(lists)[1].cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=lists.is_null())


def extract_fields(structs: pa.Array, *names: str) -> np.ndarray:
    """Extract the named fields of a struct array into a NumPy array with one row per field."""
    return np.array(
        [structs.field(name).to_numpy(zero_copy_only=False) for name in names]
    )


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def iter_index_pairs(
    list_idx: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each position i with every element of list `list_idx[i]`, in chunks to limit memory use.

    Yields at least one (positions, element indices) chunk. All pairs for a position are in the same chunk.
    """
    list_starts = (sizes.cumsum() - sizes)[list_idx]
    counts = sizes[list_idx]
    chunk_starts = np.flatnonzero(np.diff(counts.cumsum() // PAIRS_PER_CHUNK)) + 1
    for chunk in np.split(np.arange(len(list_idx)), chunk_starts):
        repeats = counts[chunk]
        offsets = np.repeat(list_starts[chunk] - (repeats.cumsum() - repeats), repeats)
        yield np.repeat(chunk, repeats), offsets + np.arange(len(offsets))
