"""Word-shingle multisets (bags): LSH band keys, component-private shingle counts and exact comparison per tile."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from kerbline.functions.vectors import parent_indices, register_pickle_by_value
from kerbline.llm.arrays import (
    GOLDEN_GAMMA,
    to_padded_matrix,
    concat_ranges,
    find_runs,
    mix64,
)
from kerbline.llm.bag_minhash import compute_signatures

register_pickle_by_value(__name__)

PARTITION_LIST_COLUMNS = ("shingle", "node", "component", "count")

_MULTIPLE_COMPONENTS = -1


def build_shingle_bags(
    texts: Sequence[bytes], shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their counts as flat arrays, plus the distinct count per text."""
    hashes, counts = zip(
        *(
            np.unique(_hash_shingles(text, shingle_size), return_counts=True)
            for text in texts
        ),
        strict=True
    )
    return (
        mix64(np.concatenate(hashes)),
        np.concatenate(counts),
        np.array([len(bag) for bag in counts]),
    )


def _hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    tokens = text.decode(errors="replace").lower().encode().split()
    tokens += [b""] * (shingle_size - len(tokens))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    shingles = hashes
    for offset in range(1, shingle_size):
        shingles = shingles[:-1] * GOLDEN_GAMMA + hashes[offset:]
    return shingles


def compute_band_keys(
    texts: Sequence[bytes], shingle_size: int, num_bands: int, slots_per_band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's LSH band keys and its total shingle count, including duplicates."""
    hashes, counts, sizes = build_shingle_bags(texts, shingle_size)
    signatures = compute_signatures(hashes, counts, sizes, num_bands * slots_per_band)
    keys = (
        mix64(signatures.view(np.uint64))
        .reshape(len(texts), num_bands, slots_per_band)
        .sum(axis=2)
    )
    return keys.view(np.int64), np.add.reduceat(counts, sizes.cumsum() - sizes)


def partition_shingles(
    batch: pa.RecordBatch, shingle_size: int, num_partitions: int
) -> pa.RecordBatch:
    """Hash-partition a batch's shingles: one row per `part`, with `shingle`, `node`, `component` and `count` lists.

    A shingle found in multiple components of the batch is emitted once, with a sentinel component, so that
    boilerplate does not skew the partitions.
    """
    hashes, counts, sizes = build_shingle_bags(batch["text"].to_pylist(), shingle_size)
    order = hashes.argsort()
    text_indices = parent_indices(sizes)[order]
    hashes = hashes[order]
    counts = counts[order]
    components = _sole_component(hashes, batch["component"].to_numpy()[text_indices])
    emit_mask = components != _MULTIPLE_COMPONENTS
    emit_mask[find_runs(hashes)[0]] = True

    partition_ids = ((hashes[emit_mask] >> 32) * num_partitions >> 32).astype(np.int64)
    starts, _ = find_runs(partition_ids)
    columns = (
        hashes.view(np.int64),
        batch["node"].to_numpy()[text_indices],
        components,
        counts,
    )
    list_arrays = [
        pa.ListArray.from_arrays(
            np.append(starts, len(partition_ids)), column[emit_mask]
        )
        for column in columns
    ]
    return pa.record_batch(
        [partition_ids[starts], *list_arrays], ["part", *PARTITION_LIST_COLUMNS]
    )


def count_private(part: pa.Table) -> pa.Table:
    """Count the `private` shingles per `node` in this partition, i.e. those that occur in no other component."""
    hashes, nodes, components, counts = (
        part[name].combine_chunks().flatten().to_numpy()
        for name in PARTITION_LIST_COLUMNS
    )
    order = hashes.argsort()
    private_indices = order[
        _sole_component(hashes[order], components[order]) != _MULTIPLE_COMPONENTS
    ]
    grouped = pa.table(
        {"node": nodes[private_indices], "count": counts[private_indices]}
    ).group_by("node", use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "private"}
    )


def _sole_component(sorted_hashes: np.ndarray, components: np.ndarray) -> np.ndarray:
    starts, sizes = find_runs(sorted_hashes)
    min_component = np.minimum.reduceat(components, starts)
    max_component = np.maximum.reduceat(components, starts)
    return np.where(
        min_component == max_component, min_component, _MULTIPLE_COMPONENTS
    ).repeat(sizes)


def link_similar_texts(tile: pa.Table, shingle_size: int, threshold: float) -> pa.Table:
    """Return `component` edges for texts that share an LSH band and meet the multiset Jaccard `threshold`.

    Each `on_left` text is compared with the later `on_right` texts, skipping those it is already
    connected to, so n near-duplicates need about n comparisons and produce fewer than n edges.
    """
    tile = tile.sort_by([("on_right", "ascending"), ("pull", "descending")])
    hashes, counts, sizes = build_shingle_bags(tile["text"].to_pylist(), shingle_size)
    distinct_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    starts = sizes.cumsum() - sizes
    totals = np.add.reduceat(counts, starts)
    left_counts = np.zeros(len(distinct_hashes), counts.dtype)
    bands = to_padded_matrix(tile["bands"])
    on_right = tile["on_right"].to_numpy()
    components = tile["component"].to_numpy()
    merged_components = components.copy()

    for left in np.flatnonzero(tile["on_left"].to_numpy()):
        candidates = left + np.flatnonzero(
            on_right[left:] & (merged_components[left:] != merged_components[left])
        )
        candidates = candidates[(bands[candidates] == bands[left]).any(axis=1)]
        if len(candidates) == 0:
            continue
        left_slice = slice(starts[left], starts[left] + sizes[left])
        right_indices = concat_ranges(starts[candidates], sizes[candidates])
        left_counts[shingle_ids[left_slice]] = counts[left_slice]
        shared_counts = np.minimum(
            left_counts.take(shingle_ids.take(right_indices)),
            counts.take(right_indices),
        )
        left_counts[shingle_ids[left_slice]] = 0
        intersection = np.add.reduceat(
            shared_counts, sizes[candidates].cumsum() - sizes[candidates]
        )
        matches = candidates[
            intersection / (totals[left] + totals[candidates] - intersection)
            >= threshold
        ]
        merged_components[np.isin(merged_components, merged_components[matches])] = (
            merged_components[left]
        )

    src, dst = np.unique([components, merged_components], axis=1)
    return pa.table({"src": src[src != dst], "dst": dst[src != dst]})
