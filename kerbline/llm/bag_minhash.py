"""BagMinHash (Ertl, 2018): signatures whose per-slot collision probability is the weighted Jaccard index.

Each element has one Poisson process per unit of weight. Each point is assigned to a random slot, and a slot
stores the minimum arrival time over all units in the bag. The units are the leaves of binary trees over the
weight ranges 1, 2, 3-4, 5-8 and so on. A node is the superposition of its leaves, with their summed rate, and
is split only if its first point can affect the signature, so large weights cost little more than small ones.
"""

import numpy as np

from kerbline.functions.vectors import parent_indices, register_pickle_by_value
from kerbline.llm.arrays import GOLDEN_GAMMA, concat_ranges, mix64

register_pickle_by_value(__name__)

_SLOT_BITS = 16


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, bag_sizes: np.ndarray, slots: int
) -> np.ndarray:
    """Return one signature of `slots` minimum arrival times per bag.

    Bags are passed as flattened arrays of 64-bit elements and positive integer weights.

    Points are sampled up to a time horizon by which most bags have filled every slot. The rest are retried with
    a doubled horizon, so a signature matches that of the untruncated processes and depends only on its own bag.
    """
    bag_ids = parent_indices(bag_sizes)
    signatures = np.full((len(bag_sizes), slots), np.inf)
    horizon = (
        slots
        * (np.log(slots) + 2)
        / np.maximum(np.bincount(bag_ids, weights, len(bag_sizes)), 1)
    )
    while len(bag_ids):
        element_idx, seeds, times = _sample_first_points(
            elements, weights, horizon[bag_ids]
        )
        _sample_leaf_points(signatures, horizon, bag_ids[element_idx], seeds, times)
        pending = (signatures.max(axis=1) > horizon)[bag_ids]
        elements = elements[pending]
        weights = weights[pending]
        bag_ids = bag_ids[pending]
        horizon = 2 * horizon
    return signatures


def _sample_first_points(
    elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, seed and first arrival time of each leaf within the weight and time horizon."""
    tree_counts = np.frexp(weights - 1)[1] + 1
    element_idx = parent_indices(tree_counts)
    tree_idx = concat_ranges(np.zeros_like(tree_counts), tree_counts)
    low = (1 << tree_idx) >> 1
    width = np.maximum(low, 1)
    times = np.zeros(len(element_idx))
    needs_sample = True
    leaves = []
    while len(element_idx):
        seeds = mix64(
            elements[element_idx] + GOLDEN_GAMMA * (2 * low + width).astype(np.uint64)
        )
        times = times + needs_sample * _exponential_waiting_times(seeds) / width
        in_range = (times <= horizon[element_idx]) & (low < weights[element_idx])
        leaf_idx = np.flatnonzero(in_range & (width == 1))
        leaves.append((element_idx[leaf_idx], seeds[leaf_idx], times[leaf_idx]))

        # One child inherits the parent's point. The other has had no arrival yet, so it is sampled from that time.
        parent_idx = np.flatnonzero(in_range & (width > 1)).repeat(2)
        is_upper = np.arange(len(parent_idx)) % 2
        element_idx = element_idx[parent_idx]
        times = times[parent_idx]
        width = width[parent_idx] // 2
        low = low[parent_idx] + is_upper * width
        needs_sample = seeds[parent_idx] % 2 != is_upper
    return [np.concatenate(column) for column in zip(*leaves, strict=True)]


def _sample_leaf_points(
    signatures: np.ndarray,
    horizon: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
) -> None:
    """Update `signatures` in place with each leaf's points up to the horizon, sampled in growing batches."""
    slots, num_sampled = signatures.shape[1], 0
    while len(bag_ids):
        counters = np.arange(
            num_sampled, num_sampled + max(num_sampled // 2, 1), dtype=np.uint64
        )
        bits = mix64(seeds + GOLDEN_GAMMA * counters[:, None])
        slot = (bits.view(np.int64) & (2**_SLOT_BITS - 1)) * slots >> _SLOT_BITS
        points = np.vstack([times, _exponential_waiting_times(bits)]).cumsum(axis=0)
        np.minimum.at(
            signatures.reshape(-1),
            (bag_ids * slots + slot).ravel(),
            points[:-1].ravel(),
        )
        active = np.flatnonzero(points[-1] <= horizon[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = points[-1, active]
        num_sampled = num_sampled + len(counters)


def _exponential_waiting_times(bits: np.ndarray) -> np.ndarray:
    """Convert random bits to exponential waiting times with mean 1, ignoring the low bits used for the slot."""
    return -np.log(((bits >> _SLOT_BITS).view(np.int64) + 0.5) / 2 ** (64 - _SLOT_BITS))
