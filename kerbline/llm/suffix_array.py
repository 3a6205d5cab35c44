"""Suffix sorting by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

The Lyndon prefix of a suffix extends to the next smaller suffix. The first phase groups suffixes by
that prefix, in descending group order; the second sorts within each group, in ascending group order. The
algorithm needs neither lexicographic renaming nor recursion.

Both phases are sequential within a string, so the work is vectorized across strings: each NumPy step
processes the next group of every string. This is most efficient for strings of similar length.
"""

import numpy as np

from kerbline.functions.vectors import parent_indices, register_pickle_by_value
from kerbline.llm.arrays import concat_ranges, find_runs

register_pickle_by_value(__name__)


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the byte strings packed in `data`, as offsets into `data`."""
    ranks = _ranks(data, lengths)
    positions = np.empty(len(data), np.int32)
    positions[ranks - parent_indices(lengths) - 1] = np.arange(
        len(data), dtype=np.int32
    )
    return positions


def _ranks(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the suffix array slot of every suffix, reserving a leading slot per string for its sentinel."""
    groups = _SuffixGroups(data, lengths)
    tied_members = groups.refine()

    # A suffix consists of repeats of its Lyndon prefix followed by a tail from a lower, already ranked group.
    # Within a group, sort by ascending repeat count and break ties by the rank of the tail.
    ranks = groups.group
    radix = int(lengths.max(initial=0)) + 1
    ranks[groups.sentinels[1:]] = groups.sentinels[:-1]
    for members in reversed(tied_members):
        group_ids = ranks.take(members)
        tails = groups.right.take(members)
        starts, sizes = find_runs(group_ids)
        keys = (parent_indices(sizes) * radix + (tails - members)) * radix + (
            ranks.take(tails) - group_ids
        )
        ranks.put(
            members.take(keys.argsort()), concat_ranges(group_ids.take(starts), sizes)
        )
    return np.delete(ranks, groups.sentinels)


def _sort_by_first_symbol(
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return positions sorted by (string, symbol, position) and the (string, symbol) runs. A 0 starts a string."""
    keys = (symbols == 0).cumsum() << 9
    keys += symbols
    keys <<= 32
    keys += np.arange(len(symbols), dtype=np.int32)
    keys.sort()
    return keys.astype(np.int32), *find_runs(keys >> 32)


class _SuffixGroups:
    """Suffixes grouped by the part of their Lyndon prefix that is known so far.

    A sentinel smaller than any byte precedes every string, and one more follows the last string.
    A group occupies a range of suffix array slots, the first of which is its id. Unprocessed positions form a
    doubly linked list through `left` and `right`; a position's known prefix extends to the next one in the list.
    Once a position is processed, `right` points to the end of the repeats of its Lyndon prefix.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        offsets = np.concatenate([[0], lengths.cumsum()])
        self.sentinels = offsets + np.arange(len(offsets))
        num_slots = len(data) + len(offsets)
        members, starts, sizes = _sort_by_first_symbol(
            np.insert(data.astype(np.int16) + 1, offsets, 0)
        )

        self.left = np.arange(-1, num_slots - 1, dtype=np.int32)
        self.right = np.arange(1, num_slots + 1, dtype=np.int32)
        self.group, self._size, self._ending_at, self._roll_start, self._roll_size = (
            np.empty((5, num_slots), np.int32)
        )
        # `_rolls` lists each group's initial members by position; members that later change group are not removed.
        self._rolls = np.empty(2 * num_slots, np.int32)
        self._enrolled = 0
        self._found(starts.astype(np.int32), members, starts, sizes)

    def refine(self) -> list[np.ndarray]:
        """Process all groups in descending order and return the members of non-singleton groups for each step."""
        tied_members = []
        sentinel_slots = self.sentinels[:-1]
        cursors = self.sentinels[1:] - 1
        while (active := cursors > sentinel_slots).any():
            sentinel_slots = sentinel_slots[active]
            group_ids = self._ending_at.take(cursors[active])
            initial_sizes = self._roll_size.take(group_ids)
            members = self._rolls.take(
                concat_ranges(self._roll_start.take(group_ids), initial_sizes)
            )
            members = members[
                self.group.take(members) == group_ids.repeat(initial_sizes)
            ]
            sizes = self._size.take(group_ids)
            if len(members) > len(group_ids):
                tied_members.append(members[(sizes > 1).repeat(sizes)])
            self._promote(*self._unlink(members))
            cursors = group_ids - 1
        return tied_members

    def _unlink(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unlink the members, appending their completed prefixes to those of their previous smaller suffixes.

        All greater suffixes are already unlinked, so the previous smaller suffix (the parent) is the nearest
        non-member to the left. Returns the parents and the number of prefix repeats appended to each.
        """
        predecessors = self.left.take(members)
        run_boundaries = np.ones(len(members) + 1, bool)
        np.not_equal(predecessors[1:], members[:-1], out=run_boundaries[1:-1])
        run_boundaries = run_boundaries.nonzero()[0]
        parents = predecessors.take(run_boundaries[:-1])
        successors = self.right.take(members.take(run_boundaries[1:] - 1))
        repeat_counts = run_boundaries[1:] - run_boundaries[:-1]
        self.right.put(parents, successors)
        self.right.put(members, successors.repeat(repeat_counts))
        self.left.put(successors, parents)
        return parents, repeat_counts

    def _promote(self, parents: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move the parents to new groups in the highest slots of their old groups, by ascending repeat count."""
        keys = (self.group.take(parents).astype(np.int64) << 32) + repeat_counts
        order = keys.argsort(kind="stable")
        keys = keys.take(order)
        starts, moved_counts = find_runs(keys >> 32)
        old_group_ids = keys.take(starts) >> 32
        remaining_counts = self._size.take(old_group_ids) - moved_counts
        self._size.put(old_group_ids, remaining_counts)
        non_empty = remaining_counts > 0
        self._ending_at.put(
            (old_group_ids + remaining_counts - 1)[non_empty], old_group_ids[non_empty]
        )
        starts, sizes = find_runs(keys)
        self._found(
            concat_ranges(old_group_ids + remaining_counts, moved_counts).take(starts),
            parents.take(order),
            starts,
            sizes,
        )

    def _found(
        self,
        group_ids: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Create a new group for each run of members."""
        self.group.put(members, group_ids.repeat(sizes))
        self._size.put(group_ids, sizes)
        self._ending_at.put(group_ids + sizes - 1, group_ids)
        self._roll_start.put(group_ids, starts + self._enrolled)
        self._roll_size.put(group_ids, sizes)
        self._rolls[self._enrolled : self._enrolled + len(members)] = members
        self._enrolled += len(members)
