"""Minimizer-based text segmentation that puts identical substrings in the same bucket, regardless of offset.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the minimum hash of the
shorter n-grams inside it, so it depends only on the window's content. Adjacent windows usually share an
anchor, and a run of such windows is a segment. Two windows can be equal only if their segments share an anchor.
"""

import numpy as np
import xxhash

from kerbline.functions.vectors import register_pickle_by_value
from kerbline.llm.arrays import GOLDEN_GAMMA, find_runs

register_pickle_by_value(__name__)

# Long texts are processed in chunks small enough for positions to fit in the low bits of a hash.
_POSITION_BITS = 16
_MAX_POSITIONS = 2**_POSITION_BITS


class Segmenter:
    """Splits texts into segments using windows of `window` bytes, anchored by n-grams of `gram` bytes."""

    def __init__(self, window: int, gram: int):
        if not 2 <= window <= _MAX_POSITIONS // 2:
            raise ValueError(f"repeats must be 2 to {_MAX_POSITIONS // 2} bytes long")
        self._window, self._gram = window, gram
        self._powers = np.full(_MAX_POSITIONS, GOLDEN_GAMMA).cumprod()
        self._inverse_powers = np.full(
            _MAX_POSITIONS, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64
        ).cumprod()
        self._positions = np.arange(_MAX_POSITIONS, dtype=np.uint64)

    def cut(self, text: bytes) -> np.ndarray:
        """Return a (5, num_segments) array of start offset, window count, anchor, digest and `periodic` flag.

        A segment is periodic if its anchor occurs at multiple positions. Otherwise all its windows are distinct.
        """
        stride = _MAX_POSITIONS - self._window + 1
        chunk_segments = [
            self._cut_stretch(text, offset)
            for offset in range(0, len(text) - self._window + 1, stride)
        ]
        return np.concatenate([np.empty((5, 0), np.int64), *chunk_segments], axis=1)

    def _cut_stretch(self, text: bytes, offset: int) -> np.ndarray:
        chunk = text[offset : offset + _MAX_POSITIONS]
        hashes = self._gram_hashes(np.frombuffer(chunk, np.uint8))
        minimizers = self._anchor_places(hashes)
        first_windows, _ = find_runs(minimizers)
        anchors = hashes[minimizers[first_windows] % _MAX_POSITIONS]

        # Periodic text produces consecutive runs with the same anchor. Merge them, up to about one window length.
        run_starts, run_lengths = find_runs(anchors)
        run_offsets = first_windows[run_starts].repeat(run_lengths)
        run_starts, run_lengths = find_runs(
            first_windows - (first_windows - run_offsets) % self._window
        )
        first_windows = first_windows[run_starts]
        anchors = anchors[run_starts]

        last_windows = np.append(first_windows[1:], len(minimizers)) - 1
        bounds = zip(
            first_windows.tolist(), (last_windows + self._window).tolist(), strict=True
        )
        digests = np.array(
            [xxhash.xxh3_64_intdigest(chunk[start:end]) for start, end in bounds],
            np.uint64,
        )
        return np.array(
            [
                first_windows + offset,
                last_windows - first_windows + 1,
                anchors.view(np.int64),
                digests.view(np.int64),
                run_lengths > 1,
            ]
        )

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the polynomial rolling hash of the n-gram at each position."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return (
            prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        ) * self._inverse_powers[: len(prefix_sums) - self._gram]

    def _anchor_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with the low bits replaced by the position of its first occurrence."""
        minimizers = (
            hashes >> _POSITION_BITS << _POSITION_BITS | self._positions[: len(hashes)]
        )
        grams_covered = 1
        grams_per_window = self._window - self._gram + 1
        while grams_covered < grams_per_window:
            shift = min(grams_covered, grams_per_window - grams_covered)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            grams_covered += shift
        return minimizers
