"""Suffix mergesort that compares prefix hashes instead of raw bytes."""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from basketlab.llm.support.tasks import differs_from_previous, places_in

HASH_BASE = 0x9E3779B97F4A7C15


class PrefixHashes:
    """Polynomial prefix hashes modulo 2**64, for hashing any substring in constant time."""

    def __init__(self, data: np.ndarray, base: int):
        self._data = data
        powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._inverses = np.cumprod(np.full(len(data), pow(base, -1, 2**64), np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers, out=self._sums[1:])

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Binary-search the common prefix length at each pair of offsets, up to `max_length` bytes."""
        sum_a, scale_a = self._sums[a], self._inverses[a]
        sum_b, scale_b = self._sums[b], self._inverses[b]
        prefix_length = np.zeros(len(a), np.int64)
        for bit in reversed(range(max_length.bit_length())):
            probe = np.minimum(prefix_length + 2**bit, max_length)
            hash_a = (self._sums[a + probe] - sum_a) * scale_a
            hash_b = (self._sums[b + probe] - sum_b) * scale_b
            prefix_length = np.where(hash_a == hash_b, probe, prefix_length)
        return prefix_length

    def precedes(self, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        """Check elementwise whether the `depth` bytes at `a` sort strictly before those at `b`."""
        prefix_length = self.common_extension(a, b, depth - 1)
        return self._data[a + prefix_length] < self._data[b + prefix_length]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    group_sizes: np.ndarray,
    depth: int,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of `data` by their first `depth` bytes, in consecutive groups of `group_sizes`.

    Returns the suffix array and a mask of the entries that differ from the previous one.
    The final order is verified byte by byte. If a hash collision has misplaced a suffix,
    the sort is retried with the next odd base, so the result never depends on the hash.
    """
    if not len(starts):
        return starts, np.zeros(0, bool)
    group_positions = places_in(group_sizes)
    for hash_base in count(base, 2):
        suffixes = _mergesort(
            PrefixHashes(data, hash_base), starts, group_positions, depth
        )
        prefixes = sliding_window_view(data, depth)[suffixes].view(f"S{depth}").ravel()
        if ((prefixes[:-1] <= prefixes[1:]) | (group_positions[1:] == 0)).all():
            return suffixes, differs_from_previous(prefixes)


def _mergesort(
    hashes: PrefixHashes, suffixes: np.ndarray, group_positions: np.ndarray, depth: int
) -> np.ndarray:
    """Sort bottom-up, vectorizing each level's merges by ranking each right run in its left run."""
    for level in range(int(group_positions.max()).bit_length()):
        width = 2**level
        in_right = (group_positions & width) > 0
        right_indices = np.flatnonzero(in_right)
        right_suffixes = suffixes[right_indices]
        left_start = right_indices - group_positions[right_indices] % (2 * width)
        ranks = np.zeros(len(right_indices), np.int64)
        for bit in reversed(range(level + 1)):
            probe = np.minimum(ranks + 2**bit, width)
            precedes_probe = hashes.precedes(
                right_suffixes, suffixes[left_start + probe - 1], depth
            )
            ranks = np.where(precedes_probe, ranks, probe)
        merged = np.full(len(suffixes), -1)
        merged[right_indices - width + ranks] = right_suffixes
        merged[merged < 0] = suffixes[~in_right]
        suffixes = merged
    return suffixes
