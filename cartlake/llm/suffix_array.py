"""Find maximal repeats in short strings with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartlake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    positions_in_list,
    run_offsets,
)

_SUFFIXES_AT_ONCE = 50_000
_PREFIX_BYTES = 8


class Suffixes:
    """All suffixes of the input strings with at least ``min_length`` bytes, numbered by string and then by offset.

    Attributes:
        string: Index of the source string of each suffix.
        offset: Start offset of each suffix within its string.
    """

    def __init__(self, strings: Sequence[bytes], min_length: int):
        lengths = np.array([len(string) for string in strings], dtype=np.int64)
        offsets = lengths_to_offsets(np.maximum(lengths - min_length + 1, 0))
        self.string = parent_indices(offsets)
        self.offset = positions_in_list(offsets)
        self._min_length = min_length
        self._width = int(lengths.max(initial=_PREFIX_BYTES))
        self._data = np.frombuffer(
            b"".join(string.ljust(2 * self._width, b"\0") for string in strings),
            np.uint8,
        )
        self._start = self.string * 2 * self._width + self.offset
        self._length = lengths[self.string] - self.offset

    def maximal_repeats(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the length of each maximal repeat and the ids of all suffixes that start with it.

        A repeat is maximal if extending it in either direction would lose an occurrence.
        """
        for suffix_ids in self._shares():
            suffix_array, lcp = self._enhanced_array(suffix_ids)
            prev_byte = self._data[self._start[suffix_array] - 1]
            is_start = self.offset[suffix_array] == 0
            is_left_diverse = (
                (prev_byte[1:] != prev_byte[:-1]) | is_start[1:] | is_start[:-1]
            )
            diverse_cumsum = lengths_to_offsets(is_left_diverse)
            runs = run_offsets(lcp >= self._min_length)
            lows, highs = runs[:-1], runs[1:]
            is_candidate = (lcp[lows] >= self._min_length) & (
                diverse_cumsum[highs] > diverse_cumsum[lows]
            )
            for low, high in zip(
                lows[is_candidate].tolist(), highs[is_candidate].tolist()
            ):
                for length, left, right in common_prefix_intervals(
                    lcp[low:high].tolist()
                ):
                    if diverse_cumsum[low + right] > diverse_cumsum[low + left]:
                        yield length, suffix_array[low + left : low + right + 1]

    def _shares(self) -> list[np.ndarray]:
        """Hash-partition the suffixes by prefix. No repeat spans partitions, so each can be sorted independently."""
        n_partitions = -(-len(self.string) // _SUFFIXES_AT_ONCE)
        if n_partitions <= 1:
            return [np.arange(len(self.string))] * n_partitions
        prefixes = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        partition_ids = (
            mix64(prefixes[self._start] << 8 * max(_PREFIX_BYTES - self._min_length, 0))
            % n_partitions
        )
        return [(partition_ids == i).nonzero()[0] for i in range(n_partitions)]

    def _enhanced_array(self, suffix_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array in byte order and its longest common prefix (LCP) array."""
        suffix_ids = suffix_ids[np.argsort(self._length[suffix_ids])]
        padded = sliding_window_view(self._data, self._width)[self._start[suffix_ids]]
        order = np.argsort(padded.view(f"S{self._width}").ravel(), kind="stable")
        suffix_ids = suffix_ids[order]
        padded = padded[order]
        mismatches = padded[1:] != padded[:-1]
        lengths = self._length[suffix_ids]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self._width)
        return suffix_ids, np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))


def common_prefix_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP interval tree nodes in post-order as (prefix length, first suffix index, last suffix index).

    ``lcp[i]`` is the length of the longest common prefix of sorted suffixes ``i`` and ``i + 1``.
    """
    open_intervals = [(0, 0)]
    for index, length in enumerate([*lcp, 0]):
        left = index
        while length < open_intervals[-1][0]:
            prefix_length, left = open_intervals.pop()
            yield prefix_length, left, index
        if length > open_intervals[-1][0]:
            open_intervals.append((length, left))
