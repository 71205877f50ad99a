"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

import numpy as np

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_list(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each flattened value within its parent list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive elements that are equal on all keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, dtype=bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def distinct_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate each list, returning its distinct values in ascending order, their counts and the new offsets."""
    values = values.copy()
    offset_list = offsets.tolist()
    for start, stop in zip(offset_list, offset_list[1:]):
        values[start:stop].sort()
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    run_bounds = is_boundary.nonzero()[0]
    return (
        values[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, offsets),
    )
