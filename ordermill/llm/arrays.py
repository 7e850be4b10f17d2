"""NumPy helpers shared by several operators."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The two multipliers of the SplitMix64 generator.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a bijective mixing function."""
    mixed = values * _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct non-negative label with its indices, both in ascending order."""
    # Downcast so NumPy can use radix sort on small integer dtypes, which is several times faster.
    downcast_labels = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    order = np.argsort(downcast_labels, kind="stable")
    for start, end in pairwise(
        [*find_run_starts(downcast_labels[order]).tolist(), len(order)]
    ):
        yield int(downcast_labels[order[start]]), order[start:end]
