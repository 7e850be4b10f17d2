"""Suffix arrays, longest common prefix (LCP) arrays and sorted-run merging for one shard's bytes."""

import numpy as np

from ordermill.llm.arrays import concat_ranges

# Maximum position width, in bits, at which two ranks and a position fit in one 64-bit integer.
_PACKED_BITS = 21
_FIRST_BYTES = 5
# Kasai's scan is sequential, so it is vectorized across many chunks (lanes) of the text.
_POSITIONS_PER_LANE = 128


def eight_byte_words(data: bytes, byte_order: str) -> np.ndarray:
    """Return the zero-padded uint64 at each byte offset, including the offset just past the end."""
    view = np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=1)
    return view.astype(np.uint64)


def build_suffix_array(data: bytes, depth: int | None = None) -> np.ndarray:
    """Build the suffix array of ``data`` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same prefix form a group, ranked by its first index in the array. Each pass
    doubles the prefix length by sorting each group on the ranks one prefix length ahead. Singleton
    groups are skipped in later passes. If ``depth`` is set, sorting stops once the suffixes are
    ordered by at least that many bytes.
    """
    n = len(data)
    positions = slots = np.arange(n)
    suffixes = np.empty(n, np.int64)
    # Rank 0 is reserved for the empty suffix, which represents every position past the end.
    ranks = np.zeros(n + 1, np.int64)
    prefixes = (
        eight_byte_words(data, ">")[:n] >> np.uint64(64 - 8 * _FIRST_BYTES)
    ).view(np.int64)
    # Include the length to distinguish zero padding from actual zero bytes.
    keys = (prefixes << 3) | np.minimum(n - positions, _FIRST_BYTES)
    prefix_len = _FIRST_BYTES

    while len(positions):
        keys, positions = _sort_keys_with_positions(keys, positions, n)
        suffixes[slots] = positions
        if depth is not None and prefix_len >= depth:
            break
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        group = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        ranks[positions] = group
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[unsorted]
        slots = slots[unsorted]
        keys = (group[unsorted] << n.bit_length()) | ranks.take(
            positions + prefix_len, mode="clip"
        )
        prefix_len *= 2
    return suffixes


def compute_lcp_array(data: bytes, suffixes: np.ndarray, max_length: int) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in ``suffixes``, up to ``max_length`` bytes.

    Suffixes are visited in text order, as in Kasai et al. (2001). When a suffix and its predecessor
    both start one byte after the previous pair, their LCP is one less than that pair's and needs no
    comparison. ``suffixes`` may contain any subset of the positions.
    """
    lcp = np.zeros(len(data), np.int64)
    previous = np.full(len(data), -1)
    previous[suffixes[1:]] = suffixes[:-1]
    words = eight_byte_words(data, "<")
    pending = np.flatnonzero(previous >= 0)
    while len(pending):
        predecessors = previous[pending]
        is_lane_start = np.ones(len(pending), bool)
        is_lane_start[1:] = (np.diff(pending) != 1) | (np.diff(predecessors) != 1)
        is_lane_start[::_POSITIONS_PER_LANE] = True
        starts = np.flatnonzero(is_lane_start)
        lengths = np.diff(starts, append=len(pending))
        matched = _compute_match_lengths(
            words, pending[starts], predecessors[starts], max_length + lengths - 1
        )
        derived_lcp = -concat_ranges(-matched, lengths)
        lcp[pending] = np.clip(derived_lcp, 0, max_length)
        pending = pending[derived_lcp < 0]
    return lcp[suffixes]


def merge_runs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two non-empty record arrays, each sorted and unique on the ``window`` field.

    Records of the shorter run are inserted into the longer by binary search. Returns the merged
    run, with ``repeated`` set for windows present in both inputs, and the records newly identified
    as duplicates.
    """
    longer, shorter = (
        (left.copy(), right) if len(left) >= len(right) else (right.copy(), left)
    )
    indices = np.searchsorted(longer["window"], shorter["window"])
    equal = longer["window"][np.minimum(indices, len(longer) - 1)] == shorter["window"]
    duplicates = np.concatenate([longer[indices[equal]], shorter[equal]])
    longer["repeated"][indices[equal]] = True
    return (
        np.insert(longer, indices[~equal], shorter[~equal]),
        duplicates[~duplicates["repeated"]],
    )


def _sort_keys_with_positions(
    keys: np.ndarray, positions: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    if n.bit_length() > _PACKED_BITS:
        order = np.argsort(keys, kind="stable")
        return keys[order], positions[order]
    # Sorting packed integers is several times faster than argsort.
    packed = ((keys << _PACKED_BITS) | positions).view(np.uint64)
    packed.sort()
    return packed >> np.uint64(_PACKED_BITS), packed.view(np.int64) & (
        2**_PACKED_BITS - 1
    )


def _compute_match_lengths(
    words: np.ndarray, a: np.ndarray, b: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the match length for each pair of positions, comparing eight bytes at a time."""
    max_lengths = np.minimum(max_lengths, len(words) - 1 - np.maximum(a, b))
    matched = np.empty(len(a), np.int64)
    lanes = np.arange(len(a))
    offset = 0
    while len(lanes):
        difference = words[a[lanes] + offset] ^ words[b[lanes] + offset]
        equal_bits = np.bitwise_count(~difference & (difference - np.uint64(1)))
        matched[lanes] = equal_bits.astype(np.int64) // 8 + offset
        offset += 8
        lanes = lanes[(difference == 0) & (max_lengths[lanes] > offset)]
    return np.minimum(matched, max_lengths)
