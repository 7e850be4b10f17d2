"""Token sequence recompression (Jeż, 2016) and content-based anchor selection for windows.

Each round has two steps. Run compression replaces each run of equal symbols with one symbol. Pair
compression partitions the symbols into left and right sets and merges each adjacent left-right
pair. A symbol's ID is a hash of its content, and its side is a hash of its ID and the round number.
All tasks therefore build parts of one global grammar without sharing a dictionary.

Each symbol records its context: the range of tokens inspected to produce it. A symbol whose context
lies inside a window appears in every occurrence of that window, regardless of surrounding tokens.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from ordermill.llm.arrays import find_run_starts, mix64

# Phrases of this many tokens are selective enough; longer ones would only fit in fewer windows.
_MIN_DISTINCTIVE_TOKENS = 6
_OUT_OF_BOUNDS = 2**29
_RUN_FLAG = np.uint64(2**63)
_NAME_BITS, _SLACK_BITS, _PLACE_BITS = 34, 6, 20


class Level(NamedTuple):
    """One grammar level: symbol IDs (``names``), token offsets, token lengths and context ranges."""

    names: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


def iter_levels(tokens: np.ndarray, width: int) -> Iterator[Level]:
    """Yield the token level, then each compressed level, while any context fits in ``width``."""
    positions = np.arange(len(tokens), dtype=np.int32)
    level = Level(tokens, positions, np.ones_like(positions), positions, positions + 1)
    for round_number in count(1):
        if not (level.context_ends - level.context_starts <= width).any():
            return
        yield level
        level = _compress_pairs(_compress_runs(level), round_number)


def compute_window_anchors(
    tokens: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of the anchor phrase for each window of ``width`` tokens.

    A phrase is two adjacent symbols of a level whose contexts lie inside the window. Phrases are
    ranked by length (capped), then by the number of windows containing them, then by hash.
    """
    if width == 1:
        return tokens, np.arange(len(tokens))
    hashes, starts, lengths, earliest, latest = map(
        np.concatenate, zip(*_iter_phrases(tokens, width))
    )
    if len(hashes) > 2**_PLACE_BITS:
        raise ValueError("too many tokens to anchor at once")

    score = np.minimum(lengths, _MIN_DISTINCTIVE_TOKENS).astype(np.int64) << _SLACK_BITS
    score = (score | np.minimum(latest - earliest, 2**_SLACK_BITS - 1)) << _NAME_BITS
    score = (
        score | (hashes >> np.uint64(64 - _NAME_BITS)).view(np.int64)
    ) << _PLACE_BITS
    n_windows = len(tokens) - width + 1
    earliest = np.maximum(earliest, 0)
    latest = np.minimum(latest, n_windows - 1)
    best = _max_over_covering_ranges(
        score | np.arange(len(score)), earliest, latest, n_windows
    )
    best_idx = best & (2**_PLACE_BITS - 1)
    return hashes[best_idx], starts[best_idx]


def _iter_phrases(tokens: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each level's phrase hashes, starts, lengths, and first and last containing windows."""
    for level in iter_levels(tokens, width):
        earliest = level.context_ends[1:] - width
        latest = level.context_starts[:-1]
        left = np.flatnonzero(earliest <= latest)
        hashes = _hash_pairs(level.names[left], level.names[left + 1])
        lengths = level.lengths[left] + level.lengths[left + 1]
        yield hashes, level.starts[left], lengths, earliest[left], latest[left]


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(mix64(left) + right)


def _compress_runs(level: Level) -> Level:
    first = find_run_starts(level.names)
    run_lengths = np.diff(first, append=len(level.names))
    ids = level.names[first]
    long_runs = np.flatnonzero(run_lengths > 1)
    ids[long_runs] = _hash_pairs(
        ids[long_runs], run_lengths[long_runs].view(np.uint64) | _RUN_FLAG
    )
    # The context includes the symbols on both sides, since they determine the run's boundaries.
    return _build_next_level(
        level, ids, first, seen_from=first - 1, seen_to=first + run_lengths
    )


def _compress_pairs(level: Level, round_number: int) -> Level:
    is_left = mix64(level.names + np.uint64(round_number)).view(np.int64) < 0
    is_pair_start = is_left & ~np.append(is_left[1:], True)
    first = np.flatnonzero(~np.roll(is_pair_start, 1))
    ids = level.names[first]
    pairs = np.flatnonzero(is_pair_start[first])
    ids[pairs] = _hash_pairs(ids[pairs], level.names[first[pairs] + 1])
    # A left symbol always depends on the next symbol; an unpaired right symbol on the previous one.
    last_seen = first + is_left[first]
    return _build_next_level(
        level, ids, first, seen_from=last_seen - 1, seen_to=last_seen
    )


def _build_next_level(
    level: Level,
    ids: np.ndarray,
    first: np.ndarray,
    seen_from: np.ndarray,
    seen_to: np.ndarray,
) -> Level:
    """Build the next level, whose symbols start at the indices ``first`` of ``level``.

    Each new context spans those of the old symbols ``seen_from`` through ``seen_to``, inclusive.
    """
    starts = level.starts[first]
    lengths = np.diff(starts, append=level.starts[-1] + level.lengths[-1])
    context_starts = np.append(level.context_starts, np.int32(-_OUT_OF_BOUNDS))[
        seen_from
    ]
    context_ends = np.append(level.context_ends, np.int32(_OUT_OF_BOUNDS))[seen_to]
    return Level(ids, starts, lengths, context_starts, context_ends)


def _max_over_covering_ranges(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, n: int
) -> np.ndarray:
    """Return the maximum value among the inclusive ranges covering each of ``n`` positions.

    Works like a reverse sparse table: each range is the union of two power-of-two blocks, and
    maxima propagate from each block to its halves.
    """
    powers = np.frexp(high - low + 1)[1] - 1
    maxima = np.zeros(n, np.int64)
    for power in range(int(powers.max()), -1, -1):
        size = 2**power
        indices = np.flatnonzero(powers == power)
        maxima[size:] = np.maximum(maxima[size:], maxima[:-size])
        np.maximum.at(maxima, low[indices].astype(np.int64), values[indices])
        np.maximum.at(
            maxima, high[indices].astype(np.int64) - size + 1, values[indices]
        )
    return maxima
