"""A 64-bit covering code: the Hamming code of length 63 plus one unconstrained bit.

The syndrome of a word is the XOR of the positions of its set bits. Words with syndrome 0 are the
codewords, called anchors. Flipping the bit indexed by the syndrome decodes any other word to its
nearest anchor, so the covering radius is 1 and exactly 64 words decode to each anchor.
"""

from collections.abc import Iterable
from functools import cache, reduce
from itertools import combinations
from operator import xor

import numpy as np

COVERING_RADIUS = 1

_BITS = 64
_PARITY_CHECKS = [
    np.uint64(sum(1 << position for position in range(_BITS) if position >> i & 1))
    for i in range(6)
]


def compute_parities(words: np.ndarray, masks: Iterable[np.uint64]) -> np.ndarray:
    """Apply a linear map to unsigned words: output bit ``i`` is the parity under mask ``i``."""
    bits = ((np.bitwise_count(words & mask) & 1).astype(np.int32) for mask in masks)
    return sum(bit << i for i, bit in enumerate(bits))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the syndrome (0 to 63) of each unsigned word."""
    return compute_parities(words, _PARITY_CHECKS)


@cache
def anchor_offsets(reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the XOR masks that map a word to the anchors within Hamming distance ``reach``.

    Returns ``masks`` and ``bounds``. The masks for a word with syndrome ``s`` are
    ``masks[bounds[s]:bounds[s + 1]]``, and the first one gives its nearest anchor.
    """
    by_syndrome = [[] for _ in range(_BITS)]
    for weight in range(reach + 1):
        for positions in combinations(range(_BITS), weight):
            by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    masks = np.array([mask for group in by_syndrome for mask in group], np.uint64)
    return masks, np.cumsum([0, *map(len, by_syndrome)])
