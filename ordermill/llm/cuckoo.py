"""A cuckoo filter (Fan et al., 2014): approximate set membership with support for deletion."""

from collections.abc import Iterable

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_LOAD_FACTOR = 0.85
_MAX_KICKS = 500
# An odd multiplier that spreads the 16-bit tags over all buckets.
_TAG_HASH_MULTIPLIER = 0x5BD1E995


class FilterFullError(Exception):
    """An insert found no free slot. The filter may have lost another key and must be rebuilt."""


class CuckooFilter:
    """Stores a 16-bit tag (fingerprint) of each key in one of two buckets. Keys are 64-bit hashes.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Only remove
    keys that were inserted, otherwise another key with the same tag could be lost. The filter is
    mutable if ``content`` is a ``bytearray``.
    """

    def __init__(self, content: bytes | bytearray):
        self._buckets = np.frombuffer(content, "<u2").reshape(-1, _SLOTS_PER_BUCKET)

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build the smallest filter that holds ``keys``."""
        n_buckets = 1
        while True:
            if len(keys) <= _MAX_LOAD_FACTOR * _SLOTS_PER_BUCKET * n_buckets:
                cuckoo_filter = cls(bytearray(2 * _SLOTS_PER_BUCKET * n_buckets))
                try:
                    cuckoo_filter.insert(keys)
                    return cuckoo_filter
                except FilterFullError:
                    pass
            n_buckets *= 2

    def to_bytes(self) -> bytes:
        """Serialize the filter to bytes that the constructor accepts."""
        return self._buckets.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        tags, primary, alternate = self._addresses(keys)
        tags = tags.astype(np.uint16)[:, None]
        return (
            (self._buckets[primary] == tags) | (self._buckets[alternate] == tags)
        ).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys, relocating existing tags as needed. Keys must not already be in the set."""
        for tag, primary, alternate in self._each_address(keys):
            if not self._replace(primary, 0, tag):
                self._push_into(alternate, tag)

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously inserted keys."""
        for tag, primary, alternate in self._each_address(keys):
            if not (self._replace(primary, tag, 0) or self._replace(alternate, tag, 0)):
                raise KeyError("a key to remove is not in the filter")

    def _push_into(self, bucket: int, tag: int) -> None:
        for kick in range(_MAX_KICKS):
            if self._replace(bucket, 0, tag):
                return
            slot = (tag + kick) % _SLOTS_PER_BUCKET
            self._buckets[bucket, slot], tag = tag, int(self._buckets[bucket, slot])
            bucket = self._other_bucket(bucket, tag)
        raise FilterFullError

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old_tag in slots:
            self._buckets[bucket, slots.index(old_tag)] = new_tag
        return old_tag in slots

    def _addresses(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Tag 0 is reserved for empty slots.
        tags = np.maximum((keys >> 48) & 0xFFFF, 1)
        primary = keys & (len(self._buckets) - 1)
        return tags, primary, self._other_bucket(primary, tags)

    def _each_address(self, keys: np.ndarray) -> Iterable[tuple[int, int, int]]:
        return zip(*(array.tolist() for array in self._addresses(keys)))

    def _other_bucket(self, bucket, tag):
        return (bucket ^ (tag * _TAG_HASH_MULTIPLIER >> 8)) & (len(self._buckets) - 1)
