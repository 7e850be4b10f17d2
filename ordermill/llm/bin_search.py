"""Bin packing for one pool of items: best-fit decreasing, then exchange-based local search."""

from bisect import bisect_left, insort

import numpy as np

_NO_ITEM = -1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin it fits in. Return a bin id per item."""
    bins = np.empty(len(lengths), np.int64)
    open_bins = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        idx = bisect_left(open_bins, (length, 0))
        if idx < len(open_bins):
            free_space, bin_id = open_bins.pop(idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_by_exchanges(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Exchange items between underfull bins to increase the sum of squared bin loads.

    This objective favors moving load from emptier bins to fuller ones, which concentrates free
    space in a few bins until they are empty. An exchange moves one or two items to another bin and
    at most one item back. Each sweep applies the best exchanges for every underfull bin, least
    loaded first. The search stops when a sweep changes nothing, which is guaranteed because the
    objective is bounded. Returns the new bin id of each item. The number of bins never increases.
    """
    search = _LocalSearch(lengths, bins, capacity)
    while search.sweep():
        pass
    return search.bins


class _LocalSearch:
    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int):
        self.bins = bins.copy()
        self._lengths = lengths
        self._capacity = capacity
        self._fills = np.bincount(bins, lengths).astype(np.int64)
        self._contents: list[list[int]] = [[] for _ in self._fills]
        for item, bin_id in enumerate(bins.tolist()):
            self._contents[bin_id].append(item)

    def sweep(self) -> bool:
        """Apply improving exchanges to each underfull bin. Return whether any item moved."""
        underfull = np.flatnonzero((self._fills > 0) & (self._fills < self._capacity))
        movable = np.flatnonzero(self._fills[self.bins] < self._capacity)
        # Candidates to swap back: every movable item, plus a no-item option for each bin.
        swap_items = np.append(movable, np.full(len(underfull), _NO_ITEM))
        swap_lengths = np.append(
            self._lengths[movable], np.zeros(len(underfull), np.int64)
        )

        changed = False
        for source in underfull[
            np.argsort(self._fills[underfull], kind="stable")
        ].tolist():
            while 0 < self._fills[source] < self._capacity:
                candidates, best_fit = self._offers(source)
                targets = np.append(self.bins[movable], underfull)
                loads = self._fills[targets]
                move_lengths = best_fit[self._capacity - loads + swap_lengths]
                delta = np.maximum(move_lengths - swap_lengths, 0)
                gains = (
                    delta * (loads + delta - self._fills[source]) * (targets != source)
                )
                best = gains.argmax()
                if gains[best] <= 0:
                    break
                for item in candidates[move_lengths[best]]:
                    self._move(item, targets[best])
                if swap_items[best] != _NO_ITEM:
                    self._move(swap_items[best], source)
                changed = True
        return changed

    def _offers(self, source: int) -> tuple[dict[int, tuple[int, ...]], np.ndarray]:
        """Return one or two items per total length, and the largest total fitting each gap size."""
        by_length: dict[int, list[int]] = {}
        for item in self._contents[source]:
            by_length.setdefault(int(self._lengths[item]), []).append(item)
        candidates = {
            a + b: (items_a[0], items_b[-1])
            for a, items_a in by_length.items()
            for b, items_b in by_length.items()
            if a <= b and items_a[0] != items_b[-1]
        }
        candidates.update({length: (items[0],) for length, items in by_length.items()})
        best_fit = np.zeros(self._capacity + 1, np.int64)
        for total in sorted(candidates):
            best_fit[total:] = total
        return candidates, best_fit

    def _move(self, item: int, target: int) -> None:
        source = self.bins[item]
        self._contents[source].remove(item)
        self._contents[target].append(item)
        self._fills[source] -= self._lengths[item]
        self._fills[target] += self._lengths[item]
        self.bins[item] = target
