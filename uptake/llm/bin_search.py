"""Bin packing within one task: best fit decreasing, improved by a swap-based local search.

Two underfull bins swap items one-for-one, two-for-one or one-for-none whenever that increases the
sum of their squared loads. This shifts load from lighter to fuller bins until some are empty.
See Loh, Golden and Wasil, "Solving the one-dimensional bin packing problem with a weight annealing
heuristic" (2008), for these neighbourhoods.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import numpy as np

from uptake.llm.texts import concat_ranges

# Sentinel for an empty slot in a swap candidate. It has size 0 and belongs to every bin.
_NO_ITEM = -1


def pack_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, numbered consecutively from 0. Sizes must be 1..``capacity``."""
    bins = SwapSearch(sizes, best_fit_decreasing(sizes, capacity), capacity).run()
    return np.unique(bins, return_inverse=True)[1]


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, largest first, to the bin with the least free space that still fits it."""
    bins, n_bins = np.zeros(len(sizes), np.int64), 0
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if (idx := bisect_left(free_spaces, size)) == len(free_spaces):
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        else:
            bin_id = bins_by_free_space[free_space := free_spaces[idx]].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
        bins[item] = bin_id
    return bins


class SwapSearch:
    """Local search that runs until no swap improves the packing or the lower bound is reached."""

    def __init__(self, sizes: np.ndarray, bins: np.ndarray, capacity: int) -> None:
        self._capacity = capacity
        self._sizes = np.append(sizes, 0)
        self._bins = np.append(bins, _NO_ITEM)
        self._fills = np.bincount(bins, weights=sizes).astype(np.int64)
        self._items = [[] for _ in self._fills]
        for item, bin_id in enumerate(bins.tolist()):
            self._items[bin_id].append(item)
        self._least_bins = max(
            -(-sizes.sum() // capacity), np.count_nonzero(2 * sizes > capacity)
        )

    def run(self) -> np.ndarray:
        """Return each item's bin id. Terminates because every swap increases a bounded integer."""
        while np.count_nonzero(self._fills) > self._least_bins and self._sweep():
            pass
        return self._bins[:-1]

    def _sweep(self) -> bool:
        """Apply each underfull bin's best swap, fullest first. Return whether any was applied."""
        underfull = np.flatnonzero((self._fills > 0) & (self._fills < self._capacity))
        underfull = underfull[
            np.argsort(-self._fills[underfull], kind="stable")
        ].tolist()
        candidates_per_bin = [np.array(self._offers(bin_id)) for bin_id in underfull]
        candidates = np.concatenate(candidates_per_bin)
        total_sizes = self._sizes[candidates[:, 1:]].sum(axis=1)
        order = np.argsort(total_sizes, kind="stable")
        sorted_candidates = np.vstack([total_sizes[order], candidates[order].T])
        return any(
            [
                self._exchange(outgoing, sorted_candidates)
                for outgoing in candidates_per_bin
            ]
        )

    def _offers(self, bin_id: int) -> list[tuple[int, int, int]]:
        """List ``(bin, item, item)`` swap candidates, one per item count (0-2) and total size."""
        by_size = defaultdict(list)
        for item in self._items[bin_id]:
            by_size[self._sizes.item(item)].append(item)
        representatives = [
            (size, item) for size, items in by_size.items() for item in items[:2]
        ]
        pairs = {
            a + b: (bin_id, i, j) for (a, i), (b, j) in combinations(representatives, 2)
        }
        singles = [(bin_id, items[0], _NO_ITEM) for items in by_size.values()]
        return [(bin_id, _NO_ITEM, _NO_ITEM), *singles, *pairs.values()]

    def _exchange(self, outgoing: np.ndarray, candidates: np.ndarray) -> bool:
        """Swap an outgoing candidate for a larger one, maximising the gain in squared loads."""
        bin_id = outgoing[0, 0]
        load = self._fills[bin_id]
        out_sizes = self._sizes[outgoing[:, 1:]].sum(axis=1)
        starts = candidates[0].searchsorted(out_sizes, "right")
        counts = (
            candidates[0].searchsorted(out_sizes + self._capacity - load, "right")
            - starts
        )
        if not load or not counts.any():
            return False
        in_sizes, other_bins, first, second = candidates[
            :, concat_ranges(starts, counts)
        ]
        out_idx = np.repeat(np.arange(len(outgoing)), counts)
        in_bin = self._holds(bin_id, outgoing[:, 1]) & self._holds(
            bin_id, outgoing[:, 2]
        )
        valid = (
            in_bin[out_idx]
            & self._holds(other_bins, first)
            & self._holds(other_bins, second)
        )
        valid &= (other_bins != bin_id) & (
            (second == _NO_ITEM) | (outgoing[out_idx, 2] == _NO_ITEM)
        )
        delta = in_sizes - out_sizes[out_idx]
        half_gain = np.where(valid, delta * (load + delta - self._fills[other_bins]), 0)
        if half_gain[best := half_gain.argmax()] <= 0:
            return False
        self._move(outgoing[out_idx[best], 1:].tolist(), bin_id, other_bins[best])
        self._move([first.item(best), second.item(best)], other_bins[best], bin_id)
        return True

    def _holds(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Check that items are still in ``bins``; they may have moved since the sweep started."""
        return (items == _NO_ITEM) | (self._bins[items] == bins)

    def _move(self, items: list[int], source: int, target: int) -> None:
        for item in items:
            if item != _NO_ITEM:
                self._items[source].remove(item)
                self._items[target].append(item)
                self._bins[item] = target
                self._fills[source] -= self._sizes[item]
                self._fills[target] += self._sizes[item]
