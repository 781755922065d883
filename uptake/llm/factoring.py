"""Greedy relative Lempel-Ziv factorisation of a document against indexed reference blocks."""

from bisect import bisect_left

import numpy as np

from uptake.llm.texts import concat_ranges

# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    result = values * _MIX_MULTIPLIERS[0]
    result ^= result >> 29
    result *= _MIX_MULTIPLIERS[1]
    result ^= result >> 32
    return result


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` codes to 64 bits by doubling the covered width."""
    hashes, covered = codes, 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return hashes


class ReferenceIndex:
    """Suffix index over reference blocks, keyed by the hash of each suffix's first window.

    Documents and blocks are ranges in the same array of word ``codes``, whose window hashes are
    ``hashes``. Block ``i`` spans ``block_offsets[i]`` to ``block_offsets[i + 1]``.
    """

    def __init__(
        self,
        codes: np.ndarray,
        hashes: np.ndarray,
        block_offsets: np.ndarray,
        window: int,
    ):
        window_counts = np.maximum(np.diff(block_offsets) - window + 1, 0)
        positions = concat_ranges(block_offsets[:-1], window_counts)
        order = np.argsort(hashes[positions])
        self._codes = codes
        self._hashes = hashes
        self._window = window
        self._positions = positions[order]
        self._ends = np.repeat(block_offsets[1:], window_counts)[order]
        self._index = hashes[self._positions]
        self._suffixes = {}
        self._longest_block = int(window_counts.max()) + window - 1

    def duplicate_spans(self, doc_start: int, doc_end: int) -> list[tuple[int, int]]:
        """Return the document's maximal word spans covered by factors at least one window long."""
        hashes = self._hashes[doc_start : max(doc_start, doc_end - self._window + 1)]
        low = self._index.searchsorted(hashes, "left")
        high = self._index.searchsorted(hashes, "right")
        # A factor starting at a position with no hash match is shorter than a window.
        starts = np.flatnonzero(high > low) + doc_start

        def get_factor_length(start: int) -> int:
            return self._longest_match(
                start, doc_end, low[start - doc_start], high[start - doc_start]
            )

        spans, next_idx = [], 0
        while next_idx < len(starts):
            start = int(starts[next_idx])
            end = start + get_factor_length(start)
            next_idx = next_idx + 1
            if end - start < self._window:
                continue
            # The next factor starts at the boundary. If it is too short, a window overlapping the
            # boundary may still be a duplicate; the last such window extends the span furthest.
            while (stop_idx := int(starts.searchsorted(end, "right"))) > next_idx:
                candidates = starts[next_idx:stop_idx]
                next_idx = stop_idx
                for candidate in candidates[candidates > end - self._window][
                    ::-1
                ].tolist():
                    if (length := get_factor_length(candidate)) >= self._window:
                        end = candidate + length
                        break
            spans.append((start, end))
        return spans

    def _longest_match(self, start: int, stop: int, low: int, high: int) -> int:
        """Return the longest common prefix length of the words at ``start`` and an indexed suffix.

        In sorted order, the best match is adjacent to the query's insertion point.
        """
        query = self._codes[start : min(stop, start + self._longest_block)]
        suffixes = self._sorted(low, high)
        insert_idx = bisect_left(suffixes, query.tobytes())
        longest = 0
        for suffix in suffixes[max(insert_idx - 1, 0) : insert_idx + 1]:
            candidate = np.frombuffer(suffix, query.dtype)[: len(query)]
            mismatches = candidate != query[: len(candidate)]
            longest = max(
                longest,
                int(mismatches.argmax()) if mismatches.any() else len(candidate),
            )
        return longest

    def _sorted(self, low: int, high: int) -> list[bytes]:
        """Return the block suffixes that share a hash, sorting and caching them on first use."""
        if low not in self._suffixes:
            spans = zip(
                self._positions[low:high].tolist(), self._ends[low:high].tolist()
            )
            self._suffixes[low] = sorted(
                self._codes[start:end].tobytes() for start, end in spans
            )
        return self._suffixes[low]
