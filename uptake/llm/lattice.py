"""Batched subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from uptake.llm.texts import byte_view, concat_ranges, run_starts


class PieceTrie:
    """Trie that matches all pieces at every position. Pieces must include all 256 single bytes."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        nodes, transitions = {b"": 0}, []
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in nodes:
                    transitions.append(
                        nodes[piece[: length - 1]] << 9 | piece[length - 1]
                    )
                    nodes[piece[:length]] = len(transitions)
        self._steps = pd.Index(transitions, dtype=np.int64)
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self._apart = np.ones(2**16, bool)
        self._apart[
            [a << 8 | b for piece in pieces for a, b in zip(piece, piece[1:])]
        ] = False

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that do not occur in any piece."""
        return self._apart[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each match's start, end and piece id, given bytes with 256 ending each word."""
        results, length = [], 0
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(starts):
            nodes = self._steps.get_indexer(nodes << 9 | symbols[starts + length]) + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            match_starts = starts[piece_ids >= 0]
            results.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """Segmentation lattice with a node per byte boundary of each word and an edge per piece match.

    Log probabilities have one row per piece and one column per model. Computation is vectorised
    across words, one byte position at a time.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = byte_view(words)
        lengths = np.diff(offsets)
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + lengths
        self._word = np.repeat(np.arange(len(words)), lengths + 1)
        self._depth = concat_ranges(np.zeros_like(lengths), lengths + 1)
        symbols = np.insert(data.astype(np.int16), offsets[1:], 256)
        self._starts, self._ends, self._pieces = trie.matches(symbols)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalised over all segmentations."""
        return self._sum_paths(self._starts, self._ends, self._depth, log_probs)[
            self._last
        ]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return expected piece counts under one model, given word frequencies in ``weights``."""
        column = log_probs[:, None]
        height = self._depth.max() - self._depth
        forward = self._sum_paths(self._starts, self._ends, self._depth, column)[:, 0]
        backward = self._sum_paths(self._ends, self._starts, height, column)[:, 0]
        word_idx = self._word[self._starts]
        edge_log_probs = (
            forward[self._starts] + log_probs[self._pieces] + backward[self._ends]
        )
        posteriors = np.exp(edge_log_probs - forward[self._last][word_idx])
        return np.bincount(self._pieces, posteriors * weights[word_idx], len(log_probs))

    def _sum_paths(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        levels: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm, summing incoming edges in ascending order of node level."""
        order = np.argsort(levels[targets] * len(levels) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        first_edges = run_starts(targets)
        nodes = targets[first_edges]
        edge_offsets = np.append(first_edges, len(targets))
        level_offsets = np.append(run_starts(levels[nodes]), len(nodes)).tolist()

        totals = np.zeros((len(levels), log_probs.shape[1]))
        for low, high in zip(level_offsets, level_offsets[1:]):
            edges = slice(edge_offsets[low], edge_offsets[high])
            scores = totals.take(sources[edges], axis=0) + log_probs.take(
                piece_ids[edges], axis=0
            )
            segment_starts = edge_offsets[low:high] - edges.start
            totals[nodes[low:high]] = np.logaddexp.reduceat(scores, segment_starts)
        return totals
