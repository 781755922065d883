"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the top layer down, so layer ``l`` contains the first ``sizes[l]`` nodes and
node 0 is the entry point. Each layer is a matrix of neighbour ids, padded with -1, and all layers
are views of one flat array. Searches are vectorized with one NumPy row per query, and nodes are
inserted in batches that are small relative to the current graph.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from uptake.llm.texts import lengths_to_offsets, concat_ranges

SEARCHES_PER_BATCH = 256
_NO_NODE = -1


@dataclass(frozen=True)
class Graph:
    """HNSW graph of unit ``vectors`` with up to ``degree`` neighbours each, doubled in layer 0."""

    vectors: np.ndarray
    sizes: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from randomly ordered vectors. Layers shrink by a factor of ``degree``."""
        sizes = [len(vectors)]
        while sizes[-1] >= degree:
            sizes.append(sizes[-1] // degree)
        neighbours = np.full(degree * (sizes[0] + sum(sizes)), _NO_NODE, np.int32)
        graph = cls(vectors, np.array(sizes, np.int32), neighbours, degree)
        n_inserted = 1
        while n_inserted < len(vectors):
            batch_end = min(
                len(vectors), n_inserted + min(SEARCHES_PER_BATCH, 1 + n_inserted // 4)
            )
            graph._insert(np.arange(n_inserted, batch_end), beam)
            n_inserted = batch_end
        return graph

    @cached_property
    def layers(self) -> list[np.ndarray]:
        """The neighbour matrix of each layer, starting with layer 0."""
        slot_counts = self.sizes.astype(np.int64) * self.degree
        slot_counts[0] *= 2
        flat_layers = np.split(self.neighbours, lengths_to_offsets(slot_counts)[1:-1])
        return [layer.reshape(size, -1) for layer, size in zip(flat_layers, self.sizes)]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` approximate nearest neighbours per unit query, padded with -1."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.sizes))):
            nearest = self._search_layer(queries, nearest, level, 1 if level else beam)
        return nearest

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        nearest = np.zeros((len(nodes), 1), np.int32)
        for level in reversed(range(len(self.sizes))):
            layer_nodes = nodes[nodes < self.sizes[level]]
            beam_width = beam if len(layer_nodes) else 1
            nearest = self._search_layer(
                self.vectors[nodes], nearest, level, beam_width
            )
            if len(layer_nodes):
                # Nodes in the same batch are not in the graph yet, so compare them directly.
                similarities = self.vectors[layer_nodes] @ self.vectors[layer_nodes].T
                batch_neighbours = layer_nodes[
                    np.argsort(-similarities, axis=1)[:, : self.degree]
                ]
                batch_neighbours[batch_neighbours == layer_nodes[:, None]] = _NO_NODE
                self._link(
                    layer_nodes,
                    np.hstack([nearest[: len(layer_nodes)], batch_neighbours]),
                    self.layers[level],
                )

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam: int
    ) -> np.ndarray:
        """Run beam search on one layer, expanding the nearest unexpanded node until none remain."""
        layer = self.layers[level]
        beam = max(min(beam, len(layer)), entry_points.shape[1])
        result = np.full((len(queries), beam), _NO_NODE, np.int32)
        result[:, : entry_points.shape[1]] = entry_points
        # The padding sentinel (-1) indexes the extra last column, which is marked visited up front.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        rows = np.arange(len(queries))[:, None]
        visited[rows, result] = visited[:, _NO_NODE] = True
        keys = np.sort(
            _encode_beam_keys(self._similarities(queries, result), result), axis=1
        )
        while len(rows):
            is_unexpanded = keys & 1
            nearest = is_unexpanded.argmax(axis=1)[:, None]
            is_active = np.take_along_axis(is_unexpanded, nearest, 1)[:, 0] == 1
            if not is_active.all():
                result[rows[~is_active, 0]] = _decode_beam_nodes(keys[~is_active])
                rows = rows[is_active]
                keys = keys[is_active]
                nearest = nearest[is_active]
            current_keys = np.take_along_axis(keys, nearest, 1)
            np.put_along_axis(keys, nearest, current_keys - 1, 1)
            neighbours = layer[_decode_beam_nodes(current_keys[:, 0])]
            neighbours[visited[rows, neighbours]] = _NO_NODE
            visited[rows, neighbours] = True
            neighbour_keys = _encode_beam_keys(
                self._similarities(queries[rows[:, 0]], neighbours), neighbours
            )
            keys = np.sort(np.hstack([keys, neighbour_keys]), axis=1)[:, :beam]
        return result

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, dot_products)

    def _link(
        self, nodes: np.ndarray, candidates: np.ndarray, layer: np.ndarray
    ) -> None:
        """Connect new nodes to neighbours and add reverse edges, pruning to the maximum degree."""
        selected = self._select(nodes, candidates, self.degree)
        layer[nodes, : selected.shape[1]] = selected
        rows, columns = np.nonzero(selected != _NO_NODE)
        order = np.argsort(selected[rows, columns], kind="stable")
        targets = selected[rows, columns][order]
        sources = nodes[rows][order]
        in_degrees = np.unique(targets, return_counts=True)[1]
        # Process nodes with high in-degree over several rounds to bound the array width.
        rounds, slots = np.divmod(
            concat_ranges(np.zeros_like(in_degrees), in_degrees), self.degree
        )
        for in_round in (rounds == round_index for round_index in np.unique(rounds)):
            round_targets, target_rows = np.unique(
                targets[in_round], return_inverse=True
            )
            reverse_edges = np.full(
                (len(round_targets), slots[in_round].max() + 1), _NO_NODE, np.int32
            )
            reverse_edges[target_rows, slots[in_round]] = sources[in_round]
            reverse_edges[
                (reverse_edges[:, :, None] == layer[round_targets, None, :]).any(axis=2)
            ] = _NO_NODE
            merged = -np.sort(-np.hstack([layer[round_targets], reverse_edges]))
            max_degree = layer.shape[1]
            if (needs_pruning := merged[:, max_degree] != _NO_NODE).any():
                merged[needs_pruning, :max_degree] = self._select(
                    round_targets[needs_pruning], merged[needs_pruning], max_degree
                )
            layer[round_targets] = merged[:, :max_degree]

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW heuristic.

        Prefer candidates closer to the node than to any already selected neighbour, then fill the
        remaining slots with the nearest pruned candidates.
        """
        similarities = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-similarities, axis=1, kind="stable")
        candidates, similarities = (
            np.take_along_axis(array, order, 1) for array in (candidates, similarities)
        )
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        is_pruned = candidates == _NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        selected_indices = np.argsort(is_pruned, axis=1, kind="stable")[
            :, :max_neighbours
        ]
        return np.take_along_axis(candidates, selected_indices, 1)


def _encode_beam_keys(similarities: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack the distance, node id and unexpanded flag into one integer that sorts nearest first.

    This works because the bit patterns of positive floats sort in the same order as their values.
    """
    distances = np.maximum(1 - similarities, 0).astype(np.float32).view(np.int32)
    return distances.astype(np.int64) << 32 | (nodes + 1) << 1 | (nodes != _NO_NODE)


def _decode_beam_nodes(keys: np.ndarray) -> np.ndarray:
    return ((keys & 0xFFFFFFFF) >> 1) - 1
