"""Per-shard hierarchical navigable small-world graph (Malkov and Yashunin) for inner-product search.

Nodes are numbered in random order and each layer holds a prefix of them, so a layer is just an
array with a fixed number of neighbour slots per node. Searches are batched so that NumPy can
vectorize them. For the same reason, nodes are inserted in batches, kept small relative to the graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from eventstate.llm.workers import lengths_to_offsets

NO_NODE = -1
BATCH_SIZE = 256
_UPPER_LAYER_BEAM_WIDTH = 4
_EXPANSIONS_PER_STEP = 8


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph stored as one adjacency array per layer.

    ``layers[0]`` holds all nodes with ``2 * degree`` slots each; upper layers have ``degree`` slots.
    """

    vectors: np.ndarray
    degree: int
    layers: list[np.ndarray]

    @classmethod
    def unlinked(cls, vectors: np.ndarray, degree: int) -> HnswGraph:
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while num_nodes := len(layers[-1]) // degree:
            layers.append(np.full((num_nodes, degree), NO_NODE, np.int32))
        return cls(vectors, degree, layers)

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        graph, num_inserted = cls.unlinked(vectors, degree), 1
        while num_inserted < len(vectors):
            # A batch never crosses a layer boundary, so all its nodes share the same top layer.
            layer_end = min(
                len(layer) for layer in graph.layers if len(layer) > num_inserted
            )
            nodes = np.arange(
                num_inserted,
                min(num_inserted + min(num_inserted // 8 + 1, BATCH_SIZE), layer_end),
            )
            graph._insert(nodes, beam_width)
            num_inserted += len(nodes)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, degree: int, neighbours: np.ndarray
    ) -> HnswGraph:
        graph = cls.unlinked(vectors, degree)
        for layer, slots in zip(graph.layers, graph._slots()[1], strict=True):
            layer[:] = neighbours[slots]
        return graph

    def to_flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node offsets and a flat neighbour array, ordered by node, then layer from 0."""
        offsets, slots_by_layer = self._slots()
        neighbours = np.empty(offsets[-1], np.int32)
        for layer, slots in zip(self.layers, slots_by_layer, strict=True):
            neighbours[slots] = layer
        return offsets, neighbours

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``beam_width`` nodes found for each query and their scores, best first."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points, _ = self._search_layer(
                layer, queries, entry_points, _UPPER_LAYER_BEAM_WIDTH
            )
        return self._search_layer(self.layers[0], queries, entry_points, beam_width)

    def _slots(self) -> tuple[np.ndarray, list[np.ndarray]]:
        slot_counts = np.zeros(len(self.vectors), np.int64)
        for layer in self.layers:
            slot_counts[: len(layer)] += layer.shape[1]
        node_offsets = lengths_to_offsets(slot_counts)
        layer_offsets = lengths_to_offsets([layer.shape[1] for layer in self.layers])
        return node_offsets, [
            node_offsets[: len(layer), None] + layer_offset + np.arange(layer.shape[1])
            for layer, layer_offset in zip(self.layers, layer_offsets, strict=False)
        ]

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer, expanding each query's best unexpanded nodes until none remain."""
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True

        def visit(active_queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            """Score each query's unvisited nodes and mark them visited; others score ``-inf``."""
            rows, columns = np.nonzero(~visited[active_queries[:, None], nodes])
            query_ids = active_queries[rows]
            new_nodes = nodes[rows, columns]
            visited[query_ids, new_nodes] = True
            scores = np.full(nodes.shape, -np.inf)
            scores[rows, columns] = np.einsum(
                "ij,ij->i", queries[query_ids], self.vectors[new_nodes]
            )
            return scores

        # Seed the beam with arbitrary nodes so it stays full even if few nodes are reachable.
        active_queries, beam_width = np.arange(len(queries)), min(
            beam_width, len(layer)
        )
        nodes = np.tile(np.arange(beam_width, dtype=np.int32), (len(queries), 1))
        scores = visit(active_queries, nodes)
        is_unexpanded = np.ones(nodes.shape, bool)
        candidates = [entry_points]
        while len(active_queries):
            candidate_scores = np.hstack(
                [visit(active_queries, batch) for batch in candidates]
            )
            merged_scores = np.hstack([scores[active_queries], candidate_scores])
            rows = np.arange(len(active_queries))[:, None]
            top_k = rows, np.argsort(-merged_scores, axis=1)[:, :beam_width]
            nodes[active_queries] = np.hstack([nodes[active_queries], *candidates])[
                top_k
            ]
            is_unexpanded[active_queries] = np.hstack(
                [is_unexpanded[active_queries], candidate_scores > -np.inf]
            )[top_k]
            scores[active_queries] = merged_scores[top_k]
            active_queries, candidates = (
                active_queries[is_unexpanded[active_queries].any(axis=1)],
                [],
            )
            for _ in range(min(_EXPANSIONS_PER_STEP, beam_width)):
                next_best = active_queries, is_unexpanded[active_queries].argmax(axis=1)
                is_unexpanded[next_best] = False
                candidates.append(layer[nodes[next_best]])
        return nodes, scores

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        nearest = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            is_in_layer = nodes[0] < len(layer)
            width = beam_width if is_in_layer else _UPPER_LAYER_BEAM_WIDTH
            nearest, _ = self._search_layer(
                layer[: nodes[0]], self.vectors[nodes], nearest, width
            )
            if is_in_layer:
                neighbours = self._diverse(nodes, nearest, self.degree)
                layer[nodes, : neighbours.shape[1]] = neighbours
                self._link_back(
                    layer, np.repeat(nodes, neighbours.shape[1]), neighbours.ravel()
                )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, and prune neighbour lists that overflow."""
        order = np.argsort(targets, kind="stable")
        nodes, group_starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        columns = np.arange(len(order)) - group_starts[rows]
        incoming = np.full((len(nodes), columns.max() + 1), NO_NODE, np.int32)
        incoming[rows, columns] = sources[order]
        merged = -np.sort(-np.hstack([layer[nodes], incoming]))
        max_neighbours = layer.shape[1]
        layer[nodes] = merged[:, :max_neighbours]
        if (has_overflow := merged[:, max_neighbours] != NO_NODE).any():
            layer[nodes[has_overflow]] = self._diverse(
                nodes[has_overflow], merged[has_overflow], max_neighbours
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours, best first, using the HNSW diversity heuristic.

        A candidate is selected if it is closer to its node than to any already selected candidate.
        If fewer than ``degree`` are selected, the best pruned candidates fill the gap.
        """
        rows = np.arange(len(nodes))[:, None]
        scores = np.einsum("ijk,ik->ij", self.vectors[candidates], self.vectors[nodes])
        scores[candidates == NO_NODE] = -np.inf
        order = rows, np.argsort(-scores, axis=1)
        candidates = candidates[order]
        scores = scores[order]
        vectors = self.vectors[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_selected = candidates != NO_NODE
        for i in range(candidates.shape[1]):
            is_selected[:, i + 1 :] &= ~(
                is_selected[:, i, None] & occludes[:, i, i + 1 :]
            )
        top_k = (
            rows,
            np.argsort(~is_selected, axis=1, kind="stable")[:, :max_neighbours],
        )
        keep_mask = is_selected[top_k] | (np.arange(top_k[1].shape[1]) < self.degree)
        return np.where(keep_mask, candidates[top_k], NO_NODE)
