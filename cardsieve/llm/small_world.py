"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) in flat arrays.

Similarity is the inner product. Nodes must be in random order, because layer 0 holds all of them
and each higher layer is simply the first 1/`degree` of the one below. Searches run in lockstep so
that NumPy can vectorize each step; nodes are inserted in batches for the same reason.
"""

import numpy as np

from cardsieve.llm.arrays import lengths_to_offsets, mark_run_starts

SEARCHES_PER_BATCH = 256

_NO_NODE = -1


class SmallWorld:
    """An HNSW graph over `vectors`. `links` holds the concatenated adjacency lists of all layers.

    Each list has `degree` slots, or twice as many in layer 0. In layer 0, the last slot of each
    node points to the next node, so every node is reachable regardless of its other links.
    """

    def __init__(
        self, vectors: np.ndarray, degree: int, links: np.ndarray | None = None
    ):
        self._vectors = _scale_to_float32(vectors, axis=None)
        self._degree = degree
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        offsets = lengths_to_offsets(np.array([2 * sizes[0], *sizes[1:]]) * degree)
        self.links = (
            np.full(offsets[-1], _NO_NODE, np.int32) if links is None else links
        )
        self._layers = [
            layer.reshape(size, -1)
            for layer, size in zip(np.split(self.links, offsets[1:]), sizes)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "SmallWorld":
        """Build the graph, inserting vectors in batches that are small relative to its size."""
        graph, num_inserted = cls(vectors, degree), 1
        while num_inserted < len(vectors):
            end = min(
                num_inserted + min(num_inserted // 4 + 1, SEARCHES_PER_BATCH),
                len(vectors),
            )
            graph._insert(np.arange(num_inserted, end), beam_width)
            num_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` approximate nearest neighbours of each query, nearest first.

        All nodes are returned if the graph has fewer than `beam_width`.
        """
        queries = _scale_to_float32(queries, axis=1)
        beam_width = min(beam_width, len(self._vectors))
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self._layers[1:]):
            nearest = self._search_layer(queries, nearest, layer, 1)
        # The next-node links in layer 0 only guarantee full reachability from node 0.
        entry_points = np.column_stack([nearest, np.where(nearest == 0, _NO_NODE, 0)])
        return self._search_layer(queries, entry_points, self._layers[0], beam_width)

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        queries = self._vectors[nodes]
        nearest = np.zeros((len(nodes), 1), np.int32)
        for level, layer in reversed(list(enumerate(self._layers))):
            new_nodes = nodes[nodes < len(layer)]
            nearest = self._search_layer(
                queries, nearest, layer, beam_width if len(new_nodes) else 1
            )
            if len(new_nodes):
                adjacency = layer if level else layer[:, :-1]
                peers = np.where(new_nodes[:, None] == new_nodes, _NO_NODE, new_nodes)
                candidates = np.hstack([nearest[: len(new_nodes)], peers])
                neighbours = self._choose(
                    new_nodes, candidates, beam_width, self._degree
                )
                adjacency[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(adjacency, new_nodes, neighbours)
        self._layers[0][nodes - 1, -1] = nodes

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a beam search, expanding each query's best unexpanded node until none remain."""
        # The extra last column, indexed by `_NO_NODE`, is marked as visited up front.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NODE] = True
        np.put_along_axis(visited, entry_points, True, axis=1)
        padded = np.pad(
            entry_points, [(0, 0), (0, beam_width)], constant_values=_NO_NODE
        )
        nodes, scores = self._nearest_first(queries, padded, beam_width)
        unexpanded = nodes != _NO_NODE

        while len(active := np.flatnonzero(unexpanded.any(1))):
            best = unexpanded[active].argmax(1)
            unexpanded[active, best] = False
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = _NO_NODE
            neighbours[(neighbours[:, :-1] == neighbours[:, -1:]).any(1), -1] = _NO_NODE
            visited[active[:, None], neighbours] = True

            merged_scores = np.hstack(
                [scores[active], self._nearness(queries[active], neighbours)]
            )
            order = np.argsort(-merged_scores, kind="stable")[:, :beam_width]
            order += np.arange(len(active))[:, None] * merged_scores.shape[1]
            scores[active] = merged_scores.take(order)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(order)
            unexpanded[active] = np.hstack(
                [unexpanded[active], neighbours != _NO_NODE]
            ).take(order)
        return nodes

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_candidates: int, k: int
    ):
        """Select `k` neighbours, preferring those closer to the node than to any already chosen."""
        candidates, scores = self._nearest_first(
            self._vectors[nodes], candidates, max_candidates
        )
        vectors = self._vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        pruned = candidates == _NO_NODE
        for rank in range(candidates.shape[1] - 1):
            remaining = slice(rank + 1, None)
            pruned[:, remaining] |= (
                dominates[:, rank, remaining] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, kind="stable")[:, :k], 1
        )

    def _link_back(
        self, adjacency: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, reselecting neighbours for lists that overflow."""
        rows, columns = np.nonzero(neighbours != _NO_NODE)
        sources = nodes[rows]
        targets = neighbours[rows, columns]
        is_new = ~(adjacency[targets] == sources[:, None]).any(1)
        order = np.argsort(targets[is_new], kind="stable")
        sources = sources[is_new][order]
        targets = targets[is_new][order]

        run_starts = np.flatnonzero(mark_run_starts(targets))
        counts = np.diff(run_starts, append=len(targets))
        for count in np.unique(counts):
            group_starts = run_starts[counts == count]
            new_links = sources[group_starts[:, None] + np.arange(count)]
            target_nodes = targets[group_starts]
            width = adjacency.shape[1]
            merged = -np.sort(-np.hstack([adjacency[target_nodes], new_links]))
            adjacency[target_nodes] = merged[:, :width]
            overflow = merged[:, width] != _NO_NODE
            adjacency[target_nodes[overflow]] = self._choose(
                target_nodes[overflow], merged[overflow], 2 * width, width
            )

    def _nearest_first(self, queries: np.ndarray, nodes: np.ndarray, k: int):
        scores = self._nearness(queries, nodes)
        order = np.argsort(-scores, kind="stable")[:, :k]
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = (self._vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, products)


def _scale_to_float32(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Scale vectors so that float32 inner products cannot overflow, preserving their ranking."""
    return (vectors / np.abs(vectors).max(axis, keepdims=True)).astype(np.float32)
