"""A hierarchical navigable small-world (HNSW) graph over one shard's unit vectors (Malkov and Yashunin, 2018).

Searches and insertions are batched so that the inner loops are vectorised with NumPy.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from moodtide.llm import arrays

# Each layer has FAN_OUT times as many nodes as the one above. The maximum out-degree is twice FAN_OUT.
FAN_OUT = 16
DEGREE = 2 * FAN_OUT
INSERT_BEAM_WIDTH = 40
BATCH_SIZE = 512
LINKS_PER_STEP = 1 << 15

# Range search also traverses nodes whose similarity is up to this far below the threshold.
SEARCH_MARGIN = 0.05


@dataclass
class Graph:
    """An HNSW index. Nodes are row indices of ``vectors``, which must be randomly ordered as each layer holds a prefix.

    ``layers`` are ordered top to bottom. Each holds its nodes' adjacency lists, padded with self-loops.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > FAN_OUT:
            layer_sizes.insert(0, layer_sizes[0] // FAN_OUT)
        graph, n_inserted = cls(vectors, []), 1
        for size in layer_sizes:
            links = np.repeat(np.arange(size, dtype=np.int32)[:, None], DEGREE, axis=1)
            if graph.layers:
                links[:n_inserted] = graph.layers[-1]
            graph.layers.append(links)
            while n_inserted < size:
                batch = np.arange(
                    n_inserted,
                    min(size, n_inserted + min(BATCH_SIZE, 1 + n_inserted // 2)),
                )
                graph._insert(batch)
                n_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbours and their cosines. Unused slots score ``-inf``."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:-1]:
            nodes, _ = self._search_layer(links, queries, nodes[:, 0], 1)
        return self._search_layer(self.layers[-1], queries, nodes[:, 0], beam)

    def within(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct (query, node) candidate pairs that may reach ``min_cosine``, in batches of bounded size.

        The search expands from similar nodes in the beam, so the number of results per query is not limited.
        Links are traversed in both directions: near-duplicates all link to their original, which cannot link back to all.
        """
        neighbours, offsets = self._two_way_links()
        for start in range(0, len(queries), BATCH_SIZE):
            batch = queries[start : start + BATCH_SIZE]
            for rows, nodes in self._flood(
                batch, min_cosine - SEARCH_MARGIN, beam, neighbours, offsets
            ):
                yield start + rows, nodes

    def _two_way_links(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.vectors)
        sources = np.repeat(np.arange(size), DEGREE)
        targets = self.layers[-1].ravel().astype(np.int64)
        sources, targets = np.divmod(
            np.union1d(sources * size + targets, targets * size + sources), size
        )
        return targets, np.searchsorted(sources, np.arange(size + 1))

    def _flood(
        self,
        queries: np.ndarray,
        min_cosine: float,
        beam: int,
        neighbours: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nodes, cosines = self.search(queries, beam)
        rows, slots = np.nonzero(cosines >= min_cosine)
        stack = [(rows, nodes[rows, slots])]
        visited = np.zeros((len(queries), len(self.vectors)), bool)
        visited[stack[0]] = True
        while stack:
            rows, nodes = stack.pop()
            degrees = offsets[nodes + 1] - offsets[nodes]
            n_to_expand = 1 + np.searchsorted(np.cumsum(degrees), LINKS_PER_STEP)
            if len(rows) > n_to_expand:
                stack.append((rows[n_to_expand:], nodes[n_to_expand:]))
                rows = rows[:n_to_expand]
                nodes = nodes[:n_to_expand]
                degrees = degrees[:n_to_expand]
            yield rows, nodes
            pair_ids = (
                np.repeat(rows, degrees) * len(self.vectors)
                + neighbours[arrays.concat_ranges(offsets[nodes], degrees)]
            )
            rows, nodes = np.divmod(
                np.unique(pair_ids[~visited.ravel()[pair_ids]]), len(self.vectors)
            )
            visited[rows, nodes] = True
            is_similar = (
                np.einsum("ij,ij->i", queries[rows], self.vectors[nodes]) >= min_cosine
            )
            if is_similar.any():
                stack.append((rows[is_similar], nodes[is_similar]))

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding each query's nearest unexpanded node until none remain in its beam."""
        active = np.arange(len(queries))
        nodes = np.repeat(entry_points[:, None], beam, axis=1)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[:, :1] = self._cosines(queries, nodes[:, :1])
        is_open = cosines > -np.inf
        visited = np.zeros((len(queries), len(links)), bool)
        visited[active, entry_points] = True
        while len(active):
            closest = np.where(is_open[active], cosines[active], -np.inf).argmax(axis=1)
            is_open[active, closest] = False
            neighbours = links[nodes[active, closest]]
            pair_ids = active[:, None] * len(links) + neighbours
            is_new = ~visited.ravel()[pair_ids]
            visited.ravel()[pair_ids] = True

            scores = np.hstack(
                [
                    cosines[active],
                    np.where(
                        is_new, self._cosines(queries[active], neighbours), -np.inf
                    ),
                ]
            )
            top_k = (
                np.argpartition(scores, DEGREE, axis=1)[:, DEGREE:]
                + scores.shape[1] * np.arange(len(scores))[:, None]
            )
            cosines[active] = scores.take(top_k)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_k)
            is_open[active] = np.hstack([is_open[active], is_new]).take(top_k)
            active = active[is_open[active].any(axis=1)]
        return nodes, cosines

    def _insert(self, batch: np.ndarray) -> None:
        """Link new bottom-layer nodes to their neighbours in the graph and in the batch, then add reverse links."""
        links = self.layers[-1]
        vectors = self.vectors[batch]
        graph_neighbours, _ = self.search(vectors, INSERT_BEAM_WIDTH)
        batch_neighbours = batch[
            np.argsort(-vectors @ vectors.T, axis=1)[:, : FAN_OUT // 2]
        ]
        links[batch] = self._diverse(
            batch, np.hstack([graph_neighbours, batch_neighbours]), FAN_OUT
        )

        sources = np.repeat(batch, DEGREE)
        targets = links[batch].ravel()
        is_one_way = (sources != targets) & (links[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(is_one_way)[
            np.argsort(targets[is_one_way], kind="stable")
        ]
        nodes, n_incoming = np.unique(targets[order], return_counts=True)
        degrees = (links[nodes] != nodes[:, None]).sum(axis=1)
        candidates = np.hstack(
            [links[nodes], np.repeat(nodes[:, None], FAN_OUT, axis=1)]
        )
        rows = np.repeat(np.arange(len(nodes)), n_incoming)
        slots = arrays.concat_ranges(degrees, n_incoming)
        candidates[rows, np.minimum(slots, DEGREE + FAN_OUT - 1)] = sources[order]

        links[nodes] = candidates[:, :DEGREE]
        over_capacity = np.flatnonzero(degrees + n_incoming > DEGREE)
        for chunk in np.split(
            over_capacity, range(BATCH_SIZE, len(over_capacity), BATCH_SIZE)
        ):
            links[nodes[chunk]] = self._diverse(
                nodes[chunk], candidates[chunk], DEGREE - FAN_OUT // 4
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning candidates that are closer to a selected one than to the node."""
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.vectors.take(candidates, axis=0)
        prune_mask = vectors @ vectors.transpose(0, 2, 1).copy() > cosines[:, None, :]
        prune_mask |= candidates[:, :, None] == candidates[:, None, :]

        selected = np.repeat(nodes[:, None], DEGREE, axis=1)
        n_selected = np.zeros(len(nodes), int)
        is_eligible = candidates != nodes[:, None]
        for rank in range(candidates.shape[1]):
            rows = np.flatnonzero(is_eligible[:, rank] & (n_selected < max_neighbours))
            selected[rows, n_selected[rows]] = candidates[rows, rank]
            n_selected[rows] += 1
            is_eligible[rows] &= ~prune_mask[rows, rank]
        return selected
