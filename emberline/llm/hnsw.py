"""Hierarchical navigable small-world (HNSW) index of a shard's unit vectors (Malkov and Yashunin).

Queries and inserts are batched so that every step is a single vectorised operation. Nodes arrive
in random order, so each layer can be a prefix of the one below.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# A node gets NEW_LINKS links on insertion and is pruned back to that many if it exceeds MAX_LINKS.
NEW_LINKS = 20
MAX_LINKS = 32
LAYER_RATIO = 16
BUILD_BEAM_WIDTH = 32

# Working memory limits: nodes inserted, pairs expanded and visited flags held at once.
INSERT_BATCH_SIZE = 512
PAIR_BATCH_SIZE = 16_384
MAX_VISITED_FLAGS = 2**23


@dataclass
class Graph:
    """HNSW graph. ``layers`` holds adjacency arrays from top to bottom, padded with self-loops."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        graph = cls(vectors, [])
        links = (
            np.arange(len(vectors), dtype=np.int32)
            .repeat(MAX_LINKS)
            .reshape(-1, MAX_LINKS)
        )
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > 2 * LAYER_RATIO:
            layer_sizes.insert(0, layer_sizes[0] // LAYER_RATIO)
        num_inserted = 1
        for layer_size in layer_sizes:
            while num_inserted < layer_size:
                end = min(
                    layer_size, 2 * num_inserted, num_inserted + INSERT_BATCH_SIZE
                )
                graph._insert(links, num_inserted, end)
                num_inserted = end
            graph.layers.append(links[:layer_size].copy())
        return graph

    def within(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of distinct (query, node) pairs with similarity of at least ``min_cosine``.

        Beam search matches seed a flood fill through matching neighbours, so the beam width does
        not limit the result count. A beam as wide as the graph falls back to brute-force search.
        """
        num_nodes = len(self.vectors)
        batch_size = max(1, min(MAX_VISITED_FLAGS // num_nodes, INSERT_BATCH_SIZE))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            if beam_width >= num_nodes:
                matches = _iter_pair_batches(
                    *np.nonzero(batch @ self.vectors.T >= min_cosine)
                )
            else:
                matches = self._flood(
                    batch, *self._descend(self.layers, batch, beam_width), min_cosine
                )
            yield from (
                (query_ids + start, node_ids) for query_ids, node_ids in matches
            )

    def _flood(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        cosines: np.ndarray,
        min_cosine: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        num_nodes = len(self.vectors)
        visited = np.zeros(len(queries) * num_nodes, bool)
        query_ids = np.nonzero(cosines >= min_cosine)[0]
        node_ids = candidates[cosines >= min_cosine]
        visited[query_ids * num_nodes + node_ids] = True
        frontier = list(_iter_pair_batches(query_ids, node_ids))
        while frontier:
            query_ids, node_ids = frontier.pop()
            yield query_ids, node_ids
            pair_ids = (
                query_ids[:, None] * num_nodes + self.layers[-1][node_ids]
            ).ravel()
            pair_ids = np.unique(pair_ids[~visited[pair_ids]])
            visited[pair_ids] = True
            for query_ids, node_ids in _iter_pair_batches(
                *np.divmod(pair_ids, num_nodes)
            ):
                is_match = (
                    np.vecdot(queries[query_ids], self.vectors[node_ids]) >= min_cosine
                )
                frontier.extend(
                    _iter_pair_batches(query_ids[is_match], node_ids[is_match])
                )

    def _descend(
        self, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        entry_points = np.zeros(len(queries), np.int64)
        for links in layers[:-1]:
            entry_points = self._search(links, queries, entry_points, 1)[0][:, 0]
        return self._search(layers[-1], queries, entry_points, beam_width)

    def _search(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer for the nearest nodes and their cosines (``-inf`` for empty slots).

        Each beam slot is packed into one integer that sorts by distance: the bits of
        ``2 - cosine``, then the node id, then a flag bit that is set until the node is expanded.
        """
        empty_slot = np.int64(np.float32(np.inf).view(np.int32)) << 32
        beams = np.full((len(queries), beam_width), empty_slot)
        visited = np.zeros(len(queries) * len(links), bool)
        active = np.arange(len(queries))
        nodes = entry_points[:, None]
        while len(active):
            pair_ids = active[:, None] * len(links) + nodes
            distances = (
                2
                - (self.vectors.take(nodes, axis=0) @ queries[active, :, None])[..., 0]
            )
            slots = distances.view(np.int32).astype(np.int64) << 32 | nodes << 1 | 1
            slots[visited[pair_ids]] = empty_slot
            visited[pair_ids] = True
            merged = np.sort(np.hstack([beams[active], slots]))[:, :beam_width]
            rows = np.arange(len(active))
            nearest_unexpanded = (merged & 1).argmax(axis=1)
            expanded = merged[rows, nearest_unexpanded]
            merged[rows, nearest_unexpanded] &= ~1
            beams[active] = merged
            is_active = expanded & 1 == 1
            active = active[is_active]
            nodes = links[(expanded[is_active] & 0xFFFFFFFF) >> 1]
        return (beams & 0xFFFFFFFF) >> 1, 2 - (beams >> 32).astype(np.int32).view(
            np.float32
        )

    def _insert(self, links: np.ndarray, start: int, end: int) -> None:
        new_nodes = np.arange(start, end)
        vectors = self.vectors[start:end]
        candidates, cosines = self._descend(
            [*self.layers, links[:start]], vectors, BUILD_BEAM_WIDTH
        )
        candidates = np.where(np.isfinite(cosines), candidates, new_nodes[:, None])
        batch_neighbours = start + np.argsort(-vectors @ vectors.T)[:, : NEW_LINKS // 2]
        links[new_nodes] = self._diverse(
            new_nodes, np.hstack([candidates, batch_neighbours])
        )

        # Add a reverse link for each new link.
        dst = links[new_nodes].ravel()
        src = new_nodes.repeat(MAX_LINKS)
        needs_reverse = ~(links[dst] == src[:, None]).any(axis=1) & (dst != src)
        order = np.argsort(dst[needs_reverse], kind="stable")
        dst = dst[needs_reverse][order]
        src = src[needs_reverse][order]
        targets, offset, row = np.unique(dst, return_index=True, return_inverse=True)
        column = np.arange(len(dst)) - offset[row]
        reverse_links = targets.repeat(NEW_LINKS).reshape(-1, NEW_LINKS)
        in_bounds = column < NEW_LINKS
        reverse_links[row[in_bounds], column[in_bounds]] = src[in_bounds]
        merged = np.hstack([links[targets], reverse_links])
        is_padding = merged == targets[:, None]
        merged = np.take_along_axis(
            merged, np.argsort(is_padding, kind="stable"), axis=1
        )
        links[targets] = merged[:, :MAX_LINKS]
        overflow_rows = np.flatnonzero(merged[:, MAX_LINKS] != targets)
        for offset in range(0, len(overflow_rows), INSERT_BATCH_SIZE):
            rows = overflow_rows[offset : offset + INSERT_BATCH_SIZE]
            links[targets[rows]] = self._diverse(targets[rows], merged[rows])

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Select neighbours, preferring candidates closer to the node than to any already selected.
        This preserves links out of dense clusters. Remaining slots go to the nearest of the rest.
        """
        cosines = (self.vectors[candidates] @ self.vectors[nodes, :, None])[..., 0]
        cosines[candidates == nodes[:, None]] = -np.inf
        order = np.argsort(-cosines)
        candidates, cosines = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, cosines)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) >= cosines[:, None, :]
        is_dominated = np.isinf(cosines)
        for i in range(candidates.shape[1] - 1):
            is_dominated[:, i + 1 :] |= (
                dominates[:, i, i + 1 :] & ~is_dominated[:, i, None]
            )
        ranked = np.take_along_axis(
            candidates, np.argsort(is_dominated, kind="stable"), axis=1
        )
        return np.hstack(
            [ranked[:, :NEW_LINKS], nodes[:, None].repeat(MAX_LINKS - NEW_LINKS, 1)]
        )


def _iter_pair_batches(
    query_ids: np.ndarray, node_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(query_ids), PAIR_BATCH_SIZE):
        yield query_ids[start : start + PAIR_BATCH_SIZE], node_ids[
            start : start + PAIR_BATCH_SIZE
        ]
