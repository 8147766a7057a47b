"""Build and search the proximity graph for one shard of unit vectors (Vamana; Subramanya et al., 2019).

Shards are small, so the graph is a Boolean adjacency matrix and searches run in batches of a few hundred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SEARCH_BATCH_SIZE = 256
_ELEMENTS_PER_BATCH = 1 << 15

# The first pass keeps only short edges, and the second adds longer ones.
_ALPHAS = (1.0, 1.2)


def iter_batches(
    indices: np.ndarray, batch_size: int = _SEARCH_BATCH_SIZE
) -> Iterator[np.ndarray]:
    return (
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    )


def paired_cosines(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the dot product of `left[rows[i]]` and `right[columns[i]]` for every i."""
    # Dense clusters of near-duplicates need most pairs, so one matrix product is cheaper than gathering them.
    if 4 * len(rows) > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    batch_size = _ELEMENTS_PER_BATCH // left.shape[1] + 1
    batches = zip(iter_batches(rows, batch_size), iter_batches(columns, batch_size))
    products = [
        np.einsum("ij,ij->i", left.take(i, axis=0), right.take(j, axis=0))
        for i, j in batches
    ]
    return np.concatenate([np.empty(0, left.dtype), *products])


def medoid(vectors: np.ndarray) -> int:
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


class SearchBatch:
    """Graph search state for a batch of queries. `cosines` has one row per query, with -inf for unvisited nodes."""

    def __init__(
        self,
        edges: np.ndarray,
        vectors: np.ndarray,
        queries: np.ndarray,
        entry_mask: np.ndarray,
    ):
        self._edges = edges
        self._vectors = vectors
        self._queries = queries
        self.cosines = np.full(entry_mask.shape, -np.inf, np.float32)
        self._unexpanded = self.cosines.copy()
        self._met = np.zeros_like(entry_mask)
        self._meet(np.flatnonzero(entry_mask))

    def descend(self, steps: int) -> SearchBatch:
        """Run greedy search for `steps` iterations, expanding the closest unexpanded node in each."""
        num_nodes = len(self._edges)
        flat_edges = np.flatnonzero(self._edges)
        offsets = np.searchsorted(flat_edges, np.arange(num_nodes + 1) * num_nodes)
        rows = np.arange(len(self._queries))
        all_degrees = np.diff(offsets)
        for _ in range(steps):
            closest = self._unexpanded.argmax(axis=1)
            degrees = all_degrees[closest] * np.isfinite(
                self._unexpanded[rows, closest]
            )
            self._unexpanded[rows, closest] = -np.inf
            edge_indices = np.arange(degrees.sum()) + np.repeat(
                offsets[closest] + degrees - degrees.cumsum(), degrees
            )
            self._meet(
                flat_edges[edge_indices]
                + np.repeat((rows - closest) * num_nodes, degrees)
            )
        return self

    def widen(self, min_cosine: float) -> SearchBatch:
        """Run range search, expanding nodes with cosine similarity of at least `min_cosine` until none remain."""
        while (frontier := self._unexpanded >= min_cosine).any():
            self._unexpanded[frontier] = -np.inf
            rows = frontier.any(axis=1)
            nodes = frontier.any(axis=0)
            reached = np.zeros_like(frontier)
            reached[rows] = (
                frontier[rows][:, nodes].astype(np.float32)
                @ self._edges[nodes].astype(np.float32)
                > 0
            )
            self._meet(np.flatnonzero(reached & ~self._met))
        return self

    def _meet(self, flat_indices: np.ndarray) -> None:
        """Compute cosine similarities at these indices of the flattened matrix, skipping those already visited."""
        flat_indices = flat_indices[~self._met.take(flat_indices)]
        rows = flat_indices // len(self._edges)
        cosines = paired_cosines(
            self._queries, rows, self._vectors, flat_indices - rows * len(self._edges)
        )
        self._met.put(flat_indices, True)
        self.cosines.put(flat_indices, cosines)
        self._unexpanded.put(flat_indices, cosines)


def build_graph(vectors: np.ndarray, degree: int, effort: int, seed: int) -> np.ndarray:
    """Build an adjacency matrix for greedy search from the medoid to any vector, with out-degree at most `degree`.

    Starting from a random graph, search for each vector, connect it to a pruned subset of the visited
    nodes, and add the reverse edges. Nodes that accumulate too many edges are pruned again.
    """
    rng = np.random.default_rng(seed)
    nodes = np.arange(len(vectors))
    entry_node = medoid(vectors)
    edges = np.zeros((len(nodes), len(nodes)), bool)
    edges[nodes[:, None], rng.integers(len(nodes), size=(len(nodes), degree))] = True

    def prune_high_degree_nodes(threshold: int, alpha: float) -> None:
        for batch in iter_batches(
            np.flatnonzero(
                np.bitwise_count(np.packbits(edges, axis=1)).sum(axis=1) > threshold
            )
        ):
            neighbors = SearchBatch(edges, vectors, vectors[batch], edges[batch])
            edges[batch] = robust_prune(
                vectors, batch, neighbors.cosines, alpha, degree
            )

    for alpha in _ALPHAS:
        for batch in iter_batches(rng.permutation(nodes)):
            search = SearchBatch(
                edges, vectors, vectors[batch], edges[batch] | (nodes == entry_node)
            ).descend(effort)
            edges[batch] = robust_prune(vectors, batch, search.cosines, alpha, degree)
            sources, targets = np.divmod(np.flatnonzero(edges[batch]), len(nodes))
            edges[targets, batch[sources]] = True
            prune_high_degree_nodes(2 * degree, alpha)
    prune_high_degree_nodes(degree, _ALPHAS[-1])
    return edges


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    cosines: np.ndarray,
    alpha: float,
    degree: int,
) -> np.ndarray:
    """Select out-edges nearest first, skipping candidates that are `alpha` times closer to a selected neighbor."""
    rows = np.arange(len(nodes))[:, None]
    num_candidates = min(2 * degree, len(vectors))
    distances = 1 - cosines
    distances[rows[:, 0], nodes] = np.inf
    candidates = np.argpartition(distances, num_candidates - 1, axis=1)[
        :, :num_candidates
    ]
    candidates = candidates[
        rows, np.argsort(distances[rows, candidates], axis=1, kind="stable")
    ]
    distances = distances[rows, candidates]

    # For unit vectors, cosine distance is half the squared Euclidean distance.
    points = vectors[candidates]
    not_occluded = (
        points @ points.transpose(0, 2, 1) < 1 - distances[:, None, :] / alpha**2
    )
    keep_mask = np.isfinite(distances)
    for i in range(num_candidates - 1):
        keep_mask[:, i + 1 :] &= not_occluded[:, i, i + 1 :] | ~keep_mask[:, i, None]
    new_edges = np.zeros(cosines.shape, bool)
    new_edges[rows, candidates] = keep_mask & (np.cumsum(keep_mask, axis=1) <= degree)
    return new_edges
