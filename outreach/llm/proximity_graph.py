"""Flat proximity graph over one shard's unit vectors, based on Vamana (Subramanya et al., 2019).

A graph is a matrix with one row of neighbours per node, padded with the node's own index. All
operations are vectorized over nodes or queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from outreach.llm.arrays import offsets, concat_ranges, run_starts

# Prune an edge if a selected neighbour is this many times closer to its target than the node is.
PRUNING_FACTOR = 1.2

_VALUES_PER_CHUNK = 1 << 19


def build_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Build a graph by pruning nearest and random candidates, then re-prune with reverse edges."""
    n_nodes = len(vectors)
    similarity = vectors @ vectors.T
    nearest = np.argpartition(-similarity, min(degree, n_nodes - 1), axis=1)[
        :, : degree + 1
    ]
    random_nodes = np.random.default_rng(n_nodes).integers(
        n_nodes, size=(n_nodes, degree // 2)
    )
    graph = robust_prune(similarity, np.hstack([nearest, random_nodes]), degree)
    incoming = graph_from_edges(
        n_nodes, graph.ravel(), np.repeat(np.arange(n_nodes), graph.shape[1])
    )
    return robust_prune(
        similarity, np.hstack([graph, incoming[:, : degree // 2]]), degree
    )


def robust_prune(
    similarity: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune the rest by PRUNING_FACTOR."""
    nodes = np.arange(len(candidates))
    distance = 1 - np.take_along_axis(similarity, candidates, axis=1)
    distance[candidates == nodes[:, None]] = np.inf
    graph = np.empty((len(nodes), degree), np.int64)
    for slot in range(degree):
        best = distance.argmin(axis=1)
        selected = np.where(
            np.isfinite(distance[nodes, best]), candidates[nodes, best], nodes
        )
        graph[:, slot] = selected
        distance_to_selected = (
            1 - similarity.ravel()[selected[:, None] * len(nodes) + candidates]
        )
        is_pruned = (PRUNING_FACTOR**2 * distance_to_selected < distance) | (
            candidates == selected[:, None]
        )
        distance[is_pruned] = np.inf
    return graph


def graph_from_edges(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    degrees, targets = _build_adjacency(n_nodes, sources, targets)
    graph = np.repeat(np.arange(n_nodes)[:, None], max(1, degrees.max()), axis=1)
    graph[np.arange(graph.shape[1]) < degrees[:, None]] = targets
    return graph


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray | None,
    min_similarity: float,
    beam: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, node) index pairs that meet `min_similarity`, processing queries in chunks.

    A greedy beam search from the medoid finds each query's neighbourhood. A breadth-first search
    then expands every node in range, with no limit on their number, following edges in both
    directions. If `queries` is None, the nodes are used as queries and each always matches itself.
    """
    is_self_join = queries is None
    queries = vectors if queries is None else queries
    medoid = (vectors @ vectors.mean(axis=0)).argmax()
    edges = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    degrees, neighbours = _build_adjacency(
        len(graph), np.concatenate(edges), np.concatenate(edges[::-1])
    )
    starts = offsets(degrees)
    chunk_size = max(
        1, _VALUES_PER_CHUNK // (graph.shape[1] * max(64, vectors.shape[1]))
    )
    for chunk_start in range(0, len(queries), chunk_size):
        chunk = queries[chunk_start : chunk_start + chunk_size]
        nodes, similarity = _greedy_search(vectors, graph, chunk, medoid, beam)
        query, slot = np.nonzero(similarity >= min_similarity)
        visited = np.eye(len(chunk), len(vectors), chunk_start, bool) & is_self_join
        visited[query, nodes[query, slot]] = True
        query, node = np.nonzero(visited)
        while len(query):
            yield chunk_start + query, node
            reached = np.zeros_like(visited)
            for i in range(0, len(query), 4096):
                batch_queries = query[i : i + 4096]
                batch_nodes = node[i : i + 4096]
                next_nodes = neighbours[
                    concat_ranges(starts[batch_nodes], degrees[batch_nodes])
                ]
                reached[np.repeat(batch_queries, degrees[batch_nodes]), next_nodes] = (
                    True
                )
            query, node = np.nonzero(reached & ~visited)
            visited |= reached
            in_range = similarities(chunk, query, vectors, node) >= min_similarity
            query, node = query[in_range], node[in_range]


def similarities(
    a: np.ndarray, a_idx: np.ndarray, b: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    """Compute row-wise dot products of `a[a_idx]` and `b[b_idx]`, in chunks to bound memory use."""
    chunk_size = max(1, _VALUES_PER_CHUNK // a.shape[1])
    products = np.empty(len(a_idx), a.dtype)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(a_idx), chunk_size)
    ):
        products[chunk] = np.einsum("ij,ij->i", a[a_idx[chunk]], b[b_idx[chunk]])
    return products


def _greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_point: int,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `beam` nodes and similarities, once all of them are expanded."""
    nodes = np.full((len(queries), beam), entry_point)
    similarity = np.full(nodes.shape, -np.inf, vectors.dtype)
    similarity[:, 0] = queries @ vectors[entry_point]
    in_frontier = np.isfinite(similarity)
    visited = np.zeros((len(queries), len(vectors)), bool)
    visited[:, entry_point] = True
    while len(active := np.flatnonzero(in_frontier.any(axis=1))):
        slot = in_frontier[active].argmax(axis=1)
        in_frontier[active, slot] = False
        neighbours = graph[nodes[active, slot]]
        is_new = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        scores = (vectors.take(neighbours, axis=0) @ queries[active, :, None])[:, :, 0]
        scores = np.hstack([similarity[active], np.where(is_new, scores, -np.inf)])
        top_idx = np.argsort(-scores, axis=1)[:, :beam]
        top_idx += np.arange(len(active))[:, None] * scores.shape[1]
        similarity[active] = scores.ravel()[top_idx]
        nodes[active] = np.hstack([nodes[active], neighbours]).ravel()[top_idx]
        in_frontier[active] = np.hstack([in_frontier[active], is_new]).ravel()[top_idx]
    return nodes, similarity


def _build_adjacency(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return node degrees and flattened adjacency lists, without duplicate edges or self-loops."""
    edges = np.sort((sources * n_nodes + targets)[sources != targets])
    edges = edges[run_starts(edges)]
    return np.bincount(edges // n_nodes, minlength=n_nodes), edges % n_nodes
