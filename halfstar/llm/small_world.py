"""Hierarchical navigable small-world (HNSW) graph for a single shard (Malkov and Yashunin 2018).

Nodes are numbered from the highest level down, so each layer holds a prefix of the nodes and node 0 is the entry
point. A layer is a matrix with one row of neighbours per node, padded with -1. Searches run in batches so that numpy
can vectorize them. For the same reason, nodes are inserted in batches, which are kept small relative to the graph.
"""

from __future__ import annotations

import numpy as np

from halfstar.llm.arrays import positions_within_runs, run_lengths

_BATCH_SIZE = 256
_COMPONENTS_PER_BATCH = 2**19


def build_layers(vectors: np.ndarray, degree: int, beam: int) -> list[np.ndarray]:
    """Build the layers, bottom first, from randomly ordered vectors. Each has ``1 / degree`` of the nodes below it."""
    layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
    while len(layers[-1]) >= 2 * degree:
        layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
    n_inserted = 1
    while n_inserted < len(vectors):
        level = max(
            level for level, links in enumerate(layers) if len(links) > n_inserted
        )
        nodes = np.arange(
            n_inserted,
            min(len(layers[level]), n_inserted + min(_BATCH_SIZE, 1 + n_inserted // 8)),
        )
        entry_points = _find_entry_points(vectors, layers[level + 1 :], vectors[nodes])
        for links in reversed(layers[: level + 1]):
            candidates, distances = _search_layer(
                vectors, links, vectors[nodes], entry_points, beam
            )
            _add_bidirectional_edges(
                vectors,
                links,
                nodes,
                _select_diverse_neighbours(vectors, candidates, distances, degree),
            )
            entry_points = candidates[:, 0]
        n_inserted += len(nodes)
    return layers


def search_nearest_nodes(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
):
    """Return the ``beam`` approximate nearest nodes for each query, nearest first, and their squared distances."""
    return _search_layer(
        vectors,
        layers[0],
        queries,
        _find_entry_points(vectors, layers[1:], queries),
        beam,
    )


def _find_entry_points(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray
) -> np.ndarray:
    entry_points = np.zeros(len(queries), np.int32)
    for links in reversed(layers):
        entry_points = _search_layer(vectors, links, queries, entry_points, 1)[0][:, 0]
    return entry_points


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left - right
    return np.einsum("...i,...i->...", difference, difference)


def _top_k_by_distance(
    nodes: np.ndarray, distances: np.ndarray, k: int, *extra_arrays: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(distances, axis=1, kind="stable")[:, :k]
    order += np.arange(len(nodes))[:, None] * nodes.shape[1]
    return [matrix.take(order) for matrix in (nodes, distances, *extra_arrays)]


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
):
    """Run a best-first search, expanding the nearest unexpanded node in the beam until none remain."""
    active = np.arange(len(queries))
    nodes = np.full((len(queries), beam), -1, np.int32)
    distances = np.full(nodes.shape, np.inf)
    nodes[:, 0], distances[:, 0] = entry_points, _squared_distances(
        vectors[entry_points], queries
    )
    is_unexpanded = nodes >= 0
    # The extra last column is a sentinel indexed by the -1 padding.
    unvisited = np.ones((len(queries), len(links) + 1), bool)
    unvisited[:, -1] = unvisited[active, entry_points] = False
    while len(active):
        slots = is_unexpanded[active].argmax(axis=1)
        is_unexpanded[active, slots] = False
        neighbours = links[nodes[active, slots]]
        is_new = unvisited[active[:, None], neighbours]
        query_indices = active[is_new.nonzero()[0]]
        new_nodes = neighbours[is_new]
        unvisited[query_indices, new_nodes] = False
        neighbour_distances = np.full(neighbours.shape, np.inf)
        neighbour_distances[is_new] = _squared_distances(
            vectors.take(new_nodes, axis=0), queries.take(query_indices, axis=0)
        )
        nodes[active], distances[active], is_unexpanded[active] = _top_k_by_distance(
            np.hstack([nodes[active], neighbours]),
            np.hstack([distances[active], neighbour_distances]),
            beam,
            np.hstack([is_unexpanded[active], is_new]),
        )
        active = active[is_unexpanded[active].any(axis=1)]
    return nodes, distances


def _select_diverse_neighbours(
    vectors: np.ndarray, candidates: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Select ``k`` neighbours in diverse directions from candidates sorted by ascending distance.

    A candidate is pruned if it is closer to an already selected neighbour than to the node. Pruned candidates
    backfill any remaining slots.
    """
    occludes = np.empty((*candidates.shape, candidates.shape[1]), bool)
    batch_size = max(
        1, _COMPONENTS_PER_BATCH // (candidates.shape[1] * vectors.shape[1])
    )
    for start in range(0, len(candidates), batch_size):
        rows = slice(start, start + batch_size)
        points = vectors[candidates[rows]] - vectors[candidates[rows, :1]]
        dot_products = points @ points.transpose(0, 2, 1)
        half_sq_norms = dot_products.diagonal(axis1=1, axis2=2) / 2
        occludes[rows] = (
            dot_products - half_sq_norms[:, :, None]
            > (half_sq_norms - distances[rows] / 2)[:, None, :]
        )
    is_pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        is_pruned[:, rank + 1 :] |= (
            occludes[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
        )
    return _top_k_by_distance(candidates, is_pruned, k)[0]


def _add_bidirectional_edges(
    vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
) -> None:
    """Link new nodes and their neighbours in both directions, then prune edges of nodes above the maximum degree."""
    degree = links.shape[1]
    links[nodes, : neighbours.shape[1]] = neighbours
    sources = nodes[(neighbours >= 0).nonzero()[0]]
    targets = neighbours[neighbours >= 0]
    order = np.argsort(targets, kind="stable")
    n_added = run_lengths(targets[order])
    targets = np.unique(targets)
    merged_links = np.hstack(
        [links[targets], np.full((len(targets), n_added.max()), -1, np.int32)]
    )
    n_existing = (merged_links >= 0).sum(axis=1)
    rows = np.repeat(np.arange(len(targets)), n_added)
    merged_links[rows, n_existing[rows] + positions_within_runs(n_added)] = sources[
        order
    ]
    links[targets] = merged_links[:, :degree]
    overflow_rows = np.flatnonzero(n_existing + n_added > degree)
    overflow_rows = overflow_rows[
        np.argsort((n_existing + n_added)[overflow_rows], kind="stable")
    ]
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        rows = overflow_rows[start : start + _BATCH_SIZE]
        candidates = merged_links[rows, : (n_existing + n_added)[rows[-1]]]
        distances = _squared_distances(
            vectors[candidates], vectors[targets[rows], None]
        )
        nearest = _top_k_by_distance(
            candidates, np.where(candidates < 0, np.inf, distances), candidates.shape[1]
        )
        links[targets[rows]] = _select_diverse_neighbours(vectors, *nearest, degree)
