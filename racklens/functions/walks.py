"""Traversal and shortest paths on a small in-memory graph within a single task."""

from heapq import heappop, heappush

import numpy as np

# Sentinel hop count for nodes with no known path.
UNREACHED = np.iinfo(np.int32).max


def breadth_first_search(
    n_nodes: int, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse each connected component breadth-first, starting from its lowest node ID.

    Return two arrays indexed by zero-based node ID: each node's root and its zero-based position
    in that root's traversal. Each column of `edges` is an undirected edge.
    """
    neighbours, offsets = _build_adjacency_index(
        n_nodes, edges.ravel(), edges[::-1].ravel()
    )
    roots = [None] * n_nodes
    visit_ranks = [0] * n_nodes
    for root in range(n_nodes):
        if roots[root] is not None:
            continue
        roots[root], queue = root, [root]
        for node in queue:
            for neighbour in neighbours[offsets[node] : offsets[node + 1]]:
                if roots[neighbour] is None:
                    roots[neighbour], visit_ranks[neighbour] = root, len(queue)
                    queue.append(neighbour)
    return np.array(roots), np.array(visit_ranks)


def update_shortest_hops(
    links: np.ndarray, current_hops: np.ndarray, candidate_hops: np.ndarray
) -> np.ndarray:
    """Merge shorter `candidate_hops` with `current_hops` and propagate them using Dijkstra's algorithm.

    Each column of `links` is a directed (source, target) edge between zero-based node IDs.
    """
    result = np.minimum(current_hops, candidate_hops)
    targets, offsets = _build_adjacency_index(len(current_hops), *links)
    improved_nodes = np.flatnonzero(candidate_hops < current_hops)
    hops = memoryview(result)
    queue = sorted(
        zip(candidate_hops[improved_nodes].tolist(), improved_nodes.tolist())
    )
    while queue:
        distance, node = heappop(queue)
        if distance > hops[node]:
            continue
        for target in targets[offsets[node] : offsets[node + 1]]:
            if distance + 1 < hops[target]:
                hops[target] = distance + 1
                heappush(queue, (distance + 1, target))
    return result


def _build_adjacency_index(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> tuple[memoryview, memoryview]:
    """Build a CSR adjacency index: `targets` sorted by source, and each node's offsets into them."""
    offsets = np.append(0, np.bincount(sources, minlength=n_nodes).cumsum())
    return memoryview(targets[sources.argsort(kind="stable")]), memoryview(offsets)
