"""Connected components of a small in-memory graph within a single task."""

import numpy as np


def find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Map each zero-based node to the lowest ID in its component. `edges` has shape (2, n_edges)."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
