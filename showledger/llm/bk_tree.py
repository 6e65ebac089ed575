"""Array-backed BK-trees over 64-bit fingerprints that can be stored in a row and queried in batches.

Based on Burkhard and Keller, "Some Approaches to Best-Match File Searching" (1973).
"""

from typing import NamedTuple

import numpy as np

from showledger.llm.arrays import ranges

_NUM_DISTANCES = 65


class BkForest(NamedTuple):
    """One BK-tree per cell. The edge from a node to its child at Hamming distance d has the key `node * 65 + d`."""

    fingerprints: np.ndarray
    cells: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(cells: np.ndarray, fingerprints: np.ndarray) -> BkForest:
    """Build the trees level by level: the first fingerprint on each edge becomes the child, the rest its descendants."""
    distinct_cells, roots, cell_indices = np.unique(
        cells, return_index=True, return_inverse=True
    )
    pending = np.delete(np.arange(len(cells)), roots)
    parents = roots[cell_indices[pending]]
    edges, children = [pending[:0]], [pending[:0]]
    while len(pending):
        edge_keys = parents * _NUM_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        new_edges, first_indices, edge_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edges.append(new_edges)
        children.append(pending[first_indices])
        parents = np.delete(pending[first_indices][edge_indices], first_indices)
        pending = np.delete(pending, first_indices)
    edges = np.concatenate(edges)
    children = np.concatenate(children)
    order = np.argsort(edges)
    return BkForest(fingerprints, distinct_cells, roots, edges[order], children[order])


def search_forest(
    forest: BkForest, cells: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query with every fingerprint within `radius` in its cell's tree. The cell must exist in the forest.

    By the triangle inequality, only edges within `radius` of the query's distance to a node can lead to a match.
    """
    nodes = forest.roots[np.searchsorted(forest.cells, cells)]
    matched_queries = [queries[:0]]
    matched_fingerprints = [queries[:0]]
    while len(nodes):
        distances = hamming_distance(queries, forest.fingerprints[nodes])
        matched_queries.append(queries[distances <= radius])
        matched_fingerprints.append(forest.fingerprints[nodes[distances <= radius]])
        start = np.searchsorted(
            forest.edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
        )
        stop = np.searchsorted(
            forest.edges,
            nodes * _NUM_DISTANCES + np.minimum(distances + radius + 1, _NUM_DISTANCES),
        )
        queries = np.repeat(queries, stop - start)
        nodes = forest.children[ranges(start, stop - start)]
    return np.concatenate(matched_queries), np.concatenate(matched_fingerprints)
