"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), vectorised across trees.

A tree is stored as two parallel lists. ``nodes`` holds its fingerprints, root first. ``edges``
holds ``parent * 65 + distance`` for each node: a child is keyed by its Hamming distance to the
parent, and every node in its subtree is at that same distance from the parent.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tickbars.llm.arrays import (
    bounded_slices,
    flatten_lists,
    to_list_column,
    parent_indices,
    concat_ranges,
)

_NUM_DISTANCES = 65
_NO_PARENT = -1
_VISITS_PER_BATCH = 2**20


def hamming(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)).astype(np.int64)


def build_edges(nodes: pa.Array) -> pa.Array:
    """Build the tree edges for each fingerprint list, one level of all trees per pass."""
    values, offsets = flatten_lists(nodes)
    root = offsets[parent_indices(offsets)]
    edges = np.full(len(values), _NO_PARENT, np.int32)
    pending = np.flatnonzero(root != np.arange(len(values)))
    parent = root[pending]
    while len(pending):
        edge_keys = parent * _NUM_DISTANCES + hamming(values[pending], values[parent])
        new_edges, first_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        edges[children] = new_edges - root[children] * _NUM_DISTANCES
        pending = np.delete(pending, first_idx)
        parent = np.delete(children[edge_idx], first_idx)
    return to_list_column(edges, offsets)


def search(
    nodes: pa.Array, edges: pa.Array, probes: pa.Array, radius: int
) -> Iterator[np.ndarray]:
    """Search each row's tree for fingerprints within ``radius`` of that row's probes.

    Yields (probe, match) pairs as arrays of shape (2, n), excluding exact matches. At a node at
    distance d, the triangle inequality prunes all edges outside d - radius to d + radius.
    """
    values, offsets = flatten_lists(nodes)
    local_edges = flatten_lists(edges)[0]
    global_edges = local_edges + offsets[parent_indices(offsets)] * _NUM_DISTANCES
    edge_keys = np.where(local_edges == _NO_PARENT, _NO_PARENT, global_edges)
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]

    all_probes, probe_offsets = flatten_lists(probes)
    tree_idx = parent_indices(probe_offsets)
    for probe_slice in bounded_slices(np.diff(offsets)[tree_idx], _VISITS_PER_BATCH):
        probe = all_probes[probe_slice]
        node = offsets[tree_idx[probe_slice]]
        while len(probe):
            distance = hamming(probe, values[node])
            is_match = (distance > 0) & (distance <= radius)
            yield np.stack([probe[is_match], values[node[is_match]]])
            min_key = node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_key = node * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            start = np.searchsorted(edge_keys, min_key)
            count = np.searchsorted(edge_keys, max_key, "right") - start
            probe = np.repeat(probe, count)
            node = children[concat_ranges(start, count)]
