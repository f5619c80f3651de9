"""Find a minimal set of edges connecting same-bucket fingerprints within a small Hamming distance."""

from collections.abc import Callable

import numpy as np

from tallymill.llm.kernels.lists import concat_ranges, find_runs

# Buckets up to this size are compared in one vectorised batch; larger ones are traversed individually.
_SMALL_BUCKET = 64
# Buckets of at least this size are faster to process if split first.
_LARGE_BUCKET = 256


def find_spanning_edges(
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
    split_fn: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return a (2, n) array of fingerprint pairs that span the connected components within the sorted buckets.

    ``split_fn`` maps a large bucket's key and fingerprints to one row of subkeys per fingerprint, padded with -1.
    """
    starts, sizes = find_runs(buckets)
    is_large = sizes >= _LARGE_BUCKET
    unsplit_mask = np.repeat(~is_large, sizes)
    edges = [
        _find_edges_in_buckets(
            buckets[unsplit_mask], fingerprints[unsplit_mask], max_distance
        )
    ]
    for start, size in zip(starts[is_large], sizes[is_large]):
        members = fingerprints[start : start + size]
        subkeys = split_fn(buckets[start], members)
        rows = np.nonzero(subkeys >= 0)[0]
        keys = subkeys[subkeys >= 0]
        order = np.argsort(keys)
        edges.append(
            _find_edges_in_buckets(keys[order], members[rows[order]], max_distance)
        )
    return _to_star_edges(np.hstack(edges))


def _find_edges_in_buckets(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    bits = fingerprints.view(np.uint64)
    starts, sizes = find_runs(buckets)
    is_small = sizes <= _SMALL_BUCKET
    edges = [_find_near_pairs(bits, starts[is_small], sizes[is_small], max_distance)]
    for start, size in zip(starts[~is_small], sizes[~is_small]):
        edges.append(start + _traverse_bucket(bits[start : start + size], max_distance))
    return _to_star_edges(fingerprints[np.hstack(edges)])


def _find_near_pairs(
    bits: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find all same-bucket row pairs within ``max_distance`` by comparing rows at increasing offsets."""
    rows = concat_ranges(starts, sizes)
    ends = np.repeat(starts + sizes, sizes)
    edges = [np.empty((2, 0), np.int64)]
    for offset in range(1, sizes.max(initial=0)):
        in_bounds = rows + offset < ends
        rows, ends = rows[in_bounds], ends[in_bounds]
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        edges.append(np.stack((matched_rows, matched_rows + offset)))
    return np.hstack(edges)


def _traverse_bucket(bits: np.ndarray, max_distance: int) -> np.ndarray:
    """Build one bucket's spanning forest. Comparing only against unvisited rows keeps dense clusters cheap."""
    parents = np.arange(len(bits))
    unvisited = np.arange(len(bits))
    unvisited_bits = bits
    frontier = []
    while len(unvisited):
        if frontier:
            row = frontier.pop()
        else:
            row = unvisited[0]
            unvisited = unvisited[1:]
            unvisited_bits = unvisited_bits[1:]
        is_match = np.bitwise_count(unvisited_bits ^ bits[row]) <= max_distance
        if is_match.any():
            parents[unvisited[is_match]] = row
            frontier += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
            unvisited_bits = unvisited_bits[~is_match]
    children = np.flatnonzero(parents != np.arange(len(bits)))
    return np.stack((parents[children], children))


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Replace each connected component's edges with one edge from its smallest node to every other node."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    return np.stack((nodes[roots[is_child]], nodes[is_child]))
