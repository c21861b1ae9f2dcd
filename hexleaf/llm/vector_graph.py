"""Approximate nearest neighbour graph index for one shard of vectors (Subramanya et al., "DiskANN", 2019).

Points are inserted in batches. A greedy search finds candidate neighbours for each point, and robust pruning selects a
diverse subset: a candidate is dropped if a selected neighbour is `relaxation` times closer to it than the point is.
Reverse edges are then added, and nodes with too many edges are pruned again. Operations are vectorized over the batch.
"""

from dataclasses import dataclass

import numpy as np

_NUM_ENTRY_POINTS = 32
_EXPANSIONS_PER_STEP = 4
_POINTS_PER_BATCH = 256
_NUM_PIVOTS = 256
_CACHE_BLOCK_VALUES = 2**15
_NEAR_DUPLICATE_DISTANCE = 0.15
_NO_NODE = -1


@dataclass(frozen=True)
class GraphSettings:
    """Graph build and search parameters. `shard_rows` is the expected shard size, which bounds task memory."""

    shard_rows: int = 4096
    degree: int = 32
    build_beam: int = 48
    search_beam: int = 96
    relaxation: float = 1.2


def find_representatives(points: np.ndarray) -> np.ndarray:
    """Return the index of each point's representative in the graph: the point itself, unless it is a near duplicate.

    A large cluster of near duplicates would saturate the beam of any search that reaches it. `points` must be in random
    order, so that any such cluster has a member among the first few hundred points (the pivots). The cluster is assigned
    to the first pivot that is much closer to it than the pivots are to each other.
    """
    centred = points - np.median(points[:_NUM_PIVOTS], axis=0)
    sq_norms = _squared_norms(centred)
    pivot_distances = (
        sq_norms[:, None]
        + sq_norms[:_NUM_PIVOTS]
        - 2 * centred @ centred[:_NUM_PIVOTS].T
    )
    is_near = pivot_distances < _NEAR_DUPLICATE_DISTANCE**2 * np.median(
        pivot_distances[:_NUM_PIVOTS]
    )
    representatives = np.arange(len(points))
    for pivot in np.flatnonzero(is_near.sum(axis=0) > _NUM_ENTRY_POINTS):
        if representatives[pivot] == pivot:
            representatives[is_near[:, pivot] & (representatives > pivot)] = pivot
    return representatives


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build adjacency lists for distinct, randomly ordered points: up to `degree` out-neighbours per row, padded with -1."""
    edges = np.full((len(points), 2 * settings.degree), _NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        batch = np.arange(
            num_inserted,
            min(
                num_inserted + min(num_inserted // 2 + 1, _POINTS_PER_BATCH),
                len(points),
            ),
        )
        candidates = beam_search(
            points[:num_inserted], edges, points[batch], settings.build_beam
        )[1]
        neighbours = robust_prune(points, batch, candidates, settings)
        edges[batch, : settings.degree] = neighbours
        _add_reverse_edges(
            points,
            edges,
            np.repeat(batch, settings.degree),
            neighbours.ravel(),
            settings,
        )
        num_inserted += len(batch)
    overfull_nodes = np.flatnonzero(edges[:, settings.degree] != _NO_NODE)
    edges[overfull_nodes, : settings.degree] = robust_prune(
        points, overfull_nodes, edges[overfull_nodes], settings
    )
    return edges[:, : settings.degree]


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, ...]:
    """Return the `beam_width` nearest points found and all expanded points for each query, padded with -1.

    The search starts from the earliest inserted points, which have the longest edges, and expands the nearest
    unexpanded points in the beam until none remain.
    """
    rows = np.arange(len(queries))[:, None]
    # Column 0 is a sentinel for padding. Stamps deduplicate edges to the same point by recording which was written last.
    visit_stamps = np.zeros((len(queries), len(points) + 1), np.int16)
    visit_stamps[:, 0] = _NO_NODE
    beam = np.full((len(queries), beam_width), _NO_NODE)
    distances = np.full(beam.shape, np.inf, points.dtype)
    is_unexpanded = np.full(beam.shape, False)
    candidates = np.tile(
        np.arange(min(len(points), _NUM_ENTRY_POINTS)), (len(queries), 1)
    )
    expanded_history = []
    while True:
        flat_indices = (rows * visit_stamps.shape[1] + 1 + candidates).ravel()
        unvisited = np.flatnonzero(visit_stamps.take(flat_indices) == 0)
        flat_indices = flat_indices[unvisited]
        new_stamps = (unvisited % candidates.shape[1] + 1).astype(visit_stamps.dtype)
        visit_stamps.put(flat_indices, new_stamps)
        unvisited = unvisited[visit_stamps.take(flat_indices) == new_stamps]
        candidate_distances = np.full(candidates.shape, np.inf, points.dtype)
        candidate_distances.put(
            unvisited,
            _squared_distances(
                points,
                candidates.take(unvisited),
                queries,
                unvisited // candidates.shape[1],
            ),
        )
        is_new = np.isfinite(candidate_distances)

        distances = np.hstack([distances, candidate_distances])
        nearest = rows, np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
        distances = distances[nearest]
        beam = np.hstack([beam, np.where(is_new, candidates, _NO_NODE)])[nearest]
        is_unexpanded = np.hstack([is_unexpanded, is_new])[nearest]
        if not is_unexpanded.any():
            return beam, np.hstack(expanded_history)
        to_expand = (
            rows,
            np.argsort(~is_unexpanded, axis=1, kind="stable")[:, :_EXPANSIONS_PER_STEP],
        )
        expanded = np.where(is_unexpanded[to_expand], beam[to_expand], _NO_NODE)
        is_unexpanded[to_expand] = False
        expanded_history.append(expanded)
        candidates = np.where(
            expanded[..., None] == _NO_NODE, _NO_NODE, edges[expanded]
        ).reshape(len(queries), -1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select up to `degree` neighbours for each node from its distinct candidates.

    Strict pruning is applied first, which preserves the long-range edges out of dense clusters. The remaining slots are
    then filled using the relaxed rule.
    """
    if len(nodes) > _POINTS_PER_BATCH:
        batches = np.array_split(
            np.arange(len(nodes)), -(-len(nodes) // _POINTS_PER_BATCH)
        )
        return np.vstack(
            [
                robust_prune(points, nodes[batch], candidates[batch], settings)
                for batch in batches
            ]
        )
    rows = np.arange(len(nodes))
    max_candidates = (candidates != _NO_NODE).sum(axis=1).max(initial=1)
    candidates = np.sort(candidates, axis=1)[:, -max_candidates:]
    diffs = points[candidates] - points[nodes, None]
    node_distances = _squared_norms(diffs)
    pairwise_distances = (
        node_distances[:, :, None]
        + node_distances[:, None, :]
        - 2 * diffs @ diffs.transpose(0, 2, 1)
    )
    is_available = candidates != _NO_NODE
    min_neighbour_distances = np.full(candidates.shape, np.inf, points.dtype)
    neighbours = np.full((len(nodes), settings.degree), _NO_NODE, np.int32)
    for slot in range(settings.degree):
        is_eligible = is_available & (min_neighbour_distances > node_distances)
        is_eligible_relaxed = is_available & (
            settings.relaxation**2 * min_neighbour_distances > node_distances
        )
        is_eligible = np.where(
            is_eligible.any(axis=1, keepdims=True), is_eligible, is_eligible_relaxed
        )
        nearest = np.where(is_eligible, node_distances, np.inf).argmin(axis=1)
        neighbours[:, slot] = np.where(
            is_eligible[rows, nearest], candidates[rows, nearest], _NO_NODE
        )
        is_available[rows, nearest] = False
        np.minimum(
            min_neighbour_distances,
            pairwise_distances[rows, nearest],
            out=min_neighbour_distances,
        )
    return neighbours


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    settings: GraphSettings,
):
    """Add edges from `targets` back to `sources`, pruning a node whenever its adjacency list overflows."""
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets == _NO_NODE) :]
    sources, targets = sources[order], targets[order]
    while len(targets):
        slots = (
            (edges[targets] != _NO_NODE).sum(axis=1)
            + np.arange(len(targets))
            - np.searchsorted(targets, targets)
        )
        has_capacity = slots < edges.shape[1]
        edges[targets[has_capacity], slots[has_capacity]] = sources[has_capacity]
        sources = sources[~has_capacity]
        targets = targets[~has_capacity]
        full_nodes = np.unique(targets)
        edges[full_nodes, : settings.degree] = robust_prune(
            points, full_nodes, edges[full_nodes], settings
        )
        edges[full_nodes, settings.degree :] = _NO_NODE


def _squared_distances(
    points: np.ndarray,
    point_indices: np.ndarray,
    queries: np.ndarray,
    query_indices: np.ndarray,
) -> np.ndarray:
    """Compute the squared distance of each (point, query) pair, in blocks that fit in the CPU cache."""
    distances = np.empty(len(point_indices), points.dtype)
    block_size = _CACHE_BLOCK_VALUES // points.shape[1] + 1
    for start in range(0, len(point_indices), block_size):
        diffs = points.take(point_indices[start : start + block_size], axis=0)
        diffs -= queries.take(query_indices[start : start + block_size], axis=0)
        distances[start : start + block_size] = _squared_norms(diffs)
    return distances


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
