"""Tests for connected components and distances against breadth-first search, with regions that force many iterations."""

import numpy as np
import pytest

from hexleaf.operators import graph
from tests.builders import make_df, collect_tuples

NUM_NODES = 160


def reference_distances(source: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    distances, frontier = {source: 0}, {source}
    while frontier := {b for a, b in edges if a in frontier and b not in distances}:
        distances.update(dict.fromkeys(frontier, max(distances.values()) + 1))
    return distances


def symmetrize_edges(pairs) -> list[tuple[int, int]]:
    return sorted({edge for a, b in pairs if a != b for edge in ((a, b), (b, a))})


@pytest.mark.parametrize("regions", [1, NUM_NODES])
def test_connected_components_of_shuffled_chain_and_sparse_random_graph(spark, regions):
    rng = np.random.default_rng(7)
    chain = rng.permutation(80).tolist()
    edges = symmetrize_edges(
        [*zip(chain, chain[1:]), *rng.integers(80, NUM_NODES, (50, 2)).tolist()]
    )
    actual = graph.connected_components(
        make_df(
            spark,
            "node bigint, region int",
            [(node, node % regions) for node in range(NUM_NODES)],
        ),
        make_df(spark, "node bigint, other bigint", edges),
    )
    assert collect_tuples(actual) == [
        (node, min(reference_distances(node, edges))) for node in range(NUM_NODES)
    ]


@pytest.mark.parametrize("sources", [(), (3, 77, 78, 140)])
def test_nearest_source_breaks_ties_by_lowest_id(spark, sources):
    lattice = [
        (node, node + step)
        for node in range(150)
        for step in (1, 10)
        if node + step < 150
    ]
    edges = symmetrize_edges(
        edge
        for edge, draw in zip(lattice, np.random.default_rng(8).random(300))
        if draw < 0.7
    )
    distances = {source: reference_distances(source, edges) for source in sources}
    actual = graph.find_nearest_sources(
        make_df(
            spark,
            "node bigint, region int, is_source boolean",
            [(n, n // 25, n in sources) for n in range(NUM_NODES)],
        ),
        make_df(spark, "node bigint, other bigint", edges),
    )
    candidates = [
        [(hops[node], source) for source, hops in distances.items() if node in hops]
        for node in range(NUM_NODES)
    ]
    assert collect_tuples(actual) == [
        (node, *min(candidates[node], default=(None, None)))
        for node in range(NUM_NODES)
    ]
