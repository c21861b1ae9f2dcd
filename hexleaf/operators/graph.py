"""Connected components and shortest paths for graphs with spatially local edges, such as cell adjacency graphs.

Nodes are partitioned into regions of bounded size. A task solves one region in memory, and Spark iterates only
over cross-region connections. The partitioning affects the number of iterations but not the results.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hexleaf.functions.arrays import connected_component_labels, concat_ranges
from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.operators.joins import repartition_for_fanout
from hexleaf.scratch import Stage, checkpoint_dataframe, staging

_UNREACHABLE = np.iinfo(np.int64).max


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Given nodes(node, region) and edges(node, other) among them, label each `component` by its minimum node id."""
    region_edges = nodes.join(edges, "node", "left").selectExpr(
        "region", "node", "coalesce(other, node) AS other"
    )
    by_region = repartition_for_fanout(region_edges, "region").groupBy("region")
    local_components = checkpoint_dataframe(
        by_region.applyInArrow(
            _find_local_components, "node bigint, piece bigint, is_own boolean"
        )
    )
    merged = merge_connected_fragments(
        local_components.filter("is_own"),
        local_components.selectExpr("piece", "node AS contact"),
    )
    return merged.selectExpr("node", "whole AS component")


def merge_connected_fragments(df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add the component id (`whole`) of each row's fragment (`piece`), given contacts(piece, contact).

    Fragments that share a `contact` are connected. A component's id is its minimum fragment id.
    """
    fragment_edges = contacts.selectExpr(
        "piece", "min(piece) OVER (PARTITION BY contact) AS whole"
    )
    stars = contract_to_stars(fragment_edges.filter("piece != whole").distinct())
    return derive_columns(
        df.join(stars, "piece", "left"), whole="coalesce(whole, piece)"
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Given edges(piece, whole) from higher to lower ids, link each fragment to the minimum id in its component.

    Converges in a logarithmic number of iterations (Kiveris et al., "Connected components in MapReduce and beyond", 2014).
    """
    edges = checkpoint_dataframe(edges)
    if _is_star_forest(edges):
        return edges
    with staging(edges.sparkSession) as stage:
        while True:
            edges = _small_star_step(_large_star_step(edges, stage), stage)
            if _is_star_forest(edges):
                return checkpoint_dataframe(edges)


def find_nearest_sources(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Given nodes(node, region, is_source), find each node's nearest `source` and its distance in `hops`.

    Ties go to the lowest source id. Each iteration searches only the regions that received a shorter path from
    another region in the previous iteration, and materialises only the paths that it improved.
    """
    adjacency = edges.groupBy("node").agg(
        *to_aliased_columns(others="collect_list(other)")
    )
    with staging(nodes.sparkSession) as stage:
        graph = stage(nodes.join(adjacency, "node", "left"))
        initial_paths = graph.filter("is_source").selectExpr(
            "node", "struct(0 AS hops, node AS source) AS way"
        )
        path_updates, frontier = [initial_paths], initial_paths
        while not frontier.isEmpty():
            best_paths = _merge_shortest_paths(path_updates)
            active_regions = graph.join(frontier, "node", "left_semi").select("region")
            active_nodes = graph.join(active_regions, "region", "left_semi").join(
                best_paths, "node", "left"
            )
            region_paths = repartition_for_fanout(
                active_nodes.select("region", "node", "others", "way.*"), "region"
            ).groupBy("region")
            region_paths = region_paths.applyInArrow(
                _run_local_bfs,
                "node bigint, hops int, source bigint, is_foreign boolean",
            )
            candidate_paths = region_paths.groupBy("node").agg(
                *to_aliased_columns(
                    offer="min(struct(struct(hops, source) AS way, is_foreign))"
                )
            )
            improved_paths = candidate_paths.join(best_paths, "node", "left").filter(
                "way IS NULL OR offer.way < way"
            )
            improved_paths = stage(improved_paths.select("node", "offer.*"))
            path_updates.append(improved_paths.select("node", "way"))
            frontier = improved_paths.filter("is_foreign")
        return checkpoint_dataframe(
            graph.join(_merge_shortest_paths(path_updates), "node", "left").select(
                "node", "way.hops", "way.source"
            )
        )


def _merge_shortest_paths(path_updates: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, path_updates)
        .groupBy("node")
        .agg(*to_aliased_columns(way="min(way)"))
    )


def _find_local_components(edges: pa.Table) -> pa.Table:
    """Label a region's nodes and their external neighbours with the minimum node id in their local component."""
    src = edges["node"].to_numpy()
    dst = edges["other"].to_numpy()
    nodes = np.union1d(src, dst)
    labels = connected_component_labels(
        len(nodes), np.searchsorted(nodes, src), np.searchsorted(nodes, dst)
    )
    return pa.table(
        {"node": nodes, "piece": nodes[labels], "is_own": np.isin(nodes, src)}
    )


def _run_local_bfs(region: pa.Table) -> pa.Table:
    """Run a vectorised multi-source BFS and return the improved paths within a region and one hop beyond it."""
    region = region.sort_by("node")
    local_nodes = region["node"].to_numpy()
    neighbours = pc.list_flatten(region["others"]).to_numpy()
    nodes = np.union1d(local_nodes, neighbours)
    targets = np.searchsorted(nodes, neighbours)
    degrees = np.zeros(len(nodes), np.int64)
    degrees[np.searchsorted(nodes, local_nodes)] = (
        pc.list_value_length(region["others"]).fill_null(0).to_numpy()
    )
    edge_offsets = np.cumsum(degrees) - degrees

    # Encode each path's cost as hops * len(sources) + source rank, so that costs sort by hops and then by source.
    seeds = region.filter(region["hops"].is_valid())
    sources, source_ranks = np.unique(seeds["source"].to_numpy(), return_inverse=True)
    frontier = np.searchsorted(nodes, seeds["node"].to_numpy())
    initial_costs = np.full(len(nodes), _UNREACHABLE)
    initial_costs[frontier] = (
        seeds["hops"].to_numpy().astype(np.int64) * len(sources) + source_ranks
    )
    costs = initial_costs.copy()
    while len(frontier):
        frontier_targets = targets[
            concat_ranges(edge_offsets[frontier], degrees[frontier])
        ]
        candidate_costs = np.repeat(costs[frontier] + len(sources), degrees[frontier])
        frontier = np.unique(
            frontier_targets[candidate_costs < costs[frontier_targets]]
        )
        np.minimum.at(costs, frontier_targets, candidate_costs)

    updated_nodes = nodes[costs < initial_costs]
    hops, ranks = np.divmod(costs[costs < initial_costs], len(sources))
    return pa.table(
        {
            "node": updated_nodes,
            "hops": hops.astype(np.int32),
            "source": sources[ranks],
            "is_foreign": ~np.isin(updated_nodes, local_nodes),
        }
    )


def _large_star_step(edges: DataFrame, stage: Stage) -> DataFrame:
    """Redirect each edge from its lower endpoint to that endpoint's minimum neighbour, if it has a lower one."""
    min_neighbours = _compute_min_neighbours(edges, stage).withColumnRenamed(
        "piece", "whole"
    )
    redirected = edges.join(min_neighbours, "whole", "left").selectExpr(
        "piece", "coalesce(lowest, whole) AS whole"
    )
    return stage(redirected.distinct())


def _small_star_step(edges: DataFrame, stage: Stage) -> DataFrame:
    """Link each fragment and all of its lower neighbours to its minimum neighbour."""
    redirected = edges.join(_compute_min_neighbours(edges, stage), "piece").selectExpr(
        "explode(array(piece, whole)) AS piece", "lowest AS whole"
    )
    return stage(redirected.filter("piece != whole").distinct())


def _compute_min_neighbours(edges: DataFrame, stage: Stage) -> DataFrame:
    """Materialise each fragment's minimum neighbour before the join, so AQE can split a large star's skewed partition."""
    return stage(edges.groupBy("piece").agg(*to_aliased_columns(lowest="min(whole)")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no fragment has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.selectExpr("stack(2, piece, 1, whole, 0) AS (piece, leads_on)")
    fragments = endpoints.groupBy("piece").agg(
        *to_aliased_columns(is_tangled="sum(leads_on) > 0 AND count(*) > 1")
    )
    return fragments.filter("is_tangled").isEmpty()
