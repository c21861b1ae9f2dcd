"""Approximate nearest neighbour search by Euclidean distance, with one robust-pruned graph per shard.

Every row is indexed in the cell of its nearest centroid (see `routing`). Cells too large for one shard are
hash-partitioned by id, so shard size is bounded for any vector distribution. Only identical vectors share a point, and
every point is a graph node. Each tight cluster has its own graph, which is searched when the search reaches the
cluster's leader. Queries probe the shards of their nearest cells in blocks, and the top results are merged.

Vector tables have `vec_id` and `embedding` columns. Rows are ignored if the id is null, or if the vector is null,
empty or zero or has a null or non-finite component. Only vectors of the same dimension are compared, and duplicate
rows count once. An id with several vectors is queried with the smallest and appears at most once in a query's results.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexleaf.functions.arrays import concat_ranges
from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.llm.batches import to_list_array, lengths_to_offsets, flatten_list_array
from hexleaf.llm.groups import broadcast_if_small
from hexleaf.llm.routing import (
    IvfLayout,
    RoutingSettings,
    to_embedding_matrix,
    fit_layout,
    estimate_num_probes,
    read_layout,
    route_to_cells,
)
from hexleaf.llm.vector_graph import (
    GraphSettings,
    beam_search,
    build_graph,
    find_representatives,
)
from hexleaf.operators.joins import repartition_for_fanout
from hexleaf.scratch import stage_as_parquet

# The first point of each shard stores its cell's centroid, so the index table is self-contained.
INDEX_SCHEMA = (
    "dimensions int, cell int, shard int, point int, leader int, vec_ids array<bigint>, embedding {}, "
    "edges array<int>, centroid array<double>"
)

_CELL_KEY = ["dimensions", "cell"]
_QUERIES_PER_BLOCK = 16_384
_QUERIES_AT_ONCE = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class _Shard(NamedTuple):
    """An in-memory shard: all leaders first, then each leader's members. Edge indices are relative to each slice."""

    points: np.ndarray
    leaders: np.ndarray
    edges: np.ndarray


# Maps a shard and a batch of query vectors to a boolean mask of candidate points per query.
_CandidateGenerator = Callable[[_Shard, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    routing: RoutingSettings = RoutingSettings(),
) -> DataFrame:
    """Build the graph index as a table with `INDEX_SCHEMA`, one row per point. Materialize it before searching."""
    valid_vectors = _filter_valid_vectors(vectors)
    layout = fit_layout(valid_vectors, settings.shard_rows, routing)
    routed = route_to_cells(valid_vectors, layout, probes=1)
    shard_counts = routed.groupBy(*_CELL_KEY).agg(
        *to_aliased_columns(
            shards=f"greatest(bigint(round(count(*) / {settings.shard_rows})), 1)"
        )
    )
    sharded = derive_columns(
        routed.join(broadcast_if_small(stage_as_parquet(shard_counts)), _CELL_KEY),
        shard="int(pmod(xxhash64(vec_id), shards))",
    )
    shards = repartition_for_fanout(
        sharded.drop("shards"), *_CELL_KEY, "shard"
    ).groupBy(*_CELL_KEY, "shard")
    schema = INDEX_SCHEMA.format(
        valid_vectors.schema["embedding"].dataType.simpleString()
    )
    return shards.applyInArrow(
        lambda shard: _build_shard_index(shard, layout, settings), schema
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
    routing: RoutingSettings = RoutingSettings(),
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query: query_id, rank (1-based), vec_id and score.

    A query's own id is excluded. The score is the exact distance in double precision; ties go to the lower id.
    """

    def find_beam_candidates(shard: _Shard, query_vectors: np.ndarray) -> np.ndarray:
        is_candidate = np.full((len(query_vectors), len(shard.points) + 1), False)
        beam_width = max(settings.search_beam, 2 * k)
        for graph_slice in _graph_slices(shard.leaders):
            active_queries = (
                np.flatnonzero(is_candidate[:, shard.leaders[graph_slice.start]])
                if graph_slice.start
                else np.arange(len(query_vectors))
            )
            if len(active_queries):
                nodes, local_queries = _to_local_coordinates(
                    shard.points[graph_slice],
                    query_vectors[active_queries],
                    is_cluster=graph_slice.start > 0,
                )
                beams, _ = beam_search(
                    nodes, shard.edges[graph_slice], local_queries, beam_width
                )
                is_candidate[
                    active_queries[:, None],
                    np.where(beams < 0, -1, graph_slice.start + beams),
                ] = True
        return is_candidate[:, :-1]

    layout = read_layout(index)
    valid_queries = _prepare_queries(queries)
    return _search_shards(
        index,
        route_to_cells(
            valid_queries,
            layout,
            estimate_num_probes(index, valid_queries, layout, k, routing),
        ),
        k,
        find_beam_candidates,
    )


def search_exact(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Like `search`, but scan every cell by brute force. Use as ground truth to measure recall on a query sample."""

    def find_exact_candidates(shard: _Shard, query_vectors: np.ndarray) -> np.ndarray:
        distances = np.array(
            [_euclidean_distances(shard.points, query) for query in query_vectors]
        )
        return (
            distances <= np.sort(distances, axis=1)[:, [min(k, len(shard.points) - 1)]]
        )

    return _search_shards(
        index,
        route_to_cells(_prepare_queries(queries), read_layout(index), probes=None),
        k,
        find_exact_candidates,
    )


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `found`, or 1 if `exact` is empty."""
    matched = exact.join(
        found.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return matched.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dimensions"
    )
    return rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _prepare_queries(queries: DataFrame) -> DataFrame:
    ranked = derive_columns(
        _filter_valid_vectors(queries),
        copy="row_number() OVER (PARTITION BY vec_id ORDER BY embedding)",
    )
    return stage_as_parquet(ranked.filter("copy = 1").drop("copy"))


def _build_shard_index(
    shard: pa.Table, layout: IvfLayout, settings: GraphSettings
) -> pa.Table:
    shard = _deduplicate_by_id(shard)
    vectors, first_indices, row_to_point = np.unique(
        to_embedding_matrix(shard), axis=0, return_index=True, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    leaders = permutation[
        find_representatives(_rescale_to_float32(vectors, vectors)[permutation])
    ]
    leaders_first = np.argsort(
        np.where(leaders == permutation, -1, leaders), kind="stable"
    )
    order, leaders = permutation[leaders_first], leaders[leaders_first]
    point_ids = np.argsort(order).astype(np.int32)
    local_coordinates = (
        _to_local_coordinates(
            vectors[order[graph_slice]], is_cluster=graph_slice.start > 0
        )
        for graph_slice in _graph_slices(point_ids[leaders])
    )
    edges = np.vstack([build_graph(nodes, settings) for (nodes,) in local_coordinates])
    row_to_point = point_ids[row_to_point.ravel()]
    rows = shard.take(first_indices[order])
    member_ids = shard["vec_id"].to_numpy()[np.argsort(row_to_point, kind="stable")]
    cells = layout.get(vectors.shape[1])
    centroid = cells.centroids[rows["cell"][0].as_py()] if cells else None
    return pa.table(
        {
            "dimensions": rows["dimensions"],
            "cell": rows["cell"],
            "shard": rows["shard"],
            "point": point_ids[order],
            "leader": point_ids[leaders],
            "vec_ids": to_list_array(
                member_ids, lengths_to_offsets(np.bincount(row_to_point))
            ),
            "embedding": rows["embedding"],
            "edges": to_list_array(
                edges.ravel(), np.arange(len(edges) + 1) * settings.degree
            ),
            "centroid": pa.array(
                [centroid, *[None] * (len(rows) - 1)], pa.list_(pa.float64())
            ),
        }
    )


def _search_shards(
    index: DataFrame,
    routed_queries: DataFrame,
    k: int,
    find_candidates: _CandidateGenerator,
) -> DataFrame:
    """Search every shard of a cell with the queries routed to it, in blocks of bounded size, and merge the results.

    Cells that no query probes are not shuffled.
    """
    block_counts = routed_queries.groupBy(*_CELL_KEY).agg(
        *to_aliased_columns(blocks=f"int(ceil(count(*) / {_QUERIES_PER_BLOCK}))")
    )
    last_shards = (
        index.filter("point = 0")
        .groupBy(*_CELL_KEY)
        .agg(*to_aliased_columns(last_shard="max(shard)"))
    )
    cells = broadcast_if_small(
        stage_as_parquet(block_counts.join(last_shards, _CELL_KEY))
    )
    shards = index.drop("centroid").join(cells, _CELL_KEY)
    shards = shards.selectExpr(
        "* EXCEPT (blocks, last_shard)", "explode(sequence(0, blocks - 1)) AS block"
    )
    queries = routed_queries.join(cells, _CELL_KEY).selectExpr(
        *routed_queries.columns,
        "int(pmod(xxhash64(vec_id), blocks)) AS block",
        "explode(sequence(0, last_shard)) AS shard",
    )
    group_keys = (*_CELL_KEY, "shard", "block")
    cogrouped = (
        repartition_for_fanout(shards, *group_keys)
        .groupBy(*group_keys)
        .cogroup(repartition_for_fanout(queries, *group_keys).groupBy(*group_keys))
    )
    shard_results = cogrouped.applyInArrow(
        lambda shard, block: _search_block(shard, block, k, find_candidates),
        "query_id bigint, vec_id bigint, score double",
    )
    merged = (
        shard_results.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(*to_aliased_columns(score="min(score)"))
    )
    ranked = derive_columns(
        merged, rank="row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"
    )
    return ranked.filter(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def _search_block(
    shard: pa.Table, block: pa.Table, k: int, find_candidates: _CandidateGenerator
) -> pa.Table:
    """Return the top `k` rows of a shard for each query in the block, considering only candidate points."""
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("point")
    block = _deduplicate_by_id(block)
    points = to_embedding_matrix(shard)
    leaders = shard["leader"].to_numpy()
    graph = _Shard(
        points, leaders, flatten_list_array(shard["edges"])[0].reshape(len(points), -1)
    )
    member_ids, offsets = flatten_list_array(shard["vec_ids"])
    # Rows sharing a point tie on distance, so only the k lowest ids matter, plus one in case the query's id is there.
    member_counts = np.minimum(np.diff(offsets), k + 1)
    results = []
    for start in range(0, len(block), _QUERIES_AT_ONCE):
        batch = block.slice(start, _QUERIES_AT_ONCE)
        query_vectors = to_embedding_matrix(batch)
        is_candidate = find_candidates(graph, query_vectors)
        query_indices, point_indices = np.nonzero(is_candidate)
        distances = [
            _euclidean_distances(points[mask], query)
            for mask, query in zip(is_candidate, query_vectors)
        ]
        scores = np.repeat(np.concatenate(distances), member_counts[point_indices])
        query_ids = np.repeat(
            batch["vec_id"].to_numpy()[query_indices], member_counts[point_indices]
        )
        vec_ids = member_ids[
            concat_ranges(offsets[point_indices], member_counts[point_indices])
        ]
        order = np.lexsort([vec_ids, scores, query_ids])
        order = order[vec_ids[order] != query_ids[order]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
        results.append(
            pa.table(
                [query_ids[top_k], vec_ids[top_k], scores[top_k]], schema=_RESULT_SCHEMA
            )
        )
    return pa.concat_tables(results)


def _graph_slices(leaders: np.ndarray) -> list[slice]:
    """Return one slice per graph in a shard: first all leaders, then the members of each leader that has any."""
    boundaries = (
        np.flatnonzero(
            np.diff(np.where(leaders == np.arange(len(leaders)), -1, leaders))
        )
        + 1
    )
    return [
        slice(start, end) for start, end in pairwise([0, *boundaries, len(leaders)])
    ]


def _to_local_coordinates(
    nodes: np.ndarray, *others: np.ndarray, is_cluster: bool
) -> list[np.ndarray]:
    """Rescale vectors to float32, centring clusters first so that small differences within them are not lost."""
    origin = nodes.mean(axis=0) if is_cluster and len(nodes) > 1 else 0
    return [
        _rescale_to_float32(vectors - origin, nodes - origin)
        for vectors in (nodes, *others)
    ]


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    """Return one row per id, sorted by id, keeping the vector with the lowest component sum."""
    ids = rows["vec_id"].to_numpy()
    order = np.lexsort([to_embedding_matrix(rows).sum(axis=1), ids])
    return rows.take(order[np.unique(ids[order], return_index=True)[1]])


def _euclidean_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - others).sum(axis=-1))


def _rescale_to_float32(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Convert to float32 for graph traversal, scaled by the median magnitude of `points` so squares do not overflow."""
    return np.clip(vectors / np.median(np.abs(points).max(axis=1)), -1e15, 1e15).astype(
        np.float32
    )
