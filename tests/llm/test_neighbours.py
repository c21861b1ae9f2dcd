"""Tests for graph-based approximate nearest neighbour search, compared with brute force."""

import numpy as np
import pytest

from hexleaf.llm import neighbours, queries
from hexleaf.llm.routing import RoutingSettings, estimate_num_probes, read_layout
from hexleaf.llm.vector_graph import (
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
)
from hexleaf.scratch import stage_as_parquet
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<float>", rows)
    )


def reference_neighbours(
    vectors: dict[int, list], query_ids, k: int = 10
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[ids == query_id], axis=1)
        nearest = [idx for idx in np.lexsort([ids, distances]) if ids[idx] != query_id][
            :k
        ]
        for rank, idx in enumerate(nearest, 1):
            results.append(
                (query_id, rank, ids[idx], pytest.approx(distances[idx], rel=1e-12))
            )
    return results


def test_robust_prune_drops_occluded_candidate_unless_relaxed():
    points = np.array([[0, 0], [1, 0], [2, 0], [-3, 0], [0.6, 2]], np.float32)

    def prune(relaxation: float) -> list[int]:
        settings = GraphSettings(degree=4, relaxation=relaxation)
        return robust_prune(
            points, np.array([0]), np.array([[4, -1, 2, 3, 1]]), settings
        )[0].tolist()

    assert prune(1.0) == [1, 3, -1, -1] and prune(1.2) == [1, 3, 4, -1]


def test_beam_search_expands_small_fraction_of_graph():
    points, targets = np.split(
        np.random.default_rng(0).normal(size=(3100, 24)).astype(np.float32), [3000]
    )
    edges = build_graph(points, GraphSettings())
    beams, expanded = beam_search(points, edges, targets, 96)
    exact = np.linalg.norm(points - targets[:, None], axis=2).argsort(axis=1)[:, :10]
    assert (
        np.mean([np.isin(nearest, beam) for nearest, beam in zip(exact, beams)]) > 0.95
    )
    assert edges.shape == (3000, 32) and (expanded >= 0).sum(axis=1).mean() < 150


def test_recall_stays_high_with_central_cluster_of_near_duplicates(spark):
    matrix = np.random.default_rng(0).normal(size=(3000, 24))
    matrix[::3] *= 1e-3
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    index = stage_as_parquet(neighbours.build_index(vectors_df))
    query_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        neighbours.recall(
            neighbours.search(index, query_df, 10),
            neighbours.search_exact(index, query_df, 10),
        )
        > 0.95
    )


def test_every_point_in_tight_clusters_has_edges(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(20, 24))[rng.integers(20, size=4000)] + rng.normal(
        0, 0.01, (4000, 24)
    )
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    index = stage_as_parquet(neighbours.build_index(vectors_df))
    query_df = vectors_df.filter("vec_id % 40 = 0")
    assert index.filter("array_max(edges) >= 0").count() == 4000
    assert (
        neighbours.recall(
            neighbours.search(index, query_df, 10),
            neighbours.search_exact(index, query_df, 10),
        )
        > 0.95
    )
    assert neighbours.search(index, query_df.limit(0), 10).isEmpty()


def test_recall_across_shards_and_query_blocks_with_heavily_duplicated_vector(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 25)
    matrix = np.random.default_rng(1).normal(size=(3000, 32))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, list(vectors.items()))
    index = stage_as_parquet(
        neighbours.build_index(vectors_df, GraphSettings(shard_rows=700))
    )
    query_df = vectors_df.filter("vec_id % 50 = 0")
    assert collect_tuples(index.selectExpr("explode(vec_ids)")) == [
        (vec_id,) for vec_id in vectors
    ]
    approximate = neighbours.search(index, query_df, 10)
    exact = neighbours.search_exact(index, query_df, 10)
    assert collect_tuples(exact) == reference_neighbours(vectors, range(0, 3000, 50))
    assert neighbours.recall(approximate, exact) > 0.98
    assert collect_tuples(approximate.filter("query_id = 0"), "vec_id", "score") == [
        (3 * n, 0.0) for n in range(1, 11)
    ]


def evaluate_routing(
    spark, matrix: np.ndarray, routing: RoutingSettings = RoutingSettings()
) -> tuple[int, int, float]:
    """Build an index with small shards and return its cell count, probes per query and recall over 60 queries."""
    vectors = dict(enumerate(matrix.tolist()))
    step = len(matrix) // 60
    vectors_df = table(
        spark, [*vectors.items(), (-1, [1.0]), (-2, [3e38] * matrix.shape[1])]
    )
    index = stage_as_parquet(
        neighbours.build_index(vectors_df, GraphSettings(shard_rows=200), routing)
    )
    query_df = vectors_df.filter(f"vec_id % {step} = 0")
    layout = read_layout(index)
    num_probes = estimate_num_probes(
        index, neighbours._filter_valid_vectors(query_df), layout, 10, routing
    )
    approximate = set(
        collect_tuples(
            neighbours.search(index, query_df, 10, routing=routing),
            "query_id",
            "vec_id",
        )
    )
    exact = reference_neighbours(vectors, range(0, len(matrix), step))
    return (
        len(layout[matrix.shape[1]].numbers),
        num_probes,
        np.mean([(row[0], row[2]) in approximate for row in exact]),
    )


@pytest.mark.parametrize("rows", [1200, 12_000])
def test_clustered_vectors_need_few_probes_regardless_of_row_count(spark, rows):
    rng = np.random.default_rng(3)
    matrix = rng.choice(rng.normal(size=(rows // 100, 16)), rows) + rng.normal(
        0, 0.2, (rows, 16)
    )
    num_cells, num_probes, recall = evaluate_routing(spark, matrix)
    assert num_cells > rows // 250 and num_probes <= 2 and recall >= 0.95


def test_unclustered_vectors_get_enough_probes_for_target_recall(spark):
    matrix = np.random.default_rng(4).normal(size=(6000, 16))
    num_cells, num_probes, recall = evaluate_routing(
        spark, matrix, RoutingSettings(trial_queries=20)
    )
    assert 2 < num_probes < num_cells and recall >= 0.9


def test_search_deduplicates_ids_with_multiple_vectors(spark):
    matrix = np.random.default_rng(5).normal(size=(200, 4))
    vectors_df = table(
        spark, [(i % 100, vector) for i, vector in enumerate(matrix.tolist())]
    )
    index = stage_as_parquet(
        neighbours.build_index(vectors_df, GraphSettings(shard_rows=50))
    )
    pairs = collect_tuples(
        neighbours.search(index, vectors_df, 10), "query_id", "vec_id"
    )
    assert len(pairs) == len(set(pairs)) == 1000


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {
        0: [1.0, 0.0],
        7: [1.0, 1.0],
        5: [1.0, -1.0],
        9: [1.0, 0.0],
        2: [3e38, 3e38],
        3: [1e-40, 0.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark,
        [*valid.items(), *enumerate(invalid, 20), (7, valid[7]), (None, [1.0, 0.0])],
    )
    actual = neighbours.search(
        stage_as_parquet(neighbours.build_index(vectors_df)), vectors_df, 10
    )
    assert collect_tuples(actual) == reference_neighbours(valid, sorted(valid))
    assert neighbours.search(
        neighbours.build_index(vectors_df.limit(0)), vectors_df, 10
    ).isEmpty()


def test_nearest_embeddings_meets_target_recall_with_exact_scores(
    spark, largest_data_dir
):
    vectors = dict(
        collect_tuples(
            queries.read(spark, largest_data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    exact = reference_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    scores = {
        (row[0], row[2]): row[3]
        for row in collect_tuples(queries.nearest_embeddings(spark, largest_data_dir))
    }
    assert len(scores) == len(exact)
    assert (
        np.mean(
            [
                scores.get((query_id, vec_id)) == score
                for query_id, _, vec_id, score in exact
            ]
        )
        >= 0.95
    )
