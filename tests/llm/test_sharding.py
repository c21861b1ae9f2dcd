"""Tests that sharding balances bytes, tokens and rows, co-locates duplicate texts and assigns contiguous slots."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hexleaf.llm import queries, sharding
from tests.builders import collect_dicts, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def loads(rows: list[dict], column: str | None = None) -> np.ndarray:
    return np.bincount(
        [row["shard"] for row in rows],
        [row[column] for row in rows] if column else None,
    )


def assert_contiguous_slots(rows: list[dict]) -> None:
    counts = Counter(row["shard"] for row in rows)
    assignments = sorted((row["shard"], row["slot"]) for row in rows)
    assert assignments == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_assigns_group_to_feasible_shard_with_highest_dot_product():
    capacities = np.array([[5.0, 1.0, 9.0], [4.0, 9.0, 1.0], [0.5, 99.0, 99.0]])
    demands = np.array([[1.0, 3.0, 0.0], [1.0, 0.0, 3.0], [7.0, 0.0, 0.0]])
    assert sharding.assign_greedily(demands, capacities).tolist() == [1, 0, 0]
    assert capacities.tolist() == [[-3, 1, 6], [3, 6, 1], [0.5, 99, 99]]


def reference_placement(
    demands: list[list[float]], capacities: list[list[float]]
) -> list[int]:
    assignments = []
    for demand in demands:
        feasible = {
            shard: capacity
            for shard, capacity in enumerate(capacities)
            if capacity[0] >= demand[0]
        }
        scores = {
            shard: math.sumprod(capacity, demand) / math.hypot(*capacity)
            for shard, capacity in feasible.items()
        }
        scores = scores or {
            shard: capacity[0] for shard, capacity in enumerate(capacities)
        }
        assignments.append(best_shard := max(scores, key=scores.get))
        capacities[best_shard] = [
            available - required
            for available, required in zip(capacities[best_shard], demand)
        ]
    return assignments


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_greedy_assignment_matches_brute_force_reference(shards):
    rng = np.random.default_rng(shards)
    demands = rng.pareto(1.5, (400, 3))
    capacities = rng.uniform(0.8, 1.1, (shards, 3)) * demands.sum(axis=0) / shards
    assert (
        reference_placement(demands.tolist(), capacities.tolist())
        == sharding.assign_greedily(demands, capacities).tolist()
    )


def test_breaks_ties_by_lowest_shard_regardless_of_fit():
    assert sharding.assign_greedily(np.ones((6, 3)), np.ones((3, 3))).tolist() == [
        0,
        1,
        2,
        0,
        1,
        2,
    ]


@pytest.mark.parametrize("doc_id", [0, None])
def test_write_shards_rejects_duplicate_or_null_ids(spark, tmp_path, doc_id):
    docs = make_documents(spark, ["a", "b"], (doc_id, "c"))
    with pytest.raises(ValueError, match="id of its own"):
        sharding.write_shards(
            docs,
            docs.selectExpr("doc_id", "0 AS shard", "0 AS slot"),
            str(tmp_path / "shards"),
        )
    assert not (tmp_path / "shards").exists()


@pytest.mark.parametrize(("copies", "row_slack"), [(10, 1.02), (150, 1.2)])
def test_balances_bytes_tokens_and_rows_across_multiple_lanes(spark, copies, row_slack):
    """Allow more row skew for 150 duplicates: half a shard's rows but few bytes, which even the longest texts barely offset."""
    low_token_texts = [f"{i}" + "x" * (i % 900) for i in range(1200)]
    high_token_texts = [f"{i}" + " a" * (i % 300) for i in range(1200, 2400)]
    rows = collect_dicts(
        sharding.assign_shards(
            make_documents(
                spark, low_token_texts + high_token_texts + ["copy"] * copies
            ),
            8,
        )
    )
    for column, max_skew in (("size", 1.005), ("n_tokens", 1.02), (None, row_slack)):
        assert loads(rows, column).max() < max_skew * loads(rows, column).mean()
    assert len({row["shard"] for row in rows if row["doc_id"] >= 2400}) == 1
    assert_contiguous_slots(rows)


def test_bytes_stay_balanced_when_one_third_of_texts_are_null(spark):
    texts = [None] * 300 + [generate_text(seed, 20 + seed % 50) for seed in range(600)]
    rows = collect_dicts(sharding.assign_shards(make_documents(spark, texts), 8))
    assert loads(rows, "size").max() < 1.02 * loads(rows, "size").mean()


def test_assigns_slots_to_edge_case_and_duplicate_rows_regardless_of_partitioning(
    spark,
):
    docs = make_documents(spark, EDGE_CASE_TEXTS, (3, "x"), (None, None))
    assignments = sharding.assign_shards(docs, 3)
    rows = collect_dicts(assignments)
    encoded = [(text or "").encode() for text in (*EDGE_CASE_TEXTS, "x", None)]
    assert collect_tuples(assignments, "size", "text_crc32") == sorted(
        (len(data) + 1, zlib.crc32(data)) for data in encoded
    )
    assert_contiguous_slots(rows)
    assert collect_tuples(assignments) == collect_tuples(
        sharding.assign_shards(docs.coalesce(1), 3)
    )
    assert sharding.assign_shards(make_documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        sharding.assign_shards(docs, 0)


def test_balanced_shards_colocate_duplicates_and_can_be_written(
    spark, data_dir, tmp_path
):
    docs = queries.read(spark, data_dir, "documents")
    assignments = queries.balanced_shards(spark, data_dir)
    sharding.write_shards(docs, assignments, str(tmp_path / "shards"))
    rows = collect_dicts(
        spark.read.parquet(str(tmp_path / "shards")).selectExpr(
            "*", "octet_length(text) + 1 AS size"
        )
    )
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row["text"]].add(row["shard"])
    assert len(rows) == docs.count() > len(shards_by_text) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )
    assert (
        len(loads(rows)) == 8
        and loads(rows, "size").max() < 1.02 * loads(rows, "size").mean()
    )
    assert_contiguous_slots(rows)
