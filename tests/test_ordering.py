"""Bucketed ranks, quantiles and joins match their single-task equivalents on skewed data."""

import numpy as np
import pytest

from hexleaf.operators import ordering
from hexleaf.operators.joins import BROADCAST_LIMIT_CONFIG_KEY, LookupTable
from tests.builders import make_df, collect_tuples
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(3)
    skewed_values = [
        *rng.normal(0, 0.2, 2000).round(3).tolist(),
        *[0.0] * 1000,
        -0.0,
        -1e305,
        1e305,
        1e-320,
        None,
        None,
    ]
    return {"hot": skewed_values, "one": [7.5], "two": [1.0, 2.0], "none": [None]}


@pytest.fixture(scope="module")
def rows(spark, values):
    pairs = [
        (group, value)
        for group, group_values in values.items()
        for value in group_values
    ]
    return make_df(
        spark,
        "id int, g string, v double",
        [(n, *pair) for n, pair in enumerate(pairs)],
    ).repartition(5)


def test_quantiles_are_exact(rows, values):
    probabilities = {"low": 0.0, "p10": 0.1, "p50": 0.5, "p999": 0.999, "high": 1.0}
    for group, count, *actual in collect_tuples(
        ordering.aggregate_with_quantiles(rows, ["g"], "v", probabilities, n="count(*)")
    ):
        non_null = [value for value in values[group] if value is not None]
        assert count == len(values[group])
        assert actual == (
            pytest.approx(np.quantile(non_null, list(probabilities.values())))
            if non_null
            else [None] * 5
        )


def test_ties_share_a_rank_and_nulls_come_last(rows):
    expected_df = rows.selectExpr(
        "*", "bigint(rank() OVER (ORDER BY v NULLS LAST)) AS place"
    )
    assert_same_rows(ordering.with_rank(rows, "v", "place"), expected_df)


def test_running_totals_carry_across_buckets(rows):
    expected_df = rows.selectExpr(
        "*",
        "sum(id % 7) OVER (PARTITION BY g ORDER BY id) AS s",
        "sum(id % 7) OVER (PARTITION BY g) AS s_total",
    )
    assert_same_rows(
        ordering.with_running_totals(rows, ["g"], "id div 100", ["id"], s="id % 7"),
        expected_df,
    )


@pytest.mark.parametrize(("kind", "value"), [("double", 1.5), ("string", "old")])
def test_get_latest_records_keeps_entire_row_including_nulls(spark, kind, value):
    versions_df = make_df(
        spark,
        f"k int, version int, v {kind}",
        [(1, 1, value), *[(1, 2, None)] * 50, (2, 1, value)],
    )
    assert collect_tuples(
        ordering.get_latest_records(versions_df, ["k"], "version")
    ) == [(1, 2, None), (2, 1, value)]


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(spark, limit, strategy):
    skewed_df = spark.range(300).selectExpr(
        "if(id < 200, 0, id) AS k", "id AS block_row", "0 AS block_col"
    )
    spark.conf.set(BROADCAST_LIMIT_CONFIG_KEY, limit)
    try:
        lookup = LookupTable(
            make_df(
                spark,
                "k bigint, name string",
                [(0, "hot"), (0, "twin"), (250, None), (999, "x")],
            )
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_CONFIG_KEY)
    assert_same_rows(lookup.attach(skewed_df, "k"), skewed_df.join(lookup.rows, "k"))
    assert_same_rows(lookup.restrict(skewed_df, "k"), skewed_df.filter("k IN (0, 250)"))
    assert (
        strategy
        in lookup.restrict(skewed_df, "k")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
