"""Tests for approximate counts against exact values, and for ML models against held-out data."""

import numpy as np
import pandas as pd
import pytest

from hexleaf.operators import classifiers, clustering
from hexleaf.plans import learning, statements, warehouse
from tests.builders import make_df, collect_tuples
from tests.comparison import run_sql

PROFILE_COLUMNS = list(clustering.PROFILE_COLUMN_BY_MONTH.values())


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(statements.load()[name], data_dir).to_pandas(date_as_object=False)


def test_approximate_counts_are_within_five_percent(spark, larger_data_dir):
    loads = run_sql(
        "FROM measurement_loads WHERE valid_count > 0", larger_data_dir
    ).to_pandas(date_as_object=False)
    months = loads.observed_on.dt.strftime("%Y-%m")
    actual = collect_tuples(warehouse.approx_coverage_counts(spark, larger_data_dir))
    assert [row[:2] for row in actual] == sorted(months.value_counts().items())
    for month, _, *estimates in actual:
        rows = loads[months == month][["scene_id", "cell_idx"]]
        exact = [
            *rows.nunique(),
            len(rows.drop_duplicates()),
            loads[months <= month].cell_idx.nunique(),
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


@pytest.mark.parametrize("distinct", [0, 3, 5])
def test_assigns_one_cluster_per_profile_when_few_are_distinct(spark, distinct):
    levels = [0] * 40 * bool(distinct) + list(range(distinct))
    schema = "cell_idx int, " + ", ".join(f"{name} double" for name in PROFILE_COLUMNS)
    profiles = make_df(
        spark, schema, [(n, *[level / 7] * 5) for n, level in enumerate(levels)]
    )
    assert collect_tuples(
        clustering.cluster_profiles(profiles), "cell_idx", "cluster_no"
    ) == list(enumerate(levels))


def test_cloud_classifier_generalises_to_held_out_year(spark, larger_data_dir):
    scenes = learning.cloud_pixel_classifier(spark, larger_data_dir).toPandas()
    test_totals = scenes[scenes.subset == "test"].sum()
    false_positive_rate = (test_totals.n_predicted - test_totals.n_hit) / (
        test_totals.n_pixels - test_totals.n_cloud
    )
    assert (
        test_totals.n_hit / test_totals.n_cloud + 1 - false_positive_rate
    ) / 2 >= 0.9
    assert (scenes.n_hit + scenes.n_suspect <= scenes.n_predicted).all()


@pytest.mark.parametrize(
    ("classes", "rule"), [([], "false"), ([4], "false"), ([9], "true")]
)
def test_cloud_rule_is_constant_without_both_classes(spark, classes, rule):
    pixels = make_df(
        spark,
        "green int, red int, nir int, scl int",
        [(900, 900, 900, code) for code in classes],
    )
    assert classifiers.fit_cloud_rule(pixels) == rule
