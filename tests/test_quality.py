"""Each type of data quality check detects injected violations and accepts nulls and boundary values."""

from collections import Counter
from datetime import date

from hexleaf.config import DEFAULT_SETTINGS
from hexleaf.jobs.checks import build_warehouse_checks
from hexleaf.operators import quality
from tests.builders import make_df, collect_tuples


def test_warehouse_check_counts_by_severity():
    checks = build_warehouse_checks(DEFAULT_SETTINGS)
    assert len({(check.kind, check.target) for check in checks}) == 40
    assert Counter(check.severity for check in checks) == {"error": 36, "warn": 4}


def test_report_counts_violations_for_each_check_type(spark):
    rows = [
        (1, 0.0, "a"),
        (1, 1.0, "a"),
        (1, 1.5, "b"),
        (2, None, "c"),
        (None, 0.5, None),
        (None, 0.5, None),
    ]
    models = {
        "child": make_df(spark, "k int, v double, label string", rows),
        "parent": make_df(spark, "id int", [(2,)]),
    }
    expected_counts = {
        quality.not_null("child", "k"): 2,
        quality.unique("child", "k"): 1,
        quality.unique("parent", "id"): 0,
        quality.check_unique_combination("child", "k", "label"): 2,
        quality.check_range("child", "v", 0, 1): 1,
        quality.check_accepted_values("child", "label", ["a", "b"]): 1,
        quality.check_relationship("child", "k", "parent", "id"): 3,
    }
    assert {
        check: check.violations(models).count() for check in expected_counts
    } == expected_counts
    assert collect_tuples(quality.report(list(expected_counts), models)) == sorted(
        (check.kind, check.target, "error", count, "error" if count else "pass")
        for check, count in expected_counts.items()
    )


def test_tile_becomes_stale_at_fifteen_days(spark):
    fact_df = make_df(
        spark,
        "tile string, observed_on date",
        [("A", date(2026, 9, 17)), ("B", date(2026, 9, 16))],
    )
    assert collect_tuples(quality.stale_tiles(fact_df)) == [
        ("B", date(2026, 9, 16), 15)
    ]


def test_scene_checks_at_threshold_boundaries(spark):
    scenes_df = make_df(
        spark,
        """scene_id string, tile string, observed_on date, declared_nodata_pct double, measured_coverage_pct double,
           measured_clear_pct double, is_full_tile boolean""",
        [
            ("at the limits", "A", date(2026, 9, 2), 5.1, 99.9, 10.0, True),
            ("beyond them", "A", date(2026, 9, 2), 9.0, 100 * 19799 / 20000, 9.9, True),
            ("older", "B", date(2026, 9, 1), None, 20.0, 0.0, False),
            ("not measured", "B", date(2026, 9, 2), 50.0, None, None, None),
        ],
    )
    silver_df = make_df(
        spark,
        "scene_id string, observed_count int",
        [("at the limits", 1)] * 9 + [("beyond them", 1)] * 8,
    )
    regions_df = make_df(
        spark, "tile string, in_tile boolean", [("A", True)] * 10 + [("A", False)]
    )
    assert collect_tuples(quality.misdeclared_scenes(scenes_df)) == [
        ("beyond them", "A", 9.0, 1.01)
    ]
    assert collect_tuples(quality.cloudy_latest_scenes(scenes_df), "scene_id") == [
        ("beyond them",)
    ]
    assert collect_tuples(
        quality.thin_full_scenes(scenes_df, silver_df, regions_df),
        "scene_id",
        "tile_cells",
    ) == [("beyond them", 10)]
