"""Tests for scalar expressions on literal values, including edge cases."""

import math
from datetime import date

import numpy as np
import pytest

from hexleaf.config import DEFAULT_SETTINGS, Interval, Settings
from hexleaf.functions import keys, numbers, spectral, times
from hexleaf.functions.expressions import derive_columns_with_barrier, literal
from hexleaf.functions.projection import lonlat_to_utm, utm_to_lonlat
from tests.builders import at, make_df, collect_dicts
from tests.geodesy import to_utm


def evaluate_expr(spark, sql: str, schema: str, *rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row["result"]
        for row in collect_dicts(
            make_df(spark, schema, rows).selectExpr(f"{sql} AS result")
        )
    ]


def test_spectral_indices_are_null_for_zero_reflectance_and_do_not_overflow(spark):
    pairs = [
        (100, 300),
        (200, 200),
        (0, 0),
        (300, 100),
        (2**31 - 1, 2**31 - 1),
        (None, 5),
    ]
    assert evaluate_expr(spark, spectral.ndvi(), "red int, nir int", *pairs) == [
        0.5,
        0.0,
        None,
        -0.5,
        0.0,
        None,
    ]
    assert evaluate_expr(
        spark, spectral.ndwi(), "green int, nir int", (300, 100), (100, 300)
    ) == [0.5, -0.5]


def test_cloud_is_observed_but_not_valid_and_water_is_both(spark):
    pixels = [
        (200, 100, 300, 4),
        (200, 100, 300, 9),
        (200, 0, 300, 4),
        (200, 100, 300, 6),
        (200, 100, 300, 0),
    ]
    schema = "green int, red int, nir int, scl int"
    assert evaluate_expr(spark, spectral.is_observed(), schema, *pixels) == [
        True,
        True,
        False,
        True,
        False,
    ]
    assert evaluate_expr(spark, spectral.is_valid(), schema, *pixels) == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_unknown_scene_classes_map_to_question_mark(spark):
    assert evaluate_expr(
        spark, spectral.scene_class_name("code"), "code int", 0, 11, 12, -1
    ) == ["no_data", "snow", "?", "?"]


def test_percentages_round_exact_halves_away_from_zero(spark):
    ratios = [
        (201, 20000),
        (1, 3),
        (1, 32),
        (-1, 32),
        (1, -32),
        (5, 0),
        (2**31 - 1, 2**31 - 1),
    ]
    actual = evaluate_expr(
        spark, numbers.rounded_percent("a", "b"), "a int, b int", *ratios
    )
    assert actual == [1.01, 33.33, 3.13, -3.13, -3.13, None, 100.0]


def test_non_finite_values_become_null(spark):
    actual = evaluate_expr(
        spark,
        numbers.finite_or_null("x"),
        "x float",
        0.5,
        math.nan,
        math.inf,
        -math.inf,
        None,
    )
    assert actual == [0.5, None, None, None, None]


def test_iso_timestamps_require_seconds_timezone_and_valid_date(spark):
    valid = {
        "2025-07-01T16:00:00Z": "2025-07-01T16:00",
        "2025-07-01T01:00:00.25+02:00": "2025-06-30T23:00:00.25",
    }
    invalid = [
        "",
        "pending",
        "2025-07-01",
        "2025-07-01T16:00:00",
        "2025-02-30T00:00:00Z",
        "2025-07-01T24:00:00Z",
    ]
    invalid += [
        "2025-07-01T16:00:00.1234567Z",
        " 2025-07-01T16:00:00Z",
        "2025-07-01T16:00:00Z\n",
        None,
    ]
    actual = evaluate_expr(
        spark, times.parse_iso_timestamp("text"), "text string", *valid, *invalid
    )
    assert actual == [*map(at, valid.values()), *[None] * len(invalid)]


def test_days_begin_at_utc_midnight(spark):
    timestamps = map(
        at, ["2025-06-30T23:59:59.999999", "2025-07-01T00:00", "1969-12-31T23:59:59.5"]
    )
    actual = evaluate_expr(spark, times.utc_date("t"), "t timestamp", *timestamps)
    assert actual == [date(2025, 6, 30), date(2025, 7, 1), date(1969, 12, 31)]


def test_summer_window_bounds_are_inclusive(spark):
    days = [date(2025, 6, 14), date(2025, 6, 15), date(2025, 8, 31), date(2025, 9, 1)]
    assert evaluate_expr(
        spark, times.in_summer_window("d", DEFAULT_SETTINGS), "d date", *days
    ) == [False, True, True, False]


def test_band_keys_round_trip_and_require_full_match(spark):
    key = "bronze/scene_id=S2A_01ABC_20250701_0_L2A/B04.tif"
    round_trip_sql = keys.band_key(keys.scene_id_from_key("k"), keys.band_from_key("k"))
    assert evaluate_expr(spark, round_trip_sql, "k string", key) == [key]
    invalid_keys = [key + ".tmp", key + "\n", key.lower(), "old/" + key]
    invalid_keys += ["bronze/scene_id=/B04.tif", key.replace("/B", "/old/B")]
    assert evaluate_expr(
        spark, keys.is_band_key("k"), "k string", key, *invalid_keys
    ) == [True] + [False] * len(invalid_keys)
    assert evaluate_expr(spark, keys.scene_month("k"), "k string", key, "odd") == [
        "202507",
        "other",
    ]


def test_sql_literals_round_trip(spark):
    values = [
        "it's \\ \n ü",
        -0.1,
        1e-20,
        5_000_000_000,
        date(2025, 1, 2),
        at("2025-01-02T03:04:05"),
        None,
    ]
    row = collect_dicts(
        spark.range(1).selectExpr(
            *(f"{literal(value)} AS c{i}" for i, value in enumerate(values))
        )
    )[0]
    assert list(row.values()) == values


def test_projection_matches_direct_integration_and_round_trips(spark):
    rng = np.random.default_rng(1)
    zones = rng.integers(1, 61, 300)
    lats = rng.uniform(-80, 84, 300)
    lons = (6 * zones - 183 + rng.uniform(-6, 6, 300) + 180) % 360 - 180
    epsg_codes = zones + np.where(lats < 0, 32700, 32600)
    points = make_df(
        spark,
        "a double, b double, epsg int",
        zip(lons.tolist(), lats.tolist(), epsg_codes.tolist()),
    )
    actual = derive_columns_with_barrier(
        derive_columns_with_barrier(points, **lonlat_to_utm("a", "b")),
        **utm_to_lonlat(),
    ).toArrow()
    assert np.array([actual["x"], actual["y"]]) == pytest.approx(
        np.array(to_utm(lons, lats, epsg_codes)), abs=1e-6, rel=0
    )
    assert np.array([actual["lon"], actual["lat"]]) == pytest.approx(
        np.array([lons, lats]), abs=1e-11, rel=0
    )


def test_non_utm_crs_returns_null_and_results_can_be_filtered(spark):
    points = make_df(
        spark,
        "x double, y double, epsg int",
        [(5e5, 0.0, code) for code in (4326, 32600, 32661, 32631)],
    )
    valid_points = derive_columns_with_barrier(points, **utm_to_lonlat()).filter(
        "lat IS NOT NULL OR lon IS NOT NULL"
    )
    assert collect_dicts(valid_points) == [
        {"x": 5e5, "y": 0.0, "epsg": 32631, "lon": 3.0, "lat": 0.0}
    ]


def test_settings_are_read_from_toml_and_validated():
    settings = Settings.from_toml(
        "block_size = 512\narchive = [2024-01-01, 2025-01-01]\nsummer_first_day = [6, 1]"
    )
    assert (settings.block_size, settings.summer_first_day) == (512, (6, 1))
    assert settings.archive.steps(5)[-1] == Interval(
        date(2024, 12, 31), date(2025, 1, 1)
    )
    with pytest.raises(ValueError, match="even"):
        Settings(block_size=33)
