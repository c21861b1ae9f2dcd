"""Tests for vegetation change detection against hand-calculated values."""

from dataclasses import replace
from datetime import date

import pytest

from hexleaf.config import DEFAULT_SETTINGS, Interval
from hexleaf.operators import change, grid, star
from hexleaf.plans import warehouse
from tests.builders import cell, write_input_tables, make_df, load, collect_tuples

COMPOSITE_SCHEMA = """cell_idx bigint, year int, ndvi_summer_median double, n_summer_obs bigint, ndvi_season_p90 double,
    n_season_obs bigint"""


def test_is_land_requires_pixels_and_non_null_water_pct_below_threshold(spark):
    cells = [cell(n, water_pct=pct) for n, pct in enumerate([89.9, 90.0, None])] + [
        cell(3, pixels_in_tile=0)
    ]
    regions = star.dim_region(make_df(spark, "grid_cells", cells))
    assert collect_tuples(regions, "cell_idx", "is_land") == [
        (0, True),
        (1, False),
        (2, False),
        (3, False),
    ]


def test_composites_interpolate_percentiles_and_count_rows_with_missing_ndvi(
    spark, tmp_path
):
    loads = [
        load(f"s{n}", 0, ndvi=value)
        for n, value in enumerate([0.1, 0.2, 0.4, 0.7, None, float("nan")])
    ]
    loads += [
        load("thin", 0, counts=(100, 69, 69)),
        load("winter", 0, day="2026-01-10"),
    ]
    loads += [
        load("only just covered", 1, counts=(100_000, 69_995, 69_995)),
        load("unknown cell", 9),
    ]
    input_dir = write_input_tables(
        tmp_path, measurement_loads=loads, grid_cells=[cell(0), cell(1)]
    )
    assert collect_tuples(warehouse.cell_year_composite(spark, input_dir)) == [
        pytest.approx((0, 2025, 0.3, 6, 0.61, 6)),
        (0, 2026, None, 0, None, 0),
        (1, 2025, 0.5, 1, 0.5, 1),
    ]


def test_change_labels_loss_ranks_and_neighbour_counts(spark):
    # cell_idx -> (q coordinate in a row of hexagons, 2026 summer median, 2026 peak, 2026 observation count)
    cells = {
        0: (0, 0.3, 0.3, 4),
        1: (1, 0.8, 0.9, 4),
        2: (2, 0.7, 0.5, 4),
        3: (10, 0.5, 0.9, 4),
        4: (11, 0.5, 0.9, 4),
        5: (20, 0.3, 0.2, 4),
        6: (21, 0.8, 0.9, 3),
        7: (30, None, None, 4),
    }
    composite_rows = [(n, 2025, 0.8, 4, 0.9, 4) for n in cells]
    composite_rows += [
        (n, 2026, median, count, peak, count)
        for n, (_, median, peak, count) in cells.items()
    ]
    cells_df = make_df(
        spark, "grid_cells", [cell(n, q=values[0]) for n, values in cells.items()]
    )
    regions = star.dim_region(cells_df)
    neighbours = grid.find_cell_neighbours(cells_df)
    changes = change.label_changes(
        make_df(spark, COMPOSITE_SCHEMA, composite_rows), regions, neighbours
    )

    assert collect_tuples(
        change.rank_losses(changes), "cell_idx", "label", "loss_rank", "n_neighbours"
    ) == [
        (0, "conversion", 1, 1),
        (1, "stable", 6, 2),
        (2, "rotation_or_stress", 5, 1),
        (3, "regional", 3, 1),
        (4, "regional", 3, 1),
        (5, "local_unclassified", 1, None),
        (7, "stable", 7, None),
    ]
    assert collect_tuples(
        change.get_top_losses(changes, 3), "place", "cell_idx", "loss_rank"
    ) == [(1, 0, 1), (2, 5, 1), (3, 3, 3)]
    assert collect_tuples(change.change_summary(changes.limit(0))) == [
        ("*", 0, None, None, 0, 0, 0, 0, 0)
    ]


def test_years_and_thresholds_are_configurable(spark, tmp_path):
    loads = [
        load(f"{year}", 0, day=f"{year}-07-01", ndvi=ndvi)
        for year, ndvi in ((2021, 0.5), (2023, 0.4375))
    ]
    input_dir = write_input_tables(
        tmp_path, measurement_loads=loads, grid_cells=[cell(0)]
    )
    calendar = Interval(date(2020, 1, 1), date(2024, 1, 1))
    settings = replace(
        DEFAULT_SETTINGS, base_year=2021, target_year=2023, calendar=calendar
    )
    actual = warehouse.vegetation_change(
        spark, input_dir, replace(settings, min_summer_observations=1, loss_max=-0.05)
    )
    assert collect_tuples(actual, "summer_2021", "summer_2023", "label") == [
        (0.5, 0.4375, "local_unclassified")
    ]
