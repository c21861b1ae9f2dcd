"""Query tests on small synthetic inputs that cover boundary conditions, with hand-calculated expected results."""

import json
from datetime import date, timedelta

import numpy as np
import pytest

from hexleaf.plans import QUERIES
from hexleaf.sources.inputs import SCHEMAS
from tests.builders import (
    at,
    blocks,
    cell,
    write_input_tables,
    make_georef,
    item,
    load,
    collect_tuples,
)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a factory that writes the input tables once and returns a query runner that collects sorted rows."""

    def make_query_runner(**tables):
        input_dir = write_input_tables(
            tmp_path,
            **dict.fromkeys(SCHEMAS, ())
            | {"tile_georefs": [make_georef("T", 1, 6)]}
            | tables,
        )

        def run_query(name: str, *columns: str, where: str = "true") -> list[tuple]:
            rows = collect_tuples(
                QUERIES[name](spark, input_dir).filter(where), *columns
            )
            return [
                tuple(
                    round(value, 6) if isinstance(value, float) else value
                    for value in row
                )
                for row in rows
            ]

        return run_query

    return make_query_runner


def scene(scene_id: str, **bands) -> list[dict]:
    return [
        row
        for band, image in bands.items()
        for row in blocks(np.atleast_2d(image), scene_id=scene_id, band=band)
    ]


def make_cell_readings(
    cell_idx: int, start_date: str, ndvi_by_offset: dict[int, float], **overrides
) -> list[dict]:
    """Build measurement rows for one cell from NDVI values keyed by day offset from the start date."""
    ndvi_by_date = {
        str(date.fromisoformat(start_date) + timedelta(offset)): ndvi
        for offset, ndvi in ndvi_by_offset.items()
    }
    return [
        load(day, cell_idx, day, ndvi, **overrides)
        for day, ndvi in ndvi_by_date.items()
    ]


def test_pixels_are_masked_and_aggregated_by_cell(ask):
    run_query = ask(
        catalog_items=[item("a"), item("classes only")],
        grid_cells=[cell(0), cell(1), cell(2), cell(3)],
        zone_blocks=blocks([[0, 0, 0, 0, 1, 2, -1, 9]], tile="T"),
        bronze_blocks=scene(
            "a",
            B03=[300, 900, 5, 0, 5, 5, 5, 5],
            B04=[100, 300, 5, 5, 5, 0, 5, 5],
            B08=[300, 300, 5, 5, 5, 0, 5, 5],
            SCL=[4, 6, 3, 6, 11, 0, 4, 4],
        )
        + scene("classes only", SCL=[6, 6, 6, 0]),
    )
    metric_columns = (
        "ndvi_mean",
        "ndvi_std",
        "ndwi_mean",
        "pixel_count",
        "observed_count",
        "valid_count",
    )
    assert run_query(
        "silver_compute", "cell_idx", *metric_columns, "coverage_pct", "clear_pct"
    ) == [
        (0, 0.25, 0.25, 0.25, 4, 3, 2, 75.0, 66.67),
        (1, None, None, None, 1, 1, 0, 100.0, 0.0),
        (2, None, None, None, 1, 0, 0, 0.0, None),
    ]
    assert run_query(
        "pixel_indices",
        "pixel_col",
        "cell_idx",
        "ndvi",
        "ndwi",
        "is_observed",
        "is_valid",
    ) == [
        (0, 0, 0.5, 0.0, True, True),
        (1, 0, 0.0, 0.5, True, True),
        (2, 0, 0.0, 0.0, True, False),
        (3, 0, 0.0, -1.0, False, False),
        (4, 1, 0.0, 0.0, True, False),
        (5, 2, None, 1.0, False, False),
        (6, None, 0.0, 0.0, False, False),
        (7, None, 0.0, 0.0, False, False),
    ]
    assert run_query("zonal_water_share") == [
        ("a", 0, 4, 2, 50.0, False),
        ("a", 1, 1, 0, 0.0, False),
        ("a", 2, 0, 0, None, None),
        ("classes only", 0, 3, 3, 100.0, True),
        ("classes only", 1, 0, 0, None, None),
        ("classes only", 2, 0, 0, None, None),
    ]


def test_pixel_summer_change_covers_mid_june_through_august(ask):
    # With red at 100, these near-infrared values give an NDVI of 0, 0.5, 0.6, 0.75 and 0.8.
    nir_by_date = {
        "2025-06-14": 100,
        "2025-06-15": 300,
        "2025-08-31": 400,
        "2025-09-01": 700,
        "2026-07-01": 900,
    }
    run_query = ask(
        catalog_items=[item(day, f"{day}T23:59:59Z") for day in nir_by_date],
        grid_cells=[cell(0)],
        zone_blocks=blocks([[0, 0, -1]], tile="T"),
        bronze_blocks=[
            row
            for day, nir in nir_by_date.items()
            for row in scene(
                day,
                B03=[1] * 3,
                B04=[100] * 3,
                B08=[nir] * 3,
                SCL=[4, 4 if nir == 900 else 9, 4],
            )
        ],
    )
    assert run_query("pixel_summer_change") == [
        ("T", 0, 0, 0, 2, 1, 0.55, 0.8, 0.25),
        ("T", 0, 1, 0, 0, 1, None, 0.8, None),
    ]


def test_raster_metadata_and_statistics(ask):
    red, nir = np.zeros((2, 53, 53), int)
    red[19, 20] = red[20, 20] = red[51, 51] = red[52, 51] = 100
    nir[20, 20] = 300
    run_query = ask(
        catalog_items=[item("a")],
        tile_georefs=[make_georef("T", 2, 4)],
        bronze_blocks=scene(
            "a", SCL=[[0, 4, 0, 200], [0, 0, 0, 0]], B03=[[5, 7, 5, 0]]
        ),
        source_blocks=scene("a", B03=np.full((5, 9), 5)) + scene("b", B04=red, B08=nir),
    )
    assert len(run_query("class_histogram")) == 13
    assert run_query("class_histogram", where="n_pixels > 0") == [
        ("a", 0, "no_data", 6, 75.0),
        ("a", 4, "vegetation", 1, 12.5),
        ("a", 200, "?", 1, 12.5),
    ]
    assert run_query("scene_zero_report") == [
        ("a", "B03", 4, 25.0, 0, None, None, 1, 3, 3),
        ("a", "SCL", 8, 75.0, 1, 1, 1, 2, 0, 2),
    ]
    assert run_query("raster_meta", where="band != 'B08'") == [
        (
            "bronze",
            "a",
            "B03",
            1,
            0,
            4,
            1,
            4,
            32617,
            500.0,
            600_000.0,
            4_900_020.0,
            False,
        ),
        (
            "bronze",
            "a",
            "SCL",
            1,
            0,
            8,
            2,
            4,
            32617,
            500.0,
            600_000.0,
            4_900_020.0,
            True,
        ),
        (
            "source",
            "a",
            "B03",
            1,
            0,
            45,
            5,
            9,
            32617,
            250.0,
            600_000.0,
            4_900_020.0,
            True,
        ),
        ("source", "b", "B04", 4, 0, 2809, 53, 53, None, None, None, None, False),
    ]
    assert run_query("raster_overview", where="band = 'B04' AND pixel_value > 0") == [
        ("b", "B04", 2, 2, 100, 97.222222)
    ]
    assert run_query("window_index_stats") == [
        ("b", 2, round(200 / 1024, 6), -0.25, -1.0, 0.5)
    ]
    assert run_query("bronze_drift") == [("a", "B03", 3, 8, 6, 5)]


def test_dimensions_and_grid_summary(ask):
    loads = [
        load("full", 0, "2025-06-15", counts=(10, 9, 0)),
        load("full", 1, "2025-06-15", counts=(10, 10, 10)),
    ]
    loads += [
        load("thin", 0, "2025-06-14", counts=(9, 9, 9)),
        load("thin", 0, "2025-06-15", 0.5, 2, (1000, 949, 0)),
    ]
    cell_sizes = {0: 10, 1: 20, 2: 60, 3: 0}
    run_query = ask(
        catalog_items=map(item, ["full", "thin", "unmeasured"]),
        tile_georefs=[make_georef("T"), make_georef("U")],
        measurement_loads=[*loads, load("old", 0, "2024-12-31")],
        grid_cells=[
            cell(n, pixels_in_tile=size, water_pct=45.0 * n)
            for n, size in cell_sizes.items()
        ],
        zone_blocks=blocks([[0, 1, 1, -1, 9]], tile="T"),
    )
    assert run_query(
        "dim_scene",
        "satellite",
        "measured_coverage_pct",
        "measured_clear_pct",
        "is_full_tile",
    ) == [
        ("ful", 95.0, 52.631579, True),
        ("thi", 94.9, 0.0, False),
        ("unm", None, None, None),
    ]
    assert run_query("dim_date", where="n_scenes > 0 OR date_day >= '2026-12-31'") == [
        (date(2025, 6, 14), 2025, 6, 14, 165, "2025-06", "summer", False, 1),
        (date(2025, 6, 15), 2025, 6, 15, 166, "2025-06", "summer", True, 2),
        (date(2026, 12, 31), 2026, 12, 31, 365, "2026-12", "winter", False, 0),
    ]
    assert run_query("grid_summary") == [
        ("T", 4, 3, 2, 60.0, 30.0, 26.457513, 10, 15.0, 20.0, 40.0, 60),
        ("U", 0, 0, 0, *[None] * 8),
    ]


def test_fact_violations_and_drift(ask):
    loads = [
        load("a", 0, "2026-12-31", 1.0),
        load("a", 1, "2027-01-01", 1.5, counts=(10, 11, 12)),
    ]
    loads += [
        load("A", 7, "2025-01-01", None),
        load("a", 0, "2026-12-31", None, 608, (20, 20, 0)),
    ]
    loads += [
        load("late", 0, load_no=608),
        load("redone", 0),
        load("redone", 0, ndvi=-1.0, load_no=608),
    ]
    run_query = ask(
        catalog_items=map(item, ["a", "late", "redone"]),
        grid_cells=[cell(0), cell(1)],
        measurement_loads=loads,
    )
    assert run_query("fact_violations", "scene_id", "cell_idx", "violation") == [
        *(("A", 7, rule) for rule in ("ndvi_null", "unknown_cell", "unknown_scene")),
        *(
            ("a", 1, rule)
            for rule in ("clear_range", "coverage_range", "ndvi_range", "unknown_date")
        ),
    ]
    assert run_query("fact_drift", "scene_id", "drift") == [
        ("a", "obsolete"),
        ("late", "missing"),
        ("redone", "stale"),
    ]


def test_load_history_and_mask_effect(ask):
    loads = [
        load("cloud", 0, "2025-06-01", 0.125, 271),
        load("cloud", 0, "2025-06-01", None, 273, (20, 20, 0)),
    ]
    loads += [
        load("kept", 0, "2025-07-31", 0.25, 272),
        load("kept", 0, "2025-07-31", 0.75, 273),
    ] * 2
    loads += [
        load("kept", 1, "2025-07-31", 0.75, 273),
        load("august", 1, "2025-08-01", 1.0, 273),
    ]
    run_query = ask(grid_cells=[cell(0), cell(1)], measurement_loads=loads)
    assert run_query("silver_as_of", "scene_id", "ndvi_mean", "load_no") == [
        ("cloud", 0.125, 271),
        ("kept", 0.25, 272),
    ]
    count_columns = (
        "n_scenes",
        "n_months",
        "rows_updated",
        "rows_inserted",
        "rows_after",
    )
    assert run_query("load_history", "load_no", "operation", *count_columns) == [
        (271, "WRITE", 1, 1, 0, 1, 1),
        (272, "MERGE", 1, 1, 0, 1, 2),
        (273, "MERGE", 3, 3, 2, 2, 4),
    ]
    assert run_query("mask_effect") == [
        (0, 2, 1, 2, 0, 1, 0.125, 1, 0.5),
        (1, 0, 2, 0, 0, 0, None, 0, None),
    ]
    assert run_query("greenest_cell_series") == [
        ("T", 0, 0.75, "cloud", date(2025, 6, 1), 0.125, None),
        ("T", 0, 0.75, "kept", date(2025, 7, 31), 0.25, 0.75),
    ]


def test_haze_dips_need_neighbours_within_20_days_and_gaps_are_interpolated_up_to_60_days(
    ask,
):
    loads = make_cell_readings(
        0,
        "2025-01-01",
        {0: 0.75, 20: 0.5, 40: 0.875, 61: 0.25, 62: 0.75, 63: 0.625, 64: 0.75},
    )
    loads += make_cell_readings(1, "2025-01-01", {0: 0.0, 60: 0.75, 121: 0.5})
    loads += [
        load(f"{n}", 2, "2025-12-31", ndvi, counts=(n, n, n))
        for n, ndvi in ((30, 0.25), (10, 0.75))
    ]
    loads += [
        load("c", 2, "2026-01-02", 1.0),
        load("beyond the range", 2, "2026-01-02", 1.5),
    ]
    run_query = ask(grid_cells=map(cell, range(3)), measurement_loads=loads)
    assert run_query("daily_ndvi_series", where="cell_idx = 2") == [
        (2, date(2025, 12, 31), 2, 0.375, None, None),
        (2, date(2026, 1, 2), 1, 1.0, 2, 0.625),
    ]
    assert run_query("haze_dips") == [(0, date(2025, 1, 21), 0.5, 0.75, 0.875, 0.25)]
    assert [
        row[2:] for row in run_query("gap_filled_series", where="cell_idx = 1")
    ] == [
        (0.0, 0, "observed"),
        *((0.125 * step, 60, "interpolated") for step in range(1, 6)),
        (0.75, 0, "observed"),
        *[(None, 61, "gap")] * 6,
    ]


def test_loss_onset_needs_three_consecutive_lows_and_labels_are_compared_with_spot_checks(
    ask,
):
    loads = [
        row
        for n in (0, 5)
        for row in make_cell_readings(
            n, "2025-07-01", dict.fromkeys([0, 2, 4, 6], 0.75)
        )
    ]
    loads += make_cell_readings(
        0,
        "2026-07-01",
        {0: 0.5, 1: 0.5, 2: 0.75, 3: 0.5, 4: 0.25, 21: 0.125, 22: 0.125},
    )
    loads += make_cell_readings(
        5, "2026-07-01", {0: 0.25, 1: 0.25, 2: 0.6875, 3: 0.25, 4: 0.25, 30: 0.25}
    )
    verdicts = [
        (0, "stable"),
        (0, " Rotation_or_Stress "),
        (0, "unsure"),
        (5, "rotation_or_stress"),
        (9, "stable"),
    ]
    run_query = ask(
        grid_cells=[cell(0), cell(5)],
        measurement_loads=loads,
        spot_checks=[
            (n, cell_idx, at("2026-09-01"), verdict, None)
            for n, (cell_idx, verdict) in enumerate(verdicts)
        ],
    )
    assert run_query("loss_onset") == [
        (0, "rotation_or_stress", 6, 5, date(2026, 7, 4), -0.5),
        (5, "local_unclassified", 5, 4, None, None),
    ]
    assert run_query("label_confusion", where="n_cells > 0") == [
        ("local_unclassified", "rotation_or_stress", 1, 0.5, 1.0),
        ("rotation_or_stress", "rotation_or_stress", 1, 0.5, 1.0),
    ]


def test_calibration_prefers_thresholds_that_detect_reviewed_conversion(ask):
    # Peak NDVI in cell 0 drops by 0.25 to 0.375, exceeding its neighbour's drop by 0.125.
    ndvi_by_cell_year = {
        (0, 2025): 0.625,
        (0, 2026): 0.375,
        (1, 2025): 0.625,
        (1, 2026): 0.5,
    }
    loads = [
        make_cell_readings(n, f"{year}-07-01", dict.fromkeys(range(4), ndvi))
        for (n, year), ndvi in ndvi_by_cell_year.items()
    ]
    run_query = ask(
        grid_cells=[cell(0), cell(1)],
        measurement_loads=sum(loads, []),
        spot_checks=[(1, 0, at("2026-09-01"), "conversion", None)],
    )
    trials = run_query("threshold_calibration")
    assert len(trials) == 135
    for peak, delta_peak, excess, _, *metrics in trials:
        assert metrics == (
            [1, 1, 1.0, 1]
            if peak >= 40 and delta_peak >= -20 and excess >= -10
            else [1, 0, 0.0, 37]
        )


def test_water_change_labels_and_pixel_weighted_monthly_indices(ask):
    ndwi_by_cell = {
        0: (0.25, 0.0),
        1: (0.0, 0.25),
        2: (0.25, 0.5),
        3: (0.0, -0.5),
        4: (0.25, 0.0),
    }
    loads = [
        row
        for n, yearly_ndwi in ndwi_by_cell.items()
        for year, ndwi in zip((2025, 2026), yearly_ndwi)
        for row in make_cell_readings(
            n,
            f"{year}-08-{29 if n == 4 else 28}",
            dict.fromkeys(range(4), 0.5),
            ndwi_mean=ndwi,
        )
    ]
    loads += [
        load(
            "x", 0, "2025-02-01", 0.0, counts=(30, 30, 30), ndvi_std=0.25, ndwi_mean=0.5
        )
    ]
    loads += [
        load("x", 1, "2025-02-01", 1.0, counts=(30, 30, 10), ndvi_std=0.25),
        load("x", 2, "2025-02-01", 0.5),
    ]
    run_query = ask(
        grid_cells=[cell(n, water_pct=95.0 if n == 2 else 0.0) for n in ndwi_by_cell],
        measurement_loads=loads,
    )
    assert run_query("water_change", "cell_idx", "delta_ndwi", "water_label") == [
        (0, -0.25, "dried"),
        (1, 0.25, "flooded"),
        (2, 0.25, "water"),
        (3, -0.5, "land"),
    ]
    february_rows = run_query("monthly_tile_indices", where="year_month = '2025-02'")
    assert february_rows == [
        (tile, "2025-02", 1, 2, 40, 0.25, 0.5, 0.25) for tile in "*T"
    ]


def test_manifest_history_uses_latest_version_as_of_noon(ask):
    cloud_by_indexed_at = {
        "2025-06-20": 1.0,
        "2025-07-03T12:00:00": 99.0,
        "2025-07-05T12:00:01": 2.0,
        "2025-07-06T11:00:00": 3.0,
    }
    items = [
        item("a", cloud=cloud, indexed=indexed_at)
        for indexed_at, cloud in cloud_by_indexed_at.items()
    ]
    items += [
        item("today", "2026-10-01T01:00:00Z"),
        item("tomorrow", "2026-10-02T01:00:00Z"),
    ]
    run_query = ask(catalog_items=items * 2)
    assert run_query(
        "manifest_history",
        "scene_id",
        "cloud_cover",
        "first_run",
        "last_run",
        "seen_when_due",
    ) == [
        ("a", 1.0, date(2025, 7, 1), date(2025, 7, 2), True),
        ("a", 3.0, date(2025, 7, 6), date(2026, 10, 1), False),
        ("today", 10.0, date(2026, 10, 1), date(2026, 10, 1), False),
    ]
