"""Tests for H3 cells against IDs from the H3 documentation and global tessellation invariants."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from hexleaf.config import DEFAULT_SETTINGS
from hexleaf.functions import icosahedron
from hexleaf.functions.expressions import to_aliased_columns
from hexleaf.operators import global_grid
from tests.builders import make_df, make_georef, collect_dicts, collect_tuples


def test_faces_form_a_regular_icosahedron_with_122_base_cells():
    centres = icosahedron.face_frames()[:, 0]
    assert np.sort(centres @ centres.T)[:, -4:-1] == pytest.approx(
        math.sqrt(5) / 3, abs=1e-14
    )
    faces_per_cell = Counter(row[3] for row in icosahedron.base_cells())
    assert sorted(faces_per_cell) == list(range(122))
    assert Counter(faces_per_cell.values()) == {1: 20, 2: 30, 3: 60, 5: 12}
    pentagons = sorted(
        cell for cell, num_faces in faces_per_cell.items() if num_faces == 5
    )
    assert pentagons == [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]
    assert {
        cell for *_, cell, rotations, _ in icosahedron.base_cells() if rotations == 0
    } == set(range(122))


@pytest.mark.parametrize(
    ("lat", "lon", "h3_cell"),
    [
        (37.3615593, -122.0553238, "87283472bffffff"),
        (37.775938728915946, -122.41795063018799, "8928308280fffff"),
        (40.689167, -74.044444, "8a2a1072b59ffff"),
        (48.864716, 2.349014, "851fb467fffffff"),
        (0.0, 0.0, "87754e64dffffff"),
    ],
)
def test_points_map_to_published_h3_ids(spark, lat, lon, h3_cell):
    points = make_df(spark, "lon double, lat double", [(lon, lat), (None, None)])
    assert collect_tuples(
        global_grid.with_h3_cell(points, int(h3_cell[1], 16)), "h3_cell"
    ) == [(h3_cell,), (None,)]


@pytest.fixture(scope="module")
def globe(spark):
    """Return points distributed evenly over the Earth, with their H3 cells at resolution 2."""
    points = spark.range(200_000).selectExpr(
        "(id + 0.5D) / 100000 - 1 AS z",
        "(id * 137.50776405D) % 360 - 180 AS lon",
        "degrees(asin(z)) AS lat",
        "cos(radians(lat)) * cos(radians(lon)) AS x",
        "cos(radians(lat)) * sin(radians(lon)) AS y",
    )
    return global_grid.with_h3_cell(points, 2).checkpoint()


def test_global_points_map_to_exactly_the_valid_cells(globe):
    actual_ids = {
        int(cell_id, 16)
        for (cell_id,) in collect_tuples(globe.select("h3_cell").distinct())
    }
    pentagons = {row[3] for row in icosahedron.base_cells() if row[5] is not None}
    valid_ids = {
        0x820007FFFFFFFFF | base_cell << 45 | first_digit << 42 | second_digit << 39
        for base_cell in range(122)
        for first_digit in range(7)
        for second_digit in range(7)
        if base_cell not in pentagons or (first_digit or second_digit) != 1
    }
    assert actual_ids == valid_ids


def test_cells_are_spatially_compact_across_face_boundaries(globe):
    spreads = globe.groupBy("h3_cell").agg(
        *to_aliased_columns(
            spread="1 - pow(avg(x), 2) - pow(avg(y), 2) - pow(avg(z), 2)",
            points="count(*)",
        )
    )
    max_spread, min_points = spreads.selectExpr("max(spread)", "min(points)").first()
    assert math.sqrt(max_spread) * 6371 < 150
    assert min_points >= 12


def test_cell_matches_published_centre_boundary_and_area(spark):
    tiles = make_df(
        spark,
        "tile_georefs",
        [
            make_georef(x=580_000.0, y=4_143_000.0, epsg=32610),
            make_georef("U", epsg=4326),
        ],
    )
    cells = collect_dicts(
        global_grid.covering_cells(tiles, replace(DEFAULT_SETTINGS, h3_resolution=5))
    )
    (cell,) = (row for row in cells if row["h3_cell"] == "85283473fffffff")
    assert (cell["lat"], cell["lon"]) == pytest.approx(
        (37.34579337536848, -121.97637597255124), abs=1e-9
    )
    assert cell["area_km2"] == pytest.approx(265.0925581283, abs=1e-6)
    assert (
        pytest.approx({"lat": 37.2713558667319, "lon": -121.91508032705622}, abs=1e-9)
        in cell["boundary"]
    )
    assert {row["tile"] for row in cells} == {"T"}


def test_cells_around_pentagon_tessellate_and_match_across_tiles(spark):
    norway = {"epsg": 32632, "y": 7_186_000.0}
    tiles = make_df(
        spark,
        "tile_georefs",
        [
            make_georef("A", x=563_000.0, **norway),
            make_georef("B", x=570_300.0, **norway),
        ],
    )
    rows = collect_dicts(global_grid.covering_cells(tiles))
    cells_a, cells_b = (
        {row["h3_cell"]: row for row in rows if row["tile"] == tile} for tile in "AB"
    )

    assert [cells_a[cell_id]["zone_no"] for cell_id in sorted(cells_a)] == list(
        range(len(cells_a))
    )
    assert [
        cell_id for cell_id, cell in cells_a.items() if len(cell["neighbours"]) != 6
    ] == ["870800000ffffff"]
    assert len(cells_a["870800000ffffff"]["boundary"]) == 10
    assert cells_a["870800000ffffff"]["area_km2"] == pytest.approx(
        2.604669397, abs=1e-6
    )
    assert sum(cell["area_km2"] for cell in cells_a.values()) == pytest.approx(
        30 * 30, rel=0.04
    )

    def get_vertices(cell: dict) -> np.ndarray:
        return np.array(
            [complex(vertex["lon"], vertex["lat"]) for vertex in cell["boundary"]]
        )

    for cell_id, cell in cells_a.items():
        for neighbour in filter(None, map(cells_a.get, cell["neighbours"])):
            assert cell_id in neighbour["neighbours"]
            assert (
                abs(get_vertices(cell)[:, None] - get_vertices(neighbour)) < 1e-9
            ).sum() in (2, 3)
    assert len(cells_a.keys() & cells_b.keys()) > 100
    for cell_id in cells_a.keys() & cells_b.keys():
        assert cells_a[cell_id]["neighbours"] == cells_b[cell_id]["neighbours"]
        assert cells_a[cell_id]["area_km2"] == pytest.approx(
            cells_b[cell_id]["area_km2"]
        )
