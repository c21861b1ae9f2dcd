"""Tests for grid and polygon operations against brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from hexleaf.jobs import grid as grid_jobs
from hexleaf.operators import grid, polygons
from hexleaf.plans import spatial
from hexleaf.plans.views import Views
from tests import geodesy
from tests.builders import (
    blocks,
    write_input_tables,
    make_df,
    make_georef,
    blocks_to_image,
    item,
    collect_dicts,
    collect_tuples,
)

TILES = [
    make_georef("T", 37, 45),
    make_georef("TURNED", 33, 20, aff_a=400.0, aff_b=300.0, aff_d=300.0, aff_e=-400.0),
    make_georef("DATELINE", 8, 9, x=828_000.0, y=9_000_000.0, epsg=32760),
    make_georef("DEGREES", 3, 3, epsg=4326),
    make_georef("FLAT", 0, 5),
]
UTM_TILES = TILES[:3]


def make_star_polygon(rng, lon, lat, num_vertices, radius) -> list[dict]:
    angles = np.sort(rng.uniform(0, math.tau, num_vertices))
    radii = rng.uniform(0.2, 1, num_vertices) * radius
    return [
        {"lon": lon + r * math.cos(a), "lat": lat + r * math.sin(a)}
        for a, r in zip(angles, radii)
    ]


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    """Write varied tiles, two scenes, and concave, self-intersecting, closed, duplicate, oversized and invalid rings."""
    rng = np.random.default_rng(5)
    rings = [
        make_star_polygon(rng, *rng.uniform((-79.8, 44.1), (-79.4, 44.3)), n, 0.09)
        for n in (3, 5, 9, 40, 300)
    ]
    rings += [
        rings[1][::-1],
        rings[2] + rings[2][:1],
        rings[3][::2] + rings[3][1::2],
        make_star_polygon(rng, -79.6, 44.2, 12, 3),
    ]
    usable = [
        (n, tile, ring)
        for n, (tile, ring) in enumerate((t, r) for t in ("T", "TURNED") for r in rings)
    ]
    invalid_vertices = [
        None,
        {"lon": None, "lat": 1.0},
        {"lon": math.nan, "lat": 1.0},
        {"lon": 1.0, "lat": 85.0},
    ]
    invalid_rings = [
        None,
        [],
        rings[0][:2] * 2,
        *([*rings[1], vertex] for vertex in invalid_vertices),
    ]
    unusable = [
        *(("T", ring) for ring in invalid_rings),
        ("DEGREES", rings[0]),
        ("UNKNOWN", rings[0]),
    ]
    areas = usable + [(100 + n, tile, ring) for n, (tile, ring) in enumerate(unusable)]
    bands = {band: rng.integers(0, 9, (37, 45)) * 500 for band in ("B03", "B04", "B08")}
    bands["SCL"] = rng.choice([0, 4, 5, 6, 9], (37, 45))
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("world"),
        tile_georefs=TILES,
        area_polygons=[
            {"polygon_id": n, "tile": tile, "ring": ring} for n, tile, ring in areas
        ],
        catalog_items=[
            item("whole", nodata=1.0),
            item("undeclared", nodata=None, cloud=0.0),
        ],
        bronze_blocks=[
            *(
                block
                for band, image in bands.items()
                for block in 2 * blocks(image, scene_id="whole", band=band)
            ),
            *blocks(np.full((37, 45), 6), scene_id="undeclared", band="SCL"),
        ],
    )
    tiles_by_name = {tile["tile"]: tile for tile in TILES}
    return data_dir, [(n, tiles_by_name[tile], ring) for n, tile, ring in usable], bands


def test_pixel_lonlat_round_trips_to_pixel_centres(spark, world):
    actual = (
        spatial.pixel_lonlat(spark, world[0])
        .toPandas()
        .sort_values(["pixel_row", "pixel_col"])
    )
    assert Counter(actual.tile) == {
        t["tile"]: t["height"] * t["width"] for t in TILES if t["height"]
    }
    assert actual[actual.tile == "DEGREES"][["lon", "lat"]].isna().all(axis=None)
    assert actual.lon.min() < -179.99 and 179.9 < actual.lon.max() <= 180
    for tile in UTM_TILES:
        pixels = actual[actual.tile == tile["tile"]]
        centres = np.reshape(geodesy.compute_pixel_centres(tile), (2, -1))
        assert np.array_equal([pixels.x, pixels.y], centres)
        assert np.allclose(
            geodesy.to_utm(pixels.lon, pixels.lat, tile["epsg"]),
            centres,
            atol=1e-5,
            rtol=0,
        )


def test_polygon_geometry_matches_reference(spark, world):
    data_dir, usable, _ = world
    rows_by_id = {
        row["polygon_id"]: row
        for row in collect_dicts(spatial.polygon_geometry(spark, data_dir))
    }
    for polygon_id, tile, ring in usable:
        row = rows_by_id.pop(polygon_id)
        xs, ys = geodesy.project_ring(ring, tile)
        origin = complex(xs.mean(), ys.mean())
        points = xs + 1j * ys - origin
        signed_areas = (points.conj() * np.roll(points, -1)).imag / 2
        centroid = (
            origin
            + ((points + np.roll(points, -1)) / 3 * signed_areas).sum()
            / signed_areas.sum()
        )
        assert row["is_usable"]
        assert row["area_km2"] == pytest.approx(abs(signed_areas.sum()) / 1e6, rel=1e-9)
        assert row["perimeter_km"] == pytest.approx(
            abs(points - np.roll(points, 1)).sum() / 1e3, rel=1e-9
        )
        bounds = [row[name] for name in ("min_x", "min_y", "max_x", "max_y")]
        assert bounds == pytest.approx(
            [xs.min(), ys.min(), xs.max(), ys.max()], abs=1e-5
        )
        assert (
            abs(
                complex(
                    *geodesy.to_utm(
                        row["centroid_lon"], row["centroid_lat"], tile["epsg"]
                    )
                )
                - centroid
            )
            < 1e-4
        )
    assert len(rows_by_id) == 9
    assert all(
        list(row.values())[2:] == [False] + [None] * 8 for row in rows_by_id.values()
    )


def test_rasterised_polygons_match_per_pixel_reference(spark, world):
    data_dir, usable, _ = world
    expected = []
    for tile in TILES:
        masks = {
            n: geodesy.compute_coverage_mask(ring, tile)
            for n, polygon_tile, ring in usable
            if polygon_tile is tile
        }
        for pixel in np.ndindex(tile["height"], tile["width"]):
            covering_ids = [n for n, mask in masks.items() if mask[pixel]]
            expected.append(
                (
                    tile["tile"],
                    *pixel,
                    max(covering_ids, default=None),
                    len(covering_ids),
                )
            )
    assert collect_tuples(spatial.rasterize_polygons(spark, data_dir)) == sorted(
        expected
    )
    assert max(row[-1] for row in expected) > 3


def test_zonal_stats_count_shared_pixels_in_each_overlapping_polygon(spark, world):
    data_dir, usable, bands = world
    observed = np.all([image != 0 for image in bands.values()], axis=0)
    valid = observed & (bands["SCL"] != 9)
    ndvi = (bands["B08"] - bands["B04"]) / np.maximum(1, bands["B08"] + bands["B04"])
    expected = [
        (
            n,
            "whole",
            mask.sum(),
            (mask & observed).sum(),
            len(values),
            values.mean(),
            values.std(),
        )
        for n, tile, ring in usable
        if tile["tile"] == "T"
        and (mask := geodesy.compute_coverage_mask(ring, tile)).any()
        for values in [ndvi[mask & valid]]
    ]
    assert collect_tuples(spatial.polygon_zonal_stats(spark, data_dir)) == [
        pytest.approx(row) for row in expected
    ]


def test_point_in_polygon_join_handles_varied_polygon_sizes(spark):
    rng = np.random.default_rng(2)
    rings = [
        make_star_polygon(rng, *rng.uniform(-1, 1, 2) * radius, 11, radius)
        for radius in (0.02, 0.1, 0.7, 5, 35)
    ]
    points = np.concatenate(
        [rng.uniform(-radius, radius, (300, 2)) for radius in (0.03, 0.2, 1, 8, 60)]
    )
    expected = []
    for polygon_id, ring in enumerate(rings):
        offsets = (
            np.array([complex(vertex["lon"], vertex["lat"]) for vertex in ring])
            - (points @ [1, 1j])[:, None]
        )
        winding_numbers = np.rint(
            np.angle(offsets / np.roll(offsets, 1, axis=1)).sum(axis=1) / math.tau
        )
        expected += [
            (polygon_id, point) for point in np.flatnonzero(winding_numbers % 2)
        ]
    actual = polygons.join_points_to_polygons(
        make_df(
            spark,
            "point int, lon double, lat double",
            [(n, *point) for n, point in enumerate(points.tolist())],
        ),
        make_df(
            spark,
            "area_polygons",
            [{"polygon_id": n, "ring": ring} for n, ring in enumerate(rings)],
        ),
    )
    assert collect_tuples(actual, "polygon_id", "point") == expected
    assert {polygon_id for polygon_id, _ in expected} == set(range(5))


def test_pixels_are_assigned_to_nearest_hexagon(spark, world, lake):
    data_dir, _, bands = world
    views = Views(spark, data_dir, lake.settings)
    actual = (
        grid_jobs.build_grid(lake, views.georefs, views.manifest, views.rasters)
        .toPandas()
        .sort_values("zone_no")
    )
    zones = collect_dicts(lake.grid("zones").read())
    pairs = collect_tuples(
        lake.grid("neighbours")
        .read()
        .selectExpr("tile", f"cell_idx % {2**32}", f"neighbour_idx % {2**32}")
    )
    for tile in TILES:
        cells = actual[actual.tile == tile["tile"]]
        corners = [
            (row, col) for row in (0, tile["height"]) for col in (0, tile["width"])
        ]
        xs, ys = (
            [tile[a] * col + tile[b] * row + tile[c] for row, col in corners]
            for a, b, c in _AFFINE_ROWS
        )
        q, r = np.mgrid[-2200:400, 2200:4200]
        x = 1455 * math.sqrt(3) * (q + r / 2)
        y = 1.5 * 1455 * r
        in_bounds = (
            (x >= min(xs) - 5000)
            & (x <= max(xs) + 5000)
            & (y >= min(ys) - 5000)
            & (y <= max(ys) + 5000)
        )
        centres = x[in_bounds] + 1j * y[in_bounds]
        assert np.array_equal(
            [cells.zone_no, cells.hex_q, cells.hex_r],
            [range(len(centres)), q[in_bounds], r[in_bounds]],
        )
        assert np.allclose(cells.area_km2, 1.5 * math.sqrt(3) * 1.455**2, rtol=1e-12)
        adjacent_pairs = np.argwhere(
            abs(abs(centres[:, None] - centres) - 1455 * math.sqrt(3)) < 1
        )
        assert [
            list(pair[1:]) for pair in pairs if pair[0] == tile["tile"]
        ] == adjacent_pairs.tolist()

        pixel_x, pixel_y = geodesy.compute_pixel_centres(tile)
        nearest = abs((pixel_x + 1j * pixel_y)[..., None] - centres).argmin(axis=-1)
        assert np.array_equal(
            cells.pixels_in_tile, np.bincount(nearest.ravel(), minlength=len(centres))
        )
        if tile in UTM_TILES:
            assert np.array_equal(
                blocks_to_image(row for row in zones if row["tile"] == tile["tile"]),
                nearest,
            )
            assert np.allclose(
                geodesy.to_utm(cells.lon, cells.lat, tile["epsg"]),
                [x[in_bounds], y[in_bounds]],
                rtol=1e-11,
            )
            vertex_x, vertex_y = geodesy.project_ring(cells.boundary.iloc[0], tile)
            assert np.allclose(abs(vertex_x + 1j * vertex_y - centres[0]), [1455] * 6)
        scl = bands["SCL"] if tile["tile"] == "T" else np.zeros_like(nearest)
        observed_codes = [
            scl[(nearest == zone) & (scl != 0)] for zone in range(len(centres))
        ]
        expected_water_pct = [
            100 * np.mean(codes == 6) if len(codes) else np.nan
            for codes in observed_codes
        ]
        assert np.allclose(cells.water_pct, expected_water_pct, equal_nan=True)


@pytest.mark.parametrize("step", [500.0, -500.0])
def test_equidistant_pixels_get_highest_zone_on_normal_and_mirrored_tiles(spark, step):
    tile = make_georef("T", 40, 9, x=-4.5 * step, aff_a=step)
    tiles = make_df(spark, "tile_georefs", [tile])
    hexagons = grid.covering_hexagons(tiles)
    x, y = np.array(collect_tuples(hexagons, "zone_no", "x", "y"))[:, 1:].T
    pixel_x, pixel_y = geodesy.compute_pixel_centres(tile)
    squared_distances = (pixel_x[..., None] - x) ** 2 + (pixel_y[..., None] - y) ** 2
    expected_zones = len(x) - 1 - squared_distances[..., ::-1].argmin(axis=-1)
    assert (expected_zones != squared_distances.argmin(axis=-1)).sum() > 10
    assert np.array_equal(
        blocks_to_image(collect_dicts(grid.rasterize_hexagons(hexagons, tiles))),
        expected_zones,
    )


def test_rebuilding_tile_with_h3_cells_preserves_other_tiles(spark, world, lake):
    views = Views(spark, world[0], lake.settings)
    grid_jobs.build_grid(
        lake,
        views.georefs.where("tile IN ('T', 'TURNED')"),
        views.manifest,
        views.rasters,
    )
    cells_before = collect_tuples(
        grid_jobs.get_current_grid(lake).cells.where("tile = 'TURNED'"),
        "cell_idx",
        "lat",
        "lon",
    )
    h3_georefs = views.georefs.where("tile IN ('T', 'DATELINE')")
    grid_jobs.build_grid(
        lake, h3_georefs, views.manifest, views.rasters, grid_jobs.GridOptions(h3=True)
    )

    stored = grid_jobs.get_current_grid(lake)
    cells = collect_dicts(stored.cells)
    zones = collect_dicts(stored.zones)
    assert (
        collect_tuples(stored.cells.where("h3_cell IS NULL"), "cell_idx", "lat", "lon")
        == cells_before
    )
    assert len({cell["cell_idx"] for cell in cells}) == len(cells)
    pairs = collect_tuples(stored.neighbours)
    assert pairs == sorted((b, a) for a, b in pairs) and {a for a, _ in pairs} == {
        cell["cell_idx"] for cell in cells
    }
    for tile in (TILES[0], TILES[2]):
        raster = blocks_to_image(row for row in zones if row["tile"] == tile["tile"])
        assert raster.min() >= 0
        for cell in (cell for cell in cells if cell["tile"] == tile["tile"]):
            assert np.array_equal(
                raster == cell["zone_no"],
                geodesy.compute_coverage_mask(cell["boundary"], tile),
            )


_AFFINE_ROWS = (("aff_a", "aff_b", "aff_c"), ("aff_d", "aff_e", "aff_f"))
