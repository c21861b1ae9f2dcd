"""Compare block operators with whole-image NumPy results, using a small block size to exercise block boundaries."""

from itertools import product

import numpy as np
import pytest

from hexleaf.operators import clouds, resample
from hexleaf.operators.blocks import filter_valid_blocks, filter_invalid_blocks
from tests.builders import (
    blocks,
    make_df,
    blocks_to_image,
    collect_dicts,
    collect_tuples,
)

BLOCK_SIZE = 4


def downsample_rows(spark, rows) -> list[dict]:
    downsampled_df = resample.downsample_blocks(make_df(spark, "source_blocks", rows))
    trimmed_df = resample.trim_downsampled_blocks(
        downsampled_df,
        resample.compute_raster_extents(downsampled_df, BLOCK_SIZE),
        BLOCK_SIZE,
    )
    return collect_dicts(
        resample.assemble_blocks(resample.to_quadrant_parts(trimmed_df), BLOCK_SIZE)
    )


def test_downsampling_ignores_nodata_and_rounds_half_to_even():
    image = np.array(
        [[1, 2, 2, 3, 0, 0, 65535, 65535], [0, 0, 0, 0, 0, 0, 65535, 65534]], np.int32
    )
    assert resample.downsample_image(image).tolist() == [[2, 2, 0, 65535]]


def test_downsampling_trims_odd_dimensions_and_handles_missing_and_duplicate_blocks(
    spark,
):
    rng = np.random.default_rng(4)
    shapes = [(8, 8), (5, 5), (9, 19), (18, 11), (2, 3), (1, 7)]
    images = {str(shape): rng.integers(0, 4, shape) * 1001 for shape in shapes}
    rows = [
        row
        for scene_id, image in images.items()
        for row in 2 * blocks(image, BLOCK_SIZE, scene_id=scene_id, band="B04")
    ]
    images["(18, 11)"][:BLOCK_SIZE, :BLOCK_SIZE] = 0
    actual = downsample_rows(
        spark,
        [
            r
            for r in rows
            if (r["scene_id"], r["block_row"], r["block_col"]) != ("(18, 11)", 0, 0)
        ],
    )

    assert {row["scene_id"] for row in actual} == images.keys() - {"(1, 7)"}
    for scene_id in images.keys() - {"(1, 7)"}:
        height, width = np.array(images[scene_id].shape) // 2
        windows = np.ma.masked_equal(
            images[scene_id][: 2 * height, : 2 * width].reshape(height, 2, width, 2), 0
        )
        expected = windows.mean(axis=(1, 3)).filled(0).round()
        assert np.array_equal(
            blocks_to_image(
                (row for row in actual if row["scene_id"] == scene_id), BLOCK_SIZE
            ),
            expected,
        )


def test_invalid_blocks_are_labelled_with_defect_type(spark):
    defects = {
        "negative_position": {"block_col": -1},
        "bad_shape": {"height": 2**31 - 1, "width": 2**31 - 1},
        "no_pixels": {"pixels": None},
        "wrong_length": {"pixels": [1]},
    }
    (valid_block,) = blocks([[1, 2], [3, 4]], BLOCK_SIZE, scene_id="good", band="SCL")
    df = make_df(
        spark,
        "source_blocks",
        [
            valid_block,
            *(
                {**valid_block, "scene_id": name, **overrides}
                for name, overrides in defects.items()
            ),
        ]
        * 2,
    )
    assert collect_tuples(
        filter_invalid_blocks(df, BLOCK_SIZE), "scene_id", "defect"
    ) == [(name, name) for name in sorted(defects)]
    assert (
        collect_tuples(filter_valid_blocks(df, BLOCK_SIZE), "scene_id")
        == [("good",)] * 2
    )


@pytest.fixture(scope="module")
def skies():
    rng = np.random.default_rng(6)
    serpentine_image = np.full((23, 21), 4)
    serpentine_image[::2], serpentine_image[1::4, -1], serpentine_image[3::4, 0] = (
        9,
        10,
        8,
    )
    return {
        "specks": rng.choice([3, 4, 8, 10], (27, 30), p=[0.02, 0.68, 0.2, 0.1]),
        "rare": rng.choice([3, 4, 9], (27, 30), p=[0.01, 0.98, 0.01]),
        "snake": serpentine_image,
        "diagonals": 9 * (np.eye(16, dtype=int) | np.eye(16, dtype=int)[::-1]),
        "clear": np.full((5, 5), 4),
    }


@pytest.fixture(scope="module")
def sky_blocks(spark, skies):
    rows = [
        row
        for scene_id, image in skies.items()
        for row in 2 * blocks(image, BLOCK_SIZE, scene_id=scene_id, band="SCL")
    ]
    return make_df(spark, "bronze_blocks", rows)


@pytest.mark.parametrize("region_pixels", [8, 1024])
def test_cloud_objects_match_flood_fill_regardless_of_region_size(
    skies, sky_blocks, region_pixels
):
    expected = []
    for scene_id, image in skies.items():
        unvisited = set(map(tuple, np.argwhere(image >= 8).tolist()))
        while unvisited:
            component = [unvisited.pop()]
            for row, col in component:
                neighbours = unvisited & {
                    (row + d_row, col + d_col)
                    for d_row, d_col in product((-1, 0, 1), repeat=2)
                }
                unvisited -= neighbours
                component += neighbours
            rows, cols = zip(*component)
            cirrus_count = sum(image[rows, cols] == 10)
            expected.append(
                (
                    scene_id,
                    *min(component),
                    len(component),
                    cirrus_count,
                    max(rows),
                    min(cols),
                    max(cols),
                )
            )
    assert collect_tuples(
        clouds.find_cloud_objects(sky_blocks, BLOCK_SIZE, region_pixels)
    ) == sorted(expected)


@pytest.mark.parametrize("reach", [2, 5])
def test_cloud_buffer_crosses_block_and_region_boundaries(skies, sky_blocks, reach):
    actual = collect_dicts(
        clouds.build_cloud_buffer_blocks(sky_blocks, BLOCK_SIZE, reach, region_pixels=8)
    )
    for scene_id, image in skies.items():
        padded_mask = np.pad(np.isin(image, (3, 8, 9, 10)), reach)
        expected = np.lib.stride_tricks.sliding_window_view(
            padded_mask, (2 * reach + 1,) * 2
        ).any(axis=(2, 3))
        assert np.array_equal(
            blocks_to_image(
                (row for row in actual if row["scene_id"] == scene_id), BLOCK_SIZE
            ),
            expected,
        )
