"""Small synthetic input tables covering edge cases and malformed data in rasters and measurement loads."""

from datetime import date, timedelta

import numpy as np

from tests.builders import at, blocks, cell, make_georef, item, load

CAPTURE_TIMES = {
    "S2A_T_20250701_0_L2A": "2025-07-01T10:00:00Z",
    "S2B_T_20250701_1_L2A": "2025-07-01T10:01:00Z",
    "S2A_T_20260801_0_L2A": "2026-08-01T10:00:00Z",
    "S2A_T_20260831_0_L2A": "2026-08-31T23:30:00-01:00",
    "odd/id é": "2026-09-03T00:00:00Z",
    "S2B_NEW_20260903_0_L2A": "2026-09-03T05:00:00Z",
}
_BANDS = ("B03", "B04", "B08", "SCL")
_SHAPE = (37, 66)


def make_edge_case_tables() -> dict[str, list]:
    rng = np.random.default_rng(11)
    scene_ids = list(CAPTURE_TIMES)
    bronze_keys = [
        (scene_id, band)
        for scene_id in [*scene_ids[:3], scene_ids[5], "uncatalogued"]
        for band in _BANDS
    ]
    bronze_keys += [(scene_ids[3], "SCL"), (scene_ids[3], "B02")]
    source_keys = [
        (scene_id, band)
        for scene_id in [*scene_ids[2:5], "uncatalogued too"]
        for band in _BANDS
    ]
    zone_blocks = blocks(rng.integers(-1, 8, _SHAPE), tile="T")
    zone_blocks[1]["pixels"][5], zone_blocks[2]["height"] = None, 31
    return {
        "tile_georefs": [make_georef("T", *_SHAPE), make_georef("NEW", *_SHAPE)],
        "catalog_items": [
            item(scene_id, captured_at, "NEW" if "NEW" in scene_id else "T")
            for scene_id, captured_at in CAPTURE_TIMES.items()
        ]
        * 2
        + [
            item(scene_ids[0], cloud=99.0, indexed="2025-07-01"),
            item("broken", captured="soon"),
        ],
        "bronze_blocks": [
            block
            for key in bronze_keys
            for block in _make_raster_blocks(rng, *key, _SHAPE)
        ],
        "source_blocks": [
            block
            for key in source_keys
            for block in _make_raster_blocks(
                rng, *key, _SHAPE if "SCL" in key else (75, 133)
            )
        ],
        "zone_blocks": zone_blocks,
        "grid_cells": [
            *(cell(n, q=n % 3, r=n // 3) for n in range(6)),
            cell(6, water_pct=float("nan")),
            cell(-1),
        ],
        "measurement_loads": _make_loads(rng, scene_ids),
        "object_listing": [
            (
                f"bronze/scene_id={scene_id}/{band}.tif",
                1,
                at("2026-09-04") + timedelta(hours=rng.random()),
            )
            for scene_id, band in bronze_keys * 2
        ],
        "stage_log": [
            (
                n,
                f'{{"ts": "2026-09-{n % 9 + 20}T00:00:00Z", "stage": "ingest", "status": "{status}", "seconds": {n}}}',
            )
            for n, status in enumerate(["ok", "ok", "error", "skip"] * 4)
        ]
        + [(99, '{"torn on purpose')],
    }


def _make_raster_blocks(
    rng: np.random.Generator, scene_id: str, band: str, shape: tuple[int, int]
) -> list[dict]:
    """Generate raster blocks, including one truncated, one malformed, one with a null pixel and one in triplicate."""
    scene_classes = rng.choice(
        [0, 3, 4, 5, 6, 9, 200], shape, p=[0.03, 0.01, 0.7, 0.1, 0.1, 0.03, 0.03]
    )
    rows = blocks(
        scene_classes if band == "SCL" else rng.integers(-1, 40, shape) * 97,
        scene_id=scene_id,
        band=band,
    )
    truncated, malformed, with_null, duplicate = (
        rows[n] for n in rng.permutation(len(rows))[:4]
    )
    truncated["height"], truncated["width"] = (
        int(rng.integers(1, truncated[dim] + 1)) for dim in ("height", "width")
    )
    truncated["pixels"] = truncated["pixels"][
        : truncated["height"] * truncated["width"]
    ]
    malformed["pixels"] = None if rng.random() < 0.5 else malformed["pixels"][1:]
    with_null["pixels"][0] = None
    return [*rows, duplicate, duplicate]


def _make_loads(rng: np.random.Generator, scene_ids: list[str]) -> list[dict]:
    """Generate summer measurements that are reloaded with different dates and changed or missing values."""
    rows = []
    for year_offset, scene_idx, cell_idx, load_no in np.ndindex(2, 9, 8, 3):
        day = date(2025 + year_offset, 6, 10) + timedelta(days=int(rng.integers(85)))
        ndvi = rng.choice(
            [rng.uniform(0, 0.9 - 0.1 * year_offset * cell_idx), np.nan, 7.0],
            p=[0.94, 0.03, 0.03],
        )
        counts = (
            (20, 20, 20) if rng.random() < 0.85 else rng.integers(0, 30, 3).tolist()
        )
        if rng.random() < 0.7:
            rows += [
                load(
                    f"old {year_offset} {scene_idx}",
                    cell_idx,
                    str(day),
                    ndvi,
                    270 + 170 * load_no,
                    counts,
                )
            ] * 2
    return [
        *rows,
        load(scene_ids[3], 0, "2026-08-31"),
        load(scene_ids[4], 6, "2026-09-03"),
    ]
