"""Synthetic dataset of two small tiles with uniform scenes, so expected results can be calculated by hand."""

from datetime import date
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from hexleaf.functions.spectral import BANDS
from hexleaf.sources.inputs import SCHEMAS, InputTables
from tests.builders import blocks, cell, write_input_tables, make_georef, item, load

TILE_SIZE = 20


def scene_item(scene_id: str, **changes) -> dict:
    _, tile, day, _ = scene_id.split("_")
    return item(scene_id, f"{date.fromisoformat(day)}T10:00:00Z", tile, **changes)


def make_scene_bands(
    scene_id: str, nir: int = 300, scl: int = 4, fineness: int = 1, only=tuple(BANDS)
) -> list[dict]:
    """Build raster blocks for a scene with a constant value per band. The defaults give an NDVI of 0.5."""
    band_values = {"B03": 100, "B04": 100, "B08": nir, "SCL": scl}
    images = {
        band: np.full(
            [TILE_SIZE * (1 if band == "SCL" else fineness)] * 2, band_values[band]
        )
        for band in only
    }
    return [
        row
        for band, image in images.items()
        for row in blocks(image, scene_id=scene_id, band=band)
    ]


def create_two_tile_inputs(spark: SparkSession, input_dir: Path) -> InputTables:
    """Write inputs for tile T (two cells, two summers of history) and tile NEW (bronze data, but no grid)."""
    bronze_ids = ["A_T_20250701_0", "A_NEW_20250701_0", "A_NEW_20250702_0"]
    days = [
        f"{year}{month_day}"
        for year in (2025, 2026)
        for month_day in ("0301", "0710", "0711", "0812", "0813")
    ]
    history = [
        load(f"A_T_{day}_0", n, str(date.fromisoformat(day)), load_no=600)
        for day in days
        for n in (0, 1)
    ]
    tables = {
        "tile_georefs": [
            make_georef("T", TILE_SIZE, TILE_SIZE),
            make_georef("NEW", TILE_SIZE, TILE_SIZE),
        ],
        "catalog_items": map(scene_item, bronze_ids),
        "bronze_blocks": [
            *make_scene_bands(bronze_ids[0]),
            *make_scene_bands(bronze_ids[1]),
            *make_scene_bands(bronze_ids[2], scl=6, only=["SCL"]),
        ],
        "grid_cells": [cell(0), cell(1)],
        "zone_blocks": blocks(
            np.arange(TILE_SIZE**2).reshape(TILE_SIZE, TILE_SIZE) % 2, tile="T"
        ),
        "measurement_loads": [
            *history,
            load("A_T_20250301_0", 2**32 + 5, "2025-03-01"),
        ],
    }
    return InputTables(
        spark, write_input_tables(input_dir, **dict.fromkeys(SCHEMAS, ()) | tables)
    )
