"""Per-pixel metrics. All input band and zone blocks must be valid; band blocks may contain duplicates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.functions.arrays import to_images
from hexleaf.functions.expressions import derive_columns, to_aliased_columns, is_in
from hexleaf.functions.spectral import (
    BANDS,
    CLEAR_CLASSES,
    is_observed,
    is_valid,
    ndvi,
    ndwi,
)
from hexleaf.functions.times import in_summer_window
from hexleaf.operators.blocks import (
    POSITION_COLUMNS,
    align_bands,
    band_values_sql,
    pixel_at_sql,
    explode_pixel_positions,
)
from hexleaf.operators.catalog import CAPTURE_DATE_SQL
from hexleaf.operators.joins import LookupTable, repartition_for_fanout
from hexleaf.operators.zonal import UNASSIGNED_ZONE

_SCENES_PER_BUCKET = 32
_READINGS_PER_PATCH = 2**21
_TILE_BLOCK_KEY = ["tile", *POSITION_COLUMNS]
_PATCH_KEY = ["tile", "top", "left"]


def pixel_indices(
    scenes: LookupTable,
    blocks: DataFrame,
    zones: DataFrame,
    cells: DataFrame,
    block_size: int,
) -> DataFrame:
    """Return one row per scene and pixel with its band values, cell, unmasked spectral indices and mask flags.

    Each tile's scenes are hashed into as many buckets (`lane`) as it needs, and its cell blocks are replicated to each.
    """
    tiles = _count_scenes_per_tile(scenes)
    num_buckets = f"int(ceil(n_scenes / {_SCENES_PER_BUCKET}))"
    replicated_cells = tiles.attach(
        _map_zones_to_cells(tiles, zones, cells), "tile"
    ).selectExpr(
        *_TILE_BLOCK_KEY,
        f"explode(sequence(0, {num_buckets} - 1)) AS lane",
        "width AS cell_width",
        "pixels AS cell_pixels",
    )
    bands = derive_columns(
        tiles.attach(scenes.attach(blocks, "scene_id"), "tile"),
        lane=f"pmod(hash(scene_no), {num_buckets})",
    )
    aligned = align_bands(
        repartition_for_fanout(bands, *_TILE_BLOCK_KEY, "lane"), keep=["tile", "lane"]
    )
    pixels = explode_pixel_positions(
        aligned.join(replicated_cells.hint("merge"), [*_TILE_BLOCK_KEY, "lane"], "left")
    ).selectExpr(
        "scene_id",
        f"{block_size} * block_row + r AS pixel_row",
        f"{block_size} * block_col + c AS pixel_col",
        f"{pixel_at_sql('cell')} AS cell_idx",
        *band_values_sql(),
    )
    return derive_columns(
        pixels,
        ndvi=ndvi(),
        ndwi=ndwi(),
        is_observed=f"cell_idx IS NOT NULL AND {is_observed()}",
        is_valid=f"cell_idx IS NOT NULL AND {is_valid()}",
    )


def filter_summer_scenes(
    manifest: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the scenes captured in the summer window of either comparison year."""
    return manifest.where(
        f"{in_summer_window(CAPTURE_DATE_SQL, settings)} AND {is_in(f'year({CAPTURE_DATE_SQL})', settings.years)}"
    )


def compute_pixel_change(
    scenes: LookupTable,
    blocks: DataFrame,
    zones: DataFrame,
    cells: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each pixel's median clear-sky NDVI for both years over the given scenes, and the difference.

    A task stacks all scenes of one square patch and computes the medians together. Tiles with more scenes use smaller
    patches, which keeps the stack size bounded.
    """
    base_year, target_year = years = settings.years
    location_fields = {
        "tile": pa.string(),
        "pixel_row": pa.int32(),
        "pixel_col": pa.int32(),
        "cell_idx": pa.int64(),
    }
    metric_fields = {
        f"{name}_{year}": dtype
        for name, dtype in (("n", pa.int64()), ("ndvi", pa.float64()))
        for year in years
    }
    schema = pa.schema(location_fields | metric_fields)
    tiles = _count_scenes_per_tile(scenes)
    blocks_with_year = derive_columns(
        scenes.attach(blocks.where(is_in("band", BANDS)), "scene_id"),
        year="year(observed_on)",
    )
    band_patches = _split_into_patches(
        tiles, blocks_with_year, settings.block_size, "scene_no", "year", "band"
    )
    cell_patches = _split_into_patches(
        tiles, _map_zones_to_cells(tiles, zones, cells), settings.block_size
    )
    composites = (
        band_patches.groupBy(*_PATCH_KEY)
        .cogroup(cell_patches.groupBy(*_PATCH_KEY))
        .applyInArrow(
            lambda band_stack, cell_patch: _composite_patch(
                band_stack, cell_patch, years, schema
            ),
            from_arrow_schema(schema),
        )
    )
    return derive_columns(
        composites, delta_ndvi=f"ndvi_{target_year} - ndvi_{base_year}"
    )


def _count_scenes_per_tile(scenes: LookupTable) -> LookupTable:
    return LookupTable(
        scenes.rows.groupBy("tile").agg(*to_aliased_columns(n_scenes="count(*)"))
    )


def _map_zones_to_cells(
    tiles: LookupTable, zones: DataFrame, cells: DataFrame
) -> DataFrame:
    """Replace the zone numbers in zone blocks with cell IDs, once per tile rather than once per scene."""
    zones = tiles.restrict(zones, "tile")
    block_zones = zones.selectExpr(
        *_TILE_BLOCK_KEY,
        f"explode(array_except(pixels, array({UNASSIGNED_ZONE}))) AS zone_no",
    )
    zone_to_cell = cells.groupBy("tile", "zone_no").agg(
        *to_aliased_columns(cell_idx="min(cell_idx)")
    )
    block_mappings = block_zones.join(zone_to_cell, ["tile", "zone_no"]).groupBy(
        *_TILE_BLOCK_KEY
    )
    block_mappings = block_mappings.agg(
        *to_aliased_columns(
            legend="map_from_entries(collect_set(struct(zone_no, cell_idx)))"
        )
    )
    return (
        repartition_for_fanout(zones, *_TILE_BLOCK_KEY)
        .join(block_mappings.hint("merge"), _TILE_BLOCK_KEY)
        .selectExpr(
            *_TILE_BLOCK_KEY,
            "height",
            "width",
            "transform(pixels, zone -> try_element_at(legend, zone)) AS pixels",
        )
    )


def _split_into_patches(
    tiles: LookupTable, blocks: DataFrame, block_size: int, *extra_columns: str
) -> DataFrame:
    """Split blocks into patches sized per tile, each keyed by its `top` row and `left` column in the raster."""
    patch_size = (
        f"int(least({block_size}, greatest(1, sqrt({_READINGS_PER_PATCH} / n_scenes))))"
    )
    strips = derive_columns(
        derive_columns(tiles.attach(blocks, "tile"), side=patch_size),
        r="explode(sequence(0, height - 1, side))",
    )
    row_slice = "slice(pixels, line * width + c + 1, least(side, width - c))"
    patch_pixels = f"flatten(transform(sequence(r, least(r + side, height) - 1), line -> {row_slice}))"
    patches = derive_columns(
        strips, c="explode(sequence(0, width - 1, side))"
    ).selectExpr(
        "tile",
        f"{block_size} * block_row + r AS top",
        f"{block_size} * block_col + c AS `left`",
        *extra_columns,
        "least(side, width - c) AS width",
        f"if(side = {block_size}, pixels, {patch_pixels}) AS pixels",
    )
    return repartition_for_fanout(patches, *_PATCH_KEY)


def _composite_patch(
    band_stack: pa.Table,
    cell_patch: pa.Table,
    years: tuple[int, int],
    schema: pa.Schema,
) -> pa.Table:
    if not len(band_stack) or not len(cell_patch):
        return schema.empty_table()
    tile, top, left, width = (
        cell_patch[name][0].as_py() for name in (*_PATCH_KEY, "width")
    )
    cell_ids = cell_patch["pixels"][0].values
    height = len(cell_ids) // width
    _, first_indices, scene_indices = np.unique(
        band_stack["scene_no"].to_numpy(), return_index=True, return_inverse=True
    )
    layers = {
        band: np.zeros((len(first_indices), height, width), np.int32) for band in BANDS
    }
    for scene_idx, band, image in zip(
        scene_indices,
        band_stack["band"].to_pylist(),
        to_images(band_stack["pixels"], band_stack["width"]),
    ):
        layers[band][scene_idx, : image.shape[0], : image.shape[1]] = image[
            :height, :width
        ]
    green, red, nir, classes = (
        layer.reshape(len(first_indices), -1) for layer in layers.values()
    )
    is_clear = (green > 0) & (red > 0) & (nir > 0) & np.isin(classes, CLEAR_CLASSES)
    valid_indices = np.flatnonzero(
        is_clear.any(axis=0) & cell_ids.is_valid().to_numpy(zero_copy_only=False)
    )
    red = red[:, valid_indices].astype(float)
    nir = nir[:, valid_indices].astype(float)
    is_clear = is_clear[:, valid_indices]

    counts, medians = [], []
    for year in years:
        is_clear_in_year = is_clear & (
            band_stack["year"].to_numpy()[first_indices, None] == year
        )
        ndvi_values = np.divide(
            nir - red, nir + red, out=np.full(red.shape, np.nan), where=is_clear_in_year
        )
        sorted_ndvi = np.sort(ndvi_values, axis=0)
        count = is_clear_in_year.sum(axis=0)
        lower, upper = (
            sorted_ndvi[mid_idx, np.arange(len(valid_indices))]
            for mid_idx in ((count - 1) // 2, count // 2)
        )
        counts.append(count)
        medians.append(pa.array((lower + upper) / 2, mask=count == 0))
    rows, cols = (axis.astype(np.int32) for axis in np.divmod(valid_indices, width))
    location_columns = [
        [tile] * len(valid_indices),
        top + rows,
        left + cols,
        cell_ids.take(valid_indices),
    ]
    return pa.table([*location_columns, *counts, *medians], schema=schema)
