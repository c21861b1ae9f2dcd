"""Raster downsampling. Each block is downsampled map-side, before any shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.functions.arrays import to_images, to_pixel_lists
from hexleaf.functions.expressions import derive_columns, to_aliased_columns, is_in
from hexleaf.functions.numbers import percent
from hexleaf.functions.spectral import REFLECTANCE_BANDS
from hexleaf.operators.blocks import (
    BLOCK_KEY,
    CONTENT_COLUMNS,
    RASTER_KEY,
    deduplicate_blocks,
    extent_aggregates,
)
from hexleaf.operators.joins import LookupTable
from hexleaf.scratch import checkpoint_dataframe

# The provider delivers reflectance at twice the resolution of the scene classification band and the tile grid.
IS_FINE_BAND = is_in("band", REFLECTANCE_BANDS)


def downsample_image(image: np.ndarray) -> np.ndarray:
    """Return the mean of the non-zero values in each 2 x 2 window, rounded half to even.

    Zeros are nodata, and including them would darken every swath edge. An odd last row or column forms partial
    windows, because only the full raster extent shows whether it is the raster's edge.
    """
    shape = (-(-image.shape[0] // 2), -(-image.shape[1] // 2))
    total = np.zeros(shape)
    count = np.zeros(shape, np.int8)
    for subsample in (
        image[::2, ::2],
        image[::2, 1::2],
        image[1::2, ::2],
        image[1::2, 1::2],
    ):
        out_slice = np.s_[: subsample.shape[0], : subsample.shape[1]]
        total[out_slice] += subsample
        count[out_slice] += subsample != 0
    return np.rint(total / np.maximum(count, 1))


def _downsample_pixels(pixels: pa.Array, widths: pa.Array) -> pa.Array:
    return to_pixel_lists(
        None if image is None else downsample_image(image)
        for image in to_images(pixels, widths)
    )


def downsample_blocks(blocks: DataFrame, condition: str = "true") -> DataFrame:
    """Downsample the blocks matching `condition` by a factor of 2. All matching blocks must be valid.

    Height and width keep their source values, which `trim_downsampled_blocks` needs.
    """
    downsample_udf = F.arrow_udf(_downsample_pixels, "array<int>")
    split = derive_columns(
        blocks,
        chosen=f"if({condition}, pixels, NULL)",
        pixels=f"if({condition}, NULL, pixels)",
    )
    return split.withColumn(
        "pixels", F.coalesce(downsample_udf("chosen", "width"), "pixels")
    ).drop("chosen")


def compute_raster_extents(blocks: DataFrame, block_size: int) -> LookupTable:
    return LookupTable(
        blocks.groupBy(*RASTER_KEY).agg(
            *to_aliased_columns(**extent_aggregates(block_size))
        )
    )


def trim_downsampled_blocks(
    blocks: DataFrame, extents: LookupTable, block_size: int
) -> DataFrame:
    """Drop pixels derived from a raster's odd last row or column. The output block size is `block_size` / 2."""
    with_dimensions = derive_columns(
        extents.attach(blocks, *RASTER_KEY),
        stride="int((width + 1) div 2)",
        height=f"int(least(height + 1, raster_height - {block_size} * block_row) div 2)",
        width=f"int(least(width + 1, raster_width - {block_size} * block_col) div 2)",
    )
    trimmed = "flatten(transform(sequence(0, greatest(0, height - 1)), r -> slice(pixels, r * stride + 1, width)))"
    return with_dimensions.filter("height > 0 AND width > 0").selectExpr(
        *BLOCK_KEY,
        "height",
        "width",
        f"if(size(pixels) = height * width, pixels, {trimmed}) AS pixels",
    )


def to_quadrant_parts(blocks: DataFrame) -> DataFrame:
    """Map half-size blocks to quadrants of full-size blocks, with `down` and `across` offsets of 0 or 1."""
    return blocks.selectExpr(
        *RASTER_KEY,
        *CONTENT_COLUMNS,
        "block_row % 2 AS down",
        "block_col % 2 AS across",
        "int(block_row div 2) AS block_row",
        "int(block_col div 2) AS block_col",
    )


def to_full_block_parts(blocks: DataFrame) -> DataFrame:
    """Represent each full-size block as a single part at offset (0, 0)."""
    return blocks.selectExpr(*BLOCK_KEY, *CONTENT_COLUMNS, "0 AS down", "0 AS across")


def assemble_blocks(
    parts: DataFrame, block_size: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Assemble blocks from their deduplicated parts, zero-padding missing or undersized quadrants."""
    half_size = block_size // 2
    content = f"struct({', '.join(CONTENT_COLUMNS)})"
    block_quadrants = parts.groupBy(*BLOCK_KEY, *keep).agg(
        *to_aliased_columns(
            height=f"max({half_size} * down + height)",
            width=f"max({half_size} * across + width)",
            **{
                f"q{quad_row}{quad_col}": f"first({content}) FILTER (WHERE down = {quad_row} AND across = {quad_col})"
                for quad_row in (0, 1)
                for quad_col in (0, 1)
            },
        )
    )

    def padded_row_sql(quadrant: str, length: str) -> str:
        row_pixels = f"slice({quadrant}.pixels, r % {half_size} * {quadrant}.width + 1, {quadrant}.width)"
        return f"""CASE WHEN (r % {half_size} < {quadrant}.height) IS NOT TRUE THEN array_repeat(0, {length})
                        WHEN {quadrant}.width = {length} THEN {row_pixels}
                        ELSE concat({row_pixels}, array_repeat(0, {length} - {quadrant}.width)) END"""

    upper, lower = (
        f"array({padded_row_sql(f'q{quad_row}0', f'least(width, {half_size})')}, {padded_row_sql(f'q{quad_row}1', f'(width - {half_size})')})"
        for quad_row in (0, 1)
    )
    scanlines = f"transform(sequence(0, height - 1), r -> if(r < {half_size}, {upper}, {lower}))"
    pixels = f"if(q00.height = height AND q00.width = width, q00.pixels, flatten(flatten({scanlines})))"
    return block_quadrants.selectExpr(
        *BLOCK_KEY, *keep, "height", "width", f"{pixels} AS pixels"
    )


def align_parts_to_tile_grid(
    blocks: DataFrame, extents: LookupTable, block_size: int
) -> DataFrame:
    """Return block parts for the rasters in `extents`. Expects valid blocks with fine bands already downsampled."""
    reflectance = to_quadrant_parts(
        trim_downsampled_blocks(blocks.filter(IS_FINE_BAND), extents, block_size)
    )
    return reflectance.unionByName(
        to_full_block_parts(
            extents.restrict(blocks.filter(f"NOT {IS_FINE_BAND}"), *RASTER_KEY)
        )
    )


def build_overview(blocks: DataFrame, block_size: int, factor: int = 10) -> DataFrame:
    """Sample every `factor`-th row and column from valid blocks, and add each overview's percentage of zero pixels."""

    def sample_offsets_sql(block_index: str, length: str) -> str:
        first_offset = f"pmod(-{block_size} * {block_index}, {factor})"
        return f"if({first_offset} < {length}, sequence({first_offset}, {length} - 1, {factor}), array())"

    sample = f"""struct(int(({block_size} * block_row + r) div {factor}) AS overview_row,
                        int(({block_size} * block_col + c) div {factor}) AS overview_col,
                        coalesce(pixels[r * width + c], 0) AS pixel_value)"""
    row_samples = (
        f"transform({sample_offsets_sql('block_col', 'width')}, c -> {sample})"
    )
    samples = f"flatten(transform({sample_offsets_sql('block_row', 'height')}, r -> {row_samples})) AS samples"
    sampled = checkpoint_dataframe(
        deduplicate_blocks(blocks.selectExpr(*BLOCK_KEY, samples))
    )
    zero_pct = percent(
        "sum(size(filter(samples, s -> s.pixel_value = 0)))", "sum(size(samples))"
    )
    zero_pct_lookup = LookupTable(
        sampled.groupBy(*RASTER_KEY).agg(*to_aliased_columns(zero_pct=zero_pct))
    )
    return zero_pct_lookup.attach(sampled, *RASTER_KEY).selectExpr(
        *RASTER_KEY, "inline(samples)", "zero_pct"
    )
