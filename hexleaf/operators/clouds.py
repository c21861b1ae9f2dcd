"""Cloud mask dilation and connected-component labelling across block boundaries.

A scene's classification (SCL) band is split into fixed-size square regions, each processed as one image. Spark
resolves anything that crosses a region boundary, so no task ever holds a whole scene in memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexleaf.functions.arrays import (
    to_images,
    to_pixel_lists,
    connected_component_labels,
)
from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.functions.spectral import CLOUD_CLASSES, SHADOW_CLASS
from hexleaf.operators.blocks import BAND_BLOCK_SCHEMA, deduplicate_blocks
from hexleaf.operators.graph import merge_connected_fragments
from hexleaf.operators.joins import repartition_for_fanout
from hexleaf.scratch import checkpoint_dataframe

NEAR_CLOUD_BAND = "NEAR_CLOUD"
REGION_PIXELS = 1024

_CIRRUS_CLASS = 10
_REGION_KEY = ["scene_id", "region_row", "region_col"]
_FRAGMENT_SCHEMA = """scene_id string, anchor_row bigint, anchor_col bigint, n_pixels bigint, n_cirrus bigint,
    max_row bigint, min_col bigint, max_col bigint, corners array<bigint>"""


def build_cloud_buffer_blocks(
    blocks: DataFrame, size: int, radius: int, region_pixels: int = REGION_PIXELS
) -> DataFrame:
    """Build a mask block for each SCL block, set to 1 within `radius` rows and columns of cloud or shadow."""
    blocks_per_side = max(1, region_pixels // size)
    halo_blocks = -(-radius // size)

    def dilate_region(key: tuple[pa.Scalar, ...], region: pa.Table) -> pa.Table:
        classes, top, left = _build_mosaic(region, size)
        buffer_mask = np.isin(classes, (SHADOW_CLASS, *CLOUD_CLASSES))
        for _ in range(radius):
            for view in (buffer_mask, buffer_mask.T):
                view[1:] |= view[:-1]
                view[:-1] |= view[1:]
        rows = region["block_row"].to_numpy()
        cols = region["block_col"].to_numpy()
        core_blocks = region.filter(
            (rows // blocks_per_side == key[1].as_py())
            & (cols // blocks_per_side == key[2].as_py())
        )
        block_metadata = core_blocks.select(
            ["scene_id", "block_row", "block_col", "height", "width"]
        )
        block_masks = (
            buffer_mask[size * row - top :, size * col - left :][:height, :width]
            for _, row, col, height, width in zip(*block_metadata.to_pydict().values())
        )
        band = pa.array([NEAR_CLOUD_BAND] * len(core_blocks), pa.string())
        return block_metadata.add_column(1, "band", band).append_column(
            "pixels", to_pixel_lists(block_masks)
        )

    return _group_by_region(blocks, blocks_per_side, halo_blocks).applyInArrow(
        dilate_region, BAND_BLOCK_SCHEMA
    )


def find_cloud_objects(
    blocks: DataFrame, size: int, region_pixels: int = REGION_PIXELS
) -> DataFrame:
    """Find the 8-connected components of cloud pixels in each scene, each identified by its first pixel."""
    blocks_per_side = max(1, region_pixels // size)

    def find_fragments(region: pa.Table) -> pa.Table:
        fragments = _label_cloud_fragments(
            *_build_mosaic(region, size), blocks_per_side * size
        )
        return fragments.add_column(
            0, "scene_id", pa.repeat(region["scene_id"][0], len(fragments))
        )

    raw_fragments = _group_by_region(blocks, blocks_per_side, 0).applyInArrow(
        find_fragments, _FRAGMENT_SCHEMA
    )
    fragments = checkpoint_dataframe(
        derive_columns(raw_fragments, piece="struct(scene_id, anchor_row, anchor_col)")
    )
    corners = fragments.selectExpr("piece", "scene_id", "explode(corners) AS corner")
    merged = merge_connected_fragments(
        fragments, corners.selectExpr("piece", "struct(scene_id, corner) AS contact")
    )
    aggregates = {
        "n_pixels": "sum(n_pixels)",
        "n_cirrus": "sum(n_cirrus)",
        "max_row": "int(max(max_row))",
        "min_col": "int(min(min_col))",
        "max_col": "int(max(max_col))",
    }
    clouds = merged.groupBy("whole").agg(*to_aliased_columns(**aggregates))
    return clouds.selectExpr(
        "whole.scene_id",
        "int(whole.anchor_row) AS anchor_row",
        "int(whole.anchor_col) AS anchor_col",
        *aggregates,
    )


def _group_by_region(blocks: DataFrame, blocks_per_side: int, halo_blocks: int):
    """Group SCL blocks into square regions, each padded with a halo of `halo_blocks` neighbouring blocks."""
    scl_blocks = deduplicate_blocks(blocks.filter("band = 'SCL'"))
    for axis in ("row", "col"):
        first_region = (
            f"greatest(0, block_{axis} - {halo_blocks}) div {blocks_per_side}"
        )
        last_region = f"(block_{axis} + {halo_blocks}) div {blocks_per_side}"
        scl_blocks = scl_blocks.selectExpr(
            "*", f"explode(sequence({first_region}, {last_region})) AS region_{axis}"
        )
    return repartition_for_fanout(scl_blocks, *_REGION_KEY).groupBy(*_REGION_KEY)


def _build_mosaic(region: pa.Table, size: int) -> tuple[np.ndarray, int, int]:
    """Stitch a region's blocks into one image and return it with the pixel row and column of its top-left corner."""
    row_offsets, col_offsets = (
        size * region[name].to_numpy().astype(np.int64)
        for name in ("block_row", "block_col")
    )
    top, left = row_offsets.min(), col_offsets.min()
    mosaic = np.zeros(
        (row_offsets.max() - top + size, col_offsets.max() - left + size), np.int32
    )
    for row, col, image in zip(
        row_offsets - top,
        col_offsets - left,
        to_images(region["pixels"], region["width"]),
    ):
        mosaic[row : row + image.shape[0], col : col + image.shape[1]] = image
    return mosaic, top, left


def _label_cloud_fragments(
    classes: np.ndarray, top: int, left: int, region_side: int
) -> pa.Table:
    """Return the connected cloud fragments in one image, each with its pixel corners that lie on a region boundary.

    Two pixels are 8-connected if and only if they share a corner, so corners are the join key for merging fragments.
    """
    rows, cols = np.nonzero(np.isin(classes, CLOUD_CLASSES))
    pixel_ids = np.full((classes.shape[0] + 1, classes.shape[1] + 1), -1)
    pixel_ids[rows, cols] = np.arange(len(rows))
    neighbour_ids = np.stack(
        [
            pixel_ids[rows + d_row, cols + d_col]
            for d_row, d_col in ((0, 1), (1, -1), (1, 0), (1, 1))
        ]
    )
    component_ids = connected_component_labels(
        len(rows), np.nonzero(neighbour_ids >= 0)[1], neighbour_ids[neighbour_ids >= 0]
    )

    sort_order = np.argsort(component_ids, kind="stable")
    _, starts, n_pixels = np.unique(
        component_ids[sort_order], return_index=True, return_counts=True
    )
    is_cirrus = (classes[rows, cols] == _CIRRUS_CLASS)[sort_order]
    rows, cols = rows[sort_order] + top, cols[sort_order] + left
    corner_rows = rows[:, None] + [0, 0, 1, 1]
    corner_cols = cols[:, None] + [0, 1, 0, 1]
    on_boundary = (corner_rows % region_side == 0) | (corner_cols % region_side == 0)
    corner_end_offsets = np.cumsum(np.add.reduceat(on_boundary.sum(axis=1), starts))
    return pa.table(
        {
            "anchor_row": rows[starts],
            "anchor_col": cols[starts],
            "n_pixels": n_pixels,
            "n_cirrus": np.add.reduceat(is_cirrus, starts, dtype=np.int64),
            "max_row": np.maximum.reduceat(rows, starts),
            "min_col": np.minimum.reduceat(cols, starts),
            "max_col": np.maximum.reduceat(cols, starts),
            "corners": pa.ListArray.from_arrays(
                [0, *corner_end_offsets], (corner_rows << 32 | corner_cols)[on_boundary]
            ),
        }
    )
