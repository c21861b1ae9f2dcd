"""Block-based raster representation and operators.

A block row has block_row, block_col, height, width and row-major pixels; `size` is the side length of a full block.
Spark shuffles and joins whole blocks. They are exploded to pixels only in the last step, in the same whole-stage
codegen stage as the aggregate that consumes them, so individual pixels are never shuffled.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import (
    derive_columns,
    literal,
    to_aliased_columns,
    is_in,
)
from hexleaf.functions.keys import scene_tile
from hexleaf.functions.spectral import BANDS
from hexleaf.operators.joins import (
    LookupTable,
    repartition_for_fanout,
    get_shuffle_partitions,
)

BLOCK_SCHEMA = "block_row int, block_col int, height int, width int, pixels array<int>"
BAND_BLOCK_SCHEMA = f"scene_id string, band string, {BLOCK_SCHEMA}"

RASTER_KEY = ["scene_id", "band"]
POSITION_COLUMNS = ["block_row", "block_col"]
BLOCK_KEY = [*RASTER_KEY, *POSITION_COLUMNS]
CONTENT_COLUMNS = ["height", "width", "pixels"]

# Salt each tile's scenes into this many stacks, so that even a single block position of the busiest tile is split up.
STACKS_PER_TILE = 16
PARTITION_KEY = ["stack", *POSITION_COLUMNS]
# All bands of a block in one row. A band's fault column is set if that part of its file could not be decoded.
ALIGNED_BLOCK_SCHEMA = "scene_id string, stack bigint, block_row int, block_col int, " + ", ".join(
    f"{name}_height int, {name}_width int, {name}_pixels array<int>, {name}_fault string"
    for name in BANDS.values()
)


class AlignedBlocks(NamedTuple):
    """`align_bands` output in `tasks` partitions by `PARTITION_KEY`, with the scenes it was read for.

    Blocks are matched to scenes on `edition`. `blocks` may also contain rows that match no requested scene.
    """

    blocks: DataFrame
    scenes: DataFrame
    tasks: int


class RasterSource(Protocol):
    """Storage-independent interface for reading scene bands."""

    def scenes_with(self, bands: Sequence[str]) -> DataFrame:
        """Return the IDs of scenes that have pixel data for all the given bands."""

    def aligned(self, scenes: LookupTable, bands: Mapping[str, str]) -> AlignedBlocks:
        """Read the aligned blocks of the given scenes in a single scan."""


class BandBlockSource(NamedTuple):
    """A `RasterSource` backed by a table of valid blocks with one row per band. Aligning it requires a shuffle."""

    blocks: DataFrame

    def scenes_with(self, bands: Sequence[str]) -> DataFrame:
        return find_scenes_with_bands(self.blocks, bands)

    def aligned(self, scenes: LookupTable, bands: Mapping[str, str]) -> AlignedBlocks:
        blocks = (
            scenes.restrict(self.blocks, "scene_id") if scenes.fits else self.blocks
        )
        num_partitions = get_shuffle_partitions(blocks)
        aligned = align_bands(
            repartition_by_location(blocks, num_partitions), bands, keep=["stack"]
        )
        return AlignedBlocks(
            *(derive_columns(df, edition="scene_id") for df in (aligned, scenes.rows)),
            num_partitions,
        )


def with_stack(scenes: DataFrame) -> DataFrame:
    return derive_columns(
        scenes,
        stack=f"xxhash64({scene_tile('scene_id')}, pmod(hash(scene_id), {STACKS_PER_TILE}))",
    )


def repartition_by_location(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by stack and block position to co-locate overlapping blocks, matching the bucketed table layout."""
    return with_stack(df).repartition(num_partitions, *PARTITION_KEY)


def block_defect_sql(size: int) -> str:
    """Return a SQL expression for the reason a block is invalid, or null if it is valid."""
    return f"""CASE WHEN block_row < 0 OR block_col < 0 THEN 'negative_position'
                    WHEN height NOT BETWEEN 1 AND {size} OR width NOT BETWEEN 1 AND {size} THEN 'bad_shape'
                    WHEN pixels IS NULL THEN 'no_pixels'
                    WHEN size(pixels) != bigint(height) * width THEN 'wrong_length' END"""


def filter_valid_blocks(blocks: DataFrame, size: int) -> DataFrame:
    """Return the valid blocks. Duplicates are kept so each operator can drop them in a shuffle it already needs."""
    return blocks.filter(f"{block_defect_sql(size)} IS NULL")


def filter_invalid_blocks(blocks: DataFrame, size: int) -> DataFrame:
    """Return the invalid blocks, deduplicated, with a `defect` column."""
    return deduplicate_blocks(
        derive_columns(blocks, defect=block_defect_sql(size)).filter(
            "defect IS NOT NULL"
        )
    )


def deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.dropDuplicates(BLOCK_KEY)


def extent_aggregates(size: int, condition: str = "true") -> dict[str, str]:
    """Return aggregate expressions for a raster's height and width, measured from its origin to its furthest block."""
    return {
        "raster_height": f"max(if({condition}, {size} * block_row + height, NULL))",
        "raster_width": f"max(if({condition}, {size} * block_col + width, NULL))",
    }


def find_scenes_with_bands(
    blocks: DataFrame, bands: Sequence[str] = tuple(BANDS)
) -> DataFrame:
    """Return the IDs of scenes that have at least one block for each of the given bands."""
    by_scene = blocks.filter(is_in("band", bands)).groupBy("scene_id")
    has_all = " AND ".join(f"bool_or(band = {literal(band)})" for band in bands)
    return (
        by_scene.agg(*to_aliased_columns(has_all=has_all))
        .filter("has_all")
        .select("scene_id")
    )


def explode_pixels(
    blocks: DataFrame, size: int, keep: Sequence[str] = RASTER_KEY
) -> DataFrame:
    """Explode blocks to one row per pixel, with its raster coordinates. Null values become 0."""
    return blocks.selectExpr(
        *keep, *POSITION_COLUMNS, "width", "posexplode(pixels) AS (i, entry)"
    ).selectExpr(
        *keep,
        f"{size} * block_row + int(i div width) AS pixel_row",
        f"{size} * block_col + i % width AS pixel_col",
        "coalesce(entry, 0) AS pixel_value",
    )


def align_bands(
    blocks: DataFrame, bands: Mapping[str, str] = BANDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per scene and block position, with <name>_height, _width and _pixels columns for each band.

    Shuffles the pixel data unless it is already partitioned by these keys. Duplicate blocks are dropped first.
    """
    content = f"struct({', '.join(CONTENT_COLUMNS)})"
    band_aggs = {
        name: f"first({content}) FILTER (WHERE band = {literal(band)})"
        for band, name in bands.items()
    }
    group_keys = ["scene_id", *POSITION_COLUMNS, *keep]
    aligned = (
        blocks.filter(is_in("band", bands))
        .groupBy(*group_keys)
        .agg(*to_aliased_columns(**band_aggs))
    )
    return aligned.selectExpr(
        *group_keys,
        *(
            f"{name}.{field} AS {name}_{field}"
            for name in band_aggs
            for field in CONTENT_COLUMNS
        ),
    )


def pixel_at_sql(name: str, row: str = "r", col: str = "c") -> str:
    """Return SQL for an aligned band's value at a position in the block, or null outside that band's own bounds."""
    return f"if({col} < {name}_width, get({name}_pixels, {row} * {name}_width + {col}), NULL)"


def band_values_sql(bands: Mapping[str, str] = BANDS, row: str = "r") -> list[str]:
    """Return a SQL expression per aligned band for its value at `row` and column `c` of the block, or 0 if missing."""
    return [
        f"coalesce({pixel_at_sql(name, row)}, 0) AS {name}" for name in bands.values()
    ]


def explode_pixel_positions(
    aligned: DataFrame, bands: Mapping[str, str] = BANDS
) -> DataFrame:
    """Explode aligned blocks to every row `r` and column `c` at which at least one band has a pixel."""
    max_height, max_width = (
        f"greatest(1, {', '.join(f'{name}_{dim}' for name in bands.values())})"
        for dim in ("height", "width")
    )
    pixel_rows = aligned.selectExpr("*", f"explode(sequence(0, {max_height} - 1)) AS r")
    positions = pixel_rows.selectExpr(
        "*", f"explode(sequence(0, {max_width} - 1)) AS c"
    )
    return positions.filter(
        " OR ".join(
            f"r < {name}_height AND c < {name}_width" for name in bands.values()
        )
    )


def generate_tile_blocks(georefs: DataFrame, size: int) -> DataFrame:
    """Generate the position, shape and georeference of every block of every tile, repartitioned for parallelism."""
    tiles = georefs.filter("height > 0 AND width > 0")
    block_rows = tiles.selectExpr(
        "*", f"explode(sequence(0, int((height - 1) div {size}))) AS block_row"
    )
    blocks = block_rows.selectExpr(
        "*", f"explode(sequence(0, int((width - 1) div {size}))) AS block_col"
    )
    sized_blocks = derive_columns(
        blocks,
        height=f"least({size}, height - {size} * block_row)",
        width=f"least({size}, width - {size} * block_col)",
    )
    return repartition_for_fanout(sized_blocks, "tile", *POSITION_COLUMNS)
