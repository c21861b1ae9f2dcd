"""Data quality reports on raster completeness and contents."""

from pyspark.sql import DataFrame

from hexleaf.config import PixelWindow
from hexleaf.functions.expressions import derive_columns, literal, to_aliased_columns
from hexleaf.functions.numbers import percent
from hexleaf.functions.spectral import SCENE_CLASSES, scene_class_name, ndvi
from hexleaf.operators.blocks import (
    BLOCK_KEY,
    RASTER_KEY,
    align_bands,
    band_values_sql,
    block_defect_sql,
    deduplicate_blocks,
    extent_aggregates,
    explode_pixel_positions,
    find_scenes_with_bands,
    filter_valid_blocks,
)
from hexleaf.operators.joins import LookupTable
from hexleaf.operators.resample import (
    IS_FINE_BAND,
    downsample_blocks,
    assemble_blocks,
    align_parts_to_tile_grid,
    compute_raster_extents,
)
from hexleaf.scratch import checkpoint_dataframe


def describe_rasters(
    source: DataFrame,
    bronze: DataFrame,
    manifest: DataFrame,
    georefs: DataFrame,
    block_size: int,
) -> DataFrame:
    """Report block counts, shape and georeference for every raster, valid or not, and whether it covers its tile."""
    shape_columns = [
        *BLOCK_KEY,
        "height",
        "width",
        f"{block_defect_sql(block_size)} IS NULL AS is_sound",
    ]
    block_shapes = source.selectExpr("'source' AS origin", *shape_columns).union(
        bronze.selectExpr("'bronze' AS origin", *shape_columns)
    )
    count_exprs = {
        "n_blocks": "count(*)",
        "n_unsound": "count_if(NOT is_sound)",
        "n_pixels": "sum(if(is_sound, bigint(height) * width, 0))",
    }
    rasters = (
        block_shapes.distinct()
        .groupBy("origin", *RASTER_KEY)
        .agg(
            *to_aliased_columns(
                **count_exprs, **extent_aggregates(block_size, "is_sound")
            )
        )
    )
    georeferenced = rasters.join(
        manifest.select("scene_id", "tile").join(georefs, "tile"), "scene_id", "left"
    )
    scale_factor = "if(origin = 'source' AND band != 'SCL', 2, 1)"
    return georeferenced.selectExpr(
        "origin",
        *RASTER_KEY,
        *count_exprs,
        "raster_height AS height",
        "raster_width AS width",
        "epsg",
        f"aff_a / {scale_factor} AS pixel_size",
        "aff_c AS origin_x",
        "aff_f AS origin_y",
        f"""(n_pixels = bigint(raster_height) * raster_width AND raster_height div {scale_factor} = height
             AND raster_width div {scale_factor} = width) IS TRUE AS is_whole""",
    )


def read_window(
    blocks: DataFrame, window: PixelWindow, bands: dict[str, str], block_size: int
) -> DataFrame:
    """Read a pixel window from every scene. The block position filter is pushed down to the Parquet scan."""
    last_row = window.row + window.height - 1
    last_col = window.col + window.width - 1
    overlapping_blocks = blocks.filter(
        f"""block_row BETWEEN {window.row // block_size} AND {last_row // block_size}
            AND block_col BETWEEN {window.col // block_size} AND {last_col // block_size}"""
    )
    pixels = explode_pixel_positions(
        align_bands(overlapping_blocks, bands), bands
    ).selectExpr(
        "scene_id",
        f"{block_size} * block_row + r AS pixel_row",
        f"{block_size} * block_col + c AS pixel_col",
        *band_values_sql(bands),
    )
    return pixels.filter(
        f"pixel_row BETWEEN {window.row} AND {last_row} AND pixel_col BETWEEN {window.col} AND {last_col}"
    )


def window_index_stats(
    blocks: DataFrame, window: PixelWindow, block_size: int
) -> DataFrame:
    """Compute unmasked NDVI statistics over a pixel window for every scene with red and near-infrared bands."""
    bands = {"B04": "red", "B08": "nir"}
    ndvi_pixels = derive_columns(
        read_window(blocks, window, bands, block_size), ndvi=ndvi()
    )
    stats = ndvi_pixels.groupBy("scene_id").agg(
        *to_aliased_columns(
            n_defined="count(ndvi)",
            defined_pct=percent("count(ndvi)", str(window.height * window.width)),
            ndvi_mean="avg(ndvi)",
            ndvi_min="min(ndvi)",
            ndvi_max="max(ndvi)",
        )
    )
    scenes = find_scenes_with_bands(blocks, list(bands))
    return scenes.join(stats, "scene_id", "left").fillna(
        0, ["n_defined", "defined_pct"]
    )


def class_histogram(blocks: DataFrame) -> DataFrame:
    """Count pixels per scene and scene class, with a row for every known class and any unknown code that occurs."""
    class_codes = deduplicate_blocks(blocks.filter("band = 'SCL'")).selectExpr(
        "scene_id", "explode(pixels) AS code"
    )
    counts = class_codes.groupBy(
        "scene_id", *to_aliased_columns(scl="coalesce(code, 0)")
    ).count()
    padded = counts.selectExpr(
        "*",
        f"explode(array_union(sequence(0, {len(SCENE_CLASSES) - 1}), array(scl))) AS listed",
    )
    histogram = padded.groupBy("scene_id", "listed").agg(
        *to_aliased_columns(n_pixels="sum(if(listed = scl, count, 0))")
    )
    return histogram.selectExpr(
        "scene_id",
        "listed AS scl",
        f"{scene_class_name('listed')} AS class_name",
        "n_pixels",
        "100D * n_pixels / sum(n_pixels) OVER (PARTITION BY scene_id) AS share_pct",
    )


def build_nodata_report(blocks: DataFrame, block_size: int) -> DataFrame:
    """Report each raster's nodata pixels, rows and columns, which indicate swath edges and dropped lines.

    Each block is reduced to one flag per row and column as it is read, so pixel arrays are never shuffled.
    """
    blocks_with_counts = derive_columns(
        blocks,
        n_pixels="size(pixels)",
        n_zeros="size(pixels) - size(filter(pixels, value -> value != 0))",
        all_r="sequence(0, height - 1)",
        all_c="sequence(0, width - 1)",
    )

    def has_data_sql(line_axis: str, scan_axis: str) -> str:
        partial_block_has_data = f"n_zeros < n_pixels AND exists(all_{scan_axis}, {scan_axis} -> pixels[r * width + c] != 0)"
        return f"transform(all_{line_axis}, {line_axis} -> (n_zeros = 0 OR {partial_block_has_data}) IS TRUE)"

    flags = blocks_with_counts.selectExpr(
        *BLOCK_KEY,
        "n_pixels",
        "n_zeros",
        f"{has_data_sql('r', 'c')} AS row_flags",
        f"{has_data_sql('c', 'r')} AS col_flags",
    )
    axis_flags = deduplicate_blocks(flags).selectExpr(
        "*",
        "stack(2, 'row', block_row, row_flags, 'col', block_col, col_flags) AS (axis, block_no, flags)",
    )
    line_segments = axis_flags.selectExpr("*", "posexplode(flags) AS (i, has_data)")
    lines = line_segments.groupBy(
        *RASTER_KEY, "axis", *to_aliased_columns(line=f"{block_size} * block_no + i")
    ).agg(
        *to_aliased_columns(
            is_empty="NOT bool_or(has_data)",
            **{
                column: f"sum(if(axis = 'row' AND i = 0, {column}, 0))"
                for column in ("n_pixels", "n_zeros")
            },
        )
    )
    aggregates = {
        "n_pixels": "sum(n_pixels)",
        "zero_pct": percent("sum(n_zeros)", "sum(n_pixels)"),
    }
    for axis in ("row", "col"):
        empty_line = f"if(axis = '{axis}' AND is_empty, line, NULL)"
        aggregates[f"zero_{axis}s"] = f"count({empty_line})"
        aggregates[f"first_zero_{axis}"] = f"min({empty_line})"
        aggregates[f"last_zero_{axis}"] = f"max({empty_line})"
    return lines.groupBy(*RASTER_KEY).agg(*to_aliased_columns(**aggregates))


def bronze_drift(source: DataFrame, bronze: DataFrame, block_size: int) -> DataFrame:
    """Compare each bronze band with the result of re-ingesting it from source. Missing pixels count as nodata."""
    return (
        _join_bronze_and_source_pixels(source, bronze, block_size)
        .groupBy(*RASTER_KEY)
        .agg(
            *to_aliased_columns(
                landed_pixels="count_if(landed != 0)",
                offered_pixels="count_if(offered != 0)",
                changed_pixels="count_if(landed != offered)",
                max_difference="max(abs(bigint(landed) - offered))",
            )
        )
    )


def find_outdated_bands(
    source: DataFrame,
    bronze: DataFrame,
    manifest: DataFrame,
    georefs: DataFrame,
    block_size: int,
) -> DataFrame:
    """Return the bronze (scene_id, band) keys whose source raster is complete and has changed or additional pixels."""
    complete_rasters = LookupTable(
        describe_rasters(source, source.limit(0), manifest, georefs, block_size)
        .filter("is_whole")
        .select(*RASTER_KEY)
    )
    pixels = _join_bronze_and_source_pixels(
        complete_rasters.restrict(filter_valid_blocks(source, block_size), *RASTER_KEY),
        bronze,
        block_size,
    )
    return (
        pixels.filter("is_offered AND (NOT is_landed OR landed != offered)")
        .select(*RASTER_KEY)
        .distinct()
    )


def compute_pixel_checksums(blocks: DataFrame, key: str) -> DataFrame:
    """Compute the count and sum of non-zero pixels per key as a checksum. Blocks must be deduplicated."""
    grouped_pixels = blocks.selectExpr(key, "explode(pixels) AS value").groupBy(key)
    return grouped_pixels.agg(
        *to_aliased_columns(
            nonzero_pixels="count_if(value != 0)", pixel_sum="coalesce(sum(value), 0)"
        )
    )


def _join_bronze_and_source_pixels(
    source: DataFrame, bronze: DataFrame, block_size: int
) -> DataFrame:
    """Return each pixel's bronze and source values, with a presence flag for each, for bands found in both inputs."""
    common_rasters = LookupTable(
        bronze.select(*RASTER_KEY)
        .distinct()
        .join(source.select(*RASTER_KEY).distinct(), RASTER_KEY)
    )
    downsampled = checkpoint_dataframe(
        downsample_blocks(common_rasters.restrict(source, *RASTER_KEY), IS_FINE_BAND)
    )
    versions = {
        "landed": common_rasters.restrict(bronze, *RASTER_KEY),
        "offered": assemble_blocks(
            align_parts_to_tile_grid(
                downsampled, compute_raster_extents(downsampled, block_size), block_size
            ),
            block_size,
        ),
    }
    bronze_blocks, source_blocks = (
        derive_columns(df, name="band", band=literal(version))
        for version, df in versions.items()
    )
    layers = {version: version for version in versions}
    aligned = align_bands(
        bronze_blocks.unionByName(source_blocks), layers, keep=["name"]
    )
    presence_flags = (
        f"(r < {name}_height AND c < {name}_width) IS TRUE AS is_{name}"
        for name in layers
    )
    return explode_pixel_positions(aligned, layers).selectExpr(
        "scene_id", "name AS band", *band_values_sql(layers), *presence_flags
    )
