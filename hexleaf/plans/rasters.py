"""Pixel-level queries on scene rasters."""

from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import DEFAULT_SETTINGS, PixelWindow, Settings
from hexleaf.functions.expressions import is_in
from hexleaf.functions.spectral import REFLECTANCE_BANDS
from hexleaf.operators import clouds, inspection, pixels, resample, zonal
from hexleaf.operators.blocks import explode_pixels, deduplicate_blocks
from hexleaf.operators.zonal import filter_complete_scenes, build_scene_lookup
from hexleaf.plans.views import Views
from hexleaf.scratch import checkpoint_dataframe

SAMPLE_WINDOW = PixelWindow(row=20, col=20, height=32, width=32)


def raster_meta(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the block count, shape, georeference and completeness of every source and bronze raster."""
    views = Views(spark, data_dir, settings)
    source = views.read("source_blocks")
    bronze = views.read("bronze_blocks")
    return inspection.describe_rasters(
        source, bronze, views.manifest, views.georefs, settings.block_size
    )


def downsample_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the reflectance pixels downsampled to half resolution, using a mean that ignores nodata."""
    source_blocks = Views(spark, data_dir, settings).source.filter(
        is_in("band", REFLECTANCE_BANDS)
    )
    downsampled = checkpoint_dataframe(
        deduplicate_blocks(resample.downsample_blocks(source_blocks))
    )
    size = settings.block_size
    return explode_pixels(
        resample.trim_downsampled_blocks(
            downsampled, resample.compute_raster_extents(downsampled, size), size
        ),
        size // 2,
    )


def raster_overview(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    factor: int = 10,
) -> DataFrame:
    """Build a low-resolution overview of every source raster for previewing."""
    return resample.build_overview(
        Views(spark, data_dir, settings).source, settings.block_size, factor
    )


def pixel_indices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every pixel of the complete scenes with its four bands, cell, spectral indices and masks."""
    views = Views(spark, data_dir, settings)
    scenes = build_scene_lookup(filter_complete_scenes(views.manifest, views.rasters))
    return pixels.pixel_indices(
        scenes, views.bronze, views.zones, views.cells, settings.block_size
    )


def window_index_stats(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    window: PixelWindow = SAMPLE_WINDOW,
) -> DataFrame:
    """Compute unmasked NDVI statistics within a pixel window of every source scene."""
    return inspection.window_index_stats(
        Views(spark, data_dir, settings).source, window, settings.block_size
    )


def class_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the distribution of scene classification (SCL) values in each ingested scene."""
    return inspection.class_histogram(Views(spark, data_dir, settings).bronze)


def scene_zero_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the nodata pixels, rows and columns of every ingested band."""
    return inspection.build_nodata_report(
        Views(spark, data_dir, settings).bronze, settings.block_size
    )


def bronze_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure each bronze band's drift from the provider's current data, since ingested bands are never refetched."""
    views = Views(spark, data_dir, settings)
    return inspection.bronze_drift(views.source, views.bronze, settings.block_size)


def zonal_water_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each cell's water fraction per ingested scene, to check whether its land flag depends on scene choice."""
    views = Views(spark, data_dir, settings)
    scenes = build_scene_lookup(
        filter_complete_scenes(views.manifest, views.rasters, ["SCL"])
    )
    return zonal.compute_water_fractions(
        scenes, views.rasters, views.zones, views.cells, views.regions, settings
    )


def cloud_buffer_effect(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    reach: int = 2,
) -> DataFrame:
    """Compute how each cell's measurement changes when the cloud mask is dilated to cover haze at cloud edges."""
    views = Views(spark, data_dir, settings)
    scenes = build_scene_lookup(filter_complete_scenes(views.manifest, views.rasters))
    return zonal.compute_cloud_buffer_effect(
        scenes, views.bronze, views.zones, views.cells, settings.block_size, reach
    )


def pixel_summer_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build cloud-free summer composites per pixel for both years, to locate vegetation loss within a cell."""
    views = Views(spark, data_dir, settings)
    scenes = build_scene_lookup(
        filter_complete_scenes(
            pixels.filter_summer_scenes(views.manifest, settings), views.rasters
        )
    )
    return pixels.compute_pixel_change(
        scenes, views.bronze, views.zones, views.cells, settings
    )


def cloud_objects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find connected components of cloud in every ingested scene, to distinguish large banks from scattered cloud."""
    return clouds.find_cloud_objects(
        Views(spark, data_dir, settings).bronze, settings.block_size
    )
