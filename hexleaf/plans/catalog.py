"""Queries on the scene catalog and the object store inventory."""

from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import DEFAULT_SETTINGS, BoundingBox, Settings
from hexleaf.jobs.catalog import (
    gate_backfill,
    record_manifest_history,
    refresh_manifest,
)
from hexleaf.jobs.lake import Lake
from hexleaf.operators import catalog, inventory
from hexleaf.plans.views import Views

# Default bounding box for catalog searches.
GREATER_TORONTO = BoundingBox(west=-79.9, south=43.45, east=-79.0, north=44.1)


def manifest_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the manifest of usable scenes for the monitored tiles, quarantining unusable items."""
    views = Views(spark, data_dir, settings)
    return refresh_manifest(Lake.scratch(spark, settings), views.items, views.georefs)


def manifest_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Record the scene versions visible to each daily run, up to and including the date of `settings.as_of`."""
    views = Views(spark, data_dir, settings)
    return record_manifest_history(
        Lake.scratch(spark, settings), views.items, views.georefs, settings.as_of.date()
    )


def daily_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decide and log whether to process or skip each tile and day in the archive period."""
    views = Views(spark, data_dir, settings)
    return gate_backfill(
        Lake.scratch(spark, settings), views.manifest, views.georefs, settings.archive
    )


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    box: BoundingBox = GREATER_TORONTO,
    tile: str | None = None,
) -> DataFrame:
    """Find scenes that intersect `box` and meet the configured date and cloud limits, including unmonitored tiles."""
    return catalog.search(Views(spark, data_dir, settings).items, box, tile, settings)


def manifest_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each tile's scene count and declared cloud cover and nodata percentages."""
    return catalog.profile(Views(spark, data_dir, settings).manifest)


def clearest_scene(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the least cloudy scene with near-complete coverage for each tile and month."""
    return catalog.select_clearest_scenes(Views(spark, data_dir, settings).manifest)


def ready_scenes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the scenes with all four bands in the object store, in processing order."""
    views = Views(spark, data_dir, settings)
    return inventory.get_ready_scenes(views.manifest, views.read("object_listing"))


def missing_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the bands missing from the object store, with the source and destination of each."""
    views = Views(spark, data_dir, settings)
    return inventory.find_missing_bands(views.manifest, views.read("object_listing"))


def scene_latency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each scene's latency from capture to the catalog, the object store and silver."""
    views = Views(spark, data_dir, settings)
    return inventory.compute_scene_latency(
        views.manifest, views.items, views.read("object_listing"), views.loads
    )
