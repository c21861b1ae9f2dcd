"""Reconcile the scene manifest with the object store inventory."""

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.functions.keys import (
    band_key,
    band_from_key,
    is_band_key,
    scene_id_from_key,
)
from hexleaf.functions.spectral import BANDS
from hexleaf.functions.times import hours_between
from hexleaf.operators.catalog import CAPTURE_DATE_SQL, HREF_COLUMNS
from hexleaf.operators.ordering import with_running_totals
from hexleaf.scratch import checkpoint_dataframe


def extract_band_uploads(listing: DataFrame) -> DataFrame:
    """Extract band uploads from the object listing as (scene_id, band, modified_at)."""
    return listing.filter(is_band_key("object_key")).selectExpr(
        f"{scene_id_from_key('object_key')} AS scene_id",
        f"{band_from_key('object_key')} AS band",
        "modified_at",
    )


def first_uploads(uploads: DataFrame) -> DataFrame:
    """Return the earliest upload per scene and band from the output of `extract_band_uploads`."""
    return uploads.groupBy("scene_id", "band").agg(
        *to_aliased_columns(modified_at="min(modified_at)")
    )


def summarise_scene_landings(uploads: DataFrame) -> DataFrame:
    """Aggregate the output of `extract_band_uploads` into a band count and landing times per scene.

    Bands are written in parallel, so no single band marks a scene as complete: all four must be present.
    """
    first_upload_exprs = {
        band: f"min(if(band = '{band}', modified_at, NULL))" for band in BANDS
    }
    time_columns = ", ".join(BANDS)
    landing_times = uploads.groupBy("scene_id").agg(
        *to_aliased_columns(**first_upload_exprs)
    )
    return landing_times.selectExpr(
        "scene_id",
        f"{' + '.join(f'int({band} IS NOT NULL)' for band in BANDS)} AS n_bands",
        f"n_bands = {len(BANDS)} AS is_complete",
        f"least({time_columns}) AS first_landed_at",
        f"if(is_complete, greatest({time_columns}), NULL) AS completed_at",
    )


def get_ready_scenes(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the fully landed manifest scenes, numbered in capture order within each tile."""
    complete_scenes = summarise_scene_landings(extract_band_uploads(listing)).filter(
        "is_complete"
    )
    ready_scenes = manifest.join(complete_scenes, "scene_id", "left_semi").select(
        "scene_id", "tile", "captured_at"
    )
    numbered_scenes = with_running_totals(
        checkpoint_dataframe(ready_scenes),
        ["tile"],
        CAPTURE_DATE_SQL,
        ["captured_at", "scene_id"],
        queue_no="1",
    )
    return numbered_scenes.select("scene_id", "tile", "captured_at", "queue_no")


def list_expected_bands(manifest: DataFrame) -> DataFrame:
    """Return one row per scene and band, with its source URL and destination object key."""
    stack_args = ", ".join(f"'{band}', {href}" for band, href in HREF_COLUMNS.items())
    bands = manifest.selectExpr(
        "scene_id", "tile", f"stack({len(HREF_COLUMNS)}, {stack_args}) AS (band, href)"
    )
    return derive_columns(
        bands.select("scene_id", "band", "tile", "href"),
        object_key=band_key("scene_id", "band"),
    )


def find_missing_bands(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    return list_expected_bands(manifest).join(
        extract_band_uploads(listing), ["scene_id", "band"], "left_anti"
    )


def compute_scene_latency(
    manifest: DataFrame, items: DataFrame, listing: DataFrame, loads: DataFrame
) -> DataFrame:
    """Compute the hours from capture until each scene was first catalogued, fully landed and loaded into silver."""
    first_indexed = items.groupBy("scene_id").agg(
        *to_aliased_columns(indexed_at="min(indexed_at)")
    )
    first_loaded = loads.groupBy("scene_id").agg(
        *to_aliased_columns(loaded_at="min(loaded_at)")
    )
    events = manifest
    for stage_times in (
        first_indexed,
        summarise_scene_landings(extract_band_uploads(listing)),
        first_loaded,
    ):
        events = events.join(stage_times, "scene_id", "left")
    return events.selectExpr(
        "scene_id",
        "tile",
        "captured_at",
        f"{hours_between('captured_at', 'indexed_at')} AS hours_to_catalog",
        f"{hours_between('captured_at', 'completed_at')} AS hours_to_bronze",
        f"{hours_between('captured_at', 'loaded_at')} AS hours_to_silver",
        """CASE WHEN loaded_at IS NOT NULL THEN 'measured'
                WHEN is_complete THEN 'landed'
                WHEN n_bands > 0 THEN 'partial'
                ELSE 'catalogued' END AS progress""",
    )
