"""End-to-end jobs that also build grids: onboarding tiles into an existing lake, and running on generated H3 cells."""

from dataclasses import replace

from pyspark.sql import DataFrame

from hexleaf.config import MANUAL_RUN_ID
from hexleaf.jobs import catalog, daily, grid, ingest, silver, warehouse
from hexleaf.jobs.lake import Lake
from hexleaf.operators.catalog import SceneSelection
from hexleaf.scratch import checkpoint_dataframe


def onboard_tiles(
    lake: Lake,
    items_df: DataFrame,
    georefs_df: DataFrame,
    provider: ingest.RasterProvider,
    options: grid.GridOptions = grid.GridOptions(),
) -> DataFrame:
    """Build the grid for tiles that have no cells yet, ingest and measure their scenes, and return those tiles.

    Other tiles are unaffected. Pending tiles are recorded first and cleared last, so rerunning an interrupted job
    resumes it.
    """
    pending_table = lake.table("unfinished_tiles")
    new_tiles_df = checkpoint_dataframe(
        _find_tiles_without_cells(lake, georefs_df, options.delivered)
    )
    tiles_df = (
        new_tiles_df.select("tile").union(pending_table.read()).distinct()
        if pending_table.exists()
        else new_tiles_df.select("tile")
    )
    if tiles_df.isEmpty():
        return tiles_df
    tiles_df, manifest_df = lake.together(
        lambda: pending_table.replace(tiles_df),
        lambda: catalog.refresh_manifest(lake, items_df, georefs_df),
    )
    if not new_tiles_df.isEmpty():
        grid.build_grid(lake, new_tiles_df, manifest_df, lake.bronze, options)
    feeds = daily.Feeds(items_df, georefs_df, provider, grid.get_current_grid(lake))
    selection = SceneSelection(
        scene_ids=manifest_df.join(tiles_df, "tile", "left_semi").select("scene_id")
    )
    daily.load_scenes(replace(lake, run_id=MANUAL_RUN_ID), feeds, selection)
    pending_table.replace(tiles_df.limit(0))
    return tiles_df


def run_with_generated_grid(
    lake: Lake,
    items_df: DataFrame,
    georefs_df: DataFrame,
    provider: ingest.RasterProvider,
    options: grid.GridOptions,
) -> None:
    """Run the pipeline from catalog to warehouse, generating each tile's cells after its scenes are ingested."""
    manifest_df = catalog.refresh_manifest(lake, items_df, georefs_df)
    ingest.ingest(lake, provider)
    new_tiles_df = checkpoint_dataframe(_find_tiles_without_cells(lake, georefs_df))
    if not (lake.grid("cells").exists() and new_tiles_df.isEmpty()):
        grid.build_grid(lake, new_tiles_df, manifest_df, lake.bronze, options)
    cells_df, zones_df, neighbours_df = grid.get_current_grid(lake)
    silver.compute_measurements(lake, zones_df, cells_df)
    silver.merge_staged(lake)
    warehouse.build_models(lake, cells_df, neighbours_df, full_refresh=True)


def _find_tiles_without_cells(
    lake: Lake, georefs_df: DataFrame, delivered_grid: grid.Grid | None = None
) -> DataFrame:
    if not delivered_grid and not lake.grid("cells").exists():
        return georefs_df
    return georefs_df.join(
        grid.get_current_grid(lake, delivered_grid).cells.select("tile").distinct(),
        "tile",
        "left_anti",
    )
