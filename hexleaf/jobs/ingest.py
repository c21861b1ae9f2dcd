"""Ingest the four bands of each scene into bronze, aligned to the pixel grid of its tile."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hexleaf.counters import WriteMetrics
from hexleaf.files import Folder
from hexleaf.functions.expressions import derive_columns, literal, to_aliased_columns
from hexleaf.functions.georeference import AFFINE_COLUMNS
from hexleaf.jobs.lake import Lake
from hexleaf.jobs.merging import insert_missing
from hexleaf.operators.blocks import (
    BLOCK_KEY,
    RASTER_KEY,
    block_defect_sql,
    deduplicate_blocks,
    filter_valid_blocks,
)
from hexleaf.operators.catalog import ALL_SCENES, SceneSelection
from hexleaf.operators.inventory import list_expected_bands
from hexleaf.operators.joins import LookupTable
from hexleaf.operators.placement import (
    with_expected_georef,
    with_landed_georef,
    with_placement_status,
)
from hexleaf.operators.resample import (
    IS_FINE_BAND,
    downsample_blocks,
    align_parts_to_tile_grid,
    compute_raster_extents,
)
from hexleaf.operators.zonal import UNASSIGNED_ZONE
from hexleaf.scratch import checkpoint_dataframe, staging
from hexleaf.sources import geotiff

# Ingests whichever requested (scene_id, band, tile, href) are available, and returns the (scene_id, band) written.
RasterProvider = Callable[[Lake, LookupTable], DataFrame]


def make_table_provider(blocks: DataFrame) -> RasterProvider:
    """Create a provider that scans a block table once, downsampling reflectance bands 2x before any write or shuffle."""

    def ingest_bands(lake: Lake, bands: LookupTable) -> DataFrame:
        block_size = lake.settings.block_size
        metrics = WriteMetrics(unsound="count(defect)")
        flagged_df = derive_columns(
            bands.restrict(blocks, *RASTER_KEY), defect=block_defect_sql(block_size)
        )
        with staging(lake.spark) as stage:
            staged_df = stage(
                metrics.watch(
                    downsample_blocks(flagged_df, f"defect IS NULL AND {IS_FINE_BAND}")
                )
            )
            valid_df = staged_df.filter("defect IS NULL").drop("defect")
            invalid_df = staged_df.filter("defect IS NOT NULL")

            def quarantine_invalid_blocks() -> None:
                if metrics.read()["unsound"]:
                    insert_missing(
                        lake.quarantine("source_blocks"),
                        deduplicate_blocks(invalid_df),
                        BLOCK_KEY,
                    )

            # Quarantine before writing to bronze: once a band is ingested, later runs never reread its source.
            extents, _ = lake.together(
                lambda: compute_raster_extents(valid_df, block_size),
                quarantine_invalid_blocks,
            )
            if extents.count:
                lake.bronze.append(
                    align_parts_to_tile_grid(valid_df, extents, block_size),
                    extents.rows,
                )
        return extents.rows.select(*RASTER_KEY)

    return ingest_bands


def make_file_provider(
    folder: str | None = None, georefs: DataFrame | None = None
) -> RasterProvider:
    """Create a provider for the GeoTIFFs at `resolve_band_paths`. With `georefs`, files must align with the tile's pixel grid.

    Only byte ranges are shuffled. The task that writes a block decodes all of its bands and downsamples them as needed.
    """

    def ingest_bands(lake: Lake, bands: LookupTable) -> DataFrame:
        block_size = lake.settings.block_size
        files_df = resolve_band_paths(bands.rows, folder)
        bronze = lake.bronze
        if georefs is None:
            headers_df = with_landed_georef(geotiff.read_headers(files_df, strict=True))
        else:
            headers_df = with_placement_status(
                geotiff.read_headers(
                    with_expected_georef(files_df, georefs), strict=True
                )
            )
            headers_df = derive_columns(
                headers_df, fault="coalesce(fault, nullif(status, 'ok'))"
            )
        metrics = WriteMetrics(sound="count_if(fault IS NULL)")
        headers_df = checkpoint_dataframe(metrics.watch(headers_df))
        valid_df = headers_df.filter("fault IS NULL")
        results_df = headers_df.filter("fault IS NOT NULL").select(*RASTER_KEY, "fault")
        if metrics.read()["sound"]:
            windows_df = bronze.deal(
                geotiff.compute_block_windows(
                    valid_df, RASTER_KEY, block_size, IS_FINE_BAND
                )
            )
            band_georefs_df = valid_df.select(*RASTER_KEY, "landed.*").drop(
                "height", "width"
            )
            results_df = results_df.union(
                bronze.land(
                    geotiff.decode_aligned_blocks(windows_df, block_size),
                    band_georefs_df,
                )
            )
        quarantine_files(lake, results_df.filter("fault IS NOT NULL"))
        return results_df.filter("fault IS NULL").select(*RASTER_KEY)

    return ingest_bands


def resolve_band_paths(bands: DataFrame, folder: str | None = None) -> DataFrame:
    """Resolve each band's `path` without listing files: scene_id=<id>/<band>.tif under `folder` if given, else its href."""
    path_expr = (
        f"concat({literal(Folder(bands.sparkSession, folder).uri)}, '/', {geotiff.BAND_PATH_EXPR})"
        if folder
        else "href"
    )
    return bands.selectExpr(*RASTER_KEY, "tile", f"{path_expr} AS path")


def quarantine_files(lake: Lake, files: DataFrame) -> None:
    """Record the (scene_id, band) and `fault` of each rejected file in the quarantine table."""
    insert_missing(
        lake.quarantine("band_files"),
        files.select(*RASTER_KEY, "fault"),
        [*RASTER_KEY, "fault"],
    )


def bootstrap_bronze(lake: Lake, blocks: DataFrame) -> None:
    """Initialise bronze from rasters that were ingested externally."""
    lake.bronze.replace(filter_valid_blocks(blocks, lake.settings.block_size))


def ingest(
    lake: Lake, provider: RasterProvider, selection: SceneSelection = ALL_SCENES
) -> DataFrame:
    """Ingest the bands missing from bronze, and return per-scene counts of written, skipped and unavailable bands.

    An ingested band is never refetched or modified. All new bands are committed atomically, so an interrupted run
    leaves no partially written band. Ingesting a band from a file is all-or-nothing: if any part of the file is
    unreadable, the band is reported as unavailable and retried by a later run.
    """
    with lake.log.stage("ingest", selection.interval) as log_entry:
        scenes_df = selection.of(lake.manifest.read())
        existing_df = derive_columns(lake.bronze.landed(), is_skipped="true")
        bands_df = (
            list_expected_bands(scenes_df)
            .select(*RASTER_KEY, "tile", "href")
            .join(existing_df, RASTER_KEY, "left")
        )
        missing_bands = LookupTable(
            bands_df.filter("is_skipped IS NULL").drop("is_skipped")
        )
        written_df = (
            provider(lake, missing_bands)
            if missing_bands.count
            else missing_bands.rows.select(*RASTER_KEY)
        )
        results_df = bands_df.join(
            derive_columns(written_df, is_written="true"), RASTER_KEY, "left"
        )
        count_cols = to_aliased_columns(
            written="count(is_written)",
            skipped="count(is_skipped)",
            unavailable="count_if(is_written IS NULL AND is_skipped IS NULL)",
        )
        metrics = WriteMetrics(
            scenes="count(*)",
            bands_written="sum(written)",
            bands_skipped="sum(skipped)",
        )
        report_df = checkpoint_dataframe(
            metrics.watch(results_df.groupBy("scene_id").agg(*count_cols))
        )
        log_entry.update({name: total or 0 for name, total in metrics.read().items()})
    return report_df


def export_rasters(
    lake: Lake, georefs: DataFrame, zones: DataFrame, folder: str
) -> DataFrame:
    """Export the manifest's bronze bands and the zone rasters as GeoTIFFs for GIS tools, and return the files written."""
    block_size = lake.settings.block_size
    georef_cols = ["epsg", *AFFINE_COLUMNS]
    bands_df = (
        list_expected_bands(lake.manifest.read())
        .join(georefs, "tile")
        .select(*RASTER_KEY, *georef_cols)
    )
    blocks_df = lake.bronze.read(LookupTable(lake.manifest.read().select("scene_id")))
    band_files, zone_files = lake.together(
        lambda: geotiff.write_bands(
            blocks_df, f"{folder}/bronze", block_size, bands_df
        ),
        lambda: geotiff.write_rasters(
            derive_columns(
                filter_valid_blocks(zones, block_size), file=geotiff.ZONE_PATH_EXPR
            ),
            f"{folder}/grid",
            block_size,
            georefs.selectExpr(f"{geotiff.ZONE_PATH_EXPR} AS file", *georef_cols),
            nodata=UNASSIGNED_ZONE,
        ),
    )
    return band_files.union(zone_files)
