"""Extract georeferences from the provider's band files and quarantine files that do not align with their tile."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import to_aliased_columns, is_in
from hexleaf.jobs.ingest import quarantine_files
from hexleaf.jobs.lake import Lake
from hexleaf.jobs.merging import replace_groups
from hexleaf.operators.blocks import RASTER_KEY
from hexleaf.operators.placement import (
    GEOREFERENCE_COLUMNS,
    with_expected_georef,
    with_placement_status,
)
from hexleaf.scratch import checkpoint_dataframe
from hexleaf.sources import geotiff


def audit_files(
    lake: Lake,
    files: DataFrame,
    georefs: DataFrame,
    preferred_scenes: Collection[str] = (),
) -> DataFrame:
    """Return the status and post-ingestion georeference of each existing file in files(scene_id, band, tile, path).

    Only headers are read. Files that are not 'ok' are quarantined with the reason. Each tile's georeference is upserted
    into `file_georefs` from the SCL file of its scene in `preferred_scenes`, falling back to its first scene by id
    and preferring one that is 'ok'.
    """
    headers_df = with_placement_status(
        geotiff.read_headers(
            with_expected_georef(files.select(*RASTER_KEY, "tile", "path"), georefs)
        )
    )
    audited_df = checkpoint_dataframe(
        headers_df.select(*RASTER_KEY, "tile", "landed.*", "status", "fault")
    )
    sort_key = (
        f"struct(NOT {is_in('scene_id', preferred_scenes)}, status != 'ok', scene_id)"
    )
    scl_by_tile = audited_df.filter("band = 'SCL' AND fault IS NULL").groupBy("tile")
    best_df = scl_by_tile.agg(
        *to_aliased_columns(
            best=f"min_by(struct({', '.join(GEOREFERENCE_COLUMNS)}, scene_id), {sort_key})"
        )
    )
    rejected_df = audited_df.filter("status != 'ok'").selectExpr(
        *RASTER_KEY, "coalesce(fault, status) AS fault"
    )
    lake.together(
        lambda: replace_groups(
            lake.table("file_georefs"),
            best_df.select("tile", "best.*"),
            best_df.select("tile"),
        ),
        lambda: quarantine_files(lake, rejected_df),
    )
    return audited_df.drop("fault")
