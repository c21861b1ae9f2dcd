"""Silver layer jobs. Compute and merge are separate stages, so a failed merge does not require recomputation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hexleaf.counters import WriteMetrics
from hexleaf.jobs.lake import Lake
from hexleaf.jobs.merging import MergeResult, merge_into
from hexleaf.operators.blocks import RasterSource, filter_valid_blocks
from hexleaf.operators.catalog import ALL_SCENES, SceneSelection
from hexleaf.operators.joins import bounded_tasks, estimate_num_partitions
from hexleaf.operators.silver import MEASUREMENT_KEY, SILVER_SCHEMA, silver_as_of
from hexleaf.operators.zonal import (
    measure_scenes,
    filter_complete_scenes,
    build_scene_lookup,
)
from hexleaf.session import short_scans


def bootstrap_silver(lake: Lake, loads: DataFrame) -> DataFrame:
    """Initialize silver from historical measurement loads, preserving each row's `load_no`."""
    return lake.silver.replace(
        silver_as_of(loads), rebalance=estimate_num_partitions(loads) == 1
    )


def stage_loads(lake: Lake, loads: DataFrame) -> DataFrame:
    """Stage externally computed measurements for `merge_staged`."""
    with short_scans(loads.sparkSession):
        return lake.staging.replace(_conform_to_schema(silver_as_of(loads)))


def compute_measurements(
    lake: Lake,
    zones: DataFrame,
    cells: DataFrame,
    selection: SceneSelection = ALL_SCENES,
) -> DataFrame:
    """Compute and stage measurements for the selected manifest scenes that are complete in bronze."""
    zones = filter_valid_blocks(zones, lake.settings.block_size)
    return stage_scenes(
        lake, lake.manifest.read(), lake.bronze, zones, cells, selection
    )


def stage_scenes(
    lake: Lake,
    manifest: DataFrame,
    rasters: RasterSource,
    zones: DataFrame,
    cells: DataFrame,
    selection: SceneSelection = ALL_SCENES,
) -> DataFrame:
    """Overwrite staging with measurements for the selected scenes that have all four bands."""
    with lake.log.stage("silver_compute", selection.interval) as log_entry:
        scenes = build_scene_lookup(
            selection.of(filter_complete_scenes(manifest, rasters))
        )
        metrics = WriteMetrics(rows_out="count(*)")
        staged_df = lake.staging.replace(
            _conform_to_schema(measure_scenes(scenes, rasters, zones, cells)),
            counters=metrics,
        )
        log_entry.update(
            metrics.read(),
            scenes=scenes.count,
            staging_version=lake.staging.version().number,
        )
    return staged_df


def merge_staged(lake: Lake, staging_version: int | None = None) -> MergeResult:
    """Upsert staged measurements into silver, using the latest staging version by default."""
    with lake.log.stage("silver_merge") as log_entry:
        result = merge_rows(lake, lake.staging.read(version=staging_version))
        log_entry.update(result.counts._asdict(), rows_changed=result.rows_changed)
        log_entry["silver_version"] = lake.silver.version().number
    return result


def merge_rows(lake: Lake, rows: DataFrame, delete_where: str = "false") -> MergeResult:
    """Upsert materialized rows into silver and add the keys that affect the fact table to its backlog.

    An older load never overwrites a newer load, or measurements computed after that newer load.
    """

    def enqueue_changed_keys(changes: DataFrame) -> None:
        lake.fact_backlog.add(
            changes.filter("before.valid_count > 0 OR after.valid_count > 0").select(
                *MEASUREMENT_KEY
            )
        )

    with bounded_tasks(rows):
        return merge_into(
            lake.silver,
            _conform_to_schema(rows),
            MEASUREMENT_KEY,
            "load_no",
            delete_where,
            enqueue_changed_keys,
        )


def replace_with_staged(lake: Lake) -> DataFrame:
    """Overwrite silver from staging, e.g. after a mask change. The previous version remains readable by number."""
    with lake.log.stage("silver_replace") as log_entry:
        silver_df = lake.silver.replace(lake.staging.read())
        log_entry.update(silver_version=lake.silver.version().number)
    return silver_df


def history(lake: Lake) -> DataFrame:
    """Return the logged silver merges and overwrites, newest first, each with its resulting table version."""
    log_schema = "ts string, stage string, silver_version int, rows_updated long, rows_inserted long, rows_changed long"
    log_df = lake.log.lines().selectExpr(
        "line_id", f"inline(array(from_json(line_text, '{log_schema}')))"
    )
    return (
        log_df.filter("silver_version IS NOT NULL")
        .orderBy("line_id", ascending=False)
        .drop("line_id")
    )


def _conform_to_schema(rows: DataFrame) -> DataFrame:
    """Conform rows to the silver schema to prevent schema drift on merge. Computed rows have a null `load_no`."""
    return rows.to(StructType.fromDDL(SILVER_SCHEMA))
