"""Streaming jobs that track and measure scenes as their bands arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hexleaf.jobs.lake import BY_SCENE_MONTH, Lake
from hexleaf.jobs.merging import (
    insert_missing,
    combine_into,
    find_matching_rows,
    merge_into,
)
from hexleaf.jobs.silver import merge_rows
from hexleaf.operators.blocks import (
    BLOCK_KEY,
    RASTER_KEY,
    BandBlockSource,
    deduplicate_blocks,
    filter_valid_blocks,
    filter_invalid_blocks,
)
from hexleaf.operators.inventory import (
    extract_band_uploads,
    first_uploads,
    summarise_scene_landings,
)
from hexleaf.operators.zonal import (
    measure_scenes,
    filter_complete_scenes,
    build_scene_lookup,
)
from hexleaf.scratch import checkpoint_dataframe
from hexleaf.sources.tables import Table
from hexleaf.streaming.runner import follow


def get_scene_status_table(lake: Lake) -> Table:
    return lake.table("scene_status", BY_SCENE_MONTH)


def get_ready_scenes_table(lake: Lake) -> Table:
    return lake.table("ready_scenes")


def stream_uploads(
    lake: Lake, uploads_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update the `scene_status` table and insert each scene into `ready_scenes` once, when its fourth band arrives.

    Upload events can arrive out of order at any time, so streaming state could never be evicted. The earliest uploads
    are stored in a table instead.
    """
    first_uploads_table = lake.table("first_uploads", BY_SCENE_MONTH)

    def process_batch(batch_df: DataFrame) -> None:
        scenes_df = combine_into(
            first_uploads_table, first_uploads(batch_df), RASTER_KEY, first_uploads
        ).select("scene_id")
        updates_df = checkpoint_dataframe(
            summarise_scene_landings(find_matching_rows(first_uploads_table, scenes_df))
        )
        lake.together(
            lambda: merge_into(get_scene_status_table(lake), updates_df, ["scene_id"]),
            lambda: insert_missing(
                get_ready_scenes_table(lake),
                updates_df.filter("is_complete").select("scene_id"),
                ["scene_id"],
            ),
        )

    return follow(
        lake,
        "uploads",
        extract_band_uploads(uploads_df),
        process_batch,
        trigger_interval,
    )


def stream_blocks(
    lake: Lake,
    blocks_df: DataFrame,
    manifest_df: DataFrame,
    zones_df: DataFrame,
    cells_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Compute zonal statistics for scenes as their blocks arrive and merge the results into the silver table.

    Pixel data is too large for streaming state, so blocks are staged in a table. Once a scene has all four bands,
    every micro-batch containing one of its blocks recomputes the scene from all of its blocks.
    """
    block_size = lake.settings.block_size
    blocks_table = lake.table("arrived_blocks", BY_SCENE_MONTH, "scene_id")

    def process_batch(batch_df: DataFrame) -> None:
        affected_df, *_ = lake.together(
            lambda: checkpoint_dataframe(
                manifest_df.join(
                    batch_df.select("scene_id").distinct(), "scene_id", "left_semi"
                )
            ),
            lambda: insert_missing(
                blocks_table,
                deduplicate_blocks(filter_valid_blocks(batch_df, block_size)),
                BLOCK_KEY,
            ),
            lambda: insert_missing(
                lake.quarantine("arrived_blocks"),
                filter_invalid_blocks(batch_df, block_size),
                BLOCK_KEY,
            ),
        )
        block_source = BandBlockSource(
            blocks_table.read(blocks_table.partitions_holding(affected_df))
        )
        scene_lookup = build_scene_lookup(
            filter_complete_scenes(affected_df, block_source)
        )
        measured_df = measure_scenes(
            scene_lookup,
            block_source,
            filter_valid_blocks(zones_df, block_size),
            cells_df,
        )
        merge_rows(lake, checkpoint_dataframe(measured_df))

    return follow(lake, "blocks", blocks_df, process_batch, trigger_interval)
