"""Streaming ingestion of catalog items and their revisions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hexleaf.functions.expressions import to_aliased_columns
from hexleaf.functions.times import year_month
from hexleaf.jobs.lake import BY_SCENE_MONTH, Lake
from hexleaf.jobs.merging import insert_missing, combine_into, replace_groups
from hexleaf.operators import catalog
from hexleaf.operators.ordering import get_latest_records
from hexleaf.sources.tables import Partitioning, Table
from hexleaf.streaming.runner import follow

_BY_CAPTURE_MONTH = Partitioning("capture_month", year_month("capture_day"))


def stream_manifest(
    lake: Lake,
    items_df: DataFrame,
    georefs_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the manifest from a stream of catalog items."""
    if (newly_valid_df := find_newly_valid_scenes(lake, georefs_df)) is not None:
        lake.manifest.append(newly_valid_df)
    return follow(
        lake,
        "manifest",
        items_df,
        lambda batch_df: update_manifest(lake, batch_df, georefs_df),
        trigger_interval,
    )


def update_manifest(
    lake: Lake, items_df: DataFrame, georefs_df: DataFrame
) -> DataFrame:
    """Merge items into the manifest's monthly partitions, quarantine rejected items, and return the manifest.

    The latest version of every item is stored even if it fails validation. Otherwise, a late-arriving older version
    would restore a withdrawn scene.
    """

    def deduplicate_items(df: DataFrame) -> DataFrame:
        return get_latest_records(df, ["scene_id"], "indexed_at")

    current_df, _ = lake.together(
        lambda: combine_into(
            _get_current_items_table(lake),
            catalog.get_latest_items(items_df),
            ["scene_id"],
            deduplicate_items,
        ),
        lambda: insert_missing(
            lake.quarantine("catalog_items"),
            catalog.get_rejected_items(items_df),
            catalog.ITEM_KEY,
        ),
    )
    scenes_df = catalog.select_scenes(current_df, georefs_df, lake.settings)
    return replace_groups(lake.manifest, scenes_df, current_df.select("scene_id"))


def find_newly_valid_scenes(lake: Lake, georefs_df: DataFrame) -> DataFrame | None:
    """Return stored scenes that now pass validation but are missing from the manifest, or None if there are none.

    Used when a stream restarts, for example to pick up scenes for a newly added tile or date.
    """
    if not (_get_current_items_table(lake).exists() and lake.manifest.exists()):
        return None
    valid_df = catalog.select_scenes(
        _get_current_items_table(lake).read(), georefs_df, lake.settings
    )
    newly_valid_df = valid_df.join(lake.manifest.read(), "scene_id", "left_anti")
    return None if newly_valid_df.isEmpty() else newly_valid_df


def get_daily_counts_table(lake: Lake) -> Table:
    return lake.table("daily_scene_counts", _BY_CAPTURE_MONTH)


def stream_late_scenes(
    lake: Lake, items_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update `daily_scene_counts` with scene counts per tile and day, flagging days that need a backfill."""
    first_seen_table = lake.table("first_sightings", _BY_CAPTURE_MONTH)
    key_cols = ["tile", "capture_day", "scene_id"]

    def get_first_arrivals(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *to_aliased_columns(indexed_at="min(indexed_at)")
        )

    def process_batch(batch_df: DataFrame) -> None:
        months = first_seen_table.partitions_of(
            combine_into(
                first_seen_table,
                get_first_arrivals(batch_df),
                key_cols,
                get_first_arrivals,
            )
        )
        get_daily_counts_table(lake).replace(
            catalog.count_late_scenes(first_seen_table.read(months)), months
        )

    return follow(
        lake,
        "late_scenes",
        catalog.extract_item_arrivals(items_df, lake.settings),
        process_batch,
        trigger_interval,
    )


def _get_current_items_table(lake: Lake) -> Table:
    return lake.table("current_items", BY_SCENE_MONTH)
