"""The end-to-end pipeline, triggered by catalog arrivals instead of a schedule."""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hexleaf.config import MANUAL_RUN_ID
from hexleaf.files import Folder
from hexleaf.jobs import checks, daily
from hexleaf.jobs.lake import Lake
from hexleaf.jobs.merging import replace_groups
from hexleaf.operators.catalog import SceneSelection
from hexleaf.operators.joins import LookupTable
from hexleaf.scratch import checkpoint_dataframe
from hexleaf.sources.tables import Table
from hexleaf.streaming.catalog import find_newly_valid_scenes, update_manifest
from hexleaf.streaming.retries import SIGNAL_SCHEMA, RetryPolicy, schedule_attempts
from hexleaf.streaming.runner import follow


def get_pending_scenes_table(lake: Lake) -> Table:
    """Return the table of manifest scenes that could not be measured yet, including those with no retries left."""
    return lake.table("pending_scenes")


def enqueue_scenes(lake: Lake, scenes_df: DataFrame) -> None:
    """Enqueue scenes for the next micro-batch, regardless of their retry schedule."""
    _write_signals(lake, scenes_df.select("scene_id"))


def stream_new_scenes(
    lake: Lake,
    feeds: daily.Feeds,
    trigger_interval: str | None = None,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Ingest, measure, merge, model and validate each scene when its item arrives on the `feeds.items` stream.

    Scenes catalogued months late need no backfill. Scenes that cannot be measured yet are retried according to
    `retry_policy`, and after that only on a new item or a call to `enqueue_scenes`. Models are updated incrementally
    from the changed rows and match a full refresh. The stream's checkpoint, not the run id, determines what is rerun.
    """
    lake = replace(lake, run_id=MANUAL_RUN_ID)
    pending_table = get_pending_scenes_table(lake)

    def process_batch(batch_df: DataFrame) -> None:
        items_df = batch_df.filter("attempt IS NULL")
        attempts_df = batch_df.filter("attempt IS NOT NULL")
        has_items = not items_df.isEmpty()
        if has_items or not lake.manifest.exists():
            update_manifest(lake, items_df.select(feeds.items.columns), feeds.georefs)
        # A timeout can fire before the scene's completion signal is read, so only retry scenes that are still pending.
        eligible_df = attempts_df.filter("attempt = 1")
        if pending_table.exists():
            eligible_df = eligible_df.unionByName(
                attempts_df.filter("attempt > 1").join(
                    pending_table.read(), "scene_id", "left_semi"
                )
            )
        due_scenes = LookupTable(eligible_df.select("scene_id"))
        pending_df = (
            process_scenes(due_scenes.rows, has_items)
            if due_scenes.count
            else due_scenes.rows
        )
        finished_df = attempts_df.join(pending_df, "scene_id", "left_anti").selectExpr(
            "scene_id", "tried_at AS finished_at"
        )
        if not finished_df.isEmpty():
            _write_signals(lake, finished_df)

    def process_scenes(due_df: DataFrame, has_items: bool) -> DataFrame:
        selection = SceneSelection(scene_ids=due_df)
        daily.load_scenes(lake, feeds, selection)
        measured_df = lake.staging.read().select("scene_id")
        if has_items or not measured_df.isEmpty():
            daily.update_models(lake, feeds, changed_rows=True)
            checks.run_checks(lake)
        attempted_df = selection.of(lake.manifest.read()).select("scene_id")
        pending_df = checkpoint_dataframe(
            attempted_df.join(measured_df.distinct(), "scene_id", "left_anti")
        )
        replace_groups(pending_table, pending_df, due_df)
        return pending_df

    if (newly_valid_df := find_newly_valid_scenes(lake, feeds.georefs)) is not None:
        enqueue_scenes(lake, newly_valid_df)
        lake.manifest.append(newly_valid_df)
    # An empty signal forces one micro-batch on every start so that expired timeouts can fire.
    Folder(lake.spark, _get_signals_path(lake)).add_text(
        f"start-{uuid4().hex}.json", "{}\n"
    )
    requests_df = feeds.items.selectExpr("scene_id", "bigint(NULL) AS finished_at")
    attempts_df = schedule_attempts(
        requests_df.union(
            lake.spark.readStream.schema(SIGNAL_SCHEMA).json(_get_signals_path(lake))
        ),
        retry_policy,
    )
    events_df = feeds.items.unionByName(attempts_df, allowMissingColumns=True)
    return follow(
        lake, "new_scenes", events_df, process_batch, trigger_interval, has_state=True
    )


def _get_signals_path(lake: Lake) -> str:
    return f"{lake.root}/scene_signals"


def _write_signals(lake: Lake, signals_df: DataFrame) -> None:
    signals_df.hint("rebalance").write.json(_get_signals_path(lake), mode="append")
