"""Streaming stage health metrics computed from the run log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hexleaf.jobs.lake import Lake
from hexleaf.jobs.merging import merge_into
from hexleaf.operators.runs import parse_stage_runs, compute_stage_health
from hexleaf.sources.tables import Table
from hexleaf.streaming.runner import follow


def get_stage_health_table(lake: Lake) -> Table:
    return lake.table("stage_health")


def stream_run_log(
    lake: Lake, log_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert windowed metrics into the `stage_health` table.

    The aggregates are kept in streaming state, so a replayed batch is not double-counted.
    """
    health_df = compute_stage_health(parse_stage_runs(log_df), lake.settings)

    def process_batch(batch_df: DataFrame) -> None:
        merge_into(get_stage_health_table(lake), batch_df, ["stage", "window_start"])

    return follow(
        lake, "run_log", health_df, process_batch, trigger_interval, has_state=True
    )
