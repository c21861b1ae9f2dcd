"""Parse the pipeline run log into a table, and derive alerts and summaries from it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.config import DEFAULT_SETTINGS, MANUAL_RUN_ID, Settings
from hexleaf.functions.expressions import literal, to_aliased_columns
from hexleaf.functions.json_values import (
    json_number,
    parse_json_objects,
    json_string,
    json_integer,
)
from hexleaf.functions.numbers import settled
from hexleaf.functions.times import parse_iso_date, parse_iso_timestamp
from hexleaf.operators.joins import salted_join
from hexleaf.operators.ordering import aggregate_with_quantiles
from hexleaf.scratch import checkpoint_dataframe

_COUNTER_COLUMNS = [
    "scenes",
    "bands_written",
    "bands_skipped",
    "rows_out",
    "rows_updated",
    "rows_inserted",
]
_PARSED_ENTRY = parse_json_objects(
    "line_text",
    [
        "ts",
        "run_id",
        "stage",
        "seconds",
        "status",
        "start",
        "end",
        *_COUNTER_COLUMNS,
        "detail",
    ],
)


def parse_stage_runs(lines: DataFrame) -> DataFrame:
    """Parse each well-formed log line into a typed row. Fields the stage did not report are null."""
    return lines.selectExpr("line_id", f"explode({_PARSED_ENTRY}) AS entry").select(
        "line_id",
        *to_aliased_columns(
            ts=parse_iso_timestamp(json_string("entry.ts")),
            run_id=json_string("entry.run_id"),
            stage=json_string("entry.stage"),
            seconds=json_number("entry.seconds"),
            status=json_string("entry.status"),
            interval_start=parse_iso_date(json_string("entry.start")),
            interval_end=parse_iso_date(json_string("entry.`end`")),
            **{
                counter: json_integer(f"entry.{counter}")
                for counter in _COUNTER_COLUMNS
            },
            detail=json_string("entry.detail"),
        ),
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_stage_runs` drops: empty, truncated, or not a JSON object."""
    return lines.filter(f"coalesce(size({_PARSED_ENTRY}), 0) < 1")


def failed_stages(runs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return recent stage failures, including those that later succeeded on retry."""
    return runs.filter(f"status = 'error' AND {_is_recent(settings)}").select(
        "line_id", "ts", "run_id", "stage"
    )


def slow_stages(runs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return recent successful runs slower than both a fixed threshold and a multiple of the stage's all-time median."""
    columns = ["line_id", "ts", "run_id", "stage", "seconds"]
    successes = checkpoint_dataframe(
        runs.filter("status = 'ok' AND stage IS NOT NULL").selectExpr(*columns)
    )
    stage_medians = aggregate_with_quantiles(
        successes, ["stage"], "seconds", {"med_seconds": 0.5}
    )
    long_runs = successes.filter(
        f"{_is_recent(settings)} AND seconds > {literal(settings.slow_stage_seconds)}"
    )
    threshold = settled(f"{literal(settings.slow_stage_factor)} * med_seconds")
    with_medians = salted_join(long_runs, stage_medians, ["stage"], ["line_id"])
    return with_medians.filter(f"seconds > {threshold}").selectExpr(
        *columns, "med_seconds"
    )


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Summarize each scheduled run. The outcome uses each stage's last attempt, so a retry can clear a failure."""
    scheduled = runs.filter(
        f"ts IS NOT NULL AND stage IS NOT NULL AND run_id != {literal(MANUAL_RUN_ID)}"
    )
    attempts = scheduled.groupBy(*runs.drop("line_id").columns).agg(
        *to_aliased_columns(line_id="min(line_id)")
    )
    counter_columns = [
        "bands_written",
        "bands_skipped",
        "rows_updated",
        "rows_inserted",
    ]
    totals = {name: f"coalesce(sum({name}), 0)" for name in counter_columns}
    stages = attempts.groupBy("run_id", "stage").agg(
        *to_aliased_columns(
            n_attempts="count(*)",
            n_errors="count_if(status = 'error')",
            finished_at="max(ts)",
            seconds="sum(seconds)",
            last_status="max_by(status, struct(ts, line_id))",
            **totals,
        )
    )
    return stages.groupBy("run_id").agg(
        *to_aliased_columns(
            n_attempts="sum(n_attempts)",
            n_errors="sum(n_errors)",
            finished_at="max(finished_at)",
            total_seconds="coalesce(sum(seconds), 0)",
            **totals,
            outcome="""CASE WHEN bool_or(last_status = 'error') THEN 'error'
                            WHEN bool_or(last_status = 'skip') THEN 'skip' ELSE 'ok' END""",
        )
    )


def compute_stage_health(
    runs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate failures and durations per stage over windows that slide by one UTC day. Supports streaming input."""
    ok_seconds = "if(status = 'ok', seconds, NULL)"
    windows = runs.filter("stage IS NOT NULL").groupBy(
        "stage", F.window("ts", f"{settings.alert_days} days", "1 day")
    )
    metrics = {
        "n_runs": "count(*)",
        "n_errors": "count_if(status = 'error')",
        "n_skips": "count_if(status = 'skip')",
        "mean_ok_seconds": f"avg({ok_seconds})",
        "max_ok_seconds": f"max({ok_seconds})",
    }
    return windows.agg(*to_aliased_columns(**metrics)).selectExpr(
        "stage", "window.start AS window_start", "window.`end` AS window_end", *metrics
    )


def _is_recent(settings: Settings) -> str:
    return f"ts >= {literal(settings.as_of - timedelta(days=settings.alert_days))}"
