"""Audit the live files and data layout of the per-tile tables using their commit logs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import derive_columns, literal, to_aliased_columns
from hexleaf.functions.json_values import (
    json_member,
    parse_json_objects,
    json_string,
    json_integer,
)
from hexleaf.functions.keys import file_path_from_key, is_table_file_key, tile_from_key
from hexleaf.operators.joins import salted_join
from hexleaf.operators.ordering import get_latest_records, with_running_totals
from hexleaf.scratch import checkpoint_dataframe

_FILE_KEY = ["tile", "file_path"]
_COMMIT_BUCKET_SQL = "floor(commit_no / 1024)"


def parse_actions(log_lines: DataFrame) -> DataFrame:
    """Parse each log line into an action. `kind` is null for non-actions; only adds and removes have a `file_path`."""
    action_sql = f"explode_outer({parse_json_objects('line_text', ['add', 'remove', 'commitInfo'])}) AS action"
    parsed = derive_columns(
        log_lines.selectExpr("*", action_sql),
        kind="if(action IS NULL, NULL, get(json_object_keys(line_text), 0))",
        body="""CASE kind WHEN 'add' THEN action.add WHEN 'remove' THEN action.remove
                          WHEN 'commitInfo' THEN action.commitInfo END""",
        stats_text=json_string(json_member("body", "stats")),
    )
    stats_sql = f"explode_outer({parse_json_objects('stats_text', ['minValues', 'maxValues'])}) AS stats"
    return parsed.selectExpr("*", stats_sql).selectExpr(
        "tile",
        "commit_no",
        "line_no",
        "kind",
        f"if(kind IN ('add', 'remove'), {json_string(json_member('body', 'path'))}, NULL) AS file_path",
        f"{json_integer(json_member('body', 'size'))} AS size_bytes",
        f"{json_integer(json_member('stats.minValues', 'cell_idx'))} AS min_cell",
        f"{json_integer(json_member('stats.maxValues', 'cell_idx'))} AS max_cell",
        f"{json_string(json_member('body', 'operation'))} AS operation",
    )


def get_live_files(actions: DataFrame) -> DataFrame:
    """Return the files whose latest action is an add."""
    latest_actions = get_latest_records(
        actions.filter("file_path IS NOT NULL").drop("operation"),
        _FILE_KEY,
        "commit_no",
        "line_no",
    )
    return latest_actions.filter("kind = 'add'").selectExpr(
        *_FILE_KEY, "commit_no AS added_commit", "size_bytes", "min_cell", "max_cell"
    )


def summarise_commits(actions: DataFrame) -> DataFrame:
    """Return each commit's operation, action counts, and the live file and byte totals after it."""
    actions = checkpoint_dataframe(actions.drop("min_cell", "max_cell"))
    commit_aggs = {
        "operation": "coalesce(min_by(operation, if(kind = 'commitInfo', line_no, NULL)), '?')",
        "n_add": "count_if(kind = 'add')",
        "n_remove": "count_if(kind = 'remove')",
        "n_other": "count_if(kind NOT IN ('add', 'remove'))",
        "n_ignored": "count_if(kind IS NULL)",
    }
    commits = actions.groupBy("tile", "commit_no").agg(
        *to_aliased_columns(**commit_aggs)
    )
    commit_deltas = checkpoint_dataframe(
        commits.join(_compute_commit_deltas(actions), ["tile", "commit_no"], "left")
    )
    running_total_exprs = {
        "live_after": "coalesce(files, 0)",
        "bytes_after": "coalesce(bytes, 0)",
    }
    totals = with_running_totals(
        commit_deltas,
        ["tile"],
        _COMMIT_BUCKET_SQL,
        ["commit_no"],
        **running_total_exprs,
    )
    return totals.selectExpr("tile", "commit_no", *commit_aggs, *running_total_exprs)


def _compute_commit_deltas(actions: DataFrame) -> DataFrame:
    """Compute each commit's net change in live `files` and `bytes`.

    A path's state is valid from the commit that sets it until the next commit that touches the path. That next
    commit is looked up within a commit bucket first, and then across the path's buckets. This avoids skew: a
    path that is rewritten in every commit does not end up in a single task.
    """
    file_states = (
        actions.filter("file_path IS NOT NULL")
        .groupBy(*_FILE_KEY, "commit_no")
        .agg(
            *to_aliased_columns(
                files="max_by(int(kind = 'add'), line_no)",
                bytes="max_by(if(kind = 'add', coalesce(size_bytes, 0), 0), line_no)",
                stretch=_COMMIT_BUCKET_SQL,
            )
        )
    )
    bucket_starts = file_states.groupBy(*_FILE_KEY, "stretch").agg(
        *to_aliased_columns(start="min(commit_no)")
    )
    next_bucket_starts = bucket_starts.selectExpr(
        *_FILE_KEY,
        "stretch",
        "lead(start) OVER (PARTITION BY tile, file_path ORDER BY stretch) AS next_start",
    )
    next_commit_sql = "lead(commit_no) OVER (PARTITION BY tile, file_path, stretch ORDER BY commit_no)"
    validity_intervals = derive_columns(
        file_states.join(next_bucket_starts, [*_FILE_KEY, "stretch"]),
        ended=f"coalesce({next_commit_sql}, next_start)",
    )
    deltas = validity_intervals.selectExpr(
        "tile",
        "stack(2, commit_no, files, bytes, ended, -files, -bytes) AS (commit_no, files, bytes)",
    )
    return deltas.groupBy("tile", "commit_no").agg(
        *to_aliased_columns(files="sum(files)", bytes="sum(bytes)")
    )


def count_files_to_read(
    live_files: DataFrame, cells: DataFrame, table_key: str = "tile"
) -> DataFrame:
    """Count the live files and bytes that each cell lookup must read. Files without min/max stats are always read.

    A sweep line avoids a range join between cells and files. Each file emits a start event at its minimum cell
    and an end event after its maximum, and a running total over cell ids counts the files covering each cell.
    """
    files = checkpoint_dataframe(
        live_files.selectExpr(
            table_key, "min_cell", "max_cell", "coalesce(size_bytes, 0) AS size"
        )
    )
    events = files.filter("min_cell <= max_cell").selectExpr(
        table_key,
        "stack(2, min_cell, -1, 1, size, max_cell, 1, -1, -size) AS (cell_idx, turn, files, bytes)",
    )
    event_totals = events.groupBy(table_key, "cell_idx", "turn").agg(
        *to_aliased_columns(files="sum(files)", bytes="sum(bytes)")
    )
    lookups = cells.selectExpr(
        table_key, "cell_idx", "0 AS turn", "0L AS files", "0L AS bytes"
    )
    running_totals = with_running_totals(
        event_totals.unionByName(lookups),
        [table_key],
        "shiftright(cell_idx, 14)",
        ["cell_idx", "turn"],
        open_files="files",
        open_bytes="bytes",
    )
    has_no_range = "min_cell IS NULL OR max_cell IS NULL"
    table_aggs = {
        "n_live": "count(*)",
        "blind_files": f"count_if({has_no_range})",
        "blind_bytes": f"sum(if({has_no_range}, size, 0))",
    }
    table_stats = files.groupBy(table_key).agg(*to_aliased_columns(**table_aggs))
    cell_stats = salted_join(
        running_totals.filter("turn = 0"),
        table_stats,
        [table_key],
        ["cell_idx"],
        "left",
    )
    return cell_stats.fillna(0, list(table_aggs)).selectExpr(
        "cell_idx",
        table_key,
        "n_live",
        "open_files + blind_files AS n_to_read",
        "open_bytes + blind_bytes AS bytes_to_read",
    )


def find_orphan_files(
    listing: DataFrame,
    actions: DataFrame,
    as_of: datetime,
    retention: timedelta = timedelta(0),
) -> DataFrame:
    """Find stored data files that are past the retention period and not live in their table. Nothing is deleted."""
    table_files = listing.filter(is_table_file_key("object_key"))
    latest_versions = get_latest_records(
        table_files, ["object_key"], "modified_at", "size_bytes"
    )
    candidates = derive_columns(
        latest_versions.filter(f"modified_at < {literal(as_of - retention)}"),
        tile=tile_from_key("object_key"),
        file_path=file_path_from_key("object_key"),
    )
    file_states = actions.groupBy(*_FILE_KEY).agg(
        *to_aliased_columns(
            is_live="max_by(kind = 'add', struct(commit_no, line_no))",
            was_added="bool_or(kind = 'add')",
        )
    )
    file_states = checkpoint_dataframe(file_states)
    unreferenced = candidates.join(file_states, _FILE_KEY, "left").filter(
        "is_live IS NOT TRUE"
    )
    orphans = salted_join(
        unreferenced,
        file_states.select("tile").distinct(),
        ["tile"],
        ["file_path"],
        "left_semi",
    )
    return orphans.selectExpr(
        "object_key",
        "tile",
        "size_bytes",
        "modified_at",
        "if(was_added, 'removed', 'uncommitted') AS reason",
    )
