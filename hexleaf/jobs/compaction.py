"""Compaction of silver and the fact table, which are written by scene but read by cell. Merges also leave small files."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.functions.expressions import (
    array_literal,
    derive_columns,
    to_aliased_columns,
)
from hexleaf.operators.commit_log import count_files_to_read
from hexleaf.operators.joins import bounded_tasks, get_rows_per_task
from hexleaf.operators.silver import MONTH_EXPR
from hexleaf.scratch import checkpoint_dataframe, staging
from hexleaf.session import short_scans
from hexleaf.sources.tables import Table

TARGET_FILE_BYTES = 128 * 2**20

# Each file is sorted by a single task, which may hold this multiple of the usual rows per task to keep files large.
_TASK_INPUTS_PER_FILE = 4


def get_file_stats(measurements_df: DataFrame) -> DataFrame:
    """Return the month, size, row count, cell range and row checksum of each measurement data file."""
    file_cols = to_aliased_columns(
        year_month=MONTH_EXPR,
        file_path="_metadata.file_path",
        size_bytes="_metadata.file_size",
    )
    return measurements_df.groupBy(*file_cols).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            min_cell="min(cell_idx)",
            max_cell="max(cell_idx)",
            checksum=f"sum(hash({', '.join(measurements_df.columns)}))",
        )
    )


def compact(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Rewrite the given months (default: all) as files of about the target size with non-overlapping cell ranges.

    Files are smaller when the data compresses so well that a task could not sort a full file's rows in memory.
    The new files are committed only if their row counts and checksums match the old ones. Returns a per-month report.
    """
    current_df = table.read(months)
    before_df = checkpoint_dataframe(_aggregate_by_month(get_file_stats(current_df)))
    month_stats = before_df.collect()
    max_rows_per_file = _TASK_INPUTS_PER_FILE * get_rows_per_task(current_df)
    target_file_counts = {
        month.year_month: math.ceil(
            max(month.bytes / target_file_bytes, month.n_rows / max_rows_per_file)
        )
        for month in month_stats
    }
    new_files_df = None

    def verify_checksums(written_df: DataFrame) -> None:
        nonlocal new_files_df
        new_files_df = checkpoint_dataframe(get_file_stats(written_df))
        if _collect_month_checksums(
            _aggregate_by_month(new_files_df).collect()
        ) != _collect_month_checksums(month_stats):
            raise RuntimeError(
                f"compacting {table.path} would change its rows; the old files stay in use"
            )

    clustered_df = _clustered(table, target_file_counts).select(current_df.columns)
    table.replace(
        clustered_df, target_file_counts, rebalance=False, verify=verify_checksums
    )
    return _build_compaction_report(
        table.read(target_file_counts), before_df, new_files_df
    )


def count_cell_rows(table: Table, cell_idx: int) -> int:
    """Count the rows for one cell. On a compacted table, this reads from one file per month."""
    return table.read().filter(f"cell_idx = {cell_idx:d}").count()


def compact_and_count(
    table: Table, cells: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table and return before and after row and file counts for every cell in `cells` or in the table."""

    def count_per_cell(suffix: str) -> DataFrame:
        cell_files_df = (
            table.read()
            .groupBy(
                "cell_idx",
                *to_aliased_columns(
                    month=MONTH_EXPR, file="xxhash64(_metadata.file_path)"
                ),
            )
            .count()
        )
        agg_exprs = {
            f"rows_{suffix}": "sum(count)",
            f"files_{suffix}": "count(*)",
            "n_months": "count(DISTINCT month)",
        }
        with short_scans(table.spark):
            return checkpoint_dataframe(
                cell_files_df.groupBy("cell_idx").agg(*to_aliased_columns(**agg_exprs))
            )

    before_df = count_per_cell("before").drop("n_months")
    compact(table, target_file_bytes)
    joined_df = (
        cells.select("cell_idx")
        .join(before_df, "cell_idx", "full")
        .join(count_per_cell("after"), "cell_idx", "full")
    )
    return joined_df.fillna(0).select(
        "cell_idx",
        "rows_before",
        "rows_after",
        "n_months",
        "files_before",
        "files_after",
    )


def _clustered(table: Table, target_file_counts: dict[str, int]) -> DataFrame:
    """Cluster rows by month and cell. Single-file months get one partition each; the rest are range-partitioned."""
    large_months = {
        month: count for month, count in target_file_counts.items() if count > 1
    }
    small_months = sorted(target_file_counts.keys() - large_months)
    partition_id = F.expr(
        f"int(array_position({array_literal(small_months)}, year_month))"
        if small_months
        else "0"
    )
    df = derive_columns(
        table.read(small_months), year_month=MONTH_EXPR
    ).repartitionById(max(1, len(small_months)), partition_id)
    if large_months:
        large_months_df = derive_columns(
            table.read(large_months), year_month=MONTH_EXPR
        )
        df = df.union(
            large_months_df.repartitionByRange(
                sum(large_months.values()), "year_month", "cell_idx"
            )
        )
    return df.sortWithinPartitions("year_month", "cell_idx")


def _aggregate_by_month(files: DataFrame) -> DataFrame:
    agg_cols = to_aliased_columns(
        files="count(*)",
        bytes="sum(size_bytes)",
        n_rows="sum(n_rows)",
        checksum="sum(checksum)",
    )
    return files.groupBy("year_month").agg(*agg_cols)


def _collect_month_checksums(months: list) -> set[tuple]:
    return {(month.year_month, month.n_rows, month.checksum) for month in months}


def _build_compaction_report(
    compacted_df: DataFrame, before: DataFrame, files: DataFrame
) -> DataFrame:
    cells = compacted_df.filter("cell_idx IS NOT NULL").groupBy(
        *to_aliased_columns(year_month=MONTH_EXPR), "cell_idx"
    )
    cells = cells.agg(*to_aliased_columns(valid_pixels="sum(valid_count)"))
    with staging(cells.sparkSession) as stage:
        with bounded_tasks(compacted_df):
            cells = stage(cells)
        with bounded_tasks(cells):
            totals_df = cells.groupBy("year_month").agg(
                *to_aliased_columns(
                    n_cells="count(*)", valid_pixels="sum(valid_pixels)"
                )
            )
            lookups_by_month = count_files_to_read(
                files, cells, table_key="year_month"
            ).groupBy("year_month")
            monthly_df = checkpoint_dataframe(
                totals_df.join(
                    lookups_by_month.agg(
                        *to_aliased_columns(max_files_per_cell="max(n_to_read)")
                    ),
                    "year_month",
                )
            )
    metric_cols = monthly_df.columns[1:]
    baseline_df = before.selectExpr(
        "year_month", "files AS files_before", "bytes AS bytes_before"
    )
    return (
        monthly_df.join(baseline_df, "year_month")
        .join(_aggregate_by_month(files), "year_month")
        .selectExpr(
            "year_month",
            "n_rows",
            *metric_cols,
            *baseline_df.columns[1:],
            "files AS files_after",
            "bytes AS bytes_after",
        )
    )
