"""The forty data quality checks on the warehouse, which catch runs that succeed but produce incorrect data.

Silver and the fact table are checked incrementally, using counts stored per month. A run scans only the months that
any job has written since the previous run, and its report still matches that of a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from hexleaf.config import Settings
from hexleaf.counters import WriteMetrics
from hexleaf.functions.expressions import derive_columns, is_in
from hexleaf.jobs.increments import build_lineage_note, get_stale_partitions
from hexleaf.jobs.lake import BY_MONTH, Lake
from hexleaf.jobs.warehouse import MODELS, read_models
from hexleaf.operators import quality, runs, tallies
from hexleaf.operators.change import LABELS
from hexleaf.operators.quality import (
    Check,
    check_accepted_values,
    check_range,
    not_null,
    check_relationship,
    unique,
    check_unique_combination,
)
from hexleaf.scratch import checkpoint_dataframe

_PRIMARY_KEYS = {
    "stg_cells": "cell_idx",
    "stg_scenes": "scene_id",
    "dim_region": "cell_idx",
    "dim_scene": "scene_id",
    "dim_date": "date_day",
    "vegetation_change": "cell_idx",
}
_FACT_FOREIGN_KEYS = {
    "cell_idx": "dim_region",
    "scene_id": "dim_scene",
    "observed_on": "dim_date",
}
_INCREMENTALLY_CHECKED_MODELS = ("stg_measurements", "fact_measurement")
_STATUS_COUNTS = {
    "errors": "count_if(status = 'error')",
    "warnings": "count_if(status = 'warn')",
}


@dataclass(frozen=True)
class CheckSummary:
    report: DataFrame
    errors: int
    warnings: int

    @property
    def passed(self) -> bool:
        """Whether every error-level check passed. Warnings do not fail a run."""
        return self.errors == 0


def build_warehouse_checks(settings: Settings) -> list[Check]:
    def custom_check(name: str, severity: str, query, *model_names: str) -> Check:
        def find_violations(models: quality.Models) -> DataFrame:
            return query(*(models[model] for model in model_names), settings)

        return Check(
            "custom",
            name,
            model_names,
            find_violations,
            lambda models: derive_columns(find_violations(models), failures="1"),
            severity,
        )

    return [
        *(
            make_check(model, key)
            for model, key in _PRIMARY_KEYS.items()
            for make_check in (not_null, unique)
        ),
        *(
            not_null("fact_measurement", column)
            for column in (*_FACT_FOREIGN_KEYS, "ndvi_mean", "observed_count")
        ),
        *(
            check_relationship(
                "fact_measurement", column, dimension, _PRIMARY_KEYS[dimension]
            )
            for column, dimension in _FACT_FOREIGN_KEYS.items()
        ),
        not_null("stg_measurements", "scene_id"),
        not_null("stg_measurements", "cell_idx"),
        not_null("vegetation_change", "delta_summer"),
        check_range("dim_region", "water_pct", 0, 100),
        check_range("dim_scene", "declared_cloud_pct", 0, 100),
        check_range("dim_scene", "measured_coverage_pct", 0, 100),
        check_range("fact_measurement", "coverage_pct", 0, 100),
        check_range("fact_measurement", "clear_pct", 0, 100),
        check_range("fact_measurement", "ndvi_mean", -1, 1),
        check_range("vegetation_change", "delta_summer", -2, 2),
        check_accepted_values("vegetation_change", "label", LABELS),
        check_unique_combination("stg_measurements", "scene_id", "cell_idx"),
        check_unique_combination("fact_measurement", "scene_id", "cell_idx"),
        check_unique_combination("cell_year_composite", "cell_idx", "year"),
        custom_check(
            "check_freshness", "error", quality.stale_tiles, "fact_measurement"
        ),
        custom_check(
            "check_full_scene_cells",
            "error",
            quality.thin_full_scenes,
            "dim_scene",
            "stg_measurements",
            "dim_region",
        ),
        custom_check(
            "check_declared_nodata", "warn", quality.misdeclared_scenes, "dim_scene"
        ),
        custom_check(
            "check_latest_scene", "warn", quality.cloudy_latest_scenes, "dim_scene"
        ),
        custom_check(
            "alert_failed_stages", "warn", runs.failed_stages, "ops_stage_runs"
        ),
        custom_check("alert_slow_stages", "warn", runs.slow_stages, "ops_stage_runs"),
    ]


def run_checks(lake: Lake, afresh: bool = False) -> CheckSummary:
    """Run all checks, without stopping at failures, and write the report. Set `afresh` to ignore cached results.

    Otherwise a check reuses its previous result if its input models are unchanged, unless it depends on the settings.
    """
    checks = build_warehouse_checks(lake.settings)
    metrics = WriteMetrics(**_STATUS_COUNTS)
    with lake.log.stage("checks") as log_entry:
        *count_dfs, models = lake.together(
            *(
                partial(_update_check_counts, lake, name, checks, afresh)
                for name in _INCREMENTALLY_CHECKED_MODELS
            ),
            lambda: read_models(
                lake,
                [name for name in MODELS if name not in _INCREMENTALLY_CHECKED_MODELS],
            ),
        )
        models |= dict(zip(_INCREMENTALLY_CHECKED_MODELS, count_dfs))
        model_versions = {name: lake.model(name).version().number for name in models}
        input_versions = {
            check.name: [model_versions[name] for name in check.reads]
            for check in checks
            if check.kind != "custom"
        }
        prev_versions = {} if afresh else lake.check_report.note()
        cached_checks = [
            check
            for check in checks
            if check.name in prev_versions
            and prev_versions[check.name] == input_versions[check.name]
        ]
        report_df = quality.report(
            [check for check in checks if check not in cached_checks],
            models,
            _INCREMENTALLY_CHECKED_MODELS,
        )
        if cached_checks:
            is_cached = is_in(
                "concat(check_kind, ' ', target)",
                (f"{check.kind} {check.target}" for check in cached_checks),
            )
            report_df = report_df.union(lake.check_report.read().filter(is_cached))
        report_df = lake.check_report.replace(
            report_df, counters=metrics, note=input_versions
        )
        log_entry.update(metrics.read())
        log_entry["status"] = "error" if log_entry["errors"] else "ok"
    return CheckSummary(report_df, log_entry["errors"], log_entry["warnings"])


def _update_check_counts(
    lake: Lake, name: str, checks: Sequence[Check], afresh: bool
) -> DataFrame:
    model = lake.model(name)
    counts_table = lake.table(f"tallies/{name}", BY_MONTH)
    conditions = quality.get_row_conditions(checks, name) | quality.OBSERVED_CELLS
    stale_months = (
        None if afresh else get_stale_partitions(counts_table, model, repr(conditions))
    )
    if stale_months == []:
        return counts_table.read()
    model_df = model.read(stale_months)
    lineage = build_lineage_note(model, rules=repr(conditions))
    metrics = WriteMetrics(inexact=f"count_if({tallies.IS_INEXACT})")
    counts_df = checkpoint_dataframe(
        metrics.watch(tallies.aggregate_counts(model_df, conditions))
    )
    if metrics.read()["inexact"]:
        counts_df = tallies.aggregate_counts(model_df, conditions, with_repeats=True)
    return counts_table.replace(counts_df, stale_months, note=lineage)
