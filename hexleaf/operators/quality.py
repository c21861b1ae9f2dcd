"""Data quality checks. Each check queries for rows that violate a rule and passes if there are none."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC
from functools import reduce

from pyspark.sql import DataFrame

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.functions.expressions import (
    derive_columns,
    literal,
    to_aliased_columns,
    is_in,
)
from hexleaf.functions.numbers import settled
from hexleaf.functions.times import in_interval
from hexleaf.operators import tallies
from hexleaf.operators.joins import LookupTable, salted_join, estimate_num_partitions
from hexleaf.operators.silver import (
    BUCKETED_KEY,
    MEASUREMENT_KEY,
    repartition_by_bucket,
)

Models = Mapping[str, DataFrame]

OBSERVED_CELLS = {"observed_cells": "observed_count > 0"}


@dataclass(frozen=True)
class Check:
    """A data quality check on the models named in `reads`.

    `merged` computes the `failures` count when pre-aggregated tallies replace the measurement rows.
    """

    kind: str
    target: str
    reads: tuple[str, ...]
    violations: Callable[[Models], DataFrame]
    merged: Callable[[Models], DataFrame] | None = None
    severity: str = "error"

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.target.replace('.', '_')}"


@dataclass(frozen=True)
class RowCondition:
    """A row-level violation predicate. `report` evaluates all of a model's predicates in a single scan."""

    model: str
    condition: str

    def __call__(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.condition)


def not_null(model: str, column: str) -> Check:
    return Check(
        "not_null",
        f"{model}.{column}",
        (model,),
        RowCondition(model, f"{column} IS NULL"),
    )


def check_range(model: str, column: str, min_value: float, max_value: float) -> Check:
    out_of_range = f"{column} NOT BETWEEN {literal(min_value)} AND {literal(max_value)}"
    return Check(
        "range", f"{model}.{column}", (model,), RowCondition(model, out_of_range)
    )


def check_accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    return Check(
        "accepted_values",
        f"{model}.{column}",
        (model,),
        RowCondition(model, f"NOT {is_in(column, values)}"),
    )


def unique(model: str, column: str) -> Check:
    def find_violations(models: Models) -> DataFrame:
        return find_duplicate_keys(
            models[model].filter(f"{column} IS NOT NULL"), [column]
        )

    return Check("unique", f"{model}.{column}", (model,), find_violations)


def check_unique_combination(model: str, *columns: str) -> Check:
    count_from_tallies = (
        (lambda models: tallies.count_duplicate_cells(models[model]))
        if list(columns) == MEASUREMENT_KEY
        else None
    )
    return Check(
        "unique_combination",
        model,
        (model,),
        lambda models: find_duplicate_keys(models[model], columns),
        count_from_tallies,
    )


def check_relationship(
    model: str, column: str, parent: str, parent_column: str
) -> Check:
    def get_parent_keys(models: Models) -> DataFrame:
        return models[parent].selectExpr(f"{parent_column} AS {column}")

    def find_violations(models: Models) -> DataFrame:
        return (
            models[model]
            .filter(f"{column} IS NOT NULL")
            .join(get_parent_keys(models), column, "left_anti")
        )

    def count_from_tallies(models: Models) -> DataFrame:
        return tallies.count_unmatched_values(models[model], get_parent_keys(models))

    return Check(
        "relationship",
        f"{model}.{column}",
        (model, parent),
        find_violations,
        count_from_tallies,
    )


def get_row_conditions(checks: Sequence[Check], model: str) -> dict[str, str]:
    """Return a model's row-level violation predicates, keyed by check name."""
    row_checks = (
        check
        for check in checks
        if isinstance(check.violations, RowCondition) and model in check.reads
    )
    return {check.name: check.violations.condition for check in row_checks}


def report(
    checks: Sequence[Check], models: Models, tallied_models: Collection[str] = ()
) -> DataFrame:
    """Return one row per check with its failure count and status: 'pass', or the check's severity if it failed.

    Models in `tallied_models` must be passed as tallies, with a count for each predicate from `get_row_conditions`.
    """
    check_structs = (
        f"struct({', '.join(map(literal, (check.kind, check.target, check.severity)))})"
        for check in checks
    )
    spark = next(iter(models.values())).sparkSession
    count_dfs = [spark.range(len(checks), numPartitions=1).selectExpr("id", "0L")]
    counts_by_model = defaultdict(list)
    for check_idx, check in enumerate(checks):
        is_tallied = any(name in tallied_models for name in check.reads)
        if isinstance(check.violations, RowCondition):
            failures = (
                check.name if is_tallied else f"bigint({check.violations.condition})"
            )
            counts_by_model[check.violations.model].append(f"{check_idx}L, {failures}")
        elif is_tallied:
            count_dfs.append(
                check.merged(models).selectExpr(f"{check_idx}L", "bigint(failures)")
            )
        else:
            count_dfs.append(check.violations(models).selectExpr(f"{check_idx}L", "1L"))
    count_dfs += [
        models[name].selectExpr(f"stack({len(exprs)}, {', '.join(exprs)})")
        for name, exprs in counts_by_model.items()
    ]
    totals = (
        reduce(DataFrame.union, count_dfs)
        .toDF("number", "n")
        .groupBy("number")
        .agg(*to_aliased_columns(failures="sum(n)"))
    )
    metadata_expr = f"inline(array(array({', '.join(check_structs)})[int(number)])) AS (check_kind, target, severity)"
    return derive_columns(
        totals.selectExpr(metadata_expr, "failures"),
        status="if(failures = 0, 'pass', severity)",
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as `copies`."""
    return (
        df.groupBy(*key_columns)
        .agg(*to_aliased_columns(copies="count(*)"))
        .filter("copies > 1")
    )


def find_duplicates_by_scene(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Count duplicate keys per table and scene. `tables` maps each table name to its DataFrame and key columns."""
    duplicate_dfs = (
        find_duplicate_keys(df, key_columns).selectExpr(
            f"{literal(name)} AS table_name", "scene_id", "copies"
        )
        for name, (df, key_columns) in tables.items()
    )
    by_scene = reduce(DataFrame.union, duplicate_dfs).groupBy("table_name", "scene_id")
    return by_scene.agg(
        *to_aliased_columns(
            n_keys="count(*)", n_extra_rows="sum(copies - 1)", max_copies="max(copies)"
        )
    )


def fact_violations(
    fact: DataFrame,
    cells: DataFrame,
    manifest: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per fact row and violated rule, so invalid rows can be traced and repaired."""
    invalid_rows = find_invalid_rows(fact, cells, manifest, settings)
    return invalid_rows.selectExpr(
        *MEASUREMENT_KEY, "explode(violations) AS violation", "tile", "observed_on"
    )


def find_invalid_rows(
    fact: DataFrame,
    cells: DataFrame,
    manifest: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the full rows that fail a null, range or referential integrity rule, with rule names in `violations`."""
    rules = {
        "ndvi_null": "ndvi_mean IS NULL",
        "ndvi_range": "ndvi_mean NOT BETWEEN -1 AND 1",
        "coverage_range": "coverage_pct NOT BETWEEN 0 AND 100",
        "clear_range": "clear_pct NOT BETWEEN 0 AND 100",
        "unknown_cell": "is_known_cell IS NULL",
        "unknown_scene": "is_known_scene IS NULL",
        "unknown_date": f"NOT {in_interval('observed_on', settings.calendar)}",
    }
    violation_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    scenes = LookupTable(manifest.selectExpr("scene_id", "true AS is_known_scene"))
    return (
        scenes.attach(fact, "scene_id", salt_by=["cell_idx"], how="left")
        .join(cells.selectExpr("cell_idx", "true AS is_known_cell"), "cell_idx", "left")
        .filter(" OR ".join(rules.values()))
        .selectExpr(
            *fact.columns, f"array_compact(array({violation_exprs})) AS violations"
        )
    )


def fact_drift(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Return the keys where the stored fact table differs from a full refresh, as 'missing', 'stale' or 'obsolete'.

    Both inputs are counted to choose the number of partitions, so pass materialized DataFrames.
    """
    payload = f"struct({', '.join(name for name in refreshed.columns if name not in MEASUREMENT_KEY)})"
    combined = derive_columns(stored.select(refreshed.columns), is_stored="true").union(
        derive_columns(refreshed, is_stored="false")
    )
    payload_aggs = to_aliased_columns(
        haves=f"collect_list(if(is_stored, {payload}, NULL))",
        wants=f"collect_list(if(is_stored, NULL, {payload}))",
    )
    payloads_by_key = (
        repartition_by_bucket(combined, estimate_num_partitions(combined))
        .groupBy(*BUCKETED_KEY)
        .agg(*payload_aggs)
    )
    return (
        payloads_by_key.selectExpr("*", "explode_outer(haves) AS have")
        .selectExpr("*", "explode_outer(wants) AS want")
        .filter("have IS DISTINCT FROM want")
        .selectExpr(
            *MEASUREMENT_KEY,
            "coalesce(want.tile, have.tile) AS tile",
            "coalesce(want.observed_on, have.observed_on) AS observed_on",
            "CASE WHEN have IS NULL THEN 'missing' WHEN want IS NULL THEN 'obsolete' ELSE 'stale' END AS drift",
        )
    )


def misdeclared_scenes(
    scenes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return scenes whose measured nodata percentage differs from the catalog's by more than the tolerance."""
    nodata_gap = settled("abs(100 - measured_coverage_pct - declared_nodata_pct)")
    # The inner round removes floating-point error from the subtraction, which could round a tie the wrong way.
    measured_nodata = (
        "round(round(100 - measured_coverage_pct, 11), 2) AS measured_nodata_pct"
    )
    mismatched = scenes.filter(f"{nodata_gap} > {literal(settings.max_nodata_gap_pct)}")
    return mismatched.selectExpr(
        "scene_id", "tile", "declared_nodata_pct", measured_nodata
    )


def stale_tiles(fact: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return tiles whose latest observation exceeds the freshness threshold, to detect silently stalled feeds."""
    today = literal(settings.as_of.astimezone(UTC).date())
    tiles = fact.groupBy("tile").agg(*to_aliased_columns(latest="max(observed_on)"))
    return derive_columns(tiles, age_days=f"datediff({today}, latest)").filter(
        f"age_days > {settings.max_fact_age_days}"
    )


def thin_full_scenes(
    scenes: DataFrame,
    silver: DataFrame,
    regions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return full-tile scenes with too few observed cells, for example after a partial load.

    `silver` may also be tallies that include the `OBSERVED_CELLS` count.
    """
    count_expr = (
        "sum(observed_cells)"
        if "observed_cells" in silver.columns
        else "count_if(observed_count > 0)"
    )
    observed_counts = silver.groupBy("scene_id").agg(
        *to_aliased_columns(observed_cells=count_expr)
    )
    tiles = (
        regions.filter("in_tile")
        .groupBy("tile")
        .agg(*to_aliased_columns(tile_cells="count(*)"))
    )
    full_scenes = salted_join(
        scenes.filter("is_full_tile").join(observed_counts, "scene_id"),
        tiles,
        ["tile"],
        ["scene_id"],
    )
    incomplete = full_scenes.filter(
        f"100 * observed_cells < {settings.min_observed_cells_pct} * tile_cells"
    )
    return incomplete.selectExpr(
        "scene_id", "tile", "measured_coverage_pct", "observed_cells", "tile_cells"
    )


def cloudy_latest_scenes(
    scenes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return scenes from each tile's latest date whose clear percentage is below the minimum."""
    latest_dates = scenes.groupBy("tile").agg(
        *to_aliased_columns(observed_on="max(observed_on)")
    )
    cloudy = scenes.filter(
        f"measured_clear_pct < {literal(settings.min_latest_clear_pct)}"
    )
    latest_cloudy = cloudy.join(latest_dates, ["tile", "observed_on"], "left_semi")
    return latest_cloudy.selectExpr(
        "scene_id", "tile", "observed_on", "measured_clear_pct"
    )
