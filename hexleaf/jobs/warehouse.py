"""Build the warehouse models, from staging through to `vegetation_change`, and query them with SQL.

Incremental updates are driven by changed rows, which determine the composites and the monthly partitions of the scene
models to recompute. If nothing has changed, only the run log model is written. Labels and ranks depend on all cells,
so any change to a composite triggers a full rebuild of them, which reads two rows per cell.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import derive_columns, literal, to_aliased_columns
from hexleaf.jobs.increments import build_lineage_note, get_stale_partitions
from hexleaf.jobs.lake import BY_MONTH, Lake
from hexleaf.jobs.merging import find_matching_rows, merge_into
from hexleaf.operators import change, runs, star
from hexleaf.operators.joins import LookupTable, bounded_tasks, force_shuffle_join
from hexleaf.operators.silver import MEASUREMENT_KEY
from hexleaf.scratch import checkpoint_dataframe, staging

MODELS = (
    "stg_measurements",
    "stg_scenes",
    "stg_cells",
    "stg_neighbours",
    "dim_region",
    "dim_scene",
    "dim_date",
    "fact_measurement",
    "cell_year_composite",
    "vegetation_change",
    "ops_stage_runs",
)

_CELL_YEAR_KEY = ["cell_idx", "year"]


def build_models(
    lake: Lake,
    cells: DataFrame,
    neighbours: DataFrame,
    historical_log_df: DataFrame | None = None,
    full_refresh: bool = False,
    cutoff: date | None = None,
    changed_rows: bool = False,
) -> None:
    """Update every model from the lake's manifest, silver table and run log.

    With `changed_rows`, the fact table is updated from its backlog (see `refresh_fact`). Otherwise it uses a lookback
    window (see `update_fact`).
    """

    def build_fact() -> None:
        if changed_rows and not full_refresh:
            refresh_fact(lake)
        else:
            update_fact(lake, full_refresh=full_refresh, cutoff=cutoff)

    def build_change_models() -> None:
        lake.together(
            build_fact,
            lambda: update_grid_models(lake, cells, neighbours, full_refresh),
        )
        update_vegetation_change(lake)

    with lake.log.stage("models"):
        lake.together(
            build_change_models,
            lambda: _update_scene_models(lake, full_refresh),
            lambda: _update_stage_runs(lake, historical_log_df, full_refresh),
        )


def refresh_fact(lake: Lake) -> None:
    """Recompute only the backlog's keys in the fact table, regardless of age. The result matches a full refresh."""
    backlog = lake.fact_backlog
    if not backlog.covers(_get_fact_rules(lake)):
        update_fact(lake, full_refresh=True)
    elif backlog.table.version().folders:
        pending_df = backlog.table.read()
        with bounded_tasks(pending_df):
            # Force a shuffle join: even millions of keys fit in a file small enough for Spark to auto-broadcast.
            keys_df = force_shuffle_join(pending_df.distinct())
            updates_df = checkpoint_dataframe(
                keys_df.join(
                    star.fact_measurement(find_matching_rows(lake.silver, keys_df)),
                    MEASUREMENT_KEY,
                    "left",
                )
            )
        _merge_fact(lake, updates_df, delete_where="valid_count IS NULL")
        backlog.clear(_get_fact_rules(lake))


def update_fact(
    lake: Lake,
    silver_df: DataFrame | None = None,
    full_refresh: bool = False,
    cutoff: date | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Update the fact table from `silver_df` (the lake's silver table by default) and return its contents.

    An incremental update only upserts rows on or after the cutoff. It therefore misses older late-arriving or
    reprocessed rows, and keeps rows that no longer have any valid pixels. A full refresh or `refresh_fact` fixes both.
    A full refresh from `silver_df` can skip `rebalance` if the data is already clustered by month.
    """
    fact_table = lake.model("fact_measurement")
    cutoff = (
        None
        if full_refresh or not fact_table.exists()
        else cutoff or get_lookback_cutoff(lake)
    )
    lake.fact_backlog.close()
    if cutoff is None and silver_df is None:
        fact_table.replace(star.fact_measurement(lake.silver.read()), rebalance=False)
        lake.fact_backlog.clear(_get_fact_rules(lake))
    elif cutoff is None:
        fact_table.replace(star.fact_measurement(silver_df), rebalance=rebalance)
    elif silver_df is None:
        recent_df = lake.silver.read(
            [
                month
                for month in lake.silver.version().folders
                if month >= f"{cutoff:%Y-%m}"
            ]
        )
        _merge_fact(
            lake,
            star.fact_measurement(
                recent_df.filter(f"observed_on >= {literal(cutoff)}")
            ),
        )
    else:
        with staging(lake.spark) as stage:
            _merge_fact(
                lake,
                stage(
                    star.fact_measurement(
                        silver_df.filter(f"observed_on >= {literal(cutoff)}")
                    )
                ),
            )
    return fact_table.read()


def get_lookback_cutoff(lake: Lake) -> date | None:
    """Return the start date of the lookback window, or None if the fact table is missing or empty."""
    fact_table = lake.model("fact_measurement")
    months = sorted(fact_table.version().folders) if fact_table.exists() else []
    if not months:
        return None
    latest_date = fact_table.read(months[-1:]).selectExpr("max(observed_on)").first()[0]
    return latest_date - timedelta(days=lake.settings.lookback_days)


def update_grid_models(
    lake: Lake, cells: DataFrame, neighbours: DataFrame, full_refresh: bool = False
) -> None:
    """Write `stg_cells`, `stg_neighbours` and `dim_region` on a full refresh, or if the cells or rules changed."""
    checksum = tuple(cells.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())
    region_table = lake.model("dim_region")
    lineage_note = build_lineage_note(rules=f"{lake.settings.model_rules} {checksum}")
    if full_refresh or region_table.note() != lineage_note:
        stg_cells_df, _ = lake.together(
            lambda: lake.model("stg_cells").replace(cells),
            lambda: lake.model("stg_neighbours").replace(neighbours),
        )
        region_table.replace(
            star.dim_region(stg_cells_df, lake.settings), note=lineage_note
        )


def update_vegetation_change(lake: Lake) -> None:
    """Update the composites from the fact table, then rebuild `vegetation_change` if either compared year changed."""
    update_composites(lake)
    settings = lake.settings
    composite_table = lake.model("cell_year_composite")
    rules = _get_composite_rules(lake)
    years = [str(year) for year in settings.years]
    stale_years = get_stale_partitions(
        lake.model("vegetation_change"), composite_table, rules
    )
    if stale_years is None or set(stale_years) & set(years):
        regions_df = lake.model("dim_region").read()
        neighbours_df = lake.model("stg_neighbours").read()
        changes_df = change.label_changes(
            composite_table.read(years), regions_df, neighbours_df, settings
        )
        write_vegetation_change(
            lake, changes_df, build_lineage_note(composite_table, rules=rules)
        )


def update_composites(lake: Lake) -> DataFrame:
    """Recompute and return the composites for each land cell and year in which a clear observation changed.

    Each row has the counts of added, removed and modified observations, the previous median, and the current
    statistics (null if the composite was deleted). After a change to the rules or cells, or a full refresh, all
    composites are rebuilt and the result is empty.
    """
    composite_table = lake.model("cell_year_composite")
    backlog = lake.composite_backlog
    rules = _get_composite_rules(lake)
    regions_df = lake.model("dim_region").read()
    if not backlog.covers(rules):
        fact_df = lake.model("fact_measurement").read()
        with bounded_tasks(fact_df):
            composite_table.replace(_compute_composites(lake, fact_df, regions_df))
        backlog.clear(rules, composite=composite_table.version().number)
    backlog_version = backlog.table.version()
    pending_df = backlog.table.read().join(
        star.filter_land_cells(regions_df), "cell_idx", "left_semi"
    )
    previous_df = composite_table.read(version=backlog_version.note["composite"])
    if backlog_version.folders:
        with bounded_tasks(backlog.table.read()):
            _recompute_composites(lake, pending_df, regions_df)
        backlog.clear(rules, composite=composite_table.version().number)
    count_cols = to_aliased_columns(
        n_entered="count_if(NOT was_clear)",
        n_left="count_if(NOT is_clear)",
        n_altered="count_if(was_clear = is_clear)",
    )
    change_counts_df = (
        pending_df.drop("month").distinct().groupBy(*_CELL_YEAR_KEY).agg(*count_cols)
    )
    previous_medians_df = previous_df.selectExpr(
        *_CELL_YEAR_KEY, "ndvi_summer_median AS median_before"
    )
    return change_counts_df.join(previous_medians_df, _CELL_YEAR_KEY, "left").join(
        composite_table.read(), _CELL_YEAR_KEY, "left"
    )


def write_vegetation_change(
    lake: Lake, changes_df: DataFrame, lineage_note: dict | None = None
) -> DataFrame:
    # Size tasks for twice the input: each task sorts its cells plus an equal number of rank rows.
    with bounded_tasks(changes_df, copies=2):
        return lake.model("vegetation_change").replace(
            change.rank_losses(changes_df), note=lineage_note
        )


def write_stage_runs(
    lake: Lake, log_lines_df: DataFrame, months: list[str] | None = None
) -> DataFrame:
    """Parse the run log, or the given months of it, into `ops_stage_runs` and quarantine malformed lines."""
    stage_runs_table = lake.model("ops_stage_runs")
    quarantine_table = lake.table("quarantine/log_lines", stage_runs_table.partitioning)
    stage_runs_df, _ = lake.together(
        lambda: stage_runs_table.replace(
            runs.parse_stage_runs(log_lines_df), months, rebalance=False
        ),
        lambda: quarantine_table.replace(
            runs.find_malformed_lines(log_lines_df), months, rebalance=False
        ),
    )
    return stage_runs_df


def read_models(lake: Lake, names: Sequence[str] = MODELS) -> dict[str, DataFrame]:
    """Return a DataFrame for each model that exists, keyed by model name."""
    tables = {name: lake.model(name) for name in names}
    return {
        name: table.read().drop("load_no")
        for name, table in tables.items()
        if table.exists()
    }


def sql(lake: Lake, query: str) -> DataFrame:
    """Register the existing models as temporary views and run a Spark SQL query against them."""
    for name, df in read_models(lake).items():
        df.createOrReplaceTempView(name)
    return lake.spark.sql(query)


def _get_fact_rules(lake: Lake) -> str:
    return (
        f"{lake.silver.version().base} {lake.model('fact_measurement').current().base}"
    )


def _get_composite_rules(lake: Lake) -> str:
    region_version = lake.model("dim_region").version()
    fact_version = lake.model("fact_measurement").version()
    return f"{lake.settings.model_rules} {region_version.number} {fact_version.base}"


def _merge_fact(lake: Lake, updates_df: DataFrame, delete_where: str = "false") -> None:
    def enqueue_changed_observations(changes_df: DataFrame) -> None:
        lake.composite_backlog.add(
            star.get_changed_observations(changes_df, lake.settings)
        )

    with bounded_tasks(updates_df):
        merge_into(
            lake.model("fact_measurement"),
            updates_df,
            MEASUREMENT_KEY,
            delete_where=delete_where,
            announce=enqueue_changed_observations,
        )


def _compute_composites(
    lake: Lake, fact_df: DataFrame, regions_df: DataFrame
) -> DataFrame:
    return change.cell_year_composite(
        star.filter_clear_observations(fact_df, lake.settings), regions_df
    )


def _recompute_composites(
    lake: Lake, pending_df: DataFrame, regions_df: DataFrame
) -> None:
    """Recompute pending composites. Statistics use in-season months; other months only determine if one exists."""
    # Bitmask of months to read: one bit for each clear observation's month, or all bits if an observation was removed.
    affected_keys = LookupTable(
        pending_df.groupBy(*_CELL_YEAR_KEY).agg(
            *to_aliased_columns(months="bit_or(if(is_clear, shiftleft(1, month), -1))")
        ),
        years="collect_set(year)",
        marked="bit_or(months)",
        first="min(cell_idx)",
        last="max(cell_idx)",
    )
    if not affected_keys.count:
        return
    years, month_mask, min_cell_idx, max_cell_idx = affected_keys.figures.values()
    months = [
        month
        for month in range(1, 13)
        if month_mask >> month & 1 or month in lake.settings.season_months
    ]
    fact_df = lake.model("fact_measurement").read(
        [f"{year:04d}-{month:02d}" for year in years for month in months]
    )
    candidates_df = derive_columns(
        fact_df.filter(f"cell_idx BETWEEN {min_cell_idx} AND {max_cell_idx}"),
        year="year(observed_on)",
    )
    with bounded_tasks(fact_df):
        recomputed_df = _compute_composites(
            lake,
            affected_keys.restrict(
                candidates_df, *_CELL_YEAR_KEY, salt_by=["scene_id"]
            ),
            regions_df,
        )
    recomputed_df = checkpoint_dataframe(
        affected_keys.rows.select(*_CELL_YEAR_KEY).join(
            recomputed_df, _CELL_YEAR_KEY, "left"
        )
    )
    merge_into(
        lake.model("cell_year_composite"),
        recomputed_df,
        _CELL_YEAR_KEY,
        delete_where="n_season_obs IS NULL",
    )


def _update_scene_models(lake: Lake, full_refresh: bool) -> None:
    """Update the scene and date dimensions from per-scene pixel counts, materialized to aggregate silver only once."""
    settings = lake.settings
    rules = lake.settings.model_rules
    totals_table = lake.table("scene_totals", BY_MONTH)
    scene_table = lake.model("dim_scene")
    date_table = lake.model("dim_date")
    if (
        stale_months := (
            None if full_refresh else get_stale_partitions(totals_table, lake.silver)
        )
    ) != []:
        totals_table.replace(
            star.aggregate_scene_totals(lake.silver.read(stale_months)),
            stale_months,
            note=build_lineage_note(lake.silver),
        )

    def update_dim_scene() -> None:
        stale_months = (
            None
            if full_refresh
            else get_stale_partitions(scene_table, lake.manifest, rules)
        )
        if stale_months is not None and (
            changed_totals_months := get_stale_partitions(
                scene_table, totals_table, rules
            )
        ):
            old_and_new_totals_df = totals_table.read(
                changed_totals_months, scene_table.note()[totals_table.name]
            ).union(totals_table.read(changed_totals_months))
            stale_months = sorted(
                {*stale_months, *scene_table.partitions_of(old_and_new_totals_df)}
            )
        if stale_months != []:
            stg_scenes_df = star.stg_scenes(lake.manifest.read(stale_months))
            lake.model("stg_scenes").replace(
                stg_scenes_df, stale_months, rebalance=False
            )
            lineage_note = build_lineage_note(lake.manifest, totals_table, rules=rules)
            scene_table.replace(
                star.dim_scene(stg_scenes_df, totals_table.read(), settings),
                stale_months,
                note=lineage_note,
            )

    def update_dim_date() -> None:
        if date_table.note() != (
            lineage_note := build_lineage_note(totals_table, rules=rules)
        ):
            date_table.replace(
                star.dim_date(totals_table.read(), settings), note=lineage_note
            )

    lake.together(update_dim_scene, update_dim_date)


def _update_stage_runs(
    lake: Lake, historical_log_df: DataFrame | None, full_refresh: bool
) -> None:
    stage_runs_table, months = lake.model("ops_stage_runs"), lake.log.months()
    if stage_runs_table.exists() and not full_refresh:
        last_loaded_month = max(
            stage_runs_table.version().folders.keys() & months, default=""
        )
        months = [month for month in months if month >= last_loaded_month]
        write_stage_runs(lake, lake.log.lines(months), months)
    else:
        write_stage_runs(
            lake,
            (
                lake.log.lines()
                if historical_log_df is None
                else historical_log_df.union(lake.log.lines())
            ),
        )
