"""Point-in-time history of change labels, computed without a full rebuild per load.

A reading is valid from its load until the next load of the same scene and cell. A composite can change only when a
reading's validity starts or ends, and a label only when a composite of the cell or a neighbour changes, so only those
versions are computed. Versions are loads numbered from 1. A timeline has at most one entry per version.
"""

from pyspark.sql import DataFrame

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.counters import WriteMetrics
from hexleaf.functions.expressions import (
    derive_columns,
    derive_columns_with_barrier,
    to_aliased_columns,
    is_in,
)
from hexleaf.functions.numbers import sorted_quantile
from hexleaf.operators import star
from hexleaf.operators.change import change_label_sql
from hexleaf.operators.joins import LookupTable, repartition_for_fanout
from hexleaf.operators.ordering import (
    Quantile,
    get_hot_key_threshold,
    aggregate_many_groups,
)
from hexleaf.operators.silver import MEASUREMENT_KEY, with_coverage_fractions
from hexleaf.scratch import checkpoint_dataframe

_CELL_YEAR_KEY = ["cell_idx", "year"]


def build_label_history(
    loads: DataFrame,
    regions: DataFrame,
    neighbours: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per range of consecutive versions in which a cell had the same label in the change table."""
    # The unpartitioned window processes only one row per load.
    versions = LookupTable(
        derive_columns(
            loads.select("load_no").distinct(),
            version="row_number() OVER (ORDER BY load_no)",
        )
    )
    end_version = versions.count + 1
    land_cells = star.filter_land_cells(regions)
    readings = _build_versioned_readings(
        versions.attach(loads, "load_no", salt_by=["cell_idx"]),
        land_cells,
        end_version,
        settings,
    )
    labels = _compute_versioned_labels(
        checkpoint_dataframe(
            _build_state_timelines(_build_versioned_composites(readings), settings)
        ),
        neighbours,
        settings,
    )

    cell_window = "OVER (PARTITION BY cell_idx ORDER BY version)"
    with_previous = derive_columns(
        labels,
        label_before=f"lag(label) {cell_window}",
        delta_before=f"lag(delta_summer) {cell_window}",
    )
    transitions = with_previous.filter("label IS DISTINCT FROM label_before")
    intervals = derive_columns(
        transitions,
        until=f"lead(version) {cell_window}",
        last_delta=f"lead(delta_before) {cell_window}",
    )
    intervals = versions.attach(
        intervals.filter("label IS NOT NULL"), "version", salt_by=["cell_idx"]
    )
    intervals = intervals.withColumnsRenamed(
        {"version": "since", "load_no": "first_load"}
    )
    intervals = versions.attach(
        derive_columns(intervals, version="until - 1"), "version", salt_by=["cell_idx"]
    )
    return intervals.join(land_cells, "cell_idx").selectExpr(
        "cell_idx",
        "tile",
        "label",
        "first_load",
        "load_no AS last_load",
        "bigint(until - since) AS n_versions",
        "delta_summer AS first_delta",
        "last_delta",
        f"until = {end_version} AS is_current",
    )


def _build_versioned_readings(
    loads: DataFrame, land_cells: DataFrame, end_version: int, settings: Settings
) -> DataFrame:
    """Return the usable readings of both seasons, each with its validity range of versions [`since`, `until`).

    No cell has a result before the target summer's first load, so earlier versions are clamped to that version.
    """
    reading_struct = f"struct(version, if({star.is_clear(settings)}, observed_on, NULL) AS observed_on, ndvi_mean)"
    histories = (
        with_coverage_fractions(loads)
        .groupBy(*MEASUREMENT_KEY)
        .agg(*to_aliased_columns(history=f"sort_array(collect_set({reading_struct}))"))
    )
    readings = histories.selectExpr(
        "cell_idx", "history", "posexplode(history) AS (i, row)"
    )
    readings = readings.selectExpr(
        "cell_idx",
        "row.*",
        f"coalesce(get(history, i + 1).version, {end_version}) AS until",
    )
    in_season = (
        f"{is_in('year', settings.years)} AND (in_summer_window OR in_growing_season)"
    )
    usable = (
        star.with_calendar_flags(readings, settings)
        .filter(in_season)
        .join(land_cells, "cell_idx", "left_semi")
    )
    metrics = WriteMetrics(
        start=f"min(if(in_summer_window AND year = {settings.target_year}, version, NULL))"
    )
    usable = checkpoint_dataframe(metrics.watch(usable))
    start_version = metrics.read()["start"] or end_version
    return (
        derive_columns(usable, since=f"greatest(version, {start_version})")
        .filter("since < until")
        .drop("version", "observed_on")
    )


def _build_versioned_composites(readings: DataFrame) -> DataFrame:
    """Compute n_obs, summer and peak per cell and year at every version where they may have changed.

    Each key's readings are collected into one array and sorted once. Hot keys, which have too many readings for a
    single row, are aggregated per version instead.
    """
    hot_keys = LookupTable(
        readings.groupBy(*_CELL_YEAR_KEY)
        .count()
        .filter(f"count > {get_hot_key_threshold(readings)}")
        .drop("count")
    )
    regular_readings = hot_keys.attach(
        readings, *_CELL_YEAR_KEY, salt_by=readings.columns, how="left_anti"
    )
    reading_struct = (
        "struct(ndvi_mean, since, until, in_summer_window, in_growing_season)"
    )
    collected = (
        repartition_for_fanout(regular_readings, "cell_idx")
        .groupBy(*_CELL_YEAR_KEY)
        .agg(*to_aliased_columns(rows=f"sort_array(collect_list({reading_struct}))"))
    )
    composites = derive_columns_with_barrier(
        derive_columns(
            collected, version="explode(array_union(rows.since, rows.until))"
        ),
        _held="filter(rows, row -> row.since <= version AND version < row.until)",
        _in_summer="filter(_held, row -> row.in_summer_window).ndvi_mean",
        _summer="array_compact(_in_summer)",
        _season="array_compact(filter(_held, row -> row.in_growing_season).ndvi_mean)",
        n_obs="bigint(size(_in_summer))",
        summer=sorted_quantile("_summer", 0.5),
        peak=sorted_quantile("_season", 0.9),
    ).drop("rows")
    if not hot_keys.count:
        return composites
    hot_readings = hot_keys.restrict(
        readings, *_CELL_YEAR_KEY, salt_by=readings.columns
    )
    hot_composites = aggregate_many_groups(
        derive_columns(hot_readings, version="explode(sequence(since, until))"),
        [*_CELL_YEAR_KEY, "version"],
        n_obs="count_if(in_summer_window AND version < until)",
        summer=Quantile("if(in_summer_window AND version < until, ndvi_mean, NULL)"),
        peak=Quantile(
            "if(in_growing_season AND version < until, ndvi_mean, NULL)", 0.9
        ),
    )
    return composites.unionByName(hot_composites)


def _build_state_timelines(composites: DataFrame, settings: Settings) -> DataFrame:
    """Build a timeline of `state` changes for each cell that ever had enough summer observations in both years.

    The state is null while the cell has too few observations.
    """
    cell_window = "OVER (PARTITION BY cell_idx ORDER BY version)"
    base, target = (
        f"last(if(year = {year}, struct(n_obs, summer, peak), NULL), true) {cell_window}"
        for year in settings.years
    )
    state = f"""CASE WHEN base.n_obs >= {settings.min_summer_observations}
                      AND target.n_obs >= {settings.min_summer_observations}
                     THEN struct(target.summer - base.summer AS delta_summer, target.peak - base.peak AS delta_peak,
                                 target.peak AS peak_{settings.target_year}) END"""
    cells = derive_columns(composites, base=base, target=target).groupBy("cell_idx")
    cells = cells.agg(
        *to_aliased_columns(
            entries=f"sort_array(collect_set(struct(version, {state} AS state)))"
        )
    )
    state_changes = "filter(entries, (entry, i) -> entry.state IS DISTINCT FROM get(entries, i - 1).state)"
    return (
        derive_columns_with_barrier(cells, timeline=state_changes)
        .filter("size(timeline) > 0")
        .drop("entries")
    )


def _compute_versioned_labels(
    timelines: DataFrame, neighbours: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each cell's label and delta_summer at every version in its own or a neighbour's timeline."""

    def state_as_of_sql(timeline: str) -> str:
        return f"try_element_at(filter({timeline}, entry -> entry.version <= version), -1).state"

    neighbour_timelines = neighbours.join(
        timelines.withColumnRenamed("cell_idx", "neighbour_idx"), "neighbour_idx"
    )
    cells = timelines.join(
        neighbour_timelines.groupBy("cell_idx").agg(
            *to_aliased_columns(others="collect_list(timeline)")
        ),
        "cell_idx",
        "left",
    )
    versions = (
        "array_union(timeline.version, coalesce(flatten(others).version, array()))"
    )
    snapshots = derive_columns_with_barrier(
        derive_columns(
            repartition_for_fanout(cells, "cell_idx"), version=f"explode({versions})"
        ),
        state=state_as_of_sql("timeline"),
        _deltas=f"sort_array(array_compact(transform(others, other -> {state_as_of_sql('other')}.delta_summer)))",
        neighbour_delta_summer=sorted_quantile("_deltas", 0.5),
    )
    snapshots = snapshots.selectExpr(
        "*", "state.*", "state.delta_summer - neighbour_delta_summer AS local_excess"
    )
    label = f"if(state IS NULL, NULL, {change_label_sql(settings)}) AS label"
    return snapshots.selectExpr("cell_idx", "version", "delta_summer", label)
