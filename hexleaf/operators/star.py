"""The star schema: a fact table of cell measurements, with region, scene and date dimensions."""

from pyspark.sql import DataFrame

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.functions.expressions import derive_columns, literal, to_aliased_columns
from hexleaf.functions.keys import satellite
from hexleaf.functions.numbers import percent
from hexleaf.functions.times import (
    date_sequence,
    in_growing_season,
    in_summer_window,
    season,
    in_interval,
    year_month,
)
from hexleaf.operators.catalog import CAPTURE_DATE_SQL, HREF_COLUMNS
from hexleaf.operators.joins import estimate_num_partitions
from hexleaf.operators.ordering import get_latest_records
from hexleaf.operators.silver import (
    METADATA_COLUMNS,
    COUNT_COLUMNS,
    BUCKETED_KEY,
    MEASUREMENT_KEY,
    repartition_by_bucket,
    with_coverage_fractions,
)

_CHANGE_IMAGES = ("before", "after")


def dim_region(cells: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return cells with the `in_tile` and `is_land` flags. A cell with a null `water_pct` does not count as land."""
    return derive_columns(
        cells.drop("zone_no", "hex_q", "hex_r", "boundary"),
        in_tile="pixels_in_tile > 0",
        is_land=f"in_tile AND coalesce(water_pct < {literal(settings.max_land_water_pct)}, false)",
    )


def stg_scenes(manifest: DataFrame) -> DataFrame:
    """Stage the manifest: drop the href columns and add the capture date and satellite."""
    return derive_columns(
        manifest.drop(*HREF_COLUMNS.values()),
        observed_on=CAPTURE_DATE_SQL,
        satellite=satellite("scene_id"),
    )


def aggregate_scene_totals(silver: DataFrame) -> DataFrame:
    """Sum pixel counts by scene and date, which is all that `dim_scene` and `dim_date` need from silver."""
    return silver.groupBy("scene_id", "observed_on").agg(
        *to_aliased_columns(**{column: f"sum({column})" for column in COUNT_COLUMNS})
    )


def dim_scene(
    scenes: DataFrame, silver: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the scene dimension from each staged scene's catalog metadata and measured pixel metrics.

    The metrics come from silver rather than the fact table, because they must include cells with no clear pixels.
    """
    scene_metrics = silver.groupBy("scene_id").agg(
        *to_aliased_columns(
            measured_coverage_pct=percent("sum(observed_count)", "sum(pixel_count)"),
            measured_clear_pct=percent("sum(valid_count)", "sum(observed_count)"),
        )
    )
    return scenes.join(scene_metrics, "scene_id", "left").selectExpr(
        "scene_id",
        "captured_at",
        "observed_on",
        "tile",
        "satellite",
        "cloud_cover AS declared_cloud_pct",
        "nodata_pct AS declared_nodata_pct",
        "measured_coverage_pct",
        "measured_clear_pct",
        f"measured_coverage_pct >= {literal(settings.full_tile_pct)} AS is_full_tile",
    )


def dim_date(
    measurements: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the date dimension: one row per calendar day, with its season and the number of measured scenes."""
    days = measurements.sparkSession.sql(
        f"SELECT explode({date_sequence(settings.calendar)}) AS date_day"
    )
    grouped_by_day = measurements.filter(
        in_interval("observed_on", settings.calendar)
    ).groupBy(*to_aliased_columns(date_day="observed_on"))
    scene_counts = grouped_by_day.agg(
        *to_aliased_columns(n_scenes="count(DISTINCT scene_id)")
    )
    return days.join(scene_counts, "date_day", "left").selectExpr(
        "date_day",
        "year(date_day) AS year",
        "month(date_day) AS month",
        "day(date_day) AS day",
        "dayofyear(date_day) AS day_of_year",
        f"{year_month('date_day')} AS year_month",
        f"{season('date_day')} AS season",
        f"{in_summer_window('date_day', settings)} AS in_summer_window",
        "coalesce(n_scenes, 0) AS n_scenes",
    )


def fact_measurement(silver: DataFrame) -> DataFrame:
    """Return the silver rows with at least one valid pixel, without silver's metadata columns."""
    return silver.filter("valid_count > 0").drop(*METADATA_COLUMNS)


def filter_clear_observations(
    fact: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return fact rows in the calendar range that meet the coverage and clear thresholds, including non-land cells."""
    return with_calendar_flags(fact.filter(is_clear(settings)), settings)


def get_clear_observations_from_loads(
    loads: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the result of `filter_clear_observations` directly from loads, without the `tile` column.

    The quality check runs before deduplication, so the three count columns need not be shuffled. A failing row gets
    a null date and is only dropped afterwards, because it still supersedes earlier versions. Inputs too large for one
    task are repartitioned first, so that no task builds a hash table of everything it scans.
    """
    checked_rows = derive_columns(
        with_coverage_fractions(loads),
        observed_on=f"if({is_clear(settings)}, observed_on, NULL)",
    )
    checked_rows = checked_rows.drop("tile", "year_month", "loaded_at")
    dedup_key = MEASUREMENT_KEY
    if (num_partitions := estimate_num_partitions(loads)) > 1:
        checked_rows = repartition_by_bucket(checked_rows, num_partitions)
        dedup_key = BUCKETED_KEY
    latest_rows = get_latest_records(checked_rows, dedup_key, "load_no").drop("lane")
    return with_calendar_flags(
        latest_rows.filter("observed_on IS NOT NULL").drop("load_no"), settings
    )


def filter_land_cells(regions: DataFrame) -> DataFrame:
    return regions.filter("is_land").select("cell_idx", "tile")


def filter_usable_observations(
    observations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Restrict clear observations to land cells and add each cell's tile."""
    land_observations = observations.drop("tile").join(
        filter_land_cells(regions), "cell_idx"
    )
    return land_observations.selectExpr(
        "scene_id",
        "cell_idx",
        "tile",
        "observed_on",
        "year",
        "in_summer_window",
        "in_growing_season",
        "ndvi_mean",
        "valid_count",
    )


def get_changed_observations(
    changes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each changed key and `year` that is clear before a merge (`was_clear`) or after it (`is_clear`)."""
    year_exprs = {
        image: f"if({is_clear(settings, f'{image}.')}, year({image}.observed_on), NULL)"
        for image in _CHANGE_IMAGES
    }
    with_years = derive_columns(
        changes, year_before=year_exprs["before"], year_after=year_exprs["after"]
    )
    return derive_columns(
        with_years,
        year="explode(array_distinct(array_compact(array(year_before, year_after))))",
    ).selectExpr(
        *MEASUREMENT_KEY,
        "year",
        "year <=> year_before AS was_clear",
        "year <=> year_after AS is_clear",
        "month(after.observed_on) AS month",
    )


def is_clear(settings: Settings, prefix: str = "") -> str:
    """Return a SQL predicate for measurements that are in the calendar range and meet the quality thresholds.

    To check a struct's fields, pass its name with a trailing dot as `prefix`.
    """
    return f"""{prefix}valid_count > 0 AND {in_interval(f"{prefix}observed_on", settings.calendar)}
        AND {prefix}coverage_pct >= {literal(settings.min_coverage_pct)}
        AND {prefix}clear_pct >= {literal(settings.min_clear_pct)}"""


def with_calendar_flags(observations: DataFrame, settings: Settings) -> DataFrame:
    """Add the year and season flags, deriving them from `observed_on` to avoid a calendar join."""
    return derive_columns(
        observations,
        year="year(observed_on)",
        in_summer_window=in_summer_window("observed_on", settings),
        in_growing_season=in_growing_season("observed_on", settings),
    )
