"""Queries that build the star schema and report where vegetation decreased between two summers."""

from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.jobs import warehouse
from hexleaf.jobs.lake import Lake
from hexleaf.jobs.silver import bootstrap_silver
from hexleaf.operators import change, rollups, star
from hexleaf.plans.views import Views

# Key column for each model's distinct count. Models not listed here use cell_idx.
_MODEL_KEYS = {
    "stg_measurements": "scene_id",
    "stg_scenes": "scene_id",
    "dim_scene": "scene_id",
    "fact_measurement": "scene_id",
    "dim_date": "date_day",
    "ops_stage_runs": "run_id",
}


def new_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Lake:
    """Create a scratch lake and build every warehouse model from the input tables."""
    views = Views(spark, data_dir, settings)
    lake = Lake.scratch(spark, settings)
    lake.together(
        lambda: bootstrap_silver(lake, views.loads),
        lambda: lake.manifest.replace(views.manifest),
    )
    warehouse.build_models(
        lake, views.cells, views.neighbours, views.read("stage_log"), full_refresh=True
    )
    return lake


def warehouse_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and write all models, then query the warehouse for each model's row count and distinct key count."""
    count_queries = (
        f"SELECT '{model}' AS model, count(*) AS n_rows, count(DISTINCT {_MODEL_KEYS.get(model, 'cell_idx')}) AS n_keys"
        f" FROM {model}"
        for model in warehouse.MODELS
    )
    return warehouse.sql(
        new_warehouse(spark, data_dir, settings), " UNION ALL ".join(count_queries)
    )


def dim_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the cell dimension, with in-tile and land flags."""
    return Views(spark, data_dir, settings).regions


def dim_scene(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the scene dimension, with declared cloud cover and nodata, and measured coverage and clear fraction."""
    return Views(spark, data_dir, settings).scenes


def dim_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the date dimension, with each day's season, summer window flag and scene count."""
    return star.dim_date(Views(spark, data_dir, settings).loads, settings)


def fact_measurement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a full refresh of the fact table from the current measurements with at least one valid pixel."""
    silver = Views(spark, data_dir, settings).silver
    return warehouse.update_fact(
        Lake.scratch(spark, settings), silver, full_refresh=True
    )


def usable_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the land cell observations that meet the coverage and clear-fraction thresholds."""
    views = Views(spark, data_dir, settings)
    return star.filter_usable_observations(views.observations, views.regions)


def cell_year_composite(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the summer median and growing-season peak NDVI per land cell and year."""
    return Views(spark, data_dir, settings).composite


def vegetation_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the change table, which ranks and labels every land cell by its change relative to its neighbours."""
    return warehouse.write_vegetation_change(
        Lake.scratch(spark, settings), Views(spark, data_dir, settings).changes
    )


def top_losses(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    count: int = 10,
) -> DataFrame:
    """Return the cells with the largest summer vegetation loss."""
    return change.get_top_losses(
        Views(spark, data_dir, settings).changes, count, settings
    )


def change_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the year-over-year change per tile and overall."""
    return change.change_summary(Views(spark, data_dir, settings).changes)


def water_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect cells that flooded or dried out between the two summers."""
    views = Views(spark, data_dir, settings)
    return change.water_change(views.observations, views.cells, settings)


def monthly_tile_indices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly pixel-weighted vegetation and water indices over land cells, per tile and overall."""
    views = Views(spark, data_dir, settings)
    return rollups.compute_monthly_indices(views.lean_fact, views.regions, settings)


def approx_ndvi_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate monthly NDVI quantiles, per tile and overall."""
    return rollups.estimate_quantiles(Views(spark, data_dir, settings).fact)


def approx_coverage_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of scenes and cells with clear pixels, across all loads."""
    return rollups.estimate_coverage(Views(spark, data_dir, settings).loads)
