"""Data quality checks and run log queries."""

from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.jobs.checks import run_checks
from hexleaf.jobs.lake import Lake
from hexleaf.jobs.warehouse import write_stage_runs
from hexleaf.operators import quality, runs
from hexleaf.operators.blocks import BLOCK_KEY
from hexleaf.plans import loading
from hexleaf.plans.views import Views
from hexleaf.plans.warehouse import new_warehouse
from hexleaf.scratch import stage_as_parquet

_SOURCE_TABLE_KEYS = {
    "catalog_items": ["scene_id"],
    "source_blocks": BLOCK_KEY,
    "bronze_blocks": BLOCK_KEY,
    "measurement_loads": ["load_no", "scene_id", "cell_idx"],
}


def check_suite(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the warehouse, run all forty data quality checks, and return the saved report."""
    return run_checks(new_warehouse(spark, data_dir, settings)).report


def fact_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find fact rows that violate a not-null, range or referential integrity constraint."""
    views = Views(spark, data_dir, settings)
    return quality.fact_violations(views.fact, views.cells, views.manifest, settings)


def fact_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find rows where the incremental fact table differs from a rebuild, indicating that a full refresh is due."""
    views = Views(spark, data_dir, settings)
    views.silver = stage_as_parquet(views.silver)
    return quality.fact_drift(
        loading.updated_fact(Lake.scratch(spark, settings), views), views.fact
    )


def check_duplicate_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate keys in the source tables before they reach a merge."""
    views = Views(spark, data_dir, settings)
    return quality.find_duplicates_by_scene(
        {name: (views.read(name), key) for name, key in _SOURCE_TABLE_KEYS.items()}
    )


def check_declared_nodata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find scenes whose declared nodata fraction differs from the measured value."""
    return quality.misdeclared_scenes(Views(spark, data_dir, settings).scenes, settings)


def check_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find tiles whose latest fact row is older than the freshness threshold."""
    return quality.stale_tiles(Views(spark, data_dir, settings).fact, settings)


def check_full_scene_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find scenes that are classified as covering their whole tile but have observations for too few cells."""
    views = Views(spark, data_dir, settings)
    return quality.thin_full_scenes(
        views.scenes, views.lean_silver, views.regions, settings
    )


def check_latest_scene(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each tile's latest scene if it is almost entirely cloud-covered."""
    return quality.cloudy_latest_scenes(
        Views(spark, data_dir, settings).scenes, settings
    )


def ops_stage_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse the JSON lines of the run log and write them to a typed table."""
    return write_stage_runs(
        Lake.scratch(spark, settings),
        Views(spark, data_dir, settings).read("stage_log"),
    )


def alert_failed_stages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find stage runs that failed in the last few days."""
    return runs.failed_stages(Views(spark, data_dir, settings).runs, settings)


def alert_slow_stages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find recent successful runs that far exceeded their stage's typical duration."""
    return runs.slow_stages(Views(spark, data_dir, settings).runs, settings)


def run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the status, failures, duration and workload of each scheduled run."""
    return runs.summarize_runs(Views(spark, data_dir, settings).runs)
