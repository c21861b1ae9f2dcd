"""Queries on silver's version history and the data files of the per-tile tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.jobs.lake import Lake
from hexleaf.operators import commit_log, mask_audit, replay, silver
from hexleaf.plans.views import Views

# The last load written without cloud masking.
LAST_UNMASKED_LOAD = 272


def silver_as_of(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    version: int = LAST_UNMASKED_LOAD,
) -> DataFrame:
    """Return the silver snapshot as of load `version`."""
    return silver.silver_as_of(Views(spark, data_dir, settings).loads, version)


def load_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each silver load with its updated and inserted row counts."""
    return silver.load_history(Views(spark, data_dir, settings).loads)


def label_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each cell's labels with their validity intervals in load numbers, to show when a loss was first reported."""
    views = Views(spark, data_dir, settings)
    label_intervals = replay.build_label_history(
        views.loads, views.regions, views.neighbours, settings
    )
    return Lake.scratch(spark, settings).table("label_history").replace(label_intervals)


def mask_effect(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    version: int = LAST_UNMASKED_LOAD,
) -> DataFrame:
    """Summarise, per cell, the readings removed by cloud masking and the change in the remaining ones."""
    views = Views(spark, data_dir, settings)
    return mask_audit.mask_effect(
        mask_audit.build_paired_readings(views.loads, version, settings.base_year)
    )


def greenest_cell_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    version: int = LAST_UNMASKED_LOAD,
) -> DataFrame:
    """Return the time series of each tile's greenest cell before and after cloud masking, for plotting."""
    views = Views(spark, data_dir, settings)
    return mask_audit.greenest_cell_series(
        views.loads, views.lean_fact, views.regions, version, settings.base_year
    )


def live_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the data files in each table's current snapshot."""
    return commit_log.get_live_files(Views(spark, data_dir, settings).actions)


def commit_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each commit's operation, actions and resulting live files."""
    return commit_log.summarise_commits(Views(spark, data_dir, settings).actions)


def files_to_read(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the files that a point lookup of each cell must read, which shows how well its table is clustered."""
    views = Views(spark, data_dir, settings)
    return commit_log.count_files_to_read(
        commit_log.get_live_files(views.actions), views.cells
    )


def orphan_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    retention: timedelta = timedelta(0),
) -> DataFrame:
    """List stored data files that their table no longer references. This is a dry run that deletes nothing."""
    views = Views(spark, data_dir, settings)
    return commit_log.find_orphan_files(
        views.read("object_listing"), views.actions, settings.as_of, retention
    )
