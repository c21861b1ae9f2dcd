"""Queries on each land cell's NDVI time series."""

from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.operators import series
from hexleaf.operators.change import LOSS_CONDITION
from hexleaf.operators.joins import LookupTable, bounded_tasks
from hexleaf.operators.star import get_clear_observations_from_loads
from hexleaf.plans.views import Views
from hexleaf.scratch import checkpoint_dataframe


def daily_ndvi_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one NDVI value per land cell and date, with the time gap and delta from the previous observation."""
    return series.with_lag_deltas(Views(spark, data_dir, settings).points)


def haze_dips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect isolated low NDVI outliers, which indicate haze that the cloud mask missed."""
    return series.haze_dips(Views(spark, data_dir, settings).points)


def gap_filled_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resample each cell's time series to regular ten-day intervals, filling gaps caused by cloud."""
    return series.fill_gaps(Views(spark, data_dir, settings).points, settings=settings)


def loss_onset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the onset date of each detected loss. Time series are built only for cells with a loss."""
    views = Views(spark, data_dir, settings)
    loss_cells = LookupTable(views.changes.filter(LOSS_CONDITION).select("cell_idx"))
    with bounded_tasks(views.loads):
        loads = loss_cells.restrict(views.loads, "cell_idx", salt_by=["scene_id"])
        points = series.aggregate_daily_points(
            get_clear_observations_from_loads(loads, settings), views.regions
        )
        return checkpoint_dataframe(
            series.loss_onset(points, views.changes, settings=settings)
        )


def season_curve_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit an annual curve for each cell, so seasons can be compared regardless of which dates were cloud-free."""
    return series.fit_season_curves(Views(spark, data_dir, settings).points)
