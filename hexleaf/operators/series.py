"""NDVI time series for each land cell.

Scenes are first aggregated to one point per cell and day. This bounds every window partition in this module by the
length of the calendar, regardless of how many scenes cover a cell.
"""

from pyspark.sql import DataFrame

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.functions.expressions import (
    derive_columns,
    literal,
    to_aliased_columns,
    is_in,
)
from hexleaf.functions.numbers import settled, weighted_mean
from hexleaf.operators.change import LOSS_CONDITION
from hexleaf.operators.star import filter_land_cells

_CELL_DATE_WINDOW = "OVER (PARTITION BY cell_idx ORDER BY observed_on)"


def aggregate_daily_points(observations: DataFrame, regions: DataFrame) -> DataFrame:
    """Average the in-range NDVI readings per land cell and day, weighting each scene by its clear pixel count."""
    valid_observations = observations.filter("ndvi_mean BETWEEN -1 AND 1")
    points = valid_observations.groupBy("cell_idx", "observed_on").agg(
        *to_aliased_columns(
            n_scenes="count(*)", ndvi=weighted_mean("ndvi_mean", "valid_count")
        )
    )
    return points.join(filter_land_cells(regions), "cell_idx", "left_semi")


def with_lag_deltas(points: DataFrame) -> DataFrame:
    """Add the days elapsed and the NDVI change since the cell's previous point."""
    return derive_columns(
        points,
        gap_days=f"datediff(observed_on, lag(observed_on) {_CELL_DATE_WINDOW})",
        ndvi_step=f"ndvi - lag(ndvi) {_CELL_DATE_WINDOW}",
    )


def haze_dips(
    points: DataFrame, min_depth: float = 0.15, max_gap_days: int = 20
) -> DataFrame:
    """Return points at least `min_depth` below both the previous and next point, each within `max_gap_days`.

    Vegetation does not recover that quickly, so such a dip suggests haze.
    """
    with_neighbours = points.selectExpr(
        "cell_idx",
        "observed_on",
        "ndvi",
        f"lag(ndvi) {_CELL_DATE_WINDOW} AS previous_ndvi",
        f"lead(ndvi) {_CELL_DATE_WINDOW} AS next_ndvi",
        f"datediff(observed_on, lag(observed_on) {_CELL_DATE_WINDOW}) AS days_before",
        f"datediff(lead(observed_on) {_CELL_DATE_WINDOW}, observed_on) AS days_after",
    )
    candidates = with_neighbours.filter(
        f"days_before <= {max_gap_days} AND days_after <= {max_gap_days}"
    )
    depths = derive_columns(
        candidates.drop("days_before", "days_after"),
        depth="least(previous_ndvi, next_ndvi) - ndvi",
    )
    return depths.filter(f"{settled('depth')} >= {literal(min_depth)}")


def fill_gaps(
    points: DataFrame,
    step_days: int = 10,
    max_span_days: int = 60,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resample to a regular date grid by linear interpolation, leaving gaps longer than `max_span_days` null.

    Each point generates the grid days from its own date up to the next point, which avoids a calendar join.
    """
    origin = literal(settings.calendar.start)
    intervals = derive_columns(
        points,
        day=f"datediff(observed_on, {origin})",
        span=f"coalesce(datediff(lead(observed_on) {_CELL_DATE_WINDOW}, observed_on), 1)",
        next_ndvi=f"lead(ndvi) {_CELL_DATE_WINDOW}",
    )
    first_offset = f"pmod(-day, {step_days})"
    grid_days = intervals.filter(f"{first_offset} < span").selectExpr(
        "*", f"explode(sequence({first_offset}, span - 1, {step_days})) AS elapsed"
    )
    return grid_days.selectExpr(
        "cell_idx",
        "date_add(observed_on, elapsed) AS grid_day",
        f"""CASE WHEN elapsed = 0 THEN ndvi
                 WHEN span <= {max_span_days} THEN ndvi + (next_ndvi - ndvi) * elapsed / span END AS ndvi""",
        "if(elapsed = 0, 0, span) AS span_days",
        f"""CASE WHEN elapsed = 0 THEN 'observed'
                 WHEN span <= {max_span_days} THEN 'interpolated' ELSE 'gap' END AS fill_kind""",
    )


def loss_onset(
    points: DataFrame,
    changes: DataFrame,
    half_window_days: int = 15,
    run_length: int = 3,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Date each loss by the first `run_length` consecutive points well below the base-year median for the same weeks."""
    base_year, target_year = settings.years
    losses = changes.filter(LOSS_CONDITION).select("cell_idx", "label")
    loss_points = points.filter(is_in("year(observed_on)", settings.years)).join(
        losses, "cell_idx", "left_semi"
    )
    # Shift target-year dates onto the base year, so a sliding window can replace a self-join.
    aligned_points = derive_columns(
        loss_points,
        is_target=f"year(observed_on) = {target_year}",
        day=f"unix_date(observed_on) - if(is_target, {365 * (target_year - base_year)}, 0)",
    )
    baseline_frame = f"ORDER BY day RANGE BETWEEN {half_window_days} PRECEDING AND {half_window_days} FOLLOWING"
    anomalies = derive_columns(
        aligned_points,
        anomaly=f"ndvi - percentile(if(is_target, NULL, ndvi), 0.5D) OVER (PARTITION BY cell_idx {baseline_frame})",
    )
    flagged_points = derive_columns(
        anomalies.filter("is_target AND anomaly IS NOT NULL"),
        is_low=f"{settled('anomaly')} <= {literal(settings.loss_max)}",
    )
    lookahead_frame = (
        f"ORDER BY observed_on ROWS BETWEEN CURRENT ROW AND {run_length - 1} FOLLOWING"
    )
    runs = derive_columns(
        flagged_points,
        starts_run=f"count_if(is_low) OVER (PARTITION BY cell_idx {lookahead_frame}) = {run_length}",
    )
    with_onset = derive_columns(
        runs,
        onset_on="min(if(starts_run, observed_on, NULL)) OVER (PARTITION BY cell_idx)",
    )
    onsets = with_onset.groupBy("cell_idx").agg(
        *to_aliased_columns(
            n_compared="count(*)",
            n_low="count_if(is_low)",
            onset_on="min(onset_on)",
            median_anomaly="median(if(observed_on >= onset_on, anomaly, NULL))",
        )
    )
    return losses.join(onsets, "cell_idx", "left").fillna(0, ["n_compared", "n_low"])


def fit_season_curves(
    points: DataFrame, min_points: int = 6, min_months: int = 4
) -> DataFrame:
    """Fit base_level + cos_coef * cos(t) + sin_coef * sin(t) to each cell and year by least squares.

    The normal equations are solved from centred moments, which are computed in a single aggregation.
    """
    angle = "2 * pi() * dayofyear(observed_on) / 365"
    features = derive_columns(
        points, year="year(observed_on)", c=f"cos({angle})", s=f"sin({angle})", y="ndvi"
    )
    moments = (
        features.repartition("cell_idx")
        .groupBy("cell_idx", "year")
        .agg(
            *to_aliased_columns(
                n_points="count(*)",
                n_months="bit_count(bit_or(shiftleft(1, month(observed_on))))",
                **{f"mean_{name}": f"avg({name})" for name in "csy"},
                **{
                    a + b: f"covar_pop({a}, {b})"
                    for a, b in ("cc", "ss", "yy", "cs", "cy", "sy")
                },
            )
        )
    )
    curves = derive_columns(
        moments.filter(f"n_points >= {min_points} AND n_months >= {min_months}"),
        cos_coef="try_divide(cy * ss - sy * cs, cc * ss - cs * cs)",
        sin_coef="try_divide(sy * cc - cy * cs, cc * ss - cs * cs)",
    )
    return curves.selectExpr(
        "cell_idx",
        "year",
        "n_points",
        "mean_y - cos_coef * mean_c - sin_coef * mean_s AS base_level",
        "cos_coef",
        "sin_coef",
        "hypot(cos_coef, sin_coef) AS amplitude",
        "sqrt(greatest(0, yy - cos_coef * cy - sin_coef * sy)) AS rmse",
    )
