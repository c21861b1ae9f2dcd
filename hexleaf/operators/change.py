"""Detect and classify vegetation loss between two summers.

Observations come from `star.filter_clear_observations`. All quantiles in this module are exact.
"""

from pyspark.sql import DataFrame

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.functions.expressions import (
    derive_columns,
    literal,
    to_aliased_columns,
    is_in,
)
from hexleaf.functions.numbers import median, settled
from hexleaf.operators.grid import HEXAGON_SIDES
from hexleaf.operators.joins import bounded_tasks
from hexleaf.operators.ordering import (
    GRAND_TOTAL_KEY,
    Quantile,
    aggregate_with_quantiles,
    aggregate_many_groups,
    with_grand_total_rows,
    with_rank,
)
from hexleaf.operators.star import filter_land_cells
from hexleaf.scratch import checkpoint_dataframe

LABELS = (
    "conversion",
    "regional",
    "rotation_or_stress",
    "local_unclassified",
    "stable",
)
LABEL_INPUT_COLUMNS = (
    "delta_summer",
    "delta_peak",
    "local_excess",
    "neighbour_delta_summer",
)
LOSS_CONDITION = "label != 'stable'"

# Sort cells from the largest loss to the largest gain, with nulls last.
LOSS_SORT_KEY = f"coalesce({settled('delta_summer')}, double('inf'))"

_LOCATION_COLUMNS = ("tile", "h3_cell", "lat", "lon")


def cell_year_composite(observations: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute the median summer NDVI and the growing-season peak (p90) per land cell and year.

    The median is robust to haze that the cloud mask missed. The peak distinguishes a rotated crop, which still greens
    at some point, from a building site, which does not. The land filter runs last, when few rows are left to join.
    """
    composite = aggregate_many_groups(
        observations,
        ["cell_idx", "year"],
        ndvi_summer_median=Quantile("if(in_summer_window, ndvi_mean, NULL)"),
        n_summer_obs="count_if(in_summer_window)",
        ndvi_season_p90=Quantile("if(in_growing_season, ndvi_mean, NULL)", 0.9),
        n_season_obs="count_if(in_growing_season)",
    )
    return composite.join(filter_land_cells(regions), "cell_idx", "left_semi")


def pivot_years(
    composite: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the base and target years to one row per cell and add the year-over-year deltas."""
    base_year, target_year = settings.years
    metrics = {
        "summer": "ndvi_summer_median",
        "peak": "ndvi_season_p90",
        "n_obs": "n_summer_obs",
    }
    pivot_exprs = {
        f"{name}_{year}": f"max(if(year = {year}, {column}, NULL))"
        for name, column in metrics.items()
        for year in settings.years
    }
    pivoted = composite.groupBy("cell_idx").agg(*to_aliased_columns(**pivot_exprs))
    return derive_columns(
        pivoted,
        delta_summer=f"summer_{target_year} - summer_{base_year}",
        delta_peak=f"peak_{target_year} - peak_{base_year}",
    )


def compute_year_over_year(
    composite: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the `pivot_years` rows of cells with enough observations in both summers."""
    min_obs_conditions = (
        f"n_obs_{year} >= {settings.min_summer_observations}" for year in settings.years
    )
    return pivot_years(composite, settings).filter(" AND ".join(min_obs_conditions))


def build_land_report(
    regions: DataFrame,
    composite: DataFrame,
    ranked_changes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return every land cell with both years' metrics, plus neighbour context, label and rank where available."""
    change_cols = [
        "neighbour_delta_summer",
        "n_neighbours",
        "local_excess",
        "label",
        "loss_rank",
    ]
    land_cells = regions.filter("is_land").join(
        pivot_years(composite, settings), "cell_idx", "left"
    )
    report = land_cells.join(
        ranked_changes.select("cell_idx", *change_cols), "cell_idx", "left"
    )
    location_cols = (
        column for column in _LOCATION_COLUMNS if column in regions.columns
    )
    report = report.select(
        "cell_idx",
        *location_cols,
        "pixels_in_tile",
        "water_pct",
        *_yearly_metric_columns(settings),
        *change_cols,
    )
    return report.fillna(0, [f"n_obs_{year}" for year in settings.years])


def compute_neighbour_context(deltas: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute the median change of each cell's six neighbours, used to distinguish regional from local loss."""
    neighbour_deltas = neighbours.join(
        deltas.selectExpr("cell_idx AS neighbour_idx", "delta_summer"), "neighbour_idx"
    )
    return neighbour_deltas.groupBy("cell_idx").agg(
        *to_aliased_columns(
            neighbour_delta_summer=median("delta_summer"), n_neighbours="count(*)"
        )
    )


def change_label_sql(settings: Settings = DEFAULT_SETTINGS, **limits: str) -> str:
    """Return SQL that labels a cell by the first matching rule. `limits` overrides thresholds with SQL expressions."""

    def threshold_sql(name: str) -> str:
        return limits.get(name, literal(getattr(settings, name)))

    delta_summer, delta_peak, excess, neighbour_delta = map(
        settled, LABEL_INPUT_COLUMNS
    )
    peak = settled(f"peak_{settings.target_year}")
    return f"""CASE
        WHEN {delta_peak} <= {threshold_sql("delta_peak_max")} AND {peak} < {threshold_sql("peak_max")}
             AND {excess} <= {threshold_sql("excess_max")} THEN 'conversion'
        WHEN ({delta_summer} <= {threshold_sql("loss_max")}) IS NOT TRUE THEN 'stable'
        WHEN {neighbour_delta} <= {threshold_sql("neighbour_max")} THEN 'regional'
        WHEN {peak} >= {threshold_sql("regrowth_peak_min")} THEN 'rotation_or_stress'
        ELSE 'local_unclassified' END"""


def label_changes(
    composite: DataFrame,
    regions: DataFrame,
    neighbours: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and checkpoint the labelled change table. Ranks are omitted because most analyses do not need them."""
    with bounded_tasks(regions, HEXAGON_SIDES):
        deltas = checkpoint_dataframe(compute_year_over_year(composite, settings))
        enriched = deltas.join(
            compute_neighbour_context(deltas, neighbours), "cell_idx", "left"
        )
        labelled = enriched.join(regions, "cell_idx").selectExpr(
            "cell_idx",
            *(column for column in _LOCATION_COLUMNS if column in regions.columns),
            *_yearly_metric_columns(settings),
            "neighbour_delta_summer",
            "n_neighbours",
            "delta_summer - neighbour_delta_summer AS local_excess",
            f"{change_label_sql(settings)} AS label",
        )
        return checkpoint_dataframe(labelled)


def rank_losses(changes: DataFrame) -> DataFrame:
    """Add `loss_rank` over all tiles, with 1 for the largest loss."""
    return with_rank(changes, LOSS_SORT_KEY, "loss_rank")


def get_top_losses(
    changes: DataFrame, count: int = 10, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the `count` largest losses. Ranking after the limit is cheaper and gives the same ranks."""
    top_losses = (
        derive_columns(changes, loss=LOSS_SORT_KEY)
        .orderBy("loss", "cell_idx")
        .limit(count)
    )
    return top_losses.selectExpr(
        "row_number() OVER (ORDER BY loss, cell_idx) AS place",
        "cell_idx",
        "tile",
        "lat",
        "lon",
        *(f"summer_{year}" for year in settings.years),
        "delta_summer",
        f"peak_{settings.target_year}",
        "local_excess",
        "label",
        "bigint(rank() OVER (ORDER BY loss)) AS loss_rank",
    )


def change_summary(changes: DataFrame) -> DataFrame:
    """Compute the median and p10 summer change and the cell count per label, per tile and overall as tile '*'."""
    label_counts = {f"n_{label}": f"count_if(label = '{label}')" for label in LABELS}
    quantiles = {"median_delta": 0.5, "p10_delta": 0.1}
    with_totals = with_grand_total_rows(changes, "tile")
    with bounded_tasks(changes, copies=2):
        tile_stats = checkpoint_dataframe(
            aggregate_with_quantiles(
                with_totals,
                ["tile"],
                "delta_summer",
                quantiles,
                n_cells="count(*)",
                **label_counts,
            )
        )
    grand_total_key = changes.sparkSession.sql(f"SELECT '{GRAND_TOTAL_KEY}' AS tile")
    summary = tile_stats.join(grand_total_key, "tile", "full").fillna(
        0, ["n_cells", *label_counts]
    )
    return summary.selectExpr("tile", "n_cells", *quantiles, *label_counts)


def water_change(
    observations: DataFrame, cells: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label cells, including non-land cells, as water, flooded, dried or land by the sign of median summer NDWI."""
    base_year, target_year = settings.years
    summer_obs = observations.filter(
        f"in_summer_window AND {is_in('year', settings.years)}"
    )
    ndwi_by_year = {
        year: f"if(year = {year}, ndwi_mean, NULL)" for year in settings.years
    }
    medians = aggregate_many_groups(
        summer_obs,
        ["cell_idx"],
        **{f"ndwi_{year}": Quantile(ndwi) for year, ndwi in ndwi_by_year.items()},
        **{f"n_{year}": f"count({ndwi})" for year, ndwi in ndwi_by_year.items()},
    )
    eligible_cells = medians.filter(
        f"least(n_{base_year}, n_{target_year}) >= {settings.min_summer_observations}"
    )
    return eligible_cells.join(cells, "cell_idx").selectExpr(
        "cell_idx",
        "tile",
        "area_km2",
        f"ndwi_{base_year}",
        f"ndwi_{target_year}",
        f"ndwi_{target_year} - ndwi_{base_year} AS delta_ndwi",
        f"""CASE WHEN ndwi_{base_year} > 0 AND ndwi_{target_year} > 0 THEN 'water'
                 WHEN ndwi_{target_year} > 0 THEN 'flooded'
                 WHEN ndwi_{base_year} > 0 THEN 'dried'
                 ELSE 'land' END AS water_label""",
    )


def _yearly_metric_columns(settings: Settings) -> list[str]:
    summer_cols, peak_cols, count_cols = (
        [f"{name}_{year}" for year in settings.years]
        for name in ("summer", "peak", "n_obs")
    )
    return [*summer_cols, "delta_summer", *peak_cols, "delta_peak", *count_cols]
