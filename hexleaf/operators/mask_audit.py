"""Audit the effect of cloud masking by comparing a pre-mask version of silver with the current one."""

from datetime import date

from pyspark.sql import DataFrame

from hexleaf.config import Interval
from hexleaf.functions.expressions import derive_columns, literal, to_aliased_columns
from hexleaf.functions.numbers import settled
from hexleaf.functions.times import in_interval
from hexleaf.operators.ordering import Quantile, aggregate_many_groups
from hexleaf.operators.silver import MEASUREMENT_KEY
from hexleaf.operators.star import filter_land_cells
from hexleaf.scratch import checkpoint_dataframe


def build_paired_readings(loads: DataFrame, version: int, year: int) -> DataFrame:
    """Pair the year's readings per scene and cell: as of `version` ("before") and latest ("after"), null if missing.

    Both snapshots come from a single pass over the loads. Pairs are keyed by scene because scenes can share a date.
    """
    is_valid_reading = f"year(observed_on) = {year} AND valid_count > 0"
    snapshot_ordering = {
        "before": f"if(load_no <= {version:d}, load_no, NULL)",
        "after": "load_no",
    }
    pairs = loads.groupBy(*MEASUREMENT_KEY).agg(
        *to_aliased_columns(
            **{
                f"day_{snapshot}": f"max_by(observed_on, {order_by})"
                for snapshot, order_by in snapshot_ordering.items()
            },
            **{
                f"ndvi_{snapshot}": f"max_by(if({is_valid_reading}, ndvi_mean, NULL), {order_by})"
                for snapshot, order_by in snapshot_ordering.items()
            },
        )
    )
    return pairs.filter("ndvi_before IS NOT NULL OR ndvi_after IS NOT NULL")


def mask_effect(pairs: DataFrame, low_ndvi: float = 0.3) -> DataFrame:
    """Summarise, per cell, the readings removed by the mask and the NDVI change in those retained."""
    snapshots = ("before", "after")
    removed_ndvi = "if(ndvi_after IS NULL, ndvi_before, NULL)"
    ndvi_delta = "ndvi_after - ndvi_before"
    low_summer_counts = {
        f"low_summer_{snapshot}": f"count_if(ndvi_{snapshot} < {literal(low_ndvi)} AND month(day_{snapshot}) IN (6, 7, 8))"
        for snapshot in snapshots
    }
    return aggregate_many_groups(
        pairs,
        ["cell_idx"],
        **{f"n_{snapshot}": f"count(ndvi_{snapshot})" for snapshot in snapshots},
        **low_summer_counts,
        n_removed=f"count({removed_ndvi})",
        removed_median=Quantile(removed_ndvi),
        n_kept=f"count({ndvi_delta})",
        kept_median_change=Quantile(ndvi_delta),
    )


def find_greenest_cells(
    fact: DataFrame, regions: DataFrame, interval: Interval
) -> DataFrame:
    """Return each tile's land cell with the highest mean NDVI in the interval."""
    readings = fact.filter(
        f"{in_interval('observed_on', interval)} AND ndvi_mean IS NOT NULL"
    )
    cell_means = readings.groupBy("cell_idx").agg(
        *to_aliased_columns(mean_ndvi="avg(ndvi_mean)")
    )
    candidates = derive_columns(
        cell_means.join(filter_land_cells(regions), "cell_idx"),
        paleness=f"-{settled('mean_ndvi')}",
    )
    greenest_cells = candidates.groupBy("tile").agg(
        *to_aliased_columns(best="min(struct(paleness, cell_idx, mean_ndvi))")
    )
    return greenest_cells.select("tile", "best.cell_idx", "best.mean_ndvi")


def greenest_cell_series(
    loads: DataFrame, fact: DataFrame, regions: DataFrame, version: int, year: int
) -> DataFrame:
    """Build before/after series for each tile's greenest July cell, assumed to be forest, where low NDVI means cloud."""
    greenest_cells = checkpoint_dataframe(
        find_greenest_cells(fact, regions, Interval(date(year, 7, 1), date(year, 8, 1)))
    )
    pairs = build_paired_readings(
        loads.join(greenest_cells, "cell_idx", "left_semi"), version, year
    )
    return pairs.join(greenest_cells, "cell_idx").selectExpr(
        "tile",
        "cell_idx",
        "mean_ndvi AS july_mean",
        "scene_id",
        "if(ndvi_after IS NULL, day_before, day_after) AS observed_on",
        "ndvi_before",
        "ndvi_after",
    )
