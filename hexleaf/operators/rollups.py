"""Monthly rollups per tile, with the total over all tiles as tile '*'. All aggregates support partial aggregation."""

from pyspark.sql import DataFrame, GroupedData

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.functions.times import in_interval
from hexleaf.operators.ordering import GRAND_TOTAL_KEY
from hexleaf.operators.silver import MONTH_EXPR
from hexleaf.operators.star import filter_land_cells

_TILE_OR_OVERALL = f"coalesce(tile, '{GRAND_TOTAL_KEY}') AS tile"


def compute_monthly_indices(
    fact: DataFrame, regions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly NDVI and NDWI statistics over all clear land pixels by pooling the per-cell statistics."""
    valid_rows = fact.drop("tile").filter(
        f"""{in_interval("observed_on", settings.calendar)} AND ndvi_mean BETWEEN -1 AND 1
            AND ndvi_std IS NOT NULL AND ndwi_mean IS NOT NULL"""
    )
    land_rows = derive_columns(
        valid_rows.join(filter_land_cells(regions), "cell_idx"), year_month=MONTH_EXPR
    )
    sum_terms = {
        "pixels": "valid_count",
        "ndvi": "valid_count * ndvi_mean",
        "ndwi": "valid_count * ndwi_mean",
        "squares": "valid_count * ndvi_mean * ndvi_mean",
        "variance": "valid_count * ndvi_std * ndvi_std",
    }
    # Pre-aggregate each month by scene and by cell in one pass, so the distinct counts process far fewer rows.
    partial_aggs = land_rows.groupingSets(
        [["tile", "year_month", "scene_id"], ["tile", "year_month", "cell_idx"]],
        *["tile", "year_month", "scene_id", "cell_idx"],
    ).agg(
        *to_aliased_columns(
            **{name: f"sum({sql})" for name, sql in sum_terms.items()},
            low="min(ndvi_mean)",
            high="max(ndvi_mean)",
        )
    )
    monthly_totals = _group_by_tile_and_overall(partial_aggs).agg(
        *to_aliased_columns(
            n_scenes="count(DISTINCT scene_id)",
            n_cells="count(cell_idx)",
            is_uniform="min(low) = max(high)",
            **{name: f"sum(if(cell_idx IS NULL, {name}, 0))" for name in sum_terms},
        )
    )
    between_cell_variance = (
        "if(is_uniform, 0, greatest(0, squares / pixels - pow(ndvi / pixels, 2)))"
    )
    return monthly_totals.selectExpr(
        _TILE_OR_OVERALL,
        "year_month",
        "n_scenes",
        "n_cells",
        "pixels AS valid_pixels",
        "ndvi / pixels AS ndvi_mean",
        f"sqrt(variance / pixels + {between_cell_variance}) AS ndvi_std",
        "ndwi / pixels AS ndwi_mean",
    )


def estimate_quantiles(fact: DataFrame, sketch_size: int = 800) -> DataFrame:
    """Estimate monthly NDVI quantiles with KLL sketches. Rank error is about 0.3% at the default sketch size.

    Each reading is added to one per-tile sketch, and those sketches are merged for the overall quantiles.
    """
    by_tile_month = fact.filter("ndvi_mean IS NOT NULL").groupBy(
        "tile", *to_aliased_columns(observed_on="trunc(observed_on, 'month')")
    )
    tile_sketches = by_tile_month.agg(
        *to_aliased_columns(sketch=f"kll_sketch_agg_double(ndvi_mean, {sketch_size})")
    )
    merged = _group_by_tile_and_overall(
        derive_columns(tile_sketches, year_month=MONTH_EXPR)
    ).agg(*to_aliased_columns(sketch=f"kll_merge_agg_double(sketch, {sketch_size})"))
    return merged.selectExpr(
        _TILE_OR_OVERALL,
        "year_month",
        "kll_sketch_get_n_double(sketch) AS n_values",
        *(
            f"kll_sketch_get_quantile_double(sketch, {percentile / 100}D) AS p{percentile}"
            for percentile in (10, 50, 90)
        ),
    )


def estimate_coverage(loads: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct scenes and cells that ever had clear pixels, using HyperLogLog with 2^`precision` registers.

    Only sketches are shuffled, and the cumulative count unions one sketch per month.
    """
    distinct_keys = {
        "scenes": "scene_id",
        "cells": "cell_idx",
        "readings": "scene_id, cell_idx",
    }
    sketches = {
        name: f"hll_sketch_agg(xxhash64({key}), {precision})"
        for name, key in distinct_keys.items()
    }
    clear_by_month = loads.filter("valid_count > 0").groupBy(
        *to_aliased_columns(observed_on="trunc(observed_on, 'month')")
    )
    return clear_by_month.agg(
        *to_aliased_columns(n_rows="count(*)", **sketches)
    ).selectExpr(
        f"{MONTH_EXPR} AS year_month",
        "n_rows",
        *(f"hll_sketch_estimate({name}) AS approx_{name}" for name in distinct_keys),
        "hll_sketch_estimate(hll_union_agg(cells) OVER (ORDER BY observed_on)) AS approx_cells_to_date",
    )


def _group_by_tile_and_overall(df: DataFrame) -> GroupedData:
    return df.groupingSets(
        [["tile", "year_month"], ["year_month"]], "tile", "year_month"
    )
