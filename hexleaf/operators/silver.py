"""The silver table, with one row per scene and cell, and its load history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.functions.keys import scene_sort_key
from hexleaf.functions.numbers import rounded_percent
from hexleaf.functions.times import year_month
from hexleaf.operators.joins import estimate_num_partitions
from hexleaf.operators.ordering import get_latest_records

SILVER_SCHEMA = """scene_id string, cell_idx bigint, tile string, observed_on date, ndvi_mean double, ndvi_std double,
    ndwi_mean double, pixel_count bigint, observed_count bigint, valid_count bigint, coverage_pct double,
    clear_pct double, year_month string, load_no bigint"""
METADATA_COLUMNS = ("year_month", "load_no")
COUNT_COLUMNS = ("pixel_count", "observed_count", "valid_count")
MEASUREMENT_KEY = ["scene_id", "cell_idx"]
BUCKETED_KEY = ["lane", *MEASUREMENT_KEY]
MONTH_EXPR = year_month("observed_on")


def with_coverage_fractions(measurements: DataFrame) -> DataFrame:
    """Add `coverage_pct` (observed / total pixels), `clear_pct` (valid / observed pixels) and `year_month`."""
    return derive_columns(
        measurements,
        **{column: f"bigint({column})" for column in COUNT_COLUMNS},
        coverage_pct=rounded_percent("observed_count", "pixel_count"),
        clear_pct=rounded_percent("valid_count", "observed_count"),
        year_month=MONTH_EXPR,
    )


def repartition_by_bucket(measurements: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by a hash bucket (`lane`), so grouping or joining on `BUCKETED_KEY` needs no further shuffle.

    Within a scene, cells with nearby ids share a bucket, because co-located rows compress much better.
    """
    return derive_columns(
        measurements, lane="hash(scene_id, shiftright(cell_idx, 8))"
    ).repartition(num_partitions, "lane")


def silver_as_of(loads: DataFrame, version: int | None = None) -> DataFrame:
    """Return the silver snapshot as of load `version` (default: latest), with each row's source `load_no`.

    Few rows are superseded within one file, so map-side deduplication would hold nearly all of a task's input in
    memory. Inputs too large for one task are therefore first split into range partitions of bounded size. The ranges
    follow scene date order, so the result can be written by month without another shuffle.
    """
    records = (
        loads if version is None else loads.filter(f"load_no <= {version:d}")
    ).drop("loaded_at")
    dedup_key = MEASUREMENT_KEY
    if (num_partitions := estimate_num_partitions(records)) > 1:
        sort_key = scene_sort_key("scene_id")
        records = derive_columns(
            records.repartitionByRange(num_partitions, F.expr(sort_key), *dedup_key),
            scene_order=sort_key,
        )
        dedup_key = ["scene_order", *dedup_key]
    snapshot = with_coverage_fractions(
        get_latest_records(records, dedup_key, "load_no").drop("scene_order")
    )
    return snapshot.selectExpr("* EXCEPT (load_no)", "load_no")


def get_current_silver(loads: DataFrame) -> DataFrame:
    """Return the current silver snapshot, equivalent to upserting every load in order."""
    return silver_as_of(loads).drop("load_no")


def get_cell_series(silver: DataFrame, cell_idx: int, year: int) -> DataFrame:
    """Return one cell's readings for a year in date order. On compacted silver this reads one file per month."""
    readings = silver.filter(
        f"year_month LIKE '{year:d}-%' AND cell_idx = {cell_idx:d} AND valid_count > 0"
    )
    return readings.select("observed_on", "scene_id", "ndvi_mean").orderBy(
        "observed_on", "scene_id"
    )


def with_cell_totals(cells: DataFrame, silver: DataFrame) -> DataFrame:
    """Add each cell's silver row count, total valid pixels and unweighted mean NDVI."""
    aggregates = to_aliased_columns(
        n_rows="count(*)", valid_pixels="sum(valid_count)", ndvi_avg="avg(ndvi_mean)"
    )
    totals = silver.groupBy("cell_idx").agg(*aggregates)
    return cells.join(totals, "cell_idx", "left").fillna(0, ["n_rows", "valid_pixels"])


def preview_merge(loads: DataFrame, version: int) -> DataFrame:
    """Return one row with the update and insert counts for the loads after `version`, without merging them."""
    keys = loads.groupBy(*MEASUREMENT_KEY).agg(
        *to_aliased_columns(first_load="min(load_no)", last_load="max(load_no)")
    )
    return keys.filter(f"last_load > {version:d}").agg(
        *to_aliased_columns(
            rows_updated=f"count_if(first_load <= {version})",
            rows_inserted=f"count_if(first_load > {version})",
        )
    )


def load_history(loads: DataFrame) -> DataFrame:
    """Return each load's updated and inserted row counts, and the table's row count afterwards.

    A scene's cell ids are shuffled as 64-bit bitmaps rather than individual rows, which also deduplicates them.
    """
    bitmaps = loads.groupBy(
        "scene_id",
        *to_aliased_columns(word="shiftright(cell_idx, 6)"),
        "load_no",
        "observed_on",
    ).agg(
        *to_aliased_columns(
            cells="bit_or(shiftleft(1L, int(cell_idx & 63)))",
            loaded_at="max(loaded_at)",
        )
    )
    prior_loads_window = "OVER (PARTITION BY scene_id, word ORDER BY load_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_prior_cells = derive_columns(
        bitmaps, known=f"coalesce(bit_or(cells) {prior_loads_window}, 0L)"
    )
    count_aggs = {
        "n_scenes": "count(DISTINCT scene_id)",
        "n_months": "count(DISTINCT trunc(observed_on, 'month'))",
        "rows_updated": "sum(bit_count(cells & known))",
        "rows_inserted": "sum(bit_count(cells & ~known))",
    }
    # Unpartitioned windows are safe here: there is one row per load, and one load per day.
    return (
        with_prior_cells.groupBy("load_no")
        .agg(*to_aliased_columns(loaded_at="max(loaded_at)", **count_aggs))
        .selectExpr(
            "load_no",
            "loaded_at",
            "if(row_number() OVER (ORDER BY load_no) = 1, 'WRITE', 'MERGE') AS operation",
            *count_aggs,
            "sum(rows_inserted) OVER (ORDER BY load_no) AS rows_after",
        )
    )
