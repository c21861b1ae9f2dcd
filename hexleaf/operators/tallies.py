"""Pre-aggregated measurements for data quality checks, mergeable across months.

Each summary row covers the rows of one scene, date and tile whose cell ids share a `word` (all but the lowest six
bits). `cells` is a bitmap of the ids present, each of which occurs `copies` times. Summaries from any set of months can
therefore be combined to find exactly which keys are duplicated and which rows reference a deleted cell, scene or day.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import derive_columns, to_aliased_columns

# True for a summary row built without `with_repeats` from input that contains duplicate keys.
IS_INEXACT = "n_rows > copies * bit_count(cells)"

_GRAIN = ("scene_id", "observed_on", "tile")
_BITMAP_BUCKET = "shiftright(cell_idx, 6)"
_CELL_BITMAP = "bit_or(shiftleft(1L, int(coalesce(cell_idx & 63, 0))))"


def aggregate_counts(
    df: DataFrame, conditions: Mapping[str, str], with_repeats: bool = False
) -> DataFrame:
    """Build summary rows with `n_rows` and, under each condition's name, the number of matching rows.

    Rows are aggregated before the shuffle. Only `with_repeats` shuffles individual keys, to count their duplicates.
    """
    count_aggs = {
        name: f"count_if({condition})"
        for name, condition in {"n_rows": "true", **conditions}.items()
    }
    if with_repeats:
        df = df.groupBy(*_GRAIN, "cell_idx").agg(*to_aliased_columns(**count_aggs))
        count_aggs = {name: f"sum({name})" for name in count_aggs}
    bucketed = derive_columns(
        df, word=_BITMAP_BUCKET, copies="n_rows" if with_repeats else "1L"
    )
    return bucketed.groupBy(*_GRAIN, "word", "copies").agg(
        *to_aliased_columns(cells=_CELL_BITMAP, **count_aggs)
    )


def count_duplicate_cells(summaries: DataFrame) -> DataFrame:
    """Count the duplicated cell ids per scene and bitmap word, as `failures`."""
    prior_rows_window = "OVER (PARTITION BY scene_id, word ORDER BY cells ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    duplicates = derive_columns(
        summaries,
        repeats=f"if(copies > 1, cells, cells & bit_or(cells) {prior_rows_window})",
    ).filter("repeats != 0")
    return duplicates.groupBy("scene_id", "word").agg(
        *to_aliased_columns(failures="bit_count(bit_or(repeats))")
    )


def count_unmatched_values(
    summaries: DataFrame, reference_keys: DataFrame
) -> DataFrame:
    """Count each summary's rows with a non-null value missing from the single-column `reference_keys`, as `failures`."""
    (column,) = reference_keys.columns
    if column != "cell_idx":
        return derive_columns(
            summaries.filter(f"{column} IS NOT NULL").join(
                reference_keys, column, "left_anti"
            ),
            failures="n_rows",
        )
    reference_bitmaps = reference_keys.groupBy(
        *to_aliased_columns(word=_BITMAP_BUCKET)
    ).agg(*to_aliased_columns(known=_CELL_BITMAP))
    joined = summaries.filter("word IS NOT NULL").join(
        reference_bitmaps, "word", "left"
    )
    return derive_columns(
        joined, failures="copies * bit_count(cells & ~coalesce(known, 0L))"
    )
