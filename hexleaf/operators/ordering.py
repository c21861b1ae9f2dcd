"""Exact running totals, ranks and quantiles of groups that may be too large for one task.

A plain window function sends a whole group to one task. Here each group is split into range buckets on its sort order.
Rows are sorted only within their bucket, and the task that computes the bucket offsets receives just one total per
bucket. Bucketing depends only on values, so task retries are deterministic.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hexleaf.counters import WriteMetrics
from hexleaf.functions.expressions import derive_columns, literal, to_aliased_columns
from hexleaf.functions.numbers import quantile
from hexleaf.operators.joins import LookupTable, force_shuffle_join
from hexleaf.scratch import checkpoint_dataframe

GRAND_TOTAL_KEY = "*"
HOT_KEY_CONFIG_KEY = "spark.hexleaf.hotKeyRows"

# Up to this threshold, Spark also applies a window group limit before the shuffle.
_DEFAULT_HOT_KEY_ROWS = 1000
_FIXED_WIDTH_TYPES = {
    "boolean",
    "int",
    "bigint",
    "float",
    "double",
    "date",
    "timestamp",
}


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], *version_columns: str
) -> DataFrame:
    """Return the latest record for each key, ordered by `version_columns`. Tied rows must be exact duplicates.

    Both strategies keep one row per key in each task before the shuffle, so frequent keys cause no skew: Spark plans
    a first-row window as a partial group limit. A hash aggregate avoids the sort, but requires fixed-width types.
    """
    value_types = {name: dtype for name, dtype in rows.dtypes if name not in keys}
    if len(version_columns) == 1 and _FIXED_WIDTH_TYPES.issuperset(
        value_types.values()
    ):
        return rows.groupBy(*keys).agg(
            *to_aliased_columns(
                **{
                    name: f"max_by({name}, {version_columns[0]})"
                    for name in value_types
                }
            )
        )
    order_by = ", ".join(f"{column} DESC" for column in version_columns)
    ranked = derive_columns(
        rows,
        age=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})",
    )
    return ranked.filter("age = 1").drop("age")


def numeric_bucket_sql(value: str) -> str:
    """Return SQL for order-preserving, log-scale buckets of any double: 1/4096 wide near zero, wider further out."""
    return f"signum({value}) * floor(log1p(least(abs({value}), 1e300)) * 4096)"


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order_by: Sequence[str],
    /,
    **measures: str,
) -> DataFrame:
    """Add each measure's running total, including the current row, and its group total as `<name>_total`.

    `bucket` must be non-decreasing in `order_by`, which must be unique per group. Keys and measures must be non-null.
    """
    bucket_key = [*keys, "bucket"]
    group_window = f"PARTITION BY {', '.join(keys)}" if keys else ""
    bucket_window = f"PARTITION BY {', '.join(bucket_key)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    bucketed = derive_columns(rows, bucket=bucket)
    bucket_totals = bucketed.groupBy(*bucket_key).agg(
        *to_aliased_columns(**{name: f"sum({sql})" for name, sql in measures.items()})
    )
    offsets = bucket_totals.selectExpr(
        *bucket_key,
        *(
            f"sum({name}) OVER ({group_window} ORDER BY bucket) - {name} AS {name}_offset"
            for name in measures
        ),
        *(f"sum({name}) OVER ({group_window}) AS {name}_total" for name in measures),
    )
    local_totals = derive_columns(
        bucketed,
        **{
            name: f"sum({sql}) OVER ({bucket_window})" for name, sql in measures.items()
        },
    )
    total_exprs = (
        sql
        for name in measures
        for sql in (f"{name} + {name}_offset AS {name}", f"{name}_total")
    )
    return local_totals.join(force_shuffle_join(offsets), bucket_key).selectExpr(
        *rows.columns, *total_exprs
    )


def with_rank(rows: DataFrame, value: str, rank_column: str) -> DataFrame:
    """Rank all rows by a numeric expression, ascending with nulls last. Ties share a rank and leave a gap.

    `rows` is read twice. Only distinct values are sorted, so frequent values add no cost.
    """
    rows_with_value = derive_columns(rows, value=f"coalesce({value}, double('inf'))")
    ranks = _compute_cumulative_counts(rows_with_value, []).selectExpr(
        "value", f"seen - copies + 1 AS {rank_column}"
    )
    return rows_with_value.join(ranks, "value").drop("value")


def aggregate_with_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    /,
    **aggregates: str,
) -> DataFrame:
    """Compute per-group aggregates along with exact, linearly interpolated quantiles of the non-null values.

    `rows` is read twice. Keys must be non-null.
    """
    values = rows.selectExpr(*keys, f"double({value}) AS value").filter(
        "value IS NOT NULL"
    )
    quantile_exprs = {}
    for name, fraction in quantiles.items():
        position = f"({literal(fraction)} * (seen_total - 1))"
        lower, upper = (
            f"min(if(seen > {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        quantile_exprs[name] = f"{lower} + ({upper} - {lower}) * max({position} % 1)"
    group_quantiles = (
        _compute_cumulative_counts(values, keys)
        .groupBy(*keys)
        .agg(*to_aliased_columns(**quantile_exprs))
    )
    if not aggregates:
        return group_quantiles
    return (
        rows.groupBy(*keys)
        .agg(*to_aliased_columns(**aggregates))
        .join(group_quantiles, list(keys), "left")
    )


class Quantile(NamedTuple):
    value: str
    fraction: float = 0.5


def aggregate_many_groups(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str | Quantile
) -> DataFrame:
    """Compute aggregates and exact quantiles for many groups, nearly all of them small.

    The first pass is checkpointed and sorts each group in memory, capping it at `spark.hexleaf.hotKeyRows` rows even
    before the shuffle. The input is read again only if a group reaches that cap, in which case all rows of that
    group are bucketed. Keys must be non-null.
    """
    threshold = get_hot_key_threshold(rows)
    quantiles = {
        name: spec for name, spec in aggregates.items() if isinstance(spec, Quantile)
    }
    in_memory_exprs = aggregates | {
        name: quantile(*spec) for name, spec in quantiles.items()
    }
    numbered = derive_columns(
        rows,
        place=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {keys[0]})",
    )
    groups = (
        numbered.filter(f"place <= {threshold}")
        .groupBy(*keys)
        .agg(*to_aliased_columns(**in_memory_exprs, is_hot=f"count(*) = {threshold}"))
    )
    metrics = WriteMetrics(hot="count_if(is_hot)")
    groups = checkpoint_dataframe(metrics.watch(groups))
    small_groups = groups.filter("NOT is_hot").drop("is_hot")
    hot_keys = groups.filter("is_hot").select(*keys)
    if not metrics.read()["hot"]:
        return small_groups
    hot_rows = checkpoint_dataframe(
        LookupTable(hot_keys).restrict(rows, *keys, salt_by=rows.columns)
    )
    hot_groups = hot_rows.groupBy(*keys).agg(
        *to_aliased_columns(
            **{name: aggregates[name] for name in aggregates if name not in quantiles}
        )
    )
    for name, (value, fraction) in quantiles.items():
        hot_groups = hot_groups.join(
            aggregate_with_quantiles(hot_rows, keys, value, {name: fraction}),
            list(keys),
            "left",
        )
    return small_groups.unionByName(hot_groups)


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the maximum number of rows per group to sort in memory."""
    return int(
        rows.sparkSession.conf.get(HOT_KEY_CONFIG_KEY, str(_DEFAULT_HOT_KEY_ROWS))
    )


def with_grand_total_rows(rows: DataFrame, key: str) -> DataFrame:
    """Duplicate each row under the key '*', so that one aggregation also yields the grand total."""
    return derive_columns(
        rows, **{key: f"explode(array({key}, {literal(GRAND_TOTAL_KEY)}))"}
    )


def _compute_cumulative_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with their count (`copies`) and cumulative count (`seen`)."""
    value_counts = values.groupBy(*keys, "value").agg(
        *to_aliased_columns(copies="count(*)")
    )
    return with_running_totals(
        value_counts, keys, numeric_bucket_sql("value"), ["value"], seen="copies"
    )
