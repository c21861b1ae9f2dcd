"""Idempotent, key-based table writes. Each reads only the partitions that can contain a match."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hexleaf.counters import WriteMetrics
from hexleaf.functions.expressions import derive_columns, to_aliased_columns, is_in
from hexleaf.operators.joins import (
    LookupTable,
    broadcast_if_small,
    force_shuffle_join,
    row_size_sql,
)
from hexleaf.scratch import checkpoint_dataframe, staging
from hexleaf.sources.tables import Partitioning, Table


class MergeCounts(NamedTuple):
    """Row counts for a merge. A matched row counts as updated even if its values are unchanged."""

    rows_updated: int
    rows_inserted: int


class MergeResult(NamedTuple):
    """Result of a merge. `changes` has each changed key with its `before` and `after` row (null if absent)."""

    counts: MergeCounts
    rows_changed: int
    changes: DataFrame


def merge_into(
    table: Table,
    source_df: DataFrame,
    key_cols: Sequence[str],
    version_col: str | None = None,
    delete_where: str = "false",
    announce: Callable[[DataFrame], None] | None = None,
) -> MergeResult:
    """Upsert `source_df` into `table`, replacing matched rows in full, in any partition, and inserting the rest.

    Source rows that satisfy `delete_where` delete their match instead. Only partitions with an updated or deleted row
    are rewritten, and a no-op merge writes nothing. The `announce` callback receives the changes before they are
    committed, so it never misses any. The table is created if missing, and new columns are added to its schema.
    `source_df` is read twice, so materialize it first.

    If `version_col` is given, a source row is applied only if its version is higher than any previously seen for its
    key. A row with a null version is always applied and inherits the version of its match.
    """
    key_cols = list(key_cols)
    table_exists = table.exists()
    schema = table.widened(source_df.schema).toNullable()
    source_df = source_df.to(schema)
    target_df = (
        _scan_merge_candidates(table, source_df.select(*key_cols)).to(schema)
        if table_exists
        else source_df.limit(0)
    )
    target_df = target_df.selectExpr(
        *key_cols, "struct(*) AS before", f"{table.partition_sql} AS stored_in"
    )
    incoming_df = derive_columns(
        source_df,
        copies=f"count(*) OVER (PARTITION BY {', '.join(key_cols)})",
        is_deletion=delete_where,
    )
    unchanged_expr = " AND ".join(
        f"`{name}` <=> before.`{name}`" for name in schema.names if name != version_col
    )
    joined_df = derive_columns(
        incoming_df.join(force_shuffle_join(target_df), key_cols, "left"),
        is_change=f"if(is_deletion, before IS NOT NULL, before IS NULL OR NOT ({unchanged_expr}))",
        is_unseen="false",
    )
    if version_col:
        joined_df = _resolve_version_conflicts(
            joined_df,
            _get_hidden_versions_table(table),
            source_df.select(*key_cols),
            version_col,
        )
    metrics = WriteMetrics(
        updated="count_if(before IS NOT NULL AND NOT is_deletion)",
        inserted="count_if(before IS NULL AND is_change)",
        changed="count_if(is_change)",
        repeated="count_if(copies > 1)",
        unseen="count_if(is_unseen)",
        losing="collect_set(if(is_change, stored_in, NULL))",
        key_bytes=f"sum(if(is_change, {row_size_sql(source_df.select(*key_cols))}, 0))",
    )
    joined_df = checkpoint_dataframe(
        metrics.watch(joined_df).filter("is_change OR is_unseen")
    )
    (
        num_updated,
        num_inserted,
        num_changed,
        num_duplicates,
        num_hidden_versions,
        partitions_to_rewrite,
        key_bytes,
    ) = metrics.read().values()
    if num_duplicates:
        raise ValueError(
            f"the rows to merge into {table.path} repeat a key of {', '.join(key_cols)}"
        )

    after_expr = f"if(is_deletion, NULL, struct({', '.join(f'`{name}`' for name in schema.names)})) AS after"
    changes_df = joined_df.filter("is_change").selectExpr(
        *key_cols, "before", after_expr
    )
    if num_hidden_versions:
        _get_hidden_versions_table(table).append(
            joined_df.filter("is_unseen").select(*key_cols, version_col)
        )
    if num_changed:
        if announce:
            announce(changes_df)
        upserts_df = changes_df.filter("after IS NOT NULL").select("after.*")
        _replace_rows_by_key(
            table,
            upserts_df,
            changes_df.select(*key_cols),
            key_bytes,
            partitions_to_rewrite,
        )
    elif not table_exists:
        table.clear(schema)
    elif schema.names != table.version().schema.names:
        table.append(source_df.limit(0), allow_new_columns=True)
    return MergeResult(MergeCounts(num_updated, num_inserted), num_changed, changes_df)


def combine_into(
    table: Table,
    df: DataFrame,
    key_cols: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reduce each row of `df` and its existing match to one row with `combine`, then upsert and return the result.

    Keys in `df` must be unique. If `combine` is order-independent and idempotent, like a maximum, batches can arrive
    out of order or be replayed.
    """
    if not table.exists():
        return table.replace(df)
    df = checkpoint_dataframe(df)
    df = checkpoint_dataframe(
        combine(
            df.unionByName(
                find_matching_rows(table, df.select(*key_cols)),
                allowMissingColumns=True,
            )
        )
    )
    merge_into(table, df, key_cols)
    return df


def find_matching_rows(
    table: Table, keys_df: DataFrame, version: int | None = None
) -> DataFrame:
    """Semi-join the table with `keys_df`, using all columns of `keys_df` as the join key."""
    return _scan_merge_candidates(table, keys_df, version).join(
        keys_df, keys_df.columns, "left_semi"
    )


def insert_missing(table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
    """Append the rows whose key is not already in the table."""
    if table.exists():
        df = df.join(
            table.read(table.partitions_holding(df)), list(key_cols), "left_anti"
        )
    table.append(df)


def replace_groups(table: Table, df: DataFrame, group_keys_df: DataFrame) -> DataFrame:
    """Replace all existing rows that match `group_keys_df` with `df`, and return the table's contents.

    A group with no rows in `df` is deleted. A new group is appended without rewriting any partition.
    """
    if not table.exists():
        return table.replace(df)
    partitions_to_rewrite = table.partitions_of(
        find_matching_rows(table, group_keys_df)
    )
    retained_df = table.read(partitions_to_rewrite).join(
        group_keys_df, group_keys_df.columns, "left_anti"
    )
    return table.replace(
        retained_df.unionByName(df, allowMissingColumns=True), partitions_to_rewrite
    )


def overwrite_changed_partitions(
    table: Table, df: DataFrame, metrics: WriteMetrics | None = None
) -> DataFrame:
    """Overwrite a partitioned table with `df`, writing only the partitions that differ, and return its contents.

    The comparison needs a full table scan, but downstream tables only have to recompute the changed partitions.
    """
    if not table.exists() or table.read().dtypes != df.dtypes:
        return table.replace(df, counters=metrics)
    with staging(table.spark) as stage:
        df, existing_df = stage(metrics.watch(df) if metrics else df), table.read()
        signed_df = df.selectExpr("struct(*) AS content", "1 AS sign").union(
            existing_df.selectExpr("struct(*)", "-1")
        )
        diff_df = (
            signed_df.groupBy("content")
            .agg(*to_aliased_columns(surplus="sum(sign)"))
            .filter("surplus != 0")
        )
        changed_partitions = table.partitions_of(diff_df.select("content.*"))
        return (
            table.replace(
                df.filter(is_in(table.partitioning.sql, changed_partitions)),
                changed_partitions,
            )
            if changed_partitions
            else existing_df
        )


def _replace_rows_by_key(
    table: Table,
    df: DataFrame,
    keys_df: DataFrame,
    key_bytes: int,
    partitions_to_rewrite: list[str],
) -> None:
    """Delete the rows matching `keys_df` from `partitions_to_rewrite` and write `df` in their place.

    Only scenes with changes are joined and shuffled. All other rows are rewritten by the task that reads them.
    """
    if not partitions_to_rewrite:
        table.replace(df, partitions_to_rewrite)
        return
    existing_df = table.read(partitions_to_rewrite)
    unaffected_df = None
    if (
        table.home
        and (
            changed_scenes := LookupTable(keys_df.select(table.home.column).distinct())
        ).fits
    ):
        unaffected_df = changed_scenes.attach(
            existing_df, table.home.column, how="left_anti"
        )
        existing_df = changed_scenes.restrict(existing_df, table.home.column)
        hinted_keys_df = force_shuffle_join(keys_df)
    else:
        hinted_keys_df = broadcast_if_small(keys_df, key_bytes)
    df = existing_df.join(hinted_keys_df, keys_df.columns, "left_anti").unionByName(
        df, allowMissingColumns=True
    )
    if unaffected_df is not None:
        rebalanced_df = (
            derive_columns(df, goes_to=table.partition_sql)
            .hint("rebalance", "goes_to")
            .drop("goes_to")
        )
        df = rebalanced_df.unionByName(unaffected_df, allowMissingColumns=True)
    table.replace(df, partitions_to_rewrite, rebalance=unaffected_df is None)


def _scan_merge_candidates(
    table: Table, keys_df: DataFrame, version: int | None = None
) -> DataFrame:
    """Read the rows that could match `keys_df`. Other scenes are filtered out at the scan, before any shuffle."""
    if not table.home:
        return table.read(table.partitions_holding(keys_df), version)
    scene_lookup = LookupTable(keys_df.select(table.home.column).distinct())
    candidates_df = table.read(table.partitions_holding(scene_lookup.rows), version)
    return (
        scene_lookup.restrict(candidates_df, table.home.column)
        if scene_lookup.fits
        else candidates_df
    )


def _get_hidden_versions_table(table: Table) -> Table:
    """Return the side table of versions not recorded in `table` itself: tombstones and no-op updates."""
    partitioning = (
        Partitioning("home", table.home.sql) if table.home else table.partitioning
    )
    return Table(
        table.spark, f"{table.path}/unseen/{table.current().base}", partitioning
    )


def _resolve_version_conflicts(
    joined_df: DataFrame, hidden_versions: Table, keys_df: DataFrame, version_col: str
) -> DataFrame:
    """Suppress stale changes, and flag the versions that must be saved to the hidden versions table."""
    max_version_expr = f"before.{version_col}"
    if hidden_versions.exists():
        max_hidden_df = (
            find_matching_rows(hidden_versions, keys_df)
            .groupBy(keys_df.columns)
            .agg(*to_aliased_columns(noted=f"max({version_col})"))
        )
        joined_df = joined_df.join(max_hidden_df, keys_df.columns, "left")
        max_version_expr = f"greatest({max_version_expr}, noted)"
    joined_df = derive_columns(
        joined_df,
        counts=f"is_deletion OR ({version_col} <= {max_version_expr}) IS NOT TRUE",
    )
    return derive_columns(
        joined_df,
        is_unseen=f"counts AND {version_col} IS NOT NULL AND is_deletion = is_change",
        is_change="counts AND is_change",
        **{version_col: f"greatest({version_col}, {max_version_expr})"},
    )
