"""Skew-resistant joins, aggregates and row numbering for corpora in which one group holds many of the rows.

Each operation salts a group by a hash of its rows, with one salt bucket per shuffle partition. At most one row per
bucket is ever shuffled together with the rest of its group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.operators.joins import BROADCAST_LIMIT_CONFIG_KEY, get_shuffle_partitions
from hexleaf.operators.ordering import with_running_totals

_DEFAULT_BROADCAST_LIMIT = 32 * 2**20
_BYTES_PER_ROW = 64


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized table that will be joined to large rows such as texts.

    The table is broadcast if its measured size is within `spark.hexleaf.broadcastLimitBytes` (here 32 MB by default),
    which avoids shuffling the texts. Otherwise it gets a shuffle hash join hint, so the texts are shuffled but not
    sorted.
    """
    (size,) = materialized_df.selectExpr(
        f"coalesce(sum({_BYTES_PER_ROW} + octet_length(to_json(struct(*)))), 0)"
    ).first()
    limit = materialized_df.sparkSession.conf.get(
        BROADCAST_LIMIT_CONFIG_KEY, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return (
        F.broadcast(materialized_df)
        if size <= int(limit)
        else materialized_df.hint("shuffle_hash")
    )


def exclude_doc_ids(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is null or not in the materialized `excluded_df`, preserving column order."""
    return docs_df.join(
        broadcast_if_small(excluded_df.select("doc_id")), "doc_id", "left_anti"
    ).select(*map(quoted, docs_df.columns))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, replicating lookup rows only to the salt buckets that need them. `df` is read twice."""
    salted_df = _with_salt(df, salt_by)
    replicated_df = (
        salted_df.select(join_key, "row_lane").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "row_lane"], how).drop("row_lane")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, /, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add group-level aggregates to every row, each specified as ("min", "max" or "sum", expression).

    `df` is read twice. Keys must not be null.
    """
    salted_df = _with_salt(df, salt_by)
    salted_keys = [*keys, "row_lane"]
    partial_df = salted_df.groupBy(*salted_keys).agg(
        *to_aliased_columns(
            **{name: f"{func}({sql})" for name, (func, sql) in aggregates.items()}
        )
    )
    window_exprs = (
        f"{func}({name}) OVER (PARTITION BY {', '.join(keys)}) AS {name}"
        for name, (func, _) in aggregates.items()
    )
    return salted_df.join(
        partial_df.selectExpr(*salted_keys, *window_exprs), salted_keys
    ).drop("row_lane")


def with_group_row_number(
    df: DataFrame, key: str, id_cols: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each key consecutively from 0, in a pseudorandom order determined by `id_cols`.

    `df` is read twice. The key must not be null.
    """
    bucket_width = 2**52 // get_shuffle_partitions(df) + 1
    hashed_df = derive_columns(
        df, draw=f"shiftrightunsigned(xxhash64({', '.join(id_cols)}), 12)"
    )
    numbered_df = with_running_totals(
        hashed_df, [key], f"draw DIV {bucket_width}", ["draw", *id_cols], seen="1"
    )
    return numbered_df.selectExpr(*df.columns, f"seen - 1 AS {name}")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return derive_columns(
        df, row_lane=f"pmod(xxhash64({salt_by}), {get_shuffle_partitions(df)})"
    )
