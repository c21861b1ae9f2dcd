"""Helpers for using Spark SQL expression strings with the DataFrame API."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: str | int | float | date | None) -> str:
    """Format a Python value as a SQL literal. Floats are typed as doubles, since a bare `0.1` parses as a decimal."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        case float():
            return f"({float(value)!r}D)"
        case datetime():
            return f"TIMESTAMP_LTZ'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for {value!r}")


def array_literal(values: Iterable) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, allowed_values: Iterable) -> str:
    in_list = ", ".join(map(literal, allowed_values))
    return f"({value} IN ({in_list}))" if in_list else "false"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for `agg` or `select`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def derive_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns.

    An expression may reference new columns defined before it. Names that start with an underscore are
    temporary columns: they are computed once per row and dropped from the result.
    """
    result_df = _with_columns(df, expressions)
    temp_columns = [name for name in expressions if name.startswith("_")]
    return result_df.drop(*temp_columns) if temp_columns else result_df


def derive_columns_with_barrier(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Like `derive_columns`, with an optimizer barrier for long chains that reuse earlier expressions many times.

    To push down a later filter or join key, Spark would inline the whole chain into one exponentially large
    expression. Passing the results through a single-row generator prevents that while preserving code generation.
    """
    output_columns = ", ".join(name for name in expressions if not name.startswith("_"))
    barrier_expr = f"inline(array(struct({output_columns})))"
    return _with_columns(df, expressions).selectExpr(
        f"* EXCEPT ({', '.join(expressions)})", barrier_expr
    )


def _with_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Add or replace columns like `withColumns`, but with far fewer JVM calls."""
    aliased_exprs = {name: f"{sql} AS `{name}`" for name, sql in expressions.items()}
    if aliased_exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased_exprs.values())
    return df.selectExpr(
        *({name: f"`{name}`" for name in df.columns} | aliased_exprs).values()
    )
