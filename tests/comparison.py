"""Helpers for comparing Spark results with expected tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hexleaf.sources.inputs import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (_sort_rows(data) for data in (actual, expected))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_close = pc.fill_null(
                pc.less_equal(pc.abs(pc.subtract(left, right)), tolerance), False
            )
            matches = pc.or_(
                is_close, pc.and_(left.is_null(), right.is_null())
            ).to_numpy()
        else:
            matches = (
                [True]
                if left.equals(right)
                else [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        for row_idx in np.flatnonzero(np.logical_not(matches))[:1]:
            actual_row, expected_row = (
                table.slice(row_idx, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sortable_cols = [
        column for column in table.schema if not pa.types.is_nested(column.type)
    ]
    sort_keys = sorted(
        sortable_cols, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_keys])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalise_type(data_type.value_type)}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(column.name, normalise_type(column.type)) for column in table.schema]
