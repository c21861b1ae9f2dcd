"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if a job fails midway. Instead, every write goes to a new directory and is
committed by adding a small version file that lists the directories making up the table:

    <table>/data/write=<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/<number>.json

Readers see the previous version until that file exists. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hexleaf.counters import WriteMetrics
from hexleaf.files import Folder, SequentialJsonFiles
from hexleaf.functions.expressions import derive_columns, literal
from hexleaf.session import short_scans

# A row can hold megabytes of pixels, so the writer must check its buffer size sooner than the default 100 rows.
WRITE_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "4"}

_UNPARTITIONED = ""


class Partitioning(NamedTuple):
    """A partition column and the SQL expression that derives it. Values must be plain, low-cardinality strings."""

    column: str
    sql: str


class KeyPartitionHint(NamedTuple):
    """A key column and a SQL expression that maps the key alone to the partition holding nearly all of its rows."""

    column: str
    sql: str


class SchemaMismatchError(ValueError):
    """Raised when the incoming schema is incompatible with the target table's schema."""


class TableVersion(NamedTuple):
    """A table snapshot. `base` is the version of the last full overwrite, and `note` is custom commit metadata."""

    number: int
    base: int
    schema: StructType
    folders: dict[str, list[str]]
    note: dict

    def folders_of(self, partitions: Collection[str] | None = None) -> set[str]:
        selected = self.folders if partitions is None else partitions
        return {folder for value in selected for folder in self.folders.get(value, ())}


_EMPTY_VERSION = TableVersion(-1, 0, StructType(), {}, {})


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table.

    If the key does not determine the partition, `home` gives each key's expected partition, and an outlier index
    tracks the keys that have rows in other partitions.
    """

    spark: SparkSession
    path: str
    partitioning: Partitioning | None = None
    sort_by: Sequence[str] = ()
    home: KeyPartitionHint | None = None

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def partition_sql(self) -> str:
        return self.partitioning.sql if self.partitioning else literal(_UNPARTITIONED)

    def exists(self) -> bool:
        return self._versions.has(0)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the current version by default."""
        if number is None and (current := self.current()).number >= 0:
            return current
        if number is None or not self._versions.has(number):
            raise FileNotFoundError(f"{self.path} has no version {number or 0}")
        return self._stored(number)

    def current(self) -> TableVersion:
        """Return the current version, or version -1 with an empty schema before the first write."""
        count = self._versions.count()
        return self._stored(count - 1) if count else _EMPTY_VERSION

    def note(self) -> dict:
        return self.current().note

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, by default the current version. Later writes do not affect the result."""
        snapshot = self.version(version)
        return self._scan(snapshot.schema, snapshot.folders_of(partitions))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of `df` would be written to."""
        return (
            _collect_distinct(df.selectExpr(self.partition_sql))
            if self.partitioning
            else [_UNPARTITIONED]
        )

    def partitions_holding(self, keys_df: DataFrame) -> list[str]:
        """Return the partitions that may contain rows with the given keys."""
        if not self.home:
            return self.partitions_of(keys_df)
        partitions_df = keys_df.selectExpr(f"{self.home.sql} AS place")
        index_path = self._strays(self.version().base)
        if Folder(self.spark, index_path).exists():
            lookup_df = keys_df.select(self.home.column).distinct()
            index_df = self.spark.read.schema(
                StructType([*lookup_df.schema]).add("place", "string")
            ).parquet(index_path)
            partitions_df = partitions_df.union(
                index_df.join(lookup_df, self.home.column, "left_semi").select("place")
            )
        return _collect_distinct(partitions_df)

    def widened(
        self, incoming_schema: StructType, allow_new_columns: bool = True
    ) -> StructType:
        """Return the table schema with any new columns appended.

        Type conflicts raise here because Parquet would accept them on write and only fail on read.
        """
        stored_schema = self.current().schema
        stored_types = {
            column.name.lower(): column.dataType.simpleString()
            for column in stored_schema
        }
        new_columns = []
        for column in incoming_schema:
            stored_type = stored_types.get(column.name.lower())
            incoming_type = column.dataType.simpleString()
            if stored_type is None and stored_types and not allow_new_columns:
                raise SchemaMismatchError(f"column {column.name} is not in the table")
            if stored_type is None:
                new_columns.append(column)
            elif stored_type != incoming_type:
                raise SchemaMismatchError(
                    f"column {column.name} is {stored_type} in the table, not {incoming_type}"
                )
        return StructType([*stored_schema, *new_columns])

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        rebalance: bool = True,
        verify: Callable[[DataFrame], None] | None = None,
        counters: WriteMetrics | None = None,
        note: dict | None = None,
    ) -> DataFrame:
        """Overwrite the given partitions, or by default all rows and the schema, and return the committed table.

        Rows belonging to other partitions are appended. Without `rebalance`, each task writes its rows without a
        shuffle. `verify` is called on the written rows before the commit and can abort it by raising.
        """
        current = self.current()
        schema = df.schema if partitions is None else self.widened(df.schema)
        base = current.number + 1 if partitions is None else current.base
        new_folders = self._write(df, base, rebalance, counters)
        if verify:
            verify(self._scan(schema, new_folders.values()))
        replaced_partitions = current.folders if partitions is None else partitions
        folders = {
            value: paths
            for value, paths in current.folders.items()
            if value not in replaced_partitions
        }
        folders |= {
            value: [*folders.get(value, ()), folder]
            for value, folder in new_folders.items()
        }
        return self._publish(
            current, TableVersion(current.number, base, schema, folders, note or {})
        )

    def append(
        self, df: DataFrame, allow_new_columns: bool = False, note: dict | None = None
    ) -> DataFrame:
        """Append rows without rewriting existing data.

        New columns read as null for existing rows. A schema mismatch raises before anything is written.
        """
        self.widened(df.schema, allow_new_columns)
        return self.replace(df, (), note=note)

    def clear(self, schema: StructType | None = None, note: dict | None = None) -> None:
        """Truncate the table without running a Spark job."""
        current = self.current()
        self._publish(
            current,
            current._replace(
                schema=schema or current.schema, folders={}, note=note or {}
            ),
        )

    @cached_property
    def _versions(self) -> SequentialJsonFiles:
        return SequentialJsonFiles(Folder(self.spark, f"{self.path}/versions"))

    def _stored(self, number: int) -> TableVersion:
        metadata = json.loads(self._versions.read(number))
        return TableVersion(
            number, **metadata | {"schema": StructType.fromJson(metadata["schema"])}
        )

    def _strays(self, base: int) -> str:
        return f"{self.path}/strays/{base}"

    def _write(
        self, df: DataFrame, base: int, rebalance: bool, counters: WriteMetrics | None
    ) -> dict[str, str]:
        """Write to a new directory and return the relative path of each non-empty partition, keyed by its value."""
        folder = f"data/write=w{uuid4().hex}"
        schema = df.schema
        partition_cols = [self.partitioning.column] if self.partitioning else []
        if partition_cols and partition_cols[0] not in df.columns:
            df = derive_columns(df, **{partition_cols[0]: self.partitioning.sql})
        if partition_cols and rebalance:
            # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
            df = df.hint("rebalance", *partition_cols)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        partition_expr = (
            f"string({partition_cols[0]})" if partition_cols else self.partition_sql
        )
        is_outlier = f"{self.home.sql} != {partition_expr}" if self.home else "false"
        metrics = WriteMetrics(
            filled=f"collect_set({partition_expr})",
            with_strays=f"collect_set(if({is_outlier}, {partition_expr}, NULL))",
        )
        df = metrics.watch(counters.watch(df) if counters else df)
        # The writer sorts each task's rows by partition. Without a shuffle, that sort covers the task's entire input.
        with (
            short_scans(self.spark)
            if partition_cols and not rebalance
            else nullcontext()
        ):
            df.write.partitionBy(*partition_cols).options(**WRITE_OPTIONS).parquet(
                f"{self.path}/{folder}"
            )
        partitions, outlier_partitions = metrics.read().values()
        new_folders = {
            value: f"{folder}/{partition_cols[0]}={value}" if partition_cols else folder
            for value in partitions
        }
        if outlier_partitions:
            written_df = self._scan(
                schema, [new_folders[value] for value in outlier_partitions]
            )
            outliers_df = written_df.filter(f"{self.home.sql} != {self.partition_sql}")
            outliers_df = outliers_df.selectExpr(
                self.home.column, f"{self.partition_sql} AS place"
            ).distinct()
            outliers_df.write.parquet(self._strays(base), mode="append")
        return new_folders

    def _publish(self, current: TableVersion, new: TableVersion) -> DataFrame:
        """Commit a new version unless it equals the current one, and return its rows."""
        if new != current:
            metadata = {
                "base": new.base,
                "schema": new.schema.jsonValue(),
                "folders": new.folders,
                "note": new.note,
            }
            self._versions.add(current.number + 1, json.dumps(metadata, sort_keys=True))
        return self._scan(new.schema, new.folders_of())

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(schema.toNullable())
        if not folders:
            return reader.parquet()
        paths = (f"{self.path}/{folder}" for folder in sorted(folders))
        df = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        return df.selectExpr(*(f"`{name}`" for name in schema.names))


def _collect_distinct(df: DataFrame) -> list[str]:
    return [value for (value,) in df.distinct().collect()]
