"""Joins that stay parallel when the data is skewed towards one tile or scene."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.counters import WriteMetrics
from hexleaf.scratch import checkpoint_dataframe
from hexleaf.session import short_scans, short_shuffles

BROADCAST_LIMIT_CONFIG_KEY = "spark.hexleaf.broadcastLimitBytes"
ROWS_PER_TASK_CONFIG_KEY = "spark.hexleaf.rowsPerTask"
_DEFAULT_BROADCAST_LIMIT = 128 * 2**20
_DEFAULT_ROWS_PER_TASK = 500_000
_BYTES_PER_FIELD = 24
_NUM_SALT_BUCKETS = 64
_MAX_SALTED_KEYS = 1000
_BLOCK_POSITION_COLUMNS = ("block_row", "block_col")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_rows_per_task(rows: DataFrame) -> int:
    """Return the target number of measurement rows for one task to sort or hash."""
    return int(
        rows.sparkSession.conf.get(
            ROWS_PER_TASK_CONFIG_KEY, str(_DEFAULT_ROWS_PER_TASK)
        )
    )


def estimate_num_partitions(rows: DataFrame, copies: int = 1) -> int:
    """Estimate the partitions needed to fit `rows`, replicated `copies` times, in memory: one, or at least one per core.

    This runs a count, which is cheap for materialised data. File size is not a reliable estimate.
    """
    num_partitions = -(-rows.select().count() * copies // get_rows_per_task(rows))
    return (
        1
        if num_partitions <= 1
        else max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism)
    )


@contextmanager
def bounded_tasks(rows: DataFrame, copies: int = 1) -> Iterator[None]:
    """Scale scan and shuffle parallelism with the row count inside this context, to keep task size bounded.

    With the session's fixed partition count, every sort and join spills on large enough input. DataFrames that are
    evaluated after the context exits are not affected.
    """
    if (num_partitions := estimate_num_partitions(rows, copies)) == 1:
        yield
        return
    with short_scans(rows.sparkSession), short_shuffles(
        rows.sparkSession, num_partitions
    ):
        yield


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small rows across all tasks before an expensive fan-out.

    The partition count is explicit because adaptive query execution would otherwise coalesce the small input
    into a single partition.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    Spark estimates the size of generated rows from their source table, even after a checkpoint. It would treat
    millions of cells as no larger than their tile list, and collect them on the driver for a broadcast.
    """
    return rows.hint("merge")


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted: `rows` is split by a hash of `salt_by`, and `other` is replicated for each salt.

    The keys of `rows` are counted first. Outside the top thousand, no key holds a thousandth of the rows, so the rest
    are left unsalted and their matches are shuffled only once.

    Neither side is broadcast. Spark would estimate from file size, and rasters compress a hundredfold on disk.
    """
    key_counts = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("key_rows"))
        .filter(f"key_rows > {_NUM_SALT_BUCKETS}")
    )
    hot_keys = F.broadcast(
        checkpoint_dataframe(
            key_counts.orderBy(F.desc("key_rows")).limit(_MAX_SALTED_KEYS)
        )
    )
    num_salts = f"if(key_rows IS NULL, 1, {_NUM_SALT_BUCKETS})"

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(hot_keys, list(keys), "left").selectExpr(
            "* EXCEPT (key_rows)", f"{salt_expr} AS salt"
        )

    salted = with_salt(rows, f"pmod(hash({', '.join(salt_by)}), {num_salts})")
    replicated = with_salt(other, f"explode(sequence(0, {num_salts} - 1))")
    # Spark pushes semi and anti joins below the repartition, which would then add a second shuffle.
    if how not in ("left_semi", "left_anti"):
        salted = repartition_for_fanout(salted, *keys, "salt")
    return salted.join(force_shuffle_join(replicated), [*keys, "salt"], how).drop(
        "salt"
    )


class LookupTable:
    """A narrow table, such as a list of scenes to process, that is joined to a large one, such as raster blocks.

    It is checkpointed once and its size is estimated. Within the broadcast limit it is broadcast, which avoids
    shuffling pixel data; above the limit the join is salted.
    """

    def __init__(self, rows: DataFrame, /, **aggregates: str) -> None:
        """Checkpoint `rows`, computing any extra `aggregates` in the same job and storing them in `self.figures`."""
        metrics = WriteMetrics(
            n_rows="count(*)",
            n_bytes=f"coalesce(sum({row_size_sql(rows)}), 0)",
            **aggregates,
        )
        self.rows = checkpoint_dataframe(metrics.watch(rows))
        self.figures = metrics.read()
        self.count, self.bytes = self.figures.pop("n_rows"), self.figures.pop("n_bytes")
        self.fits = self.bytes <= _get_broadcast_limit(rows)

    def attach(
        self,
        rows: DataFrame,
        *keys: str,
        salt_by: Sequence[str] = _BLOCK_POSITION_COLUMNS,
        how: str = "inner",
    ) -> DataFrame:
        """Join this table's columns onto `rows`, using an inner join or any kind of left join."""
        return self._join(rows, self.rows, keys, salt_by, how)

    def restrict(
        self,
        rows: DataFrame,
        *keys: str,
        salt_by: Sequence[str] = _BLOCK_POSITION_COLUMNS,
    ) -> DataFrame:
        """Filter `rows` to those with a matching key in this table (left semi join)."""
        return self._join(rows, self.rows.selectExpr(*keys), keys, salt_by, "left_semi")

    def _join(
        self,
        rows: DataFrame,
        other: DataFrame,
        keys: Sequence[str],
        salt_by: Sequence[str],
        how: str,
    ) -> DataFrame:
        if self.fits:
            return rows.join(F.broadcast(other), list(keys), how)
        return salted_join(rows, other.distinct(), keys, salt_by, how)


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast `rows` if it is within the limit. For joins on unique keys, which need no salting when shuffled."""
    return F.broadcast(rows) if size_bytes <= _get_broadcast_limit(rows) else rows


def _get_broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_CONFIG_KEY, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )


def row_size_sql(rows: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in a hash table, in bytes."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(rows.columns)}L"]
    for name, dtype in rows.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(
                f"{4 if dtype == 'array<int>' else 2 * _BYTES_PER_FIELD}L * coalesce(array_size({name}), 0)"
            )
    return " + ".join(size_exprs)
