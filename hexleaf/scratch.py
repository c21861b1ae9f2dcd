"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hexleaf.files import Folder

Stage = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session in a single process may fall back on a temporary folder, which is removed when the process ends.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="hexleaf-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_library_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it is computed only once when several branches of a plan use it."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_dir(spark))
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet and read it back, for results that the caller reuses.

    Unlike `checkpoint_dataframe`, this gives downstream reads column pruning and accurate size statistics.
    """
    return _write_and_reload(
        df, df.sparkSession, new_scratch_path(df.sparkSession, "staged")
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a job-scoped `stage_as_parquet` whose staging directory is removed when the context exits."""
    with Folder(spark, _get_library_dir(spark)).temporary_subfolder() as staging_dir:
        yield lambda df: _write_and_reload(df, spark, f"{staging_dir}/{uuid4().hex}")


def _write_and_reload(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_library_dir(spark: SparkSession) -> str:
    return f"{get_scratch_dir(spark).rstrip('/')}/hexleaf"
