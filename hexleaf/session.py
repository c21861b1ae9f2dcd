"""A Spark session tuned for tables whose rows are raster blocks."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from hexleaf.config import DEFAULT_SETTINGS, Settings

_PIXELS_PER_BATCH = 2048 * 1024
_SMALL_SCAN_BYTES = 16 * 2**20
_SMALL_SHUFFLE_BYTES = 8 * 2**20
_SHARED_CONF_LOCK = Lock()
_shared_conf_overrides: dict[tuple[SparkSession, str], tuple[ExitStack, list[int]]] = {}


def build_session(
    master: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    options: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a tuned SparkSession. The tuning only affects performance; any session gives the same results."""
    builder = SparkSession.builder.appName("hexleaf").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # A row can hold a whole block, so size the Parquet reader's batches by pixel count.
            "spark.sql.parquet.columnarReaderBatchSize": str(
                min(4096, max(4, _PIXELS_PER_BATCH // settings.block_size**2))
            ),
            # Shuffled pixel data is 40% smaller than with the default codec, at the same speed.
            "spark.io.compression.codec": "zstd",
            # Rasters and measurements compress well, so even a file of a few megabytes is worth splitting across tasks.
            "spark.sql.files.openCostInBytes": "256k",
            # A daily run has hundreds of small stages, so planning and codegen overhead adds up.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Override a session config value and restore it when the context exits."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small input partitions, for jobs whose tasks sort or hash their entire input.

    Measurements are twenty times larger in memory than in Parquet. Contexts may overlap across threads, and the last
    one to exit restores the config.
    """
    with _override_shared_conf(
        spark, "spark.sql.files.maxPartitionBytes", _SMALL_SCAN_BYTES
    ):
        yield


@contextmanager
def short_shuffles(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily use at least `tasks` shuffle partitions, and let AQE coalesce only small ones.

    Unlike a `repartition`, this preserves the partial aggregates and local limits that Spark applies before a shuffle.
    """
    conf_key = "spark.sql.shuffle.partitions"
    with (
        _override_shared_conf(
            spark, conf_key, max(tasks, int(spark.conf.get(conf_key)))
        ),
        _override_shared_conf(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            _SMALL_SHUFFLE_BYTES,
        ),
    ):
        yield


@contextmanager
def _override_shared_conf(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Apply a thread-safe `setting` override. When contexts overlap, the highest active value takes effect."""
    with _SHARED_CONF_LOCK:
        restore_stack, active_values = _shared_conf_overrides.setdefault(
            (spark, name), (ExitStack(), [])
        )
        if not active_values:
            restore_stack.enter_context(setting(spark, name, value))
        active_values.append(value)
        spark.conf.set(name, max(active_values))
    try:
        yield
    finally:
        with _SHARED_CONF_LOCK:
            active_values.remove(value)
            if active_values:
                spark.conf.set(name, max(active_values))
            else:
                del _shared_conf_overrides[spark, name]
                restore_stack.close()
