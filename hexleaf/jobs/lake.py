"""Storage locations and partitioning for every table in the lake."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from hexleaf.config import DEFAULT_SETTINGS, MANUAL_RUN_ID, Settings
from hexleaf.functions.keys import scene_month
from hexleaf.jobs.increments import PendingKeys
from hexleaf.operators.silver import MONTH_EXPR
from hexleaf.scratch import new_scratch_path
from hexleaf.sources.block_store import BlockStore
from hexleaf.sources.run_log import LOG_MONTH_EXPR, RunLog
from hexleaf.sources.tables import KeyPartitionHint, Partitioning, Table

# Partitioning follows the write pattern: a daily load touches one month, and a new tile touches one shard.
BY_MONTH = Partitioning("year_month", MONTH_EXPR)
BY_TILE_SHARD = Partitioning("tile_shard", "string(pmod(hash(tile), 16))")
BY_SCENE_MONTH = Partitioning("scene_month", scene_month("scene_id"))

# A scene's measurements are stored in the month encoded in its ID, unless they were loaded under another date.
_SCENE_MONTH_LOCATOR = KeyPartitionHint("scene_id", scene_month("scene_id", "-"))
_MODEL_PARTITIONS = {
    "stg_scenes": BY_SCENE_MONTH,
    "dim_scene": BY_SCENE_MONTH,
    "cell_year_composite": Partitioning("year", "string(year)"),
    "ops_stage_runs": Partitioning("log_month", LOG_MONTH_EXPR),
}


@dataclass(frozen=True)
class Lake:
    """Provides access to the tables under a root directory for a single run."""

    spark: SparkSession
    root: str
    settings: Settings = DEFAULT_SETTINGS
    run_id: str = MANUAL_RUN_ID

    @classmethod
    def scratch(
        cls, spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
    ) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"), settings)

    def table(
        self, name: str, partitioning: Partitioning | None = None, *sort_by: str
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", partitioning, sort_by)

    @property
    def log(self) -> RunLog:
        return RunLog(self.spark, f"{self.root}/run_log", self.run_id)

    @property
    def manifest(self) -> Table:
        return self.table("manifest", BY_SCENE_MONTH)

    @property
    def bronze(self) -> BlockStore:
        """Ingested raster bands, aligned to their tile's pixel grid."""
        return BlockStore(self.spark, f"{self.root}/bronze", self.settings.block_size)

    @property
    def staging(self) -> Table:
        return self.table("staging")

    @property
    def silver(self) -> Table:
        return replace(self.table("silver", BY_MONTH), home=_SCENE_MONTH_LOCATOR)

    @property
    def fact_backlog(self) -> PendingKeys:
        """Keys that have changed in silver since the fact table was last fully in sync with it."""
        return PendingKeys(
            self.table("backlog/fact"), "scene_id string, cell_idx bigint"
        )

    @property
    def composite_backlog(self) -> PendingKeys:
        """Rows from `star.get_changed_observations` that have not yet been applied to the composites."""
        columns = "scene_id string, cell_idx bigint, year int, was_clear boolean, is_clear boolean, month int"
        return PendingKeys(self.table("backlog/composites"), columns)

    @property
    def check_report(self) -> Table:
        return self.table("check_report")

    def grid(self, part: str) -> Table:
        """Return one of the grid tables: cells, zones or neighbours."""
        return self.table(f"grid/{part}", BY_TILE_SHARD, "tile")

    def quarantine(self, name: str) -> Table:
        return self.table(f"quarantine/{name}")

    def model(self, name: str) -> Table:
        """Return a warehouse table. `stg_measurements` is an alias for silver, which is already in staged form."""
        if name == "stg_measurements":
            return self.silver
        if name == "fact_measurement":
            return replace(
                self.table(f"warehouse/{name}", BY_MONTH), home=_SCENE_MONTH_LOCATOR
            )
        return self.table(f"warehouse/{name}", _MODEL_PARTITIONS.get(name))

    def together(self, *jobs: Callable[[], object]) -> list:
        """Run independent jobs concurrently so that small jobs do not leave the cluster idle."""
        with ThreadPoolExecutor(len(jobs)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(job)) for job in jobs
            ]
            return [future.result() for future in futures]
