"""Common DataFrames shared by the queries, derived directly from the input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import Settings
from hexleaf.operators import (
    catalog,
    change,
    commit_log,
    grid,
    runs,
    series,
    silver,
    star,
)
from hexleaf.operators.blocks import BandBlockSource, filter_valid_blocks
from hexleaf.operators.joins import bounded_tasks
from hexleaf.sources.inputs import InputTables


class Views:
    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.read = InputTables(spark, data_dir).read
        self.settings = settings

    @cached_property
    def items(self) -> DataFrame:
        return self.read("catalog_items")

    @cached_property
    def georefs(self) -> DataFrame:
        return self.read("tile_georefs")

    @cached_property
    def cells(self) -> DataFrame:
        return self.read("grid_cells")

    @cached_property
    def loads(self) -> DataFrame:
        return self.read("measurement_loads")

    @cached_property
    def source(self) -> DataFrame:
        return filter_valid_blocks(self.read("source_blocks"), self.settings.block_size)

    @cached_property
    def bronze(self) -> DataFrame:
        return filter_valid_blocks(self.read("bronze_blocks"), self.settings.block_size)

    @cached_property
    def rasters(self) -> BandBlockSource:
        return BandBlockSource(self.bronze)

    @cached_property
    def zones(self) -> DataFrame:
        return filter_valid_blocks(self.read("zone_blocks"), self.settings.block_size)

    @cached_property
    def manifest(self) -> DataFrame:
        return catalog.build_manifest(self.items, self.georefs, self.settings)

    @cached_property
    def regions(self) -> DataFrame:
        return star.dim_region(self.cells, self.settings)

    @cached_property
    def neighbours(self) -> DataFrame:
        return grid.find_cell_neighbours(self.cells)

    @cached_property
    def silver(self) -> DataFrame:
        return silver.get_current_silver(self.loads)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_measurement(self.silver)

    @cached_property
    def lean_silver(self) -> DataFrame:
        """Silver without `tile`, its only non-key string column, so Spark can deduplicate without a sort."""
        return silver.get_current_silver(self.loads.drop("tile"))

    @cached_property
    def lean_fact(self) -> DataFrame:
        return star.fact_measurement(self.lean_silver)

    @cached_property
    def scenes(self) -> DataFrame:
        return star.dim_scene(
            star.stg_scenes(self.manifest), self.lean_silver, self.settings
        )

    @cached_property
    def observations(self) -> DataFrame:
        return star.get_clear_observations_from_loads(self.loads, self.settings)

    @cached_property
    def composite(self) -> DataFrame:
        with bounded_tasks(self.loads):
            return change.cell_year_composite(self.observations, self.regions)

    @cached_property
    def changes(self) -> DataFrame:
        return change.label_changes(
            self.composite, self.regions, self.neighbours, self.settings
        )

    @cached_property
    def points(self) -> DataFrame:
        return series.aggregate_daily_points(self.observations, self.regions)

    @cached_property
    def runs(self) -> DataFrame:
        return runs.parse_stage_runs(self.read("stage_log"))

    @cached_property
    def actions(self) -> DataFrame:
        return commit_log.parse_actions(self.read("commit_log"))
