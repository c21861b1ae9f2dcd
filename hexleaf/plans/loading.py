"""Queries that ingest, measure and load scenes. Each runs on a scratch lake built from the input tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import DEFAULT_SETTINGS, Interval, Settings
from hexleaf.functions.expressions import to_aliased_columns, is_in
from hexleaf.functions.spectral import BANDS
from hexleaf.jobs import daily, grid, ingest, onboarding, silver, warehouse
from hexleaf.jobs.catalog import refresh_manifest
from hexleaf.jobs.lake import Lake
from hexleaf.operators.catalog import ALL_SCENES, SceneSelection
from hexleaf.operators.change import build_land_report
from hexleaf.operators.inspection import compute_pixel_checksums
from hexleaf.operators.joins import estimate_num_partitions
from hexleaf.operators.silver import with_cell_totals, get_current_silver
from hexleaf.plans.views import Views
from hexleaf.sources.inputs import InputTables

# The default catch-up interval, and the number of the last daily load before it.
CATCH_UP = Interval(date(2026, 9, 1), date(2026, 10, 1))
BASE_LOAD = 607


def daily_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    interval: Interval = CATCH_UP,
) -> DataFrame:
    """Run the daily pipeline for `interval`, from catalog refresh to warehouse checks, and return the fact table."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark, settings)
    daily.bootstrap_lake(lake, inputs)
    daily.run_interval(
        lake, daily.Feeds.from_inputs(inputs, inputs.read("stage_log")), interval
    )
    return lake.model("fact_measurement").read()


def backfill_to_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill all available imagery, run a full refresh of the warehouse, and return the change table."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark, settings)
    daily.bootstrap_lake(lake, inputs, with_fact=False)
    return daily.backfill(lake, daily.Feeds.from_inputs(inputs))


def global_grid_change(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    water_scenes: Collection[str] = (),
) -> DataFrame:
    """Ingest all imagery, measure it on a new H3 grid for each tile, and report each land cell's change by H3 id."""
    views = Views(spark, data_dir, settings)
    lake = Lake.scratch(spark, settings)
    ingest.bootstrap_bronze(lake, views.read("bronze_blocks"))
    provider = ingest.make_table_provider(views.read("source_blocks"))
    options = grid.GridOptions(h3=True, water_scenes=water_scenes)
    onboarding.run_with_generated_grid(
        lake, views.items, views.georefs, provider, options
    )
    models = (
        lake.model(name).read()
        for name in ("dim_region", "cell_year_composite", "vegetation_change")
    )
    return build_land_report(*models, settings).drop("cell_idx")


def tile_onboarding(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    water_scenes: Collection[str] = (),
) -> DataFrame:
    """Onboard tiles without grid cells into an existing lake, and return silver totals for every cell, old or new."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark, settings)
    feeds = daily.Feeds.from_inputs(inputs)
    lake.together(
        lambda: daily.bootstrap_lake(lake, inputs, with_fact=False),
        lambda: grid.import_grid(lake, feeds.grid),
    )
    options = grid.GridOptions(water_scenes=water_scenes)
    new_tiles = onboarding.onboard_tiles(
        lake, feeds.items, feeds.georefs, feeds.provider, options
    )
    cells = (
        lake.grid("cells")
        .read()
        .join(new_tiles.selectExpr("tile", "true AS is_new"), "tile", "left")
    )
    totals = with_cell_totals(cells.fillna(False, "is_new"), lake.silver.read())
    return totals.select(
        "tile",
        "zone_no",
        "cell_idx",
        "is_new",
        "pixels_in_tile",
        "water_pct",
        *totals.columns[-3:],
    )


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    selection: SceneSelection = ALL_SCENES,
) -> DataFrame:
    """Ingest missing bands into bronze, and report each scene's ingest outcome and resulting pixel checksums."""
    views = Views(spark, data_dir, settings)
    lake = Lake.scratch(spark, settings)
    lake.together(
        lambda: refresh_manifest(lake, views.items, views.georefs),
        lambda: ingest.bootstrap_bronze(lake, views.read("bronze_blocks")),
    )
    report = ingest.ingest(
        lake, ingest.make_table_provider(views.read("source_blocks")), selection
    )
    checksums = compute_pixel_checksums(
        lake.bronze.read().filter(is_in("band", BANDS)), "scene_id"
    )
    return report.join(checksums, "scene_id", "left").fillna(0)


def silver_compute(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    selection: SceneSelection = ALL_SCENES,
) -> DataFrame:
    """Stage the cloud-masked vegetation and water indices of every complete scene, per cell."""
    views = Views(spark, data_dir, settings)
    lake = Lake.scratch(spark, settings)
    staged = silver.stage_scenes(
        lake, views.manifest, views.rasters, views.zones, views.cells, selection
    )
    return staged.drop("load_no")


def silver_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    base_load: int = BASE_LOAD,
) -> DataFrame:
    """Create silver from the loads up to `base_load`, merge the later loads into it, and return the table."""
    loads = Views(spark, data_dir, settings).loads
    lake = Lake.scratch(spark, settings)
    lake.together(
        lambda: silver.bootstrap_silver(
            lake, loads.filter(f"load_no <= {base_load:d}")
        ),
        lambda: silver.stage_loads(lake, loads.filter(f"load_no > {base_load:d}")),
    )
    silver.merge_staged(lake)
    return lake.silver.read().drop("load_no")


def silver_rebuild(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild silver from all ingested scenes, and compare the previous and new table versions by month."""
    views = Views(spark, data_dir, settings)
    lake = Lake.scratch(spark, settings)
    lake.together(
        lambda: silver.bootstrap_silver(lake, views.loads),
        lambda: silver.stage_scenes(
            lake, views.manifest, views.rasters, views.zones, views.cells
        ),
    )
    previous_version = lake.silver.version().number
    after = silver.replace_with_staged(lake).selectExpr("'after' AS table_state", "*")
    before = lake.silver.read(version=previous_version).selectExpr(
        "'before' AS table_state", "*"
    )
    monthly_groups = before.unionByName(after).groupBy("table_state", "year_month")
    return monthly_groups.agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_scenes="count(DISTINCT scene_id)",
            n_fact_rows="count_if(valid_count > 0)",
            valid_pixels="sum(valid_count)",
            ndvi_avg="avg(ndvi_mean)",
        )
    )


def fact_incremental(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    base_load: int = BASE_LOAD,
) -> DataFrame:
    """Build the fact table as of `base_load`, update it from current silver with the lookback window, and return it."""
    return updated_fact(
        Lake.scratch(spark, settings), Views(spark, data_dir, settings), base_load
    )


def updated_fact(lake: Lake, views: Views, base_load: int = BASE_LOAD) -> DataFrame:
    """Run the steps of `fact_incremental` on the given lake and views, so the caller can reuse `views.silver`."""
    initial_loads = views.loads.filter(f"load_no <= {base_load:d}")
    warehouse.update_fact(
        lake,
        get_current_silver(initial_loads),
        full_refresh=True,
        rebalance=estimate_num_partitions(initial_loads) == 1,
    )
    return warehouse.update_fact(lake, views.silver)
