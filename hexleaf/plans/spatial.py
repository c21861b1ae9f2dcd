"""Queries on grids, coordinates and user-supplied polygons."""

from pyspark.sql import DataFrame, SparkSession

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.jobs.grid import GridOptions, build_grid
from hexleaf.jobs.lake import BY_TILE_SHARD, Lake
from hexleaf.operators import global_grid, grid, patches, polygons, scanline, zonal
from hexleaf.plans.views import Views


def grid_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and write a hexagonal grid for every tile, and return its cells with pixel counts and water percentages."""
    views = Views(spark, data_dir, settings)
    cells = build_grid(
        Lake.scratch(spark, settings), views.georefs, views.manifest, views.rasters
    )
    return cells.drop("cell_idx", "boundary")


def global_hex_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the H3 cells that cover each tile, with their global ids, centres, areas, boundaries and neighbours."""
    return global_grid.covering_cells(
        Views(spark, data_dir, settings).georefs, settings
    )


def global_grid_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and write an H3 grid for every tile, and return its cells with pixel counts and water percentages."""
    views = Views(spark, data_dir, settings)
    cells = build_grid(
        Lake.scratch(spark, settings),
        views.georefs,
        views.manifest,
        views.rasters,
        GridOptions(h3=True),
    )
    return cells.drop("cell_idx", "boundary")


def cell_neighbours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the pairs of adjacent cells, in both directions."""
    return (
        Lake.scratch(spark, settings)
        .model("stg_neighbours")
        .replace(Views(spark, data_dir, settings).neighbours)
    )


def grid_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each tile's stored grid: cell count, assigned pixel count and cell size distribution."""
    views = Views(spark, data_dir, settings)
    return grid.grid_summary(views.georefs, views.zones, views.cells, views.regions)


def pixel_lonlat(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the projected coordinates, longitude and latitude of every pixel in every tile."""
    return grid.compute_pixel_coordinates(
        Views(spark, data_dir, settings).georefs, settings.block_size
    )


def polygon_geometry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each user-supplied polygon and compute its geometry metrics in its tile's projection."""
    views = Views(spark, data_dir, settings)
    return polygons.compute_polygon_geometry(views.read("area_polygons"), views.georefs)


def rasterize_polygons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the polygons as a zone raster per tile and return its pixels. Later polygons take priority in overlaps."""
    views = Views(spark, data_dir, settings)
    size = settings.block_size
    zone_table = Lake.scratch(spark, settings).table(
        "polygon_zones", BY_TILE_SHARD, "tile"
    )
    blocks = zone_table.replace(
        scanline.rasterize_spans(_compute_polygon_spans(views), views.georefs, size)
    )
    return blocks.selectExpr("*", "posexplode(pixels) AS (i, polygon_id)").selectExpr(
        "tile",
        f"{size} * block_row + int(i div width) AS pixel_row",
        f"{size} * block_col + i % width AS pixel_col",
        "polygon_id",
        "depths[i] AS n_polygons",
    )


def polygon_zonal_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute cloud-masked zonal NDVI statistics for each user-supplied polygon in every complete scene of its tile."""
    views = Views(spark, data_dir, settings)
    scenes = zonal.build_scene_lookup(
        zonal.filter_complete_scenes(views.manifest, views.rasters)
    )
    return zonal.measure_areas(scenes, views.rasters, _compute_polygon_spans(views))


def area_loss_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the vegetation loss within each area of interest."""
    views = Views(spark, data_dir, settings)
    return polygons.area_loss_report(
        views.read("area_polygons"), views.changes, views.cells
    )


def loss_patches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find connected patches of cells that lost vegetation, with their size and severity."""
    views = Views(spark, data_dir, settings)
    return patches.loss_patches(views.changes, views.cells)


def conversion_distance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find each land cell's nearest converted cell and the hop distance to it over land."""
    views = Views(spark, data_dir, settings)
    return patches.conversion_distance(views.changes, views.cells, views.regions)


def _compute_polygon_spans(views: Views) -> DataFrame:
    edges = polygons.project_edges(
        polygons.filter_valid_polygons(views.read("area_polygons")), views.georefs
    )
    return scanline.compute_covered_spans(edges, views.settings.block_size)
