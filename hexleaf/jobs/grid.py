"""Build the cell grid for each tile. A grid is built once and shared by all scenes of the tile.

A build overwrites the existing grid of the given tiles and leaves other tiles unchanged. A new cell id combines
the tile number and the zone number, and never collides with an id that is in use.
"""

from collections.abc import Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from hexleaf.jobs.lake import Lake
from hexleaf.jobs.merging import replace_groups
from hexleaf.operators import global_grid, grid
from hexleaf.operators.blocks import RasterSource, filter_valid_blocks
from hexleaf.operators.joins import LookupTable
from hexleaf.operators.ordering import with_running_totals
from hexleaf.operators.polygons import project_edges
from hexleaf.scratch import checkpoint_dataframe
from hexleaf.sources.inputs import InputTables

_ZONE_BITS = 32
# Ids at or above this value are never allocated, so external ids in that range can be ignored during allocation.
_EXTERNAL_ID_THRESHOLD = 2**62


class Grid(NamedTuple):
    """Grid data for the measurement and model stages: cells with a `cell_idx`, zone blocks and neighbour pairs."""

    cells: DataFrame
    zones: DataFrame
    neighbours: DataFrame


class GridOptions(NamedTuple):
    """Grid build options. `h3` uses H3 cells, whose ids match across tiles and datasets, instead of planar hexagons.

    A tile's water percentage comes from its scene in `water_scenes`, falling back to its most complete scene.
    `delivered` is an external grid that is used alongside the lake's own.
    """

    h3: bool = False
    water_scenes: Collection[str] = ()
    delivered: Grid | None = None


class TileInUseError(ValueError):
    """Raised when rebuilding a tile's cells would orphan existing measurements."""


def rebuild_grid(
    lake: Lake, georefs: DataFrame, options: GridOptions = GridOptions()
) -> DataFrame:
    """Run `build_grid` on the lake's own scenes. Raises `TileInUseError` if silver has rows for any of the tiles."""
    if lake.silver.exists():
        used_tiles = (
            lake.silver.read()
            .select("tile")
            .distinct()
            .join(georefs, "tile", "left_semi")
        )
        if examples := [row.tile for row in used_tiles.orderBy("tile").take(3)]:
            raise TileInUseError(
                f"silver has rows on the present cells of {', '.join(examples)}; grid them in a new lake"
            )
    return build_grid(lake, georefs, lake.manifest.read(), lake.bronze, options)


def build_grid(
    lake: Lake,
    georefs: DataFrame,
    manifest: DataFrame,
    rasters: RasterSource,
    options: GridOptions = GridOptions(),
) -> DataFrame:
    """Write the cells, zone raster and neighbour pairs for the given tiles, and return all stored cells.

    Cells are written last, so any tile that has cells has a complete grid.
    """
    settings = lake.settings
    tiles = georefs.select("tile")
    covering_fn = global_grid.covering_cells if options.h3 else grid.covering_hexagons
    polygons, id_offsets, water_scenes = lake.together(
        lambda: checkpoint_dataframe(covering_fn(georefs, settings)),
        lambda: _allocate_id_offsets(lake, tiles, options.delivered),
        lambda: grid.water_scenes(
            manifest.join(tiles, "tile", "left_semi"), rasters, options.water_scenes
        ),
    )
    if options.h3:
        edges = project_edges(
            polygons.selectExpr("tile", "zone_no AS polygon_id", "boundary AS ring"),
            georefs,
        )
        cells, zones = polygons.drop("neighbours"), grid.rasterize_zones(
            edges, georefs, settings.block_size
        )
        neighbours = global_grid.find_adjacent_zones(polygons)
    else:
        cells, zones = grid.compute_hexagon_geography(
            polygons, settings
        ), grid.rasterize_hexagons(polygons, georefs, settings)
        neighbours = grid.find_adjacent_pairs(polygons, "zone_no").withColumnRenamed(
            "neighbour", "neighbour_no"
        )
    cells_with_offset = id_offsets.attach(cells, "tile", salt_by=["zone_no"])
    cells = cells_with_offset.selectExpr(
        "first_id + zone_no AS cell_idx", *cells.columns
    )
    neighbours = id_offsets.attach(neighbours, "tile", salt_by=["zone_no"]).selectExpr(
        "tile",
        "first_id + zone_no AS cell_idx",
        "first_id + neighbour_no AS neighbour_idx",
    )
    cells_table = lake.grid("cells")
    has_cells = (
        cells_table.exists()
        and not cells_table.read().join(tiles, "tile", "left_semi").isEmpty()
    )
    if has_cells:
        replace_groups(cells_table, cells.limit(0), tiles)
    zones, cells, _ = lake.together(
        lambda: checkpoint_dataframe(zones),
        lambda: checkpoint_dataframe(cells),
        lambda: replace_groups(lake.grid("neighbours"), neighbours, tiles),
    )
    cells, _ = lake.together(
        lambda: checkpoint_dataframe(
            grid.with_pixel_count_and_water_pct(cells, zones, water_scenes, rasters)
        ),
        lambda: replace_groups(lake.grid("zones"), zones, tiles),
    )
    return cells_table.append(cells, allow_new_columns=True)


def read_external_grid(inputs: InputTables) -> Grid:
    cells = inputs.read("grid_cells")
    return Grid(cells, inputs.read("zone_blocks"), grid.find_cell_neighbours(cells))


def import_grid(lake: Lake, external_grid: Grid) -> None:
    """Initialise the lake's grid from an external grid, preserving its cell ids."""
    neighbours = grid.find_adjacent_pairs(
        external_grid.cells, "cell_idx"
    ).withColumnRenamed("neighbour", "neighbour_idx")
    lake.together(
        lambda: lake.grid("zones").replace(
            filter_valid_blocks(external_grid.zones, lake.settings.block_size)
        ),
        lambda: lake.grid("neighbours").replace(neighbours),
    )
    lake.grid("cells").replace(external_grid.cells)


def get_current_grid(lake: Lake, external_grid: Grid | None = None) -> Grid:
    """Return the lake's grid, falling back to the external grid for tiles that the lake does not cover."""
    if external_grid and not lake.grid("cells").exists():
        return external_grid
    lake_grid = Grid(
        lake.grid("cells").read(),
        lake.grid("zones").read(),
        lake.grid("neighbours").read().drop("tile"),
    )
    if not external_grid:
        return lake_grid
    lake_tiles = LookupTable(lake_grid.cells.select("tile").distinct())
    fallback_cells = lake_tiles.attach(
        external_grid.cells, "tile", salt_by=["cell_idx"], how="left_anti"
    )
    return Grid(
        lake_grid.cells.unionByName(fallback_cells, allowMissingColumns=True),
        lake_tiles.restrict(lake_grid.zones, "tile").unionByName(
            lake_tiles.attach(external_grid.zones, "tile", how="left_anti")
        ),
        lake_grid.neighbours.join(lake_grid.cells, "cell_idx", "left_semi").unionByName(
            external_grid.neighbours.join(fallback_cells, "cell_idx", "left_semi")
        ),
    )


def _allocate_id_offsets(
    lake: Lake, tiles: DataFrame, external_grid: Grid | None
) -> LookupTable:
    """Allocate the cell id of each tile's zone 0, above all non-external ids in the grids and in silver."""
    id_sources = [
        table.read() for table in (lake.grid("cells"), lake.silver) if table.exists()
    ]
    id_sources += [external_grid.cells] if external_grid else []
    max_id = 0
    if id_sources:
        used_ids = reduce(
            DataFrame.union, (df.select("cell_idx") for df in id_sources)
        ).filter(f"cell_idx < {_EXTERNAL_ID_THRESHOLD}")
        (max_id,) = used_ids.selectExpr("greatest(max(cell_idx), 0)").first()
    numbered_tiles = with_running_totals(
        tiles, [], "left(tile, 3)", ["tile"], place="1"
    )
    first_id_expr = f"shiftleft({max_id >> _ZONE_BITS} + place, {_ZONE_BITS})"
    return LookupTable(
        numbered_tiles.selectExpr("tile", f"{first_id_expr} AS first_id")
    )
