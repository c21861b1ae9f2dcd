"""Spatial analysis of vegetation loss: connected patches and distance to the nearest conversion."""

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import to_aliased_columns
from hexleaf.operators.change import LOSS_CONDITION
from hexleaf.operators.graph import connected_components, find_nearest_sources
from hexleaf.operators.grid import HEXAGON_SIDES, find_cell_neighbours
from hexleaf.operators.joins import bounded_tasks
from hexleaf.scratch import checkpoint_dataframe

REGION_CELLS = 128


def loss_patches(
    changes: DataFrame, cells: DataFrame, region_cells: int = REGION_CELLS
) -> DataFrame:
    """Find connected components of cells that lost vegetation, each identified by its minimum cell index."""
    losses = changes.filter(LOSS_CONDITION).select("cell_idx", "label", "delta_summer")
    aggregates = to_aliased_columns(
        n_cells="count(*)",
        n_conversion="count_if(label = 'conversion')",
        area_km2="sum(area_km2)",
        mean_delta="avg(delta_summer)",
        min_delta="min(delta_summer)",
    )
    with bounded_tasks(cells, HEXAGON_SIDES):
        loss_cells = checkpoint_dataframe(
            cells.select("cell_idx", "tile", "hex_q", "hex_r", "area_km2").join(
                losses, "cell_idx"
            )
        )
        components = connected_components(
            loss_cells.selectExpr(*_node_columns(region_cells)),
            _build_edges(loss_cells),
        )
        patch_cells = loss_cells.join(
            components.selectExpr("node AS cell_idx", "component AS patch_id"),
            "cell_idx",
        )
        return checkpoint_dataframe(
            patch_cells.groupBy("patch_id", "tile").agg(*aggregates)
        )


def conversion_distance(
    changes: DataFrame,
    cells: DataFrame,
    regions: DataFrame,
    region_cells: int = REGION_CELLS,
) -> DataFrame:
    """Compute each land cell's hop count over land to the nearest converted cell, or null if none is reachable."""
    land_cells = cells.join(
        regions.filter("is_land").select("cell_idx"), "cell_idx", "left_semi"
    )
    with bounded_tasks(cells, HEXAGON_SIDES):
        labelled_cells = checkpoint_dataframe(
            land_cells.join(changes.select("cell_idx", "label"), "cell_idx", "left")
        )
        nodes = labelled_cells.selectExpr(
            *_node_columns(region_cells), "label <=> 'conversion' AS is_source"
        )
        nearest_sources = find_nearest_sources(nodes, _build_edges(labelled_cells))
    return labelled_cells.select("cell_idx", "tile").join(
        nearest_sources.selectExpr(
            "node AS cell_idx", "hops", "source AS nearest_conversion"
        ),
        "cell_idx",
    )


def _node_columns(region_cells: int) -> list[str]:
    """Return the SQL expressions for a cell's graph node ID and region.

    A region is a rhombus of a tile's lattice, `region_cells` cells per side. One is centred on the lattice origin.
    """
    q, r = (f"floor({axis} / {region_cells} + 0.5D)" for axis in ("hex_q", "hex_r"))
    return ["cell_idx AS node", f"struct(tile, {q} AS q, {r} AS r) AS region"]


def _build_edges(cells: DataFrame) -> DataFrame:
    return find_cell_neighbours(cells).toDF("node", "other")
