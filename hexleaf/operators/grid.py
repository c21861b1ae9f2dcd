"""Per-tile hexagonal grids: cell generation, adjacency, and pixel-to-cell assignment.

Hexagons are regular in the tile's map projection, are pointy-top, and use axial coordinates hex_q and hex_r.
"""

import math
from collections.abc import Collection, Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.functions.arrays import to_pixel_lists
from hexleaf.functions.expressions import (
    derive_columns,
    derive_columns_with_barrier,
    literal,
    to_aliased_columns,
    is_in,
)
from hexleaf.functions.georeference import (
    AFFINE_COLUMNS,
    footprint_bounds,
    map_x,
    map_y,
)
from hexleaf.functions.numbers import percent
from hexleaf.functions.projection import utm_to_lonlat
from hexleaf.operators.blocks import (
    BLOCK_SCHEMA,
    CONTENT_COLUMNS,
    POSITION_COLUMNS,
    RasterSource,
    generate_tile_blocks,
)
from hexleaf.operators.joins import (
    LookupTable,
    force_shuffle_join,
    repartition_for_fanout,
)
from hexleaf.operators.ordering import with_running_totals, aggregate_with_quantiles
from hexleaf.operators.scanline import rasterize_spans, compute_covered_spans
from hexleaf.operators.zonal import (
    SCL_ONLY_BANDS,
    UNASSIGNED_ZONE,
    WATER_COUNT_AGGS,
    filter_complete_scenes,
    build_scene_lookup,
    aggregate_by_zone,
)

ZONE_KEY = ["tile", "zone_no"]

_PIXELS_PER_BATCH = 2**20
# Axial offsets from a hexagon to its six neighbours.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1))
HEXAGON_SIDES = len(_NEIGHBOUR_OFFSETS)
# Corner offsets from a hexagon's centre, anticlockwise, in units of (half width east, half edge length north).
_CORNER_OFFSETS = ((1, -1), (1, 1), (0, 2), (-1, 1), (-1, -1), (0, -2))


def compute_pixel_coordinates(georefs: DataFrame, block_size: int) -> DataFrame:
    """Return the projected (x, y) and geographic (lon, lat) coordinates of every pixel centre in every tile."""
    pixels = derive_columns(
        generate_tile_blocks(georefs, block_size).selectExpr(
            "*", "explode(sequence(0, height * width - 1)) AS i"
        ),
        pixel_row=f"{block_size} * block_row + int(i div width)",
        pixel_col=f"{block_size} * block_col + i % width",
        x=map_x("pixel_row + 0.5D", "pixel_col + 0.5D"),
        y=map_y("pixel_row + 0.5D", "pixel_col + 0.5D"),
    )
    reprojected = derive_columns_with_barrier(pixels, **utm_to_lonlat())
    return reprojected.selectExpr(
        "tile", "pixel_row", "pixel_col", "x", "y", "lon", "lat"
    )


def find_adjacent_pairs(cells: DataFrame, id_column: str) -> DataFrame:
    """Return (tile, `id_column`, neighbour) for each pair of adjacent hexagons in a tile, in both directions."""
    offsets_sql = ", ".join(
        f"struct({q}L AS dq, {r}L AS dr)" for q, r in _NEIGHBOUR_OFFSETS
    )
    neighbour_keys = cells.selectExpr(
        "tile", id_column, "hex_q", "hex_r", f"inline(array({offsets_sql}))"
    ).selectExpr("tile", id_column, "hex_q + dq AS q", "hex_r + dr AS r")
    cell_lookup = cells.selectExpr(
        "tile", f"{id_column} AS neighbour", "bigint(hex_q) AS q", "bigint(hex_r) AS r"
    )
    return neighbour_keys.join(
        force_shuffle_join(cell_lookup), ["tile", "q", "r"]
    ).drop("q", "r")


def find_cell_neighbours(cells: DataFrame) -> DataFrame:
    return find_adjacent_pairs(cells, "cell_idx").selectExpr(
        "cell_idx", "neighbour AS neighbour_idx"
    )


def covering_hexagons(
    georefs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the hexagons whose centre (x, y) lies in each tile's buffered footprint, numbered by hex_q, then hex_r."""
    edge_length = literal(settings.hexagon_edge_m)
    hex_width = literal(settings.hexagon_edge_m * math.sqrt(3))
    row_spacing = f"(1.5D * {edge_length})"
    tiles = derive_columns(georefs, **footprint_bounds(settings.grid_buffer_m))
    hex_rows = tiles.selectExpr(
        "*",
        f"explode(sequence(int(floor(min_y / {row_spacing})), int(ceil(max_y / {row_spacing})))) AS hex_r",
    )
    first_q = f"floor(min_x / {hex_width} - hex_r / 2)"
    last_q = f"ceil(max_x / {hex_width} - hex_r / 2)"
    candidates = derive_columns(
        repartition_for_fanout(hex_rows, "tile", "hex_r").selectExpr(
            "*", f"explode(sequence(int({first_q}), int({last_q}))) AS hex_q"
        ),
        x=f"{hex_width} * (hex_q + hex_r / 2)",
        y=f"{row_spacing} * hex_r",
    )
    in_bounds = candidates.filter(
        "x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y"
    )
    numbered = with_running_totals(in_bounds, ["tile"], "hex_q", ["hex_r"], counted="1")
    return numbered.selectExpr(
        *georefs.columns,
        "int(counted - 1) AS zone_no",
        "hex_q",
        "hex_r",
        "x",
        "y",
        f"{hex_width} * {row_spacing} / 1e6 AS area_km2",
    )


def rasterize_hexagons(
    hexagons: DataFrame, georefs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build raster blocks that assign each pixel to the zone of the nearest hexagon centre. Ties go to the highest zone.

    Each block snaps its own pixels to the lattice. It only needs the zone number ranges of the few hexagon columns
    that it overlaps, so no pixels are shuffled.
    """
    block_size = settings.block_size
    hex_width = settings.hexagon_edge_m * math.sqrt(3)
    row_spacing = 1.5 * settings.hexagon_edge_m
    hex_columns = hexagons.groupBy("tile", "hex_q").agg(
        *to_aliased_columns(column="array(hex_q, min(hex_r), max(hex_r), min(zone_no))")
    )
    corners = product(
        *(
            [f"{block_size} * {axis}", f"{block_size} * {axis} + {extent}"]
            for axis, extent in zip(POSITION_COLUMNS, CONTENT_COLUMNS)
        )
    )
    corner_qs_sql = ", ".join(
        f"{map_x(*corner)} / {literal(hex_width)} - {map_y(*corner)} / {literal(2 * row_spacing)}"
        for corner in corners
    )
    blocks = generate_tile_blocks(georefs, block_size).select(
        "tile", *POSITION_COLUMNS, "height", "width", *AFFINE_COLUMNS
    )
    overlaps = derive_columns(
        blocks,
        hex_q=f"explode_outer(sequence(floor(least({corner_qs_sql})) - 1, ceil(greatest({corner_qs_sql})) + 1))",
    )
    overlaps = repartition_for_fanout(
        overlaps.join(force_shuffle_join(hex_columns), ["tile", "hex_q"], "left"),
        "tile",
        *POSITION_COLUMNS,
    )
    block_lookups = overlaps.groupBy(*blocks.columns).agg(
        *to_aliased_columns(columns="sort_array(collect_list(column))")
    )

    def rasterize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, _PIXELS_PER_BATCH // block_size**2)
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            pixels = to_pixel_lists(
                _find_nearest_zones(block, block_size, hex_width, row_spacing)
                for block in chunk.to_pylist()
            )
            yield chunk.drop_columns([*AFFINE_COLUMNS, "columns"]).append_column(
                "pixels", pixels
            )

    return block_lookups.mapInArrow(rasterize_batches, f"tile string, {BLOCK_SCHEMA}")


def compute_hexagon_geography(
    hexagons: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each hexagon's centre and boundary in degrees of longitude and latitude."""
    half_width = settings.hexagon_edge_m * math.sqrt(3) / 2
    half_edge = settings.hexagon_edge_m / 2
    points_sql = ", ".join(
        f"struct(x + {literal(dx * half_width)} AS x, y + {literal(dy * half_edge)} AS y)"
        for dx, dy in ((0, 0), *_CORNER_OFFSETS)
    )
    key_columns = [*ZONE_KEY, "hex_q", "hex_r"]
    exploded = repartition_for_fanout(hexagons, *ZONE_KEY).selectExpr(
        "*", f"posexplode(array({points_sql})) AS (i, point)"
    )
    by_hexagon = derive_columns_with_barrier(
        exploded, **utm_to_lonlat("point.x", "point.y")
    ).groupBy(*key_columns, "area_km2")
    geometries = by_hexagon.agg(
        *to_aliased_columns(
            points="sort_array(collect_list(struct(i, struct(lon, lat) AS place))).place"
        )
    )
    return geometries.selectExpr(
        *key_columns,
        "points[0].lat AS lat",
        "points[0].lon AS lon",
        "area_km2",
        "slice(points, 2, 6) AS boundary",
    )


def rasterize_zones(edges: DataFrame, georefs: DataFrame, block_size: int) -> DataFrame:
    """Build raster blocks that assign each pixel to the zone containing its centre, or -1 if there is none.

    This spatial join is computed once per tile and stored, so a scene's zonal statistics need only array lookups.
    """
    return rasterize_spans(
        compute_covered_spans(edges, block_size), georefs, block_size, UNASSIGNED_ZONE
    ).drop("depths")


def count_zone_pixels(zones: DataFrame) -> DataFrame:
    """Count the pixels with each value of a zone raster, including unassigned values."""
    pixels = zones.selectExpr("tile", "explode(pixels) AS zone_no")
    return pixels.groupBy(*ZONE_KEY).agg(*to_aliased_columns(n_pixels="count(*)"))


def water_scenes(
    manifest: DataFrame,
    rasters: RasterSource,
    requested_scene_ids: Collection[str] = (),
) -> LookupTable:
    """Build a lookup of one classified scene per tile: the requested one if given, otherwise the most complete."""
    candidates = filter_complete_scenes(
        manifest, rasters, list(SCL_ONLY_BANDS)
    ).groupBy("tile")
    sort_key_sql = f"NOT {is_in('scene_id', requested_scene_ids)}, coalesce(nodata_pct, double('inf')), cloud_cover, scene_id"
    scenes = build_scene_lookup(
        candidates.agg(
            *to_aliased_columns(best=f"min(struct({sort_key_sql}, captured_at))")
        ).select("tile", "best.*")
    )
    if requested_scene_ids and scenes.rows.filter(
        is_in("scene_id", requested_scene_ids)
    ).count() < len(set(requested_scene_ids)):
        raise ValueError(
            "each scene chosen for the water share must have landed classes, and a tile of its own"
        )
    return scenes


def with_pixel_count_and_water_pct(
    cells: DataFrame, zones: DataFrame, scenes: LookupTable, rasters: RasterSource
) -> DataFrame:
    """Add each cell's `pixels_in_tile`, and its `water_pct` in the scene that `water_scenes` selected for its tile."""
    water_counts = aggregate_by_zone(
        scenes, rasters, zones, SCL_ONLY_BANDS, **WATER_COUNT_AGGS
    )
    cells_with_counts = cells.join(
        force_shuffle_join(count_zone_pixels(zones)), ZONE_KEY, "left"
    ).join(force_shuffle_join(water_counts), ZONE_KEY, "left")
    return cells_with_counts.selectExpr(
        *cells.columns,
        "coalesce(n_pixels, 0) AS pixels_in_tile",
        f"{percent('n_water', 'n_classified')} AS water_pct",
    )


def grid_summary(
    georefs: DataFrame, zones: DataFrame, cells: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return each tile's cell counts by type, percentage of pixels assigned to a cell, and cell size distribution."""
    size_stats = aggregate_with_quantiles(
        derive_columns(regions, size="if(in_tile, pixels_in_tile, NULL)"),
        ["tile"],
        "size",
        {"pixels_p25": 0.25, "pixels_p50": 0.5, "pixels_p75": 0.75},
        n_cells="count(*)",
        n_in_tile="count_if(in_tile)",
        n_land="count_if(is_land)",
        pixels_mean="avg(size)",
        pixels_std="stddev_samp(size)",
        pixels_min="min(size)",
        pixels_max="max(size)",
    )
    known_zones = cells.selectExpr(
        *ZONE_KEY, f"zone_no != {UNASSIGNED_ZONE} AS is_assigned"
    ).distinct()
    coverage = (
        count_zone_pixels(zones)
        .join(known_zones, ZONE_KEY, "left")
        .groupBy("tile")
        .agg(
            *to_aliased_columns(
                assigned_pct=percent(
                    "sum(if(is_assigned, n_pixels, 0))", "sum(n_pixels)"
                )
            )
        )
    )
    count_columns = ["n_cells", "n_in_tile", "n_land"]
    tiles = (
        georefs.select("tile")
        .join(size_stats, "tile", "left")
        .join(coverage, "tile", "left")
        .fillna(0, count_columns)
    )
    stat_columns = (
        f"pixels_{name}" for name in ("mean", "std", "min", "p25", "p50", "p75", "max")
    )
    return tiles.selectExpr("tile", *count_columns, "assigned_pct", *stat_columns)


def _find_nearest_zones(
    block: dict, block_size: int, hex_width: float, row_spacing: float
) -> np.ndarray:
    """Return each pixel's nearest zone. Only the hexagon rows immediately below and above a pixel need checking."""
    zones = np.full((block["height"], block["width"]), UNASSIGNED_ZONE)
    a, b, c, d, e, f = affine = [block[name] for name in AFFINE_COLUMNS]
    if None in affine or not block["columns"]:
        return zones
    qs, first_rs, last_rs, first_zones = np.array(block["columns"]).T
    rows = block_size * block["block_row"] + 0.5 + np.arange(block["height"])[:, None]
    cols = block_size * block["block_col"] + 0.5 + np.arange(block["width"])
    x = a * cols + b * rows + c
    y = d * cols + e * rows + f
    min_sq_distance = np.full(zones.shape, np.inf)
    r_below = np.floor(y / row_spacing)
    for r in (r_below, r_below + 1):
        q = np.floor(x / hex_width - r / 2 + 0.5)
        column_idx = np.minimum(np.searchsorted(qs, q), len(qs) - 1)
        zone = first_zones[column_idx] + r - first_rs[column_idx]
        sq_distance = (x - hex_width * (q + r / 2)) ** 2 + (y - row_spacing * r) ** 2
        exists = (
            (qs[column_idx] == q)
            & (r >= first_rs[column_idx])
            & (r <= last_rs[column_idx])
        )
        is_nearest = exists & (
            (sq_distance < min_sq_distance)
            | (sq_distance == min_sq_distance) & (zone > zones)
        )
        zones = np.where(is_nearest, zone, zones)
        min_sq_distance = np.where(is_nearest, sq_distance, min_sq_distance)
    return zones
