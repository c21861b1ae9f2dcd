"""Spatial operators for user-defined areas of interest, given as rings of WGS84 vertices without holes."""

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import (
    array_literal,
    derive_columns,
    derive_columns_with_barrier,
    literal,
    to_aliased_columns,
)
from hexleaf.functions.projection import is_utm, lonlat_to_utm, utm_to_lonlat
from hexleaf.operators.change import LOSS_CONDITION, LOSS_SORT_KEY
from hexleaf.operators.joins import bounded_tasks
from hexleaf.operators.ordering import aggregate_with_quantiles
from hexleaf.scratch import checkpoint_dataframe

# Grid square sizes in degrees for the point-in-polygon join, from fine to coarse.
_GRID_SIZES = (1 / 64, 1 / 8, 1.0)
_MAX_SQUARES_PER_SIDE = 12

# A ring has at least three distinct vertices if any remain after removing the min and max; this avoids pairwise comparison.
_IS_VALID_POLYGON = """size(array_remove(array_remove(ring, array_min(ring)), array_max(ring))) > 0
    AND forall(ring, v -> (v.lon BETWEEN -180 AND 180 AND v.lat BETWEEN -80 AND 84) IS TRUE)"""


def filter_valid_polygons(polygons: DataFrame) -> DataFrame:
    """Keep polygons that have at least three distinct vertices and lie entirely within UTM coverage."""
    return polygons.filter(_IS_VALID_POLYGON)


def project_edges(polygons: DataFrame, georefs: DataFrame) -> DataFrame:
    """Return one row per edge, (x, y) to (next_x, next_y) in the tile's UTM projection, with the georeference.

    The last edge closes the ring at (first_x, first_y). Each window partition holds one ring, so it is bounded by
    the size of a single input row.
    """
    georeferenced = polygons.select("polygon_id", "tile", "ring").join(
        georefs.filter(is_utm()), "tile"
    )
    vertices = georeferenced.selectExpr(
        "* EXCEPT (ring)", "posexplode(ring) AS (i, vertex)"
    )
    ring_window = "OVER (PARTITION BY tile, polygon_id ORDER BY i)"
    return derive_columns_with_barrier(
        vertices, **lonlat_to_utm("vertex.lon", "vertex.lat")
    ).selectExpr(
        "* EXCEPT (i, vertex)",
        *(f"first({axis}) {ring_window} AS first_{axis}" for axis in "xy"),
        *(
            f"coalesce(lead({axis}) {ring_window}, first({axis}) {ring_window}) AS next_{axis}"
            for axis in "xy"
        ),
    )


def compute_polygon_geometry(polygons: DataFrame, georefs: DataFrame) -> DataFrame:
    """Compute each polygon's area, perimeter, bounds and centroid in its tile's projection; all null if unusable."""
    # Use the first vertex as the origin so the shoelace sums don't lose precision on large UTM coordinates.
    edges = derive_columns(
        project_edges(filter_valid_polygons(polygons), georefs),
        twice_area="(x - first_x) * (next_y - first_y) - (next_x - first_x) * (y - first_y)",
    )
    geometry_aggs = {
        "area_km2": "abs(sum(twice_area)) / 2e6",
        "perimeter_km": "sum(hypot(next_x - x, next_y - y)) / 1e3",
        **{
            f"{bound}_{axis}": f"{bound}({axis})"
            for bound in ("min", "max")
            for axis in "xy"
        },
    }
    centroid_aggs = {
        f"centre_{axis}": f"""if(abs(sum(twice_area)) < 2, NULL, max(first_{axis})
            + try_divide(sum(({axis} + next_{axis} - 2 * first_{axis}) * twice_area), 3 * sum(twice_area)))"""
        for axis in "xy"
    }
    geometry = edges.groupBy("tile", "polygon_id", "epsg").agg(
        *to_aliased_columns(**geometry_aggs, **centroid_aggs)
    )
    with_lonlat = derive_columns_with_barrier(
        geometry, **utm_to_lonlat("centre_x", "centre_y")
    )
    return polygons.join(with_lonlat, ["tile", "polygon_id"], "left").selectExpr(
        "polygon_id",
        "tile",
        "epsg IS NOT NULL AS is_usable",
        *geometry_aggs,
        "lon AS centroid_lon",
        "lat AS centroid_lat",
    )


def join_points_to_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return one row per point (lon, lat) and containing polygon, with its polygon_id. Edges are straight in degrees.

    Uses two equi-joins. The first, on grid squares, finds candidate polygons by bounding box. The second, on latitude
    strips, fetches only the edges needed for ray casting, regardless of the ring's vertex count.
    """
    edge_height = "abs(ring[i].lat - ring[(i + 1) % size(ring)].lat)"
    with_bounds = derive_columns(
        polygons.select("polygon_id", "ring"),
        west="array_min(ring.lon)",
        east="array_max(ring.lon)",
        south="array_min(ring.lat)",
        north="array_max(ring.lat)",
        # Strip height is the mean edge height, capped so that a large polygon is not skewed onto a few tasks.
        _mean_rise=f"aggregate(sequence(0, size(ring) - 1), 0D, (total, i) -> total + {edge_height}) / size(ring)",
        strip_height=f"least(greatest(_mean_rise, 1e-9), {literal(_GRID_SIZES[1])})",
    )
    with_bounds = checkpoint_dataframe(with_bounds)
    candidates = derive_columns(
        _join_points_to_bounds(points, with_bounds.drop("ring")),
        strip="floor(lat / strip_height)",
    )
    crosses_ray = """(e.a.lat > lat) != (e.b.lat > lat)
        AND lon < e.a.lon + try_divide((lat - e.a.lat) * (e.b.lon - e.a.lon), e.b.lat - e.a.lat)"""
    with_edges = candidates.join(
        _group_edges_by_strip(with_bounds), ["polygon_id", "strip"]
    )
    contained_points = with_edges.filter(
        f"size(filter(edges, e -> {crosses_ray})) % 2 = 1"
    )
    return contained_points.selectExpr("polygon_id", *points.columns)


def area_loss_report(
    polygons: DataFrame, changes: DataFrame, cells: DataFrame
) -> DataFrame:
    """Aggregate vegetation loss per valid polygon over the cells, from any tile, whose centres it contains."""
    valid_polygons = filter_valid_polygons(polygons)
    cell_centres = changes.select(
        "cell_idx", "lon", "lat", "delta_summer", "label"
    ).join(cells.select("cell_idx", "area_km2"), "cell_idx")
    with bounded_tasks(cells, len(_GRID_SIZES)):
        contained_cells = checkpoint_dataframe(
            derive_columns(
                join_points_to_polygons(cell_centres, valid_polygons),
                loss=LOSS_SORT_KEY,
            )
        )
    losses = aggregate_with_quantiles(
        contained_cells,
        ["polygon_id"],
        "delta_summer",
        {"median_delta": 0.5},
        n_cells="count(*)",
        n_loss_cells=f"count_if({LOSS_CONDITION})",
        loss_km2=f"sum(if({LOSS_CONDITION}, area_km2, 0))",
        worst_cell="min(struct(loss, cell_idx)).cell_idx",
    )
    total_columns = ["n_cells", "n_loss_cells", "loss_km2"]
    report = valid_polygons.join(losses, "polygon_id", "left").fillna(0, total_columns)
    return report.selectExpr(
        "polygon_id",
        "area_kind",
        "area_name",
        *total_columns,
        "median_delta",
        "worst_cell",
    )


def _join_points_to_bounds(points: DataFrame, bboxes: DataFrame) -> DataFrame:
    """Join points to the bounding boxes that contain them, using a multi-resolution grid index.

    Each box is indexed in the finest grid where it spans at most `_MAX_SQUARES_PER_SIDE` squares, falling back to
    the coarsest. Each point probes every grid.
    """
    max_extent = "greatest(east - west, north - south)"
    when_clauses = (
        f"WHEN {max_extent} <= {literal(size * _MAX_SQUARES_PER_SIDE)} THEN {literal(size)}"
        for size in _GRID_SIZES
    )
    grid_index = (
        derive_columns(
            bboxes,
            side=f"CASE {' '.join(when_clauses)} ELSE {literal(_GRID_SIZES[-1])} END",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(south / side), floor(north / side))) AS square_row",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(west / side), floor(east / side))) AS square_col",
        )
    )
    probes = derive_columns(
        points.selectExpr("*", f"explode({array_literal(_GRID_SIZES)}) AS side"),
        square_row="floor(lat / side)",
        square_col="floor(lon / side)",
    )
    # Force a sort-merge join: Spark ignores exploded rows when deciding whether to broadcast.
    candidates = probes.join(
        grid_index.hint("merge"), ["side", "square_row", "square_col"]
    )
    return candidates.filter(
        "lon BETWEEN west AND east AND lat BETWEEN south AND north"
    )


def _group_edges_by_strip(polygons: DataFrame) -> DataFrame:
    vertices = polygons.selectExpr("*", "posexplode(ring) AS (i, a)")
    edges = vertices.selectExpr(
        "polygon_id", "strip_height", "a", "ring[(i + 1) % size(ring)] AS b"
    )
    strips = "sequence(floor(a.lat / strip_height), floor(b.lat / strip_height))"
    strip_edges = edges.selectExpr("*", f"explode({strips}) AS strip")
    return strip_edges.groupBy("polygon_id", "strip").agg(
        *to_aliased_columns(edges="collect_list(struct(a, b))")
    )
