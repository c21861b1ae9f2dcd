"""Operators for the global H3 grid, whose cells are shared by all tiles that overlap them.

Implemented as column expressions with two static lookup tables, of 20 and 320 rows. Coordinates are stored in
px, py and pz on the unit sphere, u and v on an icosahedron face's plane, and a and b on that face's lattice.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.config import DEFAULT_SETTINGS, Settings
from hexleaf.functions import icosahedron
from hexleaf.functions.expressions import (
    array_literal,
    derive_columns,
    derive_columns_with_barrier,
    literal,
    to_aliased_columns,
)
from hexleaf.functions.georeference import footprint_bounds
from hexleaf.functions.icosahedron import (
    BASE_STEP,
    OMEGA,
    NEIGHBOUR_OFFSETS,
    lattice_scale,
    refinement,
)
from hexleaf.functions.projection import is_utm, lonlat_to_utm, utm_to_lonlat
from hexleaf.operators.joins import repartition_for_fanout
from hexleaf.operators.ordering import with_running_totals
from hexleaf.scratch import checkpoint_dataframe

# H3 constants: the digit for each direction in `NEIGHBOUR_OFFSETS`, a pentagon's five directions, and the Earth's radius.
_DIRECTION_DIGITS = (4, 6, 2, 3, 1, 5)
_PENTAGON_ARMS = (3, 5, 0, 1, 2)
_EARTH_RADIUS_KM = 6371.007180918475

# A square grid with this spacing has at least one sample point in every resolution 7 cell.
_SAMPLE_SPACING_M = 1000.0
_FRAME_COLUMNS = [vector + axis for vector in "cuv" for axis in "xyz"]
_CELL_KEY = ["tile", "h3_index"]


def with_h3_cell(
    points: DataFrame, resolution: int = DEFAULT_SETTINGS.h3_resolution
) -> DataFrame:
    """Add `h3_cell`, the id of the cell that contains each (lon, lat)."""
    indexed = _locate(derive_columns(points, **_lonlat_to_vector_sql()), resolution)
    return indexed.selectExpr(*points.columns, "lower(hex(h3_index)) AS h3_cell")


def covering_cells(
    georefs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cells whose centre lies in each UTM tile's buffered footprint, numbered per tile in id order.

    Each row has the cell's centre, area, anticlockwise `boundary`, and the ids of all its `neighbours`.
    """
    resolution = settings.h3_resolution
    centres = _find_centres_in_footprints(georefs, settings)
    side_points = checkpoint_dataframe(_compute_side_points(centres, resolution))
    boundaries = (
        derive_columns(side_points.filter("kind < 2"), **_vector_to_lonlat_sql())
        .groupBy(*_CELL_KEY)
        .agg(
            *to_aliased_columns(
                ring="sort_array(collect_list(struct(side, kind, px, py, pz, struct(lon, lat) AS vertex)))"
            )
        )
        .selectExpr(
            *_CELL_KEY, f"{_ring_area_km2_sql()} AS area_km2", "ring.vertex AS boundary"
        )
    )
    neighbour_centres = _locate(
        side_points.filter("kind = 2").withColumnRenamed("h3_index", "own"), resolution
    )
    neighbours = neighbour_centres.groupBy("tile", "own").agg(
        *to_aliased_columns(neighbours="sort_array(collect_list(lower(hex(h3_index))))")
    )
    ancestor_sql = f"shiftright(h3_index, {3 * (15 - resolution + 4)})"
    numbered = with_running_totals(
        centres, ["tile"], ancestor_sql, ["h3_index"], counted="1"
    )
    cells = numbered.join(boundaries, _CELL_KEY).join(
        neighbours.withColumnRenamed("own", "h3_index"), _CELL_KEY
    )
    return cells.selectExpr(
        "tile",
        "int(counted - 1) AS zone_no",
        "lower(hex(h3_index)) AS h3_cell",
        "lat",
        "lon",
        "area_km2",
        "boundary",
        "neighbours",
    )


def find_adjacent_zones(cells: DataFrame) -> DataFrame:
    """Return (tile, zone_no, neighbour_no) for each pair of adjacent cells in a tile, in both directions."""
    neighbour_keys = cells.selectExpr(
        "tile", "zone_no", "explode(neighbours) AS h3_cell"
    )
    zone_lookup = cells.selectExpr("tile", "h3_cell", "zone_no AS neighbour_no")
    return neighbour_keys.join(zone_lookup, ["tile", "h3_cell"]).drop("h3_cell")


def _find_centres_in_footprints(georefs: DataFrame, settings: Settings) -> DataFrame:
    """Find cell centres by sampling each footprint on a point grid, which avoids special cases at face edges."""
    resolution = settings.h3_resolution
    spacing = literal(_SAMPLE_SPACING_M * math.sqrt(7) ** (7 - resolution))
    bounds = footprint_bounds(settings.grid_buffer_m)
    tile_columns = ["tile", "epsg", *bounds]

    def explode_axis(df: DataFrame, axis: str) -> DataFrame:
        steps_sql = (
            f"sequence(floor(min_{axis} / {spacing}), ceil(max_{axis} / {spacing}))"
        )
        return df.selectExpr("*", f"explode({steps_sql}) AS step_{axis}")

    tiles = derive_columns(georefs.filter(is_utm()), **bounds).select(*tile_columns)
    sample_points = derive_columns_with_barrier(
        explode_axis(
            repartition_for_fanout(explode_axis(tiles, "y"), "tile", "step_y"), "x"
        ),
        **utm_to_lonlat(f"step_x * {spacing}", f"step_y * {spacing}"),
        **_lonlat_to_vector_sql(),
    )
    candidates = (
        _locate(sample_points, resolution)
        .groupBy(*tile_columns, "h3_index")
        .agg(*to_aliased_columns(place="min(struct(face, a, b))"))
    )
    planar_centres = derive_columns(
        _with_face_frame(candidates.select(*tile_columns, "place.*")),
        **_lattice_to_plane_sql("a", "b", resolution),
    )
    centres = derive_columns_with_barrier(
        planar_centres,
        **_plane_to_sphere_sql(),
        **_vector_to_lonlat_sql(),
        **lonlat_to_utm(),
    )
    in_bounds = checkpoint_dataframe(
        centres.filter("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y")
    )
    # A sample point may lie on a different face from its cell's centre, so locate the centre again.
    return checkpoint_dataframe(
        _locate(in_bounds.select("tile", "lon", "lat", "px", "py", "pz"), resolution)
    )


def _locate(points: DataFrame, resolution: int) -> DataFrame:
    """Add the nearest face, the nearest lattice point (a, b) on it, and that cell's `h3_index` and `arm`.

    For a pentagon, `arm` is the direction from the cell to the face. It is null for a hexagon.
    """
    scale = lattice_scale(resolution)
    face_centres = icosahedron.face_frames()[:, 0].tolist()
    dot_products_sql = ", ".join(
        "px * {} + py * {} + pz * {}".format(*map(literal, centre))
        for centre in face_centres
    )
    points_with_face = derive_columns_with_barrier(
        points,
        _near=f"array({dot_products_sql})",
        face="array_position(_near, array_max(_near)) - 1",
    )
    exprs = {
        "_u": f"{_dot_product_sql('p', 'u')} / {_dot_product_sql('p', 'c')}",
        "_v": f"{_dot_product_sql('p', 'v')} / {_dot_product_sql('p', 'c')}",
        "_b": f"(_u * {literal(scale.imag)} + _v * {literal(scale.real)}) / {literal(OMEGA.imag)}",
        "_a": f"_u * {literal(scale.real)} - _v * {literal(scale.imag)} + _b / 2",
        # Round to the nearest hexagon: three families of parallel lines split the plane into six triangles per hexagon.
        "a": "floor((floor(2 * _a - _b) + floor(_a + _b) + 2) / 3)",
        "b": "floor((floor(2 * _b - _a) + floor(_a + _b) + 2) / 3)",
    }
    a, b = "a", "b"
    for level in range(resolution, 0, -1):
        exprs[f"heading{level}"], exprs[f"_a{level}"], exprs[f"_b{level}"] = (
            _parent_cell_sql(a, b, level)
        )
        a, b = f"_a{level}", f"_b{level}"
    points_with_ancestors = derive_columns_with_barrier(
        _with_face_frame(points_with_face), **exprs, base_a=a, base_b=b
    )
    base_cells = _build_broadcast_lookup(
        points,
        icosahedron.base_cells(),
        "face",
        "base_a",
        "base_b",
        "base_cell",
        "turns",
        "inward",
    )
    return _with_h3_index(
        points_with_ancestors.join(base_cells, ["face", "base_a", "base_b"], "left"),
        resolution,
    ).select(*points.columns, "face", "a", "b", "h3_index", "arm")


def _parent_cell_sql(a: str, b: str, level: int) -> tuple[str, str, str]:
    """Build SQL for a cell's direction from its parent's centre (null for the centre child) and the parent's (a, b).

    This is Euclidean division by the refinement factor. The seven remainders map to the centre and its six neighbours.
    """
    p, q = refinement(level)
    omega = -p * pow(q, -1, 7) % 7
    remainders = [
        (offset_a + omega * offset_b) % 7 for offset_a, offset_b in NEIGHBOUR_OFFSETS
    ]
    directions_sql = array_literal(
        [None, *(remainders.index(remainder) for remainder in range(1, 7))]
    )
    return (
        f"get({directions_sql}, int(pmod({a} + {omega} * {b}, 7)))",
        f"floor(({p - q} * {a} + {q} * {b} + 3) / 7)",
        f"floor(({p} * {b} + {-q} * {a} + 3) / 7)",
    )


def _with_h3_index(df: DataFrame, resolution: int) -> DataFrame:
    """Rotate the directions into the home face's frame and pack them as 3-bit digits after the base cell."""
    levels = range(1, resolution + 1)
    leading_direction = f"coalesce({', '.join(f'heading{level}' for level in levels)})"
    pentagon_direction = f"get({array_literal(_PENTAGON_ARMS)}, pmod(turns + pmod({leading_direction} - inward + 3, 6) - 3, 5))"
    header = 1 << 59 | resolution << 52 | (1 << 3 * (15 - resolution)) - 1
    digits = (
        f"{1 << 3 * (15 - level)}L * coalesce(get({array_literal(_DIRECTION_DIGITS)}, pmod(heading{level} + _turn, 6)), 0)"
        for level in levels
    )
    return derive_columns(
        df,
        _turn=f"if(inward IS NULL, turns, {pentagon_direction} - {leading_direction})",
        h3_index=f"{header}L + {1 << 45}L * base_cell + {' + '.join(digits)}",
        arm=f"if({leading_direction} IS NULL, inward, NULL)",
    )


def _compute_side_points(centres: DataFrame, resolution: int) -> DataFrame:
    """Return each cell side's start vertex (kind 0), face edge crossing if any (1), and neighbouring centre (2).

    A pentagon's five sides lie on five faces, so they are derived by rotating the side on its own face about its centre.
    """
    sides = _with_face_frame(
        centres.withColumnsRenamed({f"p{axis}": f"o{axis}" for axis in "xyz"})
    ).selectExpr("*", "explode(sequence(0, if(arm IS NULL, 5, 4))) AS side")

    def planar_point_sql(prefix: str, *offsets: int) -> dict[str, str]:
        """Build SQL for the neighbour at one offset from the side or, given two, the mean of both and the centre."""
        a, b = (
            " + ".join(
                f"{array_literal(step[i] for step in NEIGHBOUR_OFFSETS)}[pmod(coalesce(arm, side) + {k}, 6)]"
                for k in offsets
            )
            for i in (0, 1)
        )
        divisor = 3 if len(offsets) == 2 else 1
        exprs = _lattice_to_plane_sql(
            f"a + ({a}) / {divisor}", f"b + ({b}) / {divisor}", resolution
        )
        return {prefix + name: sql for name, sql in exprs.items()}

    planar_sides = derive_columns(
        sides,
        **planar_point_sql("from_", -1, 0),
        **planar_point_sql("to_", 0, 1),
        **planar_point_sql("next_", 0),
    )
    crossings = (
        f"WHEN least({start}, {end}) < -1e-13 AND greatest({start}, {end}) > 1e-13 THEN {start} / ({start} - {end})"
        for start, end in zip(
            _edge_overhangs_sql("from_u", "from_v"), _edge_overhangs_sql("to_u", "to_v")
        )
    )
    planar_points = derive_columns_with_barrier(
        planar_sides, bend=f"CASE {' '.join(crossings)} END"
    ).selectExpr(
        "*",
        """stack(3, 0, from_u, from_v,
                    1, from_u + bend * (to_u - from_u), from_v + bend * (to_v - from_v),
                    2, next_u, next_v) AS (kind, u, v)""",
    )
    rotation_exprs = {
        f"p{x}": f"_q{x} * _cos + (o{y} * _q{z} - o{z} * _q{y}) * _sin + o{x} * {_dot_product_sql('o', '_q')} * (1 - _cos)"
        for x, y, z in ("xyz", "yzx", "zxy")
    }
    angle = "if(arm IS NULL, 0, 0.4 * pi() * side)"
    sphere_points = derive_columns(
        planar_points.filter("u IS NOT NULL"),
        **_plane_to_sphere_sql("_q"),
        _cos=f"cos({angle})",
        _sin=f"sin({angle})",
        **rotation_exprs,
    )
    return sphere_points.select(*_CELL_KEY, "side", "kind", *rotation_exprs)


def _lattice_to_plane_sql(a: str, b: str, resolution: int) -> dict[str, str]:
    basis_a = 1 / lattice_scale(resolution)
    basis_b = OMEGA / lattice_scale(resolution)
    return {
        "u": f"({a}) * {literal(basis_a.real)} + ({b}) * {literal(basis_b.real)}",
        "v": f"({a}) * {literal(basis_a.imag)} + ({b}) * {literal(basis_b.imag)}",
    }


def _edge_overhangs_sql(u: str, v: str) -> list[str]:
    """Build SQL for the signed distance from a planar point to each of its face's three edges (positive outside)."""
    outward_normals = (-(OMEGA**edge) for edge in range(3))
    return [
        f"({u} * {literal(n.real)} + {v} * {literal(n.imag)} - {literal(BASE_STEP)})"
        for n in outward_normals
    ]


def _plane_to_sphere_sql(prefix: str = "p") -> dict[str, str]:
    """Build SQL to convert (u, v) to a unit vector. Points beyond a face edge are rotated onto the adjacent face."""
    fold_angle = 2 * math.atan(BASE_STEP)
    overhang_exprs = {
        f"_over{edge}": f"greatest(0, {overhang})"
        for edge, overhang in enumerate(_edge_overhangs_sql("u", "v"))
    }
    corrections = {
        name: OMEGA**edge * (1 - math.cos(fold_angle))
        for edge, name in enumerate(overhang_exprs)
    }
    return {
        **overhang_exprs,
        "_up": f"1 - ({' + '.join(corrections)}) * {literal(math.sin(fold_angle))}",
        "_along": "u + "
        + " + ".join(
            f"{name} * {literal(correction.real)}"
            for name, correction in corrections.items()
        ),
        "_across": "v + "
        + " + ".join(
            f"{name} * {literal(correction.imag)}"
            for name, correction in corrections.items()
        ),
        "_length": "sqrt(_up * _up + _along * _along + _across * _across)",
        **{
            prefix
            + axis: f"(_up * c{axis} + _along * u{axis} + _across * v{axis}) / _length"
            for axis in "xyz"
        },
    }


def _ring_area_km2_sql() -> str:
    """Build SQL for a ring's area on Earth from the solid angle of a triangle fan (Van Oosterom and Strackee, 1983)."""
    a = "ring[0].p"
    b = "ring[i - 1].p"
    c = "ring[i].p"
    triple_product = " + ".join(
        f"{a}{x} * (({b}{y} - {a}{y}) * ({c}{z} - {a}{z}) - ({b}{z} - {a}{z}) * ({c}{y} - {a}{y}))"
        for x, y, z in ("xyz", "yzx", "zxy")
    )
    solid_angle = f"2 * atan2({triple_product}, 1 + {_dot_product_sql(a, b)} + {_dot_product_sql(b, c)} + {_dot_product_sql(c, a)})"
    return f"{literal(_EARTH_RADIUS_KM**2)} * aggregate(sequence(2, size(ring) - 1), 0D, (s, i) -> s + {solid_angle})"


def _lonlat_to_vector_sql() -> dict[str, str]:
    return {
        "px": "cos(radians(lat)) * cos(radians(lon))",
        "py": "cos(radians(lat)) * sin(radians(lon))",
        "pz": "sin(radians(lat))",
    }


def _vector_to_lonlat_sql() -> dict[str, str]:
    return {"lon": "degrees(atan2(py, px))", "lat": "degrees(atan2(pz, hypot(px, py)))"}


def _dot_product_sql(left: str, right: str) -> str:
    return f"({' + '.join(f'{left}{axis} * {right}{axis}' for axis in 'xyz')})"


def _with_face_frame(df: DataFrame) -> DataFrame:
    frames = [
        (face, *frame.ravel().tolist())
        for face, frame in enumerate(icosahedron.face_frames())
    ]
    return df.join(
        _build_broadcast_lookup(df, frames, "face", *_FRAME_COLUMNS), "face", "left"
    )


def _build_broadcast_lookup(
    df: DataFrame, rows: list[tuple], *columns: str
) -> DataFrame:
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return F.broadcast(
        df.sparkSession.sql(f"VALUES {values} AS lookup({', '.join(columns)})")
    )
