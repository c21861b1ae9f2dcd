"""Affine transforms between a tile's pixel and map coordinates, using the columns aff_a to aff_f."""

AFFINE_COLUMNS = ["aff_a", "aff_b", "aff_c", "aff_d", "aff_e", "aff_f"]

_DETERMINANT = "(aff_a * aff_e - aff_b * aff_d)"


def map_x(row: str, col: str) -> str:
    """Return the easting of a grid position. The centre of pixel (r, c) is at (r + 0.5, c + 0.5)."""
    return f"(aff_a * ({col}) + aff_b * ({row}) + aff_c)"


def map_y(row: str, col: str) -> str:
    return f"(aff_d * ({col}) + aff_e * ({row}) + aff_f)"


def grid_row(x: str, y: str) -> str:
    """Return the fractional row of a map point, or null if the transform is not invertible."""
    return f"try_divide(aff_a * ({y} - aff_f) - aff_d * ({x} - aff_c), {_DETERMINANT})"


def grid_col(x: str, y: str) -> str:
    return f"try_divide(aff_e * ({x} - aff_c) - aff_b * ({y} - aff_f), {_DETERMINANT})"


def footprint_bounds(buffer_m: float) -> dict[str, str]:
    """Return expressions for min_x, max_x, min_y and max_y of the tile's bounding box, buffered on every side."""
    corners = [(row, col) for row in ("0", "height") for col in ("0", "width")]
    bounds = {}
    for axis, to_map_coord in (("x", map_x), ("y", map_y)):
        corner_coords = ", ".join(to_map_coord(*corner) for corner in corners)
        bounds[f"min_{axis}"] = f"least({corner_coords}) - {buffer_m}D"
        bounds[f"max_{axis}"] = f"greatest({corner_coords}) + {buffer_m}D"
    return bounds
