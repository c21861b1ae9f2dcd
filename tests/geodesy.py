"""Naive reference geometry that uses different algorithms from the library."""

import numpy as np

RADIUS, FLATTENING = 6378137.0, 1 / 298.257223563
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)


def to_utm(lon, lat, epsg) -> tuple[np.ndarray, np.ndarray]:
    """Project to UTM using the Transverse Mercator definition: the meridian arc integrated to a complex latitude."""
    lon, lat, epsg = np.broadcast_arrays(lon, lat, epsg)
    e = np.sqrt(ECCENTRICITY_SQUARED)
    sin_lat = np.sin(np.radians(lat))
    delta_lon = np.radians((lon - (epsg % 100 * 6 - 183) + 180) % 360 - 180)
    isometric_lat = np.arctanh(sin_lat) - e * np.arctanh(e * sin_lat) + 1j * delta_lon
    for _ in range(12):
        sin_lat = np.tanh(isometric_lat + e * np.arctanh(e * sin_lat))
    nodes, weights = np.polynomial.legendre.leggauss(24)
    complex_lat = np.arcsin(sin_lat)
    curvature = (
        1 - ECCENTRICITY_SQUARED * np.sin(complex_lat[..., None] * (nodes + 1) / 2) ** 2
    ) ** -1.5
    arc = (
        0.9996
        * RADIUS
        * (1 - ECCENTRICITY_SQUARED)
        * complex_lat
        * (curvature @ weights)
        / 2
    )
    return 500_000 + arc.imag, np.where(epsg > 32700, 10_000_000, 0) + arc.real


def compute_pixel_centres(georef: dict) -> tuple[np.ndarray, np.ndarray]:
    rows, cols = np.mgrid[: georef["height"], : georef["width"]] + 0.5
    return (
        georef["aff_a"] * cols + georef["aff_b"] * rows + georef["aff_c"],
        georef["aff_d"] * cols + georef["aff_e"] * rows + georef["aff_f"],
    )


def project_ring(ring: list[dict], georef: dict) -> tuple[np.ndarray, np.ndarray]:
    return to_utm(
        [vertex["lon"] for vertex in ring],
        [vertex["lat"] for vertex in ring],
        georef["epsg"],
    )


def compute_coverage_mask(ring: list[dict], georef: dict) -> np.ndarray:
    """Return a mask of the pixel centres inside the ring, using northward ray casting."""
    x, y = compute_pixel_centres(georef)
    xs, ys = project_ring(ring, georef)
    inside = np.zeros(x.shape, bool)
    for x0, y0, x1, y1 in zip(xs, ys, np.roll(xs, 1), np.roll(ys, 1)):
        if x0 != x1:
            inside ^= ((x0 > x) != (x1 > x)) & (
                y < y0 + (x - x0) * (y1 - y0) / (x1 - x0)
            )
    return inside
