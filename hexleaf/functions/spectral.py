"""Sentinel-2 bands and scene classes, with SQL expressions for spectral indices and pixel masks."""

from collections.abc import Sequence

from hexleaf.functions.expressions import array_literal, is_in

# Band id -> common name, which is also its catalog asset key and its per-pixel column name.
BANDS = {"B03": "green", "B04": "red", "B08": "nir", "SCL": "scl"}
REFLECTANCE_BANDS = ("B03", "B04", "B08")

# Scene classification (SCL) class names, indexed by code.
SCENE_CLASSES = (
    "no_data",
    "saturated",
    "dark",
    "cloud_shadow",
    "vegetation",
    "not_vegetated",
    "water",
    "unclassified",
    "cloud_medium",
    "cloud_high",
    "thin_cirrus",
    "snow",
)
CLEAR_CLASSES = (4, 5, 6, 7)
CLOUD_CLASSES = (8, 9, 10)
SHADOW_CLASS = 3
WATER_CLASS = 6


def _normalised_difference(band_a: str, band_b: str) -> str:
    total = f"(double({band_a}) + {band_b})"
    return f"if({total} > 0, (double({band_a}) - {band_b}) / {total}, NULL)"


def ndvi(red: str = "red", nir: str = "nir") -> str:
    """Compute NDVI: near 1 over dense vegetation, near 0 over bare ground, and null if there is no reflectance."""
    return _normalised_difference(nir, red)


def ndwi(green: str = "green", nir: str = "nir") -> str:
    """Compute NDWI, which is positive over open water."""
    return _normalised_difference(green, nir)


def is_observed() -> str:
    """Return a predicate for observed pixels, where none of the green, red, nir and scl columns is nodata."""
    return "(green > 0 AND red > 0 AND nir > 0 AND scl != 0)"


def is_valid(clear_classes: Sequence[int] = CLEAR_CLASSES) -> str:
    """Return a predicate for observed pixels in a clear class, which by default excludes cloud, shadow and snow."""
    return f"({is_observed()} AND {is_in('scl', clear_classes)})"


def scene_class_name(code: str) -> str:
    return f"coalesce(get({array_literal(SCENE_CLASSES)}, {code}), '?')"
