"""Conversions between UTM and WGS84 degrees, as SQL expressions that run in generated JVM code.

The method is Krueger's series to sixth order, as given in C. F. F. Karney, "Transverse Mercator with an
accuracy of a few nanometers", J. Geodesy 85 (2011). Each conversion is an ordered mapping of column expressions
for `derive_columns_with_barrier`.
"""

from collections.abc import Sequence

from hexleaf.functions.expressions import literal
from hexleaf.functions.numbers import finite_or_null

# WGS84 ellipsoid and UTM parameters.
_EQUATORIAL_RADIUS_M = 6378137.0
_FLATTENING = 1 / 298.257223563
_CENTRAL_SCALE_FACTOR = 0.9996
_FALSE_EASTING_M = 500_000
_FALSE_NORTHING_M = 10_000_000

# Series coefficients. Row j holds the factors of n^j to n^6, where n is the third flattening.
_FORWARD_SERIES = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
    (34729 / 80640, -3418889 / 1995840),
    (212378941 / 319334400,),
)
_INVERSE_SERIES = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360, 81 / 512, -96199 / 604800),
    (-1 / 48, -1 / 15, 437 / 1440, -46 / 105, 1118711 / 3870720),
    (-17 / 480, 37 / 840, 209 / 4480, -5569 / 90720),
    (-4397 / 161280, 11 / 504, 830251 / 7257600),
    (-4583 / 161280, 108847 / 3991680),
    (-20648693 / 638668800,),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45, -2854 / 675),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315, 2323 / 945),
    (56 / 15, -136 / 35, -1262 / 105, 73814 / 2835),
    (4279 / 630, -332 / 35, -399572 / 14175),
    (4174 / 315, -144838 / 6237),
    (601676 / 22275,),
)

_N = _FLATTENING / (2 - _FLATTENING)
_ECCENTRICITY = literal((_FLATTENING * (2 - _FLATTENING)) ** 0.5)
_SCALED_RECTIFYING_RADIUS = literal(
    _CENTRAL_SCALE_FACTOR
    * _EQUATORIAL_RADIUS_M
    / (1 + _N)
    * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)
)


def is_utm(epsg: str = "epsg") -> str:
    return f"({epsg} BETWEEN 32601 AND 32660 OR {epsg} BETWEEN 32701 AND 32760)"


def utm_to_lonlat(x: str = "x", y: str = "y", epsg: str = "epsg") -> dict[str, str]:
    """Return expressions that derive `lon` (within -180..180) and `lat`. Both are null unless `epsg` is a UTM zone."""
    correction = " + ".join(
        f"{coeff} * sin({2 * j} * _conformal)"
        for j, coeff in _series_coefficients(_CONFORMAL_TO_GEODETIC).items()
    )
    return {
        "_north": f"if({is_utm(epsg)}, (({y}) - {_false_northing(epsg)}) / {_SCALED_RECTIFYING_RADIUS}, NULL)",
        "_east": f"(({x}) - {_FALSE_EASTING_M}) / {_SCALED_RECTIFYING_RADIUS}",
        **_clenshaw_sum_steps(_INVERSE_SERIES),
        "_sinh_eta": "sinh(_eta)",
        "_conformal": "atan2(sin(_xi), hypot(_sinh_eta, cos(_xi)))",
        "_lon": f"{_central_meridian(epsg)} + degrees(atan2(_sinh_eta, cos(_xi)))",
        "_lat": f"degrees(_conformal + {correction})",
        "lon": finite_or_null("_lon - 360 * rint(_lon / 360)"),
        "lat": finite_or_null("_lat"),
    }


def lonlat_to_utm(
    lon: str = "lon", lat: str = "lat", epsg: str = "epsg"
) -> dict[str, str]:
    """Return expressions that derive `x` and `y` in metres. Both are null unless `epsg` is a UTM zone."""
    return {
        "_lambda": f"if({is_utm(epsg)}, radians(({lon}) - {_central_meridian(epsg)}), NULL)",
        "_sin_lat": f"sin(radians({lat}))",
        "_tan_conformal": f"sinh(atanh(_sin_lat) - {_ECCENTRICITY} * atanh({_ECCENTRICITY} * _sin_lat))",
        "_north": "atan2(_tan_conformal, cos(_lambda))",
        "_east": "atanh(sin(_lambda) / hypot(1, _tan_conformal))",
        **_clenshaw_sum_steps(_FORWARD_SERIES),
        "x": finite_or_null(f"{_FALSE_EASTING_M} + {_SCALED_RECTIFYING_RADIUS} * _eta"),
        "y": finite_or_null(
            f"{_false_northing(epsg)} + {_SCALED_RECTIFYING_RADIUS} * _xi"
        ),
    }


def _central_meridian(epsg: str) -> str:
    return f"({epsg} % 100 * 6 - 183)"


def _false_northing(epsg: str) -> str:
    return f"if({epsg} > 32700, {_FALSE_NORTHING_M}, 0)"


def _series_coefficients(series: Sequence[Sequence[float]]) -> dict[int, str]:
    return {
        j: literal(sum(factor * _N**power for power, factor in enumerate(row, j)))
        for j, row in enumerate(series, 1)
    }


def _clenshaw_sum_steps(series: Sequence[Sequence[float]]) -> dict[str, str]:
    """Return expressions for (_xi, _eta) = z + sum of c_j sin(2jz), where z is the complex number (_north, _east).

    Clenshaw's recurrence needs four transcendental calls per row instead of twenty-four.
    """
    steps = {
        "_sin": "sin(2 * _north)",
        "_cos": "cos(2 * _north)",
        "_sinh": "sinh(2 * _east)",
        "_cosh": "cosh(2 * _east)",
    }
    re, im, prev_re, prev_im = ["0D"] * 4
    for j, coeff in reversed(_series_coefficients(series).items()):
        steps[f"_re{j}"] = (
            f"2 * (_cos * _cosh * {re} + _sin * _sinh * {im}) - {prev_re} + {coeff}"
        )
        steps[f"_im{j}"] = (
            f"2 * (_cos * _cosh * {im} - _sin * _sinh * {re}) - {prev_im}"
        )
        re, im, prev_re, prev_im = f"_re{j}", f"_im{j}", re, im
    steps["_xi"] = f"_north + _sin * _cosh * {re} - _cos * _sinh * {im}"
    steps["_eta"] = f"_east + _sin * _cosh * {im} + _cos * _sinh * {re}"
    return steps
