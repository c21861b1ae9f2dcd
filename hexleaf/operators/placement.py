"""Validate each band file's georeference against the pixel grid of its tile."""

from pyspark.sql import DataFrame

from hexleaf.functions.expressions import derive_columns
from hexleaf.functions.georeference import AFFINE_COLUMNS
from hexleaf.functions.numbers import finite_or_null
from hexleaf.operators.resample import IS_FINE_BAND

GEOREFERENCE_COLUMNS = ["epsg", *AFFINE_COLUMNS, "height", "width"]

_ORIGIN_COLUMNS = ("aff_c", "aff_f")
_TOLERANCE = "1e-6"


def with_expected_georef(files: DataFrame, georefs: DataFrame) -> DataFrame:
    """Join on `tile` to add the tile's georeference as the struct column `expected`."""
    return files.join(
        georefs.selectExpr(
            "tile", f"struct({', '.join(GEOREFERENCE_COLUMNS)}) AS expected"
        ),
        "tile",
    )


def with_landed_georef(headers: DataFrame) -> DataFrame:
    """Add the georeference each file would have after ingestion as the struct column `landed`. Requires `band`."""
    affine_exprs = (
        f"{finite_or_null(name)} * {1 if name in _ORIGIN_COLUMNS else '_factor'} AS {name}"
        for name in AFFINE_COLUMNS
    )
    shape_exprs = (f"int({dim} div _factor) AS {dim}" for dim in ("height", "width"))
    return derive_columns(
        headers,
        _factor=f"if({IS_FINE_BAND}, 2, 1)",
        landed=f"struct(epsg, {', '.join([*affine_exprs, *shape_exprs])})",
    )


def with_placement_status(headers: DataFrame) -> DataFrame:
    """Apply `with_landed_georef` and add a `status` column that compares `landed` with `expected`.

    The status is the first of 'unreadable', 'wrong_crs', 'misplaced' and 'wrong_shape' that applies, otherwise 'ok'.
    """
    mismatch_conditions = (
        f"abs(landed.{name} - expected.{name}) > {_TOLERANCE} OR isnull(landed.{name}) > isnull(expected.{name})"
        for name in AFFINE_COLUMNS
    )
    return derive_columns(
        with_landed_georef(headers),
        status=f"""CASE WHEN fault IS NOT NULL THEN 'unreadable'
                        WHEN landed.epsg IS DISTINCT FROM expected.epsg THEN 'wrong_crs'
                        WHEN {" OR ".join(mismatch_conditions)} THEN 'misplaced'
                        WHEN landed.height != expected.height OR landed.width != expected.width THEN 'wrong_shape'
                        ELSE 'ok' END""",
    )
