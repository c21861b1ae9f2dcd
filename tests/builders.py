"""Builders for small test input tables. All ids, URLs and values are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexleaf.sources.inputs import SCHEMAS
from hexleaf.sources.tiff_format import encode_tile, encode_header


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_input_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Append one Parquet file to each named input table under `folder`."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            folder / f"{name}.parquet" / f"{uuid4().hex}.parquet",
        )
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only `columns`."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_georef(
    tile="T",
    height=40,
    width=40,
    pixel_size=500.0,
    x=600_000.0,
    y=4_900_020.0,
    **changes,
) -> dict:
    affine = {
        "aff_a": pixel_size,
        "aff_b": 0.0,
        "aff_c": x,
        "aff_d": 0.0,
        "aff_e": -pixel_size,
        "aff_f": y,
    }
    return {
        "tile": tile,
        "epsg": 32617,
        **affine,
        "height": height,
        "width": width,
        **changes,
    }


def item(
    scene_id,
    captured="2025-07-01T16:00:00Z",
    tile="T",
    cloud=10.0,
    nodata=0.0,
    indexed="2025-07-02",
    **changes,
):
    return {
        "scene_id": scene_id,
        "collection_id": "sentinel-2-l2a",
        "indexed_at": at(indexed),
        "bbox": [-80.0, 43.0, -79.0, 44.0],
        "props": {
            "datetime": captured,
            "grid_code": tile,
            "cloud_cover": cloud,
            "nodata_pct": nodata,
        },
        "assets": {
            name: {"href": f"https://example.com/{name}.tif"}
            for name in ("green", "red", "nir", "scl")
        },
        **changes,
    }


def cell(cell_idx, q=None, r=0, tile="T", **changes) -> dict:
    coordinates = {
        "hex_q": cell_idx if q is None else q,
        "hex_r": r,
        "lat": 44.0,
        "lon": -79.5,
    }
    coverage = {"area_km2": 5.0, "pixels_in_tile": 20, "water_pct": 0.0}
    return {
        "cell_idx": cell_idx,
        "tile": tile,
        "zone_no": cell_idx,
        **coordinates,
        **coverage,
        **changes,
    }


def load(
    scene_id,
    cell_idx,
    day="2025-07-01",
    ndvi=0.5,
    load_no=1,
    counts=(20, 20, 20),
    **changes,
) -> dict:
    return {
        "scene_id": scene_id,
        "cell_idx": cell_idx,
        "tile": "T",
        "observed_on": date.fromisoformat(day),
        "ndvi_mean": ndvi,
        "ndvi_std": 0.0,
        "ndwi_mean": -0.5,
        **dict(zip(("pixel_count", "observed_count", "valid_count"), counts)),
        "load_no": load_no,
        "loaded_at": at("2026-01-01"),
        **changes,
    }


def blocks(image, block_size: int = 32, **key_values) -> list[dict]:
    """Split an image into one row per block, adding the given key columns to each."""
    image = np.asarray(image)
    return [
        {
            **key_values,
            "block_row": top // block_size,
            "block_col": left // block_size,
            "height": block.shape[0],
            "width": block.shape[1],
            "pixels": block.ravel().tolist(),
        }
        for top in range(0, image.shape[0], block_size)
        for left in range(0, image.shape[1], block_size)
        for block in [image[top : top + block_size, left : left + block_size]]
    ]


def blocks_to_image(
    rows: Iterable[dict], block_size: int = 32, column: str = "pixels"
) -> np.ndarray:
    """Reassemble one raster's blocks into an image, filling missing blocks with 0."""
    rows = list(rows)
    shape = [
        max(block_size * row[f"block_{axis}"] + row[dim] for row in rows)
        for axis, dim in _AXES
    ]
    image = np.zeros(shape, np.int64)
    for row in rows:
        block = np.reshape(
            [value or 0 for value in row[column]], (row["height"], row["width"])
        )
        image[block_size * row["block_row"] :, block_size * row["block_col"] :][
            : row["height"], : row["width"]
        ] = block
    return image


def make_tiff_bytes(
    image: np.ndarray, tile_size: int, in_strips: bool = False, **georeference
) -> bytes:
    """Encode an image as a GeoTIFF. `tile_size` is the tile edge length, or the rows per strip if `in_strips`."""
    height, width = image.shape
    tile_width = width if in_strips else tile_size
    tiles = [
        encode_tile(
            image[top : top + tile_size, left : left + tile_width],
            None if in_strips else tile_size,
            "<u2",
            0,
        )
        for top in range(0, height, tile_size)
        for left in range(0, width, tile_width)
    ]
    raster = georeference | {
        "raster_height": height,
        "raster_width": width,
        "sample_type": "<u2",
        "nodata": 0,
    }
    return encode_header(
        raster, tile_size, list(map(len, tiles)), in_strips
    ) + b"".join(tiles)


_AXES = (("row", "height"), ("col", "width"))


def _to_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
