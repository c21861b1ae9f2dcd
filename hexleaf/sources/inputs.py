"""Batch and streaming readers for the input tables, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hexleaf.files import Folder
from hexleaf.functions.expressions import derive_columns
from hexleaf.functions.georeference import AFFINE_COLUMNS
from hexleaf.functions.numbers import finite_or_null
from hexleaf.operators.blocks import BAND_BLOCK_SCHEMA, BLOCK_SCHEMA

SCHEMAS = {
    "tile_georefs": """
        tile string, epsg int, aff_a double, aff_b double, aff_c double, aff_d double, aff_e double,
        aff_f double, height int, width int""",
    "catalog_items": """
        scene_id string, collection_id string, indexed_at timestamp, bbox array<double>,
        props struct<datetime: string, grid_code: string, cloud_cover: double, nodata_pct: double,
                     remark: string>,
        assets map<string, struct<href: string>>""",
    "source_blocks": BAND_BLOCK_SCHEMA,
    "bronze_blocks": BAND_BLOCK_SCHEMA,
    "zone_blocks": f"tile string, {BLOCK_SCHEMA}",
    "grid_cells": """
        cell_idx bigint, tile string, zone_no int, hex_q int, hex_r int, lat double, lon double,
        area_km2 double, pixels_in_tile bigint, water_pct double""",
    "measurement_loads": """
        scene_id string, cell_idx bigint, tile string, observed_on date, ndvi_mean float, ndvi_std float,
        ndwi_mean float, pixel_count int, observed_count int, valid_count int, load_no bigint,
        loaded_at timestamp""",
    "area_polygons": """
        polygon_id bigint, tile string, area_kind string, area_name string,
        ring array<struct<lon: double, lat: double>>""",
    "spot_checks": "check_id bigint, cell_idx bigint, checked_at timestamp, verdict string, remark string",
    "stage_log": "line_id bigint, line_text string",
    "commit_log": "tile string, commit_no bigint, line_no int, line_text string",
    "object_listing": "object_key string, size_bytes bigint, modified_at timestamp",
}

# Columns where NaN or infinity represents a missing value. Nested numeric fields are cleaned where they are used.
_MEASURE_COLUMNS = {
    "tile_georefs": AFFINE_COLUMNS,
    "grid_cells": ["lat", "lon", "area_km2", "water_pct"],
    "measurement_loads": ["ndvi_mean", "ndvi_std", "ndwi_mean"],
}


@dataclass(frozen=True)
class InputTables:
    """Reads input tables stored in a folder as `<name>.parquet`, each either a single file or a directory."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).exists(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return _nullify_non_finite(
            name,
            self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            ),
        )

    def stream(self, name: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Stream the table's files as they arrive, in size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # The braces make the path a glob, which lets the file stream source read either a single file or a directory.
        return _nullify_non_finite(
            name, reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        )


def _nullify_non_finite(name: str, df: DataFrame) -> DataFrame:
    if name not in _MEASURE_COLUMNS:
        return df
    return derive_columns(
        df, **{column: finite_or_null(column) for column in _MEASURE_COLUMNS[name]}
    )
