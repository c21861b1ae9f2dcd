"""Read and write catalog items as JSON Lines files, using the provider's property names."""

from pyspark.sql import DataFrame, SparkSession

from hexleaf.functions.expressions import derive_columns

_PROPS_SCHEMA = "struct<datetime: string, grid_code: string, cloud_cover: double, nodata_pct: double, remark: string>"
_PROVIDER_PROPS_SCHEMA = """struct<datetime: string, `grid:code`: string, `eo:cloud_cover`: double,
    `s2:nodata_pixel_percentage`: double, remark: string>"""
_ASSETS_SCHEMA = "map<string, struct<href: string>>"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def write_items(items: DataFrame, path: str) -> None:
    """Export `catalog_items` rows to a new folder in the format expected by `read_items`."""
    export_df = derive_columns(items, props=f"cast(props AS {_PROVIDER_PROPS_SCHEMA})")
    export_df.write.json(path, timestampFormat=_TIMESTAMP_FORMAT)


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """Read exported items into the `catalog_items` schema."""
    schema = f"""scene_id string, collection_id string, indexed_at timestamp, bbox array<double>,
        props {_PROVIDER_PROPS_SCHEMA}, assets {_ASSETS_SCHEMA}"""
    items = spark.read.schema(schema).json(path)
    return derive_columns(
        items.filter("scene_id IS NOT NULL"), props=f"cast(props AS {_PROPS_SCHEMA})"
    )


def read_stac_items(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog dump with one STAC item per line into the `catalog_items` schema.

    Items are versioned by their `updated` timestamp, falling back to `created` and then to the capture time.
    """
    schema = f"""id string, collection string, bbox array<double>, assets {_ASSETS_SCHEMA},
        properties struct<datetime: string, created: string, updated: string, `grid:code`: string,
                          `eo:cloud_cover`: double, `s2:nodata_pixel_percentage`: double>"""
    timestamp_exprs = (
        f"try_cast(properties.{key} AS timestamp)"
        for key in ("updated", "created", "datetime")
    )
    items = spark.read.schema(schema).json(path).filter("id IS NOT NULL")
    return items.selectExpr(
        "id AS scene_id",
        "collection AS collection_id",
        f"coalesce({', '.join(timestamp_exprs)}, timestamp_seconds(0)) AS indexed_at",
        "bbox",
        """named_struct(
            'datetime', properties.datetime,
            'grid_code', properties.`grid:code`,
            'cloud_cover', properties.`eo:cloud_cover`,
            'nodata_pct', properties.`s2:nodata_pixel_percentage`,
            'remark', string(NULL)) AS props""",
        "assets",
    )
