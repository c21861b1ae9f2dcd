"""Bucketed storage for ingested rasters, so measurement can read them in one scan without a shuffle.

    <store>/blocks/landing=<id>/scene_month=<yyyyMM>/   one row per block (all bands), bucketed by `blocks.PARTITION_KEY`
    <store>/bands/                                      one row per ingested band: shape, georeference and landing ID

Each write is a landing. Its blocks become visible only once the bands table references it, so an interrupted or
corrupt write has no effect. A scene's latest landing contains all of its bands. Joining the two tables lets Spark
prune all other landing and month partitions.
"""

import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from hashlib import sha256
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexleaf.files import Folder
from hexleaf.functions.expressions import derive_columns, literal, to_aliased_columns
from hexleaf.functions.georeference import AFFINE_COLUMNS
from hexleaf.functions.keys import scene_month
from hexleaf.functions.spectral import BANDS
from hexleaf.operators.blocks import (
    ALIGNED_BLOCK_SCHEMA,
    CONTENT_COLUMNS,
    PARTITION_KEY,
    RASTER_KEY,
    AlignedBlocks,
    align_bands,
    repartition_by_location,
    extent_aggregates,
    find_scenes_with_bands,
)
from hexleaf.operators.joins import LookupTable
from hexleaf.operators.ordering import get_latest_records
from hexleaf.operators.resample import assemble_blocks
from hexleaf.sources.tables import WRITE_OPTIONS, Table

BUCKETS_CONF_KEY = "spark.hexleaf.bronzeBuckets"

_PARTITION_COLUMNS = ["landing", "scene_month"]
_BLOCKS_SCHEMA = f"{ALIGNED_BLOCK_SCHEMA}, landing string, scene_month string"
_BANDS_SCHEMA = f"""scene_id string, band string, height int, width int, epsg int,
    {", ".join(f"{name} double" for name in AFFINE_COLUMNS)}, landing string, version int"""
_REGISTRATION_LOCK = RLock()


class BlockStore:
    """Raster block store. `spark.hexleaf.bronzeBuckets` fixes the bucket count at creation (default: one per core)."""

    def __init__(self, spark: SparkSession, path: str, block_size: int) -> None:
        self.table = Table(spark, f"{path}/bands")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._size = block_size
        self._listed = None

    def replace(self, blocks: DataFrame) -> None:
        """Overwrite the store with valid blocks, allowing duplicates. Only the four supported bands are stored."""
        landing_id = self._write(align_bands(self.deal(blocks), keep=["stack"]))
        self._publish(
            derive_columns(self._described(landing_id), landing=literal(landing_id)),
            afresh=True,
        )

    def append(self, parts: DataFrame, rasters: DataFrame) -> DataFrame:
        """Assemble partial blocks (see `assemble_blocks`) and align their bands in one shuffle, then `land` them."""
        assembled_df = assemble_blocks(self.deal(parts), self._size, keep=["stack"])
        return self.land(
            align_bands(assembled_df, keep=["stack"]), rasters.select(*RASTER_KEY)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows with a scene and block position to match the store's bucketing."""
        return repartition_by_location(df, self._layout["buckets"])

    def land(self, aligned_df: DataFrame, rasters: DataFrame) -> DataFrame:
        """Atomically upsert `rasters` by (scene_id, band), from `ALIGNED_BLOCK_SCHEMA` rows partitioned by `deal`.

        `rasters` may include georeferences. Return its keys, with a `fault` for each band that had an error in any
        block. Those bands are not committed, but bands with no blocks are.
        """
        landing_id = self._write(aligned_df)
        existing_df = self._located(rasters).selectExpr(
            "scene_id", "landing AS earlier", "bands AS earlier_bands"
        )
        results = LookupTable(
            rasters.join(self._described(landing_id), RASTER_KEY, "left").join(
                existing_df, "scene_id", "left"
            ),
            sound="count_if(fault IS NULL)",
            joining="count_if(fault IS NULL AND earlier IS NOT NULL)",
        )
        valid_df = results.rows.filter("fault IS NULL")
        merged_landing_id = (
            self._write(self._reunited(valid_df, landing_id))
            if results.figures["joining"]
            else None
        )
        if results.figures["sound"]:
            self._publish(
                derive_columns(
                    valid_df,
                    landing=f"if(earlier IS NULL, {literal(landing_id)}, {literal(merged_landing_id)})",
                )
            )
        return results.rows.select(*RASTER_KEY, "fault")

    def landed(self) -> DataFrame:
        """Return the distinct (scene_id, band) keys that have been committed."""
        return self._entries().select(*RASTER_KEY).distinct()

    def bands(self) -> DataFrame:
        """Return each committed band's latest shape and georeference, and the table `version` that added them."""
        return get_latest_records(self._entries(), RASTER_KEY, "version").drop(
            "landing"
        )

    def read(self, scenes: LookupTable | None = None) -> DataFrame:
        """Read the given scenes (all by default), with one row per block and band."""
        return self._blocks_of(LookupTable(self._located(scenes and scenes.rows))).drop(
            "stack"
        )

    def scenes_with(self, bands: Sequence[str]) -> DataFrame:
        return find_scenes_with_bands(self._entries().filter("height > 0"), bands)

    def aligned(self, scenes: LookupTable, bands: Mapping[str, str]) -> AlignedBlocks:
        scene_landings = LookupTable(
            scenes.rows.join(self._located(scenes.rows).drop("bands"), "scene_id")
        ).rows
        keyed_dfs = (
            derive_columns(df, edition="concat(scene_id, '/', landing)")
            for df in (self._pruned(scene_landings), scene_landings)
        )
        return AlignedBlocks(*keyed_dfs, self._layout["buckets"])

    def _entries(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else self._spark.read.schema(_BANDS_SCHEMA).parquet()
        )

    def _located(self, scenes: DataFrame | None) -> DataFrame:
        """Return the latest `landing` and committed `bands` of the given scenes, or of all scenes if None."""
        entries = self._entries()
        entries = (
            entries
            if scenes is None
            else entries.join(scenes.select("scene_id"), "scene_id", "left_semi")
        )
        return entries.groupBy("scene_id").agg(
            *to_aliased_columns(
                landing="max_by(landing, version)", bands="collect_set(band)"
            )
        )

    def _pruned(self, scene_landings: DataFrame) -> DataFrame:
        """Read all rows of the partitions containing the given scenes. Only one row per partition is broadcast."""
        partitions = scene_landings.selectExpr(
            "landing", f"{scene_month('scene_id')} AS scene_month"
        ).distinct()
        # Dynamic partition pruning requires a filter on the build side. This one matches every landing.
        partition_filter = F.broadcast(partitions.filter("landing LIKE 'w%'"))
        return self._spark.table(self._registered()).join(
            partition_filter, _PARTITION_COLUMNS, "left_semi"
        )

    def _blocks_of(self, scene_landings: LookupTable) -> DataFrame:
        blocks = _unpivot_bands(
            scene_landings.attach(
                self._pruned(scene_landings.rows), "scene_id", "landing"
            ),
            CONTENT_COLUMNS,
        )
        return blocks.filter("height > 0 AND array_contains(bands, band)").select(
            *RASTER_KEY, *PARTITION_KEY, *CONTENT_COLUMNS
        )

    def _reunited(self, new_bands: DataFrame, landing_id: str) -> DataFrame:
        """Merge the new and existing bands of previously ingested scenes. They share buckets, so there is no shuffle."""
        scenes = new_bands.filter("earlier IS NOT NULL").groupBy(
            "scene_id", "earlier", "earlier_bands"
        )
        sources_expr = f"stack(2, {literal(landing_id)}, new, earlier, array_except(earlier_bands, new)) AS (landing, bands)"
        sources = LookupTable(
            scenes.agg(*to_aliased_columns(new="collect_set(band)")).selectExpr(
                "scene_id", sources_expr
            )
        )
        return align_bands(self._blocks_of(sources), keep=["stack"])

    def _described(self, landing_id: str) -> DataFrame:
        """Return the shape and any `fault` of each band in a landing, without reading pixel data."""
        landing_df = self._spark.table(self._registered()).filter(
            f"landing = {literal(landing_id)}"
        )
        blocks = _unpivot_bands(landing_df, ["height", "width", "fault"]).filter(
            "height > 0 OR fault IS NOT NULL"
        )
        shape_aggs = dict(
            zip(("height", "width"), extent_aggregates(self._size).values())
        )
        return blocks.groupBy(*RASTER_KEY).agg(
            *to_aliased_columns(**shape_aggs, fault="min(fault)")
        )

    def _write(self, df: DataFrame) -> str:
        landing_id = f"w{uuid4().hex}"
        output_df = derive_columns(
            df, landing=literal(landing_id), scene_month=scene_month("scene_id")
        )
        output_df.to(StructType.fromDDL(_BLOCKS_SCHEMA)).write.insertInto(
            self._registered()
        )
        return landing_id

    def _publish(self, bands: DataFrame, afresh: bool = False) -> None:
        version = str(self.table.current().number + 1)
        self.table.replace(
            derive_columns(bands, version=version).to(
                StructType.fromDDL(_BANDS_SCHEMA)
            ),
            None if afresh else (),
        )
        self._note_listed(version)

    def _registered(self) -> str:
        """Register the blocks as an external table and return its name. Spark reads bucketing only from the catalog.

        Partitions are recovered only if another application has committed data since this catalog was last synced.
        """
        table_name = self._name
        version = str(self.table.current().number)
        with _REGISTRATION_LOCK:
            if self._listed is None:
                self._listed = self._create_table()
            if self._listed != version:
                self._spark.catalog.recoverPartitions(table_name)
                self._note_listed(version)
        return table_name

    def _create_table(self) -> str:
        """Create the table if it does not exist. Return the bands table version its partitions were last synced to."""
        options = ", ".join(
            f"'{key}' '{value}'" for key, value in WRITE_OPTIONS.items()
        )
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({_BLOCKS_SCHEMA}) USING parquet OPTIONS ({options})
                PARTITIONED BY ({", ".join(_PARTITION_COLUMNS)})
                CLUSTERED BY ({", ".join(PARTITION_KEY)}) INTO {self._layout["buckets"]} BUCKETS
                LOCATION {literal(f"{self._folder.uri}/blocks")} TBLPROPERTIES (listed = '-1')"""
        )
        return (
            self._spark.sql(f"SHOW TBLPROPERTIES {self._name} (listed)")
            .collect()[0]
            .value
        )

    def _note_listed(self, version: str) -> None:
        self._spark.sql(
            f"ALTER TABLE {self._name} SET TBLPROPERTIES (listed = '{version}')"
        )
        self._listed = version

    @cached_property
    def _name(self) -> str:
        return (
            "hexleaf_blocks_"
            + sha256(f"{self._folder.uri} {self._layout['id']}".encode()).hexdigest()[
                :24
            ]
        )

    @cached_property
    def _layout(self) -> dict:
        with _REGISTRATION_LOCK:
            if not self._folder.exists("layout.json"):
                num_buckets = (
                    self._spark.conf.get(BUCKETS_CONF_KEY, None)
                    or self._spark.sparkContext.defaultParallelism
                )
                self._folder.add_text(
                    "layout.json",
                    json.dumps({"id": uuid4().hex, "buckets": int(num_buckets)}),
                )
        return json.loads(self._folder.read_text("layout.json"))


def _unpivot_bands(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    band_exprs = (
        f"'{band}', {', '.join(f'{prefix}_{field}' for field in fields)}"
        for band, prefix in BANDS.items()
    )
    return df.selectExpr(
        "*",
        f"stack({len(BANDS)}, {', '.join(band_exprs)}) AS (band, {', '.join(fields)})",
    )
