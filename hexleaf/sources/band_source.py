"""A Spark data source that reads raster blocks from band files laid out as scene_id=<id>/<band>.tif.

Planning lists only the scene directories, and skips the listing if a filter specifies the scene IDs. File discovery
and header reads run in tasks. Filters on scene_id, band, block_row and block_col prune files and byte ranges.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, product
from urllib.parse import quote_plus, unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexleaf.files import Folder, FileSystemPool
from hexleaf.functions.spectral import BANDS
from hexleaf.operators.blocks import BAND_BLOCK_SCHEMA, BLOCK_KEY
from hexleaf.operators.joins import get_shuffle_partitions
from hexleaf.sources.geotiff import (
    WindowReader,
    blocks_per_batch,
    make_error_block,
    to_record_batches,
)
from hexleaf.sources.tiff_format import CorruptFileError, read_header

_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices,
    datasource.StringStartsWith: str.startswith,
    datasource.StringContains: operator.contains,
}


def scan_band_files(
    spark: SparkSession, folder: str, size: int, where: str = "true"
) -> DataFrame:
    """Read the blocks matching `where` from a folder of band files, deriving scene and band from the paths.

    Other files are ignored, and decoding failures produce a block without pixels. Only `where` is pushed down.
    Spark 4.1 caches a single read plan per loaded source, so if downstream filters were also pushed down, two branches
    of a query would both receive the rows filtered for one of them.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(BandFiles)
    reader = spark.read.format(BandFiles.name()).options(
        block_size=size, tasks=get_shuffle_partitions(spark.range(0))
    )
    return (
        reader.load(Folder(spark, folder).uri)
        .where(where)
        .selectExpr("inline(array(struct(*)))")
    )


class BandFiles(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "band_files"

    def schema(self) -> str:
        return BAND_BLOCK_SCHEMA

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        options = self.options
        return _BandFileReader(
            options["path"],
            int(options["block_size"]),
            int(options["tasks"]),
            to_arrow_schema(schema),
        )


@dataclass
class _BandFilePartition(datasource.InputPartition):
    """An input split covering every `stripes`-th tile row, starting at `stripe`, of the files in `folders`."""

    folders: list[str]
    stripe: int
    stripes: int


class _BandFileReader(datasource.DataSourceReader):
    def __init__(
        self, root: str, size: int, tasks: int, arrow_schema: pa.Schema
    ) -> None:
        self._root = root
        self._size = size
        self._tasks = tasks
        self._layout = arrow_schema
        self._filters = {column: [] for column in BLOCK_KEY}

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for predicate in filters:
            if (
                type(predicate) in _FILTER_OPERATORS
                and predicate.attribute[0] in self._filters
            ):
                self._filters[predicate.attribute[0]].append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[_BandFilePartition]:
        """Distribute scenes round-robin, splitting files across tasks when there are fewer scenes than tasks."""
        folders = sorted(
            name
            for name in self._scene_folders()
            if self._wants("scene_id", _parse_scene_id(name))
        )
        num_groups = max(min(self._tasks, len(folders)), 1)
        num_stripes = self._tasks // num_groups
        return [
            _BandFilePartition(folders[group::num_groups], stripe, num_stripes)
            for group in range(num_groups)
            for stripe in range(num_stripes)
        ]

    def read(self, partition: _BandFilePartition) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            self._rows(partition), self._layout, blocks_per_batch(self._size)
        )

    def _rows(self, partition: _BandFilePartition) -> Iterator[dict]:
        fs_pool = FileSystemPool()
        band_by_filename = {
            f"{band}.tif": band for band in BANDS if self._wants("band", band)
        }
        for folder in partition.folders:
            for child in fs_pool.children(f"{self._root}/{folder}"):
                if child.is_file and child.base_name in band_by_filename:
                    key = {
                        "scene_id": _parse_scene_id(folder),
                        "band": band_by_filename[child.base_name],
                    }
                    with WindowReader(fs_pool) as reader:
                        path = f"{self._root}/{folder}/{child.base_name}"
                        yield from (
                            key | block
                            for block in self._blocks(reader, path, partition)
                        )

    def _blocks(
        self, reader: WindowReader, path: str, partition: _BandFilePartition
    ) -> Iterator[dict]:
        size = self._size
        try:
            header = read_header(reader.file(path))
        except (CorruptFileError, ValueError) as error:
            if (
                partition.stripe == 0
                and self._wants("block_row", 0)
                and self._wants("block_col", 0)
            ):
                yield {"block_row": 0, "block_col": 0, **make_error_block(str(error))}
            return
        rows, cols = (
            [
                index
                for index in range(-(-header[dimension] // size))
                if self._wants(column, index)
            ]
            for dimension, column in (("height", "block_row"), ("width", "block_col"))
        )
        # Read blocks that start in the same tile consecutively so the tile is decoded only once.
        row_groups = [
            list(group)
            for _, group in groupby(
                rows, lambda row: row * size // header["tile_height"]
            )
        ]
        col_groups = [
            list(group)
            for _, group in groupby(
                cols, lambda col: col * size // header["tile_width"]
            )
        ]
        for row_group, col_group in product(
            row_groups[partition.stripe :: partition.stripes], col_groups
        ):
            for row, col in product(row_group, col_group):
                yield {
                    "block_row": row,
                    "block_col": col,
                    **reader.block(_build_block_window(path, header, row, col, size)),
                }

    def _scene_folders(self) -> set[str]:
        for predicate in self._filters["scene_id"]:
            if isinstance(predicate, datasource.EqualTo | datasource.In):
                scene_ids = (
                    predicate.value
                    if isinstance(predicate, datasource.In)
                    else [predicate.value]
                )
                if all(
                    scene_id
                    and quote_plus(scene_id) == scene_id
                    and "~" not in scene_id
                    for scene_id in scene_ids
                ):
                    return {f"scene_id={scene_id}" for scene_id in scene_ids}
        folders = (
            child.base_name
            for child in FileSystemPool().children(self._root)
            if not child.is_file
        )
        return {name for name in folders if name.startswith("scene_id=")}

    def _wants(self, column: str, value: str | int) -> bool:
        return all(
            _FILTER_OPERATORS[type(predicate)](value, predicate.value)
            for predicate in self._filters[column]
        )


def _parse_scene_id(folder: str) -> str:
    return unquote_plus(folder.removeprefix("scene_id="))


def _build_block_window(path: str, header: dict, row: int, col: int, size: int) -> dict:
    """Build the read window for a single block, matching the output of `geotiff.compute_block_windows`."""
    top = row * size
    left = col * size
    tile_height = header["tile_height"]
    tile_width = header["tile_width"]
    bottom = min(top + size, header["height"])
    right = min(left + size, header["width"])
    tiles = [
        {
            "top": tile_row * tile_height,
            "left": tile_col * tile_width,
            "offset": header["offsets"][index],
            "size": header["byte_counts"][index],
        }
        for tile_row, tile_col in product(
            range(top // tile_height, -(-bottom // tile_height)),
            range(left // tile_width, -(-right // tile_width)),
        )
        for index in [tile_row * -(-header["width"] // tile_width) + tile_col]
    ]
    return header | {
        "path": path,
        "top": top,
        "left": left,
        "bottom": bottom,
        "right": right,
        "tiles": tiles,
    }
