"""GeoTIFF source and sink for raster blocks.

The unit of work is a block, not a file. Reads first convert the headers into a table of byte ranges per block, which
Spark filters and distributes across tasks, so any tile or strip size is supported. Writes compress each block within
its partition and shuffle only the compressed bytes, which a single task streams into the file.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexleaf.config import PixelWindow
from hexleaf.files import Folder, FileSystemPool
from hexleaf.functions.arrays import to_images
from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.functions.georeference import AFFINE_COLUMNS
from hexleaf.functions.spectral import BANDS
from hexleaf.operators.blocks import (
    ALIGNED_BLOCK_SCHEMA,
    BLOCK_SCHEMA,
    CONTENT_COLUMNS,
    PARTITION_KEY,
    POSITION_COLUMNS,
    RASTER_KEY,
    extent_aggregates,
)
from hexleaf.operators.joins import LookupTable, repartition_for_fanout
from hexleaf.operators.resample import downsample_image
from hexleaf.scratch import checkpoint_dataframe
from hexleaf.sources.tiff_format import (
    CorruptFileError,
    encode_tile,
    encode_header,
    read_header,
    read_tile,
)

BAND_PATH_EXPR = (
    "concat('scene_id=', url_encode(scene_id), '/', url_encode(band), '.tif')"
)
ZONE_PATH_EXPR = "concat('tile=', url_encode(tile), '/zones.tif')"
MISSING_FILE_ERROR = "the file is absent"

_HEADER_SCHEMA = f"""height int, width int, sample_type string, nodata int, epsg int,
    {", ".join(f"{name} double" for name in AFFINE_COLUMNS)}, tile_height int, tile_width int, in_strips boolean,
    compression int, predictor int, offsets array<bigint>, byte_counts array<bigint>, fault string"""
_ENCODING_COLUMNS = "path, height, sample_type, nodata, tile_height, tile_width, in_strips, compression, predictor"
_PIXELS_PER_BATCH = 2**22


class WindowReader(ExitStack):
    """Decodes windows from `compute_block_windows`, caching open files and the tiles of each file's last window."""

    def __init__(self, fs_pool: FileSystemPool) -> None:
        super().__init__()
        self._stores = fs_pool
        self._files = {}
        self._tiles = {}

    def file(self, path: str) -> pa.NativeFile:
        if path not in self._files:
            self._files[path] = self.enter_context(self._stores.open(path))
        return self._files[path]

    def block(self, window: dict) -> dict:
        """Return a window's height, width and pixels, or an error block if the file is corrupt or missing."""
        try:
            image = self._image(window)
        except CorruptFileError as error:
            return make_error_block(str(error))
        except FileNotFoundError:
            return make_error_block(MISSING_FILE_ERROR)
        image = downsample_image(image) if window.get("is_halved") else image
        return {
            "height": image.shape[0],
            "width": image.shape[1],
            "pixels": image.astype(np.int32).ravel(),
        }

    def _image(self, window: dict) -> np.ndarray:
        path, top, left, bottom, right = itemgetter(
            "path", "top", "left", "bottom", "right"
        )(window)
        image = np.empty((bottom - top, right - left), np.int32)
        cached_tiles, self._tiles[path] = self._tiles.get(path, {}), {}
        for tile in window["tiles"]:
            row, col = origin = tile["top"], tile["left"]
            if origin not in cached_tiles:
                cached_tiles[origin] = read_tile(
                    self.file(path), window, tile["offset"], tile["size"], row
                )
            pixels = self._tiles[path][origin] = cached_tiles[origin]
            overlap = pixels[
                max(top - row, 0) : bottom - row, max(left - col, 0) : right - col
            ]
            image[max(row - top, 0) :, max(col - left, 0) :][
                : overlap.shape[0], : overlap.shape[1]
            ] = overlap
        return image


def read_headers(files: DataFrame, strict: bool = False) -> DataFrame:
    """Add shape, sample type, nodata, georeference and tile index to rows with a `path`.

    Corrupt or unsupported files get nulls and a `fault`, and missing files are dropped. If `strict`, missing files and
    files truncated before the end of their last tile also get a `fault`.
    """
    schema = StructType(
        [*files.schema, *StructType.fromDDL(_HEADER_SCHEMA)]
    ).toNullable()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        fs_pool = FileSystemPool()
        for row in _rows(batches):
            try:
                with fs_pool.open(row["path"]) as file:
                    header = read_header(file)
                    offset, size = max(zip(header["offsets"], header["byte_counts"]))
                    if strict and size and not file.read_at(1, offset + size - 1):
                        raise CorruptFileError(f"the tile at byte {offset} is cut off")
                yield row | header
            except FileNotFoundError:
                if strict:
                    yield row | {"fault": MISSING_FILE_ERROR}
            except (CorruptFileError, ValueError) as error:
                yield row | {"fault": str(error)}

    return _map_in_arrow_rows(
        repartition_for_fanout(files, "path"), read_partition, schema, 256
    )


def compute_block_windows(
    headers: DataFrame, keep: Sequence[str], size: int, is_halved: str = "false"
) -> DataFrame:
    """Explode valid `read_headers` rows into one row per block, with its read `window` in the source file.

    A window lists the byte ranges of the tiles it overlaps. Where `is_halved` is true, it is twice the block's height
    and width, and an odd trailing row or column of the file is dropped.
    """
    files = derive_columns(
        headers,
        is_halved=is_halved,
        scale="if(is_halved, 2, 1)",
        side=f"{size} * scale",
    )
    files = derive_columns(
        files, rows="height - height % scale", cols="width - width % scale"
    ).where("rows > 0 AND cols > 0")
    block_rows = derive_columns(files, top="explode(sequence(0, rows - 1, side))")
    blocks = derive_columns(block_rows, left="explode(sequence(0, cols - 1, side))")
    blocks = derive_columns(
        blocks, bottom="least(top + side, rows)", right="least(`left` + side, cols)"
    )
    index_expr = "int(down * ceil(width / tile_width) + across)"
    tile_expr = f"""struct(down * tile_height AS top, across * tile_width AS `left`,
                      offsets[{index_expr}] AS offset, byte_counts[{index_expr}] AS size)"""
    tile_row_expr = f"transform(sequence(`left` div tile_width, (`right` - 1) div tile_width), across -> {tile_expr})"
    tiles_expr = f"flatten(transform(sequence(top div tile_height, (bottom - 1) div tile_height), down -> {tile_row_expr}))"
    return blocks.selectExpr(
        *keep,
        "int(top div side) AS block_row",
        "int(`left` div side) AS block_col",
        f"struct({_ENCODING_COLUMNS}, is_halved, top, `left`, bottom, `right`, {tiles_expr} AS tiles) AS window",
    )


def read_blocks(
    files: DataFrame, size: int, window: PixelWindow | None = None
) -> DataFrame:
    """Read the raster at each row's `path` as blocks, keeping the other columns. `window` limits what is fetched.

    Bad files do not fail the job. An unreadable file produces a block with a `fault` and no pixels, as does each block
    that overlaps a corrupt tile.
    """
    key_schema = files.drop("path").schema
    headers = checkpoint_dataframe(read_headers(files))
    blocks = compute_block_windows(
        headers.where("fault IS NULL"), key_schema.names, size
    )
    if window:
        blocks = blocks.where(
            f"""window.top < {window.row + window.height} AND window.bottom > {window.row}
                AND window.left < {window.col + window.width} AND window.right > {window.col}"""
        )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        fs_pool = FileSystemPool()
        for _, file_rows in groupby(_rows(batches), lambda row: row["window"]["path"]):
            with WindowReader(fs_pool) as reader:
                yield from (row | reader.block(row["window"]) for row in file_rows)

    keyed_df = derive_columns(blocks, path="window.path", first_tile="window.tiles[0]")
    partitioned_df = repartition_for_fanout(
        keyed_df, "path", "first_tile.top"
    ).sortWithinPartitions("path", "first_tile", *POSITION_COLUMNS)
    schema = StructType(
        [*key_schema, *StructType.fromDDL(f"{BLOCK_SCHEMA}, fault string")]
    ).toNullable()
    error_df = derive_columns(
        headers.where("fault IS NOT NULL"),
        block_row="0",
        block_col="0",
        height="1",
        width="1",
    )
    return _map_in_arrow_rows(
        partitioned_df, decode_partition, schema, blocks_per_batch(size)
    ).union(error_df.to(schema))


def decode_aligned_blocks(windows: DataFrame, size: int) -> DataFrame:
    """Decode band windows partitioned by `PARTITION_KEY` into `ALIGNED_BLOCK_SCHEMA` rows, without shuffling pixels."""
    get_partition_key = itemgetter(*PARTITION_KEY)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        fs_pool = FileSystemPool()
        for scene_id, scene_rows in groupby(_rows(batches), itemgetter("scene_id")):
            with WindowReader(fs_pool) as reader:
                for partition_key, band_rows in groupby(scene_rows, get_partition_key):
                    blocks = {
                        BANDS[row["band"]]: reader.block(row["window"])
                        for row in band_rows
                    }
                    band_columns = {
                        f"{prefix}_{field}": block[field]
                        for prefix, block in blocks.items()
                        for field in block
                    }
                    yield {
                        "scene_id": scene_id,
                        **dict(zip(PARTITION_KEY, partition_key)),
                        **band_columns,
                    }

    sorted_df = windows.sortWithinPartitions("scene_id", *POSITION_COLUMNS)
    return _map_in_arrow_rows(
        sorted_df,
        decode_partition,
        StructType.fromDDL(ALIGNED_BLOCK_SCHEMA),
        blocks_per_batch(2 * size),
    )


def make_error_block(fault: str) -> dict:
    return {"height": 1, "width": 1, "fault": fault}


def blocks_per_batch(size: int) -> int:
    return max(1, _PIXELS_PER_BATCH // size**2)


def to_record_batches(
    rows: Iterable[dict], arrow_schema: pa.Schema, rows_per_batch: int
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, rows_per_batch):
        yield pa.RecordBatch.from_pylist(list(batch), arrow_schema)


def write_bands(
    blocks: DataFrame, folder: str, size: int, georefs: DataFrame | None = None
) -> DataFrame:
    """Write valid band blocks to scene_id=<id>/<band>.tif. `georefs` has one row per scene and band."""
    file_georefs = (
        None
        if georefs is None
        else georefs.selectExpr(f"{BAND_PATH_EXPR} AS file", "epsg", *AFFINE_COLUMNS)
    )
    return write_rasters(
        derive_columns(blocks, file=BAND_PATH_EXPR).drop(*RASTER_KEY),
        folder,
        size,
        file_georefs,
    )


def write_rasters(
    blocks: DataFrame,
    folder: str,
    size: int,
    georefs: DataFrame | None = None,
    nodata: int = 0,
) -> DataFrame:
    """Write the blocks of each `file` using the smallest sample type that fits, and return (file, path, size_bytes).

    A file spans from the origin to its furthest block. Gaps are filled with nodata and blocks are deduplicated. A file
    appears at its final path only once complete, so failed or retried tasks leave no partial output there.
    """
    if size % 16:
        raise ValueError(
            "TIFF tiles, and so the blocks, must be a multiple of 16 pixels a side"
        )
    target = Folder(blocks.sparkSession, folder)
    if target.exists():
        raise FileExistsError(
            f"{folder} exists; rasters are only written to a new folder"
        )
    root = target.uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        fs_pool = FileSystemPool()
        for name, records in groupby(_rows(batches), itemgetter("file")):
            path = f"{root}/{name}"
            yield {
                "file": name,
                "path": path,
                "size_bytes": fs_pool.put(path, _iter_file_chunks(records, size)),
            }

    file_metadata = _build_file_metadata(blocks, georefs, size, nodata)
    tiles = _compress_blocks(
        file_metadata.attach(
            blocks.selectExpr("file", *POSITION_COLUMNS, *CONTENT_COLUMNS), "file"
        ),
        size,
        nodata,
    )
    # The header needs every tile's byte count, so emit a length-only record per tile that sorts before the data.
    records = tiles.selectExpr(
        "* EXCEPT (data)",
        "length(data) AS byte_count",
        "posexplode(array(NULL, data)) AS (section, data)",
    )
    sorted_df = repartition_for_fanout(records, "file").sortWithinPartitions(
        "file", "section", *POSITION_COLUMNS
    )
    output_schema = StructType.fromDDL("file string, path string, size_bytes bigint")
    return checkpoint_dataframe(
        _map_in_arrow_rows(sorted_df, write_partition, output_schema)
    )


def _build_file_metadata(
    blocks: DataFrame, georefs: DataFrame | None, size: int, nodata: int
) -> LookupTable:
    min_expr = f"least({nodata}, min(array_min(pixels)))"
    max_expr = f"greatest({nodata}, max(array_max(pixels)))"
    sample_type = f"CASE WHEN {min_expr} < 0 OR {max_expr} > 65535 THEN '<i4' WHEN {max_expr} > 255 THEN '<u2' ELSE '<u1' END"
    rasters = blocks.groupBy("file").agg(
        *to_aliased_columns(
            **extent_aggregates(size), sample_type=sample_type, nodata=str(nodata)
        )
    )
    return LookupTable(
        rasters if georefs is None else rasters.join(georefs, "file", "left")
    )


def _compress_blocks(blocks: DataFrame, size: int, nodata: int) -> DataFrame:
    """Replace each block's pixels with an encoded TIFF tile in `data`, deduplicating blocks within each partition."""

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_keys = set()
        for batch in batches:
            keys = zip(*batch.select(["file", *POSITION_COLUMNS]).to_pydict().values())
            unseen_indices = {
                key: index for index, key in enumerate(keys) if key not in seen_keys
            }
            seen_keys.update(unseen_indices)
            deduped = batch.take(pa.array(unseen_indices.values(), pa.int32()))
            images = zip(
                to_images(deduped["pixels"], deduped["width"], nodata),
                deduped["sample_type"].to_pylist(),
            )
            data = pa.array(
                [
                    encode_tile(image, size, sample_type, nodata)
                    for image, sample_type in images
                ],
                pa.binary(),
            )
            yield deduped.drop_columns(CONTENT_COLUMNS).append_column("data", data)

    return blocks.mapInArrow(
        compress_partition,
        StructType([*blocks.drop(*CONTENT_COLUMNS).schema]).add("data", "binary"),
    )


def _iter_file_chunks(records: Iterator[dict], size: int) -> Iterator[bytes]:
    """Yield a file's header followed by its tiles. `records` must be sorted, with all tile lengths before tile data."""
    get_position = itemgetter(*POSITION_COLUMNS)
    sections = groupby(records, itemgetter("section"))
    _, length_records = next(sections)
    raster = next(length_records)
    byte_counts = {
        get_position(tile): tile["byte_count"]
        for tile in chain([raster], length_records)
    }
    empty_tile = encode_tile(
        np.empty((0, 0)), size, raster["sample_type"], raster["nodata"]
    )
    positions = list(
        np.ndindex(
            math.ceil(raster["raster_height"] / size),
            math.ceil(raster["raster_width"] / size),
        )
    )
    yield encode_header(
        raster,
        size,
        [byte_counts.get(position, len(empty_tile)) for position in positions],
    )

    _, data_records = next(sections)
    unique_tiles = (
        next(group)["data"] for _, group in groupby(data_records, get_position)
    )
    for position in positions:
        yield next(unique_tiles) if position in byte_counts else empty_tile


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _map_in_arrow_rows(
    rows: DataFrame, func: Callable, schema: StructType, rows_per_batch: int = 1024
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields individual rows as dicts."""
    arrow_schema = to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: to_record_batches(func(batches), arrow_schema, rows_per_batch),
        schema,
    )
