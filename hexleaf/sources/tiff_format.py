"""Encode and decode single-band GeoTIFFs according to TIFF 6.0, BigTIFF and OGC GeoTIFF 1.1.

A strip is treated as a tile spanning the full image width. Unlike edge tiles, the last strip is not padded.
"""

import math
import struct
import zlib
from collections.abc import Sequence
from enum import IntEnum

import numpy as np
import pyarrow as pa

from hexleaf.functions.georeference import AFFINE_COLUMNS


class Tag(IntEnum):
    WIDTH = 256
    HEIGHT = 257
    BITS_PER_SAMPLE = 258
    COMPRESSION = 259
    PHOTOMETRIC = 262
    STRIP_OFFSETS = 273
    SAMPLES_PER_PIXEL = 277
    ROWS_PER_STRIP = 278
    STRIP_BYTE_COUNTS = 279
    PREDICTOR = 317
    TILE_WIDTH = 322
    TILE_HEIGHT = 323
    TILE_OFFSETS = 324
    TILE_BYTE_COUNTS = 325
    SAMPLE_FORMAT = 339
    PIXEL_SCALE = 33550
    TIE_POINT = 33922
    TRANSFORMATION = 34264
    GEO_KEYS = 34735
    NODATA = 42113


# TIFF and GeoTIFF codes: field types (mapped to struct formats), sample formats, compression schemes and GeoKeys.
_FIELD_TYPES = {1: "B", 2: "c", 3: "H", 4: "I", 12: "d", 16: "Q"}
_SAMPLE_FORMATS = {1: "u", 2: "i"}
_UNCOMPRESSED = 1
_DEFLATE = 8
_OLD_DEFLATE = 32946
_ZSTD = 50000
_HORIZONTAL_PREDICTOR = 2
_MODEL_TYPE_KEY = 1024
_RASTER_TYPE_KEY = 1025
_PROJECTED_CRS_KEY = 3072

_TILE_TAGS = (Tag.TILE_OFFSETS, Tag.TILE_BYTE_COUNTS, Tag.TILE_WIDTH, Tag.TILE_HEIGHT)
_STRIP_TAGS = (Tag.STRIP_OFFSETS, Tag.STRIP_BYTE_COUNTS, Tag.ROWS_PER_STRIP)


class CorruptFileError(Exception):
    """Raised when a file is truncated or malformed. Valid but unsupported files raise ValueError instead."""


def read_header(file: pa.NativeFile) -> dict:
    """Read the shape, encoding, georeferencing and tile locations of the file's full-resolution image."""
    try:
        header = _parse_header_tags(*_read_tags(file))
        n_tiles = math.prod(
            math.ceil(header[dim] / header[f"tile_{dim}"])
            for dim in ("height", "width")
        )
        np.dtype(header["sample_type"])
    except (
        struct.error,
        LookupError,
        TypeError,
        ArithmeticError,
        MemoryError,
    ) as error:
        raise CorruptFileError("the header is cut short or garbled") from error
    if not 0 < n_tiles == len(header["offsets"]) == len(header["byte_counts"]):
        raise CorruptFileError("the header does not list every tile")
    return header


def _parse_header_tags(byte_order: str, tags: dict[int, tuple]) -> dict:
    def get_tag(tag: Tag, default: int | None = None) -> int:
        return tags.get(tag, [default])[0]

    if get_tag(Tag.SAMPLES_PER_PIXEL, 1) != 1:
        raise ValueError("only GeoTIFFs with one band are supported")
    if get_tag(Tag.SAMPLE_FORMAT, 1) not in _SAMPLE_FORMATS:
        raise ValueError("only whole-number samples are supported")
    if get_tag(Tag.COMPRESSION, _UNCOMPRESSED) not in (
        _UNCOMPRESSED,
        _DEFLATE,
        _OLD_DEFLATE,
        _ZSTD,
    ):
        raise ValueError(
            f"TIFF compression {get_tag(Tag.COMPRESSION)} is not supported"
        )
    geo_keys = tags.get(Tag.GEO_KEYS, ())
    nodata = b"".join(tags.get(Tag.NODATA, ())).strip(b"\0")
    in_strips = Tag.TILE_OFFSETS not in tags
    height = get_tag(Tag.HEIGHT)
    return {
        "height": height,
        "width": get_tag(Tag.WIDTH),
        "sample_type": f"{byte_order}{_SAMPLE_FORMATS[get_tag(Tag.SAMPLE_FORMAT, 1)]}{get_tag(Tag.BITS_PER_SAMPLE) // 8}",
        "nodata": int(float(nodata)) if nodata else None,
        "epsg": dict(zip(geo_keys[4::4], geo_keys[7::4])).get(_PROJECTED_CRS_KEY),
        **dict(zip(AFFINE_COLUMNS, _parse_affine(tags))),
        "tile_height": (
            min(get_tag(Tag.ROWS_PER_STRIP, height), height)
            if in_strips
            else get_tag(Tag.TILE_HEIGHT)
        ),
        "tile_width": get_tag(Tag.WIDTH if in_strips else Tag.TILE_WIDTH),
        "in_strips": in_strips,
        "compression": get_tag(Tag.COMPRESSION, _UNCOMPRESSED),
        "predictor": get_tag(Tag.PREDICTOR, 1),
        "offsets": tags[Tag.STRIP_OFFSETS if in_strips else Tag.TILE_OFFSETS],
        "byte_counts": tags[
            Tag.STRIP_BYTE_COUNTS if in_strips else Tag.TILE_BYTE_COUNTS
        ],
    }


def encode_header(
    raster: dict, tile_size: int, byte_counts: Sequence[int], in_strips: bool = False
) -> bytes:
    """Encode the file header and tags. Tiles must follow in row-major order, as cloud-optimised readers expect."""
    offsets_tag, byte_counts_tag, *size_tags = _STRIP_TAGS if in_strips else _TILE_TAGS
    is_bigtiff = sum(byte_counts) + 16 * len(byte_counts) > 2**32 - 2**16
    offset_fmt = "Q" if is_bigtiff else "I"
    sample_type = np.dtype(raster["sample_type"])
    tags = {
        Tag.WIDTH: ("I", [raster["raster_width"]]),
        Tag.HEIGHT: ("I", [raster["raster_height"]]),
        Tag.BITS_PER_SAMPLE: ("H", [8 * sample_type.itemsize]),
        Tag.COMPRESSION: ("H", [_DEFLATE]),
        Tag.PHOTOMETRIC: ("H", [1]),
        Tag.SAMPLES_PER_PIXEL: ("H", [1]),
        Tag.PREDICTOR: ("H", [_HORIZONTAL_PREDICTOR]),
        **dict.fromkeys(size_tags, ("H", [tile_size])),
        offsets_tag: (offset_fmt, [0] * len(byte_counts)),
        byte_counts_tag: ("I", byte_counts),
        Tag.SAMPLE_FORMAT: ("H", [1 if sample_type.kind == "u" else 2]),
        **_build_georeference_tags(raster),
        Tag.NODATA: (
            "c",
            [character.encode() for character in f"{raster['nodata']}\0"],
        ),
    }
    tags[offsets_tag] = (
        offset_fmt,
        np.cumsum([len(_pack_tags(tags, is_bigtiff)), *byte_counts[:-1]]),
    )
    return _pack_tags(tags, is_bigtiff)


def encode_tile(
    image: np.ndarray, tile_size: int | None, sample_type: str, nodata: int
) -> bytes:
    """Encode a tile padded with nodata to `tile_size`, or an unpadded strip if `tile_size` is None."""
    tile = np.full(
        (tile_size, tile_size) if tile_size else image.shape, nodata, sample_type
    )
    tile[: image.shape[0], : image.shape[1]] = image
    tile[:, 1:] = np.diff(tile, axis=1)
    return zlib.compress(tile.tobytes())


def read_tile(
    file: pa.NativeFile, header: dict, offset: int, byte_count: int, top: int
) -> np.ndarray:
    """Decode the tile starting at row `top` into a 2D array. A sparse (zero-byte) tile is filled with nodata."""
    n_rows = (
        min(header["tile_height"], header["height"] - top)
        if header["in_strips"]
        else header["tile_height"]
    )
    shape = (n_rows, header["tile_width"])
    sample_type = np.dtype(header["sample_type"])
    if byte_count == 0:
        return np.full(shape, header["nodata"] or 0)
    data = file.read_at(byte_count, offset)
    try:
        if header["compression"] == _ZSTD:
            data = pa.decompress(
                data, shape[0] * shape[1] * sample_type.itemsize, "zstd"
            )
        elif header["compression"] != _UNCOMPRESSED:
            data = zlib.decompress(data)
        tile = (
            np.frombuffer(data, sample_type)
            .reshape(shape)
            .astype(sample_type.newbyteorder("="))
        )
    except (OSError, ValueError, zlib.error) as error:
        raise CorruptFileError(
            f"the tile at byte {offset} cannot be decoded"
        ) from error
    return (
        tile.cumsum(axis=1, dtype=tile.dtype)
        if header["predictor"] == _HORIZONTAL_PREDICTOR
        else tile
    )


def _read_tags(file: pa.NativeFile) -> tuple[str, dict[int, tuple]]:
    header_bytes = file.read_at(16, 0)
    byte_order = {b"II": "<", b"MM": ">"}.get(header_bytes[:2])
    if byte_order is None:
        raise CorruptFileError("not a TIFF file")

    def unpack_at(fmt: str, offset: int) -> tuple:
        return struct.unpack(
            byte_order + fmt, file.read_at(struct.calcsize(byte_order + fmt), offset)
        )

    is_bigtiff = struct.unpack_from(byte_order + "H", header_bytes, 2) == (43,)
    count_fmt, offset_fmt, offset_size = ("Q", "Q", 8) if is_bigtiff else ("H", "I", 4)
    (ifd_offset,) = struct.unpack_from(
        byte_order + offset_fmt, header_bytes, offset_size
    )
    (n_entries,) = unpack_at(count_fmt, ifd_offset)
    entries = file.read_at(
        n_entries * (4 + 2 * offset_size), ifd_offset + struct.calcsize(count_fmt)
    )
    tags = {}
    for tag, field_type, n_values, value in struct.iter_unpack(
        f"{byte_order}HH{offset_fmt}{offset_size}s", entries
    ):
        if field_type in _FIELD_TYPES:
            fmt = f"{n_values}{_FIELD_TYPES[field_type]}"
            is_inline = struct.calcsize(byte_order + fmt) <= offset_size
            (offset,) = struct.unpack(byte_order + offset_fmt, value)
            tags[tag] = (
                struct.unpack_from(byte_order + fmt, value)
                if is_inline
                else unpack_at(fmt, offset)
            )
    return byte_order, tags


def _pack_tags(tags: dict[int, tuple[str, Sequence]], is_bigtiff: bool) -> bytes:
    offset_fmt, offset_size = ("Q", 8) if is_bigtiff else ("I", 4)
    header = b"II" + (
        struct.pack("<HHHQQ", 43, 8, 0, 16, len(tags))
        if is_bigtiff
        else struct.pack("<HIH", 42, 8, len(tags))
    )
    values_start = len(header) + len(tags) * (4 + 2 * offset_size) + offset_size
    type_codes = {fmt: code for code, fmt in _FIELD_TYPES.items()}
    overflow_values = b""
    for tag, (fmt, values) in sorted(tags.items()):
        packed = struct.pack(f"<{len(values)}{fmt}", *values)
        if len(packed) > offset_size:
            offset = values_start + len(overflow_values)
            overflow_values += packed + b"\0" * (len(packed) % 2)
            packed = struct.pack(f"<{offset_fmt}", offset)
        header += struct.pack(
            f"<HH{offset_fmt}{offset_size}s", tag, type_codes[fmt], len(values), packed
        )
    return header + bytes(offset_size) + overflow_values


def _build_georeference_tags(raster: dict) -> dict:
    if raster.get("epsg") is None:
        return {}
    a, b, c, d, e, f = (
        math.nan if raster[name] is None else raster[name] for name in AFFINE_COLUMNS
    )
    geo_keys = [
        1,
        1,
        0,
        3,
        _MODEL_TYPE_KEY,
        0,
        1,
        1,
        _RASTER_TYPE_KEY,
        0,
        1,
        1,
        _PROJECTED_CRS_KEY,
        0,
        1,
        raster["epsg"],
    ]
    tags = {Tag.GEO_KEYS: ("H", geo_keys)} if 0 < raster["epsg"] < 2**15 else {}
    if b == d == 0 and a > 0 > e:
        return {
            **tags,
            Tag.PIXEL_SCALE: ("d", [a, -e, 0]),
            Tag.TIE_POINT: ("d", [0, 0, 0, c, f, 0]),
        }
    return {
        **tags,
        Tag.TRANSFORMATION: ("d", [a, b, 0, c, d, e, 0, f, 0, 0, 0, 0, 0, 0, 0, 1]),
    }


def _parse_affine(tags: dict[int, tuple]) -> tuple:
    if Tag.TRANSFORMATION in tags:
        a, b, _, c, d, e, _, f = tags[Tag.TRANSFORMATION][:8]
        return a, b, c, d, e, f
    if Tag.PIXEL_SCALE in tags and Tag.TIE_POINT in tags:
        (scale_x, scale_y), (col, row, _, x, y) = (
            tags[Tag.PIXEL_SCALE][:2],
            tags[Tag.TIE_POINT][:5],
        )
        return scale_x, 0.0, x - col * scale_x, 0.0, -scale_y, y + row * scale_y
    return (None,) * len(AFFINE_COLUMNS)
