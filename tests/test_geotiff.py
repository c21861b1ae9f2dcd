"""Tests for GeoTIFF I/O, including lossless round trips and a file built by hand from the TIFF specification."""

import struct
import zlib
from contextlib import nullcontext
from types import SimpleNamespace
from unittest.mock import Mock, create_autospec
from urllib.error import HTTPError

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.datasource import EqualTo, In, LessThan
from pyspark.sql.types import StructType

from hexleaf.config import PixelWindow
from hexleaf.files import FileSystemPool
from hexleaf.functions.georeference import AFFINE_COLUMNS
from hexleaf.operators.blocks import block_defect_sql
from hexleaf.sources import band_source, geotiff, tiff_format
from tests.builders import (
    blocks,
    make_df,
    make_georef,
    blocks_to_image,
    collect_dicts,
    make_tiff_bytes,
    collect_tuples,
)


def test_round_trip_preserves_pixel_values_positions_and_georeference(spark, tmp_path):
    rng = np.random.default_rng(10)
    images = {
        ("plain", "B04"): rng.integers(0, 65536, (70, 45)),
        ("plain", "SCL"): rng.integers(0, 12, (1, 1)),
        ("odd/id: 100% é*", "B08"): rng.integers(-(2**31), 2**31, (33, 64)),
    }
    rows = [
        row
        for (scene, band), image in images.items()
        for row in blocks(image, scene_id=scene, band=band)
    ]
    del rows[0]
    rows[0]["pixels"][0] = None
    images["plain", "B04"][:32, :32] = images["plain", "B04"][0, 32] = 0
    georefs = [
        make_georef(scene_id="plain", band="B04"),
        make_georef(scene_id="plain", band="SCL", aff_b=3.0, epsg=32760),
    ]
    schema = f"scene_id string, band string, epsg int, {', '.join(f'{name} double' for name in AFFINE_COLUMNS)}"

    output_dir = tmp_path / "with space"
    duplicated_blocks = make_df(spark, "bronze_blocks", rows * 3).repartition(2)
    geotiff.write_bands(
        duplicated_blocks, str(output_dir), 32, make_df(spark, schema, georefs)
    )
    for ignored_path in (
        "scene_id=plain/B03.tif.tmp",
        "scene_id=plain/b03.tif",
        "scene_id=plain/old/B03.tif",
        "B03.tif",
    ):
        (output_dir / ignored_path).parent.mkdir(exist_ok=True)
        (output_dir / ignored_path).write_text("not an image")

    actual = collect_dicts(band_source.scan_band_files(spark, str(output_dir), 16))
    assert {(row["scene_id"], row["band"]) for row in actual} == images.keys()
    for key, image in images.items():
        assert np.array_equal(
            blocks_to_image(
                (row for row in actual if (row["scene_id"], row["band"]) == key), 16
            ),
            image,
        )
    paths = [
        (band, f"{output_dir}/scene_id=plain/{band}.tif") for band in ("B04", "SCL")
    ]
    files = make_df(spark, "band string, path string", paths)
    assert collect_tuples(
        geotiff.read_headers(files),
        "band",
        "sample_type",
        "nodata",
        "epsg",
        *AFFINE_COLUMNS,
    ) == [
        (georef["band"], dtype, 0, georef["epsg"], *map(georef.get, AFFINE_COLUMNS))
        for georef, dtype in zip(georefs, ("<u2", "<u1"))
    ]
    window_blocks = geotiff.read_blocks(
        files, 32, PixelWindow(row=32, col=30, height=32, width=3)
    )
    assert collect_tuples(window_blocks, "band", "block_row", "block_col") == [
        ("B04", 1, 0),
        ("B04", 1, 1),
    ]


def test_reads_big_endian_file_with_sparse_tile(spark, tmp_path):
    image = np.arange(256).reshape(16, 16) * 251 % 65536
    tile = zlib.compress((np.diff(image, prepend=0) % 65536).astype(">u2").tobytes())
    tags = {256: [20], 257: [10], 258: [16], 259: [8], 317: [2]}
    tags |= {322: [16], 323: [16], 324: [8, 0], 325: [len(tile), 0]}
    ifd_entries = b"".join(
        struct.pack(">HHIHH", tag, 3, len(values), *[*values, 0][:2])
        for tag, values in tags.items()
    )
    path = tmp_path / "by_hand.tif"
    path.write_bytes(
        b"MM"
        + struct.pack(">HI", 42, 8 + len(tile))
        + tile
        + struct.pack(">H", 9)
        + ifd_entries
        + bytes(4)
    )

    files = make_df(
        spark,
        "name string, path string",
        [("there", str(path)), ("gone", str(tmp_path / "gone.tif"))],
    )
    for block_size in (8, 6, 32):
        actual = blocks_to_image(
            collect_dicts(geotiff.read_blocks(files, block_size)), block_size
        )
        assert np.array_equal(actual, np.pad(image[:10], ((0, 0), (0, 4))))


@pytest.fixture
def band_folder(tmp_path) -> str:
    """Write three two-band scenes of 4 x 4 blocks with block size 16. Each pixel value is its row-major index."""
    image = np.arange(64 * 64).reshape(64, 64)
    for scene in ("a", "b", "c"):
        (tmp_path / f"scene_id={scene}").mkdir()
        (tmp_path / f"scene_id={scene}/B04.tif").write_bytes(make_tiff_bytes(image, 16))
        (tmp_path / f"scene_id={scene}/SCL.tif").write_bytes(
            make_tiff_bytes(image, 5, in_strips=True)
        )
    return str(tmp_path)


def test_filters_are_pushed_down_and_do_not_leak_between_scans(
    spark, band_folder, capsys
):
    predicate = "scene_id IN ('b', 'x') AND band = 'SCL' AND block_row = 1 AND block_col >= 2 AND width > 1"
    filtered = band_source.scan_band_files(spark, band_folder, 16, predicate)
    assert collect_tuples(filtered.selectExpr("scene_id", "band", "pixels[0]")) == [
        ("b", "SCL", 1056),
        ("b", "SCL", 1072),
    ]
    filtered.explain("formatted")
    assert "EqualTo(band,SCL)" in capsys.readouterr().out
    scan = band_source.scan_band_files(spark, band_folder, 16)
    assert scan.count() == 3 * 2 * 16
    unioned = scan.filter("scene_id = 'a'").union(
        scan.filter("scene_id = 'c' AND block_row = 0")
    )
    assert collect_tuples(unioned.groupBy("scene_id").count()) == [("a", 32), ("c", 8)]


def test_filters_prune_tile_reads_and_file_listing_is_distributed(
    band_folder, monkeypatch
):
    def measure_scan(*filters, tasks: int = 3) -> tuple[int, int, int]:
        monkeypatch.setattr(
            geotiff, "read_tile", read_spy := Mock(wraps=tiff_format.read_tile)
        )
        monkeypatch.setattr(
            FileSystemPool,
            "children",
            list_spy := create_autospec(list_children, side_effect=list_children),
        )
        source = band_source.BandFiles(
            {"path": band_folder, "block_size": 16, "tasks": tasks}
        )
        reader = source.reader(StructType().add("block_row", "integer"))
        assert not list(reader.pushFilters(list(filters)))
        partitions = reader.partitions()
        planning_list_calls = list_spy.call_count
        return (
            sum(
                len(batch)
                for partition in partitions
                for batch in reader.read(partition)
            ),
            read_spy.call_count,
            planning_list_calls,
        )

    list_children = FileSystemPool.children
    tiled_band_filter = EqualTo(("band",), "B04")
    assert measure_scan() == (96, 3 * (16 + 13), 1)
    assert (
        measure_scan(tiled_band_filter)
        == measure_scan(tiled_band_filter, tasks=12)
        == (48, 48, 1)
    )
    assert measure_scan(tiled_band_filter, EqualTo(("scene_id",), "b")) == (16, 16, 0)
    assert measure_scan(
        tiled_band_filter, LessThan(("block_row",), 1), In(("block_col",), (0, 3))
    ) == (6, 6, 1)


def test_file_over_4_gb_uses_64_bit_offsets():
    raster = {
        "raster_height": 16,
        "raster_width": 48,
        "sample_type": "<i4",
        "nodata": -1,
    }
    header_bytes = tiff_format.encode_header(raster, 16, [2**31] * 3)
    header = tiff_format.read_header(pa.BufferReader(header_bytes))
    assert header["offsets"] == tuple(len(header_bytes) + n * 2**31 for n in range(3))
    assert (header["nodata"], header["epsg"], header["aff_a"]) == (-1, None, None)


def test_corrupt_files_yield_defective_blocks_and_unsupported_compression_is_reported(
    spark, tmp_path
):
    tile = tiff_format.encode_tile(np.ones((16, 16)), 16, "<u1", 0)
    raster = {
        "raster_height": 16,
        "raster_width": 48,
        "sample_type": "<u1",
        "nodata": 0,
    }
    header = tiff_format.encode_header(raster, 16, [len(tile)] * 3)
    deflate, lzw = (struct.pack("<HHIH", 259, 3, 1, code) for code in (8, 5))
    # These files are intentionally corrupt.
    corrupt_files = {
        "text": b"no image",
        "torn": header[:30],
        "short": header + tile + tile[:4],
    }
    for name, content in {**corrupt_files, "lzw": header.replace(deflate, lzw)}.items():
        (tmp_path / name).write_bytes(content)

    files = make_df(
        spark,
        "name string, path string",
        [(name, str(tmp_path / name)) for name in corrupt_files],
    )
    actual = geotiff.read_blocks(files, 16).selectExpr(
        "name", "block_col", block_defect_sql(16)
    )
    assert collect_tuples(actual) == [
        ("short", 0, None),
        *(
            (name, col, "no_pixels")
            for name, col in (("short", 1), ("short", 2), ("text", 0), ("torn", 0))
        ),
    ]
    unsupported = geotiff.read_blocks(
        make_df(spark, "path string", [(str(tmp_path / "lzw"),)]), 16
    )
    assert collect_tuples(unsupported, "fault") == [
        ("TIFF compression 5 is not supported",)
    ]


def test_write_bands_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        geotiff.write_bands(make_df(spark, "bronze_blocks", []), str(tmp_path), 32)


def test_urls_are_read_with_http_range_requests(monkeypatch):
    def make_response(status: int):
        return nullcontext(SimpleNamespace(status=status, read=lambda: b"abc"))

    # The URL is a placeholder and the responses are mocked; no network requests are made.
    url = "https://example.com/red.tif"
    responses = [
        make_response(206),
        make_response(200),
        HTTPError(url, 404, "", {}, None),
        ConnectionError(),
    ]
    mock_urlopen = Mock(side_effect=responses)
    monkeypatch.setattr("hexleaf.files.urlopen", mock_urlopen)
    with FileSystemPool().open(url) as file:
        assert file.read_at(3, 10) == b"abc"
        assert mock_urlopen.call_args.args[0].get_header("Range") == "bytes=10-12"
        for error in (ValueError, FileNotFoundError, ConnectionError):
            with pytest.raises(error):
                file.read_at(3, 10)
    assert mock_urlopen.call_count == len(responses)
