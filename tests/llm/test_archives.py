"""Tests for WACZ packages: round trips, parity with zipfile, and corrupt input. All pages are synthetic."""

import gzip
import io
import json
import zipfile
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest

from hexleaf.llm import archive_reader, archive_writer, queries, zip_directory
from tests.builders import make_df, collect_dicts, collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, no_broadcasts, with_conflicting_columns

CAPTURED_AT = datetime(2026, 1, 2, tzinfo=UTC)


class ByteCountingFile:
    def __init__(self, data: bytes) -> None:
        self.file = pa.BufferReader(data)
        self.bytes_read = 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.bytes_read += size
        return self.file.read_at(size, offset)


def make_pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def record(record_id: int) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:{record_id}\r\nContent-Length: 9\r\n\r\n"
    return f"{header}body\r\n\r\n{record_id}\r\n\r\n".encode()


def make_third_party_package(
    archive_compression: int = zipfile.ZIP_STORED, more_index: bytes = b""
) -> bytes:
    """Build a package as another tool might: one plain and one gzipped WARC, a multi-member gzip index, and a ZIP comment."""
    archives = {
        "a.warc": [record(0), record(1)],
        "b.warc.gz": [gzip.compress(record(n)) for n in (2, 3)],
    }
    index_lines = [b"!meta 0 {}\n", more_index]
    for name, records in archives.items():
        for i, record_bytes in enumerate(records):
            entry = {
                "url": f"{name}/{i}",
                "filename": name,
                "offset": str(i * len(records[0])),
            }
            index_lines.append(
                f"key 2026 {json.dumps(entry | {'length': len(record_bytes)})}\n".encode()
            )
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = (
            b"PK\x05\x06 is also the signature that a reader looks for here"
        )
        package.writestr(
            "indexes/index.cdx.gz", b"".join(map(gzip.compress, index_lines))
        )
        package.writestr("filler", bytes(500_000))
        for name, records in archives.items():
            package.writestr(f"archive/{name}", b"".join(records), archive_compression)
    return buffer.getvalue()


@pytest.mark.parametrize("is_zip64", [False, True])
def test_locates_members_using_only_central_directory(monkeypatch, is_zip64):
    if is_zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    data = make_third_party_package(zipfile.ZIP_DEFLATED)
    # zipfile would mistake the signature in the comment for the end-of-central-directory record.
    with zipfile.ZipFile(
        io.BytesIO(data.replace(b"PK\x05\x06 is", b"This is"))
    ) as package:
        expected = {name: package.read(name) for name in package.namelist()}
    if is_zip64:
        eocd_offset = data.index(b"PK\x06\x07") + 20
        data = data[: eocd_offset + 8] + b"\xff" * 12 + data[eocd_offset + 20 :]
    file = ByteCountingFile(data)
    members = list(zip_directory.iter_members(file, len(data)))
    assert file.bytes_read < 70_000
    assert {
        member.name: b"".join(zip_directory.iter_member_bytes(file, member))
        for member in members
    } == expected


def test_reads_third_party_packages_and_reports_corruption_as_error_rows(
    spark, tmp_path
):
    out_of_bounds_entry = (
        b'key 2026 {"filename": "a.warc", "offset": 0, "length": 9999}\n'
    )
    misaligned_entry = b'key 2026 {"filename": "a.warc", "offset": 3, "length": 20}\n'
    files = {
        "sound": make_third_party_package(),
        "lines": make_third_party_package(
            more_index=b"torn {\n" + out_of_bounds_entry + misaligned_entry
        ),
        "deflated": make_third_party_package(zipfile.ZIP_DEFLATED),
        "cut": make_third_party_package()[:-100],
        "unindexed": make_third_party_package().replace(b"indexes/", b"others_/"),
    }
    for name, data in files.items():
        (tmp_path / f"{name}.wacz").write_bytes(data)
    locations = archive_reader.read_indexes(
        archive_reader.list_packages(spark, str(tmp_path))
    )
    records = collect_dicts(archive_reader.read_records(locations, span_bytes=64))

    def summarize_package(name: str) -> tuple[list, int]:
        rows = [row for row in records if row["package"].endswith(f"/{name}.wacz")]
        valid_records = sorted(
            (row["url"], row["payload"]) for row in rows if not row["error"]
        )
        return valid_records, len(rows) - len(valid_records)

    expected = [(f"urn:{i}", f"body\r\n\r\n{i}".encode()) for i in range(4)]
    assert list(map(summarize_package, files)) == [
        (expected, 0),
        (expected, 3),
        ([], 2),
        ([], 1),
        ([], 1),
    ]
    filtered_df = archive_reader.read_records(locations.filter("url = 'b.warc.gz/1'"))
    assert collect_tuples(filtered_df, "url") == [("urn:3",), ("urn:3",)]


def test_writer_produces_valid_zip_files_and_never_overwrites(spark, tmp_path):
    pages = make_pages(
        spark,
        [
            (page_id, "http://a.example/x y\r\nEvil: 1", "é" * 60)
            for page_id in range(7)
        ],
    ).coalesce(1)
    manifest = archive_writer.write_packages(
        pages, str(tmp_path / "new"), CAPTURED_AT, package_records=3
    )
    assert collect_tuples(manifest, "n_records") == [(1,), (3,), (3,)]
    warc_bytes = b""
    for path in (tmp_path / "new").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
    assert (
        warc_bytes.count(("é" * 60).encode()) == 1
        and warc_bytes.count(b"WARC-Type: revisit") == 6
    )
    assert (
        warc_bytes.count(b"WARC-Target-URI: http://a.example/x%20y%0D%0AEvil:%201\r\n")
        == 7
    )
    with pytest.raises(FileExistsError):
        archive_writer.write_packages(pages, str(tmp_path / "new"), CAPTURED_AT)


def assert_round_trip(spark, data_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.register("pages", queries.read(spark, data_dir, "pages").toArrow())
        expected = conn.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archive_round_trip(spark, data_dir), expected)


def test_edge_case_pages_round_trip_without_broadcast_joins(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "x" * 99, "é" * 50, "WARC/1.1\r\n\r\n" * 20] * 3
    rows = [(40 - i, [None, "", "urn:x"][i % 3], text) for i, text in enumerate(texts)]
    pages = make_pages(spark, [*rows, rows[-1], rows[10], (None, None, "é" * 50)])
    pages.repartition(3).write.parquet(f"{tmp_path}/odd/pages.parquet")
    pages.limit(0).write.parquet(f"{tmp_path}/empty/pages.parquet")
    with no_broadcasts(spark):
        assert_round_trip(spark, f"{tmp_path}/odd")
    assert_round_trip(spark, f"{tmp_path}/empty")


def test_query_matches_reference_sql(spark, larger_data_dir):
    assert_round_trip(spark, larger_data_dir)
