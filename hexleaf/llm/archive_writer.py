"""Write web pages as WARC 1.1 records in ZIP packages (WACZ), deduplicating identical payloads."""

import gzip
import hashlib
import json
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame

from hexleaf.files import Folder, FileSystemPool
from hexleaf.llm.groups import broadcast_if_small, with_group_aggregates
from hexleaf.scratch import staging

PAGE_ID_HEADER = "warc-page-id"
MIN_REVISIT_BYTES = 100
MAX_RECORDS_PER_PACKAGE = 100_000

_MANIFEST_SCHEMA = "package string, size_bytes bigint, n_records bigint"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_ARCHIVE = "data.warc.gz"
_INDEX = "indexes/index.cdxj"
# Punctuation that is allowed in a URI without percent-encoding.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_ROWS_PER_BATCH = 256


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_records: int = MAX_RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write one record per row of pages_df(page_id, url, html) to a new directory and return the persisted manifest.

    The manifest has the columns package, size_bytes and n_records. It lists only packages written by successful
    tasks. Read packages through the manifest, because a lost executor may leave orphaned files behind.

    The payload is the UTF-8 encoded html, or empty if html is null. Among identical payloads of at least
    `min_revisit_bytes`, the lowest page_id is written as a response record and the rest as revisit records that refer
    to it. Duplicate rows produce duplicate records, and rows with a null id are always responses. A page without a
    URL gets a URN, and unsafe characters are percent-encoded.
    """
    spark = pages_df.sparkSession
    target = Folder(spark, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    root = target.uri
    captured_at_utc = captured_at.astimezone(UTC)
    payloads_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads_df = payloads_df.selectExpr("*", "sha2(payload, 256) AS digest")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_pool = FileSystemPool()
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        pages = (page for chunk in chunks for page in chunk.to_pylist())
        for first_page in pages:
            package_uri = f"{root}/{uuid4().hex}.wacz"
            with fs_pool.create(package_uri) as file:
                n_records = _write_package(
                    file, chain([first_page], pages), package_records, captured_at_utc
                )
                size = file.tell()
            yield pa.record_batch(
                {
                    "package": [package_uri],
                    "size_bytes": [size],
                    "n_records": [n_records],
                }
            )

    with staging(spark) as stage:
        digests_df = stage(
            payloads_df.filter(f"length(payload) >= {min_revisit_bytes}").select(
                "page_id", "digest"
            )
        )
        revisits_df = with_group_aggregates(
            digests_df, ["digest"], "page_id", original=("min", "page_id")
        )
        revisits_df = stage(revisits_df.filter("page_id > original").distinct())
        records_df = payloads_df.join(
            broadcast_if_small(revisits_df), ["page_id", "digest"], "left"
        )
        records_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{root}/manifest"
        )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root}/manifest")


def _write_package(
    file: pa.NativeFile, pages: Iterator[dict], max_records: int, captured_at: datetime
) -> int:
    """Stream up to `max_records` pages into a package, one gzip member per record, and return the record count."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_ARCHIVE}", "w", force_zip64=True) as archive:
            for _, page in zip(range(max_records), pages):
                url = quote(
                    page["url"] or f"urn:page:{page['page_id']}", _URI_SAFE_CHARS
                )
                record = gzip.compress(
                    _serialize_record(page, url, date), compresslevel=1, mtime=0
                )
                entry = {
                    "url": url,
                    "filename": _ARCHIVE,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_surt_key(url)} {cdx_timestamp} {json.dumps(entry)}\n"
                )
                checksum.update(record)
                offset += archive.write(record)
        index = "".join(sorted(index_lines)).encode()
        resources = [
            {
                "path": f"archive/{_ARCHIVE}",
                "hash": f"sha256:{checksum.hexdigest()}",
                "bytes": offset,
            },
            {
                "path": _INDEX,
                "hash": f"sha256:{hashlib.sha256(index).hexdigest()}",
                "bytes": len(index),
            },
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED, 1)
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _serialize_record(page: dict, url: str, date: str) -> bytes:
    is_revisit = page["original"] is not None
    http_headers = (
        f"{_HTTP_RESPONSE_HEADERS}Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    block = http_headers.encode() + (b"" if is_revisit else page["payload"])
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n"
        for name, value in warc_headers.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so that a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _surt_key(url: str) -> str:
    """Return the SURT sort key for the index: the URL without its scheme and with the host labels reversed."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
