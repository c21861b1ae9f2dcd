"""Read records from ZIP-packaged web archives (WACZ) in place, without extracting them.

A package contains WARC files as uncompressed ZIP members under `archive/`, and CDXJ indexes under `indexes/`. One task
per package parses the ZIP directory and streams the indexes to produce byte ranges. Spark groups the ranges into spans
of a few megabytes, each of which any task can fetch with a single range read. Large packages are therefore read in
parallel, and filtering the index (e.g. on `url`) fetches only the matching records.
"""

import gzip
import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hexleaf.files import FileSystemPool
from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.llm import zip_directory
from hexleaf.llm.groups import salted_join
from hexleaf.operators.joins import repartition_for_fanout

SPAN_BYTES = 4 * 2**20

_LOCATION_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
# Exceptions raised by corrupt data. File system errors are excluded so that they fail the task and Spark retries it.
_CORRUPT_DATA_ERRORS = (
    ValueError,
    KeyError,
    TypeError,
    EOFError,
    struct.error,
    zlib.error,
    gzip.BadGzipFile,
)
_LOCATIONS_PER_BATCH = 10_000
_PAYLOAD_BYTES_PER_BATCH = 8 * 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_TERMINATOR = b"\r\n\r\n"


def list_packages(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the .wacz files under a directory as (`package`, `size_bytes`) rows."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.wacz", recursiveFileLookup=True)
        .load(directory)
    )
    return files_df.selectExpr("path AS package", "length AS size_bytes")


def read_indexes(packages_df: DataFrame) -> DataFrame:
    """Return the `package`, `url` and byte range (`offset`, `length`) within the package of each indexed record.

    `packages_df` must have `package` and `size_bytes` columns. A malformed index line, a corrupt package or a package
    without an index produces a row with `error` set instead.
    """

    def read_locations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_pool = FileSystemPool()
        locations = (
            location
            for batch in batches
            for row in batch.to_pylist()
            for location in _read_package_index(fs_pool, **row)
        )
        for location_batch in batched(locations, _LOCATIONS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(location_batch, _LOCATION_SCHEMA)

    unique_packages_df = repartition_for_fanout(
        packages_df.select("package", "size_bytes"), "package"
    ).distinct()
    return unique_packages_df.mapInArrow(
        read_locations, from_arrow_schema(_LOCATION_SCHEMA)
    )


def read_records(locations_df: DataFrame, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Read the WARC records at the locations returned by `read_indexes`, one row per record.

    The columns are `package`, `offset`, `record_type`, `record_id`, `original_id` (the record a revisit refers to),
    `url`, `headers` (WARC headers keyed by lowercase name), `payload` (without HTTP headers) and `error`. For a corrupt
    record or invalid location, only `package`, `offset` and `error` are populated.
    """

    def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_pool = FileSystemPool()
        records = []
        buffered_bytes = 0
        for batch in batches:
            for package, locations in zip(batch["package"], batch["places"]):
                for record in _read_span_records(
                    fs_pool, package.as_py(), locations.as_py()
                ):
                    records.append(record)
                    buffered_bytes += len(record.get("payload", b""))
                    if (
                        buffered_bytes >= _PAYLOAD_BYTES_PER_BATCH
                        or len(records) >= _LOCATIONS_PER_BATCH
                    ):
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    spans_df = repartition_for_fanout(
        derive_columns(locations_df.drop("url"), span=f"offset DIV {span_bytes}"),
        "package",
        "span",
    )
    agg_cols = to_aliased_columns(
        places="sort_array(collect_set(struct(offset, length, error)))"
    )
    return (
        spans_df.groupBy("package", "span")
        .agg(*agg_cols)
        .mapInArrow(fetch_records, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct to each revisit record, holding the given columns of the record it refers to.

    The struct is null for other record types, or if the referenced record is missing. `records_df` is read several
    times, so materialize it first.
    """
    responses_df = records_df.where("record_type != 'revisit'").dropDuplicates(
        ["record_id"]
    )
    originals_df = responses_df.selectExpr(
        "record_id AS original_id", f"struct({', '.join(columns)}) AS original"
    )
    revisits_df = salted_join(
        records_df.where("original_id IS NOT NULL"),
        originals_df,
        "original_id",
        "record_id",
        "left",
    )
    return records_df.where("original_id IS NULL").unionByName(
        revisits_df, allowMissingColumns=True
    )


def parse_record(data: bytes) -> dict:
    """Parse a single WARC record, optionally gzip-compressed, into a dict of column values."""
    header_block, _, body = (
        gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    ).partition(_HEADER_TERMINATOR)
    version, *header_lines = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in header_lines)
    }
    if not version.startswith("WARC/") or len(body) < (
        content_length := int(headers["content-length"])
    ):
        raise ValueError("there is no whole WARC record here")
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "original_id": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": (
            body[:content_length].partition(_HEADER_TERMINATOR)[2]
            if is_http
            else body[:content_length]
        ),
    }


def _read_package_index(
    fs_pool: FileSystemPool, package: str, size_bytes: int
) -> Iterator[dict]:
    with fs_pool.open(package) as file:
        try:
            members = {
                member.name: member
                for member in zip_directory.iter_members(file, size_bytes)
            }
            indexes = [
                member
                for name, member in members.items()
                if name.startswith("indexes/") and ".cdx" in name
            ]
            if not indexes:
                raise ValueError("the package has no index")
            for index in indexes:
                chunks = zip_directory.iter_member_bytes(file, index)
                for line in _iter_lines(
                    _decompress_gzip_stream(chunks)
                    if index.name.endswith(".gz")
                    else chunks
                ):
                    if line.strip() and not line.startswith(b"!"):
                        yield {"package": package, **_parse_index_line(line, members)}
        except _CORRUPT_DATA_ERRORS as error:
            yield {"package": package, "error": repr(error)}


def _parse_index_line(line: bytes, members: dict[str, zip_directory.ZipMember]) -> dict:
    try:
        entry = json.loads(line.split(b" ", 2)[-1])
        archive = members[f"archive/{entry['filename']}"]
        offset = int(entry["offset"])
        length = int(entry["length"])
    except _CORRUPT_DATA_ERRORS:
        return {"error": "an index line is damaged, or names no member"}
    if archive.method != zip_directory.STORED:
        return {
            "error": f"{archive.name} is compressed as a whole, so its records have no byte ranges"
        }
    if not 0 <= offset < offset + length <= archive.size:
        return {"error": f"an index line points outside {archive.name}"}
    return {
        "url": entry.get("url"),
        "offset": archive.offset + offset,
        "length": length,
    }


def _read_span_records(
    fs_pool: FileSystemPool, package: str, locations: list[dict]
) -> Iterator[dict]:
    span_start = locations[0]["offset"]
    if span_start is None:
        yield from (
            {"package": package, "error": location["error"]} for location in locations
        )
        return
    with fs_pool.open(package) as file:
        span_data = file.read_at(
            max(location["offset"] + location["length"] for location in locations)
            - span_start,
            span_start,
        )
    for location in locations:
        relative_offset = location["offset"] - span_start
        try:
            record = parse_record(
                span_data[relative_offset : relative_offset + location["length"]]
            )
        except _CORRUPT_DATA_ERRORS as error:
            record = {"error": repr(error)}
        yield {"package": package, "offset": location["offset"], **record}


def _decompress_gzip_stream(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a multi-member gzip stream, the format used by compressed indexes."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder
