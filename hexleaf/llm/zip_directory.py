"""Locate the members of a ZIP file by reading only its tail and the local headers (PKWARE's APPNOTE, 4.3)."""

import zlib
from collections.abc import Iterator
from struct import calcsize, unpack, unpack_from
from typing import NamedTuple, Protocol

STORED, DEFLATED = 0, 8

# Record signatures, each with a struct format that unpacks only the required fields.
_END, _END_FIELDS = b"PK\x05\x06", "<12xIIH"
_LOCATOR_64 = b"PK\x06\x07"
_LOCATOR_64_FIELDS = "<4s4xQ4x"
_END_64 = b"PK\x06\x06"
_END_64_FIELDS = "<4s36xQQ"
_ENTRY = b"PK\x01\x02"
_ENTRY_FIELDS = "<4s4xHH8xIIHHH8xI"
_LOCAL, _LOCAL_FIELDS = b"PK\x03\x04", "<4s22xHH"
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BUFFER_BYTES = 2**20


class RangeFile(Protocol):
    def read_at(self, size: int, offset: int) -> bytes: ...


class ZipMember(NamedTuple):
    """An archive member. `offset` and `size` give the byte range of its raw, possibly compressed, data."""

    name: str
    method: int
    offset: int
    size: int


def iter_members(file: RangeFile, file_size: int) -> Iterator[ZipMember]:
    """Yield each member listed in the central directory. Raises ValueError or struct.error if the file is corrupt."""
    directory = file.read_at(*_locate_central_directory(file, file_size))
    pos = 0
    while pos < len(directory):
        (
            signature,
            flags,
            method,
            compressed_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = unpack_from(_ENTRY_FIELDS, directory, pos)
        if signature != _ENTRY or flags & 1:
            raise ValueError("a member is encrypted, or its directory entry is damaged")
        name_start = pos + calcsize(_ENTRY_FIELDS)
        extra_start = name_start + lengths[0]
        _, compressed_size, header_offset = _resolve_zip64_fields(
            directory[extra_start : extra_start + lengths[1]],
            uncompressed_size,
            compressed_size,
            header_offset,
        )
        if header_offset + compressed_size > file_size:
            raise ValueError("a member lies outside the file")
        signature, *local_lengths = unpack(
            _LOCAL_FIELDS, file.read_at(calcsize(_LOCAL_FIELDS), header_offset)
        )
        if signature != _LOCAL:
            raise ValueError("a member is not where the directory says")
        name = directory[name_start:extra_start].decode(errors="replace")
        yield ZipMember(
            name,
            method,
            header_offset + calcsize(_LOCAL_FIELDS) + sum(local_lengths),
            compressed_size,
        )
        pos = name_start + sum(lengths)


def iter_member_bytes(file: RangeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the uncompressed contents of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unsupported compression method {member.method}"
        )
    decompress = (
        zlib.decompressobj(-zlib.MAX_WBITS).decompress
        if member.method == DEFLATED
        else bytes
    )
    for start in range(0, member.size, _READ_BUFFER_BYTES):
        yield decompress(
            file.read_at(
                min(_READ_BUFFER_BYTES, member.size - start), member.offset + start
            )
        )


def _locate_central_directory(file: RangeFile, file_size: int) -> tuple[int, int]:
    """Return the size and offset of the central directory, using the ZIP64 end record if present."""
    tail_size = min(
        file_size,
        calcsize(_LOCATOR_64_FIELDS) + calcsize(_END_FIELDS) + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_size, file_size - tail_size)
    eocd_pos = max(len(tail) - calcsize(_END_FIELDS) + len(_END), 0)
    # The archive comment may also contain the end of central directory (EOCD) signature. The real record's comment ends at EOF.
    while (eocd_pos := tail.rfind(_END, 0, eocd_pos)) >= 0:
        size, offset, comment_length = unpack_from(_END_FIELDS, tail, eocd_pos)
        if eocd_pos + calcsize(_END_FIELDS) + comment_length == len(tail):
            break
    else:
        raise ValueError("there is no ZIP directory at the end of the file")
    if eocd_pos >= calcsize(_LOCATOR_64_FIELDS):
        signature, eocd64_offset = unpack_from(
            _LOCATOR_64_FIELDS, tail, eocd_pos - calcsize(_LOCATOR_64_FIELDS)
        )
        if signature == _LOCATOR_64:
            record = file.read_at(
                calcsize(_END_64_FIELDS), min(eocd64_offset, file_size)
            )
            signature, size, offset = unpack(_END_64_FIELDS, record)
            if signature != _END_64:
                raise ValueError("the ZIP64 directory is damaged")
    if offset + size > file_size:
        raise ValueError("the directory lies outside the file")
    return size, offset


def _resolve_zip64_fields(extra: bytes, *fields: int) -> list[int]:
    """Replace fields that overflowed 32 bits with their values from the ZIP64 extra field."""
    overflow_count = fields.count(_ZIP64_SENTINEL)
    if not overflow_count:
        return list(fields)
    pos = 0
    while (header := unpack_from("<HH", extra, pos))[0] != _ZIP64_EXTRA_ID:
        pos += 4 + header[1]
    zip64_values = iter(unpack_from(f"<{overflow_count}Q", extra, pos + 4))
    return [
        next(zip64_values) if field == _ZIP64_SENTINEL else field for field in fields
    ]
