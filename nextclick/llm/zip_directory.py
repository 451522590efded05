"""Locate the members of a ZIP file by parsing its central directory with a few range reads."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# (layout, signature) pairs for the ZIP record types. Unused fields are skipped as padding.
_EOCD_RECORD = struct.Struct("<4s6xHIIH"), b"PK\x05\x06"
_ZIP64_LOCATOR = struct.Struct("<4s4xQ4x"), b"PK\x06\x07"
_ZIP64_EOCD_RECORD = struct.Struct("<4s28xQQQ"), b"PK\x06\x06"
_CENTRAL_DIRECTORY_HEADER = struct.Struct("<4s4xHH8xIIHHH8xI"), b"PK\x01\x02"
_LOCAL_HEADER = struct.Struct("<4s22xHH"), b"PK\x03\x04"

_ZIP64_EXTRA_FIELD_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800
_MAX_COMMENT_LENGTH = 0xFFFF


class ZipMember(NamedTuple):
    """A ZIP member stored as ``length`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    length: int


def read_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members of a ZIP or ZIP64 file. Raises ``ValueError`` if corrupt or encrypted."""
    n_entries, directory_size, directory_offset = _find_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    offset = 0
    for _ in range(n_entries):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            *field_sizes,
            header_offset,
        ) = _unpack_record(_CENTRAL_DIRECTORY_HEADER, directory, offset)
        name_start = offset + _CENTRAL_DIRECTORY_HEADER[0].size
        extra_start = name_start + field_sizes[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + field_sizes[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        # The local header has its own extra field, which may differ in length.
        local_sizes = _unpack_record(
            _LOCAL_HEADER, file.read_at(_LOCAL_HEADER[0].size, header_offset)
        )
        yield ZipMember(
            name,
            method,
            header_offset + _LOCAL_HEADER[0].size + sum(local_sizes),
            compressed_size,
        )
        offset = name_start + sum(field_sizes)


def _find_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the entry count, size and offset of the central directory."""
    eocd_size = _EOCD_RECORD[0].size
    locator_size = _ZIP64_LOCATOR[0].size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also occur in the comment. The real EOCD record's comment ends at EOF.
    offset = len(tail) - eocd_size + 1
    while (
        offset > 0
        and (
            offset := tail.rfind(_EOCD_RECORD[1], 0, offset + len(_EOCD_RECORD[1]) - 1)
        )
        >= 0
    ):
        *directory_info, comment_size = _unpack_record(_EOCD_RECORD, tail, offset)
        if offset + eocd_size + comment_size != len(tail):
            continue
        if offset < locator_size or not tail.startswith(
            _ZIP64_LOCATOR[1], offset - locator_size
        ):
            return tuple(directory_info)
        (zip64_eocd_offset,) = _unpack_record(
            _ZIP64_LOCATOR, tail, offset - locator_size
        )
        return _unpack_record(
            _ZIP64_EOCD_RECORD,
            file.read_at(_ZIP64_EOCD_RECORD[0].size, zip64_eocd_offset),
        )
    raise ValueError("it has no ZIP directory, so it is cut off or no ZIP file")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    while _ZIP64_SENTINEL in values and len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def _unpack_record(
    record_type: tuple[struct.Struct, bytes], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    layout, signature = record_type
    if len(data) < offset + layout.size or not data.startswith(signature, offset):
        raise ValueError(f"its ZIP record {signature!r} is missing or damaged")
    return layout.unpack_from(data, offset)[1:]
