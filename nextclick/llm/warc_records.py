"""Single WARC records (ISO 28500), and opening the files that hold them from inside a task."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

# The header in which a record carries the id of its page.
PAGE_ID_FIELD = "WARC-Page-ID"

GZIP = 16 + zlib.MAX_WBITS
RAW_DEFLATE = -zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


class Record(NamedTuple):
    """A record's header ``fields`` by lower-case name, and its ``payload`` without HTTP headers."""

    fields: dict[str, str]
    http_headers: str | None
    payload: bytes


def as_uri(text: str) -> str:
    """Percent-encode what a URI may not hold, such as spaces and line breaks."""
    return quote(text, _URI_PUNCTUATION)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """The Arrow file system and path for a Hadoop URI: local, HDFS, S3 or Cloud Storage."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", as_uri(uri)))


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """A record as a gzip member of its own. Fields that are ``None`` are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    packer = zlib.compressobj(wbits=GZIP)
    return packer.compress(header + _BLANK_LINE + block + _BLANK_LINE) + packer.flush()


def parse_record(data: bytes) -> Record:
    """Read one record, gzipped or not. A damaged one raises ``ValueError`` or ``zlib.error``."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP)
    fields, start, end = _parse_header(data)
    if end > len(data):
        raise ValueError("a record is shorter than its Content-Length")
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, None, data[start:end])
    http_headers, _, payload = data[start:end].partition(_BLANK_LINE)
    return Record(fields, http_headers.decode("latin-1"), payload)


def inflate(blocks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Unpack a stream of one or more compressed members, block by block."""
    unpacker = zlib.decompressobj(wbits)
    for block in blocks:
        while block:
            if unpacker.eof:
                unpacker = zlib.decompressobj(wbits)
            yield unpacker.decompress(block)
            block = unpacker.unused_data
    if not unpacker.eof:
        raise ValueError("compressed data is cut off")


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """A record's fields, and where its block starts and ends."""
    size = data.find(_BLANK_LINE)
    if not data.startswith(b"WARC/") or size < 0:
        raise ValueError("there is no WARC record where the index points")
    _, *lines = re.sub(r"\r\n[ \t]+", " ", data[:size].decode(errors="replace")).split(
        "\r\n"
    )
    parts = [line.partition(":") for line in lines]
    fields = {name.lower(): value.strip() for name, _, value in parts}
    if "content-length" not in fields:
        raise ValueError("a record has no Content-Length")
    start = size + len(_BLANK_LINE)
    return fields, start, start + int(fields["content-length"])
