"""Write web pages as ZIP-packaged web archives (WACZ), deduplicating identical payloads."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lower,
    regexp_extract,
    reverse,
    sha1,
    split,
    struct,
    unhex,
    when,
)

from nextclick.arrow_steps import Columns, map_batches
from nextclick.llm.tasks import store_result
from nextclick.llm.warc_records import (
    PAGE_ID_FIELD,
    as_uri,
    resolve_file_system,
    pack_record,
)
from nextclick.operators.joins import join_lookup
from nextclick.scratch import materialize
from nextclick.sources import files

MIN_REVISIT_BYTES = 1000

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

Page = dict[str, Any]


def write_archives(
    pages: DataFrame,
    folder: str,
    capture_time: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row, and one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id gets a response record, and the others get revisit records that refer to it. An archive is
    renamed to its final path only once complete, and a retried task overwrites its own output.
    ``folder`` must be new or empty. ``capture_time`` is the timestamp of all records and defaults
    to now. Returns each ``archive`` path with its ``n_records``.

    Null html becomes an empty payload, and long html is never truncated. A null url becomes
    ``about:blank``, and whitespace in a url is percent-encoded. A null id is omitted from the
    record and sorts lowest. Duplicate rows each get a record, and rows that tie for the largest id
    are all responses. Extra columns are ignored. Empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if files.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    files.make_dirs(spark, folder)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    uri = fs.makeQualified(hadoop_path).toUri().toString()
    moment = (capture_time or datetime.now()).astimezone(timezone.utc)

    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select(
        col("page_id").cast("bigint"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )

    def write() -> DataFrame:
        originals = (
            payloads.filter(length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                F.max(struct("page_id", "url")).alias("original"),
                count("*").alias("copies"),
            )
            .filter("copies > 1")
            .drop("copies")
        )
        joined = join_lookup(
            payloads, materialize(originals, "originals"), "digest", "left"
        )
        is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
        records = joined.withColumns(
            {
                "original": when(is_revisit, col("original")),
                "sort_key": _surt_key(col("url")),
            }
        )
        schema = "archive string, n_records bigint"
        return map_batches(records, partial(_write_archive, uri, moment), schema)

    return store_result(spark, "archives", write)


def _surt_key(url: Column) -> Column:
    """Return a url's lowercase SURT index key: the reversed host, then the path and query."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)/?([^#]*)"
    host, path = (regexp_extract(lower(url), pattern, group) for group in (1, 2))
    return concat(array_join(reverse(split(host, r"\.")), ","), lit(")/"), path)


def _write_archive(
    folder: str, moment: datetime, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    name = f"part-{task.partitionId():05d}.wacz"
    fs, path = resolve_file_system(folder)
    temp_path = f"{path}/.{name}.{task.taskAttemptId()}"
    with fs.open_output_stream(temp_path) as stream, zipfile.ZipFile(
        stream, "w"
    ) as archive:
        n_records = _write_archive_contents(archive, chain([first_page], pages), moment)
    fs.move(temp_path, f"{path}/{name}")
    yield {"archive": [f"{folder}/{name}"], "n_records": [n_records]}


def _write_archive_contents(
    archive: zipfile.ZipFile, pages: Iterable[Page], moment: datetime
) -> int:
    """Stream WARC records into an archive, then add the CDXJ index, page list and manifest."""
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    index: list[str] = []
    page_list = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = as_uri(page["url"])
            digest = f"sha1:{base64.b32encode(page['digest']).decode()}"
            record = _build_record(page, url, digest, date)
            mime = "warc/revisit" if page["original"] else "text/html"
            entry = {"url": url, "mime": mime, "status": "200", "digest": digest}
            location = {
                "filename": _WARC_NAME,
                "offset": str(offset),
                "length": str(len(record)),
            }
            index.append(
                f"{as_uri(page['sort_key'])} {timestamp} {json.dumps(entry | location)}"
            )
            page_list.append(json.dumps({"url": url, "ts": date}))
            offset += len(record)
            yield record

    resources = [
        _store(archive, f"archive/{_WARC_NAME}", generate_records()),
        _store(
            archive,
            "indexes/index.cdxj",
            (f"{line}\n".encode() for line in sorted(index)),
        ),
        _store(
            archive, "pages/pages.jsonl", (f"{line}\n".encode() for line in page_list)
        ),
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    _store(archive, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index)


def _build_record(page: Page, url: str, digest: str, date: str) -> bytes:
    def make_record_id(target_page: Page) -> str:
        name = f"{target_page['url']} {target_page['page_id']} {digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = page["original"]
    http_headers = _HTTP_HEADERS % len(page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return pack_record(fields, http_headers + page["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": as_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return pack_record(fields | revisit_fields, http_headers)


def _store(
    archive: zipfile.ZipFile, path: str, blocks: Iterable[bytes]
) -> dict[str, object]:
    """Write an uncompressed ZIP member of any size and return its manifest entry."""
    digest = hashlib.sha256()
    entry = zipfile.ZipInfo(path)
    with archive.open(entry, "w", force_zip64=True) as member:
        for block in blocks:
            member.write(block)
            digest.update(block)
    checksum = f"sha256:{digest.hexdigest()}"
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": checksum,
        "bytes": entry.file_size,
    }
