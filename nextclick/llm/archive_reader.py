"""Read WARC records from ZIP-packaged web archives (WACZ) without extracting them.

An archive stores its WARC files uncompressed, alongside CDXJ indexes with each record's offset.
Reading takes three Spark steps: ZIP directories, indexes, then records. Filtering the index limits
which byte ranges are fetched.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    raise_error,
    regexp_replace,
    split,
    struct,
    when,
)

from nextclick.arrow_steps import Columns, map_batches, transpose
from nextclick.llm import warc_records
from nextclick.llm.tasks import store_result
from nextclick.llm.zip_directory import DEFLATED, STORED, ZipMember, read_members
from nextclick.operators.joins import join_lookup
from nextclick.scratch import materialize
from nextclick.sources import files

# Adjacent records are coalesced into reads of about READ_BYTES. Each task reads about TASK_BYTES.
READ_BYTES = 1024 * 1024
TASK_BYTES = 64 * 1024 * 1024

_INDEX_NAME = r"\.cdxj?(\.gz)?$"
_WARC_NAME = r"\.warc(\.gz)?$"
_INDEX_FIELDS = ("url", "mime", "status", "digest", "filename", "offset", "length")

_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "page_id": warc_records.PAGE_ID_FIELD.lower(),
}


def list_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``archive`` and the :class:`ZipMember` fields for all ``.wacz`` and ``.zip`` files."""

    def read_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (archive,) in _rows(batches):
            with _open_archive(archive) as file:
                members = list(read_members(file))
                _validate_layout(members)
            yield transpose(
                [(archive, *member) for member in members],
                "archive",
                *ZipMember._fields,
            )

    listing = spark.read.format("binaryFile").load(
        files.escape_glob(folder),
        pathGlobFilter="*.{wacz,zip}",
        recursiveFileLookup=True,
    )
    schema = "archive string, name string, method int, start bigint, length bigint"
    return map_batches(listing.select("_metadata.file_path"), read_directories, schema)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per indexed record in the archives under ``folder``, for callers to filter.

    Each record spans ``length`` bytes from offset ``start`` in ``archive``. ``url``, ``timestamp``,
    ``mime``, ``status`` and ``digest`` come from the index and are null if absent. Entries for the
    same record are deduplicated. A folder with no archives returns no rows. An archive that is
    corrupt, has no index or has compressed WARC members raises an error that includes its path.
    """

    def build() -> DataFrame:
        members = materialize(list_members(spark, folder), "members")
        indexes = members.filter(col("name").rlike(_INDEX_NAME))
        lines = map_batches(
            _partition_byte_ranges(indexes),
            _read_index_lines,
            "archive string, line string",
        )
        parts = split("line", " ", 3)
        entry_schema = ", ".join(f"{name} string" for name in _INDEX_FIELDS)
        entry = from_json(get(parts, 2), entry_schema).alias("entry")
        entries = lines.select("archive", get(parts, 1).alias("timestamp"), entry)
        warcs = members.filter(col("name").rlike(_WARC_NAME)).select(
            "archive",
            regexp_replace("name", "^archive/", "").alias("filename"),
            struct("start", "length").alias("member"),
        )
        entries = entries.select("archive", "timestamp", "entry.*")
        offset = col("offset").try_cast("bigint")
        length = col("length").try_cast("bigint")
        is_in_bounds = (
            (offset >= 0) & (length > 0) & (offset + length <= col("member.length"))
        )
        error = raise_error(
            concat("archive", lit(": an index entry points to no WARC data"))
        )
        start = (
            when(is_in_bounds, col("member.start") + offset)
            .otherwise(error)
            .alias("start")
        )
        metadata_cols = [
            "url",
            "timestamp",
            "mime",
            col("status").try_cast("int"),
            "digest",
        ]
        return (
            join_lookup(entries, warcs, ["archive", "filename"], "left")
            .select("archive", start, length, *metadata_cols)
            .dropDuplicates(["archive", "start"])
        )

    return store_result(spark, "archive-index", build)


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch the records for the given :func:`read_index` rows, reading only their byte ranges.

    Returns ``archive``, ``start``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``date``, ``stated_digest``, ``page_id``, ``http_headers`` and the raw binary ``payload``.
    Missing headers are null, and revisit records have an empty payload. Large archives are split
    across tasks, and long records are never truncated. A corrupt record raises an error. Empty
    input returns no rows.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for archive, rows in groupby(_rows(batches), key=lambda row: row[0]):
            with _open_archive(archive) as file:
                for range_group in _coalesce_ranges(row[1:] for row in rows):
                    yield _read_coalesced_ranges(archive, file, range_group)

    ranges = _partition_byte_ranges(entries.select("archive", "start", "length"))
    string_fields = [
        f"{name} string" for name in ("archive", *_HEADER_COLUMNS, "http_headers")
    ]
    records = map_batches(
        ranges, fetch, ", ".join([*string_fields, "start bigint", "payload binary"])
    )
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the record that holds each record's payload.

    For a revisit, that is the record it refers to, or null if that record is not in ``records``.
    ``records`` should be materialized, as it is scanned more than once.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit).withColumn("original", struct(*columns))
    originals = non_revisits.select(col("record_id").alias("refers_to"), "original")
    revisits = records.filter(is_revisit)
    referenced = originals.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    referenced = materialize(referenced.dropDuplicates(["refers_to"]), "originals")
    return non_revisits.unionByName(
        join_lookup(revisits, referenced, "refers_to", "left")
    )


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    fs, path = warc_records.resolve_file_system(archive)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{archive}: {error}") from error


def _validate_layout(members: list[ZipMember]) -> None:
    warcs = [member for member in members if re.search(_WARC_NAME, member.name)]
    if any(member.method != STORED for member in warcs):
        raise ValueError(
            "its WARC members are compressed, so they can't be read in ranges"
        )
    if warcs and not any(re.search(_INDEX_NAME, member.name) for member in members):
        raise ValueError("it has no CDXJ index")


def _partition_byte_ranges(ranges: DataFrame) -> DataFrame:
    """Repartition byte ranges based on their total size, keeping adjacent ranges together."""
    n_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    n_cores = ranges.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(n_bytes / TASK_BYTES))
    partitioned = ranges.repartition(
        n_tasks, "archive", expr(f"start div {READ_BYTES}")
    )
    return partitioned.sortWithinPartitions("archive", "start")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for archive, *fields in _rows(batches):
        with _open_archive(archive) as file:
            partial_line = b""
            for block in _content(file, ZipMember(*fields)):
                *lines, partial_line = (partial_line + block).split(b"\n")
                lines = [
                    line for line in lines if line.strip() and not line.startswith(b"!")
                ]
                yield {"archive": [archive] * len(lines), "line": lines}


def _content(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the decompressed blocks of an index member, followed by a trailing newline."""
    end = member.start + member.length
    starts = range(member.start, end, READ_BYTES)
    blocks = (file.read_at(min(READ_BYTES, end - start), start) for start in starts)
    if member.method == DEFLATED:
        blocks = warc_records.inflate(blocks, warc_records.RAW_DEFLATE)
    elif member.method != STORED:
        raise ValueError(f"{member.name} is neither stored nor deflated")
    if member.name.endswith(".gz"):
        blocks = warc_records.inflate(blocks, warc_records.GZIP)
    yield from blocks
    yield b"\n"


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, length) pairs into contiguous half-open ranges, one group per read."""
    group: list[tuple[int, int]] = []
    for start, length in ranges:
        if group and (start != group[-1][1] or start - group[0][0] >= READ_BYTES):
            yield group
            group = []
        group.append((start, start + length))
    yield group


def _read_coalesced_ranges(
    archive: str, file: pa.NativeFile, ranges: list[tuple[int, int]]
) -> Columns:
    base_offset = ranges[0][0]
    data = file.read_at(ranges[-1][1] - base_offset, base_offset)
    rows = []
    for start, end in ranges:
        record = warc_records.parse_record(
            data[start - base_offset : end - base_offset]
        )
        headers = map(record.fields.get, _HEADER_COLUMNS.values())
        rows.append((archive, start, record.http_headers, record.payload, *headers))
    return transpose(
        rows, "archive", "start", "http_headers", "payload", *_HEADER_COLUMNS
    )
