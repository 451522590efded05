r"""Read and write shard files: the raw event log as headerless, U+0001-delimited text.

The root directory has one subdirectory per dataset. Each shard is either a single file, such as
``train/000002_0``, or a directory of part files, such as ``dataset=train/shard=000002_0/``. There
is no quoting or escaping, and an empty or ``\N`` field is null. Lines are read as text and split
here because a CSV reader would interpret quotes and accept numbers such as ``NaN`` or ``1d``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    replace,
    size,
    split,
    substring_index,
    unix_millis,
    url_decode,
    when,
)

from nextclick.config import MISSING
from nextclick.functions.text import is_full_match
from nextclick.sources import files
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import LOG_COLUMNS

FIELD_SEPARATOR = "\x01"
BAD_FIELDS = "bad_fields"
BAD_NUMBERS = "bad_numbers"

# The table of ingested lines, partitioned into ``outcome=events`` and ``outcome=quarantine``.
INGESTED_TABLE = "lines"

# Regex for the valid values of each field type, including nulls.
_FIELD_PATTERNS = {
    "string": r"[^\x01]*+",
    "double": r"(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|\\N)?",
    "int": r"(?:[+-]?\d++|\\N)?",
}

# Only a line feed ends a line; a carriage return is treated as field data.
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def write_shards(log_lines: DataFrame, root: str) -> None:
    """Write log lines as shard files under ``root``, which must not exist yet.

    Each shard is split into part files ordered by ``line_id``, so that a large shard is not
    written by a single task.
    """
    sort_cols = ["dataset", "shard", "line_id"]
    sorted_lines = log_lines.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_lines.select("dataset", "shard", "raw_line").write.partitionBy(
        "dataset", "shard"
    ).text(root)


def get_dataset_dir(spark: SparkSession, root: str, dataset: str) -> str:
    """Return a dataset's directory in the :func:`write_shards` output, creating it if missing."""
    dataset_dir = f"{root}/dataset={dataset}"
    files.make_dirs(spark, dataset_dir)
    return dataset_dir


def list_shards(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """List each ``shard`` of a dataset with its directory ``entry``, ``n_bytes`` and ``modified``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    segment = when(_is_shard_partitioned(), _step(2)).otherwise(_step(1))
    return (
        reader.load(files.escape_glob(dataset_dir))
        .select(
            _decode_path_segment(segment, "shard").alias("shard"),
            _unescape(segment).alias("entry"),
            "*",
        )
        .groupBy("shard", "entry")
        .agg(
            F.sum("length").alias("n_bytes"),
            F.max(unix_millis("modificationTime")).alias("modified"),
        )
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read all lines under ``paths`` as ``dataset``, ``shard`` and ``raw_line``."""
    escaped_paths = [files.escape_glob(path) for path in paths]
    return _with_source_columns(spark.read.options(**_READ_OPTIONS).text(escaped_paths))


def stream_lines(
    spark: SparkSession, root: str, files_per_batch: int = 1000
) -> DataFrame:
    """Streaming version of :func:`read_lines`. Files must be moved into ``root`` atomically."""
    reader = spark.readStream.options(
        **_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _with_source_columns(reader.text(root))


def _unescape(name: Column) -> Column:
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _decode_path_segment(segment: Column, key: str) -> Column:
    """Decode one path segment of a file URL. ``key=value`` partition segments are escaped twice."""
    value = _unescape(substring_index(segment, "=", -1))
    return _unescape(when(segment.startswith(f"{key}="), value).otherwise(segment))


def _step(from_end: int) -> Column:
    return substring_index(
        substring_index("_metadata.file_path", "/", -from_end), "/", 1
    )


def _is_shard_partitioned() -> Column:
    return _step(2).startswith("shard=")


def _with_source_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _decode_path_segment(
            when(_is_shard_partitioned(), _step(3)).otherwise(_step(2)), "dataset"
        ).alias("dataset"),
        _decode_path_segment(
            when(_is_shard_partitioned(), _step(2)).otherwise(_step(1)), "shard"
        ).alias("shard"),
        col("value").alias("raw_line"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty lines into typed columns and an error ``reason``, which is null if valid.

    Field values are undefined for invalid lines. Supports batch and streaming DataFrames.
    """
    line = col("raw_line")
    fields = split(line, FIELD_SEPARATOR)
    pattern = r"\x01".join(_FIELD_PATTERNS[dtype] for dtype in LOG_COLUMNS.values())
    logdate = substring_index(line, FIELD_SEPARATOR, -1)
    logdate_in_range = logdate.try_cast("int").isNotNull() | logdate.isin("", MISSING)
    error_type = when(size(fields) == len(LOG_COLUMNS), BAD_NUMBERS).otherwise(
        BAD_FIELDS
    )
    reason = when(~(is_full_match(line, pattern) & logdate_in_range), error_type)

    typed_cols = {}
    for position, (name, dtype) in enumerate(LOG_COLUMNS.items()):
        field = get("_fields", position)
        typed_cols[name] = when(~field.isin("", MISSING), field).try_cast(dtype)
    return (
        lines.filter(line != "")
        .withColumns({"reason": reason, "_fields": fields})
        .withColumns(typed_cols)
        .drop("_fields")
    )


def filter_valid_rows(lines: DataFrame) -> DataFrame:
    """Return the valid lines as parsed log rows with their ``dataset`` and ``shard``."""
    valid = parse_lines(lines).filter(col("reason").isNull())
    return valid.select("dataset", "shard", *LOG_COLUMNS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag each non-empty line with an ``outcome`` in one pass. Supports batch and streaming input.

    Valid lines keep only their parsed fields; invalid lines keep only ``reason`` and ``raw_line``.
    """
    is_valid = col("reason").isNull()
    return parse_lines(lines).withColumns(
        {name: when(is_valid, col(name)) for name in LOG_COLUMNS}
        | {"raw_line": when(~is_valid, col("raw_line"))}
        | {"outcome": when(is_valid, "events").otherwise("quarantine")}
    )


def select_events(ingested: DataFrame) -> DataFrame:
    """Return the valid, typed events from the ingested lines."""
    return ingested.filter(col("outcome") == "events").drop(
        "outcome", "reason", "raw_line"
    )


def select_quarantined(ingested: DataFrame) -> DataFrame:
    """Return the quarantined raw lines with their source shard and error ``reason``."""
    invalid = ingested.filter(col("outcome") == "quarantine")
    return invalid.select("dataset", "shard", "reason", "raw_line")


def read_ingested(output: OutputDirectory) -> DataFrame:
    """Read the table written by :func:`ingest`."""
    string_cols = dict.fromkeys(
        ["dataset", "shard", "raw_line", "reason", "outcome"], "string"
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in (string_cols | LOG_COLUMNS).items()
    )
    return output.spark.read.schema(schema).parquet(output.path(INGESTED_TABLE))


def ingest(lines: DataFrame, output: OutputDirectory) -> DataFrame:
    """Write events and quarantined lines in one pass, report row counts and return the events."""
    ingested = output.write_table(
        INGESTED_TABLE, classify_lines(lines), partition_by="outcome"
    )
    counts = dict(
        ingested.groupBy(coalesce("reason", lit("valid_lines"))).count().collect()
    )
    output.report(**dict.fromkeys(["valid_lines", BAD_FIELDS, BAD_NUMBERS], 0) | counts)
    return select_events(ingested)
