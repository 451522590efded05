"""Hadoop FileSystem utilities for HDFS, object store and local paths.

These helpers are for marker files and small reports. Data goes through Spark's readers and writers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Fingerprint file metadata under ``paths`` to detect added, removed or rewritten files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    listing = reader.load([escape_glob(path) for path in paths])
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*listing.agg(count("*"), digest).first())


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory, recursively."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_json(
    spark: SparkSession, path: str, content: dict[str, Any], indent: int | None = 2
) -> None:
    """Write a small JSON document, creating parent directories as needed."""
    text = json.dumps(content, indent=indent, ensure_ascii=False) + "\n"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON document, skipping local checksum verification to allow manual edits."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.LocalFileSystem"
    ):
        fs = fs.getRawFileSystem()
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a ``_COMPLETE`` marker to indicate that ``folder`` is fully written."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/_COMPLETE")
    fs.create(marker_path, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the marker written by :func:`mark_complete`."""
    return exists(spark, f"{folder}/_COMPLETE")
