"""Helpers for running NumPy and Arrow code in Spark tasks when no built-in function fits."""

from __future__ import annotations

import gc
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from importlib import resources
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextclick.scratch import get_scratch_dir
from nextclick.sources import files

Columns = Mapping[str, Any]

_SHIP_LOCK = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns keyed by name."""
    ship_library(df.sparkSession)
    arrow_schema = _to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, _to_spark_schema(schema))


def map_batches_low_overhead(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but with less GC overhead for thousands of short tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        _freeze_worker_gc()
        return func(batches)

    return map_batches(df, run, schema)


def map_groups(
    grouped: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must bound the group size."""
    ship_library(grouped.session)
    arrow_schema = _to_arrow_schema(schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return grouped.applyInArrow(run, schema)


def transpose(rows: Iterable[tuple], *names: str) -> Columns:
    """Convert row tuples to columns keyed by name."""
    columns = list(zip(*rows)) or [()] * len(names)
    return dict(zip(names, map(list, columns), strict=True))


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame that can be read without a Python worker."""
    arrow_schema = _to_arrow_schema(schema)
    return spark.createDataFrame(
        pa.table(transpose(rows, *arrow_schema.names), arrow_schema)
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so tasks can import it without installing it."""
    with _SHIP_LOCK:
        _add_library_py_file(spark.sparkContext)


@cache
def _freeze_worker_gc() -> None:
    """Freeze existing objects so that Spark's GC pass after each task skips loaded modules."""
    gc.collect()
    gc.freeze()


@cache
def _to_spark_schema(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


@cache
def _to_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(_to_spark_schema(schema))


@cache
def _add_library_py_file(context: SparkContext) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [("nextclick", resources.files("nextclick"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark = SparkSession.active()
    path = f"{get_scratch_dir(spark)}/nextclick-{context.applicationId}/nextclick-tasks.zip"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(zip_buffer.getvalue()))
    finally:
        stream.close()
    context.addPyFile(fs.makeQualified(hadoop_path).toUri().toString())
