"""Helpers for processing texts in chunks in Spark tasks and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from nextclick.arrow_steps import Columns, map_batches
from nextclick.operators.joins import measure
from nextclick.scratch import new_scratch_path, scratch_scope
from nextclick.session import default_settings
from nextclick.sources import files

# Approximate amount of text a step processes at a time, which bounds its memory usage.
CHUNK_BYTES = 3 * 1024 * 1024
CHUNK_ROWS = 4096

# Every operator step materializes its output, so its shuffle files can be cleaned up immediately.
# Texts are large, so the Arrow batches sent to Python are capped by size in bytes.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES),
}


def map_texts(
    rows: DataFrame, step: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``step`` to chunks of whole rows, each with about ``CHUNK_BYTES`` of ``text``."""
    return map_batches(
        rows, lambda batches: map(step, iter_text_chunks(batches)), schema
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by text size into chunks of 1 to ``CHUNK_ROWS`` rows. Text must be non-null."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES // CHUNK_ROWS
        )
        chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
        _, offsets, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        for offset, count in zip(offsets, counts):
            yield batch.slice(offset, count)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small enough, else a sort-merge join."""
    return broadcast(table) if measure(table).fits_broadcast else table.hint("merge")


def store_result(
    spark: SparkSession, purpose: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``build`` to shared scratch storage and delete intermediate tables."""
    path = new_scratch_path(spark, purpose)
    with scratch_scope(spark), default_settings(spark, _STEP_SETTINGS):
        result = build()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


class IterativeTable:
    """A table that is rewritten on each iteration of a loop. Only the latest version is kept."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._count = 0

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the next version, then delete the previous one, which ``rows`` may read from."""
        path = f"{self._folder}/{self._count}"
        with default_settings(self._spark, _STEP_SETTINGS):
            rows.write.parquet(path)
        if self._count:
            fs, previous_path = files.resolve_hadoop_path(
                self._spark, f"{self._folder}/{self._count - 1}"
            )
            fs.delete(previous_path, True)
        self._count += 1
        return self._spark.read.schema(rows.schema).parquet(path)
