"""Encode a corpus as one sequence of word codes in id order, so global offsets define its order."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    sequence,
    shiftright,
    spark_partition_id,
)

from nextclick.arrow_steps import Columns, map_batches
from nextclick.functions.arrays import array_literal
from nextclick.llm.documents import ROW_KEY
from nextclick.llm.tasks import store_result, iter_text_chunks
from nextclick.llm.words import WordSpans, counts_to_offsets, lower_words, text_bytes
from nextclick.operators.joins import salted_join
from nextclick.scratch import materialize

CODE_BYTES = 3

# Positions are binned into pages, so a lookup only checks the texts that overlap its page.
_PAGE_BITS = 10


def hash_words(words: WordSpans) -> np.ndarray:
    """Return the ``CODE_BYTES``-byte hashes used to compare words."""
    return words.hashes() >> np.uint64(64 - 8 * CODE_BYTES)


def pack(numbers: np.ndarray, n_bytes: int, counts: np.ndarray) -> pa.Array:
    """Pack the low ``n_bytes`` of each number into binary values of ``counts`` numbers each."""
    low_bytes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n_bytes]
    buffers = [
        None,
        pa.py_buffer(n_bytes * counts_to_offsets(counts)),
        pa.py_buffer(low_bytes.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers)


def unpack(data: bytes | np.ndarray, n_bytes: int) -> np.ndarray:
    """Decode the numbers in a value produced by :func:`pack`. ``n_bytes`` must be at most 7."""
    int64_view = np.ndarray(
        len(data) // n_bytes, "<i8", bytes(data) + bytes(8), strides=(n_bytes,)
    )
    return int64_view & (1 << 8 * n_bytes) - 1


def unpack_all(values: pa.Array, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode all values into a flat array and per-value counts. Nulls are treated as empty."""
    data, offsets = text_bytes(values.fill_null(b""))
    return unpack(data, n_bytes), np.diff(offsets) // n_bytes


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized ``texts``, each with its ``ROW_KEY``, packed ``codes`` and ``start`` offset."""

    texts: DataFrame
    length: int

    @classmethod
    def record(cls, texts: DataFrame, gap: int) -> EncodedCorpus:
        """Encode the distinct rows in ``ROW_KEY`` order, with ``gap`` padding positions after each.

        Rows are range-partitioned and sorted, and only each partition's length is collected.
        """

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            next_offset = 0
            for chunk in iter_text_chunks(batches):
                words = lower_words(chunk["text"])
                offsets = next_offset + counts_to_offsets(words.counts + gap)
                next_offset = offsets[-1]
                yield {name: chunk[name] for name in (*ROW_KEY, "range_no")} | {
                    "start": offsets[:-1],
                    "n_words": words.counts,
                    "codes": pack(hash_words(words), CODE_BYTES, words.counts),
                }

        partitioned = texts.repartitionByRange(*ROW_KEY).dropDuplicates(list(ROW_KEY))
        ordered = partitioned.sortWithinPartitions(*ROW_KEY)
        ordered = ordered.withColumn("range_no", spark_partition_id())
        schema = (
            "doc_id bigint, text_hash bigint, range_no int, start bigint, n_words int"
        )
        encoded = map_batches(ordered, encode, f"{schema}, codes binary")
        stored = store_result(texts.sparkSession, "tape", lambda: encoded)
        partition_ends = stored.groupBy("range_no").agg(
            F.max(col("start") + col("n_words") + gap)
        )
        lengths = dict(partition_ends.collect())
        base_offsets = [
            0,
            *accumulate(lengths.get(n, 0) for n in range(max(lengths, default=0) + 1)),
        ]
        global_start = col("start") + get(
            array_literal(base_offsets, "bigint"), "range_no"
        )
        return cls(
            stored.withColumn("start", global_start).drop("range_no"), base_offsets[-1]
        )

    def with_source(self, rows: DataFrame, position_col: str) -> DataFrame:
        """Add ``source_doc_id``, ``source_start`` and ``codes`` of the text at ``position_col``.

        The joins are salted to handle skew, since any number of rows may point into the same text.
        """
        start = col("start")
        end = col("start") + col("n_words")
        pages = sequence(shiftright(start, _PAGE_BITS), shiftright(end, _PAGE_BITS))
        page_index = self.texts.select(explode(pages), "doc_id", start, end)
        page_index = page_index.toDF(
            "page", "source_doc_id", "source_start", "source_end"
        )
        paged = rows.withColumn("page", shiftright(position_col, _PAGE_BITS))
        in_range = col(position_col).between(col("source_start"), col("source_end"))
        located = (
            salted_join(paged, page_index, ["page"])
            .filter(in_range)
            .drop("page", "source_end")
        )
        codes = self.texts.select(start.alias("source_start"), "codes")
        return salted_join(materialize(located, "located"), codes, ["source_start"])
