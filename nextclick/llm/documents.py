"""Shared column helpers for document tables, and joins that apply operator reports to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    regexp_count,
    struct,
    substr,
    transform,
    xxhash64,
)

from nextclick.llm.tasks import broadcast_if_small

# Composite join key for reports. The text hash distinguishes rows that share a doc_id.
ROW_KEY = ("doc_id", "text_hash")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` (nulls replaced by empty strings) and ``extra_cols``."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return documents.select(doc_id, text_or_empty().alias("text"), *extra_cols)


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Like :func:`select_id_and_text`, but also add ``text_hash`` to complete the ``ROW_KEY``."""
    return select_id_and_text(
        documents, xxhash64(text_or_empty()).alias("text_hash"), *extra_cols
    )


def row_struct() -> Column:
    """Nest all input columns in a ``row`` struct to avoid name collisions with operator columns."""
    return struct("*").alias("row")


def unpack(packed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    field_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed_df.select(
        *[col("row")[name].alias(name) for name in field_names], *extra_cols
    )


def join_report(documents: DataFrame, report: DataFrame, how: str) -> DataFrame:
    """Join the documents, nested in a ``row`` struct, to a materialized report on ``ROW_KEY``.

    The join is null-safe. The texts are not shuffled if the report is small enough to broadcast.
    """
    join_key = struct(*ROW_KEY).alias("key")
    keyed_df = select_keyed_texts(documents, row_struct()).select("row", join_key)
    return keyed_df.join(
        broadcast_if_small(report.select("*", join_key).drop(*ROW_KEY)), "key", how
    )


def drop_reported_rows(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Anti-join the documents against a materialized report, keeping all their columns."""
    return unpack(join_report(documents, report.select(*ROW_KEY), "left_anti"))


def remove_spans(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Remove the characters covered by the report's ``spans`` from each document's text.

    The report must have at most one row per ``ROW_KEY``. Each span has a ``start`` and an ``end``
    as zero-based code point offsets, and spans may overlap. Other columns, such as a text length,
    are not updated.
    """
    joined_df = join_report(documents, report.select(*ROW_KEY, "spans"), "left")
    text = col("row.text")
    sorted_spans = array_sort(
        transform("spans", lambda span: struct(span.start, span.end))
    )
    initial_acc = struct(
        array().cast("array<string>").alias("kept"), lit(0).alias("done")
    )

    def skip_span(acc: Column, span: Column) -> Column:
        segments = array_append(
            acc.kept, text.substr(acc.done + 1, span.start - acc.done)
        )
        return struct(
            segments.alias("kept"), greatest(acc.done, span.end).alias("done")
        )

    def concat_segments(acc: Column) -> Column:
        return concat(array_join(acc.kept, ""), substr(text, acc.done + 1))

    cleaned_text = coalesce(
        aggregate(sorted_spans, initial_acc, skip_span, concat_segments), text
    )
    return unpack(
        joined_df.withColumn("row", col("row").withField("text", cleaned_text))
    )
