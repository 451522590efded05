"""Compute exact token counts per document without materializing each document's token ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from nextclick.arrow_steps import Columns, map_batches
from nextclick.llm.documents import select_id_and_text
from nextclick.llm.tasks import store_result
from nextclick.llm.token_tables import count_distinct_tokens, sum_per_text
from nextclick.llm.vocabularies import BroadcastVocabulary
from nextclick.llm.words import WordSpans
from nextclick.scratch import materialize


def count_tokens(documents: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_pre_tokens`` and ``n_tokens`` for each document.

    Each distinct pre-token in the corpus is tokenized once. Its piece count is joined to the
    per-document pre-token frequencies and summed. The counts match those from encoding each full
    text without BOS and EOS tokens.

    Null or empty texts have zero tokens, and long texts are not truncated. Rows with null or
    duplicate ids are counted like any other. Extra columns are ignored. Empty input produces empty
    output.
    """
    spark = documents.sparkSession
    vocabulary = BroadcastVocabulary(spark, vocabulary_file)
    texts = select_id_and_text(documents).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )

    def pre_tokenize(chunk: pa.Array) -> WordSpans:
        return vocabulary.get().pre_tokens(chunk)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            counts = [len(ids) for ids in vocabulary.get().encode(batch["token"])]
            yield {
                "token": batch["token"],
                "occurrences": batch["occurrences"],
                "pieces": counts,
            }

    def build() -> DataFrame:
        schema = "token binary, occurrences bigint, pieces bigint"
        piece_counts = map_batches(
            count_distinct_tokens(texts, pre_tokenize), count_pieces, schema
        )
        return sum_per_text(
            texts, pre_tokenize, materialize(piece_counts, "pre-tokens"), ["pieces"]
        ).select(
            "doc_id",
            "n_bytes",
            col("n_parts").alias("n_pre_tokens"),
            col("pieces").cast("bigint").alias("n_tokens"),
        )

    return store_result(spark, "token-counts", build)
