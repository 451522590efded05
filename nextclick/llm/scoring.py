"""Score documents with a unigram language model over subword pieces."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, log10, zeroifnull

from nextclick.arrow_steps import Columns, map_batches
from nextclick.llm.documents import select_id_and_text
from nextclick.llm.lattice import PieceLattice
from nextclick.llm.tasks import store_result
from nextclick.llm.token_tables import count_distinct_tokens, sum_per_text
from nextclick.llm.vocabularies import SentencePieceVocabulary, resolve_vocabulary_path
from nextclick.llm.words import lower_words
from nextclick.scratch import materialize

# Prior strength: the total pseudo-count, in pieces, given to the vocabulary's original scores.
PRIOR_PIECES = 10_000


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    vocabulary_file: str | None = None,
    adaptation_steps: int = 2,
) -> DataFrame:
    """Score each document by its marginal probability over all subword segmentations.

    A text is tokenized into words, with A-Z lowercased, followed by one end token. The pieces and
    their initial weights come from a SentencePiece file. Each of the ``adaptation_steps`` is an EM
    step that re-estimates the weights from the expected piece counts in the documents that aren't
    ``held_out``; the vocabulary stays fixed. Pieces never cross word boundaries, so the forward
    algorithm runs once per distinct word in the corpus.

    Returns, per document, ``doc_id``, ``held_out``, ``n_tokens`` (words plus the end token),
    ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens), ``base_score``
    (log10 probability under an add-one smoothed word model, as a baseline), ``score`` (log10
    probability under the lattice) and ``perplexity`` (per token, from ``score``).

    A null or empty text consists of just the end token, and long texts and words are not truncated.
    A null ``held_out`` is treated as false. With no training rows, the initial weights are kept.
    Rows with a null or duplicate id are trained on and scored like any other. Extra columns are
    ignored. Empty input produces empty output.
    """
    spark = documents.sparkSession
    vocabulary = SentencePieceVocabulary(
        resolve_vocabulary_path(vocabulary_file).read_bytes()
    )
    lattice = spark.sparkContext.broadcast(PieceLattice(vocabulary))
    is_training = lit(True) if held_out is None else ~coalesce(held_out, lit(False))
    texts = select_id_and_text(documents, is_training.alias("trains"))
    return store_result(
        spark, "scores", lambda: _score_texts(texts, lattice, adaptation_steps)
    )


def _score_texts(
    texts: DataFrame, lattice: Broadcast, adaptation_steps: int
) -> DataFrame:
    # Sort by length, because words of equal length are batched into one forward pass.
    words = count_distinct_tokens(texts, lower_words, "trains").sortWithinPartitions(
        length("token")
    )
    words = materialize(words, "words")
    training_words = words.filter(col("flagged") > 0)
    n_end_tokens = texts.filter("trains").count()
    n_words, n_distinct = training_words.agg(
        zeroifnull(F.sum("flagged")), count("*")
    ).first()

    weights = np.log(lattice.value.prior)
    for _ in range(adaptation_steps):
        weights = _run_em_step(training_words, n_end_tokens, lattice, weights)

    word_scores = materialize(
        _with_log10_marginals(words, lattice, weights), "word-scores"
    ).withColumns(
        {
            "known": (col("flagged") > 0).cast("int"),
            "log_count": log10(col("flagged") + 1),
        }
    )
    text_totals = sum_per_text(
        texts, lower_words, word_scores, ["known", "log_count", "marginal"]
    )
    n_tokens = col("n_parts") + 1
    log_total = math.log10(
        n_words + n_end_tokens + n_distinct + min(n_end_tokens, 1) + 1
    )
    score = col("marginal") + float(weights[-1]) / math.log(10)
    return text_totals.select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        n_tokens.alias("n_tokens"),
        (col("known").cast("bigint") + min(n_end_tokens, 1)).alias("n_known"),
        lit(n_words + n_end_tokens).cast("bigint").alias("train_tokens"),
        (col("log_count") + math.log10(n_end_tokens + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _run_em_step(
    words: DataFrame, n_end_tokens: int, lattice: Broadcast, weights: np.ndarray
) -> np.ndarray:
    """Run one expectation-maximisation step, collecting one count per piece to the driver."""

    def compute_expected_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        piece_counts = np.zeros(len(weights))
        for batch in batches:
            word_counts = batch["flagged"].to_numpy()
            piece_counts += lattice.value.expected_uses(
                batch["token"], word_counts, weights
            )
        yield {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts != 0],
        }

    partial_counts = map_batches(
        words.select("token", "flagged"),
        compute_expected_counts,
        "piece int, uses double",
    )
    totals = PRIOR_PIECES * lattice.value.prior
    totals[-1] += n_end_tokens
    for piece, expected_count in partial_counts.groupBy("piece").sum("uses").collect():
        totals[piece] += expected_count
    return np.log(totals / totals.sum())


def _with_log10_marginals(
    words: DataFrame, lattice: Broadcast, weights: np.ndarray
) -> DataFrame:
    def add_marginals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            marginals = lattice.value.log_marginals(batch["token"], weights) / math.log(
                10
            )
            yield dict(zip(batch.column_names, batch.columns), marginal=marginals)

    schema = "token binary, occurrences bigint, flagged bigint, marginal double"
    return map_batches(words, add_marginals, schema)
