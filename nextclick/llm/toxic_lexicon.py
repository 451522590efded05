"""Learn a lexicon of terms and stems associated with toxicity from labelled texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, desc, expr, ln, when, zip_with

from nextclick.arrow_steps import Columns
from nextclick.llm.abusive_terms import Terms
from nextclick.llm.tasks import map_texts, store_result

# Additive smoothing: each term gets this many pseudo-observations at the base toxicity rate.
_SMOOTHING = 2.0
_MAX_TERM_LENGTH = 64


@dataclass(frozen=True)
class Lexicon:
    """Terms and stems, each weighted by its contribution to the log odds that a text is toxic.

    Column ``f`` of ``weights`` is fitted with fold ``f`` held out, and the last column on all data.
    The out-of-fold weights let a classifier learn how reliable the lexicon is on unseen texts.
    """

    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, n_folds: int) -> Lexicon:
        """Collect the size-bounded result of :func:`learn_lexicon` to the driver."""
        terms, weights = table.select("term", "weights").toArrow().columns
        matrix = pc.list_flatten(weights).to_numpy().reshape(len(terms), n_folds + 1)
        return cls(terms.combine_chunks(), matrix)

    def hits(
        self, text_terms: Terms, keys: pa.Array, folds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and weights of matched words, given each spelling's term or stem."""
        term_indices = pc.index_in(keys, self.terms).fill_null(-1).to_numpy()
        positions = text_terms.places(term_indices >= 0)
        weights = self.weights[
            term_indices[text_terms.codes[positions]],
            folds[text_terms.words.rows[positions]],
        ]
        return positions[weights > 0], weights[weights > 0]


def learn_lexicon(
    examples: DataFrame, n_folds: int, min_evidence: float, max_terms: int
) -> DataFrame:
    """Learn up to ``max_terms`` (``term``, ``weights``) rows from ``text``, ``label`` and ``fold``.

    A term is counted once per text. It gets a nonzero weight when its toxicity rate exceeds the
    base rate with a log-likelihood ratio of at least ``min_evidence``. Terms are ranked by that
    ratio in descending order.
    """
    schema = "term string, fold int, label int, texts bigint"
    partial_counts = map_texts(
        examples, partial(_count_document_frequencies, n_folds), schema
    )
    fold_filters = [f"fold != {fold}" for fold in range(n_folds + 1)]

    def sum_out_of_fold(count_expr: str) -> Column:
        return expr(
            f"array({', '.join(f'sum(if({predicate}, {count_expr}, 0))' for predicate in fold_filters)})"
        )

    aggregations = sum_out_of_fold("texts * label").alias("toxic"), sum_out_of_fold(
        "texts"
    ).alias("seen")
    aggregated = partial_counts.groupBy("term").agg(*aggregations)
    counts = store_result(examples.sparkSession, "terms", lambda: aggregated)
    n_toxic, n_total = counts.selectExpr(
        f"sum(toxic[{n_folds}])", f"sum(seen[{n_folds}])"
    ).first()
    base_rate = ((n_toxic or 0) + 1) / ((n_total or 0) + 2)

    def log_likelihood_ratio(toxic: Column, total: Column) -> Column:
        observed_expected = (toxic, total * base_rate), (
            total - toxic,
            total * (1 - base_rate),
        )
        ratio = sum(
            when(n > 0, n * ln(n / expected)).otherwise(0)
            for n, expected in observed_expected
        )
        return when(toxic > total * base_rate, ratio).otherwise(0.0)

    def log_odds_weight(toxic: Column, total: Column) -> Column:
        odds_ratio = (toxic / base_rate + _SMOOTHING) / (
            (total - toxic) / (1 - base_rate) + _SMOOTHING
        )
        return when(
            log_likelihood_ratio(toxic, total) >= min_evidence, ln(odds_ratio)
        ).otherwise(0.0)

    return (
        counts.filter(col("toxic")[n_folds] > 1)
        .withColumn(
            "evidence", array_max(zip_with("toxic", "seen", log_likelihood_ratio))
        )
        .filter(col("evidence") >= min_evidence)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .select("term", zip_with("toxic", "seen", log_odds_weight).alias("weights"))
    )


def _count_document_frequencies(n_folds: int, chunk: pa.RecordBatch) -> Columns:
    """Count the texts that contain each term and stem, by fold and label."""
    text_terms = Terms.of(chunk["text"])
    keys = pa.concat_arrays([text_terms.plain, text_terms.stems()]).dictionary_encode()
    term_ids = keys.indices.to_numpy().reshape(2, -1)[:, text_terms.codes]
    row_term_keys = np.unique(
        (text_terms.words.rows << 32 | term_ids).ravel(), return_counts=True
    )[0]
    row_term_keys = row_term_keys[
        (pc.binary_length(keys.dictionary).to_numpy() <= _MAX_TERM_LENGTH)[
            row_term_keys & 0xFFFFFFFF
        ]
    ]
    fold_labels = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
    group_keys = (row_term_keys & 0xFFFFFFFF) * 2 * n_folds + fold_labels[
        row_term_keys >> 32
    ]
    group_keys, counts = np.unique(group_keys, return_counts=True)
    term_ids, fold_labels = np.divmod(group_keys, 2 * n_folds)
    terms = keys.dictionary.take(term_ids)
    return {
        "term": terms,
        "fold": fold_labels // 2,
        "label": fold_labels % 2,
        "texts": counts,
    }
