"""Quality filtering: flag texts whose metrics under a public tokenizer are outliers for their language."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    percentile,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from nextclick.arrow_steps import Columns
from nextclick.llm.documents import ROW_KEY, select_keyed_texts, drop_reported_rows
from nextclick.llm.tasks import map_texts, store_result
from nextclick.llm.text_signals import (
    detect_main_scripts,
    surface_signals,
    token_signals,
)
from nextclick.llm.vocabularies import BroadcastVocabulary
from nextclick.operators.joins import join_lookup
from nextclick.scratch import materialize

METRICS = ("chars_per_token", "fallback_share", "token_entropy")

# Texts are compared within their language. Entropy grows with length, so it is also compared
# within a length bucket, where token counts differ by at most a factor of two.
PEER_GROUP_KEYS = ("language", "length_class")

# Prior bounds for languages with little or no data. Public vocabularies cover Latin script best,
# and may fall back to byte-level tokens for other scripts.
LATIN_PRIORS = {
    "chars_per_token": (1.8, 6.0),
    "fallback_share": (0.0, 0.05),
    "token_entropy": (5.0, 11.0),
}
OTHER_PRIORS = {
    "chars_per_token": (0.3, 6.0),
    "fallback_share": (0.0, 1.0),
    "token_entropy": (3.0, 11.0),
}

_LENGTH_CLASSES = 32
_QUANTILES = [(step + 0.5) / 200 for step in range(200)]

_COUNT_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_chars n_tokens n_fallback"


class Margin(NamedTuple):
    """Tolerance for a metric ``below`` and ``above`` the bounds of its peer group.

    Short texts have more sampling noise, so both tolerances widen by ``noise / sqrt(n_tokens)``.
    """

    below: float
    above: float
    noise: float


@dataclass(frozen=True)
class QualityConfig:
    """Thresholds for rejecting a text.

    Attributes:
        min_words: Texts with fewer words are rejected regardless of their token metrics.
        max_repeat_percent: Maximum percentage of a text's words in repeated 8-word windows.
        fence: Tukey fence multiplier: how many IQRs the bounds extend past the group's quartiles.
        chars_per_token: Margin for characters per token. Low values suggest symbols, code or the
            wrong language; high values suggest text made of a few common words.
        fallback_share: Margin for the share of byte-fallback tokens, high in garbled or binary text.
        token_entropy: Margin for entropy in bits, low for lists and spam and high for random strings.
        even_peers: Number of distinct texts at which fitted bounds and the script's prior have
            equal weight.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 1.0
    chars_per_token: Margin = Margin(below=0.1, above=0.3, noise=5.0)
    fallback_share: Margin = Margin(below=1.0, above=0.02, noise=0.5)
    token_entropy: Margin = Margin(below=0.15, above=1.5, noise=3.0)
    even_peers: int = 10


DEFAULT_QUALITY_CONFIG = QualityConfig()


def evaluate_quality(
    documents: DataFrame,
    rules: QualityConfig = DEFAULT_QUALITY_CONFIG,
    vocabulary_file: str | None = None,
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return the output of :func:`compute_text_metrics` plus ``base_failed``, ``reasons`` and ``kept``.

    A text is kept if it passes the base rules on length and repetition, and all ``METRICS`` are
    within the bounds of its peer group. The bounds are fitted on ``documents``, unless ``bands``
    supplies the output of :func:`fit_outlier_bounds` for a trusted corpus. Fitted bounds are
    blended with a wide prior for the text's script, weighted by the square of their sample size.
    As a result, other languages never affect the outcome, and one extra text shifts the bounds
    only slightly.

    Null and empty texts have no words and are rejected, and long texts are not truncated. Rows
    with a null or duplicate id are evaluated like any other. Extra columns are ignored. Empty input
    produces empty output.
    """

    def build() -> DataFrame:
        metrics_df = materialize(
            compute_text_metrics(documents, vocabulary_file), "text-measures"
        )
        bounds_df = fit_outlier_bounds(metrics_df, rules) if bands is None else bands
        joined_df = join_lookup(metrics_df, bounds_df, PEER_GROUP_KEYS, "left")
        base_failures = _base_rule_failures(rules)
        failures = base_failures | {name: _is_outlier(name, rules) for name in METRICS}
        reasons = array_compact(
            array(*[when(failed, name) for name, failed in failures.items()])
        )
        return joined_df.select(
            *metrics_df.columns,
            greatest(*base_failures.values()).alias("base_failed"),
            reasons.alias("reasons"),
            (size(reasons) == 0).alias("kept"),
        )

    return store_result(documents.sparkSession, "quality", build)


def drop_low_quality(
    documents: DataFrame,
    rules: QualityConfig = DEFAULT_QUALITY_CONFIG,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`.

    Rows with the same id and text are kept or dropped together.
    """
    rejected = evaluate_quality(documents, rules, vocabulary_file).filter("NOT kept")
    return drop_reported_rows(documents, rejected)


def compute_text_metrics(
    documents: DataFrame, vocabulary_file: str | None = None
) -> DataFrame:
    """Return each document's ``ROW_KEY``, ``PEER_GROUP_KEYS``, ``METRICS`` and underlying counts.

    ``language`` comes from ``lang``, falling back to the text's main ``script`` if null or missing.
    """
    vocabulary = BroadcastVocabulary(documents.sparkSession, vocabulary_file)
    lang = col("lang") if "lang" in documents.columns else lit(None)

    def compute_chunk_metrics(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"]
        scripts = detect_main_scripts(texts)
        return {
            **{name: chunk[name] for name in ROW_KEY},
            "language": pc.coalesce(chunk["lang"], scripts),
            "script": scripts,
            "n_chars": pc.utf8_length(texts).to_numpy(),
            **surface_signals(texts),
            **token_signals(texts, vocabulary.get()),
        }

    fields = [f"{name} bigint" for name in (*ROW_KEY, *_COUNT_COLUMNS.split())]
    schema = ", ".join(
        [*fields, "token_entropy double", "language string", "script string"]
    )
    texts = select_keyed_texts(documents, lang.cast("string").alias("lang"))
    return map_texts(texts, compute_chunk_metrics, schema).withColumns(
        {
            "length_class": floor(log2(col("n_tokens") + 0.5)).cast("int"),
            "chars_per_token": try_divide("n_chars", "n_tokens"),
            "fallback_share": try_divide("n_fallback", "n_tokens"),
        }
    )


def fit_outlier_bounds(
    metrics_df: DataFrame, rules: QualityConfig = DEFAULT_QUALITY_CONFIG
) -> DataFrame:
    """Fit each metric's lower and upper bound per ``PEER_GROUP_KEYS`` group, as a stored table.

    Characters per token and the fallback share are fitted across all lengths. Entropy is fitted per
    length class, on the texts within the bounds of those two metrics. Each pair of bounds includes
    its sample size, ``n_texts``.

    Only distinct texts that pass the base rules are used, so duplicates can't bias the bounds.
    """
    length_independent_metrics = [name for name in METRICS if name != "token_entropy"]

    def build() -> DataFrame:
        valid_df = metrics_df.filter(~greatest(*_base_rule_failures(rules).values()))
        texts = valid_df.select(
            "text_hash", "n_tokens", "script", *PEER_GROUP_KEYS, *METRICS
        ).distinct()
        language_bounds = _compute_group_fences(
            texts, [], length_independent_metrics, rules
        )
        has_outlier = greatest(
            *[_is_outlier(name, rules) for name in length_independent_metrics]
        )
        inliers = join_lookup(texts, language_bounds, "language").filter(~has_outlier)
        entropy_bounds = _compute_group_fences(
            inliers, ["length_class"], ["token_entropy"], rules
        )
        length_classes = explode(sequence(lit(0), lit(_LENGTH_CLASSES - 1)))
        return (
            language_bounds.withColumn("length_class", length_classes)
            .unionByName(entropy_bounds, allowMissingColumns=True)
            .groupBy(*PEER_GROUP_KEYS)
            .agg(*[F.max(f"{name}_band").alias(f"{name}_band") for name in METRICS])
        )

    return store_result(metrics_df.sparkSession, "bands", build)


def _compute_group_fences(
    texts: DataFrame, group_keys: list[str], metrics: list[str], rules: QualityConfig
) -> DataFrame:
    """Compute the Tukey fences of each metric, grouped by language and ``group_keys``.

    Quantiles come from histograms of values rounded to three decimals, whose size doesn't grow with
    the corpus.
    """
    quantiles = percentile("value", _QUANTILES, col("count")).alias("quantiles")
    fences = (
        texts.unpivot(["language", *group_keys], metrics, "measure", "value")
        .groupBy("language", *group_keys, "measure", F.round("value", 3).alias("value"))
        .count()
        .groupBy("language", *group_keys, "measure")
        .agg(quantiles, F.sum("count").alias("n_texts"))
        .withColumn(
            "core", _tukey_fences(*_shortest_half_interval(col("quantiles")), rules)
        )
        .withColumn(
            "bulk", F.filter("quantiles", lambda value: _is_within(value, col("core")))
        )
        .withColumn("band", _tukey_fences(*_quartiles(col("bulk")), rules))
        .groupBy("language", *group_keys)
        .pivot("measure", metrics)
        .agg(F.max(col("band").withField("n_texts", col("n_texts"))))
        .toDF("language", *group_keys, *[f"{name}_band" for name in metrics])
    )
    return materialize(fences, "fences")


def _shortest_half_interval(quantiles: Column) -> tuple[Column, Column]:
    """Return the shortest interval containing half the texts, which resists outliers better than the IQR."""
    half = len(_QUANTILES) // 2
    intervals = zip_with(
        F.slice(quantiles, 1, half),
        F.slice(quantiles, half + 1, half),
        lambda lower, upper: array(upper - lower, lower, upper),
    )
    return array_min(intervals)[1], array_min(intervals)[2]


def _quartiles(values: Column) -> tuple[Column, Column]:
    q1_index = floor(size(values) / 4).cast("int")
    return get(values, q1_index), get(values, size(values) - 1 - q1_index)


def _tukey_fences(lower: Column, upper: Column, rules: QualityConfig) -> Column:
    fence_distance = rules.fence * (upper - lower)
    return struct(
        (lower - fence_distance).alias("lower"), (upper + fence_distance).alias("upper")
    )


def _is_within(value: Column, bounds: Column) -> Column:
    return value.between(bounds["lower"], bounds["upper"])


def _blended_fences(metric: str, rules: QualityConfig) -> list[Column]:
    """Return the peer group's lower and upper fences, if any, blended with the script's prior."""
    bounds = col(f"{metric}_band")
    prior_weight = 1 / (1 + zeroifnull(bounds["n_texts"] / rules.even_peers) ** 2)
    priors = zip(("lower", "upper"), LATIN_PRIORS[metric], OTHER_PRIORS[metric])
    return [
        (1 - prior_weight) * zeroifnull(bounds[side])
        + prior_weight
        * when(col("script") == "latin", latin_prior).otherwise(other_prior)
        for side, latin_prior, other_prior in priors
    ]


def _base_rule_failures(rules: QualityConfig) -> dict[str, Column]:
    n_words = col("n_words")
    return {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words,
    }


def _is_outlier(metric: str, rules: QualityConfig) -> Column:
    margin: Margin = getattr(rules, metric)
    sampling_noise = try_divide(lit(margin.noise), sqrt("n_tokens"))
    lower, upper = _blended_fences(metric, rules)
    return ~col(metric).between(
        lower - sampling_noise - margin.below, upper + sampling_noise + margin.above
    )
