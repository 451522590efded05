"""Score toxicity with gradient-boosted trees over dense features, calibrated to probabilities."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
    zeroifnull,
)

from nextclick.arrow_steps import Columns, create_local_df
from nextclick.llm.documents import (
    ROW_KEY,
    select_id_and_text,
    select_keyed_texts,
    drop_reported_rows,
)
from nextclick.llm.tasks import broadcast_if_small, map_texts, store_result
from nextclick.llm.tone_features import FEATURES, tone_features
from nextclick.llm.toxic_lexicon import Lexicon, learn_lexicon
from nextclick.llm.words import build_list_array
from nextclick.models.folds import FoldModels
from nextclick.operators.joins import choose_partition_count
from nextclick.scratch import materialize, scratch_scope
from nextclick.sources import files
from nextclick.sources.output import OutputDirectory

# Raw scores are rounded to this many decimals and grouped to bound the calibration input size.
_CALIBRATION_DECIMALS = 3


@dataclass(frozen=True)
class ToxicityConfig:
    """Training configuration for a toxicity model.

    Attributes:
        max_fit_documents: Maximum number of labelled ids in the seeded training sample.
        folds: Number of cross-fitting folds. Each stage (lexicon, trees, calibration) passes
            out-of-fold results to the next.
        trees: Number of boosted trees per fold.
        max_depth: Maximum tree depth.
        learning_rate: Weight of every tree after the first.
        min_leaf_texts: Minimum number of texts per leaf.
        min_evidence: Minimum log-likelihood ratio for a term to be included in the lexicon.
        max_terms: Maximum number of terms and stems in the lexicon.
        seed: Random seed for sampling, fold assignment and tree training.
    """

    max_fit_documents: int = 50_000
    folds: int = 4
    trees: int = 30
    max_depth: int = 3
    learning_rate: float = 0.2
    min_leaf_texts: int = 3
    min_evidence: float = 5.0
    max_terms: int = 50_000
    seed: int = 42


DEFAULT_TOXICITY_CONFIG = ToxicityConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A learned ``lexicon``, per-fold ``trees``, and the ``calibration`` of their mean score."""

    lexicon: DataFrame
    trees: FoldModels
    calibration: IsotonicRegressionModel

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: ToxicityConfig = DEFAULT_TOXICITY_CONFIG,
    ) -> ToxicityModel:
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Null ids, other label values and unmatched labels are ignored. Identical texts and duplicate
        rows are deduplicated, and count as toxic if at least half of their labels are toxic. Null
        texts are treated as empty, and long texts are not truncated. If all texts share one label,
        every score is that label; if there are no texts, every score is 0. Extra columns are ignored.
        """
        spark = documents.sparkSession
        n_folds = config.folds
        with scratch_scope(spark):
            texts = store_result(
                spark,
                "examples",
                lambda: _sample_training_examples(documents, labels, config),
            )
            terms = learn_lexicon(texts, n_folds, config.min_evidence, config.max_terms)
            lexicon = spark.createDataFrame(terms.toArrow())
            n_texts, positive_rate = texts.agg(
                count("*"), zeroifnull(avg("label"))
            ).first()
            if positive_rate in (0, 1):
                raw_scores = create_local_df(
                    spark, [(0.5, int(positive_rate))], "raw double, label int"
                )
                return cls(
                    lexicon,
                    FoldModels((None,) * n_folds, 2),
                    _fit_calibration(raw_scores),
                )

            featurized = _with_features(
                texts, Lexicon.of(lexicon, n_folds)
            ).repartition("text_hash")
            materialized = materialize(
                featurized.sortWithinPartitions("text_hash"), "tone-features"
            )
            examples = materialized.coalesce(choose_partition_count(spark, n_texts))
            classifier = GBTClassifier(
                maxIter=config.trees,
                maxDepth=config.max_depth,
                stepSize=config.learning_rate,
                minInstancesPerNode=config.min_leaf_texts,
                maxBins=128,
                checkpointInterval=-1,
                seed=config.seed,
            )
            trees = FoldModels.fit(classifier, examples, n_folds=n_folds)
            raw_scores = trees.out_of_fold(examples).selectExpr(
                "probs[1] AS raw", "label"
            )
            return cls(lexicon, trees, _fit_calibration(raw_scores))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``ROW_KEY`` and ``score``, the probability that it is toxic.

        The score depends only on the full text, with null treated as empty, so identical texts get
        the same score. Duplicate rows and null ids are scored like any other. No shuffle is needed.
        """
        n_folds = len(self.trees.models)
        texts = select_keyed_texts(documents, lit(n_folds).alias("fold"))
        scored = self.trees.by_every_model(
            _with_features(texts, Lexicon.of(self.lexicon, n_folds))
        )
        raw_score = sum(col("fold_probs")[fold][1] for fold in range(n_folds)) / n_folds
        calibrated = self.calibration.transform(
            scored.select(*ROW_KEY, raw_score.alias("raw"))
        )
        return calibrated.select(
            *ROW_KEY, expr("least(greatest(prediction, 0D), 1D) AS score")
        )

    def feature_importances(self) -> dict[str, float]:
        """Return each feature's gain-based importance, averaged over the fold models."""
        importances = [
            model.featureImportances.toArray() for model in self.trees.models if model
        ]
        return dict(
            zip(
                FEATURES,
                np.mean(importances or [np.zeros(len(FEATURES))], axis=0).tolist(),
            )
        )

    def save(self, directory: OutputDirectory) -> None:
        """Save the lexicon, fold models and calibration model."""
        calibration_path = f"calibrations/{uuid.uuid4().hex}"
        directory.write_table("lexicon", self.lexicon)
        self.trees.save(directory)
        self.calibration.save(directory.path(calibration_path))
        files.write_json(
            directory.spark,
            directory.path("calibration.json"),
            {"model": calibration_path},
        )

    @classmethod
    def load(cls, directory: OutputDirectory) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        calibration_path = files.read_json(
            directory.spark, directory.path("calibration.json")
        )["model"]
        calibration = IsotonicRegressionModel.load(directory.path(calibration_path))
        return cls(
            directory.read_table("lexicon"), FoldModels.load(directory), calibration
        )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    toxic = model.score(documents).filter(col("score") >= threshold)
    return drop_reported_rows(
        documents, store_result(documents.sparkSession, "toxic", lambda: toxic)
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, config: ToxicityConfig
) -> DataFrame:
    """Sample and deduplicate labelled texts, adding a ``label`` and a hash-based ``fold``."""
    texts = select_id_and_text(documents)
    seed = lit(config.seed)
    doc_labels = labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
    doc_labels = doc_labels.filter("toxic IN (0, 1)").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(avg("toxic").alias("toxic"))
    sample = doc_labels.orderBy(xxhash64("doc_id", seed)).limit(
        config.max_fit_documents
    )
    return (
        texts.join(broadcast_if_small(materialize(sample, "labels")), "doc_id")
        .groupBy(make_valid_utf8("text").alias("text"))
        .agg((avg("toxic") >= 0.5).cast("int").alias("label"))
        .withColumn("text_hash", xxhash64("text", seed))
        .withColumn("fold", pmod("text_hash", lit(config.folds)).cast("int"))
    )


def _with_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the ``text`` column with a ``features`` vector. Requires a ``fold`` column."""
    passthrough_dtypes = texts.drop("text").dtypes

    def extract_features(batch: pa.RecordBatch) -> Columns:
        matrix = tone_features(batch["text"], lexicon, batch["fold"].to_numpy())
        features = build_list_array(matrix.ravel(), np.full(len(batch), len(FEATURES)))
        return {name: batch[name] for name, _ in passthrough_dtypes} | {
            "features": features
        }

    schema = ", ".join([*map(" ".join, passthrough_dtypes), "features array<double>"])
    featurized = map_texts(
        texts.withColumn("text", make_valid_utf8("text")), extract_features, schema
    )
    return featurized.withColumn("features", array_to_vector("features"))


def _fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of ``label`` on the ``raw`` score."""
    grouped = scored.groupBy(F.round("raw", _CALIBRATION_DECIMALS).alias("raw"))
    score_bins = grouped.agg(avg("label").alias("label"), count("*").alias("texts"))
    return IsotonicRegression(featuresCol="raw", weightCol="texts").fit(
        score_bins.coalesce(1)
    )
