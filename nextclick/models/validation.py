"""Cross-validation: a Spark ML hit rate evaluator and hyperparameter trials."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, row_number, when

from nextclick.config import N_FOLDS, TOP_K
from nextclick.models.fitting import FitSpec, JointTrainer
from nextclick.models.layout import FeatureLayout
from nextclick.models.settings import BoostingSettings
from nextclick.operators.auc import coarse_auc
from nextclick.operators.class_vectors import explode_class_scores
from nextclick.operators.joins import repartition_users
from nextclick.operators.metrics import hit_rate_aggregates, rate
from nextclick.operators.pairs import with_target
from nextclick.scratch import materialize


class HitRateEvaluator(
    Evaluator, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Hit rate evaluator for scored pairs with ``userid``, ``product_id`` and a binary label.

    Use it with ``scoreCol="probability"`` and ``CrossValidator(foldCol="fold")`` to tune any
    Spark ML classifier on the metric used to evaluate recommendations.
    """

    scoreCol = Param(
        Params._dummy(),
        "scoreCol",
        "a score, or class probabilities",
        TypeConverters.toString,
    )
    k = Param(
        Params._dummy(), "k", "products recommended to a user", TypeConverters.toInt
    )

    def __init__(
        self, *, labelCol: str = "buy", scoreCol: str = "score", k: int = TOP_K
    ) -> None:
        super().__init__()
        self._set(labelCol=labelCol, scoreCol=scoreCol, k=k)

    def summarise(self, pairs: DataFrame, *group_cols: str) -> DataFrame:
        """Compute ``users``, ``hits`` and ``hit_rate``, overall or per group.

        Ties go to the lower product id. Users with no clicked pair have no rate and are excluded.
        """
        score_col = self.getOrDefault(self.scoreCol)
        k = self.getOrDefault(self.k)
        is_vector = isinstance(pairs.schema[score_col].dataType, VectorUDT)
        score = vector_to_array(col(score_col))[1] if is_vector else col(score_col)
        rank_window = Window.partitionBy("userid", *group_cols).orderBy(
            score.desc(), "product_id"
        )
        is_clicked = col(self.getLabelCol()) == 1
        return (
            pairs.withColumn(
                "_is_hit", is_clicked & (row_number().over(rank_window) <= k)
            )
            .filter(is_clicked)
            .groupBy(*group_cols, "userid")
            .agg(count_if("_is_hit").alias("hits"), count("*").alias("n_labels"))
            .withColumn("rate", rate(col("hits"), col("n_labels"), k))
            .groupBy(*group_cols)
            .agg(*hit_rate_aggregates())
        )

    def _evaluate(self, dataset: DataFrame) -> float:
        hit_rate = self.summarise(dataset).first().hit_rate
        return math.nan if hit_rate is None else hit_rate


@dataclass(frozen=True)
class TrialScores:
    """Log odds for all training pairs, predicted by each hyperparameter variant's fold models.

    Attributes:
        scores: One row per user, ``variant`` and ``model``, with an array of log odds in ``probs``.
        products: The product catalog, in the same order as ``probs``.
        n_variants: The number of hyperparameter variants.
        held_out: The out-of-fold rows of ``scores``, if materialized separately.
        counts: ``Training.score_counts`` per ``variant`` and ``model``, if available.
    """

    scores: DataFrame
    products: Sequence[str]
    n_variants: int
    held_out: DataFrame | None = None
    counts: DataFrame | None = None

    @classmethod
    def run(
        cls,
        users: DataFrame,
        layout: FeatureLayout,
        variants: Sequence[BoostingSettings],
        state_dir: str | None = None,
    ) -> TrialScores:
        """Train every variant on the same users and folds, sharing passes over the data."""
        trainer = JointTrainer(users, layout, _fits(variants), state_dir).run()
        return cls._of(trainer, layout, len(variants))

    @classmethod
    def run_each(
        cls,
        inputs: Sequence[tuple[DataFrame, FeatureLayout]],
        variants: Sequence[BoostingSettings],
    ) -> list[TrialScores]:
        """Like :meth:`run`, but train on several ``(users, layout)`` inputs together."""
        trainers = [
            JointTrainer(users, layout, _fits(variants)) for users, layout in inputs
        ]
        JointTrainer.run_together(trainers)
        return [
            cls._of(trainer, layout, len(variants))
            for trainer, (_, layout) in zip(trainers, inputs)
        ]

    @classmethod
    def _of(
        cls, trainer: JointTrainer, layout: FeatureLayout, n_variants: int
    ) -> TrialScores:
        id_exprs = f"int(fit div {N_FOLDS}) AS variant", f"fit % {N_FOLDS} AS model"
        columns = "userid", "label", "fold", *id_exprs, "log_odds AS probs"
        scores, held_out = (
            trainer.scores(held_out_only).selectExpr(*columns)
            for held_out_only in (False, True)
        )
        held_out = materialize(held_out, "trial-scores")
        counts = trainer.score_counts().selectExpr(
            *id_exprs, "out", "score", "buy", "pairs"
        )
        return cls(scores, layout.products, n_variants, held_out, counts)

    def out_of_fold_pairs(self) -> DataFrame:
        """Return all user-product pairs with their out-of-fold ``score``, per ``variant``.

        Users are repartitioned before the explode, so ranking their pairs needs no shuffle.
        """
        users = (
            self.scores.filter("fold = model")
            if self.held_out is None
            else self.held_out
        )
        users = repartition_users(users, users.count() * len(self.products))
        return with_target(explode_class_scores(users, self.products))

    def hit_rates(self) -> list[float | None]:
        """Return the out-of-fold hit rate of each variant."""
        summary = HitRateEvaluator().summarise(self.out_of_fold_pairs(), "variant")
        rates = dict(summary.select("variant", "hit_rate").collect())
        return [rates.get(variant) for variant in range(self.n_variants)]

    def fold_report(self) -> DataFrame:
        """Report fold size, train and validation AUC, and hit rate per ``variant`` and fold."""
        is_held_out = col("out")
        aucs = (
            coarse_auc(self._cases(), "variant", "model", "out", weight="pairs")
            .groupBy("variant", col("model").alias("fold"))
            .agg(
                F.max(when(is_held_out, col("positives"))).alias("positives"),
                F.max(when(~is_held_out, col("auc"))).alias("train_auc"),
                F.max(when(is_held_out, col("auc"))).alias("valid_auc"),
            )
        )
        rates = HitRateEvaluator().summarise(
            self.out_of_fold_pairs(), "variant", "fold"
        )
        size_cols = ["users", "pairs", "positives"]
        return (
            self.scores.sparkSession.range(self.n_variants * N_FOLDS)
            .selectExpr(
                f"int(id div {N_FOLDS}) AS variant", f"int(id % {N_FOLDS}) AS fold"
            )
            .join(aucs, ["variant", "fold"], "left")
            .join(rates, ["variant", "fold"], "left")
            .fillna(0, ["users", "positives"])
            .withColumn("pairs", col("users") * len(self.products))
            .select("variant", "fold", *size_cols, "train_auc", "valid_auc", "hit_rate")
        )

    def _cases(self) -> DataFrame:
        if self.counts is not None:
            return self.counts
        pairs = with_target(explode_class_scores(self.scores, self.products))
        return pairs.withColumns({"out": expr("fold = model"), "pairs": lit(1)})


def _fits(variants: Sequence[BoostingSettings]) -> list[FitSpec]:
    return [FitSpec(settings, fold) for settings in variants for fold in range(N_FOLDS)]
