"""Cross-validation with one Spark ML classifier per user fold, each trained on the other folds."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, concat, lit

from nextclick.config import N_FOLDS
from nextclick.sources import files
from nextclick.sources.output import OutputDirectory

# Tree learners cache their examples in dense form. Fold parallelism is limited to keep the total
# number of cached examples per core under this threshold.
CACHED_EXAMPLES_PER_CORE = 300_000

# Kept low because a task's histograms cover every class and all folds may train concurrently.
# A smaller memory budget only adds passes.
HISTOGRAM_MB = 32

_Result = TypeVar("_Result")


def run_folds_in_parallel(
    spark: SparkSession,
    job: Callable[[int], _Result],
    folds: Sequence[int],
    parallelism: int = N_FOLDS,
) -> tuple[_Result, ...]:
    """Run ``job`` for each fold, up to ``parallelism`` at a time, and return results in order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), fold) for fold in folds
        ]
        return tuple(future.result() for future in futures)


@dataclass(frozen=True)
class FoldModels:
    """Fitted models in fold order, with ``None`` for any model that had no training examples.

    A missing model predicts uniform class probabilities.
    """

    models: tuple[Model | None, ...]
    n_classes: int

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        examples: DataFrame,
        n_classes: int = 2,
        n_folds: int = N_FOLDS,
    ) -> FoldModels:
        """Fit one model per held-out ``fold``. Supports any probabilistic classifier."""
        spark = examples.sparkSession
        fold_sizes = dict(examples.groupBy("fold").count().collect())
        n_examples = sum(fold_sizes.values())
        cache_capacity = (
            spark.sparkContext.defaultParallelism * CACHED_EXAMPLES_PER_CORE
        )

        def fit_fold_model(fold: int) -> Model | None:
            train_examples = examples.filter(col("fold") != fold)
            return (
                estimator.copy().fit(train_examples)
                if n_examples > fold_sizes.get(fold, 0)
                else None
            )

        parallelism = max(1, cache_capacity // max(n_examples, 1))
        return cls(
            run_folds_in_parallel(spark, fit_fold_model, range(n_folds), parallelism),
            n_classes,
        )

    def out_of_fold(self, examples: DataFrame) -> DataFrame:
        """Add ``probs``, the class probabilities from the model that held out the row's fold."""
        predictions = [
            self._predict(fold, examples.filter(col("fold") == fold), "probs")
            for fold in range(len(self.models))
        ]
        return reduce(DataFrame.unionByName, predictions)

    def by_every_model(self, examples: DataFrame) -> DataFrame:
        """Add ``fold_probs``, each model's class probabilities in fold order, in one pass."""
        prob_cols = [f"_probs{fold}" for fold in range(len(self.models))]
        for fold, prob_col in enumerate(prob_cols):
            examples = self._predict(fold, examples, prob_col)
        return examples.withColumn("fold_probs", array(*prob_cols)).drop(*prob_cols)

    def save(self, output_dir: OutputDirectory) -> None:
        """Write the models to unique paths, then write the manifest, replacing any previous one."""
        run_dir = f"classifiers/{uuid.uuid4().hex}"
        names = [
            None if model is None else f"{run_dir}/{fold}"
            for fold, model in enumerate(self.models)
        ]

        def save_model(fold: int) -> None:
            PipelineModel([self.models[fold]]).save(output_dir.path(names[fold]))

        run_folds_in_parallel(
            output_dir.spark,
            save_model,
            [fold for fold, name in enumerate(names) if name],
        )
        manifest = {"models": names, "n_classes": self.n_classes}
        files.write_json(
            output_dir.spark, output_dir.path("classifiers.json"), manifest
        )

    @classmethod
    def load(cls, model_dir: OutputDirectory) -> FoldModels:
        """Load the models written by :meth:`save`, regardless of classifier type."""
        manifest = files.read_json(model_dir.spark, model_dir.path("classifiers.json"))
        paths = [name and model_dir.path(name) for name in manifest["models"]]
        models = tuple(path and PipelineModel.load(path).stages[0] for path in paths)
        return cls(models, manifest["n_classes"])

    def _predict(self, fold: int, examples: DataFrame, output_col: str) -> DataFrame:
        model = self.models[fold]
        if model is None:
            uniform = array_repeat(lit(1 / self.n_classes), self.n_classes)
            return examples.withColumn(output_col, uniform)
        # The probability vector ends at the highest class seen in training, so pad it with zeros.
        classifier = model.stages[-1] if isinstance(model, PipelineModel) else model
        model_probs = vector_to_array(col(classifier.getProbabilityCol()))
        padded = concat(model_probs, array_repeat(lit(0.0), self.n_classes))
        probs = F.slice(padded, 1, self.n_classes)
        return model.transform(examples).select(
            *examples.columns, probs.alias(output_col)
        )
