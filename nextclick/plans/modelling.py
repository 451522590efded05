"""Jobs that train, validate, compare and explain the models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    concat,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    try_divide,
    zeroifnull,
)

from nextclick.config import DEFAULT_RULES, N_FOLDS, LogRules
from nextclick.models import embeddings, inputs, tuning
from nextclick.models.fitting import FitSpec
from nextclick.models.learners import Learner, standard_learners
from nextclick.models.multiclass import (
    DEFAULT_FOREST,
    ForestSettings,
    MulticlassEnsemble,
    MulticlassRecommender,
)
from nextclick.models.recommender import EXPLAINED_FOLD, Recommender
from nextclick.models.settings import (
    DEFAULT_BOOSTING,
    FULL_BOOSTING,
    MULTICLASS_BOOSTING,
    BoostingSettings,
)
from nextclick.models.validation import HitRateEvaluator, TrialScores
from nextclick.operators.auc import exact_auc
from nextclick.operators.class_vectors import explode_class_scores
from nextclick.operators.facts import USER_KEY
from nextclick.operators.features import build_device_matrix, build_feature_matrix
from nextclick.operators.pairs import with_target
from nextclick.plans.common import (
    TRAIN,
    TRAIN_AND_TEST,
    read_events,
    read_train_and_test,
    read_training_data,
)
from nextclick.scratch import materialize, scratch_scope
from nextclick.sources import files
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import LookupTables

BEST_SETTINGS = "best_settings.json"


def cross_validate_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Cross-validate the click model on user-grouped folds, reporting AUC and hit rate per fold."""
    data = read_training_data(spark, data_dir, rules)
    output = OutputDirectory.at(spark, output_dir, "cross_validate_recommender")
    output.write_table("folds", data.users.select("userid", "fold"))
    trials = TrialScores.run(
        data.users, data.space.layout, [settings], output.training_state
    )
    fold_report = output.write_table(
        "fold_report", trials.fold_report().drop("variant")
    )
    output.report(out_of_fold_hit_rate=fold_report.agg(_overall_hit_rate()).first()[0])
    return fold_report


def train_click_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
    settings: BoostingSettings = FULL_BOOSTING,
    tree_limit: int | None = None,
    patience: int | None = None,
) -> DataFrame:
    """Train and save a click model with early stopping on one fold; return its learning curve.

    ``tree_limit`` and ``patience`` override the corresponding values in ``settings``.
    """
    overrides = {"trees": tree_limit, "patience": patience}
    settings = replace(
        settings, **{name: n for name, n in overrides.items() if n is not None}
    )
    data = read_training_data(spark, data_dir, rules)
    output = OutputDirectory.at(spark, output_dir, "train_click_model")
    fit_specs = [FitSpec(settings, fold=0, stop_on_fold=True)]
    recommender = Recommender.boost(data, fit_specs, state_dir=output.training_state)
    recommender.save(output)
    curve_points = posexplode(arrays_zip("train_curve", "valid_curve"))
    return recommender.fitted.models.select("best_round", curve_points).selectExpr(
        "pos + 1 AS round_no",
        "col.train_curve AS train_auc",
        "col.valid_curve AS valid_auc",
        "pos + 1 = best_round AS is_best",
    )


def train_fold_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
    settings: BoostingSettings = FULL_BOOSTING,
) -> DataFrame:
    """Train one model per fold with early stopping on validation AUC, and save the ensemble.

    Load it with ``Recommender.load`` to score other users with the models' mean prediction.
    """
    data = read_training_data(spark, data_dir, rules)
    output = OutputDirectory.at(spark, output_dir, "train_fold_ensemble")
    fit_specs = [FitSpec(settings, fold, stop_on_fold=True) for fold in range(N_FOLDS)]
    ensemble = Recommender.boost(data, fit_specs, state_dir=output.training_state)
    auc_exprs = "array_max(valid_curve) AS valid_auc", "valid_curve AS auc_curve"
    fold_report = _save_ensemble(ensemble, data, output)
    return fold_report.selectExpr("fold", "users", "rounds", "best_round", *auc_exprs)


def train_multiclass_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
    settings: BoostingSettings = MULTICLASS_BOOSTING,
) -> DataFrame:
    """Train and save a boosted multiclass model per fold, stopping early on validation log loss.

    Load all five with ``MulticlassEnsemble.load`` to get mean class probabilities for other users.
    """
    data = read_training_data(spark, data_dir, rules)
    output = OutputDirectory.at(spark, output_dir, "train_multiclass_ensemble")
    ensemble = MulticlassEnsemble.train(data, settings, state_dir=output.training_state)
    output.report(out_of_fold_hit_rate=ensemble.out_of_fold_hit_rate(data.users))
    loss_exprs = "array_min(valid_curve) AS valid_loss", "valid_curve AS loss_curve"
    fold_report = _save_ensemble(ensemble, data, output)
    return fold_report.selectExpr(
        "fold", "users", "examples", "rounds", "best_round", *loss_exprs
    )


def _save_ensemble(
    ensemble: Recommender, data: inputs.TrainingData, output: OutputDirectory
) -> DataFrame:
    """Save the fold assignments and each model at its best round; return a per-fold report."""
    ensemble.at_best_rounds().save(output)
    output.write_table("folds", data.users.select("userid", "fold"))
    counts = F.count("*").alias("users"), F.sum(size("label")).alias("examples")
    folds = ensemble.fitted.models.join(
        data.users.groupBy("fold").agg(*counts), "fold", "left"
    )
    return folds.fillna(0, ["users", "examples"]).withColumn(
        "rounds", size("valid_curve")
    )


def out_of_fold_scores(
    spark: SparkSession,
    data_dir: str,
    rules: LogRules = DEFAULT_RULES,
    learner: Learner = DEFAULT_BOOSTING,
) -> DataFrame:
    """Score every training pair with the model whose training set excluded that user."""
    data = read_training_data(spark, data_dir, rules)
    scored = Recommender.train(data, learner).score_out_of_fold(data.users)
    return scored.select("userid", "product_id", "buy", "fold", "score")


def fold_average_scores(
    spark: SparkSession,
    data_dir: str,
    rules: LogRules = DEFAULT_RULES,
    learner: Learner = DEFAULT_BOOSTING,
) -> DataFrame:
    """Score every test user's candidates with all fold models, and average the scores."""
    data, test_users = read_train_and_test(spark, data_dir, rules)
    scored = Recommender.train(data, learner).score(test_users)
    return scored.select("userid", "product_id", "fold_scores", "score")


def score_with_learners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
    learners: Mapping[str, Learner] | None = None,
) -> DataFrame:
    """Train several learners on the same folds, and return each learner's scores for all pairs.

    ``learners`` maps names to boosting settings or Spark ML classifiers, and defaults to boosted
    trees, a random forest and logistic regression. Training pairs get their out-of-fold score;
    test pairs get the mean across fold models. Models are saved under ``learners/<name>`` for
    ``Recommender.load``, and the report includes each learner's out-of-fold hit rate.
    """
    data, test_users = read_train_and_test(spark, data_dir, rules)
    output = OutputDirectory.at(spark, output_dir, "score_with_learners")
    output.write_table("folds", data.users.select("userid", "fold"))
    learners, score_tables = learners or standard_learners(), []
    for name, learner in learners.items():
        learner_output = OutputDirectory(spark, output.path(f"learners/{name}"))
        recommender = Recommender.train(
            data, learner, state_dir=learner_output.training_state
        )
        recommender.save(learner_output)
        scored = _score_held_out_and_test(recommender, data.users, test_users)
        columns = (
            lit(name).alias("learner"),
            "dataset",
            "userid",
            "product_id",
            "buy",
            "fold",
        )
        score_tables.append(
            learner_output.write_table("scores", scored.select(*columns, "score"))
        )
    scores = reduce(DataFrame.union, score_tables)
    summary = HitRateEvaluator().summarise(
        scores.filter("dataset = 'train'"), "learner"
    )
    hit_rates = dict(summary.select("learner", "hit_rate").collect())
    output.report(out_of_fold_hit_rate={name: hit_rates.get(name) for name in learners})
    return scores


def _score_held_out_and_test(
    recommender: Recommender, train: DataFrame, test: DataFrame
) -> DataFrame:
    oof_scores = recommender.score_out_of_fold(train)
    return oof_scores.unionByName(recommender.score(test), allowMissingColumns=True)


def stacked_scores(
    spark: SparkSession,
    data_dir: str,
    rules: LogRules = DEFAULT_RULES,
    learner: Learner = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train two stacked stages on the same folds, and return both stages' scores for all pairs."""
    data, test_users = read_train_and_test(spark, data_dir, rules)
    base_model = Recommender.train(data, learner)
    train = base_model.with_first_scores(data.users)
    test = base_model.with_first_scores(test_users)
    scored = _score_held_out_and_test(
        Recommender.train(replace(data, users=train), learner), train, test
    )
    score_columns = ["first_score", col("score").alias("stacked_score")]
    return scored.select("dataset", "userid", "product_id", "buy", *score_columns)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    rules: LogRules = DEFAULT_RULES,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Return the top features by split count for one fold's second-stage model."""
    data = read_training_data(spark, data_dir, rules)
    stacked = replace(
        data, users=Recommender.train(data, settings).with_first_scores(data.users)
    )
    meta_model = Recommender.boost(stacked, [FitSpec(settings, EXPLAINED_FOLD)])
    return meta_model.most_used_inputs().drop("gain")


def tune_parameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    trials_per_phase: int = tuning.TRIALS_PER_PHASE,
) -> DataFrame:
    """Tune the click model's hyperparameters for out-of-fold hit rate, and save the best settings.

    Rerunning with the same output directory resumes from the last trial batch's latest checkpoint.
    """
    data = read_training_data(spark, data_dir, rules)
    output = OutputDirectory.at(spark, output_dir, "tune_parameters")

    def evaluate_batch(batch: list[BoostingSettings]) -> list[tuning.Metrics]:
        with scratch_scope(spark):
            trials = TrialScores.run(
                data.users, data.space.layout, batch, output.training_state
            )
            return [{"hit_rate": rate} for rate in trials.hit_rates()]

    return _save_best_trial(
        tuning.search(evaluate_batch, settings, trials_per_phase),
        output,
        "learning_rate double, max_depth int, row_share double, feature_share double",
        first_no=1,
    )


def tune_regularization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    trials_per_phase: int = tuning.TRIALS_PER_PHASE,
) -> DataFrame:
    """Tune the L1 and L2 penalties, including an unregularized baseline to measure overfitting."""
    data = read_training_data(spark, data_dir, rules)
    output = OutputDirectory.at(spark, output_dir, "tune_regularization")
    mean_aucs = [avg(name).alias(name) for name in ("train_auc", "valid_auc")]

    def evaluate_batch(batch: list[BoostingSettings]) -> list[tuning.Metrics]:
        with scratch_scope(spark):
            trials = TrialScores.run(
                data.users, data.space.layout, batch, output.training_state
            )
            summary = (
                trials.fold_report()
                .groupBy("variant")
                .agg(*mean_aucs, _overall_hit_rate())
            )
            return [row.asDict() for row in sorted(summary.collect())]

    baseline = replace(settings, lambda_l1=0.0, lambda_l2=0.0)
    return _save_best_trial(
        tuning.search(
            evaluate_batch, settings, trials_per_phase, tuning.PENALTY_RANGES, baseline
        ),
        output,
        "lambda_l1 double, lambda_l2 double, train_auc double, valid_auc double",
        first_no=0,
    )


def _overall_hit_rate() -> Column:
    weighted_sum = F.sum(col("hit_rate") * col("users"))
    return try_divide(weighted_sum, F.sum("users")).alias("hit_rate")


def _save_best_trial(
    trials: list[tuning.Trial], output: OutputDirectory, columns_ddl: str, first_no: int
) -> DataFrame:
    """Save the best trial's settings; return all trials with the columns in ``columns_ddl``."""
    best_trial = tuning.best_trial(trials)
    files.write_json(
        output.spark, output.path(BEST_SETTINGS), asdict(best_trial.settings)
    )
    rows = [
        {"trial_no": trial_no, "phase": trial.phase, "is_best": trial is best_trial}
        | asdict(trial.settings)
        | trial.metrics
        for trial_no, trial in enumerate(trials, first_no)
    ]
    schema = (
        f"trial_no int, phase string, {columns_ddl}, hit_rate double, is_best boolean"
    )
    return output.spark.createDataFrame(rows, schema)


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    rules: LogRules = DEFAULT_RULES,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Measure the effect of adding device features or browsing embeddings, using the same folds."""
    events = read_events(spark, data_dir, TRAIN, rules)
    matrix = build_feature_matrix(events, LookupTables.read(spark, data_dir), rules)
    labelled = inputs.build_fold_labels(events, matrix)
    main_data = inputs.prepare_training_data(matrix, labelled)
    device_data = inputs.prepare_training_data(
        matrix.beside(build_device_matrix(events)), labelled
    )

    n_dims = embeddings.DEFAULT_EMBEDDING.size
    n_main_features = main_data.space.n_features
    user_vectors = embeddings.embed_users(
        events, embeddings.learn_product_vectors(events), n_dims
    )
    embedding_indices = sequence(
        lit(n_main_features), lit(n_main_features + n_dims - 1)
    )
    feature_columns = {
        "feature_indices": concat("feature_indices", embedding_indices),
        "feature_values": concat(
            col("feature_values").cast("array<double>"), "embedding"
        ),
    }
    embedded_users = (
        main_data.users.join(user_vectors, list(USER_KEY))
        .withColumns(feature_columns)
        .select(main_data.users.columns)
    )

    embedding_layout = replace(
        main_data.space.layout, n_user_inputs=n_main_features + n_dims
    )
    feature_sets = {
        "main": (main_data.users, main_data.space.layout),
        "devices": (device_data.users, device_data.space.layout),
        "embeddings": (materialize(embedded_users, "train-users"), embedding_layout),
    }
    trial_scores = TrialScores.run_each(list(feature_sets.values()), [settings])
    rows = []
    for (name, (users, layout)), trials in zip(feature_sets.items(), trial_scores):
        auc = exact_auc(trials.out_of_fold_pairs()).first().auc
        rows.append(
            (name, layout.n_user_inputs, users.count(), auc, *trials.hit_rates())
        )
    schema = "feature_set string, n_features bigint, users bigint, auc double, hit_rate double"
    return spark.createDataFrame(rows, schema)


def compare_negative_ratios(
    spark: SparkSession,
    data_dir: str,
    rules: LogRules = DEFAULT_RULES,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    percents: tuple[int, ...] = (10, 30, 100),
) -> DataFrame:
    """Measure how negative downsampling during training affects hit rate over the full catalog."""
    data = read_training_data(spark, data_dir, rules)
    variants = [replace(settings, negative_percent=percent) for percent in percents]
    hit_rates = TrialScores.run(data.users, data.space.layout, variants).hit_rates()
    n_negatives = len(data.space.layout.products) - size("label")
    rows = []
    for percent, rate in zip(percents, hit_rates):
        per_user_counts = size("label"), floor(n_negatives * percent / 100)
        totals = data.users.agg(
            *[zeroifnull(F.sum(count)) for count in per_user_counts]
        ).first()
        rows.append((percent, *totals, rate))
    schema = "ratio_percent int, positives bigint, negatives bigint, hit_rate double"
    return spark.createDataFrame(rows, schema)


def multiclass_scores(
    spark: SparkSession,
    data_dir: str,
    rules: LogRules = DEFAULT_RULES,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Predict out-of-fold class probabilities over the full catalog for every labelled user."""
    data = read_training_data(spark, data_dir, rules)
    recommender = MulticlassRecommender.train(data, forest)
    scores = explode_class_scores(
        recommender.score_out_of_fold(data.users), recommender.products
    )
    prob = col("score").alias("prob")
    return with_target(scores).select("userid", "product_id", "buy", "fold", prob)


def product_embeddings(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Learn product embeddings from the train users' browsing sequences."""
    return embeddings.learn_product_vectors(read_events(spark, data_dir, TRAIN, rules))


def sequence_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
) -> DataFrame:
    """Embed each user's browsing history as dense features, and save the product vectors."""
    output = OutputDirectory.at(spark, output_dir, "sequence_embeddings")
    vectors = output.write_table(
        "product_vectors", product_embeddings(spark, data_dir, rules)
    )
    events = read_events(spark, data_dir, TRAIN_AND_TEST, rules)
    return embeddings.embed_users(events, vectors, embeddings.DEFAULT_EMBEDDING.size)
