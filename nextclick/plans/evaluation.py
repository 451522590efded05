"""Jobs that rank precomputed scores and evaluate them against the train users' actual clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    size,
    when,
)

from nextclick.config import DEFAULT_RULES, LogRules
from nextclick.operators import auc, class_vectors, metrics, ranking
from nextclick.operators.events import filter_user_history
from nextclick.operators.joins import join_lookup
from nextclick.operators.labels import collect_label_sets, explode_labels
from nextclick.operators.pairs import with_target
from nextclick.operators.popularity import popular_products
from nextclick.plans.common import (
    TRAIN,
    read_events,
    read_labelled,
    materialize_labelled,
    with_cities,
)
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import read_table


def _read_top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.build_top_k_lists(
        ranking.deduplicate_pair_scores(read_table(spark, data_dir, "pair_scores"))
    )


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, rules: LogRules
) -> DataFrame:
    """Return the valid score rows of labelled users, with the target column ``buy``."""
    scores = ranking.filter_valid_scores(read_table(spark, data_dir, "pair_scores"))
    return with_target(
        join_lookup(scores, materialize_labelled(spark, data_dir, rules), "userid")
    )


def _read_mean_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    products = class_vectors.collect_class_products(
        read_table(spark, data_dir, "class_products")
    )
    scores = read_table(spark, data_dir, "class_scores")
    return class_vectors.average_class_vectors(scores, len(products)), products


def _read_labelled_vectors(
    spark: SparkSession, data_dir: str, rules: LogRules
) -> tuple[DataFrame, list[str]]:
    vectors, products = _read_mean_vectors(spark, data_dir)
    return vectors.join(read_labelled(spark, data_dir, rules), "userid"), products


def top_three_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates by score and return each user's top three products."""
    top_products = ranking.top_k(
        ranking.deduplicate_pair_scores(read_table(spark, data_dir, "pair_scores"))
    )
    return top_products.select("userid", "rank", "product_id", "score")


def write_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top-scoring candidates to the recommendations CSV, one row per user."""
    output = OutputDirectory.at(spark, output_dir, "write_recommendations")
    recommendations = output.write_recommendations(
        ranking.expand_prediction_columns(_read_top_predictions(spark, data_dir))
    )
    output.report(users_written=recommendations.count())
    return recommendations


def user_hit_rate(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each labelled user's top three predictions against their labels."""
    return metrics.evaluate_predictions(
        read_labelled(spark, data_dir, rules), _read_top_predictions(spark, data_dir)
    )


def hit_rate_at_3(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the overall hit rate of the precomputed scores; unscored users count as 0."""
    unscored_count = count_if(size("pred") == 0).alias("unscored_users")
    summary = user_hit_rate(spark, data_dir, rules).agg(
        *metrics.hit_rate_aggregates(), unscored_count
    )
    return summary.select("users", "unscored_users", "hits", "hit_rate")


def hit_rate_by_segment(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Compare model and popularity baseline hit rates by city tier and prior-click flag."""
    events = read_events(spark, data_dir, TRAIN, rules)
    segments = (
        with_cities(filter_user_history(events), data_dir)
        .groupBy("userid")
        .agg(F.min("tier").alias("tier"), bool_or("is_click").alias("has_clicked"))
    )
    popular_hits = metrics.count_hits("label", popular_products(events))
    return (
        metrics.evaluate_predictions(
            segments.join(collect_label_sets(events), "userid"),
            _read_top_predictions(spark, data_dir),
        )
        .groupBy("tier", "has_clicked")
        .agg(
            count("*").alias("users"),
            avg("rate").alias("scored_hit_rate"),
            avg(metrics.rate(popular_hits, size("label"))).alias("popular_hit_rate"),
        )
    )


def product_hit_report(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Count recommendations, positive labels and hits per product."""
    return metrics.count_product_hits(user_hit_rate(spark, data_dir, rules))


def fold_positives(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """List the positive pairs of each model's users, flagging those that the model scored."""
    scored_product = when(ranking.is_finite(col("score")), col("product_id"))
    model_users = (
        read_table(spark, data_dir, "pair_scores")
        .groupBy("model_no", "userid")
        .agg(collect_set(scored_product).alias("products"))
    )
    is_scored = array_contains("products", col("product_id")).alias("scored")
    positives = explode_labels(
        model_users.join(read_labelled(spark, data_dir, rules), "userid")
    )
    return positives.select("model_no", "userid", "product_id", is_scored)


def binary_auc(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact ROC AUC of each scoring model."""
    return auc.exact_auc(_read_labelled_scores(spark, data_dir, rules), "model_no")


def approx_auc(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the ROC AUC per product to within 0.005, without sorting the scores."""
    return auc.approximate_auc(
        _read_labelled_scores(spark, data_dir, rules), "product_id"
    )


def mean_score_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each user's class-probability vectors element-wise."""
    vectors, _ = _read_mean_vectors(spark, data_dir)
    return vectors.withColumnRenamed("probs", "mean_probs")


def top_three_from_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product IDs of each user's three most probable classes."""
    vectors, products = _read_mean_vectors(spark, data_dir)
    top_products = class_vectors.top_products(products).alias("pred")
    return ranking.expand_prediction_columns(vectors.select("userid", top_products))


def precision_at_3(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision@3: the fraction of multiclass top-three predictions that were clicked."""
    precision = class_vectors.precision_at_k(
        *_read_labelled_vectors(spark, data_dir, rules)
    )
    return precision.withColumnRenamed("precision", "precision_at_3")


def micro_auc(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact micro-averaged multiclass ROC AUC over all user-class pairs."""
    vectors, products = _read_labelled_vectors(spark, data_dir, rules)
    class_scores = with_target(class_vectors.explode_class_scores(vectors, products))
    user_count = (col("positives") + col("negatives")) / max(len(products), 1)
    return auc.exact_auc(class_scores).select(
        user_count.cast("bigint").alias("users"), "*"
    )


def multiclass_log_loss(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the multiclass log loss: the mean negative log probability of the true labels."""
    return class_vectors.log_loss(*_read_labelled_vectors(spark, data_dir, rules))
