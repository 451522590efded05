"""Association rules between traits in a user's history and the products they click later."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    posexplode,
    sort_array,
    struct,
)

from nextclick.config import TOP_K
from nextclick.functions.arrays import array_literal
from nextclick.functions.vectors import indicator_vector
from nextclick.operators.encoding import MIN_SUPPORT
from nextclick.operators.events import filter_product_clicks, filter_user_history
from nextclick.operators.joins import join_lookup
from nextclick.operators.labels import (
    build_catalog,
    history_users,
    count_labels,
    build_labelled_users,
    explode_labels,
)
from nextclick.operators.ranking import top_k
from nextclick.scratch import materialize


def compute_associations(traits: DataFrame, labelled_users: DataFrame) -> DataFrame:
    """Compute counts, confidence and lift for each trait and label that co-occur for a user.

    ``traits`` has the columns ``userid`` and ``trait``; duplicates are ignored.
    ``labelled_users`` is a materialized table of users and their ``label``.

    Each user's labels are encoded as one sparse vector, and the vectors are summed per trait.
    This keeps one row per user and trait instead of one per user, trait and label.
    """
    catalog = build_catalog(labelled_users)
    label_vector = indicator_vector(
        catalog.count(), sort_array(collect_list("product_index"))
    )
    user_vectors = (
        join_lookup(explode_labels(labelled_users), catalog, "product_id")
        .groupBy("userid")
        .agg(label_vector.alias("labels"))
    )
    trait_counts = (
        traits.select("userid", "trait")
        .distinct()
        .join(user_vectors, "userid")
        .groupBy("trait")
        .agg(
            count("*").alias("trait_users"),
            Summarizer.sum(col("labels")).alias("labels"),
        )
    )
    confidence = col("users") / col("trait_users")
    base_rate = col("positives") / labelled_users.count()
    return (
        trait_counts.select(
            "trait",
            "trait_users",
            posexplode(vector_to_array(col("labels"))).alias("product_index", "users"),
        )
        .filter(col("users") > 0)
        .join(catalog, "product_index")
        .select(
            "trait",
            "product_id",
            col("users").cast("bigint"),
            "trait_users",
            col("positives").alias("label_users"),
            confidence.alias("confidence"),
            (confidence / base_rate).alias("lift"),
        )
    )


def recommend_by_association(
    train: DataFrame, test: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Recommend the top ``k`` products for each test user with history.

    The result includes ``rank``, ``score`` and ``because_of``. A product's score is its base rate
    among labelled train users or, if higher, its confidence given a product the user clicked.
    That antecedent must meet the minimum support for a feature. Only an antecedent's top ``k``
    products can reach a user's top ``k``, so users are never cross joined with the catalog.
    """

    def extract_antecedents(events: DataFrame) -> DataFrame:
        clicks = filter_product_clicks(filter_user_history(events))
        return clicks.select("userid", col("product_id").alias("trait")).distinct()

    labelled_users = materialize(build_labelled_users(train), "labelled")
    traits = extract_antecedents(train)
    support_threshold = int(MIN_SUPPORT * history_users(train).count())
    frequent_traits = (
        traits.groupBy("trait").count().filter(col("count") > support_threshold)
    )
    n_labelled = labelled_users.count()
    positive_rules = compute_associations(traits, labelled_users).filter(
        expr(f"confidence > label_users / {n_labelled}")
    )
    top_rules = top_k(
        positive_rules.join(frequent_traits, "trait", "left_semi"),
        "trait",
        "confidence",
        k,
    )
    rules = materialize(
        top_rules.selectExpr("trait", "product_id", "confidence AS score"), "rules"
    )

    popular_products = (
        count_labels(labelled_users).orderBy(desc("positives"), "product_id").take(k)
    )
    base_rates = [
        {"product_id": product, "score": n_users / n_labelled}
        for product, n_users in popular_products
    ]
    fallback_scores = inline(
        array_literal(base_rates, "struct<product_id: string, score: double>")
    )
    candidates = join_lookup(extract_antecedents(test), rules, "trait").unionByName(
        history_users(test).select("userid", fallback_scores), allowMissingColumns=True
    )
    best_trait = F.min(struct(-col("score"), "trait"))["trait"].alias("because_of")
    scored = candidates.groupBy("userid", "product_id").agg(
        F.max("score").alias("score"), best_trait
    )
    return top_k(scored, k=k).select(
        "userid", "rank", "product_id", "score", "because_of"
    )
