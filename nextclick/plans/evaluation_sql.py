"""DuckDB reference queries for the evaluation jobs."""

from nextclick.plans.common_sql import (
    CITIES,
    EVENTS,
    HIT_RATE,
    LABELS,
    POPULAR,
    RANKED_SCORES,
    TOP_THREE_COLUMNS,
)

TOP_THREE_PER_USER = (
    f"WITH {RANKED_SCORES} SELECT userid, rank, product_id, score FROM ranked"
)

WRITE_RECOMMENDATIONS = (
    f"WITH {RANKED_SCORES} SELECT userid, {TOP_THREE_COLUMNS} FROM best_scored"
)

_EVALUATED = f"""{EVENTS}, {LABELS}, {RANKED_SCORES},
    judged AS (
        SELECT *, len(list_intersect(label, pred))::INT AS hits, hits / least(len(label), 3) AS rate
        FROM (
            SELECT userid, label, coalesce(pred, []) AS pred
            FROM labelled LEFT JOIN best_scored USING (userid)
        )
    )"""

USER_HIT_RATE = f"WITH {_EVALUATED} SELECT * FROM judged"

HIT_RATE_AT_3 = f"""
    WITH {_EVALUATED}
    SELECT users, unscored_users, hits, hit_rate
    FROM (SELECT {HIT_RATE}, count(*) FILTER (len(pred) = 0) AS unscored_users FROM judged)"""

HIT_RATE_BY_SEGMENT = f"""
    WITH {_EVALUATED}, {CITIES}, {POPULAR}
    SELECT tier, has_clicked, count(*) AS users, avg(rate) AS scored_hit_rate,
        avg(len(list_intersect(label, (FROM popular))) / least(len(label), 3)) AS popular_hit_rate
    FROM judged JOIN (
        SELECT userid, min(tier) AS tier, bool_or(is_click) AS has_clicked
        FROM located_history WHERE dataset = 'train' GROUP BY userid
    ) USING (userid)
    GROUP BY tier, has_clicked"""

PRODUCT_HIT_REPORT = f"""
    WITH {_EVALUATED}
    SELECT product_id, count(given) AS recommended, count(clicked) AS wanted,
        count(*) FILTER (given AND clicked) AS hits,
        hits / nullif(recommended, 0) AS hit_precision, hits / nullif(wanted, 0) AS hit_recall
    FROM (SELECT userid, unnest(pred) AS product_id, true AS given FROM judged)
    FULL JOIN (SELECT *, true AS clicked FROM true_pairs) USING (userid, product_id)
    GROUP BY product_id"""

FOLD_POSITIVES = f"""
    WITH {EVENTS}, {LABELS}, {RANKED_SCORES}
    SELECT model_no, userid, product_id, coalesce(scored, false) AS scored
    FROM (SELECT DISTINCT model_no, userid FROM pair_scores)
    JOIN true_pairs USING (userid)
    LEFT JOIN (SELECT DISTINCT model_no, userid, product_id, true AS scored FROM usable)
        USING (model_no, userid, product_id)"""


def _rank_sum_auc(group_col: str) -> str:
    """Build a query for the per-group AUC of ``cases``, using the rank sum of the positives."""
    return f"""
        SELECT {group_col}, count(*) FILTER (buy) AS positives, count(*) FILTER (NOT buy) AS negatives,
            (sum(mean_rank) FILTER (buy) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_col} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_col}, score) - 1) / 2 AS mean_rank
            FROM cases
        )
        GROUP BY {group_col}"""


_LABELLED_SCORES = f"""{EVENTS}, {LABELS}, {RANKED_SCORES},
    cases AS (
        SELECT *, list_contains(label, product_id) AS buy FROM usable JOIN labelled USING (userid)
    )"""

BINARY_AUC = f"WITH {_LABELLED_SCORES} {_rank_sum_auc('model_no')}"

EXACT_PRODUCT_AUC = f"WITH {_LABELLED_SCORES} {_rank_sum_auc('product_id')}"

_MEAN_CELLS = """
    classes AS (
        SELECT product_id, row_number() OVER (ORDER BY class_no) AS place FROM class_products
    ),
    mean_cells AS (
        SELECT userid, place, product_id, count(*) AS vectors, sum(prob) / count(*) AS score
        FROM (
            SELECT userid, unnest(probs) AS prob, generate_subscripts(probs, 1) AS place
            FROM class_scores
            WHERE userid IS NOT NULL AND len(probs) = (SELECT count(*) FROM classes)
                AND len(probs) = len([p FOR p IN probs IF isfinite(p)])
        )
        JOIN classes USING (place) GROUP BY userid, place, product_id
    ),
    most_probable AS (
        SELECT userid, list(product_id ORDER BY score DESC, place)[1:3] AS pred
        FROM mean_cells GROUP BY userid
    )"""

MEAN_SCORE_VECTOR = f"""
    WITH {_MEAN_CELLS}
    SELECT userid, vectors, list(score ORDER BY place) AS mean_probs
    FROM mean_cells GROUP BY userid, vectors"""

TOP_THREE_FROM_VECTOR = (
    f"WITH {_MEAN_CELLS} SELECT userid, {TOP_THREE_COLUMNS} FROM most_probable"
)

PRECISION_AT_3 = f"""
    WITH {EVENTS}, {LABELS}, {_MEAN_CELLS}
    SELECT count(*) AS users, coalesce(sum(n_right), 0)::BIGINT AS hits,
        avg(n_right / len(pred)) AS precision_at_3
    FROM (
        SELECT pred, len([p FOR p IN pred IF list_contains(label, p)]) AS n_right
        FROM most_probable JOIN labelled USING (userid)
    )"""

MICRO_AUC = f"""
    WITH {EVENTS}, {LABELS}, {_MEAN_CELLS},
    cases AS (
        SELECT *, 'all' AS scope, list_contains(label, product_id) AS buy
        FROM mean_cells JOIN labelled USING (userid)
    )
    SELECT (SELECT count(DISTINCT userid) FROM cases) AS users,
        coalesce(max(positives), 0) AS positives, coalesce(max(negatives), 0) AS negatives,
        max(auc) AS auc
    FROM ({_rank_sum_auc("scope")})"""

MULTICLASS_LOG_LOSS = f"""
    WITH {EVENTS}, {LABELS}, {_MEAN_CELLS}
    SELECT count(score) AS examples, count(*) - count(score) AS skipped_labels,
        avg(-ln(greatest(score, 1e-15))) FILTER (score IS NOT NULL) AS log_loss
    FROM true_pairs LEFT JOIN mean_cells USING (userid, product_id)
    WHERE userid IN (SELECT userid FROM mean_cells)"""
