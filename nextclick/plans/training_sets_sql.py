"""DuckDB reference queries for the training set jobs."""

from nextclick.plans.common_sql import EVENTS, FEATURES, LABELS

TRAINING_PAIRS = f"WITH {EVENTS}, {LABELS} SELECT * FROM training_pairs"

CANDIDATE_CATALOG = f"""
    WITH {EVENTS}, {LABELS}
    SELECT product_id, product_index, positives,
        (SELECT count(*) FROM labelled) - positives AS negatives
    FROM catalog"""

CLASS_WEIGHTS = f"""
    WITH {EVENTS}, {LABELS}
    SELECT userid, product_id, buy, max(class_size) OVER () / class_size AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY buy) AS class_size FROM training_pairs)"""

_ENCODED_PAIRS = """
    encoded_pairs AS (
        SELECT dataset, userid, product_id,
            list_append(indices, (product_index + (SELECT count(*) FROM dictionary))::INT)
                AS feature_indices,
            list_append(cell_values, 1) AS feature_values
        FROM (
            SELECT dataset, userid, list(feature_index ORDER BY feature_index) AS indices,
                list(feature_value ORDER BY feature_index) AS cell_values,
                unnest((SELECT list(product_id) FROM catalog)) AS product_id
            FROM cells JOIN dictionary USING (feature) GROUP BY dataset, userid
        )
        JOIN catalog USING (product_id)
    )"""

BUILD_TRAINING_SET = f"""
    WITH {EVENTS}, {LABELS}, {FEATURES}, {_ENCODED_PAIRS}
    SELECT userid, product_id, buy, feature_indices, feature_values
    FROM encoded_pairs JOIN training_pairs USING (userid, product_id) WHERE dataset = 'train'"""

BUILD_SCORING_SET = f"""
    WITH {EVENTS}, {LABELS}, {FEATURES}, {_ENCODED_PAIRS}
    SELECT userid, product_id, feature_indices, feature_values
    FROM encoded_pairs WHERE dataset = 'test'"""
