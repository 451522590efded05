"""DuckDB reference queries for the per-user jobs."""

from nextclick.plans.common_sql import (
    CATEGORIES,
    CITIES,
    CUTOFF,
    EVENTS,
    LABELS,
    SCALARS,
    SHARD_LINES,
    TEST_LABELS,
    TITLE_MATCHES,
    build_parse_query,
)

USER_FEATURES = rf"""
    WITH {EVENTS}, {LABELS}, {CITIES}, {SCALARS}
    SELECT scalars.*, coalesce(ever_buy, []) AS ever_buy, city_sort, title_list,
        coalesce(label, []) AS label
    FROM scalars
    JOIN (
        SELECT dataset, userid,
            list_sort(list(DISTINCT product_id) FILTER (is_click AND product_id IS NOT NULL))
                AS ever_buy,
            list_sort(list(DISTINCT tier)) AS city_sort,
            list_sort(list(DISTINCT coalesce(title, '\N'))) AS title_list
        FROM located_history GROUP BY dataset, userid
    ) USING (dataset, userid)
    LEFT JOIN (SELECT 'train' AS dataset, * FROM labelled) USING (dataset, userid)"""

USER_LABELS = f"""
    WITH {EVENTS}, {LABELS}, {TEST_LABELS}
    SELECT dataset, userid, coalesce(label, []) AS label, coalesce(len(label), 0) AS label_cnt
    FROM history_users LEFT JOIN (
        SELECT 'train' AS dataset, * FROM labelled UNION ALL SELECT 'test', * FROM test_labelled
    ) USING (dataset, userid)"""

USER_INTEREST_TAGS = f"""
    WITH {EVENTS}, {TITLE_MATCHES}
    SELECT dataset, userid, rule_name, count(DISTINCT title) AS titles, count(*) AS n_clicks,
        max(logdate) AS last_logdate
    FROM history JOIN title_matches USING (title) WHERE is_click GROUP BY 1, 2, 3"""

CATEGORY_SETS = f"""
    WITH {EVENTS}, {CATEGORIES}
    SELECT userid, column_name, list(category ORDER BY category) AS categories,
        count(*) AS category_cnt
    FROM categories WHERE dataset = 'train' GROUP BY userid, column_name"""

CATEGORY_FREQUENCIES = f"""
    WITH {EVENTS}, {CATEGORIES}
    SELECT userid, column_name, category, n_events FROM devices WHERE dataset = 'train'"""

REPRESENTATIVE_CATEGORY = f"""
    WITH {EVENTS}, {CATEGORIES}
    SELECT userid,
        max(category) FILTER (column_name = 'uaos') AS uaos_mode,
        max(category) FILTER (column_name = 'nettype') AS nettype_mode,
        first(category ORDER BY n_events DESC, category) FILTER (column_name = 'uaos')
            AS uaos_frequent,
        first(category ORDER BY n_events DESC, category) FILTER (column_name = 'nettype')
            AS nettype_frequent
    FROM devices WHERE dataset = 'train' GROUP BY userid"""

PRODUCT_SEQUENCES = f"""
    WITH {EVENTS}
    SELECT userid,
        row_number() OVER (PARTITION BY userid ORDER BY eventtime NULLS LAST, product_id) - 1
            AS pos,
        eventtime, product_id
    FROM history WHERE dataset = 'train' AND product_id IS NOT NULL"""

REFRESH_USER_FEATURES = f"""
    WITH {SHARD_LINES},
    logs AS (
        SELECT 'train' AS dataset, false AS is_new, * FROM train_log
        UNION ALL BY NAME SELECT true AS is_new, * FROM shard_rows WHERE dataset = 'train'
    ),
    log_events AS ({build_parse_query("logs")}),
    history AS (SELECT * FROM log_events WHERE logdate < {CUTOFF} AND userid IS NOT NULL),
    {SCALARS}
    SELECT userid, status, scalars.* EXCLUDE (dataset, userid)
    FROM scalars JOIN (
        SELECT userid, CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS status
        FROM history GROUP BY userid
    ) USING (userid)"""
