"""DuckDB reference queries for the popularity jobs."""

from nextclick.plans.common_sql import (
    EVENTS,
    HIT_RATE,
    LABELS,
    POPULAR,
    TEST_LABELS,
    TOP_THREE_COLUMNS,
)

RECOMMEND_POPULAR = f"""
    WITH {EVENTS}, {POPULAR}
    SELECT userid, {TOP_THREE_COLUMNS}
    FROM (SELECT userid, (FROM popular) AS pred FROM history_users WHERE dataset = 'test')"""

POPULARITY_HIT_RATE = f"""
    WITH {EVENTS}, {LABELS}, {TEST_LABELS}, {POPULAR}
    SELECT 'offline' AS stage, {HIT_RATE} FROM (SELECT *, (FROM popular) AS pred FROM labelled)
    UNION ALL
    SELECT 'online', {HIT_RATE} FROM (SELECT *, (FROM popular) AS pred FROM test_labelled)"""

EVENTS_POPULARITY_HIT_RATE = f"""
    WITH dated AS (
        SELECT *, ts < TIMESTAMP '2024-01-21 00:00:00' AS in_history,
            CASE WHEN event_type = 'click' AND json_valid(props) THEN
                CASE WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract_string(props, '$.k') AS BIGINT) END
            END AS item
        FROM events WHERE ts IS NOT NULL
    ),
    popular AS (
        SELECT coalesce(list(item ORDER BY n_clicks DESC, item)[1:3], [])
        FROM (
            SELECT item, count(*) AS n_clicks FROM dated
            WHERE in_history AND item IS NOT NULL GROUP BY item
        )
    )
    SELECT {HIT_RATE}
    FROM (
        SELECT list(DISTINCT item) AS label, (FROM popular) AS pred FROM dated
        WHERE NOT in_history AND item IS NOT NULL
            AND user_id IN (SELECT user_id FROM dated WHERE in_history)
        GROUP BY user_id
    )"""

POPULARITY_BACKTEST = f"""
    WITH {EVENTS},
    cutoffs AS (SELECT DISTINCT logdate AS cutoff FROM train),
    clicks AS (SELECT * FROM train WHERE is_click AND product_id IS NOT NULL),
    leaders AS (
        SELECT cutoff, list(product_id ORDER BY n_clicks DESC, product_id)[1:3] AS leading
        FROM (
            SELECT cutoff, product_id, count(*) AS n_clicks
            FROM clicks JOIN cutoffs ON logdate < cutoff GROUP BY ALL
        )
        GROUP BY cutoff
    ),
    labelled AS (
        SELECT cutoff, list(DISTINCT product_id) AS label
        FROM clicks
        JOIN (SELECT userid, min(logdate) AS first_seen FROM train GROUP BY userid) USING (userid)
        JOIN cutoffs ON first_seen < cutoff AND cutoff <= logdate
        GROUP BY cutoff, userid
    )
    SELECT cutoff, {TOP_THREE_COLUMNS}, users, hit_rate
    FROM (
        SELECT cutoff, pred, {HIT_RATE}
        FROM (
            SELECT *, coalesce(leaders.leading, []) AS pred
            FROM labelled LEFT JOIN leaders USING (cutoff)
        )
        GROUP BY cutoff, pred
    )"""
