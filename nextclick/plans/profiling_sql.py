"""DuckDB reference queries for the profiling jobs, with exact counts for the approximate jobs."""

from nextclick.config import SHOP_MODULES
from nextclick.plans.common_sql import (
    CITIES,
    CUTOFF,
    EVENTS,
    LABELS,
    SHARD_LINES,
    TITLE_MATCHES,
)

SHARD_AUDIT = f"""
    WITH {SHARD_LINES}
    SELECT dataset, shard, count(*) AS n_lines, count(*) FILTER (is_valid) AS valid_lines,
        count(*) FILTER (len(f) <> 13) AS bad_fields,
        count(*) FILTER (len(f) = 13 AND NOT is_valid) AS bad_numbers,
        count(DISTINCT f[12]) FILTER (is_valid) AS users,
        min(try_cast(f[13] AS INT)) FILTER (is_valid) AS first_logdate,
        max(try_cast(f[13] AS INT)) FILTER (is_valid) AS last_logdate
    FROM checked_lines GROUP BY dataset, shard"""

PAYLOAD_AUDIT = rf"""
    WITH {EVENTS}
    SELECT dataset, coalesce(eventname, '\N') AS eventname,
        CASE WHEN value3 IS NULL THEN 'absent' WHEN value3 IN {SHOP_MODULES} THEN 'shop'
            WHEN module IS NOT NULL THEN 'other' ELSE 'foreign' END AS module_status,
        CASE WHEN value3 IS NULL OR value6 IS NULL THEN 'absent'
            WHEN product_id IS NOT NULL THEN 'valid' ELSE 'invalid' END AS product_status,
        count(*) AS n_rows
    FROM log_events GROUP BY 1, 2, 3, 4"""

CITY_RESOLUTION = f"""
    WITH {EVENTS}, {CITIES}
    SELECT raw_city, clean_city AS city, resolved_by, tier, count(*) AS n_rows,
        count(DISTINCT userid) AS users
    FROM located WHERE raw_city IS NOT NULL GROUP BY 1, 2, 3, 4"""

_PROFILE = """
    count(*) AS n_rows, count(DISTINCT userid) AS users, count(DISTINCT product_id) AS products,
    min(logdate) AS first_logdate, max(logdate) AS last_logdate"""

PROFILE_LOGS = f"""
    WITH {EVENTS}
    SELECT 'all' AS dataset, {_PROFILE} FROM log_events
    UNION ALL SELECT 'train', {_PROFILE} FROM log_events WHERE dataset = 'train'
    UNION ALL SELECT 'test', {_PROFILE} FROM log_events WHERE dataset = 'test'"""

USER_OVERLAP = """
    SELECT * FROM (SELECT userid, count(*) AS train_rows FROM train_log GROUP BY userid)
    JOIN (SELECT userid, count(*) AS test_rows FROM test_log GROUP BY userid) USING (userid)"""

VALID_PRODUCTS = f"""
    WITH {EVENTS}
    SELECT product_id, count(*) FILTER (dataset = 'train') AS train_rows,
        count(*) FILTER (dataset = 'test') AS test_rows
    FROM log_events WHERE product_id IS NOT NULL GROUP BY product_id"""

LABEL_WINDOW_PRODUCTS = f"""
    WITH {EVENTS}
    SELECT product_id, count(*) AS n_clicks, count(DISTINCT t.userid) AS users,
        count(DISTINCT h.userid) AS history_users, count(h.userid) > 0 AS in_catalog
    FROM train t LEFT JOIN history_users h ON h.dataset = 'train' AND h.userid = t.userid
    WHERE is_click AND logdate >= {CUTOFF} AND product_id IS NOT NULL GROUP BY product_id"""

LABEL_DISTRIBUTION = f"""
    WITH {EVENTS}, {LABELS}
    SELECT product_id, positives AS users, (row_number() OVER by_users)::INT AS label_rank,
        positives / sum(positives) OVER () AS share,
        sum(positives) OVER by_users / sum(positives) OVER () AS cumulative_share,
        history_clicks,
        (row_number() OVER (ORDER BY history_clicks DESC, product_id))::INT AS history_rank
    FROM (
        SELECT *, (
            SELECT count(*) FROM train t
            WHERE is_click AND logdate < {CUTOFF} AND t.product_id = c.product_id
        ) AS history_clicks
        FROM catalog c
    )
    WINDOW by_users AS (ORDER BY positives DESC, product_id)"""

_ASSOCIATIONS = """
    associations AS (
        SELECT trait, product_id, users, trait_users, positives AS label_users,
            users / trait_users AS confidence,
            users / trait_users / (positives / (SELECT count(*) FROM labelled)) AS lift
        FROM (
            SELECT trait, product_id, count(*) AS users
            FROM traits JOIN true_pairs USING (userid) GROUP BY ALL
        )
        JOIN (
            SELECT trait, count(*) AS trait_users
            FROM traits JOIN labelled USING (userid) GROUP BY ALL
        ) USING (trait)
        JOIN catalog USING (product_id)
    )"""

PRODUCT_ASSOCIATION = f"""
    WITH {EVENTS}, {LABELS},
    traits AS (
        SELECT DISTINCT userid, product_id AS trait FROM history
        WHERE dataset = 'train' AND is_click AND product_id IS NOT NULL
    ), {_ASSOCIATIONS}
    SELECT trait AS history_product, product_id AS label_product, users,
        trait_users AS history_users, label_users, confidence, lift
    FROM associations"""

RULE_ASSOCIATION = f"""
    WITH {EVENTS}, {LABELS}, {TITLE_MATCHES},
    traits AS (
        SELECT DISTINCT userid, rule_name AS trait FROM history JOIN title_matches USING (title)
        WHERE dataset = 'train' AND is_click
    ), {_ASSOCIATIONS}
    SELECT trait AS rule_name, product_id, users, trait_users AS rule_users, label_users,
        confidence, lift
    FROM associations"""

EXACT_DAILY_PROFILE = f"""
    WITH {EVENTS}
    SELECT dataset, logdate, count(*) AS n_rows, count(DISTINCT userid) AS users,
        count(DISTINCT product_id) AS products, count(DISTINCT title) AS titles
    FROM log_events WHERE logdate IS NOT NULL GROUP BY dataset, logdate"""

EXACT_PRODUCT_REACH = f"""
    WITH {EVENTS},
    clicks AS (
        SELECT *, min(logdate) OVER (PARTITION BY product_id, userid) AS first_logdate FROM train
        WHERE is_click AND userid IS NOT NULL AND product_id IS NOT NULL AND logdate IS NOT NULL
    )
    SELECT product_id, logdate, count(*) AS n_clicks, count(DISTINCT userid) AS day_users,
        sum(count(DISTINCT userid) FILTER (logdate = first_logdate))
            OVER (PARTITION BY product_id ORDER BY logdate) AS users_so_far
    FROM clicks GROUP BY product_id, logdate"""

EXACT_TITLE_SUPPORT = rf"""
    WITH {EVENTS}
    SELECT coalesce(title, '\N') AS title, count(DISTINCT userid) AS users,
        (SELECT count(*) / 1000 FROM history_users WHERE dataset = 'train') AS threshold
    FROM history WHERE dataset = 'train' GROUP BY 1"""
