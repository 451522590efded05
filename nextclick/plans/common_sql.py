"""Terms that the jobs' DuckDB statements share, under the default log rules.

Each constant is a list of named subqueries for a WITH clause. The statements are written for
plainness, not for speed, and on purpose take another route than the jobs do.
"""

from nextclick.config import DEFAULT_RULES, INTEREST_RULES, SHOP_MODULES

CUTOFF = DEFAULT_RULES.cutoff


def build_parse_query(log: str) -> str:
    """A query that adds the payload's values and the click flag to the rows of ``log``."""
    return f"""
        SELECT *,
            CASE WHEN starts_with(value3, 'hczoi_') THEN value3 END AS module,
            CASE WHEN value3 IS NOT NULL AND regexp_full_match(value6, '[0-9]{{11,14}}')
                THEN value6 END AS product_id,
            coalesce(eventname = 'h320057' AND value3 IN {SHOP_MODULES}, false) AS is_click
        FROM (
            SELECT *,
                string_split(string_split(eventbody, chr(2))[4], chr(3))[2] AS value3,
                string_split(string_split(eventbody, chr(2))[7], chr(3))[2] AS value6
            FROM {log}
        )"""


EVENTS = f"""
    logs AS (
        SELECT 'train' AS dataset, * FROM train_log UNION ALL SELECT 'test', * FROM test_log
    ),
    log_events AS ({build_parse_query("logs")}),
    train AS (SELECT * FROM log_events WHERE dataset = 'train'),
    history AS (SELECT * FROM log_events WHERE logdate < {CUTOFF} AND userid IS NOT NULL),
    history_users AS (SELECT DISTINCT dataset, userid FROM history)"""

LABELS = f"""
    true_pairs AS (
        SELECT DISTINCT userid, product_id FROM train
        WHERE is_click AND logdate >= {CUTOFF} AND product_id IS NOT NULL
            AND userid IN (SELECT userid FROM history_users WHERE dataset = 'train')
    ),
    labelled AS (
        SELECT userid, list(product_id ORDER BY product_id) AS label FROM true_pairs GROUP BY userid
    ),
    catalog AS (
        SELECT product_id, count(*) AS positives,
            (row_number() OVER (ORDER BY product_id) - 1)::INT AS product_index
        FROM true_pairs GROUP BY product_id
    ),
    training_pairs AS (
        SELECT userid, product_id, list_contains(label, product_id)::INT AS buy
        FROM (SELECT *, unnest((SELECT list(product_id) FROM catalog)) AS product_id FROM labelled)
    )"""

TEST_LABELS = f"""
    test_clicks AS (
        SELECT DISTINCT userid, product_id, logdate FROM ({build_parse_query("holdout_log")})
        WHERE is_click AND logdate >= {CUTOFF} AND product_id IS NOT NULL
            AND userid IN (SELECT userid FROM history_users WHERE dataset = 'test')
    ),
    test_labelled AS (
        SELECT userid, list_sort(list(DISTINCT product_id)) AS label
        FROM test_clicks GROUP BY userid
    )"""

POPULAR = f"""
    popular AS (
        SELECT coalesce(list(product_id ORDER BY n_clicks DESC, product_id)[1:3], []) AS pred
        FROM (
            SELECT product_id, count(*) AS n_clicks FROM train
            WHERE is_click AND logdate < {CUTOFF} AND product_id IS NOT NULL GROUP BY product_id
        )
    )"""

CITIES = """
    spellings AS (
        SELECT raw_city,
            CASE WHEN ends_with(raw_city, '市') THEN left(raw_city, length(raw_city) - 1)
                ELSE coalesce(a.city, raw_city) END AS clean_city,
            CASE WHEN ends_with(raw_city, '市') THEN 'suffix'
                WHEN a.city IS NOT NULL THEN 'alias' ELSE 'unchanged' END AS resolved_by
        FROM (SELECT DISTINCT city AS raw_city FROM logs)
        LEFT JOIN city_aliases a ON a.spelling = raw_city
    ),
    places AS (
        SELECT *, coalesce(
            (SELECT max(tier) FROM tier_lists WHERE list_contains(cities, clean_city)), 4
        )::BIGINT AS tier
        FROM spellings
    ),
    located AS (SELECT * FROM log_events JOIN places ON city IS NOT DISTINCT FROM raw_city),
    located_history AS (SELECT * FROM history JOIN places ON city IS NOT DISTINCT FROM raw_city)"""

TITLE_MATCHES = """
    title_matches AS (
        SELECT DISTINCT title, rule_name
        FROM (SELECT DISTINCT title FROM log_events) JOIN title_rules ON
            CASE WHEN start_at IS NULL THEN contains(title, needle)
                ELSE abs(start_at) BETWEEN 1 AND length(title)
                    AND substring(title, start_at, length(needle)) = needle END
    )"""

_VINTAGE_COUNTS = ", ".join(
    f"count(DISTINCT product_id) FILTER (is_click AND product_id[3:4] = '{year}') "
    f"AS ever_buy_{year}_cnt"
    for year in DEFAULT_RULES.vintages
)
_MODULE_COUNTS = ", ".join(
    f"count(*) FILTER (is_click AND module = '{module}') AS ever_buy_type_{module}_cnt"
    for module in SHOP_MODULES
)
_RULE_COUNTS = ", ".join(
    f"count(DISTINCT title) FILTER (is_click AND list_contains(rules, '{rule}')) AS {rule}_eb_cnt"
    for rule in INTEREST_RULES
)

SCALARS = rf"""{TITLE_MATCHES},
    scalars AS (
        SELECT dataset, userid,
            count(DISTINCT product_id) FILTER (is_click) AS ever_buy_cnt,
            {_VINTAGE_COUNTS},
            coalesce(abs(min(logdate) FILTER (is_click) % 100), 0)::BIGINT AS ever_buy_day_min,
            coalesce(abs(max(logdate) FILTER (is_click) % 100), 0)::BIGINT AS ever_buy_day_max,
            {_MODULE_COUNTS},
            {_RULE_COUNTS},
            count(DISTINCT coalesce(title, '\N')) AS title_cnt
        FROM history
        LEFT JOIN (SELECT title, list(rule_name) AS rules FROM title_matches GROUP BY title)
            USING (title)
        GROUP BY dataset, userid
    )"""

INDICATORS = rf"""{CITIES},
    indicators AS (
        SELECT dataset, userid, 'city_sort_' || tier AS feature FROM located_history
        UNION SELECT dataset, userid, 'title_list_' || coalesce(title, '\N') FROM history
        UNION SELECT dataset, userid, 'ever_buy_' || product_id FROM history
            WHERE is_click AND product_id IS NOT NULL
    )"""

FEATURES = f"""{SCALARS}, {INDICATORS},
    all_cells AS (
        SELECT *, 1::BIGINT AS feature_value FROM indicators
        UNION ALL SELECT * FROM (
            UNPIVOT scalars ON COLUMNS(* EXCLUDE (dataset, userid))
            INTO NAME feature VALUE feature_value
        )
    ),
    cells AS (SELECT * FROM all_cells WHERE feature_value <> 0),
    supports AS (
        SELECT feature, count(*) FILTER (feature_value <> 0) AS support,
            1000 * support > (SELECT count(*) FROM history_users WHERE dataset = 'train') AS kept
        FROM all_cells WHERE dataset = 'train' GROUP BY feature
    ),
    dictionary AS (
        SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS feature_index
        FROM supports WHERE kept
    )"""

CATEGORIES = r"""
    categories AS (
        SELECT dataset, userid, column_name, category, count(eventtime) AS n_events
        FROM (
            UNPIVOT (
                SELECT dataset, userid, eventtime,
                    coalesce(province, '\N') AS province,
                    coalesce(if(nettype = 'Wifi', 'wifi', nettype), '\N') AS nettype,
                    coalesce(if(starts_with(uaos, 'Win'), 'Win', uaos), '\N') AS uaos
                FROM history
            ) ON province, nettype, uaos INTO NAME column_name VALUE category
        )
        GROUP BY ALL
    ),
    devices AS (SELECT * FROM categories WHERE column_name <> 'province')"""

DEVICE_FEATURES = f"""{CATEGORIES},
    device_modes AS (
        SELECT dataset, userid, column_name || '_mode_' || max(category) AS feature
        FROM devices GROUP BY dataset, userid, column_name
    ),
    device_cells AS (
        SELECT *, 1::BIGINT AS feature_value FROM device_modes
        UNION ALL SELECT dataset, userid, column_name || '_list_' || category, 1 FROM devices
        UNION ALL SELECT dataset, userid, column_name || '_cnt', count(*)
            FROM devices GROUP BY dataset, userid, column_name
    )"""

RANKED_SCORES = """
    usable AS (
        SELECT * FROM pair_scores
        WHERE userid IS NOT NULL AND product_id IS NOT NULL AND isfinite(score)
    ),
    ranked AS (
        SELECT *,
            (row_number() OVER (PARTITION BY userid ORDER BY score DESC, product_id))::INT AS rank
        FROM (SELECT userid, product_id, max(score) AS score FROM usable GROUP BY ALL)
        QUALIFY rank <= 3
    ),
    best_scored AS (
        SELECT userid, list(product_id ORDER BY rank) AS pred, max(score) AS best_score
        FROM ranked GROUP BY userid
    )"""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

SHARD_LINES = rf"""
    split_lines AS (
        SELECT dataset, shard,
            [nullif(nullif(x, ''), '\N') FOR x IN string_split(raw_line, chr(1))] AS f
        FROM log_lines WHERE raw_line <> ''
    ),
    checked_lines AS (
        SELECT *, len(f) = 13
            AND (f[6] IS NULL OR regexp_full_match(f[6], '{_DECIMAL}'))
            AND (f[7] IS NULL OR regexp_full_match(f[7], '{_DECIMAL}'))
            AND (f[13] IS NULL OR regexp_full_match(f[13], '[+-]?[0-9]+')
                AND try_cast(f[13] AS INT) IS NOT NULL) AS is_valid
        FROM split_lines
    ),
    shard_rows AS (
        SELECT dataset, shard, f[1] AS province, f[2] AS city, f[3] AS eventbody,
            f[4] AS eventname, f[5] AS eventtime, try_cast(f[6] AS DOUBLE) AS lat,
            try_cast(f[7] AS DOUBLE) AS lgt, f[8] AS nettype, f[9] AS title, f[10] AS uadevice,
            f[11] AS uaos, f[12] AS userid, try_cast(f[13] AS INT) AS logdate
        FROM checked_lines WHERE is_valid
    )"""

TOP_THREE_COLUMNS = "pred[1] AS pred1, pred[2] AS pred2, pred[3] AS pred3"

HIT_RATE = """
    count(*) AS users,
    coalesce(sum(len(list_intersect(label, pred))), 0)::BIGINT AS hits,
    avg(len(list_intersect(label, pred)) / least(len(label), 3)) AS hit_rate"""
