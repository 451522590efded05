"""DuckDB reference queries for the encoding jobs."""

from nextclick.plans.common_sql import DEVICE_FEATURES, EVENTS, FEATURES, INDICATORS

_CODES = r"""
    filled AS (
        SELECT dataset, userid, eventtime, coalesce(title, '\N') AS title,
            coalesce(uaos, '\N') AS uaos, coalesce(nettype, '\N') AS nettype
        FROM logs
    ),
    codes AS (
        SELECT column_name, category,
            row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code,
            bool_or(dataset = 'train') AS in_train, bool_or(dataset = 'test') AS in_test
        FROM (UNPIVOT filled ON title, uaos, nettype INTO NAME column_name VALUE category)
        GROUP BY column_name, category
    )"""

SHARED_VOCABULARY = f"WITH {EVENTS}, {_CODES} SELECT * FROM codes"

ENCODE_LOG_CATEGORIES = f"""
    WITH {EVENTS}, {_CODES}
    SELECT dataset, userid, eventtime, 'title_' || t.code AS title_code, o.code AS uaos_code,
        n.code AS nettype_code
    FROM filled
    JOIN codes t ON t.column_name = 'title' AND t.category = title
    JOIN codes o ON o.column_name = 'uaos' AND o.category = uaos
    JOIN codes n ON n.column_name = 'nettype' AND n.category = nettype"""

_VOCABULARY = f"""{INDICATORS},
    vocabulary AS (
        SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS feature_index
        FROM indicators WHERE dataset = 'train' GROUP BY feature
    )"""

MULTI_HOT_FIT = f"""
    WITH {EVENTS}, {_VOCABULARY}
    SELECT userid, feature, feature_index FROM indicators JOIN vocabulary USING (feature)
    WHERE dataset = 'train'"""

MULTI_HOT_APPLY = f"""
    WITH {EVENTS}, {_VOCABULARY}
    SELECT userid,
        coalesce(list(feature_index ORDER BY feature_index) FILTER (feature_index IS NOT NULL), [])
            AS feature_indices,
        count(*) FILTER (feature_index IS NULL) AS unseen
    FROM indicators LEFT JOIN vocabulary USING (feature) WHERE dataset = 'test' GROUP BY userid"""

ONE_HOT_DEVICES = f"""
    WITH {EVENTS}, {DEVICE_FEATURES},
    vocabulary AS (SELECT list(DISTINCT feature) FROM device_modes WHERE dataset = 'train')
    SELECT dataset, userid, feature, list_contains(ones, feature)::INT AS flag
    FROM (
        SELECT *, unnest((FROM vocabulary)) AS feature
        FROM (SELECT dataset, userid, list(feature) AS ones FROM device_modes GROUP BY ALL)
    )"""

DEVICE_FEATURE_MATRIX = f"""
    WITH {EVENTS}, {DEVICE_FEATURES}
    SELECT * FROM device_cells WHERE feature IN (
        SELECT feature FROM device_cells WHERE dataset = 'train' GROUP BY feature
        HAVING 1000 * count(*) > (SELECT count(*) FROM history_users WHERE dataset = 'train')
    )"""

FEATURE_SUPPORT = f"""
    WITH {EVENTS}, {FEATURES}
    SELECT feature, coalesce(support, 0) AS support, coalesce(kept, false) AS kept
    FROM supports FULL JOIN (
        UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (dataset, userid))) FROM scalars)
        ON COLUMNS(*) INTO NAME feature VALUE users
    ) USING (feature)"""

FEATURE_ALIGNMENT = f"""
    WITH {EVENTS}, {FEATURES}
    SELECT feature, count(*) FILTER (dataset = 'train') AS train_users,
        count(*) FILTER (dataset = 'test') AS test_users,
        train_users / (SELECT nullif(count(*), 0) FROM history_users WHERE dataset = 'train')
            AS train_share,
        test_users / (SELECT nullif(count(*), 0) FROM history_users WHERE dataset = 'test')
            AS test_share,
        CASE WHEN test_users = 0 THEN 'train_only' WHEN train_users = 0 THEN 'test_only'
            ELSE 'both' END AS status
    FROM cells GROUP BY feature"""

PRUNED_FEATURE_MATRIX = f"""
    WITH {EVENTS}, {FEATURES}
    SELECT dataset, userid, feature, feature_index, feature_value
    FROM cells JOIN dictionary USING (feature)"""

SAFE_FEATURE_NAMES = rf"""
    WITH {EVENTS}, {INDICATORS}, {DEVICE_FEATURES}
    SELECT feature, safe_name, count(*) OVER (PARTITION BY safe_name) AS shared_by
    FROM (
        SELECT feature, replace(replace(
            if(ends_with(feature, '\N'), left(feature, length(feature) - 2) || 'N', feature),
            '.', '_'), ' ', '_') AS safe_name
        FROM (
            SELECT feature FROM indicators WHERE dataset = 'train'
            UNION SELECT feature FROM device_cells WHERE dataset = 'train'
        )
    )"""

DECODE_LOG_CATEGORIES = """
SELECT dataset, userid, eventtime,
    (SELECT min(category) FROM category_codes
     WHERE column_name = 'title' AND 'title_' || code = title_code) AS title,
    (SELECT min(category) FROM category_codes
     WHERE column_name = 'uaos' AND code = uaos_code) AS uaos,
    (SELECT min(category) FROM category_codes
     WHERE column_name = 'nettype' AND code = nettype_code) AS nettype
FROM coded_log
"""
