"""DuckDB reference queries for the preparation jobs."""

from nextclick.config import INTEREST_RULES
from nextclick.plans.common_sql import (
    CITIES,
    CUTOFF,
    EVENTS,
    SHARD_LINES,
    TITLE_MATCHES,
)

INGEST_LOG_SHARDS = f"WITH {SHARD_LINES} SELECT * FROM shard_rows"

ENRICH_LOG = f"""
    WITH {EVENTS}, {CITIES}
    SELECT dataset, userid, eventtime, logdate, eventname, title, module, product_id,
        clean_city AS city, tier, is_click
    FROM located"""

PAYLOAD_ENTRIES = """
    SELECT userid, eventtime, (number - 1)::INT AS pos,
        string_split(entry, chr(3))[1] AS entry_key, string_split(entry, chr(3))[2] AS entry_value
    FROM (
        SELECT userid, eventtime, unnest(entries) AS entry,
            generate_subscripts(entries, 1) AS number
        FROM (SELECT *, string_split(eventbody, chr(2)) AS entries FROM train_log)
    )"""

NORMALIZE_DEVICES = """
    SELECT userid, eventtime, network AS nettype,
        if(network IN ('wifi', '4G'), network, 'other_net') AS net_group,
        if(starts_with(uaos, 'Win'), 'Win', uaos) AS uaos
    FROM (SELECT *, if(nettype = 'Wifi', 'wifi', nettype) AS network FROM train_log)"""

_FLAGS = ", ".join(
    f"coalesce(bool_or(rule_name = '{rule}'), false) AS {rule}"
    for rule in INTEREST_RULES
)

TITLE_RULE_FLAGS = f"""
    WITH {EVENTS}, {TITLE_MATCHES}
    SELECT title, n_rows, {_FLAGS}
    FROM (SELECT title, count(*) AS n_rows FROM logs WHERE title IS NOT NULL GROUP BY title)
    LEFT JOIN title_matches USING (title)
    GROUP BY title, n_rows"""

QUALIFYING_CLICKS = f"""
    WITH {EVENTS}
    SELECT userid, eventtime, logdate, abs(logdate % 100)::INT AS day_of_month, module,
        product_id, title
    FROM train WHERE is_click"""

TEMPORAL_SPLIT = f"""
    WITH {EVENTS}
    SELECT dataset,
        CASE WHEN logdate < {CUTOFF} THEN 'history' WHEN logdate >= {CUTOFF} THEN 'label'
            ELSE 'undated' END AS period,
        count(*) AS n_rows, count(*) FILTER (is_click) AS n_clicks, count(DISTINCT userid) AS users,
        min(logdate) AS first_logdate, max(logdate) AS last_logdate
    FROM log_events GROUP BY ALL"""
