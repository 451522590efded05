"""DuckDB reference queries for the streaming output tables after all input is processed."""

from nextclick.plans.common_sql import (
    EVENTS,
    HIT_RATE,
    POPULAR,
    RANKED_SCORES,
    SCALARS,
    SHARD_LINES,
    TEST_LABELS,
    TOP_THREE_COLUMNS,
    build_parse_query,
)

STREAM_INGEST_SHARDS = f"""
    WITH {SHARD_LINES}
    SELECT dataset, shard, userid, eventtime, logdate, eventname, title, module, product_id
    FROM ({build_parse_query("shard_rows")})"""

STREAM_HOURLY_PRODUCT_CLICKS = f"""
    WITH {EVENTS}
    SELECT left(eventtime, 13) AS event_hour, product_id, count(*) AS n_clicks
    FROM train
    WHERE is_click AND product_id IS NOT NULL
        AND strftime(try_strptime(eventtime, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = eventtime
    GROUP BY ALL"""

STREAM_POPULAR_PRODUCTS = f"""
    WITH {EVENTS}
    SELECT scope,
        (row_number() OVER (PARTITION BY scope ORDER BY n_clicks DESC, product_id))::INT AS rank,
        product_id, n_clicks
    FROM (
        SELECT coalesce(module, 'all') AS scope, product_id, count(*) AS n_clicks
        FROM train WHERE is_click AND product_id IS NOT NULL GROUP BY product_id, ROLLUP (module)
    )
    QUALIFY rank <= 3"""

STREAM_USER_FEATURES = f"""
    WITH {EVENTS}, {SCALARS}
    SELECT * EXCLUDE (dataset) FROM scalars WHERE dataset = 'train'"""

STREAM_TOP_THREE = f"""
    WITH {RANKED_SCORES}
    SELECT userid, {TOP_THREE_COLUMNS}, best_score FROM best_scored"""

STREAM_LIVE_HIT_RATE = f"""
    WITH {EVENTS}, {TEST_LABELS}, {POPULAR}
    SELECT as_of AS logdate, {HIT_RATE}
    FROM (
        SELECT as_of, list(DISTINCT product_id) AS label, (FROM popular) AS pred
        FROM test_clicks
        JOIN (SELECT DISTINCT logdate AS as_of FROM test_clicks) ON logdate <= as_of
        GROUP BY as_of, userid
    )
    GROUP BY as_of"""
