"""DuckDB statements of what the feature-view jobs compute."""

from rankfold.plans.event_sql import DECODED_EVENTS

_USER_WINDOWS = """,
user_windows AS (
    SELECT user_id,
           make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 300000000) AS event_timestamp,
           count(*) AS total_events_5m,
           count(*) FILTER (WHERE event_type = 'view') AS total_views_5m,
           count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases_5m,
           count(*) FILTER (WHERE event_type = 'like') AS total_likes_5m
    FROM decoded WHERE "timestamp" IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)"""

_ITEM_WINDOWS = """,
item_windows AS (
    SELECT item_id,
           make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 300000000) AS event_timestamp,
           count(*) AS item_total_events_5m,
           count(*) FILTER (WHERE event_type = 'view') AS item_total_views_5m,
           count(*) FILTER (WHERE event_type = 'purchase') AS item_total_purchases_5m,
           count(*) FILTER (WHERE event_type = 'like') AS item_total_likes_5m
    FROM decoded WHERE "timestamp" IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
)"""

REQUEST_USER_FEATURES_ASOF_SQL = DECODED_EVENTS + _USER_WINDOWS + """,
probes AS (SELECT DISTINCT request_id, user_id, timezone('UTC', received_at) AS received_at FROM recommend_requests),
joined AS (
    SELECT p.*, f.event_timestamp AS ft, f.total_events_5m, f.total_views_5m, f.total_purchases_5m, f.total_likes_5m
    FROM probes p ASOF LEFT JOIN user_windows f ON p.user_id = f.user_id AND p.received_at >= f.event_timestamp
)
SELECT request_id, user_id, received_at,
       CASE WHEN ft >= received_at - INTERVAL 1 DAY THEN ft END AS feature_time,
       CASE WHEN ft >= received_at - INTERVAL 1 DAY THEN total_events_5m END AS total_events_5m,
       CASE WHEN ft >= received_at - INTERVAL 1 DAY THEN total_views_5m END AS total_views_5m,
       CASE WHEN ft >= received_at - INTERVAL 1 DAY THEN total_purchases_5m END AS total_purchases_5m,
       CASE WHEN ft >= received_at - INTERVAL 1 DAY THEN total_likes_5m END AS total_likes_5m
FROM joined
"""

EVENT_ITEM_FEATURES_ASOF_SQL = DECODED_EVENTS + _ITEM_WINDOWS + """,
probes AS (
    SELECT kafka_partition, kafka_offset, item_id, "timestamp" FROM decoded
    WHERE "timestamp" IS NOT NULL AND item_id IS NOT NULL
),
joined AS (
    SELECT p.*, f.event_timestamp AS ft, f.item_total_events_5m, f.item_total_views_5m,
           f.item_total_purchases_5m, f.item_total_likes_5m
    FROM probes p ASOF LEFT JOIN item_windows f ON p.item_id = f.item_id AND p."timestamp" >= f.event_timestamp
)
SELECT kafka_partition, kafka_offset, item_id, "timestamp",
       CASE WHEN ft >= "timestamp" - INTERVAL 1 DAY THEN ft END AS feature_time,
       CASE WHEN ft >= "timestamp" - INTERVAL 1 DAY THEN item_total_events_5m END AS item_total_events_5m,
       CASE WHEN ft >= "timestamp" - INTERVAL 1 DAY THEN item_total_views_5m END AS item_total_views_5m,
       CASE WHEN ft >= "timestamp" - INTERVAL 1 DAY THEN item_total_purchases_5m END AS item_total_purchases_5m,
       CASE WHEN ft >= "timestamp" - INTERVAL 1 DAY THEN item_total_likes_5m END AS item_total_likes_5m
FROM joined
"""


def _snapshot(windows_cte: str, name: str, key: str, counters: str) -> str:
    return DECODED_EVENTS + windows_cte + f""",
run1 AS (
    SELECT * FROM {name} WHERE event_timestamp BETWEEN TIMESTAMP '2024-03-17 00:00:00' AND TIMESTAMP '2024-03-18 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY event_timestamp DESC) = 1
),
run2 AS (
    SELECT * FROM {name} WHERE event_timestamp BETWEEN TIMESTAMP '2024-03-10 00:00:00' AND TIMESTAMP '2024-03-11 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY event_timestamp DESC) = 1
),
merged AS (SELECT *, 1 AS pref FROM run1 UNION ALL SELECT *, 0 AS pref FROM run2)
SELECT {key}, event_timestamp, {counters} FROM merged
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY event_timestamp DESC, pref DESC) = 1
"""


MATERIALIZE_ONLINE_SNAPSHOT_SQL = _snapshot(
    _USER_WINDOWS, "user_windows", "user_id", "total_events_5m, total_views_5m, total_purchases_5m, total_likes_5m"
)
MATERIALIZE_ITEM_SNAPSHOT_SQL = _snapshot(
    _ITEM_WINDOWS,
    "item_windows",
    "item_id",
    "item_total_events_5m, item_total_views_5m, item_total_purchases_5m, item_total_likes_5m",
)
