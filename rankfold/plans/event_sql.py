"""DuckDB statements of what the event jobs compute, used to test them.

Each constant is a complete query over the raw tables registered as views under
their own names. ``DECODED_EVENTS`` is the shared decoding step, written as
common table expressions that the others extend. Timestamps are returned as UTC
values without a zone.
"""

# Decoding of broker records, as CTEs: records, parsed, decoded.
DECODED_EVENTS = r"""
WITH records AS (
    SELECT DISTINCT kafka_partition, kafka_offset,
           timezone('UTC', kafka_timestamp) AS kafka_timestamp, value
    FROM event_messages
),
texts AS (
    SELECT *, try(decode(value)) AS txt FROM records
),
parsed AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j
    FROM texts
),
decoded AS (
    SELECT kafka_partition, kafka_offset, kafka_timestamp, value,
        CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id') END AS event_id,
        CASE WHEN json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT')
              AND try_cast(json_extract_string(j, '$.user_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(json_extract_string(j, '$.user_id') AS INTEGER) END AS user_id,
        CASE WHEN json_type(j, '$.item_id') IN ('UBIGINT', 'BIGINT')
              AND try_cast(json_extract_string(j, '$.item_id') AS BIGINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(json_extract_string(j, '$.item_id') AS INTEGER) END AS item_id,
        CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
        CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
              AND regexp_matches(json_extract_string(j, '$.timestamp'),
                                 '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
             THEN timezone('UTC', try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)) END AS "timestamp",
        CASE WHEN json_type(j, '$.session_id') = 'VARCHAR' THEN json_extract_string(j, '$.session_id') END AS session_id,
        CASE WHEN json_type(j, '$.device_type') = 'VARCHAR' THEN json_extract_string(j, '$.device_type') END AS device_type
    FROM parsed
)
"""

DECODE_EVENT_MESSAGES_SQL = DECODED_EVENTS + """
SELECT kafka_partition, kafka_offset, event_id, user_id, item_id, event_type, "timestamp",
       session_id, device_type
FROM decoded
"""

EVENT_TYPE_FLAGS_SQL = DECODED_EVENTS + """
SELECT kafka_partition, kafka_offset, event_type,
       CASE WHEN event_type = 'view' THEN 1 ELSE 0 END AS is_view,
       CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END AS is_purchase,
       CASE WHEN event_type = 'like' THEN 1 ELSE 0 END AS is_like
FROM decoded
"""

USER_WINDOW_FEATURES_SQL = DECODED_EVENTS + """
SELECT user_id,
       make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 300000000) AS event_timestamp,
       make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 300000000 + 300000000) AS window_end,
       count(*) AS total_events_5m,
       count(*) FILTER (WHERE event_type = 'view') AS total_views_5m,
       count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases_5m,
       count(*) FILTER (WHERE event_type = 'like') AS total_likes_5m
FROM decoded WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

ITEM_WINDOW_FEATURES_SQL = DECODED_EVENTS + """
SELECT item_id,
       make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 300000000) AS event_timestamp,
       make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 300000000 + 300000000) AS window_end,
       count(*) AS item_total_events_5m,
       count(*) FILTER (WHERE event_type = 'view') AS item_total_views_5m,
       count(*) FILTER (WHERE event_type = 'purchase') AS item_total_purchases_5m,
       count(*) FILTER (WHERE event_type = 'like') AS item_total_likes_5m
FROM decoded WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

USER_DAILY_FEATURES_SQL = DECODED_EVENTS + """
SELECT user_id, CAST("timestamp" AS DATE) AS day,
       count(*) AS total_events_1d,
       count(*) FILTER (WHERE event_type = 'view') AS total_views_1d,
       count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases_1d,
       count(*) FILTER (WHERE event_type = 'like') AS total_likes_1d
FROM decoded WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

SLIDING_USER_ACTIVITY_SQL = DECODED_EVENTS + """,
starts AS (
    SELECT d.*, epoch_us("timestamp") - epoch_us("timestamp") % 300000000 - k * 300000000 AS ws
    FROM decoded d, range(0, 12) AS r(k)
    WHERE "timestamp" IS NOT NULL AND user_id IS NOT NULL
)
SELECT user_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'like') AS likes,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM starts GROUP BY ALL
"""

QUARANTINE_BAD_MESSAGES_SQL = DECODED_EVENTS + """,
reasons AS (
    SELECT *, CASE
        WHEN event_id IS NULL AND user_id IS NULL AND item_id IS NULL AND event_type IS NULL
             AND "timestamp" IS NULL AND session_id IS NULL AND device_type IS NULL THEN 'unreadable'
        WHEN "timestamp" IS NULL THEN 'no_timestamp'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN item_id IS NULL THEN 'no_item' END AS reason
    FROM decoded
)
SELECT kafka_partition, kafka_offset, kafka_timestamp, value, reason
FROM reasons WHERE reason IS NOT NULL
"""

DEDUPE_EVENT_MESSAGES_SQL = """
WITH records AS (
    SELECT DISTINCT kafka_partition, kafka_offset, timezone('UTC', kafka_timestamp) AS kafka_timestamp, value
    FROM event_messages WHERE value IS NOT NULL
)
SELECT kafka_partition, kafka_offset, kafka_timestamp, value FROM (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS rn
    FROM records
) WHERE rn = 1
"""

INGEST_EVENTS_TO_TABLE_SQL = DECODED_EVENTS + """
SELECT kafka_partition, kafka_offset, event_id, user_id, item_id, event_type, "timestamp",
       session_id, device_type, CAST("timestamp" AS DATE) AS event_date
FROM decoded WHERE "timestamp" IS NOT NULL
"""

EVENT_QUALITY_BY_HOUR_SQL = DECODED_EVENTS + """,
flags AS (
    SELECT *, (event_id IS NULL AND user_id IS NULL AND item_id IS NULL AND event_type IS NULL
               AND "timestamp" IS NULL AND session_id IS NULL AND device_type IS NULL) AS unreadable
    FROM decoded
)
SELECT date_trunc('hour', kafka_timestamp) AS hour,
       count(*) AS records,
       count(*) FILTER (WHERE unreadable) AS unreadable,
       count(*) FILTER (WHERE NOT unreadable AND "timestamp" IS NULL) AS no_timestamp,
       count(*) FILTER (WHERE NOT unreadable AND user_id IS NULL) AS no_user,
       count(*) FILTER (WHERE NOT unreadable AND item_id IS NULL) AS no_item,
       count(*) FILTER (WHERE NOT unreadable AND (event_type IS NULL OR event_type NOT IN
           ('view', 'scroll', 'like', 'search', 'comment', 'purchase', 'bookmark'))) AS odd_type,
       count(*) FILTER (WHERE epoch_us(kafka_timestamp) - epoch_us("timestamp") > 600000000) AS late_10m
FROM flags GROUP BY ALL
"""

TOP_ACTIVE_USERS_SQL = DECODED_EVENTS + """,
counts AS (SELECT user_id, count(*) AS events FROM decoded WHERE user_id IS NOT NULL GROUP BY user_id),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
           events / sum(events) OVER () AS share
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
"""

USER_ACTIVITY_SUMMARY_SQL = DECODED_EVENTS + """
SELECT user_id, min("timestamp") AS first_event, max("timestamp") AS last_event, count(*) AS events,
       count(DISTINCT CAST("timestamp" AS DATE)) AS active_days, count(DISTINCT item_id) AS distinct_items,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM decoded WHERE "timestamp" IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id
"""

ITEM_CONVERSION_FUNNEL_SQL = DECODED_EVENTS + """,
per_user AS (
    SELECT item_id, user_id,
           max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
           max(CASE WHEN event_type = 'like' THEN 1 ELSE 0 END) AS l,
           max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
    FROM decoded WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY item_id, user_id
)
SELECT item_id, sum(v)::BIGINT AS viewers, sum(l)::BIGINT AS likers, sum(p)::BIGINT AS buyers,
       CASE WHEN sum(v) > 0 THEN sum(v * p) / sum(v) END AS view_to_purchase
FROM per_user GROUP BY item_id
"""

DAILY_TOP_ITEMS_SQL = DECODED_EVENTS + """,
per_item AS (
    SELECT CAST("timestamp" AS DATE) AS day, item_id, count(*) AS events, count(DISTINCT user_id) AS distinct_users
    FROM decoded WHERE "timestamp" IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY events DESC, item_id) AS INTEGER) AS rank,
           item_id, events, distinct_users
    FROM per_item
)
SELECT * FROM ranked WHERE rank <= 100
"""

EVENT_COUNTS_CUBE_SQL = DECODED_EVENTS + """,
dims AS (
    SELECT CAST("timestamp" AS DATE) AS day, device_type, event_type, user_id FROM decoded
    WHERE "timestamp" IS NOT NULL
),
levels AS (SELECT * FROM range(0, 8) AS t(level))
SELECT CAST(level AS INTEGER) AS level,
       CASE WHEN level & 1 = 0 THEN day END AS day,
       CASE WHEN level & 2 = 0 THEN device_type END AS device_type,
       CASE WHEN level & 4 = 0 THEN event_type END AS event_type,
       count(*) AS events, count(DISTINCT user_id) AS distinct_users
FROM dims, levels
GROUP BY level, CASE WHEN level & 1 = 0 THEN day END, CASE WHEN level & 2 = 0 THEN device_type END,
         CASE WHEN level & 4 = 0 THEN event_type END
"""

RELEVANCE_LABELS_SQL = DECODED_EVENTS + """
SELECT user_id, item_id,
       CAST(max(CASE event_type WHEN 'purchase' THEN 3 WHEN 'like' THEN 2 WHEN 'view' THEN 1 ELSE 0 END) AS INTEGER) AS grade,
       count(*) AS events
FROM decoded WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id
"""

# Every event with the start of its visit, as the CTE marked.
VISIT_EVENTS = DECODED_EVENTS + """,
ev AS (
    SELECT *, lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS prev
    FROM decoded WHERE "timestamp" IS NOT NULL AND user_id IS NOT NULL
),
marked AS (
    SELECT *, max(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) >= 1800000000
                       THEN "timestamp" END)
              OVER (PARTITION BY user_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS session_start
    FROM ev
)"""

USER_SESSIONS_SQL = VISIT_EVENTS + """
SELECT user_id, session_start, max("timestamp") AS last_event, count(*) AS events,
       count(DISTINCT item_id) AS distinct_items, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM marked GROUP BY user_id, session_start
"""

SESSION_CONVERSION_SQL = VISIT_EVENTS + """,
visits AS (
    SELECT session_start, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           first(device_type ORDER BY "timestamp", device_type) FILTER (WHERE device_type IS NOT NULL) AS device_type
    FROM marked GROUP BY user_id, session_start
)
SELECT CAST(session_start AS DATE) AS day, device_type, count(*) AS visits,
       count(*) FILTER (WHERE purchases > 0) AS converted, count(*) FILTER (WHERE purchases > 0) / count(*) AS conversion
FROM visits GROUP BY ALL
"""

ITEM_CO_VIEWS_SQL = DECODED_EVENTS + """,
visit_items AS (
    SELECT DISTINCT user_id, session_id, item_id FROM decoded
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND item_id IS NOT NULL
),
kept AS (
    SELECT * FROM visit_items WHERE (user_id, session_id) IN (
        SELECT (user_id, session_id) FROM visit_items GROUP BY user_id, session_id HAVING count(*) <= 100)
),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS sessions
    FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.item_id <> b.item_id
    GROUP BY ALL
),
ranked AS (
    SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY sessions DESC, other_item_id) AS INTEGER) AS rank,
           other_item_id, sessions
    FROM pairs
)
SELECT * FROM ranked WHERE rank <= 20
"""
