"""DuckDB statements of what the request, catalogue and vector jobs compute."""

from rankfold.plans.event_sql import DECODE_EVENT_MESSAGES_SQL, DECODED_EVENTS

# Validated request log, as a CTE named validated.
VALIDATED_REQUESTS = """
WITH req AS (
    SELECT DISTINCT request_id, timezone('UTC', received_at) AS received_at, user_id,
           CAST(coalesce(top_k, 10) AS INTEGER) AS top_k,
           CAST(coalesce(candidates_to_fetch, 100) AS INTEGER) AS candidates_to_fetch
    FROM recommend_requests
),
validated AS (
    SELECT *, reason IS NULL AS accepted FROM (
        SELECT *, CASE WHEN user_id IS NULL THEN 'missing_user_id'
                       WHEN top_k NOT BETWEEN 1 AND 100 THEN 'top_k_out_of_range'
                       WHEN candidates_to_fetch NOT BETWEEN 10 AND 1000 THEN 'candidates_out_of_range' END AS reason
        FROM req)
)
"""

VALIDATE_REQUESTS_SQL = VALIDATED_REQUESTS + """
SELECT request_id, received_at, user_id, top_k, candidates_to_fetch, accepted, reason FROM validated
"""

REQUEST_LOAD_BY_HOUR_SQL = VALIDATED_REQUESTS + """
SELECT date_trunc('hour', received_at) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS rejected,
       count(DISTINCT user_id) AS distinct_users
FROM validated GROUP BY ALL
"""

# Validated pushes and the winning catalogue row per item, as CTEs.
VALIDATED_PUSHES = """
WITH pushes AS (
    SELECT DISTINCT push_id, timezone('UTC', received_at) AS received_at, position, item_id, text_content
    FROM item_pushes
),
own AS (
    SELECT *, CASE WHEN item_id IS NULL THEN 'missing_item_id'
                   WHEN text_content IS NULL THEN 'missing_text' END AS own_reason
    FROM pushes
),
checked AS (
    SELECT *, bool_or(own_reason IS NOT NULL) OVER (PARTITION BY push_id) AS push_bad FROM own
),
validated_pushes AS (
    SELECT push_id, position, item_id, received_at, text_content, NOT push_bad AS accepted,
           CASE WHEN own_reason IS NOT NULL THEN own_reason WHEN push_bad THEN 'push_rejected' END AS reason
    FROM checked
),
catalogue AS (
    SELECT item_id, push_id, received_at, text_content FROM (
        SELECT *, row_number() OVER (PARTITION BY item_id
                                     ORDER BY received_at DESC, push_id DESC, position DESC) AS rn
        FROM validated_pushes WHERE accepted
    ) WHERE rn = 1
)
"""

VALIDATE_ITEM_PUSHES_SQL = VALIDATED_PUSHES + """
SELECT push_id, position, item_id, accepted, reason FROM validated_pushes
"""

CURRENT_ITEM_CATALOGUE_SQL = VALIDATED_PUSHES + """
SELECT item_id, push_id, received_at, text_content FROM catalogue
"""

ITEM_TEXT_FEATURES_SQL = VALIDATED_PUSHES + """,
toks AS (
    SELECT item_id, list_filter(string_split_regex(lower(coalesce(text_content, '')), '[ \t\n\r]+'),
                                lambda t: length(t) > 0) AS tokens
    FROM catalogue
),
bucketed AS (
    SELECT item_id, list_transform(tokens, lambda t: (('0x' || left(md5(t), 15))::UBIGINT % 50)::INTEGER) AS b
    FROM toks
),
counts AS (
    SELECT item_id, list_transform(range(0, 50), lambda k: len(list_filter(b, lambda x: x = k))) AS c FROM bucketed
)
SELECT item_id,
       list_transform(c, lambda x: CASE WHEN list_sum(list_transform(c, lambda y: y * y)) > 0
                                   THEN (x / sqrt(list_sum(list_transform(c, lambda y: y * y)))::DOUBLE)::FLOAT
                                   ELSE 0::FLOAT END) AS features
FROM counts
"""


def _current_vectors(table: str, key: str, time_col: str, version: str) -> str:
    return f"""
    SELECT {key}, model_version, timezone('UTC', {time_col}) AS {time_col},
           CASE WHEN list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)) > 0
                THEN list_transform(embedding,
                     lambda x: (x::DOUBLE / sqrt(list_sum(list_transform(embedding, lambda y: y::DOUBLE * y::DOUBLE))))::FLOAT)
                ELSE embedding END AS embedding
    FROM (SELECT DISTINCT * FROM {table} WHERE model_version = '{version}')
    WHERE embedding IS NOT NULL AND len(embedding) = 128
      AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    """


CURRENT_ITEM_VECTORS_SQL = _current_vectors("item_vectors", "item_id", "trained_at", "tt_v2")
CURRENT_USER_VECTORS_SQL = _current_vectors("user_vectors", "user_id", "computed_at", "tt_v2")

INVALID_VECTOR_REPORT_SQL = """
WITH rows AS (
    SELECT DISTINCT 'item' AS entity, item_id AS id, model_version, embedding FROM item_vectors
    UNION ALL
    SELECT DISTINCT 'user' AS entity, user_id AS id, model_version, embedding FROM user_vectors
)
SELECT entity, id, model_version, reason FROM (
    SELECT *, CASE WHEN embedding IS NULL THEN 'null'
                   WHEN len(embedding) <> 128 THEN 'wrong_length'
                   WHEN NOT list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
                        THEN 'not_finite' END AS reason
    FROM rows
) WHERE reason IS NOT NULL
"""

INDEX_STATS_SQL = """
WITH rows AS (
    SELECT DISTINCT item_id, model_version, embedding,
           embedding IS NOT NULL AND len(embedding) = 128
           AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))) AS valid
    FROM item_vectors
)
SELECT model_version, count(DISTINCT item_id) FILTER (WHERE valid) AS items,
       count(*) FILTER (WHERE NOT valid) AS invalid_rows,
       count(DISTINCT item_id) FILTER (WHERE valid) = 0 AS is_empty
FROM rows GROUP BY model_version
"""

USER_VECTOR_DRIFT_SQL = f"""
WITH v1 AS ({_current_vectors("user_vectors", "user_id", "computed_at", "tt_v1")}),
     v2 AS ({_current_vectors("user_vectors", "user_id", "computed_at", "tt_v2")})
SELECT v1.user_id,
       CASE WHEN list_bool_and(list_transform(v1.embedding, lambda x: x = 0))
              OR list_bool_and(list_transform(v2.embedding, lambda x: x = 0)) THEN NULL
            ELSE greatest(-1.0, least(1.0, list_sum(list_transform(list_zip(v1.embedding, v2.embedding),
                                                     lambda p: p[1]::DOUBLE * p[2]::DOUBLE)))) END AS cosine
FROM v1 JOIN v2 USING (user_id)
"""

USERS_NEEDING_EMBEDDING_SQL = VALIDATED_REQUESTS + f""",
stored AS ({_current_vectors("user_vectors", "user_id", "computed_at", "tt_v2")})
SELECT user_id, count(*) AS requests FROM validated
WHERE accepted AND user_id NOT IN (SELECT user_id FROM stored)
GROUP BY user_id
"""

COLD_START_REQUESTS_SQL = (
    DECODED_EVENTS
    + f""",
stored AS ({_current_vectors("user_vectors", "user_id", "computed_at", "tt_v2")}),
"""
    + VALIDATED_REQUESTS.replace("WITH req AS", "req AS")
    + """
SELECT request_id, user_id, received_at FROM validated
WHERE accepted
  AND user_id NOT IN (SELECT user_id FROM stored)
  AND user_id NOT IN (SELECT user_id FROM decoded WHERE user_id IS NOT NULL)
"""
)

ID_HASH_BUCKETS_SQL = DECODED_EVENTS + """,
users AS (
    SELECT DISTINCT id FROM (
        SELECT CAST(user_id AS BIGINT) AS id FROM decoded
        UNION ALL SELECT user_id FROM recommend_requests) WHERE id IS NOT NULL
),
items AS (
    SELECT DISTINCT id FROM (
        SELECT CAST(item_id AS BIGINT) AS id FROM decoded
        UNION ALL SELECT item_id FROM item_pushes) WHERE id IS NOT NULL
)
SELECT 'user' AS entity, id, (('0x' || left(md5(CAST(id AS VARCHAR)), 15))::UBIGINT % 10000)::INTEGER AS bucket
FROM users
UNION ALL
SELECT 'item', id, (('0x' || left(md5(CAST(id AS VARCHAR)), 15))::UBIGINT % 50000)::INTEGER FROM items
"""

ITEM_COLD_START_REPORT_SQL = f"""
WITH last AS (
    SELECT item_id, action, changed_at, text_content,
           row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) AS n
    FROM catalogue_changes WHERE item_id IS NOT NULL
), known AS (
    SELECT item_id FROM ({CURRENT_ITEM_VECTORS_SQL})
    UNION SELECT item_id FROM ({DECODE_EVENT_MESSAGES_SQL}) WHERE item_id IS NOT NULL
)
SELECT item_id, changed_at, text_content FROM last
WHERE n = 1 AND action = 'list' AND item_id NOT IN (SELECT item_id FROM known)
"""
