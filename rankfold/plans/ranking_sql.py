"""DuckDB statements of what the ranking and recommendation jobs compute."""

from rankfold.plans.catalog_sql import VALIDATED_REQUESTS, _current_vectors
from rankfold.plans.event_sql import DECODED_EVENTS
from rankfold.plans.retrieval_sql import _dot

# Candidates, features and labels as CTEs: cands, features, labelled.
LABELLED_CANDIDATES = (
    DECODED_EVENTS
    + ",\n"
    + VALIDATED_REQUESTS.replace("WITH req AS", "req AS")
    + f""",
u AS ({_current_vectors("user_vectors", "user_id", "computed_at", "tt_v2")}),
i AS ({_current_vectors("item_vectors", "item_id", "trained_at", "tt_v2")}),
scores AS (SELECT u.user_id, i.item_id, {_dot("u.embedding", "i.embedding")} AS similarity FROM u CROSS JOIN i),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, item_id) AS rr FROM scores
),
cands AS (
    SELECT a.request_id, a.user_id, a.received_at, a.top_k, a.candidates_to_fetch, r.item_id,
           CAST(r.rr AS INTEGER) AS retrieval_rank, r.similarity
    FROM validated a JOIN ranked r ON a.user_id = r.user_id AND r.rr <= a.candidates_to_fetch
    WHERE a.accepted
),
ev AS (
    SELECT CAST(user_id AS BIGINT) AS user_id, CAST(item_id AS BIGINT) AS item_id, "timestamp", event_type
    FROM decoded WHERE "timestamp" IS NOT NULL
),
ustats AS (
    SELECT a.request_id, count(e.user_id) AS ue,
           count(e.user_id) FILTER (WHERE e.event_type IN ('like', 'purchase')) AS up
    FROM (SELECT DISTINCT request_id, user_id, received_at FROM cands) a
    LEFT JOIN ev e ON e.user_id = a.user_id
                  AND e."timestamp" BETWEEN a.received_at - INTERVAL 1 DAY AND a.received_at
    GROUP BY a.request_id
),
istats AS (
    SELECT c.item_id, c.received_at, count(e.item_id) AS ie,
           count(e.item_id) FILTER (WHERE e.event_type IN ('like', 'purchase')) AS ip, max(e."timestamp") AS last_ts
    FROM (SELECT DISTINCT item_id, received_at FROM cands) c
    LEFT JOIN ev e ON e.item_id = c.item_id
                  AND e."timestamp" BETWEEN c.received_at - INTERVAL 1 DAY AND c.received_at
    GROUP BY ALL
),
features AS (
    SELECT c.request_id, c.user_id, c.received_at, c.item_id, c.retrieval_rank,
           CASE WHEN ue > 0 THEN up / ue ELSE 0.0 END AS user_ctr,
           CASE WHEN ie > 0 THEN ip / ie ELSE 0.0 END AS item_ctr,
           c.similarity,
           CASE WHEN last_ts IS NULL THEN 0.0
                ELSE pow(0.5, (epoch_us(c.received_at) - epoch_us(last_ts)) / 3600000000.0 / 6.0) END AS time_decay
    FROM cands c JOIN ustats USING (request_id) JOIN istats USING (item_id, received_at)
),
labels AS (
    SELECT f.request_id, f.item_id,
           max(CASE e.event_type WHEN 'purchase' THEN 3 WHEN 'like' THEN 2 WHEN 'view' THEN 1 ELSE 0 END) AS g
    FROM features f JOIN ev e ON e.user_id = f.user_id AND e.item_id = f.item_id
         AND e."timestamp" > f.received_at AND e."timestamp" <= f.received_at + INTERVAL 1 DAY
    GROUP BY ALL
),
labelled AS (
    SELECT f.*, CAST(coalesce(l.g, 0) AS INTEGER) AS label FROM features f LEFT JOIN labels l USING (request_id, item_id)
)"""
)

RANK_FEATURES_SQL = LABELLED_CANDIDATES + """
SELECT request_id, item_id, retrieval_rank, user_ctr, item_ctr, similarity, time_decay FROM features
"""

RANKING_TRAINING_SET_SQL = LABELLED_CANDIDATES + """
SELECT request_id, item_id, retrieval_rank, user_ctr, item_ctr, similarity, time_decay, label FROM labelled
"""

RANKING_GROUPS_SQL = LABELLED_CANDIDATES + """
SELECT a.request_id, count(*) AS rows, count(*) FILTER (WHERE a.label > 0) AS relevant,
       (SELECT count(*) FROM labelled b WHERE b.request_id = a.request_id AND b.label < 0) AS unused,
FROM labelled a GROUP BY a.request_id
""".replace(
    """       (SELECT count(*) FROM labelled b WHERE b.request_id = a.request_id AND b.label < 0) AS unused,
FROM labelled a GROUP BY a.request_id""",
    """       (SELECT count(*) FROM labelled x JOIN labelled y ON x.request_id = y.request_id AND x.label > y.label
        WHERE x.request_id = a.request_id) AS ordered_pairs
FROM labelled a GROUP BY a.request_id""",
)

SIMILARITY_NDCG_SQL = LABELLED_CANDIDATES + """,
pos AS (
    SELECT request_id, label,
           row_number() OVER (PARTITION BY request_id ORDER BY retrieval_rank) AS p,
           row_number() OVER (PARTITION BY request_id ORDER BY label DESC, retrieval_rank) AS ip
    FROM labelled
),
sums AS (
    SELECT request_id, sum((pow(2, label) - 1) / log2(p + 1)) AS dcg, sum((pow(2, label) - 1) / log2(ip + 1)) AS idcg
    FROM pos GROUP BY request_id
)
SELECT request_id, CASE WHEN idcg > 0 THEN dcg / idcg ELSE 1.0 END AS ndcg FROM sums
"""

RANKER_FIRST_GRADIENTS_SQL = LABELLED_CANDIDATES + """
SELECT a.request_id, a.item_id, a.label,
       0.5 * count(*) FILTER (WHERE b.label > a.label) - 0.5 * count(*) FILTER (WHERE b.label < a.label) AS grad,
       0.25 * count(*) FILTER (WHERE b.label <> a.label) AS hess
FROM labelled a JOIN labelled b ON a.request_id = b.request_id
GROUP BY a.request_id, a.item_id, a.label
"""

FALLBACK_RESPONSES = (
    VALIDATED_REQUESTS
    + f""",
u AS ({_current_vectors("user_vectors", "user_id", "computed_at", "tt_v2")}),
i AS ({_current_vectors("item_vectors", "item_id", "trained_at", "tt_v2")}),
scores AS (SELECT u.user_id, i.item_id, {_dot("u.embedding", "i.embedding")} AS similarity FROM u CROSS JOIN i),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, item_id) AS rr FROM scores
),
lists AS (
    SELECT a.request_id,
           list({{'item_id': r.item_id, 'rank_score': r.similarity}} ORDER BY r.rr)
               FILTER (WHERE r.item_id IS NOT NULL) AS recs
    FROM validated a LEFT JOIN ranked r ON a.user_id = r.user_id AND r.rr <= least(a.top_k, a.candidates_to_fetch)
    WHERE a.accepted
    GROUP BY a.request_id
),
responses AS (
    SELECT v.request_id, v.user_id, v.received_at,
           coalesce(l.recs, []::STRUCT(item_id BIGINT, rank_score DOUBLE)[]) AS recommendations
    FROM validated v JOIN lists l USING (request_id)
)"""
)

RECOMMEND_FALLBACK_SQL = FALLBACK_RESPONSES + """
SELECT request_id, user_id, recommendations FROM responses
"""

RECOMMENDATION_COVERAGE_SQL = FALLBACK_RESPONSES + """,
listed AS (SELECT DISTINCT CAST(received_at AS DATE) AS day, unnest(recommendations).item_id AS item_id FROM responses)
SELECT CAST(r.received_at AS DATE) AS day, count(*) AS responses,
       count(*) FILTER (WHERE len(recommendations) = 0) AS empty_responses,
       coalesce(any_value(d.n), 0) AS distinct_items,
       coalesce(any_value(d.n), 0) / (SELECT count(*) FROM i) AS coverage
FROM responses r LEFT JOIN (SELECT day, count(*) AS n FROM listed GROUP BY day) d ON d.day = CAST(r.received_at AS DATE)
GROUP BY ALL
"""

RECOMMENDATION_HIT_RATE_SQL = (
    DECODED_EVENTS
    + ",\n"
    + FALLBACK_RESPONSES.replace("WITH req AS", "req AS")
    + """,
listed AS (
    SELECT request_id, user_id, received_at, unnest(recommendations).item_id AS item_id
    FROM responses WHERE len(recommendations) > 0
),
hits AS (
    SELECT l.request_id, max(CASE WHEN e.user_id IS NOT NULL THEN 1 ELSE 0 END) AS hit
    FROM listed l LEFT JOIN decoded e
         ON CAST(e.user_id AS BIGINT) = l.user_id AND CAST(e.item_id AS BIGINT) = l.item_id
        AND e.event_type IN ('view', 'like', 'purchase')
        AND e."timestamp" > l.received_at AND e."timestamp" <= l.received_at + INTERVAL 1 DAY
    GROUP BY l.request_id
)
SELECT CAST(r.received_at AS DATE) AS day, count(*) AS responses, sum(h.hit)::BIGINT AS hits,
       sum(h.hit) / count(*) AS hit_rate
FROM responses r JOIN hits h USING (request_id)
GROUP BY ALL
"""
)
