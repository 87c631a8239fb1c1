"""DuckDB statements of what the retrieval jobs compute."""

from rankfold.plans.catalog_sql import _current_vectors
from rankfold.plans.event_sql import DECODED_EVENTS


def _dot(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda p: p[1]::DOUBLE * p[2]::DOUBLE))"


KNN_JOIN_EXACT_SQL = f"""
WITH u AS ({_current_vectors("user_vectors", "user_id", "computed_at", "tt_v2")}),
     i AS ({_current_vectors("item_vectors", "item_id", "trained_at", "tt_v2")}),
scores AS (SELECT u.user_id, i.item_id, {_dot("u.embedding", "i.embedding")} AS similarity FROM u CROSS JOIN i),
ranked AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, item_id) AS INTEGER) AS rank,
           item_id, similarity
    FROM scores
)
SELECT * FROM ranked WHERE rank <= 100
"""

SIMILAR_ITEMS_SQL = f"""
WITH i AS ({_current_vectors("item_vectors", "item_id", "trained_at", "tt_v2")}),
scores AS (
    SELECT a.item_id, b.item_id AS similar_item_id, {_dot("a.embedding", "b.embedding")} AS similarity
    FROM i a JOIN i b ON a.item_id <> b.item_id
),
ranked AS (
    SELECT item_id,
           CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS INTEGER) AS rank,
           similar_item_id, similarity
    FROM scores
)
SELECT * FROM ranked WHERE rank <= 20
"""

_PAIRS = DECODED_EVENTS + f""",
u AS ({_current_vectors("user_vectors", "user_id", "computed_at", "tt_v2")}),
i AS ({_current_vectors("item_vectors", "item_id", "trained_at", "tt_v2")}),
pairs AS (
    SELECT d.kafka_partition, d.kafka_offset, d.user_id, d.item_id, d.event_type, d."timestamp",
           u.embedding AS ue, i.embedding AS ie
    FROM decoded d JOIN u ON d.user_id = u.user_id JOIN i ON d.item_id = i.item_id
    WHERE d.event_type IN ('like', 'purchase')
)"""

EVENT_PAIR_SCORES_SQL = _PAIRS + f"""
SELECT kafka_partition, kafka_offset, user_id, item_id, event_type, {_dot("ue", "ie")} AS score FROM pairs
"""

INFONCE_LOSS_SQL = _PAIRS + f""",
b AS (SELECT *, date_trunc('hour', "timestamp") AS batch_hour FROM pairs),
all_scores AS (
    SELECT x.kafka_partition, x.batch_hour, x.kafka_offset, {_dot("x.ue", "y.ie")} / 0.1 AS s
    FROM b x JOIN b y ON x.kafka_partition = y.kafka_partition AND x.batch_hour = y.batch_hour
),
lse AS (
    SELECT kafka_partition, batch_hour, kafka_offset, max(s) + ln(sum(exp(s - m))) AS lse
    FROM (SELECT *, max(s) OVER (PARTITION BY kafka_partition, batch_hour, kafka_offset) AS m FROM all_scores)
    GROUP BY ALL
)
SELECT b.batch_hour, b.kafka_partition, count(*) AS pairs, avg(lse.lse - {_dot("b.ue", "b.ie")} / 0.1) AS loss
FROM b JOIN lse USING (kafka_partition, batch_hour, kafka_offset)
GROUP BY ALL
"""
