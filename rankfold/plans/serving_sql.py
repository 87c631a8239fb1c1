"""DuckDB statements of what the serving jobs compute."""

from rankfold.config import ITEM_COUNTERS, USER_COUNTERS
from rankfold.plans.catalog_sql import COLD_START_REQUESTS_SQL, VALIDATE_REQUESTS_SQL
from rankfold.plans.event_sql import DAILY_TOP_ITEMS_SQL
from rankfold.plans.feature_sql import _ITEM_WINDOWS, _USER_WINDOWS
from rankfold.plans.ranking_sql import LABELLED_CANDIDATES


def _fresh(time: str, columns: tuple[str, ...]) -> str:
    return ", ".join(f"CASE WHEN {time} >= received_at - INTERVAL 1 DAY THEN {c} END AS {c}" for c in columns)


SERVE_SNAPSHOT_CANDIDATES_SQL = LABELLED_CANDIDATES + _USER_WINDOWS + _ITEM_WINDOWS + f""",
latest_change AS (
    SELECT c.request_id, c.item_id, last(h.action ORDER BY h.changed_at, h.change_id) AS action
    FROM cands c JOIN catalogue_changes h ON h.item_id = c.item_id AND h.changed_at <= c.received_at
    GROUP BY ALL
),
on_sale AS (
    SELECT c.*, date_trunc('day', c.received_at) AS midnight
    FROM cands c JOIN latest_change l ON c.request_id = l.request_id AND c.item_id = l.item_id
    WHERE l.action = 'list'
),
with_user AS (
    SELECT s.*, w.event_timestamp AS user_time, {", ".join(f"w.{c}" for c in USER_COUNTERS)}
    FROM on_sale s ASOF LEFT JOIN user_windows w ON w.user_id = s.user_id AND s.midnight >= w.event_timestamp
),
with_item AS (
    SELECT s.*, w.event_timestamp AS item_time, {", ".join(f"w.{c}" for c in ITEM_COUNTERS)}
    FROM with_user s ASOF LEFT JOIN item_windows w ON w.item_id = s.item_id AND s.midnight >= w.event_timestamp
)
SELECT request_id, item_id, retrieval_rank,
       {_fresh("with_item.user_time", ("user_time", *USER_COUNTERS))},
       {_fresh("with_item.item_time", ("item_time", *ITEM_COUNTERS))}
FROM with_item
"""

RECOMMEND_COLD_START_SQL = f"""
WITH cold AS ({COLD_START_REQUESTS_SQL}),
checked AS ({VALIDATE_REQUESTS_SQL}),
popular AS ({DAILY_TOP_ITEMS_SQL})
SELECT c.request_id, c.user_id,
       coalesce(list(CAST(p.item_id AS BIGINT) ORDER BY p.rank) FILTER (WHERE p.item_id IS NOT NULL),
                CAST([] AS BIGINT[])) AS recommendations
FROM cold c JOIN checked r ON c.request_id = r.request_id
LEFT JOIN popular p ON p.day = CAST(c.received_at AS DATE) - 1 AND p.rank <= r.top_k
GROUP BY c.request_id, c.user_id
"""
