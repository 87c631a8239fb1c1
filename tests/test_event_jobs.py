"""Event jobs against their DuckDB statements over the sf0.01 tables."""

from __future__ import annotations

import pytest

from rankfold.plans import event_jobs as jobs
from rankfold.plans import event_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.decode_event_messages, sql.DECODE_EVENT_MESSAGES_SQL),
    (jobs.event_type_flags, sql.EVENT_TYPE_FLAGS_SQL),
    (jobs.user_window_features, sql.USER_WINDOW_FEATURES_SQL),
    (jobs.item_window_features, sql.ITEM_WINDOW_FEATURES_SQL),
    (jobs.user_daily_features, sql.USER_DAILY_FEATURES_SQL),
    (jobs.sliding_user_activity, sql.SLIDING_USER_ACTIVITY_SQL),
    (jobs.quarantine_bad_messages, sql.QUARANTINE_BAD_MESSAGES_SQL),
    (jobs.dedupe_event_messages, sql.DEDUPE_EVENT_MESSAGES_SQL),
    (jobs.ingest_events_to_table, sql.INGEST_EVENTS_TO_TABLE_SQL),
    (jobs.event_quality_by_hour, sql.EVENT_QUALITY_BY_HOUR_SQL),
    (jobs.top_active_users, sql.TOP_ACTIVE_USERS_SQL),
    (jobs.user_activity_summary, sql.USER_ACTIVITY_SUMMARY_SQL),
    (jobs.item_conversion_funnel, sql.ITEM_CONVERSION_FUNNEL_SQL),
    (jobs.daily_top_items, sql.DAILY_TOP_ITEMS_SQL),
    (jobs.event_counts_cube, sql.EVENT_COUNTS_CUBE_SQL),
    (jobs.relevance_labels, sql.RELEVANCE_LABELS_SQL),
    (jobs.user_sessions, sql.USER_SESSIONS_SQL),
    (jobs.session_conversion, sql.SESSION_CONVERSION_SQL),
    (jobs.item_co_views, sql.ITEM_CO_VIEWS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, dataset, job, statement):
    assert assert_same(job(spark, dataset), dataset, statement) > 0
