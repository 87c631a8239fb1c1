"""Request, push and stored-vector jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from rankfold.plans import catalog_jobs as jobs
from rankfold.plans import catalog_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.validate_requests, sql.VALIDATE_REQUESTS_SQL),
    (jobs.request_load_by_hour, sql.REQUEST_LOAD_BY_HOUR_SQL),
    (jobs.validate_item_pushes, sql.VALIDATE_ITEM_PUSHES_SQL),
    (jobs.current_item_catalogue, sql.CURRENT_ITEM_CATALOGUE_SQL),
    (jobs.item_text_features, sql.ITEM_TEXT_FEATURES_SQL),
    (jobs.current_item_vectors, sql.CURRENT_ITEM_VECTORS_SQL),
    (jobs.current_user_vectors, sql.CURRENT_USER_VECTORS_SQL),
    (jobs.invalid_vector_report, sql.INVALID_VECTOR_REPORT_SQL),
    (jobs.index_stats, sql.INDEX_STATS_SQL),
    (jobs.user_vector_drift, sql.USER_VECTOR_DRIFT_SQL),
    (jobs.users_needing_embedding, sql.USERS_NEEDING_EMBEDDING_SQL),
    (jobs.cold_start_requests, sql.COLD_START_REQUESTS_SQL),
    (jobs.id_hash_buckets, sql.ID_HASH_BUCKETS_SQL),
    (jobs.item_cold_start_report, sql.ITEM_COLD_START_REPORT_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, dataset, job, statement):
    assert assert_same(job(spark, dataset), dataset, statement) > 0
