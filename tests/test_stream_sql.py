"""Message-topic jobs against their result SQL, on a scale sample and on odd rows."""

from __future__ import annotations

import pytest

from meteolake.plans import stream
from tests.sql_check import assert_matches_sql

CASES = [
    (stream.topic_subscribe, stream.TOPIC_SUBSCRIBE_SQL),
    (stream.stream_clean, stream.STREAM_CLEAN_SQL),
    (stream.stream_dedup, stream.STREAM_DEDUP_SQL),
    (stream.message_quarantine, stream.MESSAGE_QUARANTINE_SQL),
    (stream.late_message_audit, stream.LATE_MESSAGE_AUDIT_SQL),
    (stream.sliding_metrics, stream.SLIDING_METRICS_SQL),
    (stream.station_sliding_metrics, stream.STATION_SLIDING_METRICS_SQL),
    (stream.tumbling_metrics, stream.TUMBLING_METRICS_SQL),
    (stream.stream_window_store, stream.STREAM_WINDOW_STORE_SQL),
    (stream.stream_batch_reconcile, stream.STREAM_BATCH_RECONCILE_SQL),
    (stream.stream_daily_latest, stream.STREAM_DAILY_LATEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
