"""Landed API responses and published documents against their result SQL."""

from __future__ import annotations

import pytest

from meteolake.plans import landed
from tests.sql_check import assert_matches_sql

CASES = [
    (landed.api_payload_ingest, landed.API_PAYLOAD_INGEST_SQL),
    (landed.summary_json_scan, landed.SUMMARY_JSON_SCAN_SQL),
]


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, request, where, job, sql):
    base = request.getfixturevalue(where)
    assert_matches_sql(job(spark, base), base, sql)
