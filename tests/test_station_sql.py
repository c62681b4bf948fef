"""Archive-export jobs against their result SQL, on a scale sample and on odd rows."""

from __future__ import annotations

import pytest

from meteolake.plans import station
from tests.sql_check import assert_matches_sql

CASES = [
    (station.clean_station, station.CLEAN_STATION_SQL),
    (station.export_to_daily, station.EXPORT_TO_DAILY_SQL),
    (station.month_profile, station.MONTH_PROFILE_SQL),
    (station.month_profile_rounded, station.MONTH_PROFILE_ROUNDED_SQL),
    (station.monthly_temp_range, station.MONTHLY_TEMP_RANGE_SQL),
    (station.monthly_temp_range_rounded, station.MONTHLY_TEMP_RANGE_ROUNDED_SQL),
    (station.temperature_summary, station.TEMPERATURE_SUMMARY_SQL),
    (station.extreme_months, station.EXTREME_MONTHS_SQL),
    (station.insight_sentences, station.INSIGHT_SENTENCES_SQL),
    (station.precipitation_patterns, station.PRECIPITATION_PATTERNS_SQL),
    (station.degree_day_check, station.DEGREE_DAY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
