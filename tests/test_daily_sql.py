"""Daily-readings jobs against their result SQL, on a scale sample and on odd rows."""

from __future__ import annotations

import pytest

from meteolake.plans import daily
from tests.sql_check import assert_matches_sql

CASES = [
    (daily.clean_daily, daily.CLEAN_DAILY_SQL),
    (daily.rejected_daily_rows, daily.REJECTED_DAILY_ROWS_SQL),
    (daily.record_counts, daily.RECORD_COUNTS_SQL),
    (daily.data_completeness, daily.DATA_COMPLETENESS_SQL),
    (daily.overall_metrics, daily.OVERALL_METRICS_SQL),
    (daily.monthly_metrics, daily.MONTHLY_METRICS_SQL),
    (daily.yearly_metrics, daily.YEARLY_METRICS_SQL),
    (daily.regional_monthly_metrics, daily.REGIONAL_MONTHLY_METRICS_SQL),
    (daily.temperature_variation, daily.TEMPERATURE_VARIATION_SQL),
    (daily.wind_distribution, daily.WIND_DISTRIBUTION_SQL),
    (daily.seasonal_comparison, daily.SEASONAL_COMPARISON_SQL),
    (daily.month_profile_all, daily.MONTH_PROFILE_ALL_SQL),
    (daily.mean_monthly_wind, daily.MEAN_MONTHLY_WIND_SQL),
    (daily.date_coverage, daily.DATE_COVERAGE_SQL),
    (daily.station_coverage, daily.STATION_COVERAGE_SQL),
    (daily.daily_temp_change, daily.DAILY_TEMP_CHANGE_SQL),
    (daily.hottest_days, daily.HOTTEST_DAYS_SQL),
    (daily.coldest_days, daily.COLDEST_DAYS_SQL),
    (daily.extreme_years, daily.EXTREME_YEARS_SQL),
    (daily.yearly_trend, daily.YEARLY_TREND_SQL),
    (daily.seasonal_change, daily.SEASONAL_CHANGE_SQL),
    (daily.temperature_anomalies, daily.TEMPERATURE_ANOMALIES_SQL),
    (daily.extreme_events, daily.EXTREME_EVENTS_SQL),
    (daily.partitioned_store, daily.PARTITIONED_STORE_SQL),
    (daily.degree_days, daily.DEGREE_DAYS_SQL),
    (daily.station_outages, daily.STATION_OUTAGES_SQL),
    (daily.spike_readings, daily.SPIKE_READINGS_SQL),
    (daily.swapped_min_max, daily.SWAPPED_MIN_MAX_SQL),
    (daily.frost_season, daily.FROST_SEASON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
