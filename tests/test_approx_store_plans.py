"""Approximate quantiles by rank, store laws, and plan shapes."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from meteolake.plans import daily, stream
from meteolake.session import work_dir
from meteolake.sources import store


def _within_rank(values, v, q):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    positions = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(positions) and min(abs(p - target) for p in positions) <= slack


def test_month_quantiles_by_rank(spark, odd_dir):
    clean = daily.daily_clean(spark, odd_dir)
    groups = defaultdict(list)
    for r in clean.select("station_id", "year", "month", "avg_temp").collect():
        groups[(r.station_id, r.year, r.month)].append(r.avg_temp)
    out = daily.approx_month_quantiles(spark, odd_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.station_id, r.year, r.month)]
        assert r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _within_rank(vals, v, q)


def test_window_medians_by_rank(spark, sf_small):
    d = stream.deduped(spark, sf_small)
    latest = d.agg(F.max("event_time")).first()[0]
    groups = defaultdict(list)
    for r in d.select("station_id", F.window("event_time", "10 minutes").alias("w"), "avg_temp").collect():
        groups[(r.station_id, r.w.start)].append((r.avg_temp, r.w.end))
    out = stream.approx_window_medians(spark, sf_small).collect()
    finished = {k for k, v in groups.items() if (latest - v[0][1]).total_seconds() >= 600}
    assert {(r.station_id, r.window.start) for r in out} == finished
    for r in out:
        vals = [v for v, _ in groups[(r.station_id, r.window.start)]]
        assert r.rows == len(vals)
        assert _within_rank(vals, r.median_avg_temp, 0.5)


def test_store_round_trip_and_single_year_rewrite(spark, sf_small):
    clean = daily.daily_clean(spark, sf_small)
    path = work_dir(spark, "store-test")
    store.write_daily_store(clean, path)
    back = spark.read.parquet(path).select(*clean.columns)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    other_years = back.where("year != 2020").count()
    store.write_daily_store(clean.where("year = 2020").limit(3), path)
    after = spark.read.parquet(path)
    assert after.where("year = 2020").count() == 3
    assert after.where("year != 2020").count() == other_years


def test_range_read_prunes_partitions(spark, sf_small):
    path = work_dir(spark, "store-prune")
    store.write_daily_store(daily.daily_clean(spark, sf_small), path)
    plan = store.read_daily_range(spark, path, "2019-06-01", "2020-05-31")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "year#" in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_any_plan(spark, sf_tiny):
    for fn in (daily.monthly_metrics, daily.hottest_days, daily.temperature_anomalies,
               stream.topic_subscribe, stream.sliding_metrics, stream.late_message_audit):
        p = _plan(fn(spark, sf_tiny))
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_top_k_is_limited_before_the_shuffle(spark, sf_tiny):
    p = _plan(daily.hottest_days(spark, sf_tiny))
    assert "WindowGroupLimit" in p


def test_clean_filters_reach_the_scan(spark, sf_tiny):
    p = _plan(daily.clean_daily(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(min_temp)" in p or "IsNotNull(min_temp)" in p
