"""Synthetic table: determinism under repartitioning, moments, and the quarter analysis."""

from __future__ import annotations

from pyspark.sql import functions as F

from meteolake.operators.synthetic import expected_wind_mean, synthetic_daily
from meteolake.plans import synthetic


def test_same_rows_under_any_partitioning(spark, sf_small):
    stations = spark.read.parquet(f"{sf_small}/stations.parquet")
    a = synthetic_daily(stations).collect()
    b = synthetic_daily(stations.repartition(7)).collect()
    assert sorted(a) == sorted(b)


def test_moments_within_tolerance(spark, sf_small):
    rows = synthetic.synthetic_daily(spark, sf_small)
    base_min = F.when(F.month("date") == 1, 0.0).when(F.month("date") == 2, 2.0).otherwise(5.0)
    base_max = F.when(F.month("date") == 1, 10.0).when(F.month("date") == 2, 12.0).otherwise(16.0)
    base_hum = F.lit(80.0) - F.lit(10.0) * (F.month("date") - 1)
    m = rows.agg(F.avg(F.col("min_temp") - base_min).alias("dmin"), F.avg(F.col("max_temp") - base_max).alias("dmax"),
                 F.avg(F.col("humidity") - base_hum).alias("dhum"), F.avg("wind_speed").alias("wind"),
                 F.count(F.lit(1)).alias("n")).first()
    stations = spark.read.parquet(f"{sf_small}/stations.parquet").count()
    assert m.n == stations * 90
    assert abs(m.dmin) < 0.15 and abs(m.dmax) < 0.15
    assert abs(m.dhum) < 1.0
    assert abs(m.wind - expected_wind_mean()) < 0.5


def test_quarter_analysis_agrees_with_rows(spark, sf_small):
    out = synthetic.synthetic_quarter_analysis(spark, sf_small).collect()
    assert out
    for r in out:
        assert (r.first_date, r.last_date, r.days) == ("2025-01-01", "2025-03-31", 90)
        assert abs(r.temp_change - 5.5) <= 2.0
        assert abs(r.humidity_change + 20) <= 7
        assert abs(r.mean_monthly_wind - 14.9) <= 2.5
        assert r.warming == (r.temp_change > 0) and r.drying == (r.humidity_change < 0)


def test_quarter_summary_agrees_exactly_with_its_rows(spark, sf_tiny):
    from collections import defaultdict

    rows = synthetic.synthetic_daily(spark, sf_tiny).collect()
    by = defaultdict(lambda: defaultdict(list))
    for r in rows:
        by[r.station_id][r.date.month].append(r)

    def exact(values):
        return sum(round(v * 1e4) for v in values) / 1e4 / len(values)

    result = synthetic.quarter_analysis(synthetic.synthetic_daily(spark, sf_tiny))
    for s in result.summary.collect():
        months = by[s.station_id]
        first, last = months[min(months)], months[max(months)]
        assert s.temp_change == exact([r.avg_temp for r in last]) - exact([r.avg_temp for r in first])
        assert s.humidity_change == exact([r.humidity for r in last]) - exact([r.humidity for r in first])
        winds = [exact([r.wind_speed for r in months[m]]) for m in sorted(months)]
        assert abs(s.mean_monthly_wind - sum(winds) / len(winds)) < 1e-12
        assert s.days == sum(len(v) for v in months.values())
    texts = [r.text for r in result.insights.where("insight = 'temperature_change'").collect()]
    assert texts and all(t.endswith("from Jan to Mar") for t in texts)
    assert result.profile.where("month_name = 'Feb'").count() == len(by)
