"""Hot keys: one station with about a third of the rows, one row repeated thousands of times.

The skewed table is derived here from the sample tables; results must still
equal the result SQL, and adaptive execution must split the hot join.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from meteolake.plans import daily
from tests.sql_check import TABLES, assert_matches_sql


@pytest.fixture(scope="module")
def skewed_dir(spark, sf_small):
    out = tempfile.mkdtemp(prefix="skewed-")
    raw = spark.read.parquet(f"{sf_small}/daily_readings.parquet")
    n = raw.count()
    hot = (raw.where(F.col("station_id").isNotNull())
           .withColumn("station_id", F.lit("HOT0001"))
           .withColumn("date", F.date_format(F.date_add(F.try_to_date("date", "yyyy-MM-dd"), 3), "yyyy-MM-dd")))
    copies = (raw.where("station_id IS NOT NULL AND date = '2020-01-15'").limit(1)
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(20000)))).drop("_copy"))
    skewed = raw.unionByName(hot.limit(n // 2)).unionByName(copies)
    skewed.coalesce(4).write.parquet(os.path.join(out, "daily_readings.parquet"))
    for t in TABLES:
        if t != "daily_readings":
            shutil.copy(os.path.join(sf_small, f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    return out


@pytest.mark.parametrize("job,sql", [
    (daily.clean_daily, daily.CLEAN_DAILY_SQL),
    (daily.monthly_metrics, daily.MONTHLY_METRICS_SQL),
    (daily.hottest_days, daily.HOTTEST_DAYS_SQL),
    (daily.daily_temp_change, daily.DAILY_TEMP_CHANGE_SQL),
    (daily.temperature_anomalies, daily.TEMPERATURE_ANOMALIES_SQL),
    (daily.data_completeness, daily.DATA_COMPLETENESS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_station_results_unchanged(spark, skewed_dir, job, sql):
    assert_matches_sql(job(spark, skewed_dir), skewed_dir, sql)


def test_hot_copies_split_by_adaptive_execution(spark, skewed_dir):
    from meteolake.operators.cleaning import rejected_daily_rows

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = rejected_daily_rows(spark.read.parquet(f"{skewed_dir}/daily_readings.parquet"))
        rows = df.collect()
        assert sum(r.reason == "duplicate" for r in rows) >= 19999
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert_matches_sql(daily.rejected_daily_rows(spark, skewed_dir), skewed_dir, daily.REJECTED_DAILY_ROWS_SQL)
