"""Properties of cleaning, metrics, CSV reading and reconciliation on generated rows.

All rows here are generated for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteolake.operators import cleaning, metrics
from meteolake.sources.schemas import DAILY_RAW_SCHEMA
from meteolake.streaming.reconcile import reconcile_windows

measure = st.one_of(st.none(), st.just(float("nan")),
                    st.integers(-300, 400).map(lambda x: x / 10.0))
date_text = st.one_of(
    st.none(), st.just(""), st.just("2021-02-30"), st.just("2020/07/14"),
    st.dates(dt.date(2019, 11, 1), dt.date(2021, 2, 28)).map(lambda d: d.isoformat()))
row = st.tuples(st.sampled_from([None, "A", "B"]), date_text, measure, measure, measure, measure, measure)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=40))
def test_cleaning_laws(spark, rows):
    raw = spark.createDataFrame(rows + rows[:5], DAILY_RAW_SCHEMA)
    clean = cleaning.clean_daily(raw)
    rejected = cleaning.rejected_daily_rows(raw)
    assert clean.count() + rejected.count() == raw.count()
    again = cleaning.clean_daily(clean.select(*DAILY_RAW_SCHEMA.fieldNames())
                                 .withColumn("date", F.date_format("date", "yyyy-MM-dd")))
    assert sorted(again.collect()) == sorted(clean.collect())
    monthly = metrics.monthly_metrics(clean).groupBy("station_id", "year").agg(F.sum("days_count").alias("n"))
    yearly = metrics.yearly_metrics(clean).select("station_id", "year", F.col("days_count").alias("n"))
    assert sorted(monthly.collect()) == sorted(yearly.collect())
    repartitioned = metrics.monthly_metrics(cleaning.clean_daily(raw.repartition(3)))
    assert sorted(repartitioned.collect()) == sorted(metrics.monthly_metrics(clean).collect())


def test_reconcile_statuses(spark):
    w = "window struct<start: timestamp, end: timestamp>"
    cols = "min_temperature double, max_temperature double, avg_temperature double, " \
           "avg_humidity double, avg_wind_speed double"
    t = dt.datetime(2024, 1, 1, 12, 0)
    def win(m):
        return (t + dt.timedelta(minutes=m), t + dt.timedelta(minutes=m + 10))
    stream = spark.createDataFrame([(win(0), 1.0, 2.0, 1.5, 50.0, 3.0), (win(5), 1.0, 2.0, 1.5, 50.0, 3.0),
                                    (win(10), 1.0, 2.0, 1.5, 50.0, 3.0)], f"{w}, {cols}")
    batch = spark.createDataFrame([(win(0), 1.0, 2.0, 1.5, 50.0, 3.0), (win(5), 1.0, 2.0, 1.6, 50.0, 3.0),
                                   (win(15), 1.0, 2.0, 1.5, 50.0, 3.0)], f"{w}, {cols}")
    got = {r.window.start.minute: (r.status, r.delta) for r in reconcile_windows(stream, batch).collect()}
    assert got[0] == ("match", 0.0)
    assert got[5][0] == "differs" and abs(got[5][1] + 0.1) < 1e-12
    assert got[10] == ("stream_only", None) and got[15] == ("batch_only", None)
