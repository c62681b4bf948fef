"""Unit tests on small rows built here, including deliberately dirty ones (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from meteolake.operators import cleaning, metrics, patterns, trends
from meteolake.sources.schemas import DAILY_RAW_SCHEMA

NAN = float("nan")

# Invented dirty daily rows: a repeat, two readings of one day, an impossible
# date, a missing value, a non-numeric value (read as NULL) and a NaN.
DIRTY = [
    (None, "2019-12-30", -6.0, 2.0, -2.0, 80.0, 10.0),
    (None, "2019-12-31", -4.0, 4.0, 0.0, 70.0, 20.0),
    (None, "2019-12-31", -4.0, 4.0, 0.0, 70.0, 20.0),
    (None, "2020-01-01", -6.0, 8.0, 1.0, 60.0, 12.0),
    (None, "2020-02-29", 0.0, 8.0, 4.0, 50.0, 6.0),
    (None, "2020-02-29", 2.0, 12.0, 7.0, 40.0, 12.0),
    (None, "2020-02-30", 0.0, 8.0, 4.0, 50.0, 6.0),
    (None, "2020-03-01", 1.0, 9.0, 5.0, None, 7.0),
    (None, "2020-03-02", None, 9.0, 5.0, 55.0, 7.0),
    (None, "2020-03-03", 1.0, 9.0, NAN, 55.0, 7.0),
]


def dirty(spark):
    return spark.createDataFrame(DIRTY, DAILY_RAW_SCHEMA)


def test_cleaning_counts_and_reasons(spark):
    raw = dirty(spark)
    clean = cleaning.clean_daily(raw)
    assert clean.count() == 5
    counts = {r.stage: r.rows for r in cleaning.record_counts(raw, clean).collect()}
    assert counts == {"raw": 10, "clean": 5}
    reasons = sorted(r.reason for r in cleaning.rejected_daily_rows(raw).collect())
    assert reasons == ["bad_date", "duplicate", "missing_value", "missing_value", "missing_value"]
    assert cleaning.clean_daily(clean.select(*DAILY_RAW_SCHEMA.fieldNames())
                                .withColumn("date", F.date_format("date", "yyyy-MM-dd"))).count() == 5


def test_monthly_yearly_and_trend(spark):
    clean = cleaning.clean_daily(dirty(spark))
    monthly = {(r.year, r.month): r.days_count for r in metrics.monthly_metrics(clean).collect()}
    assert monthly[(2020, 2)] == 2
    yearly = {r.year: r.avg_temp for r in metrics.yearly_metrics(clean).collect()}
    assert yearly == {2019: -1.0, 2020: 4.0}
    ey = trends.extreme_years(metrics.yearly_metrics(clean)).first()
    assert (ey.warmest_year, ey.coolest_year) == (2020, 2019)
    yt = trends.yearly_trend(metrics.yearly_metrics(clean)).first()
    assert (yt.change, yt.trend, yt.magnitude) == (5.0, "increased", 5.0)


def test_day_over_day_change_in_order(spark):
    clean = cleaning.clean_daily(dirty(spark))
    rows = trends.daily_temp_change(clean).orderBy("date", "min_temp").collect()
    assert [r.temp_change for r in rows] == [None, 2.0, None, 3.0, 3.0]


def test_coldest_tie_broken_by_date(spark):
    clean = cleaning.clean_daily(dirty(spark))
    first = trends.coldest_days(clean, k=1).first()
    assert first.date == dt.date(2019, 12, 30) and first.rank == 1


def test_empty_input(spark):
    raw = spark.createDataFrame([], DAILY_RAW_SCHEMA)
    clean = cleaning.clean_daily(raw)
    overall = metrics.overall_metrics(clean).collect()
    assert len(overall) == 1 and all(v is None for v in overall[0])
    assert metrics.monthly_metrics(clean).count() == 0
    assert {r.stage: r.rows for r in cleaning.record_counts(raw, clean).collect()} == {"raw": 0, "clean": 0}


def test_single_year_gives_no_trend(spark):
    raw = spark.createDataFrame([("S", "2021-05-01", 1.0, 2.0, 1.5, 50.0, 3.0)], DAILY_RAW_SCHEMA)
    assert trends.yearly_trend(metrics.yearly_metrics(cleaning.clean_daily(raw))).count() == 0


# Invented export rows: a repeat, a blank precipitation, "M" and "45F" temperatures, a blank row.
EXPORT = [
    ("K1", "2021-01-10", "1.0", "-5.0", "-2.0", ""),
    ("K1", "2022-01-10", "3.5", "-3.5", "0.0", "2.0"),
    ("K1", "2021-07-01", "25.0", "15.0", "20.0", "0.0"),
    ("K1", "2021-07-01", "25.0", "15.0", "20.0", "0.0"),
    ("K1", "2021-08-01", "26.0", "14.0", "20.0", "4.5"),
    ("K1", "2021-08-02", "M", "14.0", "19.0", "0.0"),
    ("K1", "2021-08-03", "45F", "14.0", "19.0", "0.0"),
    ("K1", "2021-09-01", "", "", "", ""),
]


def export_rows(spark):
    df = spark.createDataFrame(EXPORT, "climate_id string, date_time string, max_temp_c string, "
                                       "min_temp_c string, mean_temp_c string, total_precip_mm string")
    return df.withColumn("station_name", F.lit("Test"))


def test_anomalies_and_runs(spark):
    rows = [("S", f"2021-07-{d:02d}", 15.0, 20.0 + (10 if d in (3, 4, 5, 10, 11) else 0), 18.0, 50.0, 3.0)
            for d in range(1, 15) if d != 12]
    rows += [("S", f"2021-07-{d:02d}", 15.0, 26.0, 18.0, 50.0, 3.0) for d in (13, 14)]
    clean = cleaning.clean_daily(spark.createDataFrame(rows, DAILY_RAW_SCHEMA))
    runs = patterns.extreme_events(clean).collect()
    assert [(r.start_date.day, r.end_date.day, r.days) for r in runs] == [(3, 5, 3)]
    spike = [("S", f"2021-08-{d:02d}", 0.0, 1.0, 10.0, 50.0, 3.0) for d in range(1, 21)]
    spike.append(("S", "2021-08-21", 0.0, 1.0, 60.0, 50.0, 3.0))
    an = patterns.temperature_anomalies(cleaning.clean_daily(spark.createDataFrame(spike, DAILY_RAW_SCHEMA)))
    assert [r.date.day for r in an.collect()] == [21]


def test_absurd_values_fall_back_instead_of_failing(spark):
    # Made-up rows: one reading with an impossible magnitude.
    rows = [("S", "2021-05-01", 1.0, 2.0, 1.5, 50.0, 3.0), ("S", "2021-05-02", 1.0, 2.0, 1e300, 50.0, 1e300)]
    clean = cleaning.clean_daily(spark.createDataFrame(rows, DAILY_RAW_SCHEMA))
    m = metrics.monthly_metrics(clean).first()
    assert m.avg_temp == (1.5 + 1e300) / 2
    w = metrics.mean_monthly_wind(clean).first()
    assert w.avg_wind_speed == (3.0 + 1e300) / 2
