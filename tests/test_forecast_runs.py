"""The quarterly forecast and the next-day model."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from meteolake.__main__ import main
from meteolake.operators import next_day
from meteolake.operators.forecast import forecast_features, quarterly_forecast
from meteolake.plans import forecast as jobs


def months_later(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def fitted(points: dict, trend: bool):
    """A function that predicts a day from the month means and, if asked, the line through the residuals."""
    by_month = defaultdict(list)
    for day, value in points.items():
        by_month[day.month].append(value)
    means = {m: np.mean(v) for m, v in by_month.items()}
    days = np.array([d.toordinal() - 719163 for d in points], dtype=float)
    residuals = np.array([v - means[d.month] for d, v in points.items()])
    slope = intercept = 0.0
    if trend and len(points) > 1:
        slope = ((days - days.mean()) * (residuals - residuals.mean())).sum() / ((days - days.mean()) ** 2).sum()
        intercept = residuals.mean() - slope * days.mean()
    overall = np.mean(list(points.values()))
    return lambda d: means.get(d.month, overall) + slope * (d.toordinal() - 719163) + intercept


def forecast_by_hand(points: dict, months: int) -> list[tuple]:
    last = max(points)
    cutoff = months_later(last, -months)
    past = {d: v for d, v in points.items() if d <= cutoff}
    later = {d: v for d, v in points.items() if d > cutoff}
    model, error = "climatology", None
    if past:
        errors = {name: np.mean([abs(fitted(past, name == "seasonal_trend")(d) - v) for d, v in later.items()])
                  for name in ("climatology", "seasonal_trend")}
        model = min(errors, key=lambda name: (round(errors[name], 6), name))
        error = errors[model]
    predict = fitted(points, model == "seasonal_trend")
    days = [last + dt.timedelta(n) for n in range(1, (months_later(last, months) - last).days + 1)]
    return [(d, model, pytest.approx(predict(d), abs=1e-6), error and pytest.approx(error, abs=1e-6)) for d in days]


def test_quarterly_forecast_matches_a_plain_version(spark, sf_small):
    rng = np.random.default_rng(5)
    start = dt.date(2020, 1, 15)
    rising = {start + dt.timedelta(n): 0.02 * n + rng.normal() for n in range(0, 900)}
    seasonal = {start + dt.timedelta(n): 10 * np.sin(n / 58) + rng.normal() for n in range(0, 820, 2)}
    series = {"rising": rising, None: seasonal, "short": {dt.date(2021, 5, 31): 4.0, dt.date(2021, 5, 30): 5.0}}
    rows = [(s, d, float(v)) for s, points in series.items() for d, v in points.items()]
    df = spark.createDataFrame(rows, "station_id string, date date, value double")
    found = defaultdict(list)
    for r in quarterly_forecast(df).orderBy("date").collect():
        found[r.station_id].append(tuple(r)[1:])
    assert dict(found) == {s: forecast_by_hand(points, 3) for s, points in series.items()}
    assert {rows[0][1] for rows in found.values()} == {"climatology", "seasonal_trend"}
    with pytest.raises(ValueError):
        quarterly_forecast(df, model_type="oracle")


def test_length_and_model_are_job_parameters(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "forecast")
    assert main(["quarterly_forecast_run", sf_tiny, out, "--months", "2", "--model-type", "seasonal_trend"]) == 0
    rows = spark.read.parquet(out).collect()
    assert {r.model_type for r in rows} == {"seasonal_trend"}
    days = defaultdict(list)
    for r in rows:
        days[r.station_id].append(r.date)
    assert all(max(d) == months_later(min(d) - dt.timedelta(1), 2) for d in days.values())
    with pytest.raises(SystemExit):
        main(["monthly_metrics", sf_tiny, out, "--months", "2"])


def test_next_day_model_beats_yesterday_and_can_be_loaded(spark, sf_small, tmp_path):
    out = str(tmp_path / "model")
    found = jobs.next_day_model(spark, sf_small, output_path=out)
    errors = spark.read.parquet(f"{out}/errors").first()
    assert errors.days == found.count() > 100
    assert errors.model_error < errors.yesterday_error
    assert found.where("predicted IS NULL OR isnan(predicted)").count() == 0
    later = spark.read.parquet(f"{out}/features").where("date > DATE '2022-12-31'")
    again = next_day.predict_next_day(PipelineModel.load(f"{out}/model"), later)
    assert again.exceptAll(found).count() == 0


@pytest.mark.parametrize("n_days", [1, 2, 3, 5])
def test_next_day_model_of_few_days(spark, n_days):
    rows = [("A", dt.date(2022, 1, 1) + dt.timedelta(n), float(n % 3)) for n in range(n_days + 2)]
    days = next_day.usable_days(forecast_features(spark.createDataFrame(rows, "station_id string, date date, value double")))
    train = days.where(f"date <= date_add(DATE '2022-01-01', {n_days})")
    assert train.count() == n_days
    predicted = next_day.predict_next_day(next_day.fit_next_day(train), days).toPandas()["predicted"]
    assert len(predicted) == n_days + 1 and np.isfinite(predicted).all()


def test_no_days_give_no_model(spark):
    series = spark.createDataFrame([], "station_id string, date date, value double")
    assert next_day.fit_next_day(next_day.usable_days(forecast_features(series))) is None
