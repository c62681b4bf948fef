"""Forecast jobs: closed-form models against result SQL, the linear model against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from meteolake.plans import forecast
from tests.sql_check import assert_matches_sql, duckdb_rows

CASES = [
    (forecast.forecast_features, forecast.FORECAST_FEATURES_SQL),
    (forecast.forecast_fit_seasonal, forecast.FORECAST_FIT_SEASONAL_SQL),
    (forecast.forecast_months, forecast.FORECAST_MONTHS_SQL),
    (forecast.forecast_short_term, forecast.FORECAST_SHORT_TERM_SQL),
    (forecast.forecast_backtest, forecast.FORECAST_BACKTEST_SQL),
]


@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, request, where, job, sql):
    base = request.getfixturevalue(where)
    assert_matches_sql(job(spark, base), base, sql, digits=7)


def _exact_least_squares(base):
    sql = forecast.FORECAST_FEATURES_SQL
    _, rows = duckdb_rows(base, sql)
    x = np.array([[1.0, r[3], r[5], r[6]] for r in rows])
    y = np.array([r[2] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return dict(zip(["intercept", "day_index", "annual_sin", "annual_cos"], beta)), rows


def test_linear_fit_matches_exact_least_squares(spark, sf_small):
    exact, _ = _exact_least_squares(sf_small)
    got = {r.term: r.coefficient for r in forecast.forecast_fit_linear(spark, sf_small).collect()}
    for term, value in exact.items():
        if term == "day_index":
            assert abs(got[term] - value) <= max(1e-8, 1e-4 * abs(value))
        else:
            assert abs(got[term] - value) <= 1e-4 * abs(value)


def test_linear_forecast_matches_exact_model(spark, sf_small):
    exact, _ = _exact_least_squares(sf_small)
    rows = forecast.forecast_months_linear(spark, sf_small).collect()
    assert rows
    for r in rows:
        doy = r.date.timetuple().tm_yday
        angle = 2 * np.pi * doy / 365.25
        di = (r.date - __import__("datetime").date(1970, 1, 1)).days
        want = exact["intercept"] + exact["day_index"] * di + exact["annual_sin"] * np.sin(angle) \
            + exact["annual_cos"] * np.cos(angle)
        assert abs(r.predicted - want) <= 1e-4 * abs(want) + 1e-9


def test_features_do_not_look_ahead(spark, sf_small):
    from pyspark.sql import functions as F

    from meteolake.operators import forecast as fc

    series = forecast.series(spark, sf_small)
    cut = "2020-06-30"
    full = fc.forecast_features(series).where(F.col("date") <= cut)
    early = fc.forecast_features(series.where(F.col("date") <= cut))
    assert full.exceptAll(early).count() == 0 and early.exceptAll(full).count() == 0


def test_backtest_ignores_points_after_the_evaluation_span(spark, sf_small):
    from pyspark.sql import functions as F

    from meteolake.operators import forecast as fc

    series = forecast.series(spark, sf_small)
    changed = series.withColumn("value", F.when(F.col("date") > "2023-03-31", F.col("value") + 100.0)
                                .otherwise(F.col("value")))
    a = fc.forecast_backtest(series, "2022-12-31", 3)
    b = fc.forecast_backtest(changed, "2022-12-31", 3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
