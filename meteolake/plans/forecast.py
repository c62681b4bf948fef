"""Forecasting jobs over the daily series of the cleaned daily readings."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import forecast, next_day
from meteolake.plans.daily import daily_clean
from meteolake.plans.sql import CLEAN_DAILY_CTE, mean
from meteolake.session import work_dir
from meteolake.sources import store


def series(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.daily_series(daily_clean(spark, base_dir))


def stored_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily series written once, for jobs that read it several times."""
    return store.stored(series(spark, base_dir), "daily-series")


SERIES_CTE = f"""{CLEAN_DAILY_CTE},
series AS (SELECT station_id, date, {mean('avg_temp')} AS value,
                  CAST(date - DATE '1970-01-01' AS INTEGER) AS di
           FROM clean GROUP BY station_id, date),
mm AS (SELECT station_id, CAST(month(date) AS INTEGER) AS month, avg(value) AS month_mean
       FROM series GROUP BY 1, 2),
smry AS (SELECT station_id, max(date) AS last_date, avg(value) AS series_mean FROM series GROUP BY 1)"""

_ANGLE = "(2e0 * pi() * dayofyear(date)) / 365.25e0"


def forecast_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar, lag and trailing-mean features per station and day."""
    return forecast.forecast_features(series(spark, base_dir))


FORECAST_FEATURES_SQL = f"""
WITH {SERIES_CTE}
SELECT station_id, date, value AS target, di AS day_index, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       sin({_ANGLE}) AS annual_sin, cos({_ANGLE}) AS annual_cos,
       max(value) OVER (PARTITION BY station_id ORDER BY di RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS lag_1,
       avg(value) OVER (PARTITION BY station_id ORDER BY di RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
       avg(value) OVER (PARTITION BY station_id ORDER BY di RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING) AS mean_30
FROM series
"""


def forecast_fit_seasonal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Climatology and seasonal-trend models per station."""
    return forecast.fit_seasonal(series(spark, base_dir))


_LINES_CTE = """
r AS (SELECT s.station_id, s.value - mm.month_mean AS residual, s.di
      FROM series s JOIN mm ON s.station_id IS NOT DISTINCT FROM mm.station_id AND month(s.date) = mm.month),
l AS (SELECT station_id, coalesce(regr_slope(residual, di), 0e0) AS slope,
             coalesce(regr_intercept(residual, di), 0e0) AS intercept
      FROM r GROUP BY station_id),
fit AS (
  SELECT mm.station_id, t.model_type, mm.month, mm.month_mean,
         CASE WHEN t.model_type = 'seasonal_trend' THEN l.slope ELSE 0e0 END AS slope,
         CASE WHEN t.model_type = 'seasonal_trend' THEN l.intercept ELSE 0e0 END AS intercept
  FROM mm JOIN l ON mm.station_id IS NOT DISTINCT FROM l.station_id,
       (VALUES ('climatology'), ('seasonal_trend')) t(model_type)
)"""

FORECAST_FIT_SEASONAL_SQL = f"WITH {SERIES_CTE}, {_LINES_CTE} SELECT * FROM fit"


def forecast_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily predictions for the three months after each station's last date."""
    return forecast.forecast_months(series(spark, base_dir), months=3)


FORECAST_MONTHS_SQL = f"""
WITH {SERIES_CTE}, {_LINES_CTE},
days AS (SELECT station_id, series_mean,
                CAST(unnest(generate_series(CAST(last_date + 1 AS TIMESTAMP),
                                            CAST(last_date + INTERVAL 3 MONTH AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS date
         FROM smry),
st AS (SELECT * FROM fit WHERE model_type = 'seasonal_trend'),
ln AS (SELECT DISTINCT station_id, slope, intercept FROM st)
SELECT d.station_id, d.date,
       coalesce(st.month_mean, d.series_mean) + ln.slope * CAST(d.date - DATE '1970-01-01' AS INTEGER)
         + ln.intercept AS predicted
FROM days d
LEFT JOIN st ON d.station_id IS NOT DISTINCT FROM st.station_id AND month(d.date) = st.month
LEFT JOIN ln ON d.station_id IS NOT DISTINCT FROM ln.station_id
"""


def forecast_short_term(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day anomaly-persistence forecast per station."""
    return forecast.forecast_short_term(series(spark, base_dir), days=7)


FORECAST_SHORT_TERM_SQL = f"""
WITH {SERIES_CTE},
a AS (SELECT s.station_id, s.date, s.di, s.value - mm.month_mean AS anomaly
      FROM series s JOIN mm ON s.station_id IS NOT DISTINCT FROM mm.station_id AND month(s.date) = mm.month),
p AS (SELECT *, max(anomaly) OVER (PARTITION BY station_id ORDER BY di
                                   RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS prev FROM a),
st AS (SELECT station_id, coalesce(regr_slope(anomaly, prev), 0e0) AS phi, arg_max(anomaly, date) AS a,
              max(date) AS last_date FROM p GROUP BY station_id),
h AS (SELECT st.*, smry.series_mean, CAST(t.h AS INTEGER) AS horizon, CAST(st.last_date + CAST(t.h AS INTEGER) AS DATE) AS date
      FROM st JOIN smry ON st.station_id IS NOT DISTINCT FROM smry.station_id, range(1, 8) t(h))
SELECT h.station_id, h.horizon, h.date,
       coalesce(mm.month_mean, h.series_mean) + pow(h.phi, h.horizon) * h.a AS predicted
FROM h LEFT JOIN mm ON h.station_id IS NOT DISTINCT FROM mm.station_id AND month(h.date) = mm.month
"""


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-month backtest of both seasonal models from 2022-12-31."""
    return forecast.forecast_backtest(series(spark, base_dir), cutoff="2022-12-31", months=3)


FORECAST_BACKTEST_SQL = f"""
WITH {CLEAN_DAILY_CTE},
full_series AS (SELECT station_id, date, {mean('avg_temp')} AS value,
                       CAST(date - DATE '1970-01-01' AS INTEGER) AS di
                FROM clean GROUP BY station_id, date),
series AS (SELECT * FROM full_series WHERE date <= DATE '2022-12-31'),
actual AS (SELECT * FROM full_series
           WHERE date > DATE '2022-12-31' AND date <= CAST(DATE '2022-12-31' + INTERVAL 3 MONTH AS DATE)),
mm AS (SELECT station_id, CAST(month(date) AS INTEGER) AS month, avg(value) AS month_mean
       FROM series GROUP BY 1, 2),
smry AS (SELECT station_id, avg(value) AS series_mean FROM series GROUP BY 1),
{_LINES_CTE.strip()},
ln AS (SELECT DISTINCT station_id, model_type, slope, intercept FROM fit),
pr AS (SELECT a.station_id, ln.model_type, a.value,
              coalesce(f.month_mean, smry.series_mean) + ln.slope * a.di + ln.intercept AS predicted
       FROM actual a JOIN ln ON a.station_id IS NOT DISTINCT FROM ln.station_id
       LEFT JOIN fit f ON a.station_id IS NOT DISTINCT FROM f.station_id AND f.model_type = ln.model_type
                      AND month(a.date) = f.month
       LEFT JOIN smry ON a.station_id IS NOT DISTINCT FROM smry.station_id)
SELECT station_id, model_type, count(*) AS days, avg(abs(predicted - value)) AS mae,
       avg(predicted - value) AS bias
FROM pr GROUP BY station_id, model_type
"""


def forecast_fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the pooled least-squares calendar model."""
    coefficients = forecast.fit_linear(stored_series(spark, base_dir))
    return forecast.linear_terms_frame(spark, coefficients)


def forecast_months_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-month daily predictions from the pooled calendar model."""
    s = stored_series(spark, base_dir)
    return forecast.forecast_months_linear(s, forecast.fit_linear(s), months=3)


def quarterly_forecast_run(spark: SparkSession, base_dir: str, months: int = 3, model_type: str = "auto",
                           output_path: str | None = None) -> DataFrame:
    """Forecast the next ``months`` per station with the seasonal model that did better lately; write and return it."""
    found = forecast.quarterly_forecast(stored_series(spark, base_dir), months, model_type)
    path = output_path or work_dir(spark, "quarterly-forecast")
    found.write.mode("overwrite").parquet(path)
    return store.read_written(spark, path, found.schema)


def next_day_model(spark: SparkSession, base_dir: str, cutoff: str = "2022-12-31",
                   output_path: str | None = None) -> DataFrame:
    """Train the next-day model on days up to ``cutoff``, save it, and predict all later days with the saved model.

    Below the output path stand ``model``, ``predictions`` and ``errors``, the mean absolute error of the model and of
    repeating yesterday's value.  Without training days there is no model and no prediction.
    """
    path = output_path or work_dir(spark, "next-day-model")
    days = next_day.usable_days(forecast.forecast_features(series(spark, base_dir)))
    days.write.mode("overwrite").parquet(f"{path}/features")
    days = store.read_written(spark, f"{path}/features", days.schema)
    model = next_day.fit_next_day(days.where(f"date <= DATE '{cutoff}'"))
    later = days.where(f"date > DATE '{cutoff}'")
    if model is None:
        found = later.where("false").selectExpr("station_id", "date", "target AS actual", "lag_1", "target AS predicted")
    else:
        model.write().overwrite().save(f"{path}/model")
        found = next_day.predict_next_day(PipelineModel.load(f"{path}/model"), later)
    found.write.mode("overwrite").parquet(f"{path}/predictions")
    found = store.read_written(spark, f"{path}/predictions", found.schema)
    next_day.next_day_errors(found).write.mode("overwrite").parquet(f"{path}/errors")
    return found
