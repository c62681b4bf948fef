"""Seasonal forecasting of daily mean temperature.

Everything starts from the daily series: one value per series key and date,
the mean ``avg_temp`` of that day's clean rows.  ``day_index`` counts days
since 1970-01-01.  The closed-form models are aggregations (month means and
least-squares lines via ``regr_slope`` / ``regr_intercept``), so fitting is
one distributed pass with partial aggregation; the pooled linear model is an
MLlib normal-equation fit.  Predictions use calendar features only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import exact_mean
from meteolake.operators.joins import null_safe_join

BY = ("station_id",)
MODEL_TYPES = ("climatology", "seasonal_trend")
TWO_PI = 2.0 * math.pi
YEAR_DAYS = 365.25


def daily_series(clean: DataFrame, column: str = "avg_temp", by=BY) -> DataFrame:
    """One value per series and date: the mean of that day's readings."""
    return clean.groupBy(*by, "date").agg(exact_mean(column).alias("value"))


def calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """``day_index``, ``day_of_year`` and the annual sine and cosine of a date column."""
    doy = F.dayofyear(date_col)
    angle = F.lit(TWO_PI) * doy / F.lit(YEAR_DAYS)
    return df.withColumns({
        "day_index": F.unix_date(F.col(date_col)),
        "day_of_year": doy,
        "annual_sin": F.sin(angle),
        "annual_cos": F.cos(angle),
    })


def forecast_features(series: DataFrame, by=BY) -> DataFrame:
    """Calendar features plus yesterday's value and trailing 7- and 30-day means.

    The trailing frames are ranges of calendar days before the day, never
    including it, so a day's features do not depend on later days.  Each
    window partition is one series, bounded by its calendar span.
    """
    f = calendar_features(series)
    w = Window.partitionBy(*by).orderBy("day_index")
    return f.select(
        *by, "date", F.col("value").alias("target"), "day_index", "day_of_year", "annual_sin", "annual_cos",
        F.max("value").over(w.rangeBetween(-1, -1)).alias("lag_1"),
        F.avg("value").over(w.rangeBetween(-7, -1)).alias("mean_7"),
        F.avg("value").over(w.rangeBetween(-30, -1)).alias("mean_30"),
    )


def month_means(series: DataFrame, by) -> DataFrame:
    """Mean value per series and month of year."""
    return series.groupBy(*by, F.month("date").alias("month")).agg(F.avg("value").alias("month_mean"))


def fit_seasonal(series: DataFrame, by=BY, model_types=MODEL_TYPES) -> DataFrame:
    """Per series: month-of-year means, and for ``seasonal_trend`` a least-squares line
    of the residuals on ``day_index`` (0 and 0 with fewer than two distinct days)."""
    means = month_means(series, by)
    resid = null_safe_join(series.withColumn("month", F.month("date")), means, [*by, "month"])
    resid = resid.withColumns({"residual": F.col("value") - F.col("month_mean"),
                               "day_index": F.unix_date("date")})
    lines = resid.groupBy(*by).agg(
        F.coalesce(F.regr_slope("residual", "day_index"), F.lit(0.0)).alias("_slope"),
        F.coalesce(F.regr_intercept("residual", "day_index"), F.lit(0.0)).alias("_intercept"),
    )
    fitted = null_safe_join(means, lines, list(by))
    types = F.explode(F.array(*[F.lit(t) for t in model_types])).alias("model_type")
    out = fitted.select(*by, types, "month", "month_mean", "_slope", "_intercept")
    trend = F.col("model_type") == "seasonal_trend"
    return out.select(*by, "model_type", "month", "month_mean",
                      F.when(trend, F.col("_slope")).otherwise(F.lit(0.0)).alias("slope"),
                      F.when(trend, F.col("_intercept")).otherwise(F.lit(0.0)).alias("intercept"))


def horizon_days(anchor: DataFrame, anchor_col: str, months: int, by=BY) -> DataFrame:
    """Every day after ``anchor_col`` up to the same day ``months`` later (clamped to month end)."""
    a = F.col(anchor_col)
    return anchor.select(*by, F.explode(F.sequence(F.date_add(a, 1), F.add_months(a, months))).alias("date"))


def predict_seasonal(days: DataFrame, model: DataFrame, fallback: DataFrame, by=BY) -> DataFrame:
    """Month mean (or the series mean for an unseen month) plus the fitted line.

    ``model`` holds one model type's rows; ``fallback`` the series means.
    """
    lines = model.groupBy(*by).agg(F.first("slope").alias("slope"), F.first("intercept").alias("intercept"))
    d = days.withColumn("month", F.month("date"))
    d = null_safe_join(d, model.select(*by, "month", "month_mean"), [*by, "month"], "left")
    d = null_safe_join(d, lines, list(by), "left")
    d = null_safe_join(d, fallback, list(by), "left")
    base = F.coalesce(F.col("month_mean"), F.col("series_mean"))
    return d.select(*by, "date",
                    (base + F.col("slope") * F.unix_date("date") + F.col("intercept")).alias("predicted"))


def series_summary(series: DataFrame, by=BY) -> DataFrame:
    return series.groupBy(*by).agg(F.max("date").alias("last_date"), F.avg("value").alias("series_mean"))


def forecast_months(series: DataFrame, months: int = 3, model_type: str = "seasonal_trend", by=BY) -> DataFrame:
    """One prediction per day in (last date, last date + ``months``] for every series."""
    model = fit_seasonal(series, by).where(F.col("model_type") == model_type)
    summary = series_summary(series, by)
    days = horizon_days(summary, "last_date", months, by)
    return predict_seasonal(days, model, summary.select(*by, "series_mean"), by)


def forecast_short_term(series: DataFrame, days: int = 7, by=BY) -> DataFrame:
    """Month mean plus the latest anomaly decayed by the lag-1 slope, for ``days`` days.

    ``phi`` is the least-squares slope (with intercept) of each day's anomaly
    on the previous calendar day's, over pairs of consecutive days; 0 when
    undefined.
    """
    means = month_means(series, by)
    s = null_safe_join(series.withColumn("month", F.month("date")), means, [*by, "month"])
    s = s.withColumns({"anomaly": F.col("value") - F.col("month_mean"), "day_index": F.unix_date("date")})
    w = Window.partitionBy(*by).orderBy("day_index").rangeBetween(-1, -1)
    s = s.withColumn("prev_anomaly", F.max("anomaly").over(w))
    stats = s.groupBy(*by).agg(
        F.coalesce(F.regr_slope("anomaly", "prev_anomaly"), F.lit(0.0)).alias("phi"),
        F.max_by("anomaly", "date").alias("a"),
        F.max("date").alias("last_date"),
        F.avg("value").alias("series_mean"),
    )
    h = stats.select(*by, "phi", "a", "last_date", "series_mean",
                     F.explode(F.sequence(F.lit(1), F.lit(days))).alias("horizon"))
    h = h.withColumn("date", F.date_add("last_date", F.col("horizon"))).withColumn("month", F.month("date"))
    h = null_safe_join(h, means, [*by, "month"], "left")
    predicted = F.coalesce(F.col("month_mean"), F.col("series_mean")) + F.pow("phi", "horizon") * F.col("a")
    return h.select(*by, F.col("horizon").cast("int").alias("horizon"), "date", predicted.alias("predicted"))


def forecast_backtest(series: DataFrame, cutoff: str = "2022-12-31", months: int = 3, by=BY) -> DataFrame:
    """Fit on points up to ``cutoff``, forecast the next ``months`` and score against what happened.

    Points after the cut-off never reach the fit.  One row per series and
    model type with at least one training and one evaluated point: days
    evaluated, mean absolute error and bias (predicted minus actual).
    """
    c = F.to_date(F.lit(cutoff))
    train = series.where(F.col("date") <= c)
    actual = series.where((F.col("date") > c) & (F.col("date") <= F.add_months(c, months)))
    return _forecast_errors(train, actual, by)


def _forecast_errors(train: DataFrame, actual: DataFrame, by) -> DataFrame:
    """Fit both seasonal models on ``train`` and score them on ``actual``, per series and model type."""
    model = fit_seasonal(train, by)
    fallback = train.groupBy(*by).agg(F.avg("value").alias("series_mean"))
    lines = model.groupBy(*by, "model_type").agg(F.first("slope").alias("slope"),
                                                   F.first("intercept").alias("intercept"))
    d = actual.withColumn("month", F.month("date"))
    d = null_safe_join(d, lines, list(by))
    d = null_safe_join(d, model.select(*by, "model_type", "month", "month_mean"), [*by, "model_type", "month"], "left")
    d = null_safe_join(d, fallback, list(by), "left")
    pred = F.coalesce(F.col("month_mean"), F.col("series_mean")) + F.col("slope") * F.unix_date("date") \
        + F.col("intercept")
    err = pred - F.col("value")
    return d.groupBy(*by, "model_type").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))


def quarterly_forecast(series: DataFrame, months: int = 3, model_type: str = "auto", by=BY) -> DataFrame:
    """Forecast the ``months`` after each series' last date with the seasonal model that suits it best.

    Every series has its own cut-off, ``months`` before its last date.  Both models are fitted on the days up to it
    and scored on those after it; the one with the lower mean absolute error, to six decimals, is fitted again on all
    days.  Climatology wins ties, and series that are too short to be scored.  A ``model_type`` other than 'auto' is
    used for all series.  All series are scored and fitted in the same few aggregations.
    """
    if model_type not in ("auto", *MODEL_TYPES):
        raise ValueError(f"model_type is 'auto' or one of {MODEL_TYPES}, not {model_type!r}")
    summary = series_summary(series, by)
    cutoffs = summary.select(*by, F.add_months("last_date", -months).alias("_cutoff"))
    dated = null_safe_join(series, cutoffs, by)
    is_past = F.col("date") <= F.col("_cutoff")
    errors = _forecast_errors(dated.where(is_past).drop("_cutoff"), dated.where(~is_past).drop("_cutoff"), by)
    if model_type != "auto":
        errors = errors.where(F.col("model_type") == model_type)
    # 'climatology' comes first in the alphabet, so it wins ties.
    best = errors.groupBy(*by).agg(F.min_by(F.struct("model_type", "mae"), F.struct(F.round("mae", 6), "model_type"))
                                   .alias("_best"))
    default = "climatology" if model_type == "auto" else model_type
    chosen = null_safe_join(summary, best, by, "left").select(
        *by, "last_date", "series_mean", F.coalesce("_best.model_type", F.lit(default)).alias("model_type"),
        F.col("_best.mae").alias("backtest_mae"))
    model = null_safe_join(fit_seasonal(series, by), chosen.select(*by, "model_type"), [*by, "model_type"])
    days = predict_seasonal(horizon_days(chosen, "last_date", months, by), model, chosen.select(*by, "series_mean"), by)
    return null_safe_join(days, chosen.select(*by, "model_type", "backtest_mae"), by).select(
        *by, "date", "model_type", "predicted", "backtest_mae")


LINEAR_TERMS = ("intercept", "day_index", "annual_sin", "annual_cos")


def fit_linear(series: DataFrame):
    """Pooled least-squares line of the value on day index and annual sine and cosine.

    MLlib's normal-equation solver aggregates the small Gram matrix across
    tasks and solves it on the driver; no rows leave the executors.
    Returns ``{term: coefficient}``, all None for an empty series.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    if series.isEmpty():
        return dict.fromkeys(LINEAR_TERMS)
    f = calendar_features(series).withColumn("day_index", F.col("day_index").cast("double"))
    assembled = VectorAssembler(inputCols=list(LINEAR_TERMS[1:]), outputCol="features").transform(f)
    model = LinearRegression(featuresCol="features", labelCol="value", solver="normal", regParam=0.0,
                             elasticNetParam=0.0, standardization=False, fitIntercept=True).fit(assembled)
    coef = [float(x) for x in model.coefficients]
    return dict(zip(LINEAR_TERMS, [float(model.intercept), *coef]))


def linear_terms_frame(spark, coefficients: dict) -> DataFrame:
    """The fitted coefficients as a small table of (term, coefficient)."""
    return spark.createDataFrame([(t, coefficients[t]) for t in LINEAR_TERMS], "term string, coefficient double")


def forecast_months_linear(series: DataFrame, coefficients: dict, months: int = 3, by=BY) -> DataFrame:
    """Predictions from the pooled calendar model for the ``months`` after each series' last date."""
    days = horizon_days(series_summary(series, by), "last_date", months, by)
    f = calendar_features(days)
    c = {t: F.lit(v).cast("double") for t, v in coefficients.items()}
    predicted = (c["intercept"] + c["day_index"] * F.col("day_index")
                 + c["annual_sin"] * F.col("annual_sin") + c["annual_cos"] * F.col("annual_cos"))
    return f.select(*by, "date", predicted.alias("predicted"))
