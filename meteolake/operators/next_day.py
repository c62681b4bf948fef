"""A linear model of a station's next daily mean temperature, learned from all stations together."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Yesterday's value, the trailing means and the season.  The day index is left out: later days lie outside its range.
INPUTS = ["lag_1", "mean_7", "mean_30", "annual_sin", "annual_cos"]


def usable_days(features: DataFrame) -> DataFrame:
    """Rows of ``forecast_features`` that have a value for the day before and only finite numbers."""
    finite = [F.abs(F.col(c)) < float("inf") for c in ["target", *INPUTS]]
    return features.where(reduce(lambda a, b: a & b, finite))


def fit_next_day(days: DataFrame) -> PipelineModel | None:
    """Fit the model on usable days; None if there are none.

    The solver adds up one small matrix over all tasks, so no rows leave the executors.
    """
    if days.isEmpty():
        return None
    line = LinearRegression(featuresCol="inputs", labelCol="target", predictionCol="predicted", regParam=1e-6,
                            solver="normal")
    return Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="inputs"), line]).fit(days)


def predict_next_day(model: PipelineModel, days: DataFrame) -> DataFrame:
    """station_id, date, actual, lag_1 (yesterday's value) and predicted."""
    return model.transform(days).select("station_id", "date", F.col("target").alias("actual"), "lag_1", "predicted")


def next_day_errors(predictions: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of repeating yesterday's value, in one row."""
    return predictions.agg(F.count(F.lit(1)).alias("days"),
                           F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_error"),
                           F.avg(F.abs(F.col("lag_1") - F.col("actual"))).alias("yesterday_error"))
