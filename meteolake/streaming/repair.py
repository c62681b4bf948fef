"""Repair of stored windows with observations that arrived too late for the stream.

The store has one row per window, partitioned by day.  A repair computes the windows that hold late observations anew
from all of their observations, and replaces just those rows.  It never adds to stored numbers, so a repair that is
stopped and run again, or repeated, leaves the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions import MEASURES, exact_mean
from meteolake.sources import store
from meteolake.sources.topic import decode_messages
from meteolake.streaming.observations import (
    LATEST, OBSERVATION_KEY, clean_messages, finished_windows, metric_aggregates, with_lateness,
)

WINDOW_STORE_DDL = (
    "window struct<start:timestamp,end:timestamp>, min_temperature double, max_temperature double, "
    "avg_temperature double, avg_humidity double, avg_wind_speed double, late_observations long, "
    "previous_avg_temperature double, day date")


def observations_by_lateness(messages: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Distinct clean observations with ``late``: whether every message that carries one is late.

    All messages count when the latest time seen so far is taken, also those that cleaning drops.
    """
    times = messages.select("topic", "partition", "offset", F.col("timestamp").alias("event_time"))
    timed = with_lateness(decode_messages(messages), "event_time", times=times)
    late = F.coalesce(F.col("lateness") > delay_seconds, F.lit(False))
    clean = clean_messages(timed, "lateness").withColumn("late", late)
    return clean.groupBy(*OBSERVATION_KEY).agg(F.bool_and("late").alias("late"))


def _windows(observations: DataFrame) -> DataFrame:
    """Finished sliding windows with their late observations, and the mean temperature without them.

    They are written once, because the cut-off and the store read them several times.
    """
    windows = observations.groupBy(F.window("event_time", "10 minutes", "5 minutes").alias("window")).agg(
        *metric_aggregates(), F.count_if("late").alias("late_observations"),
        exact_mean(F.when(~F.col("late"), F.col("avg_temp"))).alias("previous_avg_temperature"),
        F.max("event_time").alias(LATEST))
    return finished_windows(store.stored(windows, "windows")).withColumn("day", F.to_date("window.start"))


def store_timely_windows(observations: DataFrame, path: str) -> None:
    """Write the windows as the stream left them: without the late observations."""
    # Late observations still move the cut-off, so they stay, without measures.
    timely = observations.withColumns({m: F.when(~F.col("late"), F.col(m)) for m in MEASURES})
    windows = _windows(timely).where(F.col("previous_avg_temperature").isNotNull())
    store.write_daily_store(windows.withColumn("late_observations", F.lit(0).cast("long")), path, "day")


def repair_windows(observations: DataFrame, path: str) -> None:
    """Correct the stored windows that miss late observations, and add the windows that were missing."""
    # Of two versions of a window, the one with more late observations is the newer one.
    store.merge_into_store(observations.sparkSession, _windows(observations).where("late_observations > 0"), path,
                           ["window"], ["late_observations"], "day")


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """The stored windows, one row each."""
    return store.read_written(spark, path, WINDOW_STORE_DDL).drop("day")
