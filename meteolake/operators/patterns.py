"""Anomalies and runs of extreme days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import MEASURES, exact_mean
from meteolake.operators.joins import null_safe_join

BY = ("station_id",)


def temperature_anomalies(clean: DataFrame, z: float = 3.0, column: str = "avg_temp", by=BY) -> DataFrame:
    """Rows at least ``z`` sample deviations from their series' month-of-year mean.

    Month statistics are one small aggregation (at most 12 rows per series),
    joined back to the rows; adaptive execution broadcasts the statistics once
    their measured size allows.  Groups of one row or with zero deviation
    yield nothing.
    """
    stats = clean.groupBy(*by, "month").agg(
        exact_mean(column).alias("month_mean"),
        F.stddev_samp(column).alias("month_sd"),
    ).where(F.col("month_sd").isNotNull() & (F.col("month_sd") > 0))
    joined = null_safe_join(clean, stats, [*by, "month"])
    deviation = F.col(column) - F.col("month_mean")
    return (joined.where(F.abs(deviation) >= F.lit(float(z)) * F.col("month_sd"))
            .select(*by, "date", *MEASURES, "month_mean", "month_sd",
                    (deviation / F.col("month_sd")).alias("z_score")))


def extreme_events(clean: DataFrame, column: str = "max_temp", threshold: float = 25.0,
                   above: bool = True, min_days: int = 3, by=BY) -> DataFrame:
    """Runs of consecutive days beyond a threshold: start, end, length and peak.

    A series-day's value is the most extreme reading of that day.  Days that
    qualify are numbered in date order; within a run, date minus that number
    is constant, which labels the run (gaps and islands).  The window works on
    at most one row per series and calendar day.
    """
    if above:
        daily = clean.groupBy(*by, "date").agg(F.max(column).alias("_v"))
        hit = F.col("_v") >= F.lit(float(threshold))
        peak = F.max("_v")
    else:
        daily = clean.groupBy(*by, "date").agg(F.min(column).alias("_v"))
        hit = F.col("_v") <= F.lit(float(threshold))
        peak = F.min("_v")
    hits = daily.where(hit)
    w = Window.partitionBy(*by).orderBy("date")
    runs = hits.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    return (runs.groupBy(*by, "_run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"), peak.alias("peak"))
            .where(F.col("days") >= min_days)
            .select(*by, "start_date", "end_date", "days", "peak"))


def degree_days(clean: DataFrame, base: float = 18.0, by=BY) -> DataFrame:
    """Monthly heating and cooling degree days per series.

    A day's temperature is the mean ``avg_temp`` of its readings, so a
    second reading of a day does not count the day twice.  Heating degree
    days add up ``base - t`` on days below the base, cooling degree days
    ``t - base`` on days above it.
    """
    days = clean.groupBy(*by, "date").agg(exact_mean("avg_temp").alias("_t"))
    b = F.lit(float(base))
    return (days.groupBy(*by, F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum(F.greatest(b - F.col("_t"), F.lit(0.0))).alias("heating_degree_days"),
                 F.sum(F.greatest(F.col("_t") - b, F.lit(0.0))).alias("cooling_degree_days")))


def station_outages(clean: DataFrame, min_days: int = 7, by=BY) -> DataFrame:
    """Runs of at least ``min_days`` calendar days without clean data between two reporting days.

    Works on distinct series-days, so each window partition holds at most
    one row per calendar day of one series.
    """
    days = clean.select(*by, "date").distinct()
    w = Window.partitionBy(*by).orderBy("date")
    prev = F.lag("date").over(w)
    gaps = days.select(*by, F.date_add(prev, 1).alias("start_date"), F.date_sub("date", 1).alias("end_date"))
    gaps = gaps.withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int"))
    return gaps.where(F.col("start_date").isNotNull() & (F.col("days") >= min_days))


def spike_readings(clean: DataFrame, threshold: float = 10.0, by=BY) -> DataFrame:
    """Single-day spikes: days whose mean temperature jumps past both calendar neighbours.

    A day is a spike when the previous and the next calendar day are both
    present and the day's mean ``avg_temp`` is more than ``threshold`` above
    both, or more than ``threshold`` below both.  ``jump`` is the day's value
    minus the mean of its neighbours.  Each window partition holds one series
    over distinct calendar days.
    """
    days = clean.groupBy(*by, "date").agg(exact_mean("avg_temp").alias("value"))
    w = Window.partitionBy(*by).orderBy(F.unix_date("date"))
    days = days.withColumns({
        "prev_value": F.max("value").over(w.rangeBetween(-1, -1)),
        "next_value": F.max("value").over(w.rangeBetween(1, 1)),
    })
    t = F.lit(float(threshold))
    up = (F.col("value") - F.col("prev_value") > t) & (F.col("value") - F.col("next_value") > t)
    down = (F.col("prev_value") - F.col("value") > t) & (F.col("next_value") - F.col("value") > t)
    return days.where(up | down).select(
        *by, "date", "value", "prev_value", "next_value",
        (F.col("value") - (F.col("prev_value") + F.col("next_value")) / F.lit(2.0)).alias("jump"))


def swapped_min_max(clean: DataFrame, by=BY) -> DataFrame:
    """Clean rows whose minimum temperature exceeds their maximum, a sign of swapped fields."""
    return clean.where(F.col("min_temp") > F.col("max_temp")).select(
        *by, "date", *MEASURES, (F.col("min_temp") - F.col("max_temp")).alias("excess"))


def frost_season(clean: DataFrame, threshold: float = 0.0, by=BY) -> DataFrame:
    """Per series and year: frost days, the last spring frost and the first autumn frost.

    A day is a frost day when its lowest ``min_temp`` is below ``threshold``.
    Spring is January to June and autumn July to December (northern
    hemisphere stations).
    """
    days = clean.groupBy(*by, "date").agg(F.min("min_temp").alias("_low"))
    frost = F.col("_low") < F.lit(float(threshold))
    spring = F.month("date") <= 6
    return days.groupBy(*by, F.year("date").alias("year")).agg(
        F.count_if(frost).alias("frost_days"),
        F.max(F.when(frost & spring, F.col("date"))).alias("last_spring_frost"),
        F.min(F.when(frost & ~spring, F.col("date"))).alias("first_autumn_frost"),
    )
