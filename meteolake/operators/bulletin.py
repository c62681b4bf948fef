"""Monthly climate figures from the archive export: departures from normal, gusts and snow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import exact_mean, exact_sum, numeric_text, parse_export_date
from meteolake.operators.cleaning import clean_station, export_to_daily
from meteolake.operators.profile import precipitation_patterns

PLAIN_NUMBER = r"[0-9]+(\.[0-9]+)?\z"


def monthly_climate_bulletin(export: DataFrame) -> DataFrame:
    """Each station's months against its own normals.

    Normals are the means over all years of the same month of year.  ``warm_rank`` is 1 for the warmest year; years
    that agree to six decimals share a rank.  Several rows for a date count once, with their mean.
    """
    keys = ["station_id", "year", "month"]
    days = export_to_daily(clean_station(export)).groupBy(*keys, "date").agg(exact_mean("avg_temp").alias("_day"))
    months = days.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"), exact_mean("_day").alias("avg_temp"))
    months = months.join(precipitation_patterns(export).select(*keys, "total_precip"), keys, "left")
    same_month = Window.partitionBy("station_id", "month")
    ranked = months.select(
        *keys, "days", "avg_temp", F.avg("avg_temp").over(same_month).alias("normal_temp"),
        F.rank().over(same_month.orderBy(F.desc(F.round("avg_temp", 6)))).alias("warm_rank"), "total_precip",
        F.avg("total_precip").over(same_month).alias("normal_precip"))
    percent = F.when(F.col("normal_precip") != 0, 100 * F.col("total_precip") / F.col("normal_precip"))
    return ranked.select(
        *keys, "days", "avg_temp", "normal_temp",
        F.round(F.col("avg_temp") - F.col("normal_temp"), 6).alias("temp_departure"),
        "warm_rank", "total_precip", "normal_precip", percent.alias("precip_percent"))


def _number(text: Column, before: str = "") -> Column:
    """The number that a text holds after ``before``, or NULL."""
    return F.when(text.rlike(rf"\A{before}{PLAIN_NUMBER}"), F.substr(text, F.lit(len(before) + 1)).cast("double"))


def gust_extremes(export: DataFrame) -> DataFrame:
    """Per station and month the highest measured gust, with its date and direction in degrees.

    Weak gusts are only known to lie below a bound, such as ``<31``.  A bound is never taken for a speed; the highest
    one is returned as ``gust_below`` where it leaves open whether it was passed by the measured gusts.  Of equal
    gusts the earliest counts, then the one with the smallest direction.
    """
    speed = F.col("spd_of_max_gust_kmh")
    gusts = export.select(
        F.col("climate_id").alias("station_id"), parse_export_date("date_time").alias("date"),
        _number(speed).alias("speed"), _number(speed, "<").alias("bound"),
        (_number(F.col("dir_of_max_gust_10s_deg")) * 10).alias("direction")).where(F.col("date").isNotNull())
    first = F.min(F.when(F.col("speed").isNotNull(), F.struct(
        (-F.col("speed")).alias("minus_speed"), "date", F.col("direction").isNull().alias("unknown"), "direction")))
    months = gusts.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        first.alias("g"), F.max("speed").alias("max_gust"), F.max("bound").alias("bound"))
    open_bound = F.col("max_gust").isNull() | (F.col("bound") > F.col("max_gust"))
    return months.select("station_id", "year", "month", "max_gust", F.col("g.date").alias("gust_date"),
                         F.col("g.direction").alias("direction_deg"), F.when(open_bound, F.col("bound")).alias("gust_below"))


def snow_summary(export: DataFrame) -> DataFrame:
    """Per station and month: snowfall in total, its days and its largest daily amount, and snow on the ground.

    A day counts once, with the highest of its values, however often its row repeats.  A missing value is never taken
    for 0: without any snowfall value the total and the largest amount are NULL, without any depth the depth is.
    """
    days = export.select(
        F.col("climate_id").alias("station_id"), parse_export_date("date_time").alias("date"),
        numeric_text("total_snow_cm").alias("snow"), numeric_text("snow_on_grnd_cm").alias("depth"),
    ).where(F.col("date").isNotNull()).groupBy("station_id", "date").agg(
        F.max("snow").alias("snow"), F.max("depth").alias("depth"))
    return days.groupBy("station_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("snow").alias("days_measured"), exact_sum("snow").alias("total_snow"),
        F.count_if(F.col("snow") > 0).alias("snow_days"), F.max("snow").alias("max_daily_snow"),
        F.max("depth").alias("max_depth"), F.count_if(F.col("depth") > 0).alias("cover_days"))
