"""Synthetic-quarter jobs: build the seeded table from the station registry and analyse it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions import add_calendar_parts, exact_mean, format_one_decimal, month_label
from meteolake.operators import metrics
from meteolake.operators.synthetic import synthetic_daily as build_synthetic
from meteolake.session import read_table, work_dir
from meteolake.sources.store import read_written, write_parts


def synthetic_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded daily rows for every registry station, 2025-01-01 to 2025-03-31, seed 42."""
    return build_synthetic(read_table(spark, base_dir, "stations"), "2025-01-01", "2025-03-31", 42)


@dataclass
class QuarterAnalysis:
    summary: DataFrame   # one row per station
    profile: DataFrame   # month-of-year means of all five measures
    insights: DataFrame  # sentences naming the months found in the data


def quarter_analysis(rows: DataFrame) -> QuarterAnalysis:
    """Month means, first-to-last-month change, mean monthly wind and date coverage per station.

    Months are ordered by (year, month) as found in the data, so the first
    and last month are never assumed.
    """
    d = add_calendar_parts(rows).withColumn("_mi", F.col("year") * 12 + F.col("month") - 1)
    monthly = d.groupBy("station_id", "_mi").agg(
        exact_mean("avg_temp").alias("_t"), exact_mean("humidity").alias("_h"),
        exact_mean("wind_speed").alias("_w"))
    change = monthly.groupBy("station_id").agg(
        (F.max_by("_t", "_mi") - F.min_by("_t", "_mi")).alias("temp_change"),
        (F.max_by("_h", "_mi") - F.min_by("_h", "_mi")).alias("humidity_change"),
        F.avg("_w").alias("mean_monthly_wind"),
        F.min("_mi").alias("_first"), F.max("_mi").alias("_last"),
    )
    coverage = d.groupBy("station_id").agg(
        F.date_format(F.min("date"), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max("date"), "yyyy-MM-dd").alias("last_date"),
        F.count(F.lit(1)).alias("days"))
    joined = coverage.join(change, "station_id")
    summary = joined.select(
        "station_id", "first_date", "last_date", "days", "temp_change", "humidity_change",
        (F.col("temp_change") > 0).alias("warming"), (F.col("humidity_change") < 0).alias("drying"),
        "mean_monthly_wind")
    first_name = month_label(F.col("_first") % 12 + 1)
    last_name = month_label(F.col("_last") % 12 + 1)
    items = [
        ("temperature_change", F.concat(F.lit("Mean temperature changed by "), format_one_decimal("temp_change"),
                                        F.lit("°C from "), first_name, F.lit(" to "), last_name)),
        ("humidity_change", F.concat(F.lit("Mean humidity changed by "), format_one_decimal("humidity_change"),
                                     F.lit("% from "), first_name, F.lit(" to "), last_name)),
        ("mean_monthly_wind", F.concat(F.lit("Mean monthly wind speed: "), format_one_decimal("mean_monthly_wind"),
                                       F.lit(" km/h"))),
    ]
    arr = F.array(*[F.struct(F.lit(k).alias("insight"), v.alias("text")) for k, v in items])
    insights = joined.select("station_id", F.inline(arr))
    profile = metrics.month_profile_all(add_calendar_parts(rows))
    return QuarterAnalysis(summary, profile, insights)


def synthetic_quarter_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analyse the seeded synthetic quarter, write every part of the analysis, and return the summary per station."""
    analysis = quarter_analysis(synthetic_daily(spark, base_dir))
    out = work_dir(spark, "quarter-analysis")
    write_parts(analysis, out)
    return read_written(spark, f"{out}/summary", analysis.summary.schema)
