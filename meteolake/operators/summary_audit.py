"""Published summary documents held against the figures that the data gives now."""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.sources.store import latest_per_key
from meteolake.sources.summaries import chart_positions, parsed_documents

FIGURES = ("min_temp", "max_temp", "mean_temp")


def month_number(label: Column) -> Column:
    """Month number of a three-letter English month name in any case, or NULL."""
    names = F.array(*[F.lit(name.lower()) for name in calendar.month_abbr[1:]])
    return F.nullif(F.array_position(names, F.lower(label)), F.lit(0)).cast("int")


def audit_published_summaries(published: DataFrame, rounded_profile: DataFrame) -> DataFrame:
    """Compare each station's latest published document with its current monthly profile.

    One row per station and month in either: ``match``, ``differs``, ``published_only`` or ``current_only``, with both
    mean temperatures and the published one's error.  The latest document is chosen among those that can be read.  Of
    months that a document names twice the first counts, and unknown month names are left out.
    """
    latest = latest_per_key(parsed_documents(published), ["station_id"], ["published_at", "summary_id"])
    months = chart_positions(latest).withColumn("month", month_number(F.col("label"))).where("month IS NOT NULL")
    shown = months.groupBy("station_id", "month").agg(F.min(F.struct("position", *FIGURES)).alias("published"))
    current = rounded_profile.select("station_id", "month", F.struct(
        "min_temp", "max_temp", F.col("avg_temp").alias("mean_temp")).alias("current"))
    both = shown.join(current, ["station_id", "month"], "full").join(
        latest.select("station_id", "summary_id"), "station_id", "left")
    differs = F.lit(False)
    for figure in FIGURES:
        differs |= ~F.col(f"published.{figure}").eqNullSafe(F.col(f"current.{figure}"))
    status = (F.when(F.col("published").isNull(), "current_only").when(F.col("current").isNull(), "published_only")
              .when(differs, "differs").otherwise("match"))
    published_mean, current_mean = F.col("published.mean_temp"), F.col("current.mean_temp")
    return both.select("station_id", "month", "summary_id", status.alias("status"),
                       published_mean.alias("published_mean"), current_mean.alias("current_mean"),
                       F.round(published_mean - current_mean, 6).alias("mean_error"))
