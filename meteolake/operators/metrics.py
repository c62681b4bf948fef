"""Period summaries of cleaned daily rows.

"Period metrics" are the lowest ``min_temp``, the highest ``max_temp`` and the
means of ``avg_temp``, ``humidity`` and ``wind_speed``.  Every grouped
operator takes the series key ``by`` (default: ``station_id``); a NULL key is
a group of its own.  Aggregations are hash aggregations with a partial step on
the map side, so a station holding a large share of the rows costs one
partial row per task, not one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import exact_mean, exact_sum, month_label

BY = ("station_id",)


def period_metric_columns():
    return [
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        exact_mean("avg_temp").alias("avg_temp"),
        exact_mean("humidity").alias("avg_humidity"),
        exact_mean("wind_speed").alias("avg_wind_speed"),
    ]


def overall_metrics(clean: DataFrame) -> DataFrame:
    """One row over all clean rows; empty input gives one row of NULLs."""
    return clean.agg(
        F.min("min_temp").alias("overall_min_temp"),
        F.max("max_temp").alias("overall_max_temp"),
        exact_mean("avg_temp").alias("overall_avg_temp"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
        exact_mean("humidity").alias("avg_humidity"),
        F.min("wind_speed").alias("min_wind_speed"),
        F.max("wind_speed").alias("max_wind_speed"),
        exact_mean("wind_speed").alias("avg_wind_speed"),
    )


def monthly_metrics(clean: DataFrame, by=BY) -> DataFrame:
    """Period metrics and row counts per series, year and month, in period order.

    ``days_count`` counts rows, so two readings of one day count twice.
    """
    keys = [*by, "year", "month"]
    return (clean.groupBy(*keys)
            .agg(*period_metric_columns(), F.count(F.lit(1)).alias("days_count"))
            .orderBy(*keys))


def yearly_metrics(clean: DataFrame, by=BY) -> DataFrame:
    """Period metrics and row counts per series and year, in period order."""
    keys = [*by, "year"]
    return (clean.groupBy(*keys)
            .agg(*period_metric_columns(), F.count(F.lit(1)).alias("days_count"))
            .orderBy(*keys))


def regional_monthly_metrics(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Period metrics per registry region, year and month.

    Rows of unknown stations (or with a NULL key) drop out in the inner join.
    The registry side is small; adaptive execution broadcasts it once its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    joined = clean.join(stations.select("station_id", "region"), "station_id", "inner")
    return (joined.groupBy("region", "year", "month")
            .agg(*period_metric_columns(),
                 F.count_distinct("station_id").alias("stations"),
                 F.count(F.lit(1)).alias("days_count")))


def temperature_variation(clean: DataFrame, by=BY) -> DataFrame:
    """Per series, year and month: largest one-day range and max-minus-min spread."""
    return clean.groupBy(*by, "year", "month").agg(
        F.max(F.col("max_temp") - F.col("min_temp")).alias("max_daily_range"),
        (F.max("max_temp") - F.min("min_temp")).alias("spread"),
    )


def wind_distribution(clean: DataFrame, width: float = 5.0, by=BY) -> DataFrame:
    """Count and share of rows per wind-speed bin of ``width`` km/h.

    The share divides by the series' row count, taken by a window over the
    already aggregated bins (a handful of rows per series).
    """
    scaled = F.col("wind_speed") / F.lit(float(width))
    nearest = F.rint(scaled)  # unlike floor, rint stays a double and so holds any speed
    bin_start = F.when(nearest > scaled, nearest - 1).otherwise(nearest) * F.lit(float(width))
    binned = clean.withColumn("bin_start", bin_start)
    counts = binned.groupBy(*by, "bin_start").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("rows") / total)


SEASONS = {"djf": (12, 1, 2), "mam": (3, 4, 5), "jja": (6, 7, 8), "son": (9, 10, 11)}


def seasonal_comparison(clean: DataFrame, column: str = "avg_temp", by=BY) -> DataFrame:
    """Mean of ``column`` per meteorological season, side by side per season year.

    December counts towards the next year's winter.  The four seasons are
    conditional aggregates of one grouping, so there is a single pass and no
    pivot discovery job.
    """
    season_year = F.col("year") + F.when(F.col("month") == 12, 1).otherwise(0)
    d = clean.withColumn("season_year", season_year.cast("int"))
    aggs = [exact_mean(F.when(F.col("month").isin(*months), F.col(column))).alias(name)
            for name, months in SEASONS.items()]
    return d.groupBy(*by, "season_year").agg(*aggs)


def approx_month_quantiles(clean: DataFrame, column: str = "avg_temp",
                           accuracy: int = 10000, by=BY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per series, year and month.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    tasks, and returns values that occur in the data; with the default
    accuracy the rank error is at most n / 10000.
    """
    q = F.percentile_approx(column, [0.1, 0.5, 0.9], accuracy)
    return (clean.groupBy(*by, "year", "month").agg(q.alias("_q"))
            .select(*by, "year", "month",
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def month_profile_all(clean: DataFrame, by=BY) -> DataFrame:
    """Means of all five measures per series and month of year, years pooled."""
    return (clean.groupBy(*by, "month")
            .agg(exact_mean("min_temp").alias("min_temp"),
                 exact_mean("max_temp").alias("max_temp"),
                 exact_mean("avg_temp").alias("avg_temp"),
                 exact_mean("humidity").alias("humidity"),
                 exact_mean("wind_speed").alias("wind_speed"))
            .withColumn("month_name", month_label("month"))
            .select(*by, "month", "month_name", "min_temp", "max_temp", "avg_temp", "humidity", "wind_speed")
            .orderBy(*by, "month"))


def mean_monthly_wind(clean: DataFrame, by=BY) -> DataFrame:
    """Per series and year: unweighted mean of monthly mean wind beside the row-weighted mean.

    The row-weighted mean is rebuilt from the monthly exact sums, so both
    come out of one monthly aggregation.
    """
    monthly = clean.groupBy(*by, "year", "month").agg(
        exact_sum("wind_speed").alias("_s"),
        F.count("wind_speed").alias("_n"),
    ).withColumn("_mean", F.col("_s") / F.col("_n"))
    return monthly.groupBy(*by, "year").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg("_mean").alias("mean_monthly_wind"),
        (exact_sum("_s") / F.sum("_n")).alias("avg_wind_speed"),
    )


def date_coverage(clean: DataFrame, by=BY) -> DataFrame:
    """First and last date as ``yyyy-MM-dd`` text and the row count per series."""
    return clean.groupBy(*by).agg(
        F.date_format(F.min("date"), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max("date"), "yyyy-MM-dd").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )


def station_coverage(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """For every registry station: clean data days inside and outside its open period.

    The open period ends at ``last_date`` or, for an open station, at the
    latest clean date of any station (a scalar subquery, evaluated once).
    Clean rows are first reduced to distinct station-days, so the join to the
    registry works on at most one row per station and day, and the latest
    date is read from that small table.
    """
    station_days = clean.select("station_id", "date").distinct()
    latest = station_days.select(F.max("date")).scalar()
    reg = stations.select("station_id", "station_name", "region", "first_date", "last_date")
    days = station_days.where(F.col("station_id").isNotNull())
    period_end = F.coalesce(F.col("last_date"), latest)
    flagged = days.join(reg.select("station_id", "first_date", "last_date"), "station_id", "inner")
    inside = (F.col("date") >= F.col("first_date")) & (F.col("date") <= period_end)
    per_station = flagged.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.count_if(inside).alias("_inside"),
    )
    out = reg.join(per_station, "station_id", "left")
    has_start = F.col("first_date").isNotNull()
    days_with_data = F.coalesce(F.col("_days"), F.lit(0)).cast("long")
    inside_n = F.coalesce(F.col("_inside"), F.lit(0)).cast("long")
    open_days = (F.datediff(period_end, F.col("first_date")) + 1).cast("long")
    return out.select(
        "station_id", "station_name", "region",
        days_with_data.alias("days_with_data"),
        F.when(has_start, open_days).alias("open_days"),
        F.when(has_start, inside_n).alias("days_in_period"),
        F.when(has_start, days_with_data - inside_n).alias("outside_days"),
        F.when(has_start, F.try_divide(inside_n, open_days)).alias("coverage"),
    )
