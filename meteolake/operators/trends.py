"""Day-over-day change, extreme days, extreme years and first-to-last trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import MEASURES, exact_mean, format_two_decimals, trend_label, two_sided_p
from meteolake.operators.joins import null_safe_join

BY = ("station_id",)
# Stands for a NULL series key where a non-NULL join key is needed; a NUL
# character never occurs in station identifiers.
NULL_KEY = "\u0000"


def daily_temp_change(clean: DataFrame, by=BY) -> DataFrame:
    """``temp_change``: ``avg_temp`` minus that of the previous row of the same series and year.

    Rows are ordered by date and then by the measures, so the order is total
    and a second reading of one day is compared with the first.  Gaps are
    spanned; the first row of each series-year is NULL.

    Computed in two levels so that no window holds a whole series-year: rows
    are ordered within their series-day, and the first row of a day takes the
    last reading of the previous present day of the same year, found on a
    table of one row per series-day (at most 366 rows per window).
    """
    # One non-NULL key per series (NULL is a group of its own), so the windows
    # and the join below share one hash partitioning of the rows.
    key = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_KEY)).alias(f"_k{i}") for i, c in enumerate(by)]
    knames = [f"_k{i}" for i in range(len(by))]
    rows = clean.select("*", *key)
    w_day = Window.partitionBy(*knames, "date").orderBy(*MEASURES)
    within = rows.withColumns({
        "_prev_in_day": F.lag("avg_temp").over(w_day),
        "_first_in_day": F.row_number().over(w_day) == 1,
    })
    # ``within`` is already hash-partitioned by series-day: no further shuffle.
    last_of_day = within.groupBy(*knames, "date").agg(F.max_by("avg_temp", F.struct(*MEASURES)).alias("_last"))
    w_year = Window.partitionBy(*knames, F.year("date")).orderBy("date")
    prev_day = last_of_day.select(*knames, "date", F.lag("_last").over(w_year).alias("_prev_day_last"))
    joined = within.join(prev_day, [*knames, "date"], "left")
    prev = F.when(F.col("_first_in_day"), F.col("_prev_day_last")).otherwise(F.col("_prev_in_day"))
    return joined.select(*clean.columns, (F.col("avg_temp") - prev).alias("temp_change"))


def top_days(clean: DataFrame, column: str, highest: bool, k: int = 5, by=BY) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``column`` per series, ranked 1..k.

    Ties are broken by date and then the measures, ascending.  Spark plans a
    ``WindowGroupLimit`` below the shuffle, so each task forwards at most k
    rows per series and a large series never reaches one task whole.
    """
    primary = F.col(column).desc() if highest else F.col(column).asc()
    w = Window.partitionBy(*by).orderBy(primary, "date", *MEASURES)
    ranked = clean.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "date", *MEASURES)


def hottest_days(clean: DataFrame, k: int = 5, by=BY) -> DataFrame:
    """Top-k rows by highest ``max_temp`` per series."""
    return top_days(clean, "max_temp", True, k, by)


def coldest_days(clean: DataFrame, k: int = 5, by=BY) -> DataFrame:
    """Top-k rows by lowest ``min_temp`` per series."""
    return top_days(clean, "min_temp", False, k, by)


def extreme_years(yearly: DataFrame, by=BY) -> DataFrame:
    """Warmest and coolest year per series from yearly metrics.

    Means are compared rounded to six decimals and the earliest year wins a
    tie; the choice works on the small yearly table only.
    """
    rounded = F.round("avg_temp", 6)
    pick = F.struct("year", "avg_temp")
    agg = yearly.groupBy(*by).agg(
        F.max_by(pick, F.struct(rounded, -F.col("year"))).alias("_w"),
        F.min_by(pick, F.struct(rounded, F.col("year"))).alias("_c"),
    )
    return agg.select(*by,
                      F.col("_w.year").alias("warmest_year"), F.col("_w.avg_temp").alias("warmest_avg_temp"),
                      F.col("_c.year").alias("coolest_year"), F.col("_c.avg_temp").alias("coolest_avg_temp"))


def yearly_trend(yearly: DataFrame, min_years: int = 2, by=BY) -> DataFrame:
    """Last year's mean minus the first year's per series, labelled by its sign.

    Series with fewer than ``min_years`` years give no row.  The years are
    picked by key (``max_by`` / ``min_by`` on year), never by row position.
    """
    agg = yearly.groupBy(*by).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("_years"),
        F.round(F.max_by("avg_temp", "year") - F.min_by("avg_temp", "year"), 6).alias("change"),
    ).where(F.col("_years") >= min_years)
    return agg.select(*by, "first_year", "last_year", "change",
                      trend_label("change").alias("trend"), F.abs("change").alias("magnitude"))


def seasonal_change(clean: DataFrame, by=BY) -> DataFrame:
    """Per series and year: last month's mean minus the first month's, for temperature and humidity.

    Months come from the data.  ``warming`` flags a rise in temperature and
    ``drying`` a fall in humidity; a single month gives zero changes.
    """
    monthly = clean.groupBy(*by, "year", "month").agg(
        exact_mean("avg_temp").alias("_t"), exact_mean("humidity").alias("_h"))
    agg = monthly.groupBy(*by, "year").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        (F.max_by("_t", "month") - F.min_by("_t", "month")).alias("temp_change"),
        (F.max_by("_h", "month") - F.min_by("_h", "month")).alias("humidity_change"),
    )
    return agg.withColumns({
        "warming": F.col("temp_change") > 0,
        "drying": F.col("humidity_change") < 0,
    })


def robust_yearly_trend(monthly: DataFrame, max_p: float = 0.05, by=BY) -> DataFrame:
    """Change per year as the median of all slopes between the same months of different years.

    A single odd year moves few of the slopes and so hardly moves the median.  The seasonal Mann-Kendall test tells
    whether rising pairs outnumber falling ones by more than chance: the trend is 'stable' unless the probability is
    below ``max_p``.  Series with no month in two years have no slope, probability or trend.

    ``monthly`` holds year, month and avg_temp, so the pairs of a series grow with the square of its years only.
    """
    values = monthly.select(*by, "month", "year", F.round("avg_temp", 6).alias("value")).where(
        F.abs("value") < float("inf"))
    later = values.select(*by, "month", F.col("year").alias("_later_year"), F.col("value").alias("_later"))
    pairs = null_safe_join(values, later, [*by, "month"]).where(F.col("_later_year") > F.col("year"))
    change = F.col("_later") - F.col("value")
    slopes = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.round(F.median(change / (F.col("_later_year") - F.col("year"))), 6).alias("slope"),
        F.sum(F.signum(change)).alias("_score"))

    def spread(n):
        return n * (n - 1) * (2 * n + 5) / 18

    equal = values.groupBy(*by, "month", "value").agg(F.count(F.lit(1)).alias("_equal"))
    months = equal.groupBy(*by, "month").agg(F.sum("_equal").alias("_n"), F.sum(spread(F.col("_equal"))).alias("_ties"))
    variance = months.groupBy(*by).agg(F.sum(spread(F.col("_n")) - F.col("_ties")).alias("_variance"))
    scored = null_safe_join(null_safe_join(monthly.select(*by).distinct(), slopes, by, "left"), variance, by, "left")
    score = F.col("_score")
    z = F.when(score == 0, F.lit(0.0)).otherwise((F.abs(score) - 1) / F.sqrt("_variance"))
    trend = F.when(F.col("p_value") < max_p, trend_label(score)).when(F.col("p_value").isNotNull(), "stable")
    return scored.withColumn("p_value", two_sided_p(z)).select(
        *by, F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "slope", "p_value", trend.alias("trend"))


def yearly_insight_sentences(trend: DataFrame, extremes: DataFrame, by=BY) -> DataFrame:
    """The first-to-last-year change and the warmest and coolest year of each series as sentences."""
    changed = F.concat(F.lit("Temperature has "), F.col("trend"), F.lit(" by "), format_two_decimals("magnitude"),
                       F.lit("°C from "), F.col("first_year"), F.lit(" to "), F.col("last_year"))
    same = F.concat(F.lit("Temperature has remained stable between "), F.col("first_year"), F.lit(" and "),
                    F.col("last_year"))
    first = trend.select(*by, F.lit("temperature_trend").alias("insight"),
                         F.when(F.col("trend") == "stable", same).otherwise(changed).alias("text"))

    def year(kind: str):
        return F.struct(F.lit(f"{kind}_year").alias("insight"), F.concat(
            F.lit(f"The {kind} year was "), F.col(f"{kind}_year"), F.lit(" with an average temperature of "),
            format_two_decimals(f"{kind}_avg_temp"), F.lit("°C")).alias("text"))

    return first.unionByName(extremes.select(*by, F.inline(F.array(year("warmest"), year("coolest")))))
