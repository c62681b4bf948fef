"""Cleaning of daily rows and of the wide archive export.

Daily cleaning keeps a row only when its date is a real ``yyyy-MM-dd`` day and
all five measures are present, then keeps one copy of rows that repeat whole.
The rows it drops are available with a reason, so clean and rejected rows
always add up to the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions import (
    MEASURES, add_calendar_parts, is_missing, numeric_text, parse_export_date, parse_iso_date,
)
from meteolake.sources.schemas import DAILY_COLUMNS, DAILY_RAW_COLUMNS


def _any_missing(columns=MEASURES):
    return reduce(lambda a, b: a | b, [is_missing(c) for c in columns])


def drop_incomplete(df: DataFrame, columns=("date", *MEASURES)) -> DataFrame:
    """Drop a row when any of ``columns`` is NULL, or NaN for a double column.

    The NULL checks reach the Parquet scan as pushed filters.
    """
    types = dict(df.dtypes)
    conds = [F.col(c).isNotNull() & (~F.isnan(c) if types.get(c) in ("double", "float") else F.lit(True))
             for c in columns]
    return df.where(reduce(lambda a, b: a & b, conds))


def dedup_rows(df: DataFrame, columns=None) -> DataFrame:
    """Keep one copy of rows equal in ``columns`` (default: all columns).

    One hash aggregation with a partial step on the map side, so copies
    collapse before the shuffle.
    """
    return df.dropDuplicates(list(columns) if columns else df.columns)


def clean_daily(raw: DataFrame) -> DataFrame:
    """Parse dates, drop incomplete rows, drop whole-row repeats, add calendar parts.

    A NULL ``station_id`` (rows of a legacy single-station file) is kept.  Two
    different readings for one station and day both stay.
    """
    parsed = raw.select("station_id", parse_iso_date("date").alias("date"), *MEASURES)
    return add_calendar_parts(dedup_rows(drop_incomplete(parsed), DAILY_COLUMNS))


def rejected_daily_rows(raw: DataFrame) -> DataFrame:
    """The input rows that cleaning drops, with the first reason that applies.

    Reasons: ``bad_date`` (not a real yyyy-MM-dd day), ``missing_value`` (a
    measure is NULL or NaN) and ``duplicate`` (an extra copy of a valid row).
    One copy of each valid row stays clean, so every input row is either
    clean or rejected.

    Copies are told apart by a row id taken right after the scan.  The first
    id of each distinct valid row is found by an aggregation (partial on the
    map side), and joined back; adaptive execution splits the join partition
    of a row that repeats very often instead of sending all copies to one task.
    """
    rows = raw.select(*DAILY_RAW_COLUMNS).withColumn("_row_id", F.monotonically_increasing_id())
    date_ok = parse_iso_date("date").isNotNull()
    reason = (F.when(~date_ok, F.lit("bad_date"))
              .when(_any_missing(), F.lit("missing_value")))
    tagged = rows.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull())
    keepers = valid.groupBy(*DAILY_RAW_COLUMNS).agg(F.min("_row_id").alias("_keep_id"))
    keepers = keepers.select(*[F.col(c).alias(f"_k_{c}") for c in DAILY_RAW_COLUMNS], "_keep_id")
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in DAILY_RAW_COLUMNS]
    duplicates = (valid.join(keepers, cond, "inner")
                  .where(F.col("_row_id") != F.col("_keep_id"))
                  .select(*DAILY_RAW_COLUMNS)
                  .withColumn("reason", F.lit("duplicate")))
    invalid = tagged.where(F.col("reason").isNotNull()).select(*DAILY_RAW_COLUMNS, "reason")
    return invalid.unionByName(duplicates)


def record_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Two rows: ``raw`` with the input row count and ``clean`` with the kept rows."""
    raw_n = raw.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw").alias("stage"), "rows")
    clean_n = clean.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("clean").alias("stage"), "rows")
    return raw_n.unionByName(clean_n)


def data_completeness(raw: DataFrame) -> DataFrame:
    """Per station: missing values per column, bad dates, repeats and day coverage.

    Works on raw rows.  ``repeated_rows`` is rows minus distinct rows;
    ``conflict_dates`` counts valid dates that carry two or more distinct rows.

    One chain of aggregations, each with a map-side partial step: raw rows
    collapse to distinct rows with their multiplicity, those to station-days,
    and station-days to stations.  The raw rows are shuffled once.
    """
    d = raw.select(*DAILY_RAW_COLUMNS)
    distinct_rows = (d.groupBy(*DAILY_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
                     .withColumn("_date", parse_iso_date("date")))
    n = F.col("_n")
    per_date = distinct_rows.groupBy("station_id", "_date").agg(
        F.sum(n).alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(F.when(is_missing(m), n).otherwise(0)).alias(f"_missing_{m}") for m in MEASURES],
    )
    valid = F.col("_date").isNotNull()
    per_station = per_date.groupBy("station_id").agg(
        F.sum("_rows").alias("rows"),
        *[F.sum(f"_missing_{m}").cast("long").alias(f"missing_{m}") for m in MEASURES],
        F.sum(F.when(~valid, F.col("_rows")).otherwise(0)).cast("long").alias("bad_dates"),
        (F.sum("_rows") - F.sum("_distinct")).alias("repeated_rows"),
        F.count_if(valid & (F.col("_distinct") >= 2)).alias("conflict_dates"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
        F.count("_date").alias("days_present"),
    )
    return per_station.select(
        "station_id", "rows", *[f"missing_{m}" for m in MEASURES], "bad_dates", "repeated_rows",
        "conflict_dates", "first_date", "last_date", "days_present",
        (F.datediff("last_date", "first_date") + 1).cast("long").alias("days_spanned"),
    )


# ---------------------------------------------------------------- station export

def drop_missing_temps(df: DataFrame, temps=("max_temp", "min_temp", "avg_temp")) -> DataFrame:
    """Drop a row only when one of the temperatures is missing; other columns may be NULL."""
    return drop_incomplete(df, temps)


def clean_station(export: DataFrame) -> DataFrame:
    """Normalise the wide archive export.

    ``date`` is parsed from ``date_time`` (three accepted layouts, else NULL,
    and the row stays); calendar parts are recomputed from it and the export's
    own year, month and day are ignored.  Temperatures and precipitation are
    plain decimal text or NULL.  A row is dropped when a temperature is NULL;
    repeated rows are kept.
    """
    d = export.select(
        F.col("climate_id").alias("station_id"),
        "station_name",
        parse_export_date("date_time").alias("date"),
        numeric_text("max_temp_c").alias("max_temp"),
        numeric_text("min_temp_c").alias("min_temp"),
        numeric_text("mean_temp_c").alias("avg_temp"),
        numeric_text("total_precip_mm").alias("total_precip"),
    )
    d = add_calendar_parts(drop_missing_temps(d), day_of_year=True)
    return d.select("station_id", "station_name", "date", "year", "month", "day", "day_of_year",
                    "max_temp", "min_temp", "avg_temp", "total_precip")


def export_to_daily(station_rows: DataFrame) -> DataFrame:
    """Cleaned export rows in the shared daily schema, one row per distinct dated row.

    The export has no daily humidity or wind, so those are NULL; precipitation
    is carried as ``total_precip``.
    """
    d = station_rows.where(F.col("date").isNotNull()).select(
        "station_id", "date", "min_temp", "max_temp", "avg_temp",
        F.lit(None).cast("double").alias("humidity"),
        F.lit(None).cast("double").alias("wind_speed"),
        "total_precip",
    ).dropDuplicates()
    return add_calendar_parts(d)
