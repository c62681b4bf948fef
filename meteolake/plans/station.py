"""Jobs over the wide archive export: profile, ranges, insights and summary documents.

The analysis jobs read the export by header names (CSV, header spelling
configurable); the single-operator jobs read the landed ``station_export``
table.  Both feed the same operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.operators import cleaning, profile
from meteolake.plans.sql import CLEAN_STATION_CTE, export_date, mean, number_text
from meteolake.session import read_table, work_dir
from meteolake.sources import store
from meteolake.sources.csv import read_export_csv


def station_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_station(read_table(spark, base_dir, "station_export"))


def clean_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised export rows."""
    return station_rows(spark, base_dir)


CLEAN_STATION_SQL = f"WITH {CLEAN_STATION_CTE} SELECT * FROM station_clean"


def export_to_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows in the daily schema, appended to a year-partitioned daily store."""
    rows = cleaning.export_to_daily(station_rows(spark, base_dir))
    path = work_dir(spark, "export-daily-store")
    store.append_daily_store(rows, path)
    return store.read_written(spark, path, rows.schema).select(*rows.columns)


EXPORT_TO_DAILY_SQL = f"""
WITH {CLEAN_STATION_CTE},
d AS (SELECT DISTINCT station_id, date, min_temp, max_temp, avg_temp,
             CAST(NULL AS DOUBLE) AS humidity, CAST(NULL AS DOUBLE) AS wind_speed, total_precip
      FROM station_clean WHERE date IS NOT NULL)
SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day
FROM d
"""


def month_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily max, min and mean temperature per station and month of year."""
    return profile.month_profile(station_rows(spark, base_dir))


_PROFILE_CTE = f"""{CLEAN_STATION_CTE},
prof AS (
  SELECT station_id, month, strftime(make_date(2000, month, 1), '%b') AS month_name,
         {mean('max_temp')} AS max_temp, {mean('min_temp')} AS min_temp, {mean('avg_temp')} AS avg_temp
  FROM station_clean WHERE month IS NOT NULL GROUP BY station_id, month
)"""

MONTH_PROFILE_SQL = f"WITH {_PROFILE_CTE} SELECT * FROM prof ORDER BY station_id, month"


def _r1(x: str) -> str:
    return f"(round_even({x} * 1e1, 0) / 1e1 + 0e0)"


def month_profile_rounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The month-of-year profile rounded to one decimal, halves to even."""
    return profile.month_profile_rounded(profile.month_profile(station_rows(spark, base_dir)))


MONTH_PROFILE_ROUNDED_SQL = f"""
WITH {_PROFILE_CTE}
SELECT station_id, month, month_name, {_r1('max_temp')} AS max_temp, {_r1('min_temp')} AS min_temp,
       {_r1('avg_temp')} AS avg_temp
FROM prof ORDER BY station_id, month
"""


def monthly_temp_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily maximum minus mean daily minimum per station and month of year."""
    return profile.monthly_temp_range(profile.month_profile(station_rows(spark, base_dir)))


MONTHLY_TEMP_RANGE_SQL = f"""
WITH {_PROFILE_CTE} SELECT station_id, month, month_name, max_temp - min_temp AS temp_range FROM prof
"""


def monthly_temp_range_rounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range of the rounded mean maximum and mean minimum."""
    p = profile.month_profile_rounded(profile.month_profile(station_rows(spark, base_dir)))
    return profile.monthly_temp_range_rounded(p)


MONTHLY_TEMP_RANGE_ROUNDED_SQL = f"""
WITH {_PROFILE_CTE}
SELECT station_id, month, month_name, {_r1('max_temp')} - {_r1('min_temp')} AS temp_range FROM prof
"""


def temperature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-weighted mean temperature and the extremes per station."""
    return profile.temperature_summary(station_rows(spark, base_dir))


_SUMMARY_CTE = f"""
summ AS (SELECT station_id, {mean('avg_temp')} AS avg_temp, max(max_temp) AS max_temp,
                min(min_temp) AS min_temp, count(*) AS rows
         FROM station_clean GROUP BY station_id)"""

TEMPERATURE_SUMMARY_SQL = f"WITH {CLEAN_STATION_CTE}, {_SUMMARY_CTE} SELECT * FROM summ"


def extreme_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hottest and coldest month of year per station."""
    return profile.extreme_months(profile.month_profile(station_rows(spark, base_dir)))


_EXTREME_MONTHS_CTE = """
em AS (SELECT station_id, arg_max(month_name, (avg_temp, -month)) AS hottest_month,
              arg_min(month_name, (avg_temp, month)) AS coldest_month
       FROM prof GROUP BY station_id)"""

EXTREME_MONTHS_SQL = f"WITH {_PROFILE_CTE}, {_EXTREME_MONTHS_CTE} SELECT * FROM em"


def insight_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five insight sentences per station."""
    rows = station_rows(spark, base_dir)
    return profile.insight_sentences(profile.temperature_summary(rows),
                                     profile.extreme_months(profile.month_profile(rows)))


def _fmt(x: str) -> str:
    return f"printf('%.1f', {_r1(x)})"


INSIGHT_SENTENCES_SQL = f"""
WITH {_PROFILE_CTE}, {_EXTREME_MONTHS_CTE}, {_SUMMARY_CTE},
j AS (SELECT s.*, em.hottest_month, em.coldest_month FROM summ s LEFT JOIN em USING (station_id))
SELECT station_id, 'average_temperature' AS insight, 'Average temperature: ' || {_fmt('avg_temp')} || '°C' AS text FROM j
UNION ALL SELECT station_id, 'hottest_month', 'Hottest month: ' || hottest_month FROM j
UNION ALL SELECT station_id, 'coldest_month', 'Coldest month: ' || coldest_month FROM j
UNION ALL SELECT station_id, 'highest_temperature', 'Highest temperature recorded: ' || {_fmt('max_temp')} || '°C' FROM j
UNION ALL SELECT station_id, 'lowest_temperature', 'Lowest temperature recorded: ' || {_fmt('min_temp')} || '°C' FROM j
"""


def precipitation_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly precipitation totals, wet days and largest daily amount per station."""
    return profile.precipitation_patterns(read_table(spark, base_dir, "station_export"))


PRECIPITATION_PATTERNS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM station_export),
p AS (SELECT climate_id AS station_id, {export_date('date_time')} AS date,
             {number_text('total_precip_mm')} AS total_precip FROM d)
SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(total_precip) AS days_measured,
       CAST(sum(CAST(round_even(total_precip * 1e4, 0) AS BIGINT)) AS DOUBLE) / 1e4 AS total_precip,
       count(*) FILTER (WHERE total_precip >= 1) AS wet_days, max(total_precip) AS max_daily
FROM p WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- analysis jobs

@dataclass
class StationAnalysis:
    """Outputs of the station-export analysis job."""

    profile: DataFrame        # month-of-year means with the temperature range
    record_counts: DataFrame  # rows before and after cleaning
    insights: DataFrame       # sentences per station


def station_month_analysis_job(spark: SparkSession, export_csv: str,
                               headers: dict | None = None) -> StationAnalysis:
    """Clean an export read by header names; report month means, ranges and insights."""
    raw = read_export_csv(spark, export_csv, headers)
    rows = cleaning.clean_station(raw)
    prof = profile.month_profile(rows)
    ranged = (prof.withColumn("temp_range", F.col("max_temp") - F.col("min_temp"))
              .orderBy("station_id", "month"))
    counts = (raw.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw").alias("stage"), "rows")
              .unionByName(rows.agg(F.count(F.lit(1)).alias("rows"))
                           .select(F.lit("clean").alias("stage"), "rows")))
    insights = profile.insight_sentences(profile.temperature_summary(rows), profile.extreme_months(prof))
    return StationAnalysis(ranged, counts, insights)


STATION_MONTH_ANALYSIS_SQL = f"""
WITH {_PROFILE_CTE}
SELECT *, max_temp - min_temp AS temp_range FROM prof ORDER BY station_id, month
"""

SUMMARY_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("chart_data", T.StructType([
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("min_temp", T.ArrayType(T.DoubleType())),
        T.StructField("max_temp", T.ArrayType(T.DoubleType())),
        T.StructField("mean_temp", T.ArrayType(T.DoubleType())),
    ])),
    T.StructField("insights", T.StructType([
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
        T.StructField("min_temp", T.DoubleType()),
        T.StructField("hottest_month", T.StringType()),
        T.StructField("coldest_month", T.StringType()),
    ])),
])


def summary_documents_from_rows(rows: DataFrame) -> DataFrame:
    """One summary document per station from cleaned export rows."""
    prof = profile.month_profile(rows)
    return profile.summary_documents(prof, profile.temperature_summary(rows), profile.extreme_months(prof))


def write_summary_documents(docs: DataFrame, path: str) -> None:
    """Write one JSON document per station, replacing only those stations' documents."""
    (docs.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", False)
     .partitionBy("station_id")
     .json(path))


def read_summary_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the written documents back, one row per station."""
    return spark.read.schema(SUMMARY_DOCUMENT_SCHEMA).json(path).select(
        *[f.name for f in SUMMARY_DOCUMENT_SCHEMA.fields])


def station_json_summary_job(spark: SparkSession, export_csv: str, out_path: str,
                             headers: dict | None = None) -> DataFrame:
    """Clean an export read by header names, write one document per station, read them back."""
    rows = cleaning.clean_station(read_export_csv(spark, export_csv, headers))
    write_summary_documents(summary_documents_from_rows(rows), out_path)
    return read_summary_documents(spark, out_path)


def degree_day_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported heating and cooling degree days against values recomputed from the mean temperature."""
    return profile.degree_day_check(read_table(spark, base_dir, "station_export"), base=18.0)


def _tot(x: str) -> str:
    return f"sum(round_even(({x}) * 1e4, 0)) / 1e4"


DEGREE_DAY_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM station_export),
p AS (SELECT climate_id AS station_id, {export_date('date_time')} AS date, {number_text('mean_temp_c')} AS t,
             {number_text('heat_deg_days_c')} AS hx, {number_text('cool_deg_days_c')} AS cx FROM d),
q AS (SELECT *, greatest(18e0 - t, 0e0) AS hc, greatest(t - 18e0, 0e0) AS cc FROM p
      WHERE date IS NOT NULL AND t IS NOT NULL)
SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS days,
       {_tot('hx')} AS export_heating, {_tot('hc')} AS computed_heating,
       {_tot('cx')} AS export_cooling, {_tot('cc')} AS computed_cooling,
       count(*) FILTER (WHERE hx IS NULL OR abs(hx - hc) > 0.05 OR cx IS NULL OR abs(cx - cc) > 0.05)
         AS mismatched_days
FROM q GROUP BY 1, 2, 3
"""
