"""Jobs over the daily readings table: cleaning, period metrics, trends, patterns.

Every job reads ``daily_readings`` (and ``stations`` where named) from the
given folder, cleans the rows once with :func:`clean_daily` and applies one
operator.  Result SQL texts restate each result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import cleaning, metrics, patterns, trends
from meteolake.plans.sql import CLEAN_DAILY_CTE, MEASURES, iso_date, mean
from meteolake.session import read_table, work_dir
from meteolake.sources import store
from meteolake.sources.schemas import DAILY_RAW_COLUMNS

_M = ", ".join(MEASURES)


def daily_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_readings").select(*DAILY_RAW_COLUMNS)


def daily_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_daily(daily_raw(spark, base_dir))


# ------------------------------------------------------------------ cleaning

def clean_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned daily rows with calendar parts."""
    return daily_clean(spark, base_dir)


CLEAN_DAILY_SQL = f"WITH {CLEAN_DAILY_CTE} SELECT * FROM clean"


def rejected_daily_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the daily rows into a clean table and a quarantine table, and return the quarantine.

    Both tables are written below the shared checkpoint folder, so the
    quarantine is kept apart from the clean rows.
    """
    raw = daily_raw(spark, base_dir)
    out = work_dir(spark, "daily-split")
    cleaning.clean_daily(raw).write.mode("overwrite").parquet(f"{out}/clean")
    cleaning.rejected_daily_rows(raw).write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


REJECTED_DAILY_ROWS_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN {iso_date('date')} IS NULL THEN 'bad_date'
                 WHEN {' OR '.join(f'{m} IS NULL OR isnan({m})' for m in MEASURES)} THEN 'missing_value'
            END AS reason
  FROM daily_readings
), d AS (
  SELECT station_id, date, {_M}, 'duplicate' AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, date, {_M}) AS rn FROM t WHERE reason IS NULL)
  WHERE rn > 1
)
SELECT station_id, date, {_M}, reason FROM t WHERE reason IS NOT NULL
UNION ALL SELECT * FROM d
"""


def record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts before and after cleaning."""
    raw = daily_raw(spark, base_dir)
    return cleaning.record_counts(raw, cleaning.clean_daily(raw))


RECORD_COUNTS_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT 'raw' AS stage, count(*) AS rows FROM daily_readings
UNION ALL SELECT 'clean', count(*) FROM clean
"""


def data_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness of the raw daily rows per station."""
    return cleaning.data_completeness(daily_raw(spark, base_dir))


DATA_COMPLETENESS_SQL = f"""
WITH d AS (SELECT *, {iso_date('date')} AS pdate FROM daily_readings),
s AS (
  SELECT station_id, count(*) AS rows,
         {', '.join(f'count(*) FILTER (WHERE {m} IS NULL OR isnan({m})) AS missing_{m}' for m in MEASURES)},
         count(*) FILTER (WHERE pdate IS NULL) AS bad_dates,
         min(pdate) AS first_date, max(pdate) AS last_date
  FROM d GROUP BY station_id
),
dr AS (SELECT DISTINCT station_id, date, {_M}, pdate FROM d),
ds AS (SELECT station_id, count(*) AS n FROM dr GROUP BY station_id),
pd AS (SELECT station_id, pdate, count(*) AS n FROM dr WHERE pdate IS NOT NULL GROUP BY station_id, pdate),
dd AS (SELECT station_id, count(*) AS days_present, count(*) FILTER (WHERE n >= 2) AS conflict_dates
       FROM pd GROUP BY station_id)
SELECT s.station_id, s.rows, {', '.join(f's.missing_{m}' for m in MEASURES)}, s.bad_dates,
       s.rows - ds.n AS repeated_rows, coalesce(dd.conflict_dates, 0) AS conflict_dates,
       s.first_date, s.last_date, coalesce(dd.days_present, 0) AS days_present,
       CAST(s.last_date - s.first_date + 1 AS BIGINT) AS days_spanned
FROM s LEFT JOIN ds ON s.station_id IS NOT DISTINCT FROM ds.station_id
       LEFT JOIN dd ON s.station_id IS NOT DISTINCT FROM dd.station_id
"""


# ------------------------------------------------------------------ metrics

def overall_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of overall statistics over all clean rows."""
    return metrics.overall_metrics(daily_clean(spark, base_dir))


OVERALL_METRICS_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT min(min_temp) AS overall_min_temp, max(max_temp) AS overall_max_temp, {mean('avg_temp')} AS overall_avg_temp,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity, {mean('humidity')} AS avg_humidity,
       min(wind_speed) AS min_wind_speed, max(wind_speed) AS max_wind_speed, {mean('wind_speed')} AS avg_wind_speed
FROM clean
"""

_PERIOD = (f"min(min_temp) AS min_temp, max(max_temp) AS max_temp, {mean('avg_temp')} AS avg_temp, "
           f"{mean('humidity')} AS avg_humidity, {mean('wind_speed')} AS avg_wind_speed")


def monthly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period metrics per station, year and month."""
    return metrics.monthly_metrics(daily_clean(spark, base_dir))


MONTHLY_METRICS_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT station_id, year, month, {_PERIOD}, count(*) AS days_count
FROM clean GROUP BY station_id, year, month ORDER BY station_id NULLS FIRST, year, month
"""


def yearly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period metrics per station and year."""
    return metrics.yearly_metrics(daily_clean(spark, base_dir))


YEARLY_METRICS_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT station_id, year, {_PERIOD}, count(*) AS days_count
FROM clean GROUP BY station_id, year ORDER BY station_id NULLS FIRST, year
"""


def regional_monthly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period metrics per registry region, year and month."""
    stations = read_table(spark, base_dir, "stations")
    return metrics.regional_monthly_metrics(daily_clean(spark, base_dir), stations)


REGIONAL_MONTHLY_METRICS_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT s.region, c.year, c.month,
       min(c.min_temp) AS min_temp, max(c.max_temp) AS max_temp, {mean('c.avg_temp')} AS avg_temp,
       {mean('c.humidity')} AS avg_humidity, {mean('c.wind_speed')} AS avg_wind_speed,
       count(DISTINCT c.station_id) AS stations, count(*) AS days_count
FROM clean c JOIN stations s ON c.station_id = s.station_id
GROUP BY s.region, c.year, c.month
"""


def temperature_variation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest one-day range and monthly spread per station, year and month."""
    return metrics.temperature_variation(daily_clean(spark, base_dir))


TEMPERATURE_VARIATION_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT station_id, year, month, max(max_temp - min_temp) AS max_daily_range,
       max(max_temp) - min(min_temp) AS spread
FROM clean GROUP BY station_id, year, month
"""


def wind_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of clean rows per 5 km/h wind bin per station."""
    return metrics.wind_distribution(daily_clean(spark, base_dir), width=5.0)


WIND_DISTRIBUTION_SQL = f"""
WITH {CLEAN_DAILY_CTE},
b AS (SELECT station_id, CAST(floor(wind_speed / 5e0) * 5e0 AS DOUBLE) AS bin_start, count(*) AS rows
      FROM clean GROUP BY 1, 2)
SELECT station_id, bin_start, rows, rows / sum(rows) OVER (PARTITION BY station_id) AS share FROM b
"""


def seasonal_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per meteorological season per station and season year."""
    return metrics.seasonal_comparison(daily_clean(spark, base_dir))


SEASONAL_COMPARISON_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT station_id, CAST(year + CASE WHEN month = 12 THEN 1 ELSE 0 END AS INTEGER) AS season_year,
       {mean('CASE WHEN month IN (12, 1, 2) THEN avg_temp END')} AS djf,
       {mean('CASE WHEN month IN (3, 4, 5) THEN avg_temp END')} AS mam,
       {mean('CASE WHEN month IN (6, 7, 8) THEN avg_temp END')} AS jja,
       {mean('CASE WHEN month IN (9, 10, 11) THEN avg_temp END')} AS son
FROM clean GROUP BY 1, 2
"""


def approx_month_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of daily mean temperature."""
    return metrics.approx_month_quantiles(daily_clean(spark, base_dir))


def month_profile_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Means of all five measures per station and month of year."""
    return metrics.month_profile_all(daily_clean(spark, base_dir))


MONTH_PROFILE_ALL_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT station_id, month, strftime(make_date(2000, month, 1), '%b') AS month_name,
       {', '.join(f"{mean(m)} AS {m}" for m in MEASURES)}
FROM clean GROUP BY station_id, month ORDER BY station_id NULLS FIRST, month
"""


def mean_monthly_wind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean of monthly mean wind beside the row-weighted mean."""
    return metrics.mean_monthly_wind(daily_clean(spark, base_dir))


MEAN_MONTHLY_WIND_SQL = f"""
WITH {CLEAN_DAILY_CTE},
m AS (SELECT station_id, year, month, sum(CAST(round_even(wind_speed * 1e4, 0) AS BIGINT)) AS s, count(*) AS n
      FROM clean GROUP BY 1, 2, 3)
SELECT station_id, year, CAST(count(*) AS INTEGER) AS months,
       avg(CAST(s AS DOUBLE) / 1e4 / n) AS mean_monthly_wind,
       CAST(sum(s) AS DOUBLE) / 1e4 / sum(n) AS avg_wind_speed
FROM m GROUP BY 1, 2
"""


def date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last clean date as text, and the row count, per station."""
    return metrics.date_coverage(daily_clean(spark, base_dir))


DATE_COVERAGE_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT station_id, strftime(min(date), '%Y-%m-%d') AS first_date, strftime(max(date), '%Y-%m-%d') AS last_date,
       count(*) AS rows
FROM clean GROUP BY station_id
"""


def station_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days with clean data inside and outside each registry station's open period."""
    stations = read_table(spark, base_dir, "stations")
    return metrics.station_coverage(daily_clean(spark, base_dir), stations)


STATION_COVERAGE_SQL = f"""
WITH {CLEAN_DAILY_CTE},
latest AS (SELECT max(date) AS d FROM clean),
days AS (SELECT DISTINCT station_id, date FROM clean WHERE station_id IS NOT NULL),
r AS (SELECT s.*, coalesce(s.last_date, latest.d) AS period_end FROM stations s, latest),
agg AS (
  SELECT r.station_id, count(*) AS n,
         count(*) FILTER (WHERE days.date >= r.first_date AND days.date <= r.period_end) AS inside
  FROM days JOIN r ON days.station_id = r.station_id GROUP BY r.station_id
)
SELECT r.station_id, r.station_name, r.region, coalesce(agg.n, 0) AS days_with_data,
       CASE WHEN r.first_date IS NOT NULL THEN CAST(r.period_end - r.first_date + 1 AS BIGINT) END AS open_days,
       CASE WHEN r.first_date IS NOT NULL THEN coalesce(agg.inside, 0) END AS days_in_period,
       CASE WHEN r.first_date IS NOT NULL THEN coalesce(agg.n, 0) - coalesce(agg.inside, 0) END AS outside_days,
       CASE WHEN r.first_date IS NOT NULL
            THEN coalesce(agg.inside, 0) / CAST(r.period_end - r.first_date + 1 AS BIGINT) END AS coverage
FROM r LEFT JOIN agg ON r.station_id = agg.station_id
"""


# ------------------------------------------------------------------ trends

def daily_temp_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day change of the daily mean within each station and year."""
    return trends.daily_temp_change(daily_clean(spark, base_dir))


DAILY_TEMP_CHANGE_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT *, avg_temp - lag(avg_temp) OVER (PARTITION BY station_id, year ORDER BY date, {_M}) AS temp_change
FROM clean
"""


def hottest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five hottest clean rows per station."""
    return trends.hottest_days(daily_clean(spark, base_dir), k=5)


HOTTEST_DAYS_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT station_id, CAST(rank AS INTEGER) AS rank, date, {_M} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY max_temp DESC, date, {_M}) AS rank FROM clean
) WHERE rank <= 5
"""


def coldest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five coldest clean rows per station."""
    return trends.coldest_days(daily_clean(spark, base_dir), k=5)


COLDEST_DAYS_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT station_id, CAST(rank AS INTEGER) AS rank, date, {_M} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY min_temp ASC, date, {_M}) AS rank FROM clean
) WHERE rank <= 5
"""


def extreme_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warmest and coolest year per station."""
    return trends.extreme_years(metrics.yearly_metrics(daily_clean(spark, base_dir)))


_YEARLY_CTE = f"""{CLEAN_DAILY_CTE},
y AS (SELECT station_id, year, {mean('avg_temp')} AS avg_temp FROM clean GROUP BY station_id, year)"""

EXTREME_YEARS_SQL = f"""
WITH {_YEARLY_CTE}
SELECT station_id,
       arg_max(year, (round(avg_temp, 6), -year)) AS warmest_year,
       arg_max(avg_temp, (round(avg_temp, 6), -year)) AS warmest_avg_temp,
       arg_min(year, (round(avg_temp, 6), year)) AS coolest_year,
       arg_min(avg_temp, (round(avg_temp, 6), year)) AS coolest_avg_temp
FROM y GROUP BY station_id
"""


def yearly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-to-last-year change of the yearly mean per station."""
    return trends.yearly_trend(metrics.yearly_metrics(daily_clean(spark, base_dir)), min_years=2)


YEARLY_TREND_SQL = f"""
WITH {_YEARLY_CTE},
t AS (SELECT station_id, min(year) AS first_year, max(year) AS last_year,
             round(arg_max(avg_temp, year) - arg_min(avg_temp, year), 6) AS change
      FROM y GROUP BY station_id HAVING count(*) >= 2)
SELECT station_id, first_year, last_year, change,
       CASE WHEN change > 0 THEN 'increased' WHEN change < 0 THEN 'decreased' ELSE 'stable' END AS trend,
       abs(change) AS magnitude
FROM t
"""


def seasonal_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-to-last-month change of temperature and humidity per station and year."""
    return trends.seasonal_change(daily_clean(spark, base_dir))


SEASONAL_CHANGE_SQL = f"""
WITH {CLEAN_DAILY_CTE},
m AS (SELECT station_id, year, month, {mean('avg_temp')} AS t, {mean('humidity')} AS h
      FROM clean GROUP BY 1, 2, 3),
g AS (SELECT station_id, year, min(month) AS first_month, max(month) AS last_month,
             arg_max(t, month) - arg_min(t, month) AS temp_change,
             arg_max(h, month) - arg_min(h, month) AS humidity_change
      FROM m GROUP BY 1, 2)
SELECT *, temp_change > 0 AS warming, humidity_change < 0 AS drying FROM g
"""


# ------------------------------------------------------------------ patterns

def temperature_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows three or more sample deviations from their month-of-year mean."""
    return patterns.temperature_anomalies(daily_clean(spark, base_dir), z=3.0)


TEMPERATURE_ANOMALIES_SQL = f"""
WITH {CLEAN_DAILY_CTE},
s AS (SELECT station_id, month, {mean('avg_temp')} AS month_mean, stddev_samp(avg_temp) AS month_sd
      FROM clean GROUP BY station_id, month)
SELECT c.station_id, c.date, {', '.join('c.' + m for m in MEASURES)}, s.month_mean, s.month_sd,
       (c.avg_temp - s.month_mean) / s.month_sd AS z_score
FROM clean c JOIN s ON c.station_id IS NOT DISTINCT FROM s.station_id AND c.month = s.month
WHERE s.month_sd > 0 AND abs(c.avg_temp - s.month_mean) >= 3 * s.month_sd
"""


def extreme_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of three or more consecutive days at or above 25 degrees maximum."""
    return patterns.extreme_events(daily_clean(spark, base_dir), "max_temp", 25.0, True, 3)


EXTREME_EVENTS_SQL = f"""
WITH {CLEAN_DAILY_CTE},
d AS (SELECT station_id, date, max(max_temp) AS v FROM clean GROUP BY 1, 2 HAVING max(max_temp) >= 25),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS grp FROM d)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days, max(v) AS peak
FROM r GROUP BY station_id, grp HAVING count(*) >= 3
"""


# ------------------------------------------------------------------ store

def partitioned_store(spark: SparkSession, base_dir: str, start: str = "2019-06-01",
                      end: str = "2020-05-31") -> DataFrame:
    """Write clean rows to a year-partitioned store and read back a date range."""
    path = work_dir(spark, "daily-store")
    clean = daily_clean(spark, base_dir)
    store.write_daily_store(clean, path)
    return store.read_daily_range(spark, path, start, end, schema=clean.schema)


PARTITIONED_STORE_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT * FROM clean WHERE date BETWEEN DATE '2019-06-01' AND DATE '2020-05-31'
"""


# ------------------------------------------------------------------ added analytics

def degree_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly heating and cooling degree days (base 18 degrees) per station."""
    return patterns.degree_days(daily_clean(spark, base_dir), base=18.0)


DEGREE_DAYS_SQL = f"""
WITH {CLEAN_DAILY_CTE},
d AS (SELECT station_id, date, {mean('avg_temp')} AS t FROM clean GROUP BY station_id, date)
SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS days, sum(greatest(18e0 - t, 0e0)) AS heating_degree_days,
       sum(greatest(t - 18e0, 0e0)) AS cooling_degree_days
FROM d GROUP BY 1, 2, 3
"""


def station_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps of seven or more days without clean data between reporting days, per station."""
    return patterns.station_outages(daily_clean(spark, base_dir), min_days=7)


STATION_OUTAGES_SQL = f"""
WITH {CLEAN_DAILY_CTE},
d AS (SELECT DISTINCT station_id, date FROM clean),
g AS (SELECT station_id, lag(date) OVER (PARTITION BY station_id ORDER BY date) + 1 AS start_date,
             date - 1 AS end_date FROM d)
SELECT station_id, CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date,
       CAST(end_date - start_date + 1 AS INTEGER) AS days
FROM g WHERE start_date IS NOT NULL AND end_date - start_date + 1 >= 7
"""


def spike_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose mean temperature jumps more than 10 degrees past both neighbours."""
    return patterns.spike_readings(daily_clean(spark, base_dir), threshold=10.0)


SPIKE_READINGS_SQL = f"""
WITH {CLEAN_DAILY_CTE},
d AS (SELECT station_id, date, {mean('avg_temp')} AS value, CAST(date - DATE '1970-01-01' AS INTEGER) AS di
      FROM clean GROUP BY station_id, date),
n AS (SELECT *, max(value) OVER (PARTITION BY station_id ORDER BY di RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
                  AS prev_value,
               max(value) OVER (PARTITION BY station_id ORDER BY di RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)
                  AS next_value
      FROM d)
SELECT station_id, date, value, prev_value, next_value, value - (prev_value + next_value) / 2e0 AS jump
FROM n
WHERE (value - prev_value > 10 AND value - next_value > 10) OR (prev_value - value > 10 AND next_value - value > 10)
"""


def swapped_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows whose minimum temperature exceeds their maximum."""
    return patterns.swapped_min_max(daily_clean(spark, base_dir))


SWAPPED_MIN_MAX_SQL = f"""
WITH {CLEAN_DAILY_CTE}
SELECT station_id, date, {_M}, min_temp - max_temp AS excess FROM clean WHERE min_temp > max_temp
"""


def frost_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frost days and the last spring and first autumn frost per station and year."""
    return patterns.frost_season(daily_clean(spark, base_dir), threshold=0.0)


FROST_SEASON_SQL = f"""
WITH {CLEAN_DAILY_CTE},
d AS (SELECT station_id, date, min(min_temp) AS low FROM clean GROUP BY station_id, date)
SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(*) FILTER (WHERE low < 0) AS frost_days,
       max(date) FILTER (WHERE low < 0 AND month(date) <= 6) AS last_spring_frost,
       min(date) FILTER (WHERE low < 0 AND month(date) > 6) AS first_autumn_frost
FROM d GROUP BY 1, 2
"""
