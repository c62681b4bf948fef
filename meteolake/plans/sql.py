"""Building blocks for the result SQL texts (DuckDB dialect).

The texts restate each job's result over the raw input tables with plain
SQL, independent of the DataFrame code.  Means use the same exact form as
the jobs: sums of the values scaled to integers.
"""

MEASURES = ("min_temp", "max_temp", "avg_temp", "humidity", "wind_speed")


def mean(x: str) -> str:
    """Exact mean of a measure expression."""
    return f"(sum(round_even(({x}) * 1e4, 0)) / 1e4 / count({x}))"


def total(x: str) -> str:
    """Exact sum of a measure expression."""
    return f"(sum(round_even(({x}) * 1e4, 0)) / 1e4)"


def iso_date(x: str) -> str:
    """A real calendar day written exactly yyyy-MM-dd, else NULL."""
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def _present(m: str) -> str:
    return f"{m} IS NOT NULL AND NOT isnan({m})"


# Cleaned daily rows: parsed date, complete measures, whole-row repeats once.
CLEAN_DAILY_CTE = f"""
parsed AS (
  SELECT station_id, {iso_date('date')} AS date, min_temp, max_temp, avg_temp, humidity, wind_speed
  FROM daily_readings
),
clean AS (
  SELECT DISTINCT station_id, date, min_temp, max_temp, avg_temp, humidity, wind_speed,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day
  FROM parsed
  WHERE date IS NOT NULL AND {' AND '.join(_present(m) for m in MEASURES)}
)"""


def number_text(x: str) -> str:
    """Plain decimal text as a number, else NULL."""
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({x} AS DOUBLE) END"


def export_date(x: str) -> str:
    """Date of an export Date/Time cell in one of the three accepted layouts."""
    return (f"coalesce({iso_date(x)}, "
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
            f"AND try_strptime({x}, '%Y-%m-%d %H:%M') IS NOT NULL THEN {iso_date(f'substr({x}, 1, 10)')} END, "
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y/%m/%d') AS DATE) END)")


# Cleaned export rows.
CLEAN_STATION_CTE = f"""
station AS (
  SELECT climate_id AS station_id, station_name, {export_date('date_time')} AS date,
         {number_text('max_temp_c')} AS max_temp, {number_text('min_temp_c')} AS min_temp,
         {number_text('mean_temp_c')} AS avg_temp, {number_text('total_precip_mm')} AS total_precip
  FROM station_export
),
station_clean AS (
  SELECT station_id, station_name, date,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
         max_temp, min_temp, avg_temp, total_precip
  FROM station
  WHERE max_temp IS NOT NULL AND min_temp IS NOT NULL AND avg_temp IS NOT NULL
)"""
