"""Jobs that bring several sources together or judge the climate: history, bulletin, gaps, gusts and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import bulletin, cleaning, heat_waves, history, metrics, neighbours, patterns, trends
from meteolake.plans.daily import EXTREME_YEARS_SQL, YEARLY_TREND_SQL, daily_clean
from meteolake.plans.forecast import SERIES_CTE, stored_series
from meteolake.plans.landed import API_PAYLOAD_INGEST_SQL
from meteolake.plans.sql import CLEAN_DAILY_CTE, MEASURES, export_date, mean, number_text, total
from meteolake.plans.station import EXPORT_TO_DAILY_SQL, PRECIPITATION_PATTERNS_SQL, station_rows
from meteolake.plans.stream import DECODED_CTE, message_stream
from meteolake.session import read_table, work_dir
from meteolake.sources import store
from meteolake.sources.api import api_daily
from meteolake.streaming import alerts


def daily_history_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the daily files, the service responses and the export into one history, written by year."""
    merged = history.merge_daily_sources({
        "daily": daily_clean(spark, base_dir),
        "api": api_daily(read_table(spark, base_dir, "api_responses")),
        "export": cleaning.export_to_daily(station_rows(spark, base_dir)),
    }).withColumn("year", F.year("date"))
    path = work_dir(spark, "daily-history")
    store.write_daily_store(merged, path)
    return store.read_written(spark, path, merged.schema).select(*[c for c in merged.columns if c != "year"])


_HISTORY_FIELDS = (*MEASURES, "total_precip")


def _source_days(name: str, rank: int, sql: str, columns) -> str:
    values = ", ".join(f"{mean(m) if m in columns else 'CAST(NULL AS DOUBLE)'} AS {m}" for m in _HISTORY_FIELDS)
    return (f"SELECT station_id, date, {rank} AS rank, '{name}' AS source, {values} FROM ({sql}) "
            f"WHERE station_id IS NOT NULL GROUP BY station_id, date")


DAILY_HISTORY_BUILD_SQL = f"""
WITH s AS ({_source_days('daily', 0, f'WITH {CLEAN_DAILY_CTE} SELECT * FROM clean', MEASURES)}
           UNION ALL {_source_days('api', 1, API_PAYLOAD_INGEST_SQL, MEASURES)}
           UNION ALL {_source_days('export', 2, EXPORT_TO_DAILY_SQL, _HISTORY_FIELDS)})
SELECT station_id, date, {', '.join(f'arg_min({m}, rank) FILTER (WHERE {m} IS NOT NULL) AS {m}' for m in _HISTORY_FIELDS)},
       list(source ORDER BY rank) AS sources,
       CASE WHEN count(avg_temp) > 1 THEN round(max(avg_temp) - min(avg_temp), 6) END AS avg_temp_spread
FROM s GROUP BY station_id, date
"""


def monthly_climate_bulletin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station's months against their normals, with their rank among all years."""
    return bulletin.monthly_climate_bulletin(read_table(spark, base_dir, "station_export"))


MONTHLY_CLIMATE_BULLETIN_SQL = f"""
WITH d AS (SELECT station_id, year, month, date, {mean('avg_temp')} AS t FROM ({EXPORT_TO_DAILY_SQL}) GROUP BY ALL),
m AS (SELECT station_id, year, month, count(*) AS days, avg(t) AS avg_temp FROM d GROUP BY ALL),
p AS (SELECT m.*, total_precip FROM m LEFT JOIN ({PRECIPITATION_PATTERNS_SQL}) USING (station_id, year, month)),
n AS (SELECT station_id, month, avg(avg_temp) AS normal_temp, avg(total_precip) AS normal_precip FROM p GROUP BY ALL)
SELECT p.station_id, year, p.month, days, avg_temp, normal_temp, round(avg_temp - normal_temp, 6) AS temp_departure,
       CAST(1 + (SELECT count(*) FROM p o WHERE o.station_id = p.station_id AND o.month = p.month
                 AND round(o.avg_temp, 6) > round(p.avg_temp, 6)) AS INTEGER) AS warm_rank,
       total_precip, normal_precip,
       CASE WHEN normal_precip <> 0 THEN 100 * total_precip / normal_precip END AS precip_percent
FROM p JOIN n ON p.station_id = n.station_id AND p.month = n.month
"""


def gust_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest gust of every station and month, with bounds of gusts too weak to be measured."""
    return bulletin.gust_extremes(read_table(spark, base_dir, "station_export"))


_SPEED, _PLAIN = "spd_of_max_gust_kmh", "[0-9]+(\\.[0-9]+)?"
GUST_EXTREMES_SQL = f"""
WITH g AS (
  SELECT climate_id AS station_id, {export_date('date_time')} AS date,
         CASE WHEN regexp_full_match({_SPEED}, '{_PLAIN}') THEN CAST({_SPEED} AS DOUBLE) END AS speed,
         CASE WHEN regexp_full_match({_SPEED}, '<{_PLAIN}') THEN CAST(substr({_SPEED}, 2) AS DOUBLE) END AS bound,
         CASE WHEN regexp_full_match(dir_of_max_gust_10s_deg, '{_PLAIN}')
              THEN CAST(dir_of_max_gust_10s_deg AS DOUBLE) * 10 END AS direction
  FROM station_export),
r AS (SELECT *, year(date) AS y, month(date) AS m, row_number() OVER (
        PARTITION BY station_id, year(date), month(date)
        ORDER BY speed DESC NULLS LAST, date, direction NULLS LAST) AS n, max(bound) OVER (
        PARTITION BY station_id, year(date), month(date)) AS highest_bound
      FROM g WHERE date IS NOT NULL)
SELECT station_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, speed AS max_gust,
       CASE WHEN speed IS NOT NULL THEN date END AS gust_date,
       CASE WHEN speed IS NOT NULL THEN direction END AS direction_deg,
       CASE WHEN speed IS NULL OR highest_bound > speed THEN highest_bound END AS gust_below
FROM r WHERE n = 1
"""


def snow_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snowfall and snow on the ground per station and month."""
    return bulletin.snow_summary(read_table(spark, base_dir, "station_export"))


SNOW_SUMMARY_SQL = f"""
WITH d AS (SELECT climate_id AS station_id, {export_date('date_time')} AS date,
                  max({number_text('total_snow_cm')}) AS snow, max({number_text('snow_on_grnd_cm')}) AS depth
           FROM station_export GROUP BY ALL)
SELECT station_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(snow) AS days_measured, {total('snow')} AS total_snow, count(*) FILTER (WHERE snow > 0) AS snow_days,
       max(snow) AS max_daily_snow, max(depth) AS max_depth, count(*) FILTER (WHERE depth > 0) AS cover_days
FROM d WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""


def regional_heat_waves(spark: SparkSession, base_dir: str, max_km: float = 200.0) -> DataFrame:
    """Hot spells of stations less than ``max_km`` apart, joined into regional heat waves."""
    spells = patterns.extreme_events(daily_clean(spark, base_dir), "max_temp", threshold=25.0, min_days=3)
    return heat_waves.regional_heat_waves(spells, read_table(spark, base_dir, "stations"), max_km)


def fill_missing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimates for the days that stations missed, from the anomalies of stations within 500 km."""
    return neighbours.fill_missing_days(stored_series(spark, base_dir), read_table(spark, base_dir, "stations"),
                                        max_km=500.0)


FILL_MISSING_DAYS_SQL = f"""
WITH {SERIES_CTE},
k AS (SELECT s.* FROM series s JOIN stations USING (station_id)),
a AS (SELECT k.station_id, date, value - month_mean AS anomaly
      FROM k JOIN mm ON k.station_id = mm.station_id AND month(date) = mm.month),
near AS (
  SELECT x.station_id, y.station_id AS other, 2 * 6371 * asin(sqrt(
           pow(sin(radians(y.latitude - x.latitude) / 2), 2) + cos(radians(x.latitude)) * cos(radians(y.latitude))
           * pow(sin(radians(y.longitude - x.longitude) / 2), 2))) AS km
  FROM stations x, stations y WHERE x.station_id <> y.station_id),
spans AS (SELECT station_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
          FROM k GROUP BY station_id),
gaps AS (SELECT * FROM spans ANTI JOIN k USING (station_id, date)),
e AS (SELECT g.station_id, g.date, count(*) AS neighbours,
             sum(anomaly * (1 - km / 500)) / sum(1 - km / 500) AS anomaly
      FROM gaps g JOIN near n ON g.station_id = n.station_id AND km < 500
      JOIN a ON a.station_id = n.other AND a.date = g.date GROUP BY ALL)
SELECT g.station_id, g.date, coalesce(neighbours, 0) AS neighbours,
       coalesce(month_mean, series_mean) + anomaly AS estimate
FROM gaps g LEFT JOIN e USING (station_id, date) JOIN smry USING (station_id)
LEFT JOIN mm ON g.station_id = mm.station_id AND month(g.date) = mm.month
"""


def robust_yearly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median change per year of every station, and whether it is more than chance."""
    return trends.robust_yearly_trend(metrics.monthly_metrics(daily_clean(spark, base_dir)))


def yearly_insight_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change from the first to the last year, and the warmest and coolest year, in sentences."""
    yearly = metrics.yearly_metrics(daily_clean(spark, base_dir))
    return trends.yearly_insight_sentences(trends.yearly_trend(yearly), trends.extreme_years(yearly))


def _two(x: str) -> str:
    return f"printf('%.2f', round_even(round({x}, 6) * 100, 0) / 100 + 0.0)"


YEARLY_INSIGHT_SENTENCES_SQL = f"""
WITH e AS ({EXTREME_YEARS_SQL})
SELECT station_id, 'temperature_trend' AS insight,
       CASE trend WHEN 'stable' THEN 'Temperature has remained stable between ' || first_year || ' and ' || last_year
       ELSE 'Temperature has ' || trend || ' by ' || {_two('magnitude')} || '°C from ' || first_year || ' to ' || last_year
       END AS text FROM ({YEARLY_TREND_SQL})
UNION ALL SELECT station_id, 'warmest_year',
       'The warmest year was ' || warmest_year || ' with an average temperature of ' || {_two('warmest_avg_temp')} || '°C' FROM e
UNION ALL SELECT station_id, 'coolest_year',
       'The coolest year was ' || coolest_year || ' with an average temperature of ' || {_two('coolest_avg_temp')} || '°C' FROM e
"""


def live_record_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watch the message stream for readings that break a station's temperature record for the month."""
    out = work_dir(spark, "record-alerts")
    alerts.standing_records(daily_clean(spark, base_dir)).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    alerts.record_alert_sink(message_stream(spark, base_dir), records, f"{out}/alerts", f"{out}/checkpoint")
    stations = read_table(spark, base_dir, "stations").select("station_id", "station_name", "region")
    return alerts.read_record_alerts(spark, f"{out}/alerts").join(stations, "station_id", "left")


def _broken(record: str, best: str, field: str, sign: str) -> str:
    return f"""
SELECT s.station_id, s.date, '{record}' AS record, any_value(h.standing) AS standing, {best}(s.{field}) AS value,
       min(event_time) AS first_time
FROM sclean s JOIN LATERAL (SELECT {best}({field}) AS standing FROM clean c WHERE c.station_id = s.station_id
                            AND c.month = month(s.date) AND c.date < s.date) h ON s.{field} {sign} h.standing
GROUP BY s.station_id, s.date"""


LIVE_RECORD_ALERTS_SQL = f"""
WITH {DECODED_CTE}, {CLEAN_DAILY_CTE},
b AS ({_broken('high', 'max', 'max_temp', '>')} UNION ALL {_broken('low', 'min', 'min_temp', '<')})
SELECT b.*, station_name, region FROM b LEFT JOIN stations USING (station_id)
"""
