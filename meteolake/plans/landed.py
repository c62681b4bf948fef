"""Jobs over landed web-service responses and published summary documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import profile
from meteolake.operators.refetch import refetch_plan
from meteolake.operators.summary_audit import audit_published_summaries
from meteolake.plans import station
from meteolake.plans.sql import MEASURES, iso_date
from meteolake.session import read_table, work_dir
from meteolake.sources import store
from meteolake.sources.api import api_daily, quarantined_responses
from meteolake.sources.summaries import scan_summary_documents


def api_payload_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest landed responses: quarantine unusable ones, upsert readings into a daily table.

    The daily table is keyed by station and date and partitioned by year;
    the latest response wins on every key.  Returns the table as stored.
    """
    responses = read_table(spark, base_dir, "api_responses")
    out = work_dir(spark, "api-ingest")
    quarantined_responses(responses).write.mode("overwrite").parquet(f"{out}/quarantine")
    daily = api_daily(responses)
    updates = daily.withColumn("year", F.year("date"))
    store.merge_into_store(spark, updates, f"{out}/daily", ["station_id", "date"],
                           ["requested_at", "response_id"], "year")
    return store.read_written(spark, f"{out}/daily", updates.schema).select(*daily.columns)


def _num(m: str) -> str:
    return (f"CASE WHEN json_type(el, '$.{m}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"AND NOT isnan(CAST(json_extract(el, '$.{m}') AS DOUBLE)) "
            f"THEN CAST(json_extract(el, '$.{m}') AS DOUBLE) END")


API_PAYLOAD_INGEST_SQL = f"""
WITH r AS (SELECT * FROM api_responses
           WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT r.station_id, r.response_id, r.requested_at, t.i AS pos,
             json_extract(r.body, '$[' || t.i || ']') AS el
      FROM r, range(CAST(json_array_length(r.body) AS BIGINT)) t(i)),
p AS (SELECT station_id, response_id, requested_at, pos,
             {iso_date("CASE WHEN json_type(el, '$.date') = 'VARCHAR' THEN json_extract_string(el, '$.date') END")}
               AS date,
             {', '.join(f'{_num(m)} AS {m}' for m in MEASURES)}
      FROM e WHERE json_type(el) = 'OBJECT')
SELECT station_id, date, {', '.join(MEASURES)}, response_id, requested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, date
                               ORDER BY requested_at DESC, response_id DESC, pos DESC) AS rn
  FROM p WHERE date IS NOT NULL
) WHERE rn = 1
"""


def api_refetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date ranges that the daily-data service was asked for but never delivered, to be fetched again."""
    return refetch_plan(read_table(spark, base_dir, "api_responses"))


def _asked(side: str) -> str:
    return iso_date(f"regexp_extract(request_url, '[?&]{side}=([^&#]*)', 1)")


API_REFETCH_PLAN_SQL = f"""
WITH asked AS (
  SELECT station_id, response_id, requested_at, http_status, {_asked('start')} AS first_day,
         {_asked('end')} AS last_day FROM api_responses),
days AS (SELECT * EXCLUDE (first_day, last_day),
                CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date FROM asked),
missing AS (SELECT * FROM days ANTI JOIN ({API_PAYLOAD_INGEST_SQL}) USING (station_id, date)
            WHERE date <= (SELECT CAST(max(requested_at) AS DATE) FROM api_responses)),
runs AS (SELECT *, date - CAST(dense_rank() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS run FROM missing)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, CAST(count(DISTINCT date) AS INTEGER) AS days,
       count(DISTINCT response_id) AS requests, arg_max(http_status, (requested_at, response_id)) AS last_status
FROM runs GROUP BY station_id, run
"""


def summary_json_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published summary documents, one row per document and chart position."""
    return scan_summary_documents(read_table(spark, base_dir, "published_summaries"))


def _el(arr: str) -> str:
    return f"json_extract(document, '$.chart_data.{arr}[' || t.i || ']')"


SUMMARY_JSON_SCAN_SQL = f"""
WITH d AS (
  SELECT *, greatest(coalesce(json_array_length(document, '$.chart_data.labels'), 0),
                     coalesce(json_array_length(document, '$.chart_data.min_temp'), 0),
                     coalesce(json_array_length(document, '$.chart_data.max_temp'), 0),
                     coalesce(json_array_length(document, '$.chart_data.mean_temp'), 0)) AS n
  FROM published_summaries
  WHERE json_valid(document) AND json_type(document, '$.chart_data') = 'OBJECT'
)
SELECT summary_id, CAST(t.i + 1 AS INTEGER) AS position, station_id, published_at,
       json_extract_string(document, '$.chart_data.labels[' || t.i || ']') AS label,
       CAST({_el('min_temp')} AS DOUBLE) AS min_temp,
       CAST({_el('max_temp')} AS DOUBLE) AS max_temp,
       CAST({_el('mean_temp')} AS DOUBLE) AS mean_temp,
       json_extract_string(document, '$.insights.hottest_month') AS hottest_month,
       json_extract_string(document, '$.insights.coldest_month') AS coldest_month
FROM d, range(CAST(d.n AS BIGINT)) t(i)
"""


def published_summary_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station's latest published summary against the current figures of the export, month by month."""
    current = profile.month_profile_rounded(station.month_profile(spark, base_dir))
    return audit_published_summaries(read_table(spark, base_dir, "published_summaries"), current)


PUBLISHED_SUMMARY_AUDIT_SQL = f"""
WITH latest AS (
  SELECT station_id, summary_id FROM published_summaries
  WHERE json_valid(document) AND json_type(document, '$.chart_data') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY published_at DESC, summary_id DESC) = 1),
p AS (SELECT s.*, month FROM ({SUMMARY_JSON_SCAN_SQL}) s JOIN latest USING (summary_id)
      JOIN (SELECT m AS month, lower(strftime(make_date(2000, m, 1), '%b')) AS name FROM range(1, 13) t(m)) ON name = lower(label)
      QUALIFY row_number() OVER (PARTITION BY s.station_id, month ORDER BY position) = 1),
c AS (SELECT * FROM ({station.MONTH_PROFILE_ROUNDED_SQL}))
SELECT station_id, CAST(month AS INTEGER) AS month, latest.summary_id,
       CASE WHEN p.position IS NULL THEN 'current_only' WHEN c.month_name IS NULL THEN 'published_only'
            WHEN (p.min_temp, p.max_temp, p.mean_temp) IS DISTINCT FROM (c.min_temp, c.max_temp, c.avg_temp) THEN 'differs'
            ELSE 'match' END AS status,
       p.mean_temp AS published_mean, c.avg_temp AS current_mean, round(p.mean_temp - c.avg_temp, 6) AS mean_error
FROM p FULL JOIN c USING (station_id, month) LEFT JOIN latest USING (station_id)
"""
