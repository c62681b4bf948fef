"""Jobs over the observation topic (messages landed with the Kafka columns).

The single-operator jobs read the landed messages as a batch and apply the
same operators a live stream runs; windowed jobs keep only the windows an
append-mode stream would have emitted after one trigger over the same
input.  The store, sink and upsert jobs run real Structured Streaming
queries over the landed files, with checkpoints below the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.plans.sql import MEASURES, iso_date, mean
from meteolake.session import read_table, spread_for_parallelism, table_path, work_dir
from meteolake.sources import store
from meteolake.sources.topic import decode_messages, encode_messages, publish_landed, read_landed_topic
from meteolake.streaming import observations as obs
from meteolake.streaming import repair, sinks
from meteolake.streaming.reconcile import reconcile_windows

TOPIC_TABLE = "observation_messages"
TOPIC_NAME = "station-observations"


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_for_parallelism(read_table(spark, base_dir, TOPIC_TABLE))


def message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed topic as a stream, read from the first file on.

    The topic may be one file or a folder of parts.  File splits are kept as
    they are; only where they are fewer than the cores is every micro-batch
    dealt out before the JSON decode, at the price of one shuffle of the raw
    messages.
    """
    # A stream takes a folder or a pattern, not the path of a single file.
    path = f"{table_path(base_dir, TOPIC_TABLE)[:-1]}[t]"
    src = read_landed_topic(spark, path, streaming=True)
    cores = spark.sparkContext.defaultParallelism
    few = read_table(spark, base_dir, TOPIC_TABLE).rdd.getNumPartitions() < cores
    return src.repartition(cores) if few else src


def deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.observations(messages(spark, base_dir))


# --------------------------------------------------------------- decoding

def topic_subscribe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded messages, one row per message, repeats included."""
    return decode_messages(messages(spark, base_dir))


_TYPES_NUM = "('DOUBLE', 'BIGINT', 'UBIGINT')"


def _field_num(m: str) -> str:
    return (f"CASE WHEN json_type(obj, '$.{m}') IN {_TYPES_NUM} "
            f"AND NOT isnan(CAST(json_extract(obj, '$.{m}') AS DOUBLE)) "
            f"THEN CAST(json_extract(obj, '$.{m}') AS DOUBLE) END")


def _field_str(f: str) -> str:
    return f"CASE WHEN json_type(obj, '$.{f}') = 'VARCHAR' THEN json_extract_string(obj, '$.{f}') END"


DECODED_CTE = f"""
m AS (SELECT topic, "partition", "offset", "timestamp" AS event_time, value, try(decode(value)) AS txt
      FROM observation_messages),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj FROM m),
decoded AS (
  SELECT topic, "partition", "offset", event_time, {_field_str('station_id')} AS station_id,
         {_field_str('date')} AS date, {', '.join(f'{_field_num(m)} AS {m}' for m in MEASURES)}
  FROM j
),
sclean AS (
  SELECT station_id, {iso_date('date')} AS date, {', '.join(MEASURES)}, event_time
  FROM decoded
  WHERE {iso_date('date')} IS NOT NULL AND {' AND '.join(f'{m} IS NOT NULL' for m in MEASURES)}
),
sdedup AS (SELECT DISTINCT * FROM sclean),
cutoff AS (SELECT epoch_us(max(event_time)) - 600000000 AS c FROM sclean)"""

TOPIC_SUBSCRIBE_SQL = f"""
WITH {DECODED_CTE}
SELECT topic, "partition" AS partition, "offset" AS offset, event_time, station_id, date, {', '.join(MEASURES)}
FROM decoded
"""


def stream_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded messages that pass the daily cleaning rules, with calendar parts."""
    return obs.clean_messages(decode_messages(messages(spark, base_dir)))


_CAL = ("CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, "
        "CAST(day(date) AS INTEGER) AS day")

STREAM_CLEAN_SQL = f"WITH {DECODED_CTE} SELECT *, {_CAL} FROM sclean"


def stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean messages with repeated observations removed."""
    return deduped(spark, base_dir)


STREAM_DEDUP_SQL = f"WITH {DECODED_CTE} SELECT *, {_CAL} FROM sdedup"


def message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that stream cleaning drops, with the reason, written to a quarantine folder of their own.

    The clean stream itself is what ``stream_clean`` and the streaming jobs produce.
    """
    out = work_dir(spark, "message-quarantine")
    obs.quarantined_messages(messages(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _missing(f: str) -> str:
    return f"(json_type(obj, '$.{f}') IS NULL OR json_type(obj, '$.{f}') = 'NULL')"


def _bad_num(m: str) -> str:
    return (f"(json_type(obj, '$.{m}') NOT IN {_TYPES_NUM} "
            f"OR isnan(CAST(json_extract(obj, '$.{m}') AS DOUBLE)))")


MESSAGE_QUARANTINE_SQL = f"""
WITH {DECODED_CTE},
u AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM j),
r AS (
  SELECT topic, "partition" AS partition, "offset" AS offset, event_time,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN obj IS NULL THEN 'not_json'
              WHEN {' OR '.join(_missing(f) for f in ['date', *MEASURES])} THEN 'missing_field'
              WHEN {' OR '.join(_bad_num(m) for m in MEASURES)} THEN 'bad_number'
              WHEN {iso_date(_field_str('date'))} IS NULL THEN 'bad_date'
         END AS reason
  FROM u
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def late_message_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: messages arriving more than 10 minutes behind their partition's latest time."""
    return obs.late_message_audit(messages(spark, base_dir), delay_seconds=600)


LATE_MESSAGE_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM observation_messages),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m),
l AS (SELECT try(decode(key)) AS station_id,
             (epoch_us(prior) - epoch_us("timestamp")) / 1e6 AS lateness FROM w)
SELECT station_id, count(*) AS messages, count(*) FILTER (WHERE lateness > 600) AS late_messages,
       max(lateness) FILTER (WHERE lateness > 600) AS max_lateness_seconds
FROM l GROUP BY station_id
"""


# --------------------------------------------------------------- windows

def _finished(windows: DataFrame) -> DataFrame:
    """Write the windows once and keep the finished ones, so that the topic is parsed a single time."""
    return obs.finished_windows(store.stored(windows, "windows"))


def sliding_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished 10-minute windows sliding by 5 minutes over all stations."""
    return _finished(obs.window_metrics(deduped(spark, base_dir), with_latest=True))


def station_sliding_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished sliding windows per station."""
    return _finished(obs.window_metrics(deduped(spark, base_dir), by=("station_id",), with_latest=True))


def tumbling_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished 10-minute tumbling windows per station, with row counts."""
    return _finished(obs.window_metrics(deduped(spark, base_dir), "10 minutes", None, by=("station_id",),
                                        with_rows=True, with_latest=True))


def approx_window_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median daily-report temperature per station and finished tumbling window."""
    return _finished(obs.window_medians(deduped(spark, base_dir), with_latest=True))


_US5 = 300000000


def _windows_sql(by: str, size_us: int, slide_us: int, rows: bool, final: str | None = None) -> str:
    """Window metrics over the deduplicated observations.

    Each row is placed in its ``size / slide`` epoch-aligned windows.  By
    default only finished windows are kept (end at or before the cut-off);
    ``final`` replaces the closing SELECT over the grouped windows ``g``.
    """
    k = size_us // slide_us
    key = f"{by}, " if by else ""
    metrics = (f"min(min_temp) AS min_temperature, max(max_temp) AS max_temperature, "
               f"{mean('avg_temp')} AS avg_temperature, {mean('humidity')} AS avg_humidity, "
               f"{mean('wind_speed')} AS avg_wind_speed")
    if rows:
        metrics += ", count(*) AS rows"
    final = final or (
        f"SELECT {key}{{'start': w_start, 'end': w_end}} AS window, min_temperature, max_temperature, "
        f"avg_temperature, avg_humidity, avg_wind_speed{', rows' if rows else ''} "
        f"FROM g WHERE w_end_us <= (SELECT c FROM cutoff)")
    return f"""
WITH {DECODED_CTE},
e AS (SELECT *, epoch_us(event_time) AS us FROM sdedup),
x AS (SELECT e.*, (us // {slide_us}) * {slide_us} - k * {slide_us} AS ws
      FROM e, range(0, {k}) t(k)),
g AS (SELECT {key}make_timestamp(ws) AS w_start, make_timestamp(ws + {size_us}) AS w_end,
             ws + {size_us} AS w_end_us, {metrics}
      FROM x GROUP BY {key}ws)
{final}
"""


SLIDING_METRICS_SQL = _windows_sql("", 2 * _US5, _US5, False)
STATION_SLIDING_METRICS_SQL = _windows_sql("station_id", 2 * _US5, _US5, False)
TUMBLING_METRICS_SQL = _windows_sql("station_id", 2 * _US5, 2 * _US5, True)


# --------------------------------------------------------------- streaming jobs

def stream_window_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming job into a Parquet folder and read the stored windows back."""
    out = work_dir(spark, "window-store")
    src = message_stream(spark, base_dir)
    sinks.store_windows(src, f"{out}/data", f"{out}/checkpoint")
    return store.read_written(spark, f"{out}/data", sinks.sliding_window_stream(src).schema)


STREAM_WINDOW_STORE_SQL = SLIDING_METRICS_SQL


def stream_batch_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored stream windows against the same windows computed in batch with no cut-off."""
    stored = stream_window_store(spark, base_dir)
    batch = obs.window_metrics(deduped(spark, base_dir), "10 minutes", "5 minutes")
    return reconcile_windows(stored, batch)


STREAM_BATCH_RECONCILE_SQL = _windows_sql("", 2 * _US5, _US5, False, """
SELECT {'start': w_start, 'end': w_end} AS window,
       CASE WHEN w_end_us <= (SELECT c FROM cutoff) THEN avg_temperature END AS stream_avg_temperature,
       avg_temperature AS batch_avg_temperature,
       CASE WHEN w_end_us <= (SELECT c FROM cutoff) THEN 0e0 END AS delta,
       CASE WHEN w_end_us <= (SELECT c FROM cutoff) THEN 'match' ELSE 'batch_only' END AS status
FROM g""")


def stream_store_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the windows of the observations that came in time, then bring in the late ones."""
    out = work_dir(spark, "repaired-windows")
    found = repair.observations_by_lateness(messages(spark, base_dir))
    found.write.parquet(f"{out}/observations")
    found = store.read_written(spark, f"{out}/observations", found.schema)
    repair.store_timely_windows(found, f"{out}/windows")
    repair.repair_windows(found, f"{out}/windows")
    return repair.read_windows(spark, f"{out}/windows")


STREAM_STORE_REPAIR_SQL = f"""
WITH {DECODED_CTE},
l AS (SELECT topic, "partition", "offset", coalesce(epoch_us(max("timestamp") OVER (
        PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        - epoch_us("timestamp") > 600000000, false) AS late
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM observation_messages)),
o AS (SELECT station_id, date, {', '.join(MEASURES)}, event_time, bool_and(late) AS late
      FROM decoded JOIN l USING (topic, "partition", "offset")
      WHERE {iso_date('date')} IS NOT NULL AND {' AND '.join(f'{m} IS NOT NULL' for m in MEASURES)} GROUP BY ALL),
x AS (SELECT o.*, (epoch_us(event_time) // {_US5}) * {_US5} - k * {_US5} AS ws FROM o, range(0, 2) t(k))
SELECT {{'start': make_timestamp(ws), 'end': make_timestamp(ws + {2 * _US5})}} AS window,
       min(min_temp) AS min_temperature, max(max_temp) AS max_temperature, {mean('avg_temp')} AS avg_temperature,
       {mean('humidity')} AS avg_humidity, {mean('wind_speed')} AS avg_wind_speed,
       count(*) FILTER (WHERE late) AS late_observations,
       {mean('CASE WHEN NOT late THEN avg_temp END')} AS previous_avg_temperature
FROM x WHERE ws + {2 * _US5} <= (SELECT c FROM cutoff) GROUP BY ws
"""


def stream_database_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the windows stream into a table tagged with micro-batch ids; read it back."""
    out = work_dir(spark, "window-table")
    sinks.database_sink(message_stream(spark, base_dir), f"{out}/checkpoint", table_path=f"{out}/table")
    return sinks.read_batch_table(spark, f"{out}/table")


def stream_daily_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the latest-report upsert stream and read the daily table back."""
    out = work_dir(spark, "daily-latest")
    sinks.daily_latest_sink(message_stream(spark, base_dir), f"{out}/table", f"{out}/checkpoint")
    return sinks.read_daily_latest(spark, f"{out}/table")


STREAM_DAILY_LATEST_SQL = f"""
WITH {DECODED_CTE}
SELECT station_id, date, {', '.join(MEASURES)}, event_time AS reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, date
                               ORDER BY event_time DESC, {', '.join(m + ' DESC' for m in MEASURES)}) AS rn
  FROM sdedup WHERE station_id IS NOT NULL
) WHERE rn = 1
"""


# --------------------------------------------------------------- publishing

def topic_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every raw daily row as a keyless JSON message and publish it to a landed topic."""
    rows = read_table(spark, base_dir, "daily_readings").select("station_id", "date", *MEASURES)
    encoded = encode_messages(rows)
    out = work_dir(spark, "published-topic")
    publish_landed(encoded, out, TOPIC_NAME)
    return spark.read.parquet(out).select("key", "value")


