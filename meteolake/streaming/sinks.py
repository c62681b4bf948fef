"""Streaming jobs and their sinks.

All of them run with ``trigger(availableNow=True)``: they process what is
available, stop, and resume from their checkpoint on the next run.  The
checkpoint always lives apart from the data it protects.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions import MEASURES
from meteolake.sources import store
from meteolake.streaming.observations import observations, window_metrics

WINDOW_TYPE = T.StructType([T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())])
BATCH_TABLE_SCHEMA = T.StructType(
    [T.StructField("window", WINDOW_TYPE)]
    + [T.StructField(c, T.DoubleType()) for c in
       ("min_temperature", "max_temperature", "avg_temperature", "avg_humidity", "avg_wind_speed")]
    + [T.StructField("batch_id", T.LongType())])
DAILY_LATEST_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES] + [T.StructField("reported_at", T.TimestampType())])
DAILY_LATEST_KEY = ["station_id", "date"]
DAILY_LATEST_ORDER = ["reported_at", *MEASURES]


def run_available(writer, checkpoint_path: str) -> None:
    """Run a stream over what is available; a failure raises instead of being swallowed."""
    query = writer.option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def sliding_window_stream(messages_stream: DataFrame, size: str = "10 minutes",
                          slide: str = "5 minutes", by=()) -> DataFrame:
    """Decode, clean, watermark, drop repeats and aggregate into event-time windows."""
    return window_metrics(observations(messages_stream), size, slide, by)


def store_windows(messages_stream: DataFrame, data_path: str, checkpoint_path: str,
                  size: str = "10 minutes", slide: str = "5 minutes") -> None:
    """Append finished sliding windows to a Parquet folder, exactly once.

    The file sink records every committed micro-batch in its own log, so a
    restart from the checkpoint neither loses nor repeats windows.  Open
    windows are held back until the watermark passes their end.
    """
    metrics = sliding_window_stream(messages_stream, size, slide)
    run_available(metrics.writeStream.outputMode("append").format("parquet").option("path", data_path), checkpoint_path)


def write_batch_table(batch: DataFrame, batch_id: int, path: str | None = None,
                      jdbc_url: str | None = None, table: str | None = None,
                      jdbc_properties: dict | None = None) -> None:
    """Write one micro-batch of windows tagged with its batch id.

    To a JDBC table (append; a replayed batch shows up under the same
    batch id), or to a table folder partitioned by batch id, where a replay
    replaces its own partition.
    """
    tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if jdbc_url:
        flat = tagged.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                             *[c for c in tagged.columns if c != "window"])
        flat.write.jdbc(jdbc_url, table, mode="append", properties=jdbc_properties or {})
    else:
        (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))


def database_sink(messages_stream: DataFrame, checkpoint_path: str, table_path: str | None = None,
                  jdbc_url: str | None = None, table: str | None = None,
                  jdbc_properties: dict | None = None) -> None:
    """Append each micro-batch's finished windows to a table, tagged with the batch id."""
    metrics = sliding_window_stream(messages_stream)

    def write(batch, batch_id):
        write_batch_table(batch, batch_id, table_path, jdbc_url, table, jdbc_properties)

    run_available(metrics.writeStream.outputMode("append").foreachBatch(write), checkpoint_path)


def read_batch_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The windows written by :func:`database_sink`, one row per window and batch id."""
    df = store.read_written(spark, table_path, BATCH_TABLE_SCHEMA)
    return df.select(*BATCH_TABLE_SCHEMA.fieldNames()).dropDuplicates(["window", "batch_id"])


def latest_daily_reports(obs: DataFrame) -> DataFrame:
    """Observations with a station id, as daily rows stamped with their report time."""
    return obs.where(F.col("station_id").isNotNull()).select(
        "station_id", "date", *MEASURES, F.col("event_time").alias("reported_at"))


def daily_latest_sink(messages_stream: DataFrame, table_path: str, checkpoint_path: str) -> None:
    """Upsert each station's latest running daily report into a table keyed by station and date.

    Every micro-batch is merged into the table (partitioned by date): for
    each key the report with the greatest time wins, ties broken by the
    measures.  The merge stages its result under the stream and micro-batch, so a
    replay after a failure re-applies it and a restart leaves no duplicate
    keys.
    """
    reports = latest_daily_reports(observations(messages_stream))
    stream_name = hashlib.sha256(checkpoint_path.encode()).hexdigest()[:12]

    def merge(batch, batch_id):
        batch.persist()  # the merge reads it several times
        store.merge_into_store(batch.sparkSession, batch, table_path, DAILY_LATEST_KEY, DAILY_LATEST_ORDER, "date",
                               batch_id=f"{stream_name}-{batch_id}")
        batch.unpersist()

    run_available(reports.writeStream.outputMode("append").foreachBatch(merge), checkpoint_path)


def read_daily_latest(spark: SparkSession, table_path: str) -> DataFrame:
    return store.read_written(spark, table_path, DAILY_LATEST_SCHEMA).select(*DAILY_LATEST_SCHEMA.fieldNames())
