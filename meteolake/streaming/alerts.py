"""Early warnings: readings of the stream that break a station's temperature record for the month.

The records come from the daily history, as they stood before the day of the reading.  Every micro-batch writes the
alerts that it finds into a partition of its own, so a batch that runs again after a failure replaces what it wrote.
Highest, lowest and earliest values can be combined in any order, and that is how the partitions are read: the table
is up to date after every batch, and neither restarts nor late or repeated messages change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.sources.store import read_written
from meteolake.sources.topic import decode_messages
from meteolake.streaming.observations import clean_messages
from meteolake.streaming.sinks import run_available

ALERT_KEY = ["station_id", "date", "record"]
ALERT_DDL = ("station_id string, date date, record string, standing double, highest double, lowest double, "
             "first_time timestamp, batch_id long")


def standing_records(history: DataFrame) -> DataFrame:
    """Highest ``max_temp`` and lowest ``min_temp`` per station and month of any year, with the days that they stand for.

    There is a row for every day that set a new record.  It holds the records after its ``date``; they stand for days
    from then on up to ``until``, the next such day in that month of year (NULL: for good).
    """
    days = history.where(F.col("station_id").isNotNull()).groupBy(
        "station_id", F.month("date").alias("month"), "date").agg(F.max("max_temp").alias("high"),
                                                                  F.min("min_temp").alias("low"))
    so_far = Window.partitionBy("station_id", "month").orderBy("date")
    running = days.select("station_id", "month", "date", F.max("high").over(so_far).alias("high"),
                          F.min("low").over(so_far).alias("low"))
    records = F.struct("high", "low")
    changed = running.withColumn("_new", ~records.eqNullSafe(F.lag(records).over(so_far))).where("_new").drop("_new")
    return changed.withColumn("until", F.lead("date").over(so_far))


def broken_records(readings: DataFrame, records: DataFrame) -> DataFrame:
    """One row per station, day and record ('high' or 'low') that a reading breaks; equalling is not breaking.

    Readings are first reduced to the temperatures of each station and day, each with its earliest time.  They are
    read once.  Both they and the records may be many, so neither is sent whole to every machine.
    """
    both = F.inline(F.array(F.struct(F.lit("high").alias("record"), F.col("max_temp").alias("value")),
                            F.struct(F.lit("low").alias("record"), F.col("min_temp").alias("value"))))
    values = readings.select("station_id", "date", "event_time", both).groupBy(*ALERT_KEY, "value").agg(
        F.min("event_time").alias("first_time"))
    r = records.select(F.col("station_id").alias("_station"), "month", F.col("date").alias("_since"), "until", "high",
                       "low")
    before = ((F.col("station_id") == F.col("_station")) & (F.month("date") == F.col("month"))
              & (F.col("date") > F.col("_since")) & (F.col("until").isNull() | (F.col("date") <= F.col("until"))))
    is_high = F.col("record") == "high"
    compared = values.join(r.hint("merge"), before).withColumn("standing", F.when(is_high, F.col("high")).otherwise(
        F.col("low")))
    breaks = F.when(is_high, F.col("value") > F.col("standing")).otherwise(F.col("value") < F.col("standing"))
    return compared.where(breaks).groupBy(*ALERT_KEY).agg(
        F.max("standing").alias("standing"), F.max("value").alias("highest"), F.min("value").alias("lowest"),
        F.min("first_time").alias("first_time"))


def record_alert_sink(messages_stream: DataFrame, records: DataFrame, table_path: str, checkpoint_path: str) -> None:
    """Compare all available messages with the standing records and keep the alert table up to date."""
    readings = clean_messages(decode_messages(messages_stream)).where(F.col("station_id").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        (broken_records(batch, records).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(table_path))

    run_available(readings.writeStream.foreachBatch(write), checkpoint_path)


def read_record_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts found so far, one row per station, day and record."""
    found = read_written(spark, table_path, ALERT_DDL).groupBy(*ALERT_KEY).agg(
        F.max("standing").alias("standing"), F.max("highest").alias("highest"), F.min("lowest").alias("lowest"),
        F.min("first_time").alias("first_time"))
    value = F.when(F.col("record") == "high", F.col("highest")).otherwise(F.col("lowest"))
    return found.select(*ALERT_KEY, "standing", value.alias("value"), "first_time")
