"""Days that a daily-data service was asked for but never delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import parse_iso_date
from meteolake.sources.api import response_readings


def query_parameter(url: Column, name: str) -> Column:
    """The first value of a query parameter of an address; the empty text if it has none."""
    return F.regexp_extract(url, rf"^[^?#]*\?(?:[^#]*?&)?{name}=([^&#]*)", 1)


def requested_ranges(responses: DataFrame) -> DataFrame:
    """What was asked for: station_id, start_date, end_date, and how often and with what outcome.

    Days after the latest request of the table are left out, as no service could deliver them yet.  Equal ranges of a
    station come as one row: ``requests`` counts them and ``last`` describes the latest.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.max("requested_at")) / 86400).cast("int"))
    asked = responses.select(
        "station_id", *[parse_iso_date(query_parameter(F.col("request_url"), side)).alias(f"{side}_date")
                        for side in ("start", "end")],
        F.struct("requested_at", "response_id", "http_status").alias("response")).where("start_date <= end_date")
    due = asked.withColumn("end_date", F.least("end_date", responses.select(utc_day).scalar()))
    return due.where("start_date <= end_date").groupBy("station_id", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("requests"), F.max("response").alias("last"))


def refetch_plan(responses: DataFrame) -> DataFrame:
    """Runs of consecutive days that were asked for and never delivered, per station.

    Returns station_id, start_date, end_date, days, requests (how many responses asked for a day of the run) and
    last_status, the status of the latest of them.  Windows only ever hold the distinct days of one station.
    """
    ranges = requested_ranges(responses)
    delivered = response_readings(responses).select("station_id", "date").distinct()
    missing = ranges.withColumn("date", F.explode(F.sequence("start_date", "end_date"))).join(
        delivered, ["station_id", "date"], "left_anti")
    by_date = Window.partitionBy("station_id").orderBy("date")
    runs = missing.select("station_id", "date").distinct().withColumn(
        "run", F.date_sub("date", F.row_number().over(by_date)))
    # A range may reach into a run with many days, but its requests count once for that run.
    touched = missing.join(runs, ["station_id", "date"]).groupBy("station_id", "run", "start_date", "end_date").agg(
        F.min("date").alias("first"), F.max("date").alias("final"), F.any_value("requests").alias("requests"),
        F.any_value("last").alias("last"))
    return touched.groupBy("station_id", "run").agg(
        F.min("first").alias("start_date"), F.max("final").alias("end_date"), F.sum("requests").alias("requests"),
        F.max("last").alias("last")).select(
        "station_id", "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("days"), "requests",
        F.col("last.http_status").alias("last_status"))
