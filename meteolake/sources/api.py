"""Landed responses of a daily-data web service.

A usable response has status 200 and a body that is a JSON array; each
element that is a JSON object with a real ``yyyy-MM-dd`` date is one daily
reading for the response's station.  Everything else is quarantined or
skipped, never guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions import MEASURES, parse_iso_date
from meteolake.sources.store import latest_per_key
from meteolake.sources.topic import json_string_field, only_value

ELEMENT_DDL = "date variant, " + ", ".join(f"{m} double" for m in MEASURES)


def _array(body):
    """The elements of a JSON array, each with its type, or NULL if the body is anything else."""
    return F.get(only_value(body, "array<variant>"), F.lit(0))


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses that give no readings: a status other than 200, or a body that is not a JSON array."""
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("status_"), F.col("http_status").cast("string")))
              .when(_array(F.col("body")).isNull(), F.lit("not_json_array")))
    return responses.withColumn("reason", reason).where(F.col("reason").isNotNull())


def response_readings(responses: DataFrame) -> DataFrame:
    """Every valid array element as a reading, with its response and position.

    A measure that is absent, JSON null, quoted, NaN or not a number is NULL.
    """
    ok = responses.where(F.col("http_status") == 200).select(
        "station_id", "response_id", "requested_at", F.posexplode(_array(F.col("body"))).alias("pos", "elem"))
    is_object = F.schema_of_variant("elem").startswith("OBJECT<")
    objects = ok.where(is_object).select("station_id", "response_id", "requested_at", "pos",
                                         F.from_json(F.to_json("elem"), ELEMENT_DDL).alias("e"))
    e = F.col("e")
    parsed = objects.select(
        "station_id", "response_id", "requested_at", "pos",
        parse_iso_date(json_string_field(e["date"])).alias("date"),
        *[F.when(F.abs(e[m]) < float("inf"), e[m]).alias(m) for m in MEASURES])
    return parsed.where(F.col("date").isNotNull())


def api_daily(responses: DataFrame) -> DataFrame:
    """One reading per station and date: from the latest response, then the greatest id,
    then the last element for that date within the response."""
    readings = response_readings(responses)
    latest = latest_per_key(readings, ["station_id", "date"], ["requested_at", "response_id", "pos"])
    return latest.select("station_id", "date", *MEASURES, "response_id", "requested_at")
