"""The observation topic: encode rows as messages, decode messages into rows.

Messages carry the Kafka columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  The same
decoder serves a live Kafka subscription, a stream over landed files and a
batch read of landed files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions import MEASURES, parse_iso_date
from meteolake.sources.schemas import TOPIC_SCHEMA
from meteolake.sources.store import read_written

# station_id and date are read as VARIANT so that only real JSON strings are
# accepted; measures are read as DOUBLE, which leaves quoted numbers NULL.
PAYLOAD_DDL = "station_id variant, date variant, " + ", ".join(f"{m} double" for m in MEASURES)
# Every field as VARIANT, to tell absent, JSON null and wrongly typed fields apart.
PAYLOAD_VARIANT_DDL = "station_id variant, date variant, " + ", ".join(f"{m} variant" for m in MEASURES)

NUMERIC_VARIANT = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def json_string_field(v: Column) -> Column:
    """The text of a VARIANT field when it holds a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def only_value(text: Column, ddl: str) -> Column:
    """A one-element array with the text parsed as ``ddl``: NULL unless the text holds just one such JSON value.

    Read as a list, a text with anything after its first value does not parse or has more than one element.  Explode
    the result into a column of its own: a Generate node keeps filters on parsed fields above it, where pushing them
    into the scan's projection would split the parse into one per field.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{ddl}>")
    return F.transform(F.array(listed), lambda values: F.when(F.size(values) == 1, F.get(values, F.lit(0))))


def payload_columns(p: Column) -> list[Column]:
    """``station_id``, ``date`` and the five measures from a parsed payload struct.

    A field that is absent, JSON null, quoted where a number belongs, not
    finite, or of another type is NULL; a payload that is not a JSON object
    gives only NULLs.  Field order and unknown fields do not matter.
    """
    cols = [json_string_field(p["station_id"]).alias("station_id"),
            json_string_field(p["date"]).alias("date")]
    for m in MEASURES:
        cols.append(F.when(F.abs(p[m]) < float("inf"), p[m]).alias(m))
    return cols


def decode_messages(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Decode topic rows: one output row per message, repeats included.

    ``event_time`` is the message timestamp; topic, partition and offset are
    copied; the key is not used.  Each payload is parsed exactly once.
    """
    extra = ["value"] if keep_value else []
    text = F.try_validate_utf8(F.col("value").cast("string"))
    payload = F.explode(only_value(text, f"struct<{PAYLOAD_DDL}>"))
    parsed = messages.select("topic", "partition", "offset", F.col("timestamp").alias("event_time"), *extra,
                             payload.alias("_payload"))
    return parsed.select("topic", "partition", "offset", "event_time", *extra,
                         *payload_columns(F.col("_payload")))


def quarantine_reason(value: Column, v: Column) -> Column:
    """Why a message fails stream cleaning, or NULL when it passes.

    ``v`` is the payload parsed with :data:`PAYLOAD_VARIANT_DDL`.  The first
    that applies: ``null_value``, ``not_json``, ``missing_field`` (date or a
    measure absent or JSON null), ``bad_number`` (a measure present but not a
    JSON number, or NaN), ``bad_date`` (not a real yyyy-MM-dd day).  A missing
    station id is no reason.
    """
    fields = ["date", *MEASURES]
    is_object = v.isNotNull() & F.is_valid_utf8(value.cast("string"))
    missing = reduce(lambda a, b: a | b, [v[f].isNull() | F.is_variant_null(v[f]) for f in fields])

    def bad(m):
        t = F.schema_of_variant(v[m])
        return ~t.rlike(NUMERIC_VARIANT) | F.isnan(F.variant_get(v[m], "$", "double"))

    bad_number = reduce(lambda a, b: a | b, [bad(m) for m in MEASURES])
    date_text = json_string_field(v["date"])
    bad_date = parse_iso_date(date_text).isNull()
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(~is_object, F.lit("not_json"))
            .when(missing, F.lit("missing_field"))
            .when(bad_number, F.lit("bad_number"))
            .when(bad_date, F.lit("bad_date")))


def encode_messages(rows: DataFrame, columns=None) -> DataFrame:
    """Each row as one keyless message: ``key`` NULL, ``value`` a UTF-8 JSON object.

    The object holds the row's non-NULL columns under their own names.  JSON has no number for NaN and infinity; they
    are written as the strings "NaN", "Infinity" and "-Infinity", which a reader of numbers takes for NULL.
    """
    columns = list(columns or rows.columns)
    text = F.to_json(F.struct(*columns))
    return rows.select(F.lit(None).cast("binary").alias("key"), text.cast("binary").alias("value"))


def read_landed_topic(spark: SparkSession, folder: str, file_glob: str | None = None,
                      streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files with the Kafka columns.

    ``file_glob`` selects files inside ``folder``.  As a stream, every file is
    read from the start, oldest first, and new files are picked up as they
    land; ``max_files_per_trigger`` caps the files per micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               streaming: bool = True) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write encoded messages to a Kafka topic (needs the Kafka connector)."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())


def publish_landed(messages: DataFrame, folder: str, topic: str) -> None:
    """Append encoded messages to a landed topic folder with the Kafka columns.

    Offsets are assigned per output partition (the partition number is the
    task's) and go on from the highest one in the folder, so every (topic,
    partition, offset) is unique as long as one job publishes at a time; the
    write time is the message timestamp.
    """
    landed = read_written(messages.sparkSession, folder, TOPIC_SCHEMA)
    first = landed.select(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
    numbered = messages.withColumns({
        "topic": F.lit(topic),
        "partition": F.spark_partition_id(),
        "timestamp": F.current_timestamp(),
        "timestampType": F.lit(0),
    })
    numbered = numbered.withColumn("offset", F.monotonically_increasing_id() - (
        F.col("partition").cast("long") * F.lit(1 << 33)) + F.lit(first))
    numbered.select(*[f.name for f in TOPIC_SCHEMA.fields]).write.mode("append").parquet(folder)
