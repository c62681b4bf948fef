"""Input rules at their edges: topic folders, long decimals, odd JSON, dates and numbers.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from meteolake.functions import exact_mean, exact_sum, numeric_text
from meteolake.functions.dates import parse_export_date, parse_iso_date
from meteolake.operators.metrics import station_coverage, wind_distribution
from meteolake.operators.patterns import frost_season
from meteolake.plans import stream
from meteolake.sources import store
from meteolake.sources.api import api_daily
from meteolake.sources.schemas import TOPIC_SCHEMA
from meteolake.sources.topic import decode_messages, encode_messages, publish_landed
from meteolake.streaming.observations import quarantined_messages

GOOD = '{"date":"2024-01-02","min_temp":1,"max_temp":2,"avg_temp":1.5,"humidity":50,"wind_speed":3}'


@pytest.mark.parametrize("job", [stream.stream_window_store, stream.stream_daily_latest])
def test_stream_reads_a_topic_that_is_a_folder_of_parts(spark, sf_tiny, job):
    root = tempfile.mkdtemp(prefix="topic-parts-")
    spark.read.parquet(f"{sf_tiny}/observation_messages.parquet").repartition(3).write.parquet(
        f"{root}/observation_messages.parquet")
    one, parts = job(spark, sf_tiny), job(spark, root)
    assert one.count() == parts.count() > 0
    assert one.exceptAll(parts).isEmpty()


def test_means_and_sums_keep_long_decimals(spark):
    df = spark.createDataFrame([(21.66666667,), (0.00004,), (None,)], "v double")
    mean, total = df.select(exact_mean("v"), exact_sum("v")).first()
    assert mean == pytest.approx(10.833353335, abs=1e-12)
    assert total == pytest.approx(21.66670667, abs=1e-12)
    odd = spark.createDataFrame([(float("inf"),), (1.0,)], "v double")
    assert odd.select(exact_sum("v")).first()[0] == float("inf")
    assert odd.limit(0).select(exact_mean("v")).first()[0] is None


def messages(spark, values):
    rows = [(None, v if isinstance(v, bytes) else v.encode(), "t", 0, n, dt.datetime(2024, 1, 3), 0)
            for n, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_payload_is_one_json_object(spark):
    topic = messages(spark, [GOOD, GOOD + " trailing", GOOD + GOOD, GOOD + "," + GOOD, f"[{GOOD}]",
                             GOOD.replace("1.5", '"Infinity"'), GOOD[:-1].encode() + b',"x":"\xff"}'])
    decoded = [r["avg_temp"] for r in decode_messages(topic).orderBy("offset").collect()]
    assert decoded == [1.5, None, None, None, None, None, None]
    reasons = {r["offset"]: r["reason"] for r in quarantined_messages(topic).collect()}
    assert reasons == {1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "bad_number", 6: "not_json"}


def test_published_messages_are_standard_json(spark):
    rows = spark.createDataFrame([("S", float("nan"), float("inf"), None, 2.5)],
                                 "station_id string, min_temp double, max_temp double, avg_temp double, humidity double")

    def refuse(token):
        raise ValueError(token)

    message = json.loads(encode_messages(rows).first().value.decode(), parse_constant=refuse)
    assert message == {"station_id": "S", "min_temp": "NaN", "max_temp": "Infinity", "humidity": 2.5}


def test_an_array_element_must_itself_be_an_object(spark):
    reading = '{"date": "2024-01-01", "avg_temp": 1.5, "min_temp": "2"}'
    body = json.dumps([reading, 7, None, [json.loads(reading)]])[:-1] + f", {reading.replace('-01-01', '-01-02')}]"
    responses = spark.createDataFrame([(1, "S", dt.datetime(2024, 2, 1), 200, body)],
                                      "response_id long, station_id string, requested_at timestamp, http_status int, body string")
    assert [(r.date, r.avg_temp, r.min_temp) for r in api_daily(responses).collect()] == [(dt.date(2024, 1, 2), 1.5, None)]


def test_huge_wind_speeds_have_bins_of_their_own(spark):
    clean = spark.createDataFrame([("A", v) for v in (1e20, 1e22, 4.9, 5.0, -0.1)], "station_id string, wind_speed double")
    assert sorted(r.bin_start for r in wind_distribution(clean).collect()) == [-5.0, 0.0, 5.0, 1e20, 1e22]


def test_dates_and_numbers_are_written_plainly(spark):
    df = spark.createDataFrame([("2021-01-01",), ("-2021-01-01",), ("+12021-01-01",)], "d string")
    assert [r[0] is not None for r in df.select(parse_iso_date("d")).collect()] == [True, False, False]
    assert [r[0] is not None for r in df.select(parse_export_date("d")).collect()] == [True, False, False]
    numbers = spark.createDataFrame([("-1.5",), ("1.5\n",), ("45F",)], "n string")
    assert [r[0] for r in numbers.select(numeric_text("n")).collect()] == [-1.5, None, None]


def test_a_station_that_opens_after_the_last_reading_has_no_coverage(spark):
    day = dt.date(2024, 1, 1)
    clean = spark.createDataFrame([("a", day)], "station_id string, date date")
    stations = spark.createDataFrame(
        [("a", "A", "r", day, None), ("b", "B", "r", dt.date(2024, 1, 2), None)],
        "station_id string, station_name string, region string, first_date date, last_date date")
    found = {r["station_id"]: r["coverage"] for r in station_coverage(clean, stations).collect()}
    assert found == {"a": 1.0, "b": None}


def test_a_year_without_frost_has_a_row(spark):
    clean = spark.createDataFrame([("a", dt.date(2023, 7, 1), 4.0), ("a", dt.date(2024, 1, 1), -4.0)],
                                  "station_id string, date date, min_temp double")
    assert {r["year"]: r["frost_days"] for r in frost_season(clean, by=("station_id",)).collect()} == {2023: 0, 2024: 1}


def test_a_new_stream_is_not_confused_by_staging_that_another_one_left(spark):
    path = f"{tempfile.mkdtemp(prefix='upsert-')}/table"
    schema = "station_id string, year int, at int"
    spark.createDataFrame([("old", 2020, 1)], schema).write.partitionBy("year").parquet(f"{path}_staging/batch-first-0")
    new = spark.createDataFrame([("new", 2021, 1)], schema)
    store.merge_into_store(spark, new, path, ["station_id"], ["at"], "year", batch_id="second-0")
    assert [r["station_id"] for r in spark.read.parquet(path).collect()] == ["new"]


def test_message_ids_stay_unique_over_two_publishes(spark):
    rows = spark.range(10).select(F.lit("s").alias("station_id"), F.lit("2024-01-01").alias("date"),
                                  *[F.lit(1.0).alias(m) for m in ("min_temp", "max_temp", "avg_temp", "humidity",
                                                                  "wind_speed")])
    folder = f"{tempfile.mkdtemp(prefix='publish-')}/topic"
    for _ in range(2):
        publish_landed(encode_messages(rows), folder, "t")
    assert spark.read.parquet(folder).select("partition", "offset").distinct().count() == 20
