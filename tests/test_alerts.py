"""Record alerts: a stream that is stopped and started again finds what one run finds."""

from __future__ import annotations

import datetime as dt
import json

from meteolake.sources.schemas import TOPIC_SCHEMA
from meteolake.sources.topic import read_landed_topic
from meteolake.streaming.alerts import broken_records, read_record_alerts, record_alert_sink, standing_records


def messages(spark, readings, first_offset):
    """Topic rows for (station, day, min_temp, max_temp, minute) readings."""
    rows = []
    for n, (station, day, low, high, minute) in enumerate(readings):
        value = {"station_id": station, "date": day, "min_temp": low, "max_temp": high, "avg_temp": (low + high) / 2,
                 "humidity": 50.0, "wind_speed": 5.0}
        rows.append((None, json.dumps(value).encode(), "t", 0, first_offset + n, dt.datetime(2024, 7, 5, 12, minute), 0))
    return spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1)


def test_restarts_and_repeats_change_nothing(spark, tmp_path):
    history = spark.createDataFrame(
        [("A", dt.date(2020, 7, 1), 10.0, 30.0), ("A", dt.date(2024, 7, 4), 8.0, 35.0), ("A", dt.date(2024, 7, 6), 1.0, 50.0),
         ("A", dt.date(2023, 6, 1), -9.0, 60.0), ("B", dt.date(2024, 7, 5), 5.0, 20.0)],
        "station_id string, date date, min_temp double, max_temp double")
    standing_records(history).write.parquet(f"{tmp_path}/records")
    records = spark.read.parquet(f"{tmp_path}/records")
    first = [("A", "2024-07-05", 9.0, 35.0, 10), ("A", "2024-07-05", 7.0, 36.0, 20), ("B", "2024-07-05", -50.0, 50.0, 1),
             ("A", "2024-07-04", 8.0, 31.0, 30), ("C", "2024-07-05", 0.0, 50.0, 1)]
    second = [("A", "2024-07-05", 9.0, 37.0, 15), ("A", "2024-07-05", 7.0, 36.0, 20), ("A", "2024-07-05", 7.5, 30.0, 5)]

    def run(name: str) -> list[tuple]:
        stream = read_landed_topic(spark, f"{tmp_path}/topic", streaming=True)
        record_alert_sink(stream, records, f"{tmp_path}/{name}", f"{tmp_path}/{name}-checkpoint")
        return sorted(tuple(r) for r in read_record_alerts(spark, f"{tmp_path}/{name}").collect())

    messages(spark, first, 0).write.parquet(f"{tmp_path}/topic")
    july_5, july_4 = dt.date(2024, 7, 5), dt.date(2024, 7, 4)
    early = [("A", july_4, "high", 30.0, 31.0, dt.datetime(2024, 7, 5, 12, 30)),
             ("A", july_4, "low", 10.0, 8.0, dt.datetime(2024, 7, 5, 12, 30)),
             ("A", july_5, "high", 35.0, 36.0, dt.datetime(2024, 7, 5, 12, 20)),
             ("A", july_5, "low", 8.0, 7.0, dt.datetime(2024, 7, 5, 12, 20))]
    assert run("stopped") == early
    assert run("stopped") == early  # nothing new has landed
    messages(spark, second, 10).write.mode("append").parquet(f"{tmp_path}/topic")
    late = [*early[:2], ("A", july_5, "high", 35.0, 37.0, dt.datetime(2024, 7, 5, 12, 15)),
            ("A", july_5, "low", 8.0, 7.0, dt.datetime(2024, 7, 5, 12, 5))]
    assert run("stopped") == late
    assert run("at-once") == late


def test_only_days_that_set_a_record_are_kept(spark):
    days = [("2020-07-01", 10.0, 30.0), ("2020-07-02", 10.0, 29.0), ("2021-07-01", 9.0, 30.0), ("2021-07-02", 12.0, 20.0),
            ("2022-07-03", 11.0, 31.0)]
    history = spark.createDataFrame([("A", dt.date.fromisoformat(d), low, high) for d, low, high in days],
                                    "station_id string, date date, min_temp double, max_temp double")
    found = standing_records(history).select("date", "high", "low", "until").orderBy("date").collect()
    first, second, third = dt.date(2020, 7, 1), dt.date(2021, 7, 1), dt.date(2022, 7, 3)
    assert [tuple(r) for r in found] == [(first, 30.0, 10.0, second), (second, 30.0, 9.0, third), (third, 31.0, 9.0, None)]


def test_readings_are_read_once_and_never_broadcast(spark, tmp_path):
    temperatures = "station_id string, date date, min_temp double, max_temp double"
    noon = dt.datetime(2024, 7, 5, 12)
    spark.createDataFrame([("A", dt.date(2024, 7, 5), 1.0, 40.0, noon)], f"{temperatures}, event_time timestamp").write.parquet(
        f"{tmp_path}/readings")
    standing_records(spark.createDataFrame([("A", dt.date(2020, 7, 1), 10.0, 30.0)], temperatures)).write.parquet(
        f"{tmp_path}/records")
    found = broken_records(spark.read.parquet(f"{tmp_path}/readings"), spark.read.parquet(f"{tmp_path}/records"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("FileScan") == 2
    assert {r.record: r.standing for r in found.collect()} == {"high": 30.0, "low": 10.0}
