"""Structured Streaming jobs over landed message files: late data, repeats, restarts.

The messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meteolake.plans import stream
from meteolake.sources.topic import decode_messages, encode_messages, read_landed_topic
from meteolake.streaming import sinks

UTC = dt.timezone.utc


def _message(ts: str, avg: float | None, offset: int, raw: bytes | None = None):
    value = raw if raw is not None else json.dumps({
        "station_id": "S1", "date": "2024-03-09", "min_temp": 1.0, "max_temp": 2.0,
        "avg_temp": avg, "humidity": 50.0, "wind_speed": 3.0}).encode()
    t = dt.datetime.fromisoformat(f"2024-03-09T{ts}:00").replace(tzinfo=UTC)
    return {"key": b"S1", "value": value, "topic": "t", "partition": 0, "offset": offset,
            "timestamp": t, "timestampType": 0}


BATCHES = [
    [("12:01", 10.0, None), ("12:06", 26.0, None), ("12:07", None, b"{not json")],
    [("12:06", 26.0, None), ("12:04", 30.0, None), ("12:40", 40.0, None)],
    [("12:41", 50.0, None)],
    [("12:02", 99.0, None)],
    [("14:00", 0.0, None)],
]

SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()),
                    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def _land(folder: str, batches, first_offset: int = 0, first_index: int = 0):
    offset = first_offset
    for i, batch in enumerate(batches, start=first_index):
        rows = []
        for ts, avg, raw in batch:
            rows.append(_message(ts, avg, offset, raw))
            offset += 1
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=SCHEMA), path)
        stamp = 1_700_000_000 + i * 10
        os.utime(path, (stamp, stamp))
    return offset


def test_window_store_late_data_repeats_and_restart(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    out = tempfile.mkdtemp(prefix="store-")
    next_offset = _land(folder, BATCHES)

    def run():
        src = read_landed_topic(spark, folder, streaming=True, max_files_per_trigger=1)
        sinks.store_windows(src, f"{out}/data", f"{out}/checkpoint")
        return {r.window.start.strftime("%H:%M"): r.avg_temperature
                for r in spark.read.parquet(f"{out}/data").collect()}

    got = run()
    assert got == {"11:55": 20.0, "12:00": 22.0, "12:05": 26.0, "12:35": 45.0, "12:40": 45.0}
    assert run() == got  # a restart with no new input adds nothing
    time.sleep(0.1)
    _land(folder, [[("16:00", 5.0, None)]], next_offset, len(BATCHES))
    after = run()
    assert {k: v for k, v in after.items() if k in got} == got
    assert after["13:55"] == 0.0 and after["14:00"] == 0.0
    assert spark.read.parquet(f"{out}/data").count() == len(after)


def test_daily_latest_upsert_restart_keeps_keys_unique(spark, sf_small):
    out = tempfile.mkdtemp(prefix="latest-")
    src = stream.message_stream(spark, sf_small)
    sinks.daily_latest_sink(src, f"{out}/table", f"{out}/checkpoint")
    first = sinks.read_daily_latest(spark, f"{out}/table")
    n = first.count()
    sinks.daily_latest_sink(stream.message_stream(spark, sf_small), f"{out}/table", f"{out}/checkpoint")
    again = sinks.read_daily_latest(spark, f"{out}/table")
    assert again.count() == n == again.select("station_id", "date").distinct().count()


def test_database_sink_equals_sliding_metrics(spark, sf_small):
    table = stream.stream_database_sink(spark, sf_small)
    assert table.where(F.col("batch_id") < 0).count() == 0
    windows = table.drop("batch_id").dropDuplicates(["window"])
    expected = stream.sliding_metrics(spark, sf_small)
    assert windows.count() == table.count()
    assert sorted(windows.collect()) == sorted(expected.select(*windows.columns).collect())


def test_publish_round_trip(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/daily_readings.parquet").select(
        "station_id", "date", "min_temp", "max_temp", "avg_temp", "humidity", "wind_speed")
    published = stream.topic_publish(spark, odd_dir)
    assert published.where(F.col("key").isNotNull()).count() == 0
    assert published.count() == raw.count()
    framed = published.withColumns({"topic": F.lit("t"), "partition": F.lit(0), "offset": F.lit(0).cast("long"),
                                    "timestamp": F.current_timestamp(), "timestampType": F.lit(0)})
    decoded = decode_messages(framed).select(*raw.columns)
    nan_to_null = raw.select("station_id", "date", *[F.when(~F.isnan(c), F.col(c)).alias(c)
                                                     for c in raw.columns[2:]])
    assert decoded.exceptAll(nan_to_null).count() == 0 and nan_to_null.exceptAll(decoded).count() == 0
    nan_text = encode_messages(spark.createDataFrame([("S", float("nan"))], "station_id string, avg_temp double"))
    assert nan_text.first().value.decode() == '{"station_id":"S","avg_temp":"NaN"}'


def _run_stream_to_parquet(spark, df):
    out = tempfile.mkdtemp(prefix="stream-out-")
    q = (df.writeStream.outputMode("append").format("parquet").option("path", f"{out}/data")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/data")


def test_stream_windows_equal_batch_windows(spark, sf_small):
    from meteolake.streaming import observations as obs

    src = obs.observations(stream.message_stream(spark, sf_small))
    cases = [
        (obs.window_medians(src, "10 minutes"), stream.approx_window_medians(spark, sf_small)),
        (obs.window_metrics(src, "10 minutes", None, by=("station_id",), with_rows=True),
         stream.tumbling_metrics(spark, sf_small)),
        (obs.window_metrics(src, "10 minutes", "5 minutes", by=("station_id",)),
         stream.station_sliding_metrics(spark, sf_small)),
    ]
    for streamed, batch in cases:
        got = _run_stream_to_parquet(spark, streamed)
        want = batch.select(*got.columns)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0


def test_merge_replay_uses_staged_result(spark):
    from meteolake.session import work_dir
    from meteolake.sources import store

    # Made-up daily reports.
    cols = "station_id string, date date, v double, reported_at timestamp, year int"
    t0, t1 = dt.datetime(2024, 3, 9, 1), dt.datetime(2024, 3, 9, 2)
    d = dt.date(2024, 3, 9)
    path = work_dir(spark, "merge-replay") + "/table"
    first = spark.createDataFrame([("A", d, 1.0, t0, 2024), ("B", d, 2.0, t0, 2024)], cols)
    store.merge_into_store(spark, first, path, ["station_id", "date"], ["reported_at"], "year", batch_id=0)
    update = spark.createDataFrame([("A", d, 5.0, t1, 2024)], cols)
    # A failure after staging: the staged result exists, the table is not yet rewritten.
    staged = store.latest_per_key(spark.read.schema(update.schema).parquet(path).unionByName(update),
                                  ["station_id", "date"], ["reported_at"])
    staged.write.mode("overwrite").partitionBy("year").parquet(f"{path}_staging/batch-1")
    import shutil
    shutil.rmtree(f"{path}/year=2024")  # the crash removed the old partition before rewriting it
    store.merge_into_store(spark, update, path, ["station_id", "date"], ["reported_at"], "year", batch_id=1)
    rows = {r.station_id: r.v for r in spark.read.parquet(path).collect()}
    assert rows == {"A": 5.0, "B": 2.0}
