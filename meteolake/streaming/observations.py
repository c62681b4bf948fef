"""Cleaning, repeat removal and event-time windows over decoded messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import MEASURES, add_calendar_parts, exact_mean, parse_iso_date
from meteolake.sources.topic import PAYLOAD_VARIANT_DDL, decode_messages, only_value, quarantine_reason

WATERMARK = "10 minutes"
LATEST = "_latest_event_time"
OBSERVATION_KEY = ["station_id", "date", *MEASURES, "event_time"]
CLEAN_COLUMNS = ["station_id", "date", *MEASURES, "event_time", "year", "month", "day"]


def clean_messages(decoded: DataFrame, *more: str) -> DataFrame:
    """Keep messages with a real yyyy-MM-dd date and all five measures; add calendar parts.

    Columns named in ``more`` are kept as well.

    Stateless: the result does not depend on how the input is cut into
    micro-batches.  Repeats are kept here.
    """
    d = decoded.select("station_id", parse_iso_date("date").alias("date"), *MEASURES, "event_time", *more)
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ["date", *MEASURES]])
    return add_calendar_parts(d.where(ok)).select(*CLEAN_COLUMNS, *more)


def with_event_watermark(clean: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Declare the event-time watermark once, ahead of every stateful step."""
    return clean.withWatermark("event_time", delay)


def dedup_observations(clean: DataFrame) -> DataFrame:
    """One row per observation (station, date, measures, event time).

    On a stream the state for an observation is dropped once the watermark
    passes it; a repeat arriving within the delay is still removed.  On a
    batch DataFrame this is a plain distinct on the observation key.
    """
    if clean.isStreaming:
        return clean.dropDuplicatesWithinWatermark(OBSERVATION_KEY)
    return clean.dropDuplicates(OBSERVATION_KEY)


def metric_aggregates() -> list[Column]:
    """The five metrics of a window."""
    return [
        F.min("min_temp").alias("min_temperature"),
        F.max("max_temp").alias("max_temperature"),
        exact_mean("avg_temp").alias("avg_temperature"),
        exact_mean("humidity").alias("avg_humidity"),
        exact_mean("wind_speed").alias("avg_wind_speed"),
    ]


def window_metrics(obs: DataFrame, size: str = "10 minutes", slide: str | None = "5 minutes",
                   by=(), with_rows: bool = False, with_latest: bool = False) -> DataFrame:
    """Temperature, humidity and wind metrics per event-time window.

    Windows are half-open and aligned to the epoch; with ``slide`` smaller
    than ``size`` each row falls in ``size / slide`` windows (sliding), with
    ``slide`` equal to ``size`` or None in one (tumbling).  Means are exact
    sums of scaled integers, so a window gets the same value however the
    stream was cut into micro-batches, and stream and batch results agree.
    """
    w = F.window("event_time", size, slide) if slide and slide != size else F.window("event_time", size)
    aggs = metric_aggregates()
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    if with_latest:
        aggs.append(F.max("event_time").alias(LATEST))
    return obs.groupBy(*by, w.alias("window")).agg(*aggs)


def window_medians(obs: DataFrame, size: str = "10 minutes", by=("station_id",),
                   accuracy: int = 10000, with_latest: bool = False) -> DataFrame:
    """Row count and approximate median ``avg_temp`` per tumbling window.

    ``percentile_approx`` keeps a bounded sketch per window (also as
    streaming state) and returns a value that occurs in the window.
    """
    return obs.groupBy(*by, F.window("event_time", size).alias("window")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("avg_temp", 0.5, accuracy).alias("median_avg_temp"),
        *([F.max("event_time").alias(LATEST)] if with_latest else []),
    )


def finished_windows(windows: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Batch view of what an append-mode stream emits after one trigger over the same messages.

    A window is final once the watermark (greatest event time minus the delay) has reached its end; later windows are
    still open.  The greatest event time comes from the windows themselves, which are made ``with_latest``; pass them
    as a written table, because they are read twice.
    """
    cutoff = windows.select(F.max(LATEST)).scalar() - F.make_interval(secs=F.lit(delay_seconds))
    return windows.where(F.col("window.end") <= cutoff).drop(LATEST)


def observations(messages: DataFrame) -> DataFrame:
    """Decode, clean, declare the watermark and drop repeats."""
    return dedup_observations(with_event_watermark(clean_messages(decode_messages(messages))))


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Every distinct message that stream cleaning drops, with the reason.

    The cheap decode decides which messages are dropped; only those few are
    parsed again field by field to name the reason, and only they are
    shuffled to remove copies with the same topic, partition and offset.
    """
    decoded = decode_messages(messages, keep_value=True)
    kept = reduce(lambda a, b: a & b,
                  [parse_iso_date("date").isNotNull()] + [F.col(m).isNotNull() for m in MEASURES])
    dropped = decoded.where(~kept).select("topic", "partition", "offset", "event_time", "value")
    dropped = dropped.dropDuplicates(["topic", "partition", "offset"])
    parsed = dropped.select("*", F.explode(only_value(F.col("value").cast("string"), f"struct<{PAYLOAD_VARIANT_DDL}>")).alias("_v"))
    return parsed.select("topic", "partition", "offset", "event_time",
                         quarantine_reason(F.col("value"), F.col("_v")).alias("reason"))


def with_lateness(messages: DataFrame, time_col: str, offsets_per_block: int = 100_000,
                  times: DataFrame | None = None) -> DataFrame:
    """The distinct messages with ``lateness``: seconds behind the latest time at a lower offset of their partition.

    That running maximum is a prefix scan.  It is done in blocks
    of ``offsets_per_block`` offsets: a window gives the maximum within each
    block, a small aggregate gives each block's maximum, and a window over
    the block maxima carries the earlier blocks' maximum forward.  No window
    partition holds more than one block, however large a topic partition is.

    The block maxima need only offsets and times: where ``messages`` are
    costly to compute, give ``times``, the same messages with just those
    columns.
    """
    part = ["topic", "partition"]
    block = F.floor(F.col("offset") / F.lit(offsets_per_block))
    # Copies collapse before the shuffle, so that a message landed very often does not fill one task.
    base = messages.dropDuplicates([*part, "offset"]).withColumn("_block", block)
    before = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    m = base.withColumn("_in_block", F.max(time_col).over(before))
    blocks = (messages if times is None else times).groupBy(*part, block.alias("_block")).agg(
        F.max(time_col).alias("_block_max"))
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "_block", F.max("_block_max").over(earlier).alias("_earlier"))
    prior = F.greatest(F.col("_in_block"), F.col("_earlier"))
    lateness = (F.unix_micros(prior) - F.unix_micros(F.col(time_col))) / F.lit(1e6)
    return m.join(blocks, [*part, "_block"], "left").withColumn("lateness", lateness).drop(
        "_block", "_in_block", "_earlier")


def late_message_audit(messages: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Per station (message key as UTF-8): messages, late messages and the greatest lateness.

    A message is late when its timestamp lies more than ``delay_seconds``
    behind the greatest timestamp of the lower offsets of its topic
    partition.
    """
    keyed = messages.select("topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("station_id"))
    late = F.col("lateness") > delay_seconds
    return with_lateness(keyed, "timestamp").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late).alias("late_messages"),
        F.max(F.when(late, F.col("lateness"))).alias("max_lateness_seconds"),
    )
