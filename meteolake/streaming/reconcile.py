"""Compare the windows a stream stored with the same windows computed in batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ["min_temperature", "max_temperature", "avg_temperature", "avg_humidity", "avg_wind_speed"]


def reconcile_windows(stream_windows: DataFrame, batch_windows: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Full outer join on the window; a status per window.

    ``match`` when both sides have the window and all five metrics agree
    within ``rel_tol``; ``differs`` when they do not; ``batch_only`` or
    ``stream_only`` when one side lacks it.
    """
    s = stream_windows.select("window", *[F.col(c).alias(f"s_{c}") for c in METRICS], F.lit(True).alias("_s"))
    b = batch_windows.select("window", *[F.col(c).alias(f"b_{c}") for c in METRICS], F.lit(True).alias("_b"))
    j = s.join(b, "window", "full_outer")

    def close(c):
        x, y = F.col(f"s_{c}"), F.col(f"b_{c}")
        same = x.eqNullSafe(y)
        return same | (F.abs(x - y) <= F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y)))

    agree = reduce(lambda a, b2: a & b2, [close(c) for c in METRICS])
    both = F.col("_s").isNotNull() & F.col("_b").isNotNull()
    status = (F.when(both & agree, F.lit("match"))
              .when(both, F.lit("differs"))
              .when(F.col("_b").isNotNull(), F.lit("batch_only"))
              .otherwise(F.lit("stream_only")))
    return j.select(
        "window",
        F.col("s_avg_temperature").alias("stream_avg_temperature"),
        F.col("b_avg_temperature").alias("batch_avg_temperature"),
        (F.col("s_avg_temperature") - F.col("b_avg_temperature")).alias("delta"),
        status.alias("status"),
    )
