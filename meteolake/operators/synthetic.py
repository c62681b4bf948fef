"""Seeded synthetic daily tables.

One row per station and day of a date range.  The noise for a value is
derived from a hash of (seed, station, date, field), so the same seed gives
the same rows whatever the partitioning, on any number of executors and
after any task retry; ``rand(seed)`` would not, as it depends on the
partition layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import clamp, midpoint, round_one_decimal

# Base daily minimum and maximum by month: January (0, 10), February (2, 12),
# any other month (5, 16).
BASE_MIN = {1: 0.0, 2: 2.0}
BASE_MAX = {1: 10.0, 2: 12.0}
BASE_MIN_OTHER = 5.0
BASE_MAX_OTHER = 16.0
# Humidity baseline 80 - 10 x (month - 1), noise deviation 5, held within [30, 100].
HUMIDITY_START, HUMIDITY_STEP, HUMIDITY_SD = 80.0, 10.0, 5.0
HUMIDITY_RANGE = (30.0, 100.0)
# Temperature noise deviation.
TEMP_SD = 2.0
# Wind: 10 plus exponential noise of mean 5, capped at 30.
WIND_BASE, WIND_MEAN, WIND_CAP = 10.0, 5.0, 30.0

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, field: str, *keys) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of the seed, the keys and the field name."""
    h = F.xxhash64(F.lit(seed), *keys, F.lit(field))
    return (h.bitwiseAND(F.lit(_MANTISSA)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def normal(seed: int, field: str, *keys) -> Column:
    """A standard normal number by the Box-Muller transform of two hashed uniforms."""
    u1 = uniform(seed, field + ":u1", *keys)
    u2 = uniform(seed, field + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def _by_month(month: Column, table: dict, other: float) -> Column:
    expr = F.lit(other)
    for m, v in sorted(table.items(), reverse=True):
        expr = F.when(month == m, F.lit(v)).otherwise(expr)
    return expr


def synthetic_daily(stations: DataFrame, start: str = "2025-01-01", end: str = "2025-03-31",
                    seed: int = 42) -> DataFrame:
    """One seeded daily row per registry station and day in [start, end]."""
    days = stations.select("station_id").distinct().select(
        "station_id", F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))
    keys = (F.col("station_id"), F.col("date"))
    month = F.month("date")
    lo = _by_month(month, BASE_MIN, BASE_MIN_OTHER) + F.lit(TEMP_SD) * normal(seed, "min_temp", *keys)
    hi = _by_month(month, BASE_MAX, BASE_MAX_OTHER) + F.lit(TEMP_SD) * normal(seed, "max_temp", *keys)
    hum = (F.lit(HUMIDITY_START) - F.lit(HUMIDITY_STEP) * (month - 1)
           + F.lit(HUMIDITY_SD) * normal(seed, "humidity", *keys))
    hum = clamp(hum, *HUMIDITY_RANGE)
    wind = clamp(F.lit(WIND_BASE) - F.lit(WIND_MEAN) * F.log(uniform(seed, "wind_speed", *keys)), high=WIND_CAP)
    return days.select(
        "station_id", "date",
        round_one_decimal(lo).alias("min_temp"),
        round_one_decimal(hi).alias("max_temp"),
        round_one_decimal(midpoint(lo, hi)).alias("avg_temp"),
        round_one_decimal(hum).alias("humidity"),
        round_one_decimal(wind).alias("wind_speed"),
    )


def expected_wind_mean() -> float:
    """Mean of 10 + Exp(mean 5) capped at 30."""
    span = WIND_CAP - WIND_BASE
    return WIND_BASE + WIND_MEAN * (1.0 - math.exp(-span / WIND_MEAN))
