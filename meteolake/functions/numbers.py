"""Numeric helpers: missing values, text coercion, exact means, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five daily measures, in schema order.
MEASURES = ["min_temp", "max_temp", "avg_temp", "humidity", "wind_speed"]

# Text that is entirely an optional minus sign, digits, and optionally a
# point and digits.  Anything else ("M", "45F", "NaN", blanks) is not a number.
NUMBER_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Measures are mostly recorded with at most four decimals.  Means and sums add the
# values scaled to whole numbers of 1e-4 units, as doubles: whole numbers add
# exactly, in any order, while the running sum stays below 2**53 (about 9e15
# units), so the result does not depend on partitioning, retries or
# micro-batch boundaries.  Larger sums degrade to ordinary double rounding,
# and an absurd value can never overflow and fail the job.  What the scaling
# leaves over from longer decimals is added up beside it; it is zero for all
# others.
MEAN_SCALE = 1e4


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when a double is NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def numeric_text(c) -> Column:
    """The number a text cell holds, or NULL when it is not plain decimal text."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.cast("double"))


def scaled_units(c) -> Column:
    """A value as a whole number of 1e-4 units (a double)."""
    return F.rint(_col(c) * F.lit(MEAN_SCALE))


def _left_over(c) -> Column:
    """What a finite value has beyond its whole 1e-4 units."""
    rest = _col(c) - scaled_units(c) / F.lit(MEAN_SCALE)
    return F.when(F.abs(rest) < F.lit(float("inf")), rest).otherwise(F.lit(0.0))


def exact_sum(c) -> Column:
    """Sum of a measure: whole 1e-4 units, and what longer decimals leave over."""
    return F.sum(scaled_units(c)) / F.lit(MEAN_SCALE) + F.sum(_left_over(c))


def exact_mean(c) -> Column:
    """Mean of a measure over its non-NULL values, exact and order-independent.

    Plain ``avg`` adds the raw doubles in whatever order the partitions
    arrive, so the last bits of a mean can change between runs.  Adding whole
    1e-4 units gives the same answer every time.
    """
    return exact_sum(c) / F.count(_col(c))


def round_one_decimal(c) -> Column:
    """Round to one decimal with halves to even; -0.0 becomes 0.0.

    The value times ten, as a double, goes to the nearest integer (``rint``
    rounds halves to even) and is divided by ten.
    """
    return F.rint(_col(c) * F.lit(10.0)) / F.lit(10.0) + F.lit(0.0)


def clamp(c, low: float | None = None, high: float | None = None) -> Column:
    """Hold a value within [low, high]; NULL stays NULL.

    ``greatest`` and ``least`` skip NULL arguments, so without the guard a
    NULL would come out as a bound.
    """
    c = _col(c)
    out = c
    if low is not None:
        out = F.greatest(out, F.lit(float(low)))
    if high is not None:
        out = F.least(out, F.lit(float(high)))
    return F.when(c.isNotNull(), out)


def midpoint(a, b) -> Column:
    """Mean of two values, such as a daily mean from the minimum and maximum."""
    return (_col(a) + _col(b)) / F.lit(2.0)
