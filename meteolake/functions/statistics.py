"""Probabilities of the normal distribution."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_sided_p(z: Column) -> Column:
    """Probability that a standard normal variable lies at least ``z`` (not negative) away from 0.

    Near 0 the power series of the inner area is used, further out the continued fraction of the tail, which keeps
    its digits however small the tail is.
    """
    density = F.exp(-z * z / 2) / F.lit(math.sqrt(2 * math.pi))
    start = F.struct(z.alias("term"), z.alias("total"))

    def add(acc: Column, n: Column) -> Column:
        term = acc["term"] * z * z / (2 * n + 1)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    inner = F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, add, lambda acc: acc["total"])
    tail = F.aggregate(F.sequence(F.lit(120), F.lit(1)), z, lambda acc, n: z + n / acc)
    return F.when(z < 3, 1 - 2 * density * inner).otherwise(2 * density / tail)
