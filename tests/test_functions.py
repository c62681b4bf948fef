"""Column expressions on small values built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteolake.functions import (
    clamp, exact_mean, numeric_text, parse_export_date, parse_iso_date,
)


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first().y


def test_iso_dates_are_strict(spark):
    assert _one(spark, parse_iso_date, "2020-02-29", "string") == dt.date(2020, 2, 29)
    for bad in ("2021-02-30", "2020/07/14", "14.07.2020", "2020-7-14", "", "n/a", None):
        assert _one(spark, parse_iso_date, bad, "string") is None


def test_export_date_layouts(spark):
    for text in ("2020-07-14", "2020-07-14 00:00", "2020/07/14"):
        assert _one(spark, parse_export_date, text, "string") == dt.date(2020, 7, 14)
    for bad in ("Date TBD", "9999-99-99", "--", "", None):
        assert _one(spark, parse_export_date, bad, "string") is None


def test_number_text(spark):
    assert _one(spark, numeric_text, "-4.25", "string") == -4.25
    for bad in ("M", "45F", "NaN", "", "<31", " 1.0", None):
        assert _one(spark, numeric_text, bad, "string") is None


def test_clamp_keeps_null(spark):
    assert _one(spark, lambda c: clamp(c, 30, 100), None, "double") is None
    assert _one(spark, lambda c: clamp(c, 30, 100), 120.0, "double") == 100.0
    assert _one(spark, lambda c: clamp(c, 30, 100), 10.0, "double") == 30.0


def test_exact_mean_ignores_order(spark):
    values = [0.1, 0.2, 0.3, 12.7, -5.9] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    a = df.agg(exact_mean("x")).first()[0]
    b = df.repartition(7).agg(exact_mean("x")).first()[0]
    assert a == b == sum(round(v * 1e4) for v in values) / 1e4 / len(values)
