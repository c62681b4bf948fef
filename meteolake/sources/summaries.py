"""Published summary documents read back into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.sources.topic import only_value

DOCUMENT_DDL = (
    "chart_data struct<labels: array<string>, min_temp: array<double>, max_temp: array<double>, "
    "mean_temp: array<double>>, insights struct<hottest_month: string, coldest_month: string>"
)


def parsed_documents(docs: DataFrame) -> DataFrame:
    """The documents that parse and hold ``chart_data``, as the struct ``d``, whether on one line or indented."""
    d = docs.select("summary_id", "station_id", "published_at",
                    F.explode(only_value(F.col("document"), f"struct<{DOCUMENT_DDL}>")).alias("d"))
    return d.where(F.col("d.chart_data").isNotNull())


def scan_summary_documents(docs: DataFrame) -> DataFrame:
    """One row per document and chart position; documents that do not parse, or lack ``chart_data``, give no rows."""
    return chart_positions(parsed_documents(docs))


def chart_positions(d: DataFrame) -> DataFrame:
    """The four chart arrays of parsed documents paired by index.

    Positions run from 1 to the longest array's length; a shorter array or a null element gives NULL.
    """
    def arr(name, elem_type):
        return F.coalesce(F.col(f"d.chart_data.{name}"), F.array().cast(f"array<{elem_type}>"))

    zipped = F.arrays_zip(arr("labels", "string").alias("label"), arr("min_temp", "double").alias("min_temp"),
                          arr("max_temp", "double").alias("max_temp"), arr("mean_temp", "double").alias("mean_temp"))
    exploded = d.select("summary_id", "station_id", "published_at",
                        F.col("d.insights.hottest_month").alias("hottest_month"),
                        F.col("d.insights.coldest_month").alias("coldest_month"),
                        F.posexplode(zipped).alias("pos", "e"))
    return exploded.select(
        "summary_id", (F.col("pos") + 1).cast("int").alias("position"), "station_id", "published_at",
        F.col("e.label").alias("label"), F.col("e.min_temp").alias("min_temp"),
        F.col("e.max_temp").alias("max_temp"), F.col("e.mean_temp").alias("mean_temp"),
        "hottest_month", "coldest_month")
