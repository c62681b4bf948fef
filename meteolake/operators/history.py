"""One daily history from several sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions import MEASURES, exact_mean

HISTORY_MEASURES = [*MEASURES, "total_precip"]


def merge_daily_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Merge daily tables field by field; the order of ``sources`` is their order of preference.

    Every source has station_id, date and some of the measures.  One row per station and date found in any of them:
    each measure comes from the first source that has a value, being the mean of that source's values for the day.
    ``sources`` lists who reported the day and ``avg_temp_spread`` how far their mean temperatures lie apart (NULL with
    fewer than two).  Rows without a station or a date are left out.

    All sources are stacked and aggregated once, so days meet in one shuffle with a map-side step, not in joins.
    """
    stacked = []
    for rank, rows in enumerate(sources.values()):
        measures = [(F.col(m) if m in rows.columns else F.lit(None)).cast("double").alias(m) for m in HISTORY_MEASURES]
        stacked.append(rows.where(F.col("station_id").isNotNull() & F.col("date").isNotNull()).select(
            F.lit(rank).alias("_rank"), "station_id", "date", *measures))
    rows = reduce(DataFrame.unionByName, stacked)
    ranks = range(len(sources))

    def of(measure: str, rank: int):
        return exact_mean(F.when(F.col("_rank") == rank, F.col(measure)))

    days = rows.groupBy("station_id", "date").agg(
        F.collect_set("_rank").alias("_ranks"),
        *[F.array(*[of(m, rank) for rank in ranks]).alias(m) for m in HISTORY_MEASURES])
    temps = F.filter("avg_temp", lambda t: t.isNotNull())
    names = F.array(*[F.lit(name) for name in sources])
    return days.select(
        "station_id", "date",
        *[F.get(F.filter(m, lambda v: v.isNotNull()), F.lit(0)).alias(m) for m in HISTORY_MEASURES],
        F.transform(F.array_sort("_ranks"), lambda rank: F.get(names, rank)).alias("sources"),
        F.when(F.size(temps) > 1, F.round(F.array_max(temps) - F.array_min(temps), 6)).alias("avg_temp_spread"))
