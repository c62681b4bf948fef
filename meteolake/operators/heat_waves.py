"""Regional heat waves: hot spells of neighbouring stations that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.components import connected_components
from meteolake.operators.neighbours import nearby_rows
from meteolake.sources.store import stored


def spell_links(spells: DataFrame, stations: DataFrame, max_km: float) -> DataFrame:
    """Pairs of spells that share a day at stations less than ``max_km`` apart.

    Of two spells that share a day, one begins while the other lasts.  So each spell is only looked up by its first
    day among the days of its neighbours' spells, which is a join on equal keys.
    """
    lasting = spells.select("station_id", F.col("spell").alias("other"),
                            F.explode(F.sequence("start_date", "end_date")).alias("start_date"))
    return nearby_rows(spells.select("station_id", "start_date", "spell"), lasting, stations, max_km,
                       "start_date").select("spell", "other")


def regional_heat_waves(events: DataFrame, stations: DataFrame, max_km: float = 200.0) -> DataFrame:
    """Join hot spells into heat waves that may wander from station to station.

    ``events`` has station_id, start_date, end_date, days and peak, and no two events of a station share a day.  Two
    events belong together if they share a day and their stations are less than ``max_km`` apart, or if a chain of
    such pairs connects them.  Events of stations that ``stations`` doesn't hold are left out.

    Returns one row per heat wave: first_station (where it began; the smallest id if it began at several), start_date,
    end_date, its number of stations, the sum of their days, the peak and the station that reached it.
    """
    known = events.join(stations.select("station_id"), "station_id", "left_semi")
    # Ordered by date, then station: the smallest spell of a heat wave tells where and when it began.
    spells = stored(known.withColumn("spell", F.struct("start_date", "station_id")), "hot-spells")
    waves = connected_components(spell_links(spells, stations, max_km))
    placed = spells.join(waves.withColumnRenamed("node", "spell"), "spell", "left").withColumn(
        "first", F.coalesce("component", "spell"))
    highest = F.min(F.struct((-F.col("peak")).alias("minus_peak"), "station_id"))
    found = placed.groupBy("first").agg(
        F.max("end_date").alias("end_date"), F.count_distinct("station_id").alias("stations"),
        F.sum("days").alias("station_days"), F.max("peak").alias("peak"), highest.alias("highest"))
    return found.select(F.col("first.station_id").alias("first_station"), F.col("first.start_date").alias("start_date"),
                        "end_date", "stations", "station_days", "peak",
                        F.col("highest.station_id").alias("peak_station"))
