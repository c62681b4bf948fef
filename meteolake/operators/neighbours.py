"""Distances between stations, and estimates from the stations nearby."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.forecast import month_means

EARTH_KM = 6371.0
CUBE = ["x", "y", "z"]


def placed(stations: DataFrame, max_km: float) -> DataFrame:
    """Every station's point on the unit sphere (px, py, pz) and the cube of ``max_km`` edge that it lies in (x, y, z)."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = stations.select("station_id", (F.cos(lat) * F.cos(lon)).alias("px"), (F.cos(lat) * F.sin(lon)).alias("py"),
                            F.sin(lat).alias("pz"))
    return point.select("*", *[F.floor(F.lit(EARTH_KM) * F.col(f"p{c}") / F.lit(float(max_km))).alias(c) for c in CUBE])


def surroundings(stations: DataFrame, max_km: float) -> DataFrame:
    """Every station's point once for each cube, of its own and the adjacent ones, that has stations in it."""
    stood = placed(stations, max_km)
    adjacent = F.inline(F.array(*[F.struct(*[(F.col(c) + F.lit(step)).alias(c) for c, step in zip(CUBE, steps)])
                                  for steps in product((-1, 0, 1), repeat=3)]))
    return stood.select("station_id", "px", "py", "pz", adjacent).join(stood.select(*CUBE), CUBE, "left_semi")


def near_pairs(left: DataFrame, right: DataFrame, max_km: float, on=()) -> DataFrame:
    """Join rows that are equal in ``on`` and belong to different stations less than ``max_km`` apart; adds ``km``.

    ``left`` has the columns of :func:`surroundings`, ``right`` those of :func:`placed`, where the station is called
    neighbour_id in the result.  The straight line between two points is shorter than the way along the surface, so
    near stations are in the same or in adjacent cubes, also across the date line and around the poles.  Only those are
    compared.
    """
    other = right.withColumnsRenamed({"station_id": "neighbour_id", "px": "_px", "py": "_py", "pz": "_pz"})
    line = sum(((F.col(f"p{c}") - F.col(f"_p{c}")) * (F.col(f"p{c}") - F.col(f"_p{c}")) for c in CUBE), F.lit(0.0))
    # Comparing straight lines leaves the arcs to be worked out for the near pairs only.
    longest = 2 * math.sin(min(max_km / (2 * EARTH_KM), math.pi / 2))
    km = F.lit(2 * EARTH_KM) * F.asin(F.least(F.sqrt(line) / 2, F.lit(1.0)))
    return left.join(other, [*on, *CUBE]).where((F.col("station_id") != F.col("neighbour_id")) & (
        line < F.lit(longest * longest))).withColumn("km", km).drop(*CUBE, *[f"{p}{c}" for p in ("p", "_p") for c in CUBE])


def stations_within(stations: DataFrame, max_km: float) -> DataFrame:
    """Ordered pairs of different stations less than ``max_km`` apart: station_id, neighbour_id and km."""
    return near_pairs(surroundings(stations, max_km), placed(stations, max_km), max_km)


def nearby_rows(left: DataFrame, right: DataFrame, stations: DataFrame, max_km: float, day: str = "date") -> DataFrame:
    """Pairs of a row of ``left`` and one of ``right`` of the same day, at different stations less than ``max_km`` apart.

    Both have a station_id, which is called neighbour_id for ``right``, and otherwise different columns.  Rows meet by
    day and cube, so what is sent between machines grows with the rows, not with the pairs of stations.
    """
    return near_pairs(left.join(surroundings(stations, max_km), "station_id"),
                      right.join(placed(stations, max_km), "station_id"), max_km, [day])


def missing_days(series: DataFrame) -> DataFrame:
    """Every day without a value between the first and the last day of a station's series."""
    following = F.lead("date").over(Window.partitionBy("station_id").orderBy("date"))
    gaps = series.select("station_id", F.date_add("date", 1).alias("_from"), F.date_sub(following, 1).alias("_to"))
    return gaps.where(F.col("_from") <= F.col("_to")).select(
        "station_id", F.explode(F.sequence("_from", "_to")).alias("date"))


def fill_missing_days(series: DataFrame, stations: DataFrame, max_km: float = 500.0) -> DataFrame:
    """Estimate the missing days of every station in the registry: station_id, date, neighbours, estimate.

    The estimate is the station's mean for the month (its overall mean if it never reported in that month) plus the
    mean anomaly of the stations less than ``max_km`` away on that day, nearer ones weighing more: 1 - km / max_km.
    Without such neighbours it is NULL.
    """
    known = series.join(stations.select("station_id"), "station_id", "left_semi")
    means = month_means(known, ("station_id",))
    anomalies = known.withColumn("month", F.month("date")).join(means, ["station_id", "month"]).select(
        "station_id", "date", (F.col("value") - F.col("month_mean")).alias("anomaly"))
    missing = missing_days(known)
    weight = 1 - F.col("km") / F.lit(float(max_km))
    nearby = nearby_rows(missing, anomalies, stations, max_km).groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("neighbours"), (F.sum(weight * F.col("anomaly")) / F.sum(weight)).alias("anomaly"))
    overall = known.groupBy("station_id").agg(F.avg("value").alias("series_mean"))
    found = (missing.withColumn("month", F.month("date")).join(means, ["station_id", "month"], "left")
             .join(overall, "station_id").join(nearby, ["station_id", "date"], "left"))
    return found.select("station_id", "date", F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"),
                        (F.coalesce("month_mean", "series_mean") + F.col("anomaly")).alias("estimate"))
