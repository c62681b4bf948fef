"""History, bulletin, gusts, gaps, sentences and alerts against result SQL and cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meteolake.functions import two_sided_p
from meteolake.operators.bulletin import gust_extremes, monthly_climate_bulletin
from meteolake.operators.history import merge_daily_sources
from meteolake.operators.metrics import monthly_metrics
from meteolake.operators.neighbours import fill_missing_days, stations_within
from meteolake.operators.trends import robust_yearly_trend
from meteolake.plans import climate
from meteolake.plans.daily import daily_clean
from tests.sql_check import assert_matches_sql

CASES = [
    (climate.daily_history_build, climate.DAILY_HISTORY_BUILD_SQL),
    (climate.monthly_climate_bulletin, climate.MONTHLY_CLIMATE_BULLETIN_SQL),
    (climate.gust_extremes, climate.GUST_EXTREMES_SQL),
    (climate.fill_missing_days, climate.FILL_MISSING_DAYS_SQL),
    (climate.yearly_insight_sentences, climate.YEARLY_INSIGHT_SENTENCES_SQL),
    (climate.live_record_alerts, climate.LIVE_RECORD_ALERTS_SQL),
]


@pytest.mark.parametrize("table", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, request, table, job, sql):
    folder = request.getfixturevalue(table)
    assert_matches_sql(job(spark, folder), folder, sql, digits=7)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_history_takes_each_field_from_the_first_source_that_has_it(spark):
    schema = "station_id string, date date, min_temp double, avg_temp double"
    d1, d2 = day("2024-01-01"), day("2024-01-02")
    first = spark.createDataFrame([("A", d1, None, 4.0), ("A", d1, None, 6.0), (None, d1, 1.0, 1.0)], schema)
    second = spark.createDataFrame([("A", d1, -3.0, 9.0), ("B", d2, None, None)], schema)
    rows = {(r.station_id, r.date): r for r in merge_daily_sources({"one": first, "two": second}).collect()}
    assert rows.keys() == {("A", d1), ("B", d2)}
    a, b = rows["A", d1], rows["B", d2]
    assert (a.min_temp, a.avg_temp, a.humidity, a.sources, a.avg_temp_spread) == (-3.0, 5.0, None, ["one", "two"], 4.0)
    assert (b.avg_temp, b.sources, b.avg_temp_spread) == (None, ["two"], None)


def export_rows(spark, rows):
    """Export rows with only the given fields filled."""
    fields = ["climate_id", "station_name", "date_time", "max_temp_c", "min_temp_c", "mean_temp_c", "total_precip_mm",
              "spd_of_max_gust_kmh", "dir_of_max_gust_10s_deg"]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows],
                                 ", ".join(f"{f} string" for f in fields))


def test_bulletin_ranks_and_normals(spark):
    rows = [{"climate_id": "A", "station_name": "a", "date_time": f"{y}-07-0{d}", "max_temp_c": "30", "min_temp_c": "1",
             "mean_temp_c": t, "total_precip_mm": p}
            for y, d, t, p in [(2020, 1, "20", "4"), (2020, 2, "22", None), (2021, 1, "21", "0"), (2022, 1, "18", None),
                               (2023, 1, "24", "8")]]
    found = {r.year: r for r in monthly_climate_bulletin(export_rows(spark, rows)).collect()}
    assert {y: r.warm_rank for y, r in found.items()} == {2023: 1, 2020: 2, 2021: 2, 2022: 4}
    assert {r.normal_temp for r in found.values()} == {21.0} and {r.normal_precip for r in found.values()} == {4.0}
    assert (found[2022].temp_departure, found[2022].precip_percent, found[2023].precip_percent) == (-3.0, None, 200.0)


def test_a_bound_never_becomes_the_highest_gust(spark):
    rows = [("A", "2024-01-03", "50", "9"), ("A", "2024-01-02", "50", None), ("A", "2024-01-02", "50", "31"),
            ("A", "2024-01-04", "<31", "2"), ("A", "2024-02-01", "<31", "2"), ("A", "2024-02-02", "< 99", "2"),
            ("A", "2024-03-01", "33", "M"), ("A", "2024-03-02", "<40", None), ("A", "2024-04-01", "-5", "1"),
            ("A", "n/a", "99", "1")]
    names = ("climate_id", "date_time", "spd_of_max_gust_kmh", "dir_of_max_gust_10s_deg")
    found = gust_extremes(export_rows(spark, [dict(zip(names, r)) for r in rows])).orderBy("month").collect()
    assert [tuple(r)[2:] for r in found] == [
        (1, 50.0, day("2024-01-02"), 310.0, None), (2, None, None, None, 31.0),
        (3, 33.0, day("2024-03-01"), None, 40.0), (4, None, None, None, None)]


def test_neighbours_are_found_across_the_date_line_and_the_pole(spark):
    places = [("E", 0.0, 179.5), ("W", 0.0, -179.5), ("N", 89.0, 0.0), ("M", 89.0, 180.0), ("far", 40.0, 10.0)]
    stations = spark.createDataFrame(places, "station_id string, latitude double, longitude double")
    found = {(r.station_id, r.neighbour_id): r.km for r in stations_within(stations, 500).collect()}
    assert found.keys() == {("E", "W"), ("W", "E"), ("N", "M"), ("M", "N")}
    assert found["E", "W"] == pytest.approx(math.radians(1) * 6371)
    assert found["N", "M"] == pytest.approx(math.radians(2) * 6371)


def test_a_gap_is_filled_from_the_anomaly_nearby(spark):
    stations = spark.createDataFrame([("A", 50.0, 8.0), ("B", 51.0, 8.0), ("C", 10.0, 8.0)],
                                     "station_id string, latitude double, longitude double")
    values = [("A", "2024-05-01", 10.0), ("A", "2024-05-03", 12.0), ("B", "2024-05-01", 3.0), ("B", "2024-05-02", 9.0),
              ("C", "2024-05-01", 30.0), ("C", "2024-05-03", 30.0)]
    series = spark.createDataFrame([(s, day(d), v) for s, d, v in values], "station_id string, date date, value double")
    assert sorted(tuple(r) for r in fill_missing_days(series, stations).collect()) == [
        ("A", day("2024-05-02"), 1, 11.0 + 3.0), ("C", day("2024-05-02"), 0, None)]


def test_missing_days_meet_anomalies_by_day_and_place(spark):
    stations = spark.createDataFrame([(f"S{n}", 50.0 + n / 100, 8.0) for n in range(9)],
                                     "station_id string, latitude double, longitude double")
    series = spark.createDataFrame([(f"S{n}", day(f"2024-05-0{d}"), float(d)) for n in range(9) for d in (1, 2, 3)
                                    if (n, d) != (4, 2)], "station_id string, date date, value double")
    found = fill_missing_days(series, stations)
    # A join by neighbour would need every missing day once for each neighbour of its station.
    assert not re.search(r"Join \[[^]]*neighbour_id", found._jdf.queryExecution().executedPlan().toString())
    assert [tuple(r) for r in found.collect()] == [("S4", day("2024-05-02"), 8, 2.0)]


def trend_by_brute_force(months) -> tuple:
    """Pairs, median slope and probability of (year, month, value) rows."""
    slopes, score, variance = [], 0, 0.0
    for month in range(1, 13):
        values = sorted((y, round(v, 6)) for y, m, v in months if m == month)
        for n, (y, v) in enumerate(values):
            for later, w in values[n + 1:]:
                slopes.append((w - v) / (later - y))
                score += (w > v) - (w < v)
        ties = [sum(v == u for _, u in values) for v in {v for _, v in values}]
        variance += sum(s * t * (t - 1) * (2 * t + 5) for s, t in [(1, len(values)), *((-1, t) for t in ties)]) / 18
    if not slopes:
        return 0, None, None, None
    z = (abs(score) - 1) / math.sqrt(variance) if score else 0.0
    p = math.erfc(z / math.sqrt(2))
    trend = "stable" if p >= 0.05 else "increased" if score > 0 else "decreased"
    return len(slopes), round(statistics.median(slopes), 6), p, trend


@pytest.mark.parametrize("table", ["sf_small", "odd_dir"])
def test_robust_trend_matches_brute_force(spark, request, table):
    monthly = monthly_metrics(daily_clean(spark, request.getfixturevalue(table)))
    months = defaultdict(list)
    for r in monthly.collect():
        months[r.station_id].append((r.year, r.month, r.avg_temp))
    found = {r.station_id: tuple(r)[1:] for r in robust_yearly_trend(monthly).collect()}
    assert found.keys() == months.keys()
    for station, rows in months.items():
        pairs, slope, p, trend = trend_by_brute_force(rows)
        close = (slope, p) if slope is None else (pytest.approx(slope, abs=2e-6), pytest.approx(p, rel=1e-9))
        assert found[station] == (pairs, *close, trend)


def test_one_odd_year_does_not_change_the_trend(spark):
    rows = [("A", y, m, 10 + 0.1 * (y - 2000) + m) for y in range(2000, 2012) for m in (1, 7)]
    odd = [(s, y, m, -40.0 if y == 2011 else v) for s, y, m, v in rows]
    for months in (rows, odd):
        row = robust_yearly_trend(spark.createDataFrame(
            months, "station_id string, year int, month int, avg_temp double")).first()
        assert row.trend == "increased" and row.slope == pytest.approx(0.1, abs=0.02)


def test_normal_probabilities(spark):
    zs = [0.0, 1e-3, 0.5, 1.96, 2.999999, 3.0, 5.0, 12.0, 30.0]
    found = spark.createDataFrame([(z,) for z in zs], "z double").select(two_sided_p(F.col("z"))).collect()
    assert [r[0] for r in found] == [pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-10) for z in zs]
