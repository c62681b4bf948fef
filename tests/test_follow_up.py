"""Snow, regional heat waves, refetch plans and the audit of published summaries."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from meteolake.operators.bulletin import snow_summary
from meteolake.operators.components import connected_components
from meteolake.operators.heat_waves import regional_heat_waves
from meteolake.operators.neighbours import stations_within
from meteolake.operators.patterns import extreme_events
from meteolake.operators.refetch import refetch_plan
from meteolake.operators.summary_audit import audit_published_summaries
from meteolake.plans import climate, landed, station
from meteolake.plans.daily import daily_clean
from meteolake.session import read_table
from tests.sql_check import assert_matches_sql

CASES = [
    (climate.snow_summary, climate.SNOW_SUMMARY_SQL),
    (landed.api_refetch_plan, landed.API_REFETCH_PLAN_SQL),
    (landed.published_summary_audit, landed.PUBLISHED_SUMMARY_AUDIT_SQL),
]


@pytest.mark.parametrize("table", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, request, table, job, sql):
    folder = request.getfixturevalue(table)
    assert_matches_sql(job(spark, folder), folder, sql)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_snow_counts_days_once_and_never_takes_missing_for_zero(spark):
    rows = [("A", "2024-01-01", "2.5", None), ("A", "2024-01-01 00:00", "4", "10"), ("A", "2024/01/02", "0.0", "0"),
            ("A", "2024-01-03", None, "M"), ("A", "2024-02-01", "M", None), ("A", "n/a", "99", "99"),
            ("B", "2024-01-01", None, "3")]
    export = spark.createDataFrame(
        rows, "climate_id string, date_time string, total_snow_cm string, snow_on_grnd_cm string")
    assert sorted(tuple(r) for r in snow_summary(export).collect()) == [
        ("A", 2024, 1, 2, 4.0, 1, 4.0, 10.0, 1), ("A", 2024, 2, 0, None, 0, None, None, 0),
        ("B", 2024, 1, 0, None, 0, None, 3.0, 1)]


# ------------------------------------------------------------ heat waves

EVENTS = "station_id string, start_date date, end_date date, days int, peak double"
PLACES = "station_id string, latitude double, longitude double"


def spell(station_id: str, first: str, last: str, peak: float) -> tuple:
    return station_id, day(first), day(last), (day(last) - day(first)).days + 1, peak


def test_a_heat_wave_wanders_from_station_to_station(spark):
    # A, B and C lie on a line, 111 km apart; D is far away.
    stations = spark.createDataFrame([("A", 50.0, 8.0), ("B", 51.0, 8.0), ("C", 52.0, 8.0), ("D", 10.0, 8.0)], PLACES)
    events = spark.createDataFrame([
        spell("B", "2024-07-01", "2024-07-04", 30.0), spell("A", "2024-07-01", "2024-07-03", 33.0),
        spell("C", "2024-07-04", "2024-07-09", 33.0), spell("A", "2024-07-10", "2024-07-12", 29.0),
        spell("D", "2024-07-02", "2024-07-05", 40.0), spell("gone", "2024-07-02", "2024-07-05", 45.0)], EVENTS)
    found = sorted(tuple(r) for r in regional_heat_waves(events, stations, 150.0).collect())
    assert found == [
        ("A", day("2024-07-01"), day("2024-07-09"), 3, 13, 33.0, "A"),
        ("A", day("2024-07-10"), day("2024-07-12"), 1, 3, 29.0, "A"),
        ("D", day("2024-07-02"), day("2024-07-05"), 1, 4, 40.0, "D")]
    assert len(regional_heat_waves(events, stations, 100.0).collect()) == 5
    assert regional_heat_waves(events.limit(0), stations).collect() == []


def waves_by_brute_force(events, near) -> list[tuple]:
    """Compare every event with every other one and merge their groups."""
    group = {n: {n} for n in range(len(events))}
    for i, a in enumerate(events):
        for j, b in enumerate(events[:i]):
            if (a.station_id, b.station_id) in near and a.start_date <= b.end_date and b.start_date <= a.end_date:
                merged = group[i] | group[j]
                for n in merged:
                    group[n] = merged
    found = []
    for members in {min(g): g for g in group.values()}.values():
        wave = [events[n] for n in members]
        first = min((e.start_date, e.station_id) for e in wave)
        peak, peak_station = min((-e.peak, e.station_id) for e in wave)
        found.append((first[1], first[0], max(e.end_date for e in wave), len({e.station_id for e in wave}),
                      sum(e.days for e in wave), -peak, peak_station))
    return sorted(found)


@pytest.mark.parametrize("table", ["sf_small", "odd_dir"])
def test_heat_waves_match_brute_force(spark, request, table):
    folder = request.getfixturevalue(table)
    stations = read_table(spark, folder, "stations")
    known = {r.station_id for r in stations.collect()}
    events = [e for e in extreme_events(daily_clean(spark, folder)).collect() if e.station_id in known]
    near = {(r.station_id, r.neighbour_id) for r in stations_within(stations, 200.0).collect()}
    assert sorted(tuple(r) for r in climate.regional_heat_waves(spark, folder).collect()) == waves_by_brute_force(
        events, near)


def test_components_of_a_long_path_a_star_and_structs(spark):
    nodes = list(range(100, 160))
    random.Random(2).shuffle(nodes)
    edges = [*zip(nodes, nodes[1:]), *[(7, n) for n in range(8, 40)], (8, 7), (7, 7), (500, 500)]
    expected = {**{n: 100 for n in nodes}, **{n: 7 for n in range(7, 40)}}
    table = spark.createDataFrame(edges, "a long, b long")
    assert {r.node: r.component for r in connected_components(table).collect()} == expected
    pairs = table.select(*[F.struct(F.lit("x").alias("kind"), F.col(c).alias("n")).alias(c) for c in "ab"])
    assert {r.node.n: r.component.n for r in connected_components(pairs).collect()} == expected
    assert connected_components(table.limit(0)).collect() == []


# --------------------------------------------------------------- refetch

def test_refetch_plan_by_hand(spark):
    def body(*days):
        return json.dumps([{"date": d, "avg_temp": 1.0} for d in days])

    def response(number, query, status, text, station_id="A", at="2024-01-05 00:00:00"):
        return number, station_id, f"https://weather.test/daily?{query}", dt.datetime.fromisoformat(at + "+00:00"), status, text

    rows = [
        response(1, "start=2024-01-01&end=2024-01-04", 503, "{}"),
        response(2, "end=2024-01-09&restart=x&start=2024-01-03", 200, body("2024-01-03"), at="2024-01-08 23:59:59"),
        response(3, "start=2024-01-04&end=2024-01-05", 404, None, at="2024-01-08 23:59:59"),
        response(4, "start=2024-01-05&end=2024-01-01", 503, None), response(5, "start=2024-02-30&end=2024-03-01", 503, None),
        response(6, "start=2023-01-01", 503, None), response(7, "start=2024-01-02&end=2024-01-02", 429, None, "B"),
        response(8, "start=2024-01-02&end=2024-01-02", 200, body("2024-01-02"), "C"),
    ]
    responses = spark.createDataFrame(rows, "response_id long, station_id string, request_url string, "
                                            "requested_at timestamp, http_status int, body string")
    assert sorted(tuple(r) for r in refetch_plan(responses).collect()) == [
        ("A", day("2024-01-01"), day("2024-01-02"), 2, 1, 503), ("A", day("2024-01-04"), day("2024-01-08"), 5, 3, 404),
        ("B", day("2024-01-02"), day("2024-01-02"), 1, 1, 429)]
    assert refetch_plan(responses.limit(0)).collect() == []


# ----------------------------------------------------------------- audit

PUBLISHED = "summary_id long, station_id string, published_at timestamp, document string"


def test_published_figures_are_held_against_the_current_ones(spark):
    def document(labels, *figures):
        return json.dumps({"chart_data": dict(zip(("labels", "min_temp", "max_temp", "mean_temp"), (labels, *figures)))})

    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    published = spark.createDataFrame([
        (1, "A", late, document(["Jan"], [9.0], [9.0], [9.0])),
        (2, "A", late, document(["JAN", "feb", "jan", "Mai", "Mar"], [1.0, 2.0, 7.0, 7.0], [3.0, 4.0], [2.0, None])),
        (3, "A", early, document(["Jan"], [8.0], [8.0], [8.0])), (4, "A", dt.datetime(2024, 3, 1), "{broken"),
        (5, "C", early, document(["Jan"], [1.0], [1.0], [1.0])), (6, "C", late, document([], [], [], []))], PUBLISHED)
    current = spark.createDataFrame(
        [("A", 1, 1.0, 3.0, 2.0), ("A", 2, 2.0, 4.0, 3.0), ("A", 4, 0.0, 0.0, 0.0), ("B", 1, 1.0, 1.0, 1.0),
         ("C", 1, 1.0, 1.0, 1.0)], "station_id string, month int, min_temp double, max_temp double, avg_temp double")
    found = {(r[0], r[1]): tuple(r)[2:] for r in audit_published_summaries(published, current).collect()}
    assert found == {
        ("A", 1): (2, "match", 2.0, 2.0, 0.0), ("A", 2): (2, "differs", None, 3.0, None),
        ("A", 3): (2, "published_only", None, None, None), ("A", 4): (2, "current_only", None, 0.0, None),
        ("B", 1): (None, "current_only", None, 1.0, None), ("C", 1): (6, "current_only", None, 1.0, None)}


def test_freshly_published_summaries_match(spark, sf_tiny):
    documents = station.summary_documents_from_rows(station.station_rows(spark, sf_tiny)).select(
        F.xxhash64("station_id").alias("summary_id"), "station_id", F.current_timestamp().alias("published_at"),
        F.to_json(F.struct("chart_data", "insights"), {"ignoreNullFields": "false"}).alias("document"))
    current = station.month_profile_rounded(spark, sf_tiny)
    found = audit_published_summaries(documents, current)
    assert {r.status for r in found.collect()} == {"match"} and found.count() == current.count()
