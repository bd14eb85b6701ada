"""Routes, repairs and rolling counts against brute force. All positions built here are made up for the tests."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from conftest import positions_frame, rows_of
from flightlens import defaults, jobs
from flightlens.functions.geo import within_radius
from flightlens.operators import movements, repairs, routes, sessions
from flightlens.sources.tables import read_positions, table_path


def expected_routes(cells):
    """The stated rule, flight by flight."""
    alike = lambda a, b: len(a & b) / len(a | b)
    times = Counter(cells.values())
    leaders, out = [], {}
    for flight in sorted(cells, key=lambda f: (-times[cells[f]], f)):
        if all(alike(cells[flight], cells[other]) < 0.6 for other in leaders):
            leaders.append(flight)
    for flight, own in cells.items():
        best = max(leaders, key=lambda other: (alike(own, cells[other]), -leaders.index(other)))
        out[flight] = (*best, alike(own, cells[best]))
    return out


@pytest.mark.parametrize("block", [3, 500])
def test_common_routes(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(routes, "BLOCK", block)
    folder, cells = f"{data_root}/sf0.001", defaultdict(set)
    stored = read_positions(spark, table_path(folder, "positions"))
    inside = sessions.sessionize(stored).where(within_radius("lat", "lon", radius_km=20.0))
    for r in inside.collect():
        cells[r.callsign, r.flight_seq].add((math.floor(r.lat * 20), math.floor(r.lon * 20)))
    found = {(r[0], r[1]): (r[2], r[3], r[4]) for r in jobs.common_routes(spark, folder).collect()}
    assert found == expected_routes({f: frozenset(c) for f, c in cells.items()})


def test_settled_ways_are_not_looked_at_again(spark, data_root, monkeypatch):
    """Each search for leaders reads only the ways that resemble none yet."""
    read, match = [], routes._with_leader

    def counted(ways, leaders):
        read.append(ways.count())
        return match(ways, leaders)

    monkeypatch.setattr(routes, "BLOCK", 20)
    monkeypatch.setattr(routes, "_with_leader", counted)
    routes.common_routes(read_positions(spark, table_path(f"{data_root}/sf0.001", "positions"))).count()
    *searches, last = read
    assert len(searches) > 1 and searches == sorted(set(searches), reverse=True) and last == searches[0]


def test_no_flights_no_routes(spark):
    assert routes.common_routes(positions_frame(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_rolling_aircraft(spark, data_root, folder):
    seen = defaultdict(set)
    for r in jobs.store_positions_by_day(spark, f"{data_root}/{folder}").where("icao is not null").select("day", "icao").distinct().collect():
        seen[date.fromisoformat(str(r.day))].add(r.icao)
    found = {date.fromisoformat(r.day): r for r in jobs.rolling_aircraft_counts(spark, f"{data_root}/{folder}").collect()}
    assert found.keys() == seen.keys()
    for day, row in found.items():
        for n in (1, 7, 28):
            exact = len(set().union(*(seen.get(day - timedelta(i), set()) for i in range(n))))
            assert abs(row[f"aircraft_{n}d"] - exact) <= 0.05 * exact


def test_recovered_callsign_choice(spark):
    hour = 3600
    rows = [(1, "a", "KLM1", hour - 10, 52.0, 5.9, None, None), (2, "a", None, hour, 52.0, 5.9, None, None),
            (3, "a", "ABC", hour + 10, 52.0, 5.9, None, None), (4, "a", "", hour + 6, 52.0, 5.9, None, None),
            (5, "a", None, 2 * hour + 10, 52.0, 5.9, None, None), (6, "a", None, 2 * hour + 11, 52.0, 5.9, None, None),
            (7, None, None, hour, 52.0, 5.9, None, None), (8, "", "", hour, 52.0, 5.9, None, None), (9, "A", None, hour, 52.0, 5.9, None, None),
            (10, "b", "Z", 5, 52.0, 5.9, None, None), (11, "b", "Y", 5, 52.0, 5.9, None, None), (12, "b", None, 5, 52.0, 5.9, None, None)]
    stored = positions_frame(spark, rows)
    found = {r.id: r.callsign for r in repairs.recover_callsigns(stored).collect()}
    assert found == {1: "KLM1", 2: "KLM1", 3: "ABC", 4: "ABC", 5: "ABC", 6: None, 7: None, 8: "", 9: None, 10: "Z", 11: "Y", 12: "Y"}
    assert repairs.recover_callsigns(stored.limit(0)).count() == 0


def test_recovery_keeps_odd_rows_and_finds_far_neighbours(spark):
    """Against each row's nearest callsign, with repeated rows, rows without a time and long silences."""
    rows = [(i % 50, ["a", "b", "", None][i % 7 % 4], [None, "", "X", None, "W"][i * i % 5], None if i % 17 == 0 else (i * 7919 % 90) * 400, 52.0, 5.9, float(i % 3), None)
            for i in range(300)] * 2
    expected = []
    for id_, icao, callsign, ts, *rest in rows:
        if not callsign and icao and ts is not None:
            near = [(abs(ts - r[3]), r[3], r[2]) for r in rows if r[1] == icao and r[2] and r[3] is not None and abs(ts - r[3]) <= 3600]
            callsign = min(near)[2] if near else callsign
        expected.append((id_, icao, callsign, ts, *rest))
    assert rows_of(repairs.recover_callsigns(positions_frame(spark, rows))) == sorted(expected, key=repr)


def test_recovery_reads_the_history_twice(spark, data_root):
    """Once for the rows that stay, once for those without a callsign and their neighbours."""
    stored = read_positions(spark, table_path(f"{data_root}/sf0.001", "positions"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = repairs.recover_callsigns(stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan parquet") == 2 and "ReusedExchange" in plan


def test_versions_compared(spark):
    nan = float("nan")
    old = positions_frame(spark, [(1, "a", None, 1, nan, 0.0, 1.0, None), (2, "a", "", 1, 1.0, 1.0, 1.0, 1.0), (3, "a", "", 1, 1.0, 1.0, 1.0, 1.0)])
    new = positions_frame(spark, [(1, "a", None, 1, nan, -0.0, 1.0, None), (2, "b", None, 1, 1.0, 1.0, 1.0, 1.0), (4, None, None, None, None, None, None, None)])
    assert repairs.compare_versions(old, old).count() == 0
    assert rows_of(repairs.compare_versions(old, new)) == [(2, "changed", ("callsign", "icao")), (3, "removed", ()), (4, "added", ())]
    assert rows_of(repairs.compare_versions(new, old)) == [(2, "changed", ("callsign", "icao")), (3, "added", ()), (4, "removed", ())]


def test_encounters_anywhere_on_earth(spark):
    """Against every pair, around cell edges, the equator, the date line and the poles, with repeated and unknown values."""
    draw, rows = random.Random(3), []
    for lat, lon in [(52.0, 5.9), (0.0, 0.0), (-33.9, 180.0), (71.0, -180.0), (89.9, 20.0), (89.99, 179.99), (-89.98, -179.9), (90.0, 0.0)]:
        for _ in range(60):
            aside = draw.uniform(-0.02, 0.02) / max(math.cos(math.radians(lat)), 1e-4)
            rows.append((len(rows), f"{draw.choice('abcde')}{lat}", None, draw.randrange(3) * 5000, max(-90.0, min(90.0, lat + draw.uniform(-0.02, 0.02))),
                         (lon + aside + 180.0) % 360.0 - 180.0, draw.choice([0.0, 900.0, 1000.0, 2000.0, None, math.nan]), None))
    rows += rows[:50] + [(-1, None, None, 0, 52.0, 5.9, 0.0, None), (-2, "", None, 0, 52.0, 5.9, 0.0, None),
             (-3, "e", None, 0, None, 5.9, 0.0, None), (-4, "e", None, 0, math.nan, 5.9, 0.0, None)]

    def apart(a, b):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[4:6], *b[4:6]))
        h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        return 2 * defaults.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))

    expected, known = {}, [r for r in rows if r[1] and r[4] is not None and r[6] is not None and not math.isnan(r[4] + r[6])]
    for a in known:
        for b in known:
            if a[1] < b[1] and a[3] == b[3] and abs(a[6] - b[6]) <= 1000 and apart(a, b) <= 1:
                near = (apart(a, b), abs(a[6] - b[6]))
                expected[a[1], b[1], a[3]] = min(near, expected.get((a[1], b[1], a[3]), near))
    found = {(r.icao_a, r.icao_b, r.first_ts): r for r in movements.aircraft_encounters(positions_frame(spark, rows)).collect()}
    assert found.keys() == expected.keys() and len({a[1:] for a, _, _ in found}) == 8
    for key, r in found.items():
        assert r.last_ts == r.closest_ts == key[2] and (r.distance_km, r.alt_diff_ft) == pytest.approx(expected[key])


def test_encounters_shuffle_reports_once(spark, data_root):
    """Both sides of the comparison read one shuffle of the reports."""
    stored = read_positions(spark, table_path(f"{data_root}/sf0.001", "positions"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = movements.aircraft_encounters(stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize("side", [1, -1])
def test_circles_over_bucket_edges(spark, side):
    """Three rounds in 36 steps each, over two hours, with a pause on the spot."""
    rows = []
    for i in range(109):
        angle = math.radians(10 * i * side)
        rows.append((i, "x", "HELI", 60 * i + (600 if i > 50 else 0), 52 + 0.02 * math.cos(angle), 5.9 + 0.03 * math.sin(angle), None, None))
    rows.append((200, "x", "HELI", 60 * 50 + 30, rows[50][4], rows[50][5], None, None))
    found = movements.holding_patterns(positions_frame(spark, rows)).collect()
    assert [(r.callsign, r.flight_seq, r.first_ts, r.last_ts) for r in found] == [("HELI", 1, 0, 60 * 108 + 600)]
    assert found[0].rounds == pytest.approx(107 / 36, abs=0.02)
