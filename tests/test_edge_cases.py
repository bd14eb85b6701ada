"""Hand-built positions that pin the boundary rules of flights and reports."""

import pytest

from conftest import positions_frame
from flightlens.operators import filters, reports, sessions, tracks

T0 = 1704067200  # Monday 2024-01-01 00:00:00 UTC
C = 51.9851      # centre latitude
OUT = 52.0851    # 11.12 km north: stored, but outside the 7.5 km bubble
LON = 5.8987

ROWS = [
    (1, "a1", "AAA", T0 + 0, C, LON, 1000.0, 100.0),
    (2, "a1", "AAA", T0 + 3600, C, LON, 2000.0, 200.0),     # gap of 3600 s continues
    (3, "a1", "AAA", T0 + 7201, C, LON, 3000.0, 300.0),     # gap of 3601 s starts a flight
    (4, "b1", "BBB", T0 + 86390, C, LON, 4000.0, 400.0),    # before midnight
    (5, "b1", "BBB", T0 + 86410, C, LON, 4100.0, None),     # after midnight, NULL last speed
    (6, "c1", "CCC", T0 + 100000, C, LON, 5000.0, 250.0),
    (7, "c1", "CCC", T0 + 103000, OUT, LON, 5100.0, 251.0),  # leaves the bubble
    (8, "c1", "CCC", T0 + 106000, C, LON, None, 252.0),     # returns: two bubble flights
    (9, "d1", "", T0 + 110000, C, LON, 6000.0, 260.0),      # empty callsign
    (10, None, None, T0 + 200000, C, LON, 6100.0, 261.0),   # a day with only NULL icao
    (11, "e1", "EEE", T0 + 518400, C, LON, 7000.0, 270.0),  # Sunday
    (12, "e2", "EEE", T0 + 518400, C, LON, 7100.0, 271.0),  # tied time, shared callsign
    (13, "f1", "FFF", T0 + 600000, OUT, LON, 8000.0, 280.0),  # never in the bubble
]


@pytest.fixture(scope="module")
def positions(spark):
    return positions_frame(spark, ROWS)


@pytest.fixture(scope="module")
def flights(positions):
    return sessions.bubble_flights(positions).cache()


def test_bubble_flights_last_points(flights):
    ids = [r.id for r in flights.orderBy(flights.ts.desc()).collect()]
    assert ids == [12, 8, 6, 5, 3, 2]


def test_daily_counts(flights):
    got = {r.day: r.flights for r in reports.daily_counts(flights).collect()}
    assert got == {"2024-01-01": 2, "2024-01-02": 3, "2024-01-07": 1}


def test_traffic_summary(flights, positions):
    r = reports.traffic_summary(flights, positions).collect()[0]
    assert r.total_flights == 6 and r.days == 3 and r.median_per_day == 2.0
    assert r.first_ts == "2024-01-01T00:00:00+00:00"
    assert r.last_ts == "2024-01-07T22:40:00+00:00"
    assert r.max_per_day == 3 and r.max_per_day_date == "02-01-2024"


def test_summary_on_first_rows(spark):
    five = positions_frame(spark, ROWS[:5])
    r = reports.traffic_summary(sessions.bubble_flights(five), five).collect()[0]
    assert (r.days, r.median_per_day) == (2, 1.5)
    six = positions_frame(spark, ROWS[:6])
    r = reports.traffic_summary(sessions.bubble_flights(six), six).collect()[0]
    assert r.max_per_day == 2 and r.max_per_day_date == "01-01-2024"


def test_summary_on_no_rows(spark):
    empty = positions_frame(spark, [])
    r = reports.traffic_summary(sessions.bubble_flights(empty), empty).collect()[0]
    assert (r.total_flights, r.days, r.median_per_day, r.max_per_day) == (0, 0, 0.0, 0)
    assert r.first_ts is None and r.last_ts is None and r.max_per_day_date is None


def test_heatmap(flights):
    cells = sorted((r.dow, r.hour, r.flights) for r in reports.hourly_heatmap(flights).collect())
    assert cells == [(0, 0, 1), (1, 1, 1), (1, 2, 1), (2, 0, 1), (2, 3, 1), (2, 5, 1)]


def test_top_callsigns(flights):
    got = [(r.callsign, r.flights) for r in reports.top_callsigns(flights).orderBy("rank").collect()]
    assert got == [("AAA", 2), ("CCC", 2), ("BBB", 1), ("EEE", 1)]


def test_speed_and_altitude_values(flights):
    assert sorted(r.gs_kts for r in filters.flight_speeds(flights).collect()) == [200, 250, 252, 271, 300]
    assert sorted(r.alt_ft for r in filters.flight_altitudes(flights).collect()) == [2000, 3000, 4100, 5000, 7100]
    pairs = sorted(tuple(r) for r in filters.speed_altitude_pairs(flights).collect())
    assert pairs == [(200, 2000), (250, 5000), (271, 7100), (300, 3000)]


def test_daily_aircraft_hours(positions):
    got = {r.day: r.flights for r in reports.daily_aircraft_hours(positions).collect()}
    assert got == {"2024-01-01": 4, "2024-01-02": 5, "2024-01-03": 0, "2024-01-07": 3}


def test_latest_positions(positions):
    got = reports.latest_positions(positions).orderBy("rank").collect()
    assert [r.gs_kts for r in got] == [280, 271, 270, 261, 260, 252, 251, 250, None, 400]


def test_recent_tracks_nest_flights_per_callsign(positions):
    got = {r.callsign: [p.ts for p in r.points] for r in tracks.recent_tracks(positions).collect()}
    by_id = {row[0]: row[3] for row in ROWS}

    def iso(i):
        from datetime import datetime, timezone
        return datetime.fromtimestamp(by_id[i], tz=timezone.utc).isoformat()

    assert got["FFF"] == [iso(13)]
    assert got["EEE"] == [iso(11), iso(12)]
    assert got["CCC"] == [iso(6), iso(7), iso(8)]
    assert got["BBB"] == [iso(4), iso(5)]
    assert got["AAA"] == [iso(3), iso(1), iso(2)]
    ranks = [r.callsign for r in tracks.recent_tracks(positions).orderBy("track_rank").collect()]
    assert ranks == ["FFF", "EEE", "CCC", "BBB", "AAA"]


def test_flag_gaps_on_ties(positions):
    got = {r.id: (r.prev_ts, r.is_new_flight) for r in sessions.flag_gaps(positions).collect()}
    assert got[11] == (None, 1)
    assert got[12] == (T0 + 518400, 0)
    assert got[2] == (T0, 0) and got[3] == (T0 + 3600, 1)


def test_nan_and_null_coordinates_are_outside(spark):
    rows = [(1, "x", "NNN", T0, float("nan"), LON, 1.0, 1.0), (2, "x", "NNN", T0, C, float("nan"), 1.0, 1.0),
            (3, "x", "NNN", T0, C, LON, 1.0, 1.0)]
    inside = filters.within_bubble(positions_frame(spark, rows))
    assert [r.id for r in inside.collect()] == [3]
    d = {r.id: r.distance_km for r in filters.with_distance(positions_frame(spark, rows)).collect()}
    assert d[1] != d[1] and d[2] != d[2] and d[3] == 0.0
