"""Sessionization against a brute-force version on generated reports.

Times cluster on and around multiples of the gap, so flights cross many
bucket edges; results must not depend on the gap, input order or
partitioning.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import positions_frame
from flightlens.operators import sessions



def brute_force(rows, gap):
    """(id -> flight_seq) and last point per flight, by sorting each callsign."""
    seq, last = {}, {}
    by_callsign = {}
    for r in rows:
        if r[2]:
            by_callsign.setdefault(r[2], []).append(r)
    for cs, rs in by_callsign.items():
        rs.sort(key=lambda r: (r[3], r[0]))
        n, prev = 0, None
        for r in rs:
            if prev is None or r[3] - prev > gap:
                n += 1
            prev = r[3]
            seq[r[0]] = n
            last[(cs, n)] = r[0]
    return seq, last


reports = st.lists(
    st.tuples(st.sampled_from(["AAA", "BBB", "", None, "ZQH07"]),
              st.integers(min_value=0, max_value=40) .map(lambda k: k * 900)
              | st.sampled_from([3599, 3600, 3601, 7200, 7201, 86399, 86400, 86401])),
    min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(reports, st.sampled_from([900, 3600, 7200]))
def test_sessionize_matches_brute_force(spark, rows, gap):
    data = [(i + 1, "x", cs, 1704067200 + t, 51.9851, 5.8987, float(i), float(i)) for i, (cs, t) in
            enumerate(rows)]
    seq, last = brute_force(data, gap)
    df = positions_frame(spark, data).repartition(3)
    got = {r.id: r.flight_seq for r in sessions.sessionize(df, gap).collect()}
    assert got == seq
    ends = {(r.callsign, r.flight_seq): r.id
            for r in sessions.last_points(df, gap, ["id"]).collect()}
    assert ends == last
    gaps = {r.id: r.is_new_flight for r in sessions.flag_gaps(df, gap).collect()}
    assert sum(gaps.values()) == len(last)
    brute_prev = {}
    for cs in {r[2] for r in data if r[2]}:
        ordered = sorted((r for r in data if r[2] == cs), key=lambda r: (r[3], r[0]))
        for before, row in zip([None] + ordered[:-1], ordered):
            brute_prev[row[0]] = None if before is None else before[3]
    assert {r.id: r.prev_ts for r in sessions.flag_gaps(df, gap).collect()} == brute_prev
