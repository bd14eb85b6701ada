"""Estimates stay within their error bounds of the exact results."""

import pytest
from pyspark.sql import functions as F

from flightlens import jobs
from flightlens.operators import approx


@pytest.fixture(params=["sf0.001", "odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_top_callsigns(spark, folder):
    exact = {r.callsign: r.flights for r in jobs.callsign_flight_counts(spark, folder).collect()}
    total, tenth = sum(exact.values()), sorted(exact.values(), reverse=True)[:10][-1]
    top = jobs.approx_top_callsigns(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, min(10, len(exact)) + 1))
    assert all(abs(r.est_flights - exact[r.callsign]) <= 0.005 * total for r in top)
    assert all(exact[r.callsign] >= tenth - 0.01 * total for r in top)
    assert {c for c, n in exact.items() if n > tenth + 0.01 * total} <= {r.callsign for r in top}


def test_top_callsigns_with_more_callsigns_than_counters(spark):
    rare = spark.range(20_000).select(F.concat(F.lit("R"), F.col("id")).alias("callsign"))
    often = spark.range(6_000).select(F.concat(F.lit("A"), F.col("id") % 3).alias("callsign"))
    top = approx.approx_top_callsigns(rare.union(often), n=3, tracked=1024).collect()
    assert {r.callsign for r in top} == {"A0", "A1", "A2"}
    assert all(abs(r.est_flights - 2000) <= 26_000 * 3.5 / 1024 for r in top)


def test_quantiles(spark, folder):
    for job, values, column in ((jobs.approx_speed_quantiles, jobs.flight_speeds, "gs_kts"),
                                (jobs.approx_altitude_quantiles, jobs.flight_altitudes, "alt_ft")):
        ranked = sorted(r[0] for r in values(spark, folder).collect())
        slack = max(1, 0.01 * len(ranked))
        for q, value in job(spark, folder).select("q", column).collect():
            below, upto = sum(v < value for v in ranked), sum(v <= value for v in ranked)
            assert below < upto and below - slack <= q * len(ranked) <= upto + slack


def test_median_and_aircraft_hours(spark, folder):
    daily = sorted(r.flights for r in jobs.daily_flight_counts(spark, folder).collect())
    row = jobs.approx_median_per_day(spark, folder).first()
    slack = max(1, 0.01 * len(daily))
    assert row.days == len(daily) and row.median_per_day in daily
    assert any(abs(i - (len(daily) - 1) / 2) <= slack for i, n in enumerate(daily) if n == row.median_per_day)
    exact = {r[0]: r[1] for r in jobs.daily_aircraft_hours(spark, folder).collect()}
    found = {r.day: r.est_flights for r in jobs.approx_daily_aircraft_hours(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(abs(found[d] - n) <= 0.05 * n for d, n in exact.items())


def test_sample(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pairs = [tuple(r) for r in jobs.speed_altitude_pairs(spark, folder).collect()]
    found = [tuple(r) for r in jobs.scatter_sample(spark, folder, fraction=0.2, seed=3).collect()]
    expected = 0.2 * len(pairs)
    assert abs(len(found) - expected) <= 4 * expected ** 0.5 + 1
    assert all(found.count(p) <= pairs.count(p) for p in set(found))
