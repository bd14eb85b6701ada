"""Streams equal their batch jobs, also after a stop and restart."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import positions_frame, rows_of
from flightlens import schema
from flightlens.operators import reports, sessions
from flightlens.sources.tables import read_positions, table_path
from flightlens.streaming import flights
from flightlens.streaming import reports as live
from flightlens.streaming.versions import read_latest

T0 = 1704067200


def _land(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order``, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def test_position_store_restart_equals_batch(spark, data_root, scratch):
    pos = read_positions(spark, table_path(f"{data_root}/sf0.001", "positions"))
    staged = f"{scratch}/staged"
    _land(pos, staged, 3, ["id"])
    landing = f"{scratch}/landing"
    spark.read.parquet(f"{staged}/part3").write.parquet(landing)  # latest ids land first
    args = (spark, landing, f"{scratch}/store", f"{scratch}/ck")
    live.start_position_store(*args, available_now=True).awaitTermination()
    for p in (1, 2):
        spark.read.parquet(f"{staged}/part{p}").write.mode("append").parquet(landing)
    live.start_position_store(*args, available_now=True).awaitTermination()
    store = live.read_store(spark, f"{scratch}/store")
    assert rows_of(reports.daily_counts(sessions.bubble_flights(store))) == \
        rows_of(reports.daily_counts(sessions.bubble_flights(pos)))


def test_latest_and_period_versions_survive_restart(spark, data_root, scratch):
    pos = read_positions(spark, table_path(f"{data_root}/sf0.001", "positions"))
    staged = f"{scratch}/staged"
    _land(pos, staged, 2, [F.col("ts").desc()])
    landing = f"{scratch}/landing"
    spark.read.parquet(f"{staged}/part1").write.parquet(landing)
    starts = [(live.start_latest_positions, "latest"), (live.start_observation_period, "period")]
    for fn, name in starts:
        fn(spark, landing, f"{scratch}/{name}", f"{scratch}/ck_{name}", available_now=True).awaitTermination()
    spark.read.parquet(f"{staged}/part2").write.mode("append").parquet(landing)
    for fn, name in starts:
        fn(spark, landing, f"{scratch}/{name}", f"{scratch}/ck_{name}", available_now=True).awaitTermination()
    latest = live.ranked_latest(read_latest(spark, f"{scratch}/latest", live._LATEST))
    assert rows_of(latest) == rows_of(reports.latest_positions(pos))
    period = read_latest(spark, f"{scratch}/period", live.PERIOD)
    assert rows_of(period) == rows_of(reports.observation_period(pos))


def test_closed_flights_gap_boundary(spark, scratch):
    landing = f"{scratch}/landing"
    batches = [[("A", 0)], [("A", 3600)], [("A", 7201)], [("Z", 20000)]]
    for i, batch in enumerate(batches):
        rows = [(i * 10 + j, "x", cs, T0 + t, 51.9851, 5.8987, 1.0, 1.0) for j, (cs, t) in enumerate(batch)]
        positions_frame(spark, rows).coalesce(1).write.parquet(f"{landing}/b{i}")
    flights.start_flights(spark, f"{landing}/*", f"{scratch}/out", available_now=True, max_files_per_trigger=1).awaitTermination()
    got = sorted((r.callsign, r.ts - T0) for r in flights.current_flights(spark, f"{scratch}/out", closed_after=3600).collect())
    assert ("A", 3600) in got and ("A", 7201) in got and ("A", 0) not in got and len(got) == 2


@pytest.mark.parametrize("merge_every", [2, 100])
def test_late_reports_correct_flights_after_a_restart(spark, scratch, monkeypatch, merge_every):
    """Reports a day late extend a closed flight, join two and start a new one."""
    monkeypatch.setattr(flights, "MERGE_EVERY", merge_every)
    day = 86400
    landed = [[("A", 0), ("A", 5000), ("B", 0)], [("A", 3 * day), ("C", 3 * day)], [("A", 2500), ("B", 1800)], [("B", 1 * day)]]
    rows = []
    for i, batch in enumerate(landed):
        new = [(i * 10 + j, "x", cs, T0 + t, 51.9851, 5.8987, 1.0, float(t)) for j, (cs, t) in enumerate(batch)]
        positions_frame(spark, new).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        flights.start_flights(spark, f"{scratch}/landing", f"{scratch}/out", available_now=True).awaitTermination()
        rows += new
        cols = ["callsign", "flight_seq", "id", "ts", "gs_kts", "alt_ft"]
        want = rows_of(sessions.bubble_flights(positions_frame(spark, rows)).select(cols))
        assert rows_of(flights.current_flights(spark, f"{scratch}/out").select(cols)) == want
    closed = {(r.callsign, r.first_ts - T0, r.ts - T0) for r in flights.current_flights(spark, f"{scratch}/out", closed_after=3600).collect()}
    assert closed == {("A", 0, 5000), ("B", 0, 1800), ("B", day, day)}
