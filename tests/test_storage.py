"""Written tables: append, replay-safe merge, day partitions, day-by-day flights."""

from conftest import positions_frame, rows_of
from flightlens import schema
from flightlens.operators import sessions
from flightlens.plans import incremental
from flightlens.sources import storage
from flightlens.sources.tables import read_positions, table_path

T0 = 1704067200
ROWS = [
    (1, "a1", "AAA", T0, 51.9851, 5.8987, 1000.0, 100.0),
    (2, "a1", "AAA", T0 + 86400 * 2, 51.9851, 5.8987, None, 110.0),
]


def test_append_keeps_repeats_and_creates_table(spark, scratch):
    path = f"{scratch}/positions"
    batch = positions_frame(spark, ROWS)
    storage.append_positions(batch, path)
    storage.append_positions(batch, path)
    got = storage.read_by_day(spark, path).drop("day")
    assert sorted(r.id for r in got.collect()) == [1, 1, 2, 2]
    days = {r.day for r in storage.read_by_day(spark, path).select("day").collect()}
    assert days == {"2024-01-01", "2024-01-03"}


def test_merge_twice_equals_once(spark, scratch):
    path = f"{scratch}/positions"
    storage.append_positions(positions_frame(spark, ROWS[:1]), path)
    batch = positions_frame(spark, ROWS + [(3, "b1", "BBB", T0 + 5, 52.0, 5.9, None, None)])
    storage.merge_positions(spark, batch, path)
    once = rows_of(storage.read_by_day(spark, path))
    storage.merge_positions(spark, batch, path)
    assert rows_of(storage.read_by_day(spark, path)) == once
    assert sorted(r[0] for r in once) == [1, 2, 3]


def test_incremental_resume_equals_batch(spark, scratch, data_root):
    positions = read_positions(spark, table_path(f"{data_root}/sf0.001", "positions"))
    days = incremental.active_days(positions)
    out = f"{scratch}/flights"
    first = incremental.run_days(spark, positions, out, days, stop_after=5)
    assert first == days[:5]
    rest = incremental.run_days(spark, positions, out, days)
    assert rest == days[5:]
    again = incremental.run_days(spark, positions, out, days)
    assert again == []
    expected = sessions.bubble_flights(positions)
    assert rows_of(incremental.read_flights(spark, out)) == rows_of(expected)
    assert schema.FLIGHTS.fieldNames() == incremental.read_flights(spark, out).columns


def test_export_json_writes_nulls(spark, scratch):
    df = spark.createDataFrame([("AAA", None)], "callsign string, gs_kts double")
    storage.export_json(df, f"{scratch}/out")
    text = "".join(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert '"gs_kts":null' in text


def test_dashboard_counts_match_reports(spark, data_root, scratch):
    from flightlens.plans import dashboard
    positions = read_positions(spark, table_path(f"{data_root}/sf0.001", "positions"))
    published = {r.report: r.rows for r in dashboard.refresh_dashboard(spark, positions, f"{scratch}/d").collect()}
    flights = sessions.bubble_flights(positions)
    expected = dashboard.dashboard_reports(flights, positions)
    assert set(published) == set(expected)
    for name, df in expected.items():
        assert published[name] == df.count(), name
