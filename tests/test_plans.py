"""Physical plans: pruning reaches the scan, no Python in the hot path,
the top-k join broadcasts a bounded side."""

from flightlens import jobs
from flightlens.operators import tracks


def plan_text(df):
    """The formatted plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_bubble_box_is_pushed_to_parquet(spark, data_root):
    df = jobs.bubble_positions(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "PushedFilters" in text and "GreaterThanOrEqual(lat" in text and "LessThanOrEqual(lon" in text


def test_flight_reports_have_no_python_nodes(spark, data_root):
    for job in (jobs.daily_flight_counts, jobs.traffic_summary, jobs.recent_tracks,
                jobs.sessionize_positions, jobs.parse_snapshots):
        text = plan_text(job(spark, f"{data_root}/sf0.001"))
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_track_points_broadcasts_the_chosen_flights(spark, data_root):
    df = jobs.track_points(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "BroadcastHashJoin" in text and "BroadcastNestedLoopJoin" not in text


def test_column_pruning_reads_only_needed_columns(spark, data_root):
    df = jobs.daily_flight_counts(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<id:bigint,callsign:string,ts:bigint,lat:double,lon:double>" in text


def test_flights_scan_positions_once(spark, data_root):
    text = plan_text(jobs.daily_flight_counts(spark, f"{data_root}/sf0.001"))
    physical = text.split("\n\n")[0]
    assert physical.count("Scan parquet") == 1
    assert physical.count("Exchange") <= 4


def test_track_points_read_only_the_days_of_the_chosen_flights(spark, data_root):
    stored = jobs.store_positions_by_day(spark, f"{data_root}/sf0.001")
    text = plan_text(tracks.track_points(stored))
    scan = next(part for part in text.split("\n\n") if "Scan parquet" in part and "PartitionFilters" in part)
    assert "day" in scan.split("PartitionFilters:")[1].split("\n")[0] and "GreaterThanOrEqual(ts," in scan


def test_gap_flags_scan_positions_twice(spark, data_root):
    physical = plan_text(jobs.flag_flight_gaps(spark, f"{data_root}/sf0.001")).split("\n\n")[0]
    assert physical.count("Scan parquet") == 2
