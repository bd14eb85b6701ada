"""Runnable jobs: each reads the tables of one data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds
``positions.parquet``, ``feed_snapshots.parquet`` and ``fences.parquet``.
Jobs that write tables put them in a fresh folder under the shared output
root (see :mod:`flightlens.sources.storage`) and return what they wrote,
read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens import defaults, schema
from flightlens.functions.times import display_date, iso_time, utc_day, utc_hour, utc_weekday
from flightlens.operators import approx, filters, histograms, movements, repairs, reports, routes, sessions, tracks, validation
from flightlens.operators.ingest import ingest
from flightlens.operators.ingest import normalize_reports as normalize
from flightlens.plans import dashboard, incremental, ranges
from flightlens.sources import snapshots as snap
from flightlens.sources import storage
from flightlens.sources.tables import fence, read_positions, read_snapshots, table_path


def _positions(spark, data_dir) -> DataFrame:
    return read_positions(spark, table_path(data_dir, "positions"))


def _snapshots(spark, data_dir) -> DataFrame:
    return read_snapshots(spark, table_path(data_dir, "feed_snapshots"))


def _fence(spark, data_dir, name):
    return fence(spark, table_path(data_dir, "fences"), name)


def _flights(spark, data_dir) -> DataFrame:
    return sessions.bubble_flights(_positions(spark, data_dir))


def _counted(spark, data_dir) -> DataFrame:
    """Bubble flights without speed and altitude, for reports that only count."""
    return sessions.bubble_flights(_positions(spark, data_dir), fields=("id",))


# ---- position filters and enrichments -------------------------------------

def bubble_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows inside the statistics bubble (fence 'bubble')."""
    lat, lon, r = _fence(spark, data_dir, defaults.FENCE_BUBBLE)
    return filters.within_fence(_positions(spark, data_dir), lat, lon, r)


def capture_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows inside the capture fence (fence 'capture')."""
    lat, lon, r = _fence(spark, data_dir, defaults.FENCE_CAPTURE)
    return filters.within_fence(_positions(spark, data_dir), lat, lon, r)


def callsign_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with a callsign, the only rows that can form flights."""
    return filters.with_callsign(_positions(spark, data_dir))


def position_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haversine distance of every stored row from the receiver point."""
    return filters.with_distance(_positions(spark, data_dir)).select("id", "distance_km")


def iso_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row's time as an ISO-8601 UTC string."""
    return _positions(spark, data_dir).select("id", iso_time("ts").alias("iso_time"))


def calendar_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC day, weekday (Sunday 0) and hour of every stored row."""
    return _positions(spark, data_dir).select("id", utc_day("ts").alias("day"),
                                              utc_weekday("ts").alias("dow"),
                                              utc_hour("ts").alias("hour"))


def display_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct UTC day of the history with its 'dd-MM-yyyy' form."""
    days = _positions(spark, data_dir).where(F.col("ts").isNotNull()).select(
        utc_day("ts").alias("day")).distinct()
    return days.select("day", display_date("day").alias("display_date"))


def validate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (id, reason) for stored rows that break a writer guarantee,
    written as a table."""
    out = storage.new_output_dir(spark, "violations")
    storage.write_table(validation.violations(_positions(spark, data_dir)), out)
    return spark.read.parquet(out)


# ---- sessions --------------------------------------------------------------

def flag_flight_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report with a callsign: previous report time and new-flight flag."""
    return sessions.flag_gaps(_positions(spark, data_dir))


def sessionize_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report with a callsign and its flight number."""
    return sessions.sessionize(_positions(spark, data_dir)).select("id", "callsign", "ts", "flight_seq")


def flight_last_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest whole row of every flight over all rows (no bubble)."""
    return sessions.last_points(_positions(spark, data_dir)).select(
        "callsign", "flight_seq", "id", "icao", "ts", "lat", "lon", "alt_ft", "gs_kts")


def flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, report count and duration of every flight (no bubble)."""
    return sessions.flight_sessions(_positions(spark, data_dir))


def bubble_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bubble flights relation, written as a day-partitioned table."""
    out = storage.new_output_dir(spark, "bubble_flights")
    storage.write_by_day(_flights(spark, data_dir), out, mode="errorifexists")
    return storage.read_by_day(spark, out, schema.FLIGHTS).drop("day")


def incremental_daily_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble flights built day by day with resumable per-day output."""
    out = storage.new_output_dir(spark, "incremental_flights")
    return incremental.incremental_flights(spark, _positions(spark, data_dir), out)


# ---- dashboard reports -----------------------------------------------------

def daily_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble flights per UTC day of their last point."""
    return reports.daily_counts(_counted(spark, data_dir))


def daily_counts_range(spark: SparkSession, data_dir: str, start_day: str = "2025-03-10",
                       end_day: str = "2025-03-17") -> DataFrame:
    """Bubble flights per UTC day for days in [start_day, end_day)."""
    return ranges.daily_counts_range(_positions(spark, data_dir), start_day, end_day)


def flight_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: flights and the ascending list of their last-point times."""
    return reports.flight_timeline(_counted(spark, data_dir))


def daily_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total flights, active days and exact median of flights per day."""
    return reports.daily_distribution(
        reports.daily_counts(_counted(spark, data_dir)))


def peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest day by bubble flights (earliest on a tie)."""
    return reports.peak_day(reports.daily_counts(_counted(spark, data_dir)))


def observation_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last report time over all stored rows."""
    return reports.observation_period(_positions(spark, data_dir))


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row traffic summary."""
    positions = _positions(spark, data_dir)
    return reports.traffic_summary(sessions.bubble_flights(positions, fields=("id",)), positions)


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble flights per UTC weekday and hour."""
    return reports.hourly_heatmap(_counted(spark, data_dir))


def callsign_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble flights per callsign."""
    return reports.callsign_counts(_counted(spark, data_dir))


def callsign_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble flights per callsign and day."""
    return reports.callsign_day_counts(_counted(spark, data_dir))


def top_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten callsigns with the most bubble flights."""
    return reports.top_callsigns(_counted(spark, data_dir))


def last10_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent bubble flights."""
    return reports.latest_flights(_flights(spark, data_dir))


def flight_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-point speeds of bubble flights."""
    return filters.flight_speeds(_flights(spark, data_dir))


def flight_altitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-point altitudes of bubble flights."""
    return filters.flight_altitudes(_flights(spark, data_dir))


def speed_altitude_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-point (speed, altitude) of bubble flights where both are known."""
    return filters.speed_altitude_pairs(_flights(spark, data_dir))


def speed_histogram(spark: SparkSession, data_dir: str, width: float = defaults.SPEED_BIN_KTS) -> DataFrame:
    """Last-point speeds binned by ``width`` knots."""
    return histograms.histogram(filters.flight_speeds(_flights(spark, data_dir)), "gs_kts", width)


def altitude_histogram(spark: SparkSession, data_dir: str,
                       width: float = defaults.ALTITUDE_BIN_FT) -> DataFrame:
    """Last-point altitudes binned by ``width`` feet."""
    return histograms.histogram(filters.flight_altitudes(_flights(spark, data_dir)), "alt_ft", width)


def flight_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: bubble flights ended and their shortest, median and longest
    time in view."""
    inside = filters.within_bubble(_positions(spark, data_dir))
    return reports.flight_durations(sessions.flight_sessions(inside))


def latest_raw_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent stored reports, unfiltered."""
    return reports.latest_positions(_positions(spark, data_dir))


def daily_aircraft_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (icao, hour) pairs per UTC day over all raw rows."""
    return reports.daily_aircraft_hours(_positions(spark, data_dir))


def export_flights_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bubble flights as JSON Lines with explicit nulls, read back."""
    out = storage.new_output_dir(spark, "flights_json")
    recs = _flights(spark, data_dir).select("callsign", "flight_seq", iso_time("ts").alias("ts"),
                                            "gs_kts", "alt_ft")
    storage.export_json(recs, out)
    return spark.read.schema(recs.schema).json(out)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard report recomputed and published as JSON."""
    out = storage.new_output_dir(spark, "dashboard")
    return dashboard.refresh_dashboard(spark, _positions(spark, data_dir), out)


# ---- tracks ----------------------------------------------------------------

def latest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent flights over all rows (no bubble)."""
    return tracks.latest_sessions(_positions(spark, data_dir))


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report of the ten most recent flights, flat."""
    return tracks.track_points(_positions(spark, data_dir))


def recent_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of the ten most recent flights nested per callsign."""
    return tracks.recent_tracks(_positions(spark, data_dir))


def flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight's full ordered path."""
    return tracks.flight_tracks(_positions(spark, data_dir))


# ---- estimates -------------------------------------------------------------

def approx_daily_aircraft_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (icao, hour) pairs per UTC day."""
    return approx.approx_daily_aircraft_hours(_positions(spark, data_dir))


def approx_median_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median of bubble flights per active day."""
    return approx.approx_median_per_day(reports.daily_counts(_counted(spark, data_dir)))


def approx_top_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten callsigns with the most bubble flights, with their counts."""
    return approx.approx_top_callsigns(_counted(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of bubble flights' last-point speeds."""
    return approx.approx_quantiles(filters.flight_speeds(_flights(spark, data_dir)), "gs_kts")


def approx_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of bubble flights' last-point altitudes."""
    return approx.approx_quantiles(filters.flight_altitudes(_flights(spark, data_dir)), "alt_ft")


def scatter_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed=None) -> DataFrame:
    """A Bernoulli sample of the speed-altitude pairs."""
    return approx.sample_pairs(filters.speed_altitude_pairs(_flights(spark, data_dir)), fraction, seed)


# ---- feed ingest -----------------------------------------------------------

def parse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed report row per element of each accepted snapshot's array."""
    return snap.parse_snapshots(_snapshots(spark, data_dir))


def rejected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose body is not one JSON object, written as a quarantine table."""
    out = storage.new_output_dir(spark, "quarantine")
    storage.write_table(snap.rejected_snapshots(_snapshots(spark, data_dir)), out)
    return spark.read.schema(schema.FEED_SNAPSHOTS).parquet(out)


def drop_unlocated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed reports with both coordinates."""
    return snap.drop_unlocated(snap.parse_snapshots(_snapshots(spark, data_dir)))


def normalize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed reports renamed to the stored schema, callsigns stripped."""
    return normalize(snap.parse_snapshots(_snapshots(spark, data_dir)))


def _ingest_into_table(spark, data_dir, fence_name, name) -> DataFrame:
    lat, lon, r = _fence(spark, data_dir, fence_name)
    snapshots = _snapshots(spark, data_dir)
    out = storage.new_output_dir(spark, name)
    storage.write_table(snap.rejected_snapshots(snapshots), f"{out}/quarantine")
    batch = ingest(snapshots, lat, lon, r)
    storage.write_by_day(batch, f"{out}/positions", mode="append")
    return storage.read_by_day(spark, f"{out}/positions", batch.schema).drop("day")


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshots to stored rows within the capture fence; rejected
    bodies go to a quarantine table."""
    return _ingest_into_table(spark, data_dir, defaults.FENCE_CAPTURE, "ingest")


def ingest_collector_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standalone collector's ingest: the 5 km 'collector' fence."""
    return _ingest_into_table(spark, data_dir, defaults.FENCE_COLLECTOR, "collector_ingest")


def _stored_copy(spark, data_dir, out) -> None:
    storage.append_positions(_positions(spark, data_dir), out)


def append_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the stored table with the ingested batch appended."""
    out = storage.new_output_dir(spark, "positions_append")
    _stored_copy(spark, data_dir, out)
    lat, lon, r = _fence(spark, data_dir, defaults.FENCE_CAPTURE)
    storage.append_positions(ingest(_snapshots(spark, data_dir), lat, lon, r), out)
    return storage.read_by_day(spark, out).drop("day")


def merge_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the stored table with the ingested batch merged by id."""
    out = storage.new_output_dir(spark, "positions_merge")
    _stored_copy(spark, data_dir, out)
    lat, lon, r = _fence(spark, data_dir, defaults.FENCE_CAPTURE)
    storage.merge_positions(spark, ingest(_snapshots(spark, data_dir), lat, lon, r), out)
    return storage.read_by_day(spark, out).drop("day")


def store_positions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history rewritten as a table partitioned by UTC day."""
    out = storage.new_output_dir(spark, "positions_by_day")
    storage.write_by_day(_positions(spark, data_dir), out, mode="errorifexists")
    return storage.read_by_day(spark, out)


def deduplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history rewritten with every report kept once."""
    out = storage.new_output_dir(spark, "distinct_positions")
    storage.write_by_day(validation.deduplicate_positions(_positions(spark, data_dir)), out, mode="errorifexists")
    return storage.read_by_day(spark, out).drop("day")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, how many snapshots and reports were stored or lost, and why."""
    return validation.ingest_audit(_snapshots(spark, data_dir), *_fence(spark, data_dir, defaults.FENCE_CAPTURE))


def closest_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, how near and how high each bubble flight passed the receiver."""
    return sessions.closest_passes(_positions(spark, data_dir))


def flight_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights over each map cell of 0.01 degrees."""
    return sessions.flight_density(_positions(spark, data_dir))


def quiet_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of over an hour without any stored report."""
    return reports.quiet_periods(_positions(spark, data_dir))


def busiest_hours_by_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per callsign, the hours of day with the most bubble flights."""
    return reports.busiest_hours(_counted(spark, data_dir))


def aircraft_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per aircraft ever received."""
    return reports.aircraft_log(_positions(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble flights per day, hour and airline, with every subtotal."""
    return reports.traffic_cube(_counted(spark, data_dir))


def aircraft_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """When two aircraft came within 1 km and 1,000 ft of each other."""
    return movements.aircraft_encounters(_positions(spark, data_dir))


def resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight's position at each whole minute."""
    return movements.resampled_tracks(_positions(spark, data_dir))


def callsign_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft that used several callsigns during one visit."""
    return movements.callsign_changes(_positions(spark, data_dir))


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that circled, and how many rounds they flew."""
    return movements.holding_patterns(_positions(spark, data_dir))


def common_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the usual routes each flight followed."""
    return routes.common_routes(_positions(spark, data_dir))


def rolling_aircraft_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different aircraft in the day, week and four weeks up to each day, from one
    stored summary a day."""
    out = storage.new_output_dir(spark, "aircraft_summaries")
    storage.write_table(approx.aircraft_summaries(_positions(spark, data_dir)), out)
    return approx.rolling_aircraft(spark.read.parquet(out))


def recover_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history rewritten with missing callsigns filled in."""
    return _recovered(spark, _positions(spark, data_dir))


def _recovered(spark, positions) -> DataFrame:
    out = storage.new_output_dir(spark, "recovered_positions")
    storage.write_by_day(repairs.recover_callsigns(positions), out, mode="errorifexists")
    return storage.read_by_day(spark, out).drop("day")


def history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What keeping every report once and filling in callsigns would change in
    the stored history, which itself stays as it is."""
    return repairs.compare_versions(_positions(spark, data_dir), _recovered(spark, deduplicate_positions(spark, data_dir)))
