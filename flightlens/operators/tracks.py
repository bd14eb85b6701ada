"""Flight paths over all stored rows (no bubble)."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens import defaults
from flightlens.functions.times import iso_time
from flightlens.operators.reports import _ranked
from flightlens.operators.sessions import flight_rows, flight_sessions, sessionize


def latest_of(sessions: DataFrame, n: int = defaults.TOP_N) -> DataFrame:
    """The ``n`` rows of ``sessions`` with the greatest last_ts, ties by
    callsign: rank, callsign, flight_seq, first_ts, last_ts."""
    order = [F.col("last_ts").desc(), F.col("callsign").asc()]
    return _ranked(sessions.select("callsign", "flight_seq", "first_ts", "last_ts"), order, n).select(
        "rank", "callsign", "flight_seq", "first_ts", "last_ts")


def latest_sessions(positions: DataFrame, n: int = defaults.TOP_N, gap_s: int = defaults.GAP_S) -> DataFrame:
    """The ``n`` flights with the greatest last_ts, ties by callsign.

    Columns: rank, callsign, flight_seq, last_ts.
    """
    return latest_of(flight_sessions(positions, gap_s), n).drop("first_ts")


def points_of(positions: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every stored report of a few ``chosen`` flights (callsign, flight_seq,
    first_ts, last_ts), flat.

    The flights are fetched first, so that the scan of ``positions`` starts at
    the earliest of them: that bound reaches the Parquet reader, and where
    positions are partitioned by ``day`` only those days are read.  A flight is
    the callsign's reports between its first and last time, so the reports are
    matched by broadcast and never shuffled.
    """
    kind = "callsign string, flight_seq long, first_ts long, last_ts long"
    flights = chosen.select("callsign", "flight_seq", "first_ts", "last_ts").collect()
    rows = flight_rows(positions)
    if flights:
        first, last = min(f.first_ts for f in flights), max(f.last_ts for f in flights)
        rows = rows.where(F.col("ts").between(first, last))
        if "day" in positions.columns:
            day = lambda ts: datetime.fromtimestamp(ts, timezone.utc).strftime("%Y-%m-%d")
            rows = rows.where(F.col("day").between(day(first), day(last)))
    flights = positions.sparkSession.createDataFrame(flights, kind).withColumnRenamed("callsign", "c_callsign")
    rows = rows.select("callsign", "id", "ts", "lat", "lon", "alt_ft")
    return (rows.join(F.broadcast(flights), F.expr("callsign = c_callsign and ts between first_ts and last_ts"))
            .select("callsign", "flight_seq", "last_ts", "id", "ts", "lat", "lon", "alt_ft"))


def track_points(positions: DataFrame, n: int = defaults.TOP_N, gap_s: int = defaults.GAP_S) -> DataFrame:
    """Every stored report of the ``n`` most recent flights, flat."""
    return points_of(positions, latest_of(flight_sessions(positions, gap_s), n))


def nested_tracks(points: DataFrame, n: int = defaults.TOP_N) -> DataFrame:
    """Track points nested per callsign.

    One row per callsign: points lists its flights newest first, each flight's
    reports ascending by (ts, id), as {ts (ISO), lat, lon, alt_ft}.
    ``track_rank`` orders callsigns by their newest flight, then callsign.
    """
    grouped = (points.groupBy("callsign")
               .agg(F.max("last_ts").alias("newest"),
                    F.sort_array(F.collect_list(F.struct(
                        (-F.col("last_ts")).alias("k"), "ts", "id", "lat", "lon", "alt_ft")))
                    .alias("pts")))
    order = [F.col("newest").desc(), F.col("callsign").asc()]
    made = F.transform("pts", lambda p: F.struct(iso_time(p["ts"]).alias("ts"), p["lat"].alias("lat"),
                                                 p["lon"].alias("lon"), p["alt_ft"].alias("alt_ft")))
    return (_ranked(grouped, order, n)
            .select(F.col("rank").alias("track_rank"), "callsign", made.alias("points")))


def recent_tracks(positions: DataFrame, n: int = defaults.TOP_N, gap_s: int = defaults.GAP_S) -> DataFrame:
    """Paths of the ``n`` most recent flights (see :func:`nested_tracks`)."""
    return nested_tracks(track_points(positions, n, gap_s), n)


def flight_tracks(positions: DataFrame, gap_s: int = defaults.GAP_S) -> DataFrame:
    """One row per flight with its full path ascending by (ts, id).

    The path is one array per flight, as the export format asks; a callsign
    that never pauses makes one long array.  ``sessionize`` gives the same
    data flat when rows must stay bounded.
    """
    rows = sessionize(positions, gap_s)
    return (rows.groupBy("callsign", "flight_seq")
            .agg(F.sort_array(F.collect_list(F.struct("ts", "id", "lat", "lon", "alt_ft")))
                 .alias("pts"))
            .select("callsign", "flight_seq", F.size("pts").cast("long").alias("n_points"),
                    F.transform("pts", lambda p: F.struct(
                        p["ts"].alias("ts"), p["lat"].alias("lat"), p["lon"].alias("lon"),
                        p["alt_ft"].alias("alt_ft"))).alias("points")))
