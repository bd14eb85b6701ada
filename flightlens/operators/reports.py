"""Dashboard reports over the flights relation and over raw positions.

Every report takes a flights DataFrame (callsign, flight_seq, id, ts,
gs_kts, alt_ft) or the positions table, so a caller computing several
reports can build the flights once and persist or write it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens import defaults
from flightlens.functions.times import (display_date, iso_time, utc_day, utc_hour,
                                        utc_weekday)


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the UTC ``day`` ('yyyy-MM-dd'), ``dow`` (Sunday 0) and ``hour``."""
    return df.select("*", utc_day(ts).alias("day"), utc_weekday(ts).alias("dow"),
                     utc_hour(ts).alias("hour"))


def _ranked(top: DataFrame, order, n: int) -> DataFrame:
    """Take the first ``n`` rows in ``order`` (a bounded top-k) and number them.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps
    its own n best rows, so only n rows per task reach the final merge.
    The numbering window then runs over at most n rows.
    """
    chosen = top.orderBy(*order).limit(n)
    return chosen.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_counts(flights: DataFrame) -> DataFrame:
    """Flights per UTC day of their last point; days without flights absent."""
    return (flights.groupBy(utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("flights")).orderBy("day"))


def flight_timeline(flights: DataFrame) -> DataFrame:
    """Per day: the count and the ascending list of {day, ts} of last points.

    One list per day keeps every group bounded by a day's flights.
    """
    return (flights.select(utc_day("ts").alias("day"), "ts")
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.sort_array(F.collect_list(F.struct("day", "ts"))).alias("detail"))
            .orderBy("day"))


def daily_distribution(daily: DataFrame) -> DataFrame:
    """Total flights, active days and the exact median of the daily counts.

    The median averages the middle two on an even number of days; with no
    flights the row is 0, 0, 0.0.  The input has one row per active day.
    """
    return daily.agg(
        F.coalesce(F.sum("flights"), F.lit(0)).cast("long").alias("total_flights"),
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.median("flights").cast("double"), F.lit(0.0)).alias("median_per_day"))


def peak_day(daily: DataFrame) -> DataFrame:
    """The busiest day and its count; the earliest day wins a tie.

    With no flights: 0 and NULL.
    """
    best = F.min_by("day", F.struct(-F.col("flights"), F.col("day")))
    return daily.agg(F.coalesce(F.max("flights"), F.lit(0)).cast("long").alias("max_per_day"),
                     best.alias("max_per_day_date"))


def observation_period(positions: DataFrame) -> DataFrame:
    """Smallest and largest ts over all stored rows (NULL when empty)."""
    return positions.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def traffic_summary(flights: DataFrame, positions: DataFrame) -> DataFrame:
    """One row: total_flights, first_ts, last_ts (ISO), days, median_per_day,
    max_per_day and max_per_day_date ('dd-MM-yyyy').

    Each part is a one-row aggregate, so the cross join joins three single
    rows; no flight list reaches the driver.
    """
    daily = flights.groupBy(utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("flights"))
    dist = daily_distribution(daily)
    peak = peak_day(daily)
    period = observation_period(positions)
    return (dist.crossJoin(period).crossJoin(peak)
            .select("total_flights", iso_time("first_ts").alias("first_ts"),
                    iso_time("last_ts").alias("last_ts"), "days", "median_per_day",
                    "max_per_day", display_date("max_per_day_date").alias("max_per_day_date")))


def hourly_heatmap(flights: DataFrame) -> DataFrame:
    """Flights per UTC weekday (Sunday 0) and hour of their last point."""
    return (flights.groupBy(utc_weekday("ts").alias("dow"), utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("flights")).orderBy("dow", "hour"))


def callsign_counts(flights: DataFrame) -> DataFrame:
    """Flights (not reports) per callsign."""
    return flights.groupBy("callsign").agg(F.count(F.lit(1)).alias("flights"))


def callsign_day_counts(flights: DataFrame) -> DataFrame:
    """Flights per callsign and UTC day of the last point."""
    return (flights.groupBy("callsign", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("flights")))


def top_callsigns(flights: DataFrame, n: int = defaults.TOP_N) -> DataFrame:
    """The ``n`` callsigns with the most flights; ties by callsign."""
    order = [F.col("flights").desc(), F.col("callsign").asc()]
    return _ranked(callsign_counts(flights), order, n).select("rank", "callsign", "flights")


def latest_flights(flights: DataFrame, n: int = defaults.TOP_N) -> DataFrame:
    """The ``n`` most recent flights by last-point time, ties by callsign."""
    order = [F.col("ts").desc(), F.col("callsign").asc()]
    return (_ranked(flights.select("ts", "callsign", "gs_kts", "alt_ft"), order, n)
            .select("rank", iso_time("ts").alias("ts"), "callsign", "gs_kts", "alt_ft"))


def latest_positions(positions: DataFrame, n: int = defaults.TOP_N) -> DataFrame:
    """The ``n`` most recent stored reports, unfiltered (ts desc, id desc)."""
    order = [F.col("ts").desc(), F.col("id").desc()]
    return (_ranked(positions.select("id", "ts", "callsign", "gs_kts", "alt_ft"), order, n)
            .select("rank", iso_time("ts").alias("ts"), "callsign", "gs_kts", "alt_ft"))


def daily_aircraft_hours(positions: DataFrame) -> DataFrame:
    """Per UTC day with rows: distinct (icao, UTC hour) pairs among rows with
    an icao; a day whose rows all lack icao shows 0.

    The distinct pairs are found by a first aggregation on (day, hour, icao)
    with map-side combine; the per-day count then runs on those pairs, so
    no task collects a day's set of aircraft.
    """
    pairs = (positions.where(F.col("ts").isNotNull())
             .groupBy(utc_day("ts").alias("day"), utc_hour("ts").alias("hour"), "icao")
             .agg(F.lit(1).alias("one")))
    return (pairs.groupBy("day")
            .agg(F.count("icao").alias("flights")).orderBy("day"))


def flight_durations(sessions: DataFrame) -> DataFrame:
    """Per UTC day of the flights' last report: how many flights ended and
    the shortest, median and longest time in view (last minus first report).

    Takes flight sessions (callsign, flight_seq, first_ts, last_ts, ...).
    """
    return (sessions.groupBy(utc_day("last_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.min("duration_s").alias("min_duration_s"),
                 F.median("duration_s").cast("double").alias("median_duration_s"),
                 F.max("duration_s").alias("max_duration_s"))
            .orderBy("day"))


def quiet_periods(positions: DataFrame, threshold_s: int = defaults.GAP_S) -> DataFrame:
    """Stretches of more than ``threshold_s`` seconds without any report.

    Reports of one time bucket are never that far apart, so only each bucket's
    first and last time are compared: one row per hour of history at most.
    """
    buckets = (positions.groupBy(F.floor(F.col("ts") / int(threshold_s)).alias("bucket"))
               .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    before = F.lag("last_ts").over(Window.orderBy("bucket"))
    return (buckets.select(before.alias("from_ts"), F.col("first_ts").alias("to_ts"))
            .withColumn("quiet_s", F.col("to_ts") - F.col("from_ts")).where(F.col("quiet_s") > int(threshold_s)))


def busiest_hours(flights: DataFrame) -> DataFrame:
    """Per callsign, the UTC hours of day with the most flights; ties all appear."""
    counts = flights.groupBy("callsign", utc_hour("ts").alias("hour")).agg(F.count("*").alias("flights"))
    most = F.max("flights").over(Window.partitionBy("callsign"))
    return counts.withColumn("most", most).where("flights = most").drop("most")


def aircraft_log(positions: DataFrame) -> DataFrame:
    """Per aircraft address: first and last report, active days and callsigns."""
    callsign = F.when(F.col("callsign") != "", F.col("callsign"))
    return (positions.where(F.col("icao").isNotNull()).groupBy("icao")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.size(F.collect_set(F.floor(F.col("ts") / 86400))).cast("long").alias("days"),
                 F.sort_array(F.collect_set(callsign)).alias("callsigns")))


def traffic_cube(flights: DataFrame) -> DataFrame:
    """Flights per UTC day, hour and airline, with 'all' in place of each for
    every subtotal. A callsign of three capital letters and a digit names its
    airline; the rest is 'other'."""
    airline = F.when(F.col("callsign").rlike("\\A[A-Z]{3}[0-9]"), F.substring("callsign", 1, 3)).otherwise("other")
    parts = flights.select(utc_day("ts").alias("day"), F.lpad(utc_hour("ts").cast("string"), 2, "0").alias("hour"), airline.alias("airline"))
    cube = parts.cube("day", "hour", "airline").agg(F.count(F.lit(1)).alias("flights")).where("flights > 0")
    return cube.select(*[F.coalesce(c, F.lit("all")).alias(c) for c in ("day", "hour", "airline")], "flights")
