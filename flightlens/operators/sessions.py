"""Flights: split each callsign's reports on gaps in time.

A flight is a maximal run of one callsign's reports, ordered by (ts, id),
with no gap over ``gap_s`` seconds (a gap of exactly ``gap_s`` continues the
flight).  Flights are numbered per callsign from 1 (``flight_seq``).

Scale design
------------
A plain ``Window.partitionBy("callsign")`` over the reports sends every
report of a callsign to one task, and one busy callsign (a helicopter that
orbits all day) can hold a large share of all rows.  Instead:

1. Each callsign's reports are cut into time buckets ``floor(ts / gap_s)``.
   Two times in one bucket are less than ``gap_s`` apart, so a bucket never
   contains a flight boundary: every report of a bucket belongs to the same
   flight.
2. One aggregation per (callsign, bucket) keeps the bucket's first and last
   time, its report count and the fields of its latest report
   (``max(struct(ts, id, ...))``).  It combines map-side, so neither a busy
   callsign nor repeated reports move more than one row per task and bucket.
3. A window over the bucket summaries of each callsign (ordered by bucket)
   starts a new flight where the gap from the previous bucket's last time
   exceeds ``gap_s``, and numbers flights with a running sum.  A callsign
   has at most one summary row per active ``gap_s`` period, so this window
   is bounded by the time span, not by the number of reports.
4. Per-flight results aggregate the numbered buckets by
   (callsign, flight_seq), with no further shuffle; per-report results join
   the numbered buckets back on (callsign, bucket).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens import defaults
from flightlens.operators.filters import with_callsign, with_distance, within_bubble, within_capture

_ROW_FIELDS = ["id", "icao", "lat", "lon", "alt_ft", "gs_kts"]


def flight_rows(positions: DataFrame) -> DataFrame:
    """Rows that can form flights: a callsign and a time."""
    return with_callsign(positions).where(F.col("ts").isNotNull())


def _bucket(gap_s: int):
    return F.floor(F.col("ts") / F.lit(int(gap_s))).cast("long")


def time_buckets(rows: DataFrame, gap_s: int = defaults.GAP_S, fields=("id",)) -> DataFrame:
    """One row per (callsign, bucket): first_ts, last_ts, n (reports) and
    ``last``, the struct (ts, id, fields...) of the bucket's latest report."""
    fields = [f for f in dict.fromkeys(["id", *fields])]
    return (rows.groupBy("callsign", _bucket(gap_s).alias("bucket"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("n"),
                 F.max(F.struct("ts", *fields)).alias("last")))


def number_buckets(buckets: DataFrame, gap_s: int = defaults.GAP_S) -> DataFrame:
    """Add ``prev_ts`` (the callsign's latest time before the bucket),
    ``is_new_flight`` and ``flight_seq`` to bucket summaries."""
    w = Window.partitionBy("callsign").orderBy("bucket")
    head = (F.col("prev_ts").isNull()
            | (F.col("first_ts") - F.col("prev_ts") > F.lit(int(gap_s))))
    return (buckets.withColumn("prev_ts", F.lag("last_ts").over(w))
            .withColumn("is_new_flight", F.when(head, 1).otherwise(0))
            .withColumn("flight_seq", F.sum("is_new_flight").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long")))


def numbered_buckets(positions: DataFrame, gap_s: int = defaults.GAP_S, fields=("id",)) -> DataFrame:
    """Bucket summaries of the flight rows, numbered into flights."""
    return number_buckets(time_buckets(flight_rows(positions), gap_s, fields), gap_s)


def sessionize(positions: DataFrame, gap_s: int = defaults.GAP_S) -> DataFrame:
    """Every report with a callsign, with its ``flight_seq``.

    The bucket numbers join back on (callsign, bucket), a key that spreads a
    busy callsign over all its active periods.
    """
    rows = flight_rows(positions).withColumn("bucket", _bucket(gap_s))
    numbers = numbered_buckets(positions, gap_s).select("callsign", "bucket", "flight_seq")
    return rows.join(numbers, ["callsign", "bucket"]).drop("bucket")


def flag_gaps(positions: DataFrame, gap_s: int = defaults.GAP_S) -> DataFrame:
    """Per report with a callsign: ``prev_ts``, the time of the callsign's
    previous report in (ts, id) order, and ``is_new_flight``.

    A report's predecessor lies in its own bucket, or, for the first report of
    a bucket, at the end of the callsign's bucket before.  So a window over
    (callsign, bucket) and the numbered summaries find it.  A busy callsign
    spreads over its active hours.
    """
    rows = flight_rows(positions).select("id", "callsign", "ts", _bucket(gap_s).alias("bucket"))
    earlier = F.lag("ts").over(Window.partitionBy("callsign", "bucket").orderBy("ts", "id"))
    heads = numbered_buckets(positions, gap_s).select(
        "callsign", "bucket", F.col("prev_ts").alias("ts_before"), F.col("is_new_flight").alias("starts"))
    return (rows.withColumn("ts_inside", earlier).join(heads, ["callsign", "bucket"])
            .select("id", "callsign", "ts", F.coalesce("ts_inside", "ts_before").alias("prev_ts"),
                    F.when(F.col("ts_inside").isNull(), F.col("starts")).otherwise(0).cast("int").alias("is_new_flight")))


def flight_sessions(positions: DataFrame, gap_s: int = defaults.GAP_S) -> DataFrame:
    """One row per flight: first_ts, last_ts, points (reports, repeats
    included) and duration_s."""
    return (numbered_buckets(positions, gap_s).groupBy("callsign", "flight_seq")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                 F.sum("n").alias("points"))
            .withColumn("duration_s", F.col("last_ts") - F.col("first_ts"))
            .select("callsign", "flight_seq", "first_ts", "last_ts", "points", "duration_s"))


def flights_from_buckets(numbered: DataFrame, fields) -> DataFrame:
    """The latest report of each flight from numbered bucket summaries."""
    last = (numbered.groupBy("callsign", "flight_seq").agg(F.max("last").alias("last")))
    return last.select("callsign", "flight_seq", F.col("last.id").alias("id"),
                       F.col("last.ts").alias("ts"),
                       *[F.col(f"last.{f}").alias(f) for f in fields if f != "id"])


def last_points(positions: DataFrame, gap_s: int = defaults.GAP_S, fields=_ROW_FIELDS) -> DataFrame:
    """The latest report of every flight (greatest ts, then greatest id).

    Columns: callsign, flight_seq, id, ts and the requested report fields,
    NULLs kept (never filled from earlier reports).
    """
    fields = [f for f in dict.fromkeys(["id", *fields])]
    return flights_from_buckets(numbered_buckets(positions, gap_s, fields), fields)


def bubble_flights(positions: DataFrame, center_lat=defaults.CENTER_LAT,
                   center_lon=defaults.CENTER_LON, radius_km=defaults.BUBBLE_KM,
                   gap_s: int = defaults.GAP_S, fields=("id", "gs_kts", "alt_ft")) -> DataFrame:
    """The flights relation behind the dashboard.

    Reports with a callsign inside the bubble form flights (the fence
    applies before the split); each flight is represented by its last
    point.  Columns: callsign, flight_seq, id, ts and ``fields``
    (gs_kts, alt_ft by default; reports that only count flights can ask for
    fewer and shuffle less).
    """
    inside = within_bubble(flight_rows(positions), center_lat, center_lon, radius_km)
    return last_points(inside, gap_s, list(fields))


def closest_passes(positions: DataFrame, center_lat=defaults.CENTER_LAT, center_lon=defaults.CENTER_LON,
                   radius_km=defaults.BUBBLE_KM, gap_s: int = defaults.GAP_S) -> DataFrame:
    """Each bubble flight's report nearest to the centre (then the earliest,
    then the smallest id), with its distance; nothing is interpolated."""
    inside = with_distance(within_bubble(flight_rows(positions), center_lat, center_lon, radius_km),
                           center_lat, center_lon)
    buckets = inside.groupBy("callsign", _bucket(gap_s).alias("bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min(F.struct("distance_km", "ts", "id", "alt_ft", "gs_kts")).alias("nearest"))
    return (number_buckets(buckets, gap_s).groupBy("callsign", "flight_seq").agg(F.min("nearest").alias("n"))
            .select("callsign", "flight_seq", "n.id", "n.ts", "n.distance_km", "n.alt_ft", "n.gs_kts"))


def flight_density(positions: DataFrame, cells_per_degree: int = 100, center_lat=defaults.CENTER_LAT,
                   center_lon=defaults.CENTER_LON, radius_km=defaults.CAPTURE_KM,
                   gap_s: int = defaults.GAP_S) -> DataFrame:
    """Distinct flights that reported in each map cell of the captured area.

    A bucket lies in one flight, so each bucket's cells are made distinct
    before they meet the flight numbers: the join moves cells, not reports.
    """
    def cell(c):
        return F.floor(F.col(c) * F.lit(float(cells_per_degree))).cast("int").alias(f"{c}_cell")

    cells = (within_capture(flight_rows(positions), center_lat, center_lon, radius_km)
             .select("callsign", _bucket(gap_s).alias("bucket"), cell("lat"), cell("lon")).distinct())
    numbers = numbered_buckets(positions, gap_s).select("callsign", "bucket", "flight_seq")
    return (cells.join(numbers, ["callsign", "bucket"])
            .select("callsign", "flight_seq", "lat_cell", "lon_cell").distinct()
            .groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("flights")))
