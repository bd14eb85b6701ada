"""How aircraft move in time and relative to each other: encounters, one
position a minute, rounds flown, and callsigns that overlap."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens import defaults
from flightlens.functions.geo import haversine_km
from flightlens.operators.sessions import _bucket, flight_rows, flight_sessions, number_buckets, numbered_buckets

#: Callsign periods are matched inside spans of this many seconds.
SPAN_S = 6 * 3600
#: Map cells are this many times as wide as the distance that counts as close. Wider
#: ones list fewer reports twice, but compare more that are far apart.
CELL_WIDTH = 4


def _lon_cells(band: Column, height: float) -> Column:
    """Number of cells around the Earth in a band of latitude, none narrower than
    the bands are high, as seen from the band itself or one beside it."""
    widest = F.radians(F.least((F.greatest(F.abs(band), F.abs(band + 1)) + 1) * height, F.lit(90.0)))
    return F.greatest(F.floor(F.cos(widest) * (360.0 / height)), F.lit(1)).cast("int")


def aircraft_encounters(positions: DataFrame, within_km: float = 1.0, within_ft: float = 1000.0,
                        gap_s: int = defaults.GAP_S) -> DataFrame:
    """When two aircraft were close at the same second, one row per encounter:
    its first and last close moment and the nearest one.

    The map is cut into cells ``CELL_WIDTH`` times as wide as ``within_km``. A
    report is listed in each cell that the square of side ``within_km`` around it
    touches. The squares of two close reports overlap, so they share a cell, and
    only reports that share one at the same second are compared. Repeated reports
    count once, and so do pairs that share several cells.
    """
    height = CELL_WIDTH * math.degrees(within_km / defaults.EARTH_RADIUS_KM) * 1.000001

    def touched(place: Column) -> Column:
        """The cells within half of ``within_km`` of a place, which is given in cells."""
        return F.sequence(F.floor(place - 0.5 / CELL_WIDTH).cast("int"), F.floor(place + 0.5 / CELL_WIDTH).cast("int"))

    known = [~F.isnan(c) for c in ("lat", "lon", "alt_ft")]
    seen = positions.where("icao <> ''").where(known[0] & known[1] & known[2]).select("ts", "icao", "lat", "lon", "alt_ft").distinct()
    listed = seen.select("*", F.explode(touched(F.col("lat") / height)).alias("band")).withColumn("cells", _lon_cells(F.col("band"), height))
    listed = listed.select("*", F.explode(touched((F.col("lon") + 180.0) / 360.0 * F.col("cells"))).alias("at")).select(
        "ts", "band", F.pmod("at", "cells").alias("cell"), "icao", "lat", "lon", "alt_ft")
    pairs = listed.alias("a").join(listed.alias("b"), F.expr("a.ts = b.ts and a.band = b.band and a.cell = b.cell and a.icao < b.icao"))
    pairs = pairs.select(F.struct(F.col("a.icao").alias("icao_a"), F.col("b.icao").alias("icao_b")).alias("callsign"), "a.ts",
                         F.abs(F.col("a.alt_ft") - F.col("b.alt_ft")).alias("alt_diff_ft"),
                         haversine_km("b.lat", "b.lon", F.col("a.lat"), F.col("a.lon")).alias("distance_km"))
    close = pairs.where((F.col("alt_diff_ft") <= within_ft) & (F.col("distance_km") <= within_km))
    buckets = close.groupBy("callsign", _bucket(gap_s).alias("bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min(F.struct("distance_km", "alt_diff_ft", "ts")).alias("nearest"))
    return (number_buckets(buckets, gap_s).groupBy("callsign", "flight_seq")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.min("nearest").alias("n"))
            .select("callsign.icao_a", "callsign.icao_b", "first_ts", "last_ts", F.col("n.ts").alias("closest_ts"), "n.distance_km", "n.alt_diff_ft"))


def _with_next(positions: DataFrame, gap_s: int) -> DataFrame:
    """Each flight's reports, one a second, with ``next``, the one after it.

    The next report of a bucket's last one opens the callsign's following bucket,
    which the bucket summaries know; so no window spans more than a bucket.
    """
    own = F.struct("ts", "lat", "lon", "alt_ft")
    rows = flight_rows(positions).groupBy("callsign", "ts").agg(F.max(F.struct("id", "lat", "lon", "alt_ft")).alias("r")).select(
        "callsign", "ts", "r.lat", "r.lon", "r.alt_ft", _bucket(gap_s).alias("bucket"))
    following = Window.partitionBy("callsign").orderBy("bucket")
    heads = number_buckets(rows.groupBy("callsign", "bucket").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min(own).alias("head")), gap_s)
    heads = heads.select("callsign", "bucket", "flight_seq", F.when(F.lead("is_new_flight").over(following) == 0, F.lead("head").over(following)).alias("next_head"))
    rows = rows.withColumn("next", F.lead(own).over(Window.partitionBy("callsign", "bucket").orderBy("ts"))).join(heads, ["callsign", "bucket"])
    return rows.withColumn("next", F.coalesce("next", "next_head"))


def resampled_tracks(positions: DataFrame, every_s: int = 60, gap_s: int = defaults.GAP_S) -> DataFrame:
    """A position of every flight at each whole minute from its first to its last
    report, on the straight line between the reports around it.

    Each report answers for the minutes up to the next one.
    """
    rows = _with_next(positions, gap_s)
    first = F.ceil(F.col("ts") / every_s) * every_s
    last = F.coalesce(F.col("next.ts") - 1, "ts")
    rows = rows.withColumn("first", first).withColumn("last", last).where("first <= last")
    rows = rows.select("*", F.explode(F.sequence("first", "last", F.lit(every_s).cast("long"))).alias("minute"))
    exact = F.col("minute") == F.col("ts")
    part = (F.col("minute") - F.col("ts")) / (F.col("next.ts") - F.col("ts"))
    between = lambda c: F.when(exact, F.col(c)).otherwise(F.col(c) + part * (F.col(f"next.{c}") - F.col(c))).alias(c)
    return rows.select("callsign", "flight_seq", F.col("minute").alias("ts"), between("lat"), between("lon"), between("alt_ft"),
                       F.when(exact, 0).otherwise(F.col("next.ts") - F.col("ts")).cast("long").alias("gap_s"))


def _turn(before: Column, after: Column) -> Column:
    """Change of course in degrees, right positive; 0 for a full reversal, which
    has no side."""
    turn = F.pmod(after - before + 180.0, F.lit(360.0)) - 180.0
    return F.when(F.abs(turn) >= 180.0 - 1e-6, 0.0).otherwise(turn)


def holding_patterns(positions: DataFrame, least_rounds: float = 1.0, least_leg_km: float = 0.1, gap_s: int = defaults.GAP_S) -> DataFrame:
    """Flights that circled ``least_rounds`` times or more, with the rounds flown:
    the largest turn to one side over any stretch of the flight, in full circles.

    Legs shorter than ``least_leg_km`` have no course and are skipped. Running
    sums of the turns are taken inside each bucket; a bucket passes on its first
    and last course and how far its sum went either way, which is enough to carry
    the sum over the whole flight.
    """
    rows = _with_next(positions, gap_s)
    lat, to_lat, aside = F.radians("lat"), F.radians("next.lat"), F.radians(F.col("next.lon") - F.col("lon"))
    course = F.degrees(F.atan2(F.sin(aside) * F.cos(to_lat), F.cos(lat) * F.sin(to_lat) - F.sin(lat) * F.cos(to_lat) * F.cos(aside)))
    length = haversine_km("next.lat", "next.lon", F.col("lat"), F.col("lon"))
    legs = rows.where((length >= least_leg_km) & ~F.isnan(length)).select("callsign", "flight_seq", "bucket", "ts", course.alias("course"))
    inside, flight = Window.partitionBy("callsign", "flight_seq", "bucket").orderBy("ts"), Window.partitionBy("callsign", "flight_seq").orderBy("bucket")
    turned = F.sum(F.coalesce(_turn(F.lag("course").over(inside), F.col("course")), F.lit(0.0))).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    parts = legs.withColumn("turned", turned).groupBy("callsign", "flight_seq", "bucket").agg(
        F.min("turned").alias("low"), F.max("turned").alias("high"), F.max_by("turned", "ts").alias("total"),
        F.min_by("course", "ts").alias("first"), F.max_by("course", "ts").alias("last"))
    parts = parts.withColumn("joint", F.coalesce(_turn(F.lag("last").over(flight), F.col("first")), F.lit(0.0)))
    start = F.sum(F.col("joint") + F.col("total")).over(flight.rowsBetween(Window.unboundedPreceding, 0)) - F.col("total")
    rounds = parts.withColumn("start", start).groupBy("callsign", "flight_seq").agg(
        ((F.max(F.col("start") + F.col("high")) - F.min(F.col("start") + F.col("low"))) / 360.0).alias("rounds"))
    return flight_sessions(positions, gap_s).join(rounds.where(F.col("rounds") >= least_rounds), ["callsign", "flight_seq"]).select(
        "callsign", "flight_seq", "first_ts", "last_ts", "rounds")


def callsign_changes(positions: DataFrame, gap_s: int = defaults.GAP_S) -> DataFrame:
    """Pairs of an aircraft's flights under different callsigns that overlap or
    follow each other within ``gap_s``.

    An aircraft's periods are matched inside spans of time: the earlier one is
    listed in every span in which another may follow, the later one in that of its
    start. So a long history isn't compared with itself, and no pair comes twice.
    """
    buckets = flight_rows(positions).where("icao <> ''").groupBy("callsign", _bucket(gap_s).alias("bucket"), "icao").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    numbers = numbered_buckets(positions, gap_s).select("callsign", "bucket", "flight_seq")
    periods = buckets.join(numbers, ["callsign", "bucket"]).groupBy("icao", "callsign", "flight_seq").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    span = lambda ts: F.floor(ts / SPAN_S)
    earlier = periods.select("icao", F.col("callsign").alias("from_callsign"), F.col("flight_seq").alias("from_seq"), F.col("first_ts").alias("from_ts"),
                             F.col("last_ts").alias("until_ts"), F.explode(F.sequence(span(F.col("first_ts")), span(F.col("last_ts") + gap_s))).alias("span"))
    later = periods.withColumn("span", span(F.col("first_ts")))
    before = (F.struct("from_ts", "until_ts", "from_callsign") < F.struct("first_ts", "last_ts", "callsign")) & (F.col("from_callsign") != F.col("callsign"))
    return (earlier.join(later, ["icao", "span"]).where(before & (F.col("first_ts") - F.col("until_ts") <= gap_s))
            .select("icao", "from_callsign", "from_seq", F.col("callsign").alias("to_callsign"), F.col("flight_seq").alias("to_seq"),
                    (F.col("first_ts") - F.col("until_ts")).alias("gap_s")))
