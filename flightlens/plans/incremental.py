"""Bubble flights built one UTC day at a time, resumable after any day.

Days are processed in ascending order, so a day's reports always come after
every report already processed.  Per callsign only a little state carries
over: how many flights it has had and its last flight's last point.  Each
day:

1. the day's bubble reports are numbered into local flights (the same
   sessionization as the batch job, on one day of data);
2. a callsign's first local flight continues its previous flight when the
   gap from that flight's last point is at most ``gap_s``; flight numbers
   are offset by the callsign's flight count;
3. the flights touched that day are appended to the output table, then
   the new per-callsign state is appended to the state table; a day with a
   state partition is complete.

Appends of a day that is re-run after a failure produce identical rows, and
every reader takes the greatest version per key, so a replay changes
nothing.  The final flights are the latest version of each
(callsign, flight_seq) over all days.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens import defaults
from flightlens.operators.filters import within_bubble
from flightlens.operators.sessions import flight_rows, number_buckets, time_buckets
from flightlens.sources.paths import exists
from flightlens.sources.storage import day_start

_STATE = T.StructType([
    T.StructField("callsign", T.StringType()),
    T.StructField("flights", T.LongType()),
    T.StructField("last", T.StructType([
        T.StructField("ts", T.LongType()), T.StructField("id", T.LongType()),
        T.StructField("gs_kts", T.DoubleType()), T.StructField("alt_ft", T.DoubleType())])),
    T.StructField("day", T.StringType()),
])
_FLIGHTS = T.StructType([
    T.StructField("callsign", T.StringType()), T.StructField("flight_seq", T.LongType()),
    T.StructField("id", T.LongType()), T.StructField("ts", T.LongType()),
    T.StructField("gs_kts", T.DoubleType()), T.StructField("alt_ft", T.DoubleType()),
    T.StructField("day", T.StringType()),
])


def _read(spark, path, sch):
    if not exists(spark, path):
        return spark.createDataFrame([], sch)
    return spark.read.schema(sch).parquet(path)


def completed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Days whose flights and state are both written (the state is written last)."""
    return _read(spark, f"{out_dir}/state", _STATE).select("day").distinct()


def day_flights(positions: DataFrame, state: DataFrame, day: str, center_lat, center_lon,
                radius_km, gap_s: int) -> DataFrame:
    """Flights touched on ``day``, numbered over the whole history."""
    lo = day_start(day)
    rows = positions.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(lo + 86400)))
    inside = within_bubble(flight_rows(rows), center_lat, center_lon, radius_km)
    numbered = number_buckets(time_buckets(inside, gap_s, ["id", "gs_kts", "alt_ft"]), gap_s)
    local = (numbered.groupBy("callsign", "flight_seq")
             .agg(F.min("first_ts").alias("first_ts"), F.max("last").alias("last")))
    prev = state.select("callsign", F.col("flights").alias("prev_flights"),
                        F.col("last.ts").alias("prev_last_ts"))
    carry = F.when((F.col("flight_seq") == 1)
                   & (F.col("first_ts") - F.col("prev_last_ts") <= F.lit(int(gap_s))), 1).otherwise(0)
    # The first local flight of a callsign carries its first_ts; every local
    # flight is shifted by the callsign's flight count, less one when the
    # first local flight continues the previous one.
    first_carry = F.max(carry).over(Window.partitionBy("callsign"))
    return (local.join(prev, "callsign", "left")
            .select("callsign", "flight_seq", "last", F.coalesce("prev_flights", F.lit(0)).alias("pf"),
                    first_carry.alias("carry"))
            .select("callsign", (F.col("flight_seq") + F.col("pf") - F.col("carry")).cast("long")
                    .alias("flight_seq"), F.col("last.id").alias("id"), F.col("last.ts").alias("ts"),
                    F.col("last.gs_kts").alias("gs_kts"), F.col("last.alt_ft").alias("alt_ft"))
            .withColumn("day", F.lit(day)))


def next_state(state: DataFrame, touched: DataFrame, day: str) -> DataFrame:
    """Per callsign: flight count and last flight's last point after ``day``."""
    newest = (touched.groupBy("callsign")
              .agg(F.max("flight_seq").alias("flights"),
                   F.max(F.struct("ts", "id", "gs_kts", "alt_ft")).alias("last")))
    return (state.select("callsign", "flights", "last").join(newest, "callsign", "left_anti")
            .unionByName(newest).withColumn("day", F.lit(day)))


def run_days(spark: SparkSession, positions: DataFrame, out_dir: str, days,
             center_lat=defaults.CENTER_LAT, center_lon=defaults.CENTER_LON,
             radius_km=defaults.BUBBLE_KM, gap_s: int = defaults.GAP_S, stop_after=None) -> list:
    """Process ``days`` ('yyyy-MM-dd', ascending) after the last completed
    day; returns the days processed in this call.

    ``stop_after`` ends the run after that many days, as a stop would.
    """
    done = {r.day for r in completed_days(spark, out_dir).collect()}
    last_done = max(done) if done else None
    todo = [d for d in sorted(days) if last_done is None or d > last_done]
    processed = []
    for day in todo:
        if stop_after is not None and len(processed) >= stop_after:
            break
        if last_done is None:
            state = spark.createDataFrame([], _STATE)
        else:
            state = (_read(spark, f"{out_dir}/state", _STATE)
                     .where(F.col("day") == F.lit(last_done)).dropDuplicates(["callsign"]))
        touched = day_flights(positions, state, day, center_lat, center_lon, radius_km, gap_s)
        touched.write.mode("append").partitionBy("day").parquet(f"{out_dir}/flights")
        written = _read(spark, f"{out_dir}/flights", _FLIGHTS).where(F.col("day") == F.lit(day))
        next_state(state, written.dropDuplicates(["callsign", "flight_seq"]), day).write.mode(
            "append").partitionBy("day").parquet(f"{out_dir}/state")
        processed.append(day)
        last_done = day
    return processed


def active_days(positions: DataFrame) -> list:
    """The first and last UTC day with reports, expanded to every day between.

    Only two numbers reach the driver; the day list is generated from them.
    """
    r = positions.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).collect()[0]
    if r.lo is None:
        return []
    first = datetime.fromtimestamp(r.lo - r.lo % 86400, tz=timezone.utc)
    n = (r.hi - (r.lo - r.lo % 86400)) // 86400 + 1
    return [(first + timedelta(days=i)).strftime("%Y-%m-%d") for i in range(int(n))]


def read_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current flights: the latest version of each (callsign, flight_seq)."""
    f = _read(spark, f"{out_dir}/flights", _FLIGHTS)
    latest = (f.groupBy("callsign", "flight_seq")
              .agg(F.max(F.struct("ts", "id", "gs_kts", "alt_ft")).alias("v")))
    return latest.select("callsign", "flight_seq", F.col("v.id").alias("id"), F.col("v.ts").alias("ts"),
                         F.col("v.gs_kts").alias("gs_kts"), F.col("v.alt_ft").alias("alt_ft"))


def incremental_flights(spark: SparkSession, positions: DataFrame, out_dir: str, **kw) -> DataFrame:
    """Run every day from the first to the last report, resuming after the
    last completed day, and return the flights."""
    run_days(spark, positions, out_dir, active_days(positions), **kw)
    return read_flights(spark, out_dir)

