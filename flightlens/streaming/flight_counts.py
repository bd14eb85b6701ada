"""Flight counts that stay current while feed snapshots land.

The stored history is read once and kept as one summary per callsign and hour
of activity: its first and last report. A micro-batch adds the summaries of its
own reports; flights are then numbered and counted over summaries alone.
Merging takes the smallest first and the largest last time. So late reports
count in full and may join flights, and a repeated snapshot or a replayed batch
changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens import defaults, schema
from flightlens.functions.times import utc_day, utc_hour, utc_weekday
from flightlens.operators.filters import within_bubble
from flightlens.operators.ingest import ingest
from flightlens.operators.sessions import flight_rows, number_buckets, time_buckets
from flightlens.sources.paths import finished_writes
from flightlens.streaming.sources import start, stream_files
from flightlens.streaming.versions import version_path, write_version

SUMMARIES = "callsign string, bucket long, first_ts long, last_ts long"
COUNTS = "report string, bucket string, flights long"
#: Micro-batches between two merges of all summaries into one table.
MERGE_EVERY = 100


def _merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("callsign", "bucket").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def current_summaries(spark: SparkSession, out: str) -> DataFrame:
    """The last merged table and all that was added since."""
    merged = finished_writes(spark, f"{out}/merged/v=*/attempt=*")[-1:]
    since = merged[0].split("/v=")[1].split("/")[0] if merged else ""
    added = [p for p in finished_writes(spark, f"{out}/added/v=*/attempt=*") if p.split("/v=")[1].split("/")[0] > since]
    return _merged(spark.read.schema(SUMMARIES).parquet(*merged, *added))


def count_flights(summaries: DataFrame, gap_s: int = defaults.GAP_S) -> DataFrame:
    """(report, bucket, flights): bubble flights per UTC day, per weekday and
    hour (Sunday 0, as '1-09'), and per callsign."""
    flights = number_buckets(summaries, gap_s).groupBy("callsign", "flight_seq").agg(F.max("last_ts").alias("ts"))
    hour = F.concat_ws("-", utc_weekday("ts").cast("string"), F.lpad(utc_hour("ts").cast("string"), 2, "0"))
    buckets = {"daily_counts": utc_day("ts"), "hourly_heatmap": hour, "callsign_counts": F.col("callsign")}
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("report"), b.alias("bucket")) for r, b in buckets.items()]))
    return flights.select(each.alias("x")).groupBy("x.report", "x.bucket").agg(F.count(F.lit(1)).alias("flights"))


def start_flight_counts(spark: SparkSession, landing: str, history: DataFrame, out: str, checkpoint: str, glob: str = None,
                        center_lat=defaults.CENTER_LAT, center_lon=defaults.CENTER_LON, capture_km=defaults.CAPTURE_KM,
                        bubble_km=defaults.BUBBLE_KM, gap_s: int = defaults.GAP_S, trigger_seconds: int = 10,
                        available_now: bool = False, max_files_per_trigger: int = None):
    """Keep the counts under ``out``/counts current over ``history`` and the
    snapshots that land. ``history`` is read by the first batch only; a restart
    with the same ``out`` and ``checkpoint`` carries on."""
    def summarise(positions: DataFrame) -> DataFrame:
        inside = within_bubble(flight_rows(positions), center_lat, center_lon, bubble_km)
        return time_buckets(inside, gap_s).select("callsign", "bucket", "first_ts", "last_ts")

    def add(batch: DataFrame, batch_id: int) -> None:
        added = summarise(ingest(batch, center_lat, center_lon, capture_km, dedupe=False))
        write_version(added if batch_id else added.union(summarise(history)), f"{out}/added", batch_id)
        summaries = current_summaries(spark, out)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            path = version_path(f"{out}/merged", batch_id)
            summaries.write.parquet(path)
            summaries = spark.read.schema(SUMMARIES).parquet(path)
        write_version(count_flights(summaries, gap_s), f"{out}/counts", batch_id)

    rows = stream_files(spark, landing, schema.FEED_SNAPSHOTS, glob, max_files_per_trigger)
    return start(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), trigger_seconds, available_now)
