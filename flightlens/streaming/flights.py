"""Flights kept current while positions arrive, in any order.

Each micro-batch stores one summary per callsign and hour of activity, and then
the flights of the callsigns it touched, built from their summaries. The newest
flights of a callsign replace its earlier ones. So a report that arrives a day
late extends a flight that was given out before, or joins two, and the history
is never read again. A replayed batch stores the same rows once more and changes
nothing.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens import defaults, schema
from flightlens.operators.filters import within_bubble
from flightlens.operators.sessions import flight_rows, number_buckets, time_buckets
from flightlens.sources.paths import finished_writes
from flightlens.streaming.sources import start, stream_files
from flightlens.streaming.versions import write_version

FIELDS = ["gs_kts", "alt_ft"]
SUMMARIES = "callsign string, bucket long, first_ts long, last_ts long, last struct<ts:long,id:long,gs_kts:double,alt_ft:double>"
FLIGHTS = "callsign string, flight_seq long, first_ts long, id long, ts long, gs_kts double, alt_ft double, version long"
#: Micro-batches between two writes of all summaries and flights.
MERGE_EVERY = 100


def _stored(spark: SparkSession, out: str, name: str, table_schema: str) -> DataFrame:
    """The last full table and what was added since, one attempt of each batch."""
    version = lambda path: path.split("/v=")[1].split("/")[0]
    full = finished_writes(spark, f"{out}/all_{name}/v=*/attempt=*")[-1:]
    since = version(full[0]) if full else ""
    added = {version(p): p for p in finished_writes(spark, f"{out}/{name}/v=*/attempt=*") if version(p) > since}
    paths = [*full, *added.values()]
    return spark.read.schema(table_schema).parquet(*paths) if paths else spark.createDataFrame([], table_schema)


def _merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("callsign", "bucket").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.max("last").alias("last"))


def _flights(summaries: DataFrame, gap_s: int, version: int) -> DataFrame:
    flights = number_buckets(_merged(summaries), gap_s).groupBy("callsign", "flight_seq").agg(
        F.min("first_ts").alias("first_ts"), F.max("last").alias("last"))
    return flights.select("callsign", "flight_seq", "first_ts", "last.id", "last.ts", "last.gs_kts", "last.alt_ft",
                          F.lit(version).cast("long").alias("version"))


def start_flights(spark: SparkSession, source: str, out: str, glob: str = None, center_lat=defaults.CENTER_LAT,
                  center_lon=defaults.CENTER_LON, radius_km: float | None = defaults.BUBBLE_KM, gap_s: int = defaults.GAP_S,
                  trigger_seconds: int = 10, available_now: bool = False, max_files_per_trigger: int = None):
    """Keep the flights under ``out`` current; a restart with the same ``out``
    carries on. ``radius_km`` None takes reports at any distance."""
    def add(batch: DataFrame, batch_id: int) -> None:
        rows = flight_rows(batch)
        rows = rows if radius_km is None else within_bubble(rows, center_lat, center_lon, radius_km)
        write_version(time_buckets(rows, gap_s, FIELDS).drop("n"), f"{out}/summaries", batch_id)
        summaries = _stored(spark, out, "summaries", SUMMARIES)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            write_version(_merged(summaries), f"{out}/all_summaries", batch_id)
            write_version(_flights(_stored(spark, out, "summaries", SUMMARIES), gap_s, batch_id), f"{out}/all_flights", batch_id)
        else:
            touched = rows.select("callsign").distinct()
            write_version(_flights(summaries.join(touched, "callsign", "left_semi"), gap_s, batch_id), f"{out}/flights", batch_id)

    rows = stream_files(spark, source, schema.POSITIONS, glob, max_files_per_trigger)
    return start(rows.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(add), trigger_seconds, available_now)


def current_flights(spark: SparkSession, out: str, closed_after: int | None = None) -> DataFrame:
    """The flights as they stand, numbered and represented as in the batch
    relation. With ``closed_after`` only those that ended more than so many
    seconds before the newest one."""
    flights = _stored(spark, out, "flights", FLIGHTS)
    newest = F.max("version").over(Window.partitionBy("callsign"))
    flights = flights.withColumn("newest", newest).where("version = newest").drop("version", "newest")
    if closed_after is None:
        return flights
    last = _stored(spark, out, "flights", FLIGHTS).agg(F.max("ts")).first()[0]
    return flights.where(F.col("ts") + int(closed_after) < F.lit(last))
