"""Live reports over a stream of stored positions.

* :func:`start_position_store` appends the stream to a day-partitioned
  table through an exactly-once file sink, with no watermark, so late rows
  are never dropped.  Recent tracks read their points from it.
* Observation period, aircraft-hours and the latest raw reports are kept by
  Spark's own state store and published as small versioned results.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens import defaults, schema
from flightlens.functions.times import iso_time, utc_day, utc_hour
from flightlens.streaming.sources import start, stream_files
from flightlens.streaming.versions import read_version, write_version

PERIOD = T.StructType([T.StructField("first_ts", T.LongType()), T.StructField("last_ts", T.LongType())])
AIRCRAFT_HOURS = T.StructType([T.StructField("day", T.StringType()),
                               T.StructField("flights", T.LongType())])


def start_position_store(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                         glob: str = None, trigger_seconds: int = 10, available_now: bool = False,
                         max_files_per_trigger: int = None):
    """Append a positions stream to a table partitioned by UTC day, exactly once."""
    rows = stream_files(spark, source, schema.POSITIONS, glob, max_files_per_trigger)
    writer = (rows.withColumn("day", utc_day("ts")).writeStream.format("parquet")
              .partitionBy("day").option("path", store_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, trigger_seconds, available_now)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored positions written so far (through the sink's log)."""
    full = T.StructType(list(schema.POSITIONS.fields) + [T.StructField("day", T.StringType())])
    return spark.read.schema(full).parquet(store_path)


def start_observation_period(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                             glob: str = None, trigger_seconds: int = 10, available_now: bool = False):
    """Smallest and largest ts so far; the state is a single row."""
    rows = stream_files(spark, source, schema.POSITIONS, glob)
    agg = rows.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    writer = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_version(df, out_path, batch_id)))
    return start(writer, trigger_seconds, available_now)


def start_daily_aircraft_hours(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                               glob: str = None, trigger_seconds: int = 10,
                               available_now: bool = False):
    """Exact distinct (icao, hour) pairs per UTC day.

    The de-duplication state holds each (day, hour, icao) once, so repeats
    and late rows never count twice; the per-day counts are small and
    published in full each trigger.
    """
    rows = stream_files(spark, source, schema.POSITIONS, glob).where(F.col("ts").isNotNull())
    pairs = (rows.select(utc_day("ts").alias("day"), utc_hour("ts").alias("hour"), "icao")
             .dropDuplicates(["day", "hour", "icao"]))
    counts = pairs.groupBy("day").agg(F.count("icao").alias("flights"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_version(df, out_path, batch_id)))
    return start(writer, trigger_seconds, available_now)


_LATEST = T.StructType([T.StructField(f.name, f.dataType) for f in schema.POSITIONS.fields
                        if f.name in ("id", "ts", "callsign", "gs_kts", "alt_ft")])


def start_latest_positions(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                           glob: str = None, n: int = defaults.TOP_N, trigger_seconds: int = 10,
                           available_now: bool = False):
    """The ``n`` most recent reports (ts desc, id desc), kept as a bounded
    top-k: each batch merges its rows with the previous version's ``n`` rows.

    A replayed batch merges the same rows again; rows are keyed by id, so
    the result is unchanged.
    """
    spark_ = spark

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = read_version(spark_, out_path, batch_id - 1, _LATEST) if batch_id > 0 else None
        cand = batch.select(*_LATEST.fieldNames())
        if prev is not None:
            cand = cand.unionByName(prev)
        top = cand.dropDuplicates(["id"]).orderBy(F.col("ts").desc(), F.col("id").desc()).limit(n)
        write_version(top, out_path, batch_id)

    rows = stream_files(spark, source, schema.POSITIONS, glob)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return start(writer, trigger_seconds, available_now)


def ranked_latest(latest: DataFrame) -> DataFrame:
    """Rank and format a latest-reports version like the batch report."""
    order = [F.col("ts").desc(), F.col("id").desc()]
    return (latest.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", iso_time("ts").alias("ts"), "callsign", "gs_kts", "alt_ft"))
