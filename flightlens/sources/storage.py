"""Writers of the stored tables and the shared output folder.

Written tables live in a shared, fault-tolerant folder: the one named by
``spark.flightlens.outputDir`` or, when unset, by ``spark.checkpoint.dir``.
Each run writes into a fresh sub-folder, so nothing is ever overwritten or
removed.
"""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens import schema
from flightlens.functions.times import utc_day
from flightlens.sources.paths import exists

OUTPUT_DIR_CONF = "spark.flightlens.outputDir"


def output_root(spark: SparkSession) -> str:
    """The shared folder for written tables and lineage cuts."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for written tables")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one run of one job."""
    return f"{output_root(spark)}/flightlens/{name}/{uuid.uuid4().hex}"


def with_day(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``day``, the UTC date of ``ts`` as 'yyyy-MM-dd', the partition column."""
    return df.withColumn("day", utc_day(ts))


def write_by_day(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write a table partitioned by the UTC day of ``ts``.

    Rows are gathered by day first, so a day has few files however many tasks
    hold some of it; a large day is still split.  Readers that filter on
    ``day`` touch only those days.
    """
    out = df if "day" in df.columns else with_day(df)
    out.hint("rebalance", "day").write.mode(mode).partitionBy("day").parquet(path)


def read_by_day(spark: SparkSession, path: str, table_schema=schema.POSITIONS) -> DataFrame:
    """Read a day-partitioned table back, partition column included."""
    full = T.StructType(list(table_schema.fields) + [T.StructField("day", T.StringType())])
    return spark.read.schema(full).parquet(path)


def append_positions(batch: DataFrame, path: str) -> None:
    """Append a batch to the day-partitioned positions table, creating it if absent.

    No de-duplication: a report stored under another id stays twice.
    """
    write_by_day(batch.select(*schema.POSITION_COLUMNS), path, mode="append")


def merge_positions(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Replay-safe load: append only batch rows whose id is not stored yet.

    Rows match on ``id`` alone, whatever day they are stored under; only that
    column of the stored table is read.  Within the batch, one row per id is
    kept.  Returns the rows that were appended.
    """
    batch = with_day(batch.select(*schema.POSITION_COLUMNS)).dropDuplicates(["id"])
    if exists(spark, path):
        batch = batch.join(read_by_day(spark, path).select("id"), "id", "left_anti")
    # Stage the new rows in the shared output folder before appending, so
    # the append never reads the table it writes.
    staged = new_output_dir(spark, "merge_staging")
    batch.write.mode("errorifexists").parquet(staged)
    new_rows = spark.read.schema(batch.schema).parquet(staged)
    write_by_day(new_rows, path, mode="append")
    return new_rows


def export_json(df: DataFrame, path: str) -> None:
    """JSON Lines records with null fields written as explicit nulls."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def day_start(day: str) -> int:
    """Epoch seconds of 00:00:00 UTC on a 'yyyy-MM-dd' day."""
    return int(datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=timezone.utc).timestamp())


def day_range_filter(start_day: str, end_day: str, ts: str = "ts"):
    """Rows with ``ts`` on UTC days in [start_day, end_day), as literal bounds
    that reach the Parquet reader as pushed filters."""
    return (F.col(ts) >= F.lit(day_start(start_day))) & (F.col(ts) < F.lit(day_start(end_day)))
