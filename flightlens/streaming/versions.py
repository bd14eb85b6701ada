"""Versioned report outputs for ``foreachBatch`` sinks.

Each micro-batch writes the full, small result of a report into a new
folder ``v=<batch id>/attempt=<unique id>``.  A replayed batch writes a
second attempt with the same content; folders are never overwritten or
removed.  Readers open one finished attempt of the highest version.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from flightlens.sources.paths import finished_writes


def version_path(out: str, batch_id: int) -> str:
    return f"{out}/v={int(batch_id):012d}/attempt={uuid.uuid4().hex}"


def write_version(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("errorifexists").parquet(version_path(out, batch_id))


def _read(spark: SparkSession, finished: list[str], table_schema) -> DataFrame:
    """The last of the finished attempts; all attempts at a version are equal."""
    if not finished:
        return spark.createDataFrame([], table_schema)
    return spark.read.schema(table_schema).parquet(finished[-1])


def read_version(spark: SparkSession, out: str, batch_id: int, table_schema) -> DataFrame:
    """The result written for ``batch_id`` (empty if none)."""
    return _read(spark, finished_writes(spark, f"{out}/v={int(batch_id):012d}/attempt=*"), table_schema)


def read_latest(spark: SparkSession, out: str, table_schema) -> DataFrame:
    """The result of the highest version that was written to its end."""
    return _read(spark, finished_writes(spark, f"{out}/v=*/attempt=*"), table_schema)
