"""Readers of the stored tables, always with their fixed schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens import defaults, schema


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """The stored position history (any Parquet file or folder, day partitions allowed)."""
    return spark.read.schema(schema.POSITIONS).parquet(path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed snapshots: fetched_at, landed_at, body."""
    return spark.read.schema(schema.FEED_SNAPSHOTS).parquet(path)


def read_fences(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schema.FENCES).parquet(path)


def fence(spark: SparkSession, path: str, name: str):
    """(center_lat, center_lon, radius_km) of one named fence.

    The fences table is a handful of settings rows, so reading one to the
    driver is bounded; the values then become literals that Catalyst folds
    and that the Parquet reader can prune on.
    """
    rows = (read_fences(spark, path).where(F.col("fence_name") == name)
            .select("center_lat", "center_lon", "radius_km").limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"fences table must hold exactly one row named {name!r}")
    r = rows[0]
    return float(r.center_lat), float(r.center_lon), float(r.radius_km)


def default_fence(name: str):
    """The built-in site settings, for callers without a fences table."""
    radius = {defaults.FENCE_CAPTURE: defaults.CAPTURE_KM, defaults.FENCE_BUBBLE: defaults.BUBBLE_KM,
              defaults.FENCE_COLLECTOR: defaults.COLLECTOR_KM}[name]
    return defaults.CENTER_LAT, defaults.CENTER_LON, radius
