"""Recompute every dashboard report in one run and publish each as JSON.

The flights relation is built once and written as a day-partitioned table;
every report then reads that table, so the sessionization runs once per
refresh instead of once per report, and the reports' lineage starts at the
written table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens import defaults, schema
from flightlens.operators import filters, reports, tracks
from flightlens.operators.sessions import bubble_flights
from flightlens.sources import storage


def dashboard_reports(flights: DataFrame, positions: DataFrame, n: int = defaults.TOP_N,
                      gap_s: int = defaults.GAP_S) -> dict:
    """Name -> DataFrame of every dashboard report."""
    return {
        "last10": reports.latest_flights(flights, n),
        "daily_counts": reports.daily_counts(flights),
        "stats": reports.traffic_summary(flights, positions),
        "hourly_heatmap": reports.hourly_heatmap(flights),
        "top_callsigns": reports.top_callsigns(flights, n),
        "hist_speed": filters.flight_speeds(flights),
        "hist_altitude": filters.flight_altitudes(flights),
        "scatter": filters.speed_altitude_pairs(flights),
        "tracks": tracks.recent_tracks(positions, n, gap_s),
    }


def refresh_dashboard(spark: SparkSession, positions: DataFrame, out_dir: str,
                      center_lat=defaults.CENTER_LAT, center_lon=defaults.CENTER_LON,
                      radius_km=defaults.BUBBLE_KM, gap_s: int = defaults.GAP_S,
                      n: int = defaults.TOP_N) -> DataFrame:
    """Write the flights table and every report under ``out_dir``.

    Returns one row per published report: report, path and rows.
    """
    flights_path = f"{out_dir}/flights"
    storage.write_by_day(bubble_flights(positions, center_lat, center_lon, radius_km, gap_s),
                         flights_path, mode="errorifexists")
    flights = storage.read_by_day(spark, flights_path, schema.FLIGHTS).drop("day")
    published = []
    for name, df in dashboard_reports(flights, positions, n, gap_s).items():
        path = f"{out_dir}/{name}"
        storage.export_json(df, path)
        published.append((name, path))
    listing = spark.createDataFrame(published, "report string, path string")
    # One pass over all published files counts every report's records.
    lines = spark.read.text([path for _, path in published]).select(
        F.regexp_extract(F.input_file_name(), r"/([^/]+)/[^/]+$", 1).alias("report"))
    counts = lines.groupBy("report").agg(F.count(F.lit(1)).alias("rows"))
    return (listing.join(counts, "report", "left")
            .select("report", "path", F.coalesce("rows", F.lit(0)).cast(T.LongType()).alias("rows")))
