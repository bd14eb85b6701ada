"""Reports over a date range that stay correct at the range edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens import defaults
from flightlens.functions.times import utc_day
from flightlens.operators.filters import within_bubble
from flightlens.operators.sessions import flight_rows, last_points
from flightlens.sources.storage import day_start


def daily_counts_range(positions: DataFrame, start_day: str, end_day: str,
                       center_lat=defaults.CENTER_LAT, center_lon=defaults.CENTER_LON,
                       radius_km=defaults.BUBBLE_KM, gap_s: int = defaults.GAP_S) -> DataFrame:
    """Bubble flights per UTC day for days in [start_day, end_day).

    Whether a report is its flight's last point depends only on the
    callsign's reports in the following ``gap_s`` seconds, so only reports
    with ts in [start, end + gap_s] are read: the bounds are literals that
    prune Parquet row groups and, where the table has a ``day`` column, its
    day partitions.  Flights that began before
    the range still end on the right day; flights continued at or after the
    end are not counted.  Numbering inside the read window is relative, and
    only the last points are used.
    """
    lo, hi = day_start(start_day), day_start(end_day)
    window = positions.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") <= F.lit(hi + int(gap_s))))
    if "day" in positions.columns:
        last = F.lit(hi + int(gap_s))
        window = window.where((F.col("day") >= F.lit(start_day)) & (F.col("day") <= utc_day(last)))
    inside = within_bubble(flight_rows(window), center_lat, center_lon, radius_km)
    ends = last_points(inside, gap_s, fields=["id"])
    return (ends.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
            .groupBy(utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("flights"))
            .orderBy("day"))
