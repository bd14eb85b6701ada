"""Row filters on stored positions and on the flights relation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens import defaults
from flightlens.functions.geo import haversine_km, within_radius


def with_callsign(positions: DataFrame) -> DataFrame:
    """Rows that can belong to a flight: callsign neither NULL nor ''."""
    return positions.where(F.col("callsign").isNotNull() & (F.col("callsign") != ""))


def within_fence(df: DataFrame, center_lat=defaults.CENTER_LAT, center_lon=defaults.CENTER_LON,
                 radius_km=defaults.BUBBLE_KM) -> DataFrame:
    """Rows within ``radius_km`` of the centre, boundary included.

    A bounding box goes first so the Parquet scan prunes on lat/lon; the
    exact haversine test follows.
    """
    return df.where(within_radius("lat", "lon", center_lat, center_lon, radius_km))


def within_bubble(df: DataFrame, center_lat=defaults.CENTER_LAT, center_lon=defaults.CENTER_LON,
                  radius_km=defaults.BUBBLE_KM) -> DataFrame:
    """The 7.5 km statistics bubble."""
    return within_fence(df, center_lat, center_lon, radius_km)


def within_capture(df: DataFrame, center_lat=defaults.CENTER_LAT, center_lon=defaults.CENTER_LON,
                   radius_km=defaults.CAPTURE_KM) -> DataFrame:
    """The 20 km capture fence that ingest keeps."""
    return within_fence(df, center_lat, center_lon, radius_km)


def with_distance(df: DataFrame, center_lat=defaults.CENTER_LAT,
                  center_lon=defaults.CENTER_LON) -> DataFrame:
    """Add ``distance_km``, the haversine distance from the centre."""
    return df.withColumn("distance_km", haversine_km("lat", "lon", center_lat, center_lon))


def flight_speeds(flights: DataFrame) -> DataFrame:
    """Each flight's last-point speed where it is known; repeats kept, no order."""
    return flights.where(F.col("gs_kts").isNotNull()).select("gs_kts")


def flight_altitudes(flights: DataFrame) -> DataFrame:
    """Each flight's last-point altitude where it is known."""
    return flights.where(F.col("alt_ft").isNotNull()).select("alt_ft")


def speed_altitude_pairs(flights: DataFrame) -> DataFrame:
    """Speed and altitude of each flight's last point where both are known."""
    return (flights.where(F.col("gs_kts").isNotNull() & F.col("alt_ft").isNotNull())
            .select("gs_kts", "alt_ft"))
