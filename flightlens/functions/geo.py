"""Great-circle distance and circular geofences as Spark Column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens import defaults


def haversine_km(lat, lon, center_lat=defaults.CENTER_LAT, center_lon=defaults.CENTER_LON,
                 earth_radius_km=defaults.EARTH_RADIUS_KM, keep_nan: bool = True) -> Column:
    """Haversine distance in km from the centre to (lat, lon). The centre may be
    given as columns.

    a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2) and d = 2R · asin(√min(a, 1)).
    NULL coordinates give NULL; the clamp keeps rounding from pushing ``a``
    above one.  With ``keep_nan`` a NaN coordinate gives NaN; without it the
    cheaper ``least(a, 1)`` is used, which maps NaN to half the Earth's
    circumference (Spark orders NaN above every number), still outside any
    smaller fence.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    dphi = F.radians(lat - F.lit(center_lat))
    dlam = F.radians(lon - F.lit(center_lon))
    cos_center = F.cos(F.radians(center_lat)) if isinstance(center_lat, Column) else F.lit(math.cos(math.radians(center_lat)))
    a = (F.pow(F.sin(dphi / 2), 2)
         + cos_center * F.cos(F.radians(lat))
         * F.pow(F.sin(dlam / 2), 2))
    if keep_nan:
        clamped = F.when(F.isnan(a), a).when(a > 1.0, F.lit(1.0)).otherwise(a)
    else:
        clamped = F.least(a, F.lit(1.0))
    return F.lit(2.0 * earth_radius_km) * F.asin(F.sqrt(clamped))


def bounding_box(lat, lon, center_lat, center_lon, radius_km,
                 earth_radius_km=defaults.EARTH_RADIUS_KM) -> Column:
    """A latitude/longitude box that contains the whole circle.

    Plain range tests on the stored columns reach the Parquet reader as pushed
    filters and skip row groups, which the trigonometric test cannot do.  The
    box is padded slightly; the longitude test is left out when the circle
    reaches a pole or crosses the antimeridian.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    ang = radius_km / earth_radius_km
    pad = 1e-6
    dlat = math.degrees(ang) + pad
    cond = (lat >= F.lit(center_lat - dlat)) & (lat <= F.lit(center_lat + dlat))
    ratio = math.sin(ang) / max(math.cos(math.radians(center_lat)), 0.0) if abs(center_lat) < 90 else 2.0
    if abs(center_lat) + dlat < 90.0 and ratio < 1.0:
        dlon = math.degrees(math.asin(ratio)) + pad
        if -180.0 <= center_lon - dlon and center_lon + dlon <= 180.0:
            cond = cond & (lon >= F.lit(center_lon - dlon)) & (lon <= F.lit(center_lon + dlon))
    return cond


def within_radius(lat, lon, center_lat=defaults.CENTER_LAT, center_lon=defaults.CENTER_LON,
                  radius_km=defaults.BUBBLE_KM, prune=True) -> Column:
    """True when the point lies inside the circle (boundary included).

    NULL or NaN coordinates are never inside.  With ``prune`` the exact test
    is preceded by :func:`bounding_box`, which never changes the result.
    """
    d = haversine_km(lat, lon, center_lat, center_lon, keep_nan=False)
    exact = F.coalesce(d <= F.lit(float(radius_km)), F.lit(False))
    if prune:
        return bounding_box(lat, lon, center_lat, center_lon, radius_km) & exact
    return exact
