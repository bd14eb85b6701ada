"""Default parameters of the receiver site and the flight reports.

These are the settings of the receiver site the dashboard serves; every
operator takes them as keyword arguments so other sites can reuse the code.
"""

# Receiver point (latitude, longitude in degrees).
CENTER_LAT = 51.9851
CENTER_LON = 5.8987

# Geofence radii in km: reports kept at ingest, flight statistics, and the
# standalone collector's smaller ingest area.
CAPTURE_KM = 20.0
BUBBLE_KM = 7.5
COLLECTOR_KM = 5.0

# Mean Earth radius in km used by the haversine distance.
EARTH_RADIUS_KM = 6371.0

# A gap of more than this many seconds between two reports of one callsign
# starts a new flight; exactly this gap continues the flight.
GAP_S = 3600

# Size of the "latest" and "top" reports.
TOP_N = 10

# Histogram bin widths.
SPEED_BIN_KTS = 20.0
ALTITUDE_BIN_FT = 1000.0

# Quantiles reported by the approximate speed and altitude summaries.
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)

# Names of the rows of the fences table.
FENCE_CAPTURE = "capture"
FENCE_BUBBLE = "bubble"
FENCE_COLLECTOR = "collector"
