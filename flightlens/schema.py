"""Fixed schemas of the stored tables and of the feed's report objects."""

from pyspark.sql import types as T

POSITIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("icao", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("alt_ft", T.DoubleType()),
    T.StructField("gs_kts", T.DoubleType()),
])

POSITION_COLUMNS = [f.name for f in POSITIONS.fields]

FEED_SNAPSHOTS = T.StructType([
    T.StructField("fetched_at", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FENCES = T.StructType([
    T.StructField("fence_name", T.StringType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("center_lon", T.DoubleType()),
    T.StructField("radius_km", T.DoubleType()),
    T.StructField("applies_to", T.StringType()),
])

# The six report keys the ingest reads.  Numeric keys are read as text so a
# value such as "ground" nulls only that field instead of failing the parse.
REPORT = T.StructType([
    T.StructField("icao", T.StringType()),
    T.StructField("flight", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("alt_baro", T.StringType()),
    T.StructField("gs", T.StringType()),
])

SNAPSHOT_BODY = T.StructType([T.StructField("ac", T.ArrayType(REPORT))])

REPORTS = T.StructType([
    T.StructField("fetched_at", T.LongType()),
    T.StructField("ac_index", T.IntegerType()),
    T.StructField("icao", T.StringType()),
    T.StructField("flight", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("alt_baro", T.DoubleType()),
    T.StructField("gs", T.DoubleType()),
])

FLIGHTS = T.StructType([
    T.StructField("callsign", T.StringType()),
    T.StructField("flight_seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("gs_kts", T.DoubleType()),
    T.StructField("alt_ft", T.DoubleType()),
])
