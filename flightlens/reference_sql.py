"""Reference SQL (DuckDB dialect) stating what the jobs in :mod:`flightlens.jobs`
return, over views named after the tables (positions, feed_snapshots,
fences).  Tests run each statement in DuckDB and compare it with the Spark
job, row order aside.  These are straightforward single-node formulations;
the Spark jobs compute the same results with skew-safe plans.
"""

# Haversine distance from the receiver point, R = 6371.0 km, a clamped to 1.
_DIST = ("2 * 6371.0 * asin(sqrt(least(pow(sin(radians(lat - 51.9851) / 2), 2)"
         " + cos(radians(51.9851)) * cos(radians(lat)) * pow(sin(radians(lon - 5.8987) / 2), 2), 1)))")

_UTC = "make_timestamp(ts * 1000000)"
_DAY = f"strftime({_UTC}, '%Y-%m-%d')"
_ISO = f"strftime({_UTC}, '%Y-%m-%dT%H:%M:%S') || '+00:00'"

# Sessionized reports with a callsign: prev_ts, flag and flight_seq per row.
_SEGMENTED = """
g AS (
  SELECT *, lag(ts) OVER (PARTITION BY callsign ORDER BY ts, id) AS prev_ts FROM {src}
), f AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR ts - prev_ts > 3600 THEN 1 ELSE 0 END AS is_new_flight FROM g
), s AS (
  SELECT *, CAST(sum(is_new_flight) OVER (PARTITION BY callsign ORDER BY ts, id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS flight_seq FROM f
)"""

_WITH_CALLSIGN = "SELECT * FROM positions WHERE callsign IS NOT NULL AND callsign <> '' AND ts IS NOT NULL"

# Bubble flights: one row per (callsign, flight_seq) with its last point.
_BUBBLE_FLIGHTS_CTE = f"""WITH b AS (
  {_WITH_CALLSIGN} AND {_DIST} <= 7.5
), {_SEGMENTED.format(src="b").strip()}, flights AS (
  SELECT callsign, flight_seq, id, ts, gs_kts, alt_ft FROM (
    SELECT *, row_number() OVER (PARTITION BY callsign, flight_seq ORDER BY ts DESC, id DESC) AS rn
    FROM s) WHERE rn = 1
)"""

_ALL_SESSIONS_CTE = f"""WITH c AS (
  {_WITH_CALLSIGN}
), {_SEGMENTED.format(src="c").strip()}, sessions AS (
  SELECT callsign, flight_seq, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS points
  FROM s GROUP BY callsign, flight_seq
), chosen AS (
  SELECT * FROM sessions ORDER BY last_ts DESC, callsign LIMIT 10
)"""

_DAILY = f"SELECT {_DAY} AS day, count(*) AS flights FROM flights GROUP BY 1"

BUBBLE_POSITIONS = f"SELECT * FROM positions WHERE {_DIST} <= 7.5"
CAPTURE_POSITIONS = f"SELECT * FROM positions WHERE {_DIST} <= 20.0"
CALLSIGN_POSITIONS = "SELECT * FROM positions WHERE callsign IS NOT NULL AND callsign <> ''"
POSITION_DISTANCES = f"SELECT id, {_DIST} AS distance_km FROM positions"
ISO_TIMES = f"SELECT id, {_ISO} AS iso_time FROM positions"
CALENDAR_BUCKETS = (f"SELECT id, {_DAY} AS day, CAST(dayofweek({_UTC}) AS INTEGER) AS dow,"
                    f" CAST(hour({_UTC}) AS INTEGER) AS hour FROM positions")
DISPLAY_DATES = (f"SELECT DISTINCT {_DAY} AS day, strftime({_UTC}, '%d-%m-%Y') AS display_date"
                 " FROM positions WHERE ts IS NOT NULL")

_WS = ("[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
       "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")

VALIDATE_POSITIONS = f"""
SELECT id, 'outside_capture' AS reason FROM positions WHERE {_DIST} > 20.0 OR isnan({_DIST})
UNION ALL SELECT id, 'null_callsign' FROM positions WHERE callsign IS NULL
UNION ALL SELECT id, 'unstripped_callsign' FROM positions
  WHERE regexp_matches(callsign, '^{_WS}') OR regexp_matches(callsign, '{_WS}$')
UNION ALL SELECT id, 'no_time' FROM positions WHERE ts IS NULL
UNION ALL SELECT id, 'unlocated' FROM positions WHERE lat IS NULL OR lon IS NULL"""

FLAG_FLIGHT_GAPS = (f"WITH c AS ({_WITH_CALLSIGN}), {_SEGMENTED.format(src='c').strip()}"
                    " SELECT id, callsign, ts, prev_ts, CAST(is_new_flight AS INTEGER) AS is_new_flight FROM s")
SESSIONIZE_POSITIONS = (f"WITH c AS ({_WITH_CALLSIGN}), {_SEGMENTED.format(src='c').strip()}"
                        " SELECT id, callsign, ts, flight_seq FROM s")
FLIGHT_LAST_POINTS = (f"WITH c AS ({_WITH_CALLSIGN}), {_SEGMENTED.format(src='c').strip()}"
                      " SELECT callsign, flight_seq, id, icao, ts, lat, lon, alt_ft, gs_kts FROM ("
                      "SELECT *, row_number() OVER (PARTITION BY callsign, flight_seq"
                      " ORDER BY ts DESC, id DESC) AS rn FROM s) WHERE rn = 1")
FLIGHT_SESSIONS = (f"{_ALL_SESSIONS_CTE} SELECT callsign, flight_seq, first_ts, last_ts, points,"
                   " last_ts - first_ts AS duration_s FROM sessions")
BUBBLE_FLIGHTS = f"{_BUBBLE_FLIGHTS_CTE} SELECT * FROM flights"

DAILY_FLIGHT_COUNTS = f"{_BUBBLE_FLIGHTS_CTE} {_DAILY}"
DAILY_COUNTS_RANGE = (f"{_BUBBLE_FLIGHTS_CTE} SELECT * FROM ({_DAILY})"
                      " WHERE day >= '2025-03-10' AND day < '2025-03-17'")
FLIGHT_TIMELINE = (f"{_BUBBLE_FLIGHTS_CTE} SELECT {_DAY} AS day, count(*) AS flights,"
                   f" list({{'day': {_DAY}, 'ts': ts}} ORDER BY ts) AS detail FROM flights GROUP BY 1")
DAILY_DISTRIBUTION = (f"{_BUBBLE_FLIGHTS_CTE}, d AS ({_DAILY}) SELECT CAST(coalesce(sum(flights), 0) AS BIGINT)"
                      " AS total_flights, count(*) AS days,"
                      " coalesce(CAST(median(flights) AS DOUBLE), 0.0) AS median_per_day FROM d")
PEAK_DAY = (f"{_BUBBLE_FLIGHTS_CTE}, d AS ({_DAILY}) SELECT coalesce(max(flights), 0) AS max_per_day,"
            " arg_min(day, (-flights, day)) AS max_per_day_date FROM d")
OBSERVATION_PERIOD = "SELECT min(ts) AS first_ts, max(ts) AS last_ts FROM positions"
TRAFFIC_SUMMARY = f"""{_BUBBLE_FLIGHTS_CTE}, d AS ({_DAILY}),
agg AS (SELECT CAST(coalesce(sum(flights), 0) AS BIGINT) AS total_flights, count(*) AS days,
               coalesce(CAST(median(flights) AS DOUBLE), 0.0) AS median_per_day,
               coalesce(max(flights), 0) AS max_per_day, arg_min(day, (-flights, day)) AS peak FROM d),
p AS (SELECT min(ts) AS lo, max(ts) AS hi FROM positions)
SELECT total_flights,
       strftime(make_timestamp(lo * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS first_ts,
       strftime(make_timestamp(hi * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS last_ts,
       days, median_per_day, max_per_day,
       strftime(strptime(peak, '%Y-%m-%d'), '%d-%m-%Y') AS max_per_day_date
FROM agg, p"""
HOURLY_HEATMAP = (f"{_BUBBLE_FLIGHTS_CTE} SELECT CAST(dayofweek({_UTC}) AS INTEGER) AS dow,"
                  f" CAST(hour({_UTC}) AS INTEGER) AS hour, count(*) AS flights FROM flights GROUP BY 1, 2")
CALLSIGN_FLIGHT_COUNTS = f"{_BUBBLE_FLIGHTS_CTE} SELECT callsign, count(*) AS flights FROM flights GROUP BY 1"
CALLSIGN_DAY_COUNTS = (f"{_BUBBLE_FLIGHTS_CTE} SELECT callsign, {_DAY} AS day, count(*) AS flights"
                       " FROM flights GROUP BY 1, 2")
TOP_CALLSIGNS = (f"{_BUBBLE_FLIGHTS_CTE}, c AS (SELECT callsign, count(*) AS flights FROM flights GROUP BY 1)"
                 " SELECT CAST(row_number() OVER (ORDER BY flights DESC, callsign) AS INTEGER) AS rank,"
                 " callsign, flights FROM c ORDER BY flights DESC, callsign LIMIT 10")
LAST10_FLIGHTS = (f"{_BUBBLE_FLIGHTS_CTE} SELECT CAST(row_number() OVER (ORDER BY ts DESC, callsign) AS INTEGER)"
                  f" AS rank, {_ISO} AS ts, callsign, gs_kts, alt_ft FROM flights"
                  " ORDER BY flights.ts DESC, callsign LIMIT 10")
FLIGHT_SPEEDS = f"{_BUBBLE_FLIGHTS_CTE} SELECT gs_kts FROM flights WHERE gs_kts IS NOT NULL"
FLIGHT_ALTITUDES = f"{_BUBBLE_FLIGHTS_CTE} SELECT alt_ft FROM flights WHERE alt_ft IS NOT NULL"
SPEED_ALTITUDE_PAIRS = (f"{_BUBBLE_FLIGHTS_CTE} SELECT gs_kts, alt_ft FROM flights"
                        " WHERE gs_kts IS NOT NULL AND alt_ft IS NOT NULL")
SPEED_HISTOGRAM = (f"{_BUBBLE_FLIGHTS_CTE} SELECT CAST(floor(gs_kts / 20.0) * 20.0 AS DOUBLE) AS bin_lo,"
                   " count(*) AS flights FROM flights WHERE gs_kts IS NOT NULL GROUP BY 1")
ALTITUDE_HISTOGRAM = (f"{_BUBBLE_FLIGHTS_CTE} SELECT CAST(floor(alt_ft / 1000.0) * 1000.0 AS DOUBLE) AS bin_lo,"
                      " count(*) AS flights FROM flights WHERE alt_ft IS NOT NULL GROUP BY 1")
FLIGHT_DURATIONS = f"""WITH b AS (
  {_WITH_CALLSIGN} AND {_DIST} <= 7.5
), {_SEGMENTED.format(src="b").strip()}, sessions AS (
  SELECT callsign, flight_seq, max(ts) AS ts, max(ts) - min(ts) AS duration_s FROM s GROUP BY 1, 2
)
SELECT {_DAY} AS day, count(*) AS flights, min(duration_s) AS min_duration_s,
       CAST(median(duration_s) AS DOUBLE) AS median_duration_s, max(duration_s) AS max_duration_s
FROM sessions GROUP BY 1"""
LATEST_RAW_POSITIONS = (f"SELECT CAST(row_number() OVER (ORDER BY ts DESC, id DESC) AS INTEGER) AS rank,"
                        f" {_ISO} AS ts, callsign, gs_kts, alt_ft FROM positions"
                        " ORDER BY positions.ts DESC, id DESC LIMIT 10")
DAILY_AIRCRAFT_HOURS = (f"SELECT {_DAY} AS day, count(DISTINCT CASE WHEN icao IS NOT NULL"
                        f" THEN (icao, hour({_UTC})) END) AS flights FROM positions WHERE ts IS NOT NULL GROUP BY 1")
EXPORT_FLIGHTS_JSON = f"{_BUBBLE_FLIGHTS_CTE} SELECT callsign, flight_seq, {_ISO} AS ts, gs_kts, alt_ft FROM flights"

LATEST_SESSIONS = (f"{_ALL_SESSIONS_CTE} SELECT CAST(row_number() OVER (ORDER BY last_ts DESC, callsign)"
                   " AS INTEGER) AS rank, callsign, flight_seq, last_ts FROM chosen")
TRACK_POINTS = (f"{_ALL_SESSIONS_CTE} SELECT s.callsign, s.flight_seq, chosen.last_ts, s.id, s.ts, s.lat,"
                " s.lon, s.alt_ft FROM s JOIN chosen USING (callsign, flight_seq)")
RECENT_TRACKS = f"""{_ALL_SESSIONS_CTE}, pts AS (
  SELECT s.*, chosen.last_ts FROM s JOIN chosen USING (callsign, flight_seq)
), per AS (
  SELECT callsign, max(last_ts) AS newest,
         list({{'ts': {_ISO}, 'lat': lat, 'lon': lon, 'alt_ft': alt_ft}}
              ORDER BY last_ts DESC, ts, id) AS points
  FROM pts GROUP BY callsign
)
SELECT CAST(row_number() OVER (ORDER BY newest DESC, callsign) AS INTEGER) AS track_rank, callsign, points
FROM per"""
FLIGHT_TRACKS = (f"WITH c AS ({_WITH_CALLSIGN}), {_SEGMENTED.format(src='c').strip()}"
                 " SELECT callsign, flight_seq, count(*) AS n_points,"
                 " list({'ts': ts, 'lat': lat, 'lon': lon, 'alt_ft': alt_ft} ORDER BY ts, id) AS points"
                 " FROM s GROUP BY callsign, flight_seq")
STORE_POSITIONS_BY_DAY = f"SELECT *, {_DAY} AS day FROM positions"

REJECTED_SNAPSHOTS = """
SELECT DISTINCT fetched_at, landed_at, body FROM feed_snapshots
WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"""

# Reports of accepted snapshots; a numeric field is a number or numeric text.
_REPORTS_CTE = """WITH ok AS (
  SELECT DISTINCT fetched_at, landed_at, body FROM feed_snapshots
  WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
), arr AS (
  SELECT fetched_at, body -> '$.ac' AS ac FROM ok
  WHERE json_type(body -> '$.ac') = 'ARRAY'
), el AS (
  SELECT fetched_at, CAST(i AS INTEGER) AS ac_index, ac -> ('$[' || i || ']') AS r
  FROM arr, range(CAST(json_array_length(ac) AS BIGINT)) t(i)
), num AS (
  SELECT fetched_at, ac_index, r ->> '$.icao' AS icao, r ->> '$.flight' AS flight,
    CASE WHEN regexp_matches(r ->> '$.lat', '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
         THEN TRY_CAST(trim(r ->> '$.lat') AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(r ->> '$.lon', '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
         THEN TRY_CAST(trim(r ->> '$.lon') AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(r ->> '$.alt_baro', '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
         THEN TRY_CAST(trim(r ->> '$.alt_baro') AS DOUBLE) END AS alt_baro,
    CASE WHEN regexp_matches(r ->> '$.gs', '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
         THEN TRY_CAST(trim(r ->> '$.gs') AS DOUBLE) END AS gs
  FROM el
)"""
PARSE_SNAPSHOTS = f"{_REPORTS_CTE} SELECT * FROM num"
DROP_UNLOCATED_REPORTS = f"{_REPORTS_CTE} SELECT * FROM num WHERE lat IS NOT NULL AND lon IS NOT NULL"
NORMALIZE_REPORTS = (f"{_REPORTS_CTE} SELECT ac_index, icao,"
                     f" coalesce(regexp_replace(flight, '^{_WS}+|{_WS}+$', '', 'g'), '') AS callsign,"
                     " fetched_at AS ts, lat, lon, alt_baro AS alt_ft, gs AS gs_kts FROM num")

QUIET_PERIODS = """SELECT prev AS from_ts, ts AS to_ts, ts - prev AS quiet_s
FROM (SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM (SELECT DISTINCT ts FROM positions)) WHERE ts - prev > 3600"""
BUSIEST_HOURS_BY_CALLSIGN = f"""WITH f AS ({BUBBLE_FLIGHTS}),
c AS (SELECT callsign, ((ts % 86400) // 3600)::INT AS hour, count(*) AS flights FROM f GROUP BY 1, 2)
SELECT callsign, hour, flights FROM c QUALIFY flights = max(flights) OVER (PARTITION BY callsign)"""
AIRCRAFT_LOG = """SELECT icao, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts // 86400) AS days,
list_sort(coalesce(list(DISTINCT callsign) FILTER (callsign <> ''), [])) AS callsigns
FROM positions WHERE icao IS NOT NULL GROUP BY icao"""
CLOSEST_PASSES = f"""{_BUBBLE_FLIGHTS_CTE}
SELECT callsign, flight_seq, id, ts, {_DIST} AS distance_km, alt_ft, gs_kts FROM s
QUALIFY row_number() OVER (PARTITION BY callsign, flight_seq ORDER BY {_DIST}, ts, id) = 1"""
DEDUPLICATE_POSITIONS = """SELECT * FROM positions
QUALIFY row_number() OVER (PARTITION BY icao, callsign, ts, lat, lon, alt_ft, gs_kts ORDER BY id) = 1"""
FLIGHT_DENSITY_MAP = f"""{_ALL_SESSIONS_CTE}
SELECT floor(lat * 100)::INT AS lat_cell, floor(lon * 100)::INT AS lon_cell, count(DISTINCT (callsign, flight_seq)) AS flights
FROM s WHERE {_DIST} <= 20.0 GROUP BY 1, 2"""
INGEST_AUDIT = f"""{_REPORTS_CTE}, snaps AS (
  SELECT DISTINCT fetched_at AS ts, landed_at, body FROM feed_snapshots WHERE fetched_at IS NOT NULL
), d AS (
  SELECT {_DAY} AS day, count(*) AS snapshots, count(*) FILTER (WHERE NOT coalesce(CASE WHEN json_valid(body)
    THEN json_type(body) = 'OBJECT' END, false)) AS rejected FROM snaps GROUP BY 1
), r AS (
  SELECT {_DAY.replace("ts *", "fetched_at *")} AS day, count(*) AS reports,
    count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS unlocated, count(*) FILTER (WHERE {_DIST} <= 20.0) AS stored
  FROM num GROUP BY 1
)
SELECT day, snapshots, rejected, coalesce(reports, 0) AS reports, coalesce(unlocated, 0) AS unlocated,
  coalesce(reports - unlocated - stored, 0) AS outside, coalesce(stored, 0) AS stored FROM d LEFT JOIN r USING (day)"""
# history and ingested snapshots together, counted three ways
LIVE_FLIGHT_REPORTS = (_REPORTS_CTE + f""", joined AS (
  SELECT id, callsign, ts, lat, lon FROM positions UNION ALL
  SELECT -row_number() OVER (), regexp_replace(flight, '^{_WS}+|{_WS}+$', '', 'g'), fetched_at, lat, lon FROM num
), b AS (SELECT * FROM joined WHERE callsign <> '' AND ts IS NOT NULL AND {_DIST} <= 7.5),
{_SEGMENTED.format(src="b").strip()}, fl AS (SELECT callsign, flight_seq, max(ts) AS ts FROM s GROUP BY 1, 2)
SELECT 'daily_counts' AS report, {_DAY} AS bucket, count(*) AS flights FROM fl GROUP BY 2
UNION ALL SELECT 'hourly_heatmap', strftime({_UTC}, '%w-%H'), count(*) FROM fl GROUP BY 2
UNION ALL SELECT 'callsign_counts', callsign, count(*) FROM fl GROUP BY 2""")

TRAFFIC_CUBE = f"""{_BUBBLE_FLIGHTS_CTE}, parts AS (
  SELECT {_DAY} AS day, strftime({_UTC}, '%H') AS hour,
         CASE WHEN regexp_matches(callsign, '^[A-Z][A-Z][A-Z][0-9]') THEN left(callsign, 3) ELSE 'other' END AS airline FROM flights
)
SELECT coalesce(day, 'all') AS day, coalesce(hour, 'all') AS hour, coalesce(airline, 'all') AS airline, count(*) AS flights
FROM parts GROUP BY CUBE (day, hour, airline) HAVING count(*) > 0"""

AIRCRAFT_ENCOUNTERS = """WITH p AS (
  SELECT ts, icao, lat, lon, alt_ft FROM positions WHERE icao <> '' AND NOT isnan(alt_ft)
), near AS (
  SELECT a.icao AS icao_a, b.icao AS icao_b, a.ts, abs(a.alt_ft - b.alt_ft) AS alt_diff_ft,
         2 * 6371.0 * asin(sqrt(least(pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2), 1))) AS distance_km
  FROM p a JOIN p b ON a.ts = b.ts AND a.icao < b.icao
), gaps AS (
  SELECT *, lag(ts) OVER (PARTITION BY icao_a, icao_b ORDER BY ts) AS prev_ts FROM near WHERE distance_km <= 1 AND alt_diff_ft <= 1000
), runs AS (
  SELECT *, sum(CASE WHEN ts - prev_ts <= 3600 THEN 0 ELSE 1 END) OVER (PARTITION BY icao_a, icao_b ORDER BY ts) AS run FROM gaps
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY icao_a, icao_b, run ORDER BY distance_km, alt_diff_ft, ts) AS nth,
         min(ts) OVER (PARTITION BY icao_a, icao_b, run) AS first_ts, max(ts) OVER (PARTITION BY icao_a, icao_b, run) AS last_ts FROM runs
)
SELECT icao_a, icao_b, first_ts, last_ts, ts AS closest_ts, distance_km, alt_diff_ft FROM ranked WHERE nth = 1"""

RESAMPLED_TRACKS = f"""{_ALL_SESSIONS_CTE}, r AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY callsign, flight_seq, ts ORDER BY id DESC) = 1
), m AS (
  SELECT callsign, flight_seq, unnest(generate_series(((first_ts + 59) // 60) * 60, last_ts, 60)) AS minute FROM sessions
), a AS (
  SELECT m.callsign, m.flight_seq, minute, r.ts, lat, lon, alt_ft FROM m ASOF JOIN r
  ON m.callsign = r.callsign AND m.flight_seq = r.flight_seq AND m.minute >= r.ts
), b AS (
  SELECT m.callsign, m.flight_seq, minute, r.ts, lat, lon, alt_ft FROM m ASOF JOIN r
  ON m.callsign = r.callsign AND m.flight_seq = r.flight_seq AND m.minute <= r.ts
)
SELECT callsign, flight_seq, minute AS ts,
       CASE WHEN a.ts = b.ts THEN a.lat ELSE a.lat + (minute - a.ts) / (b.ts - a.ts) * (b.lat - a.lat) END AS lat,
       CASE WHEN a.ts = b.ts THEN a.lon ELSE a.lon + (minute - a.ts) / (b.ts - a.ts) * (b.lon - a.lon) END AS lon,
       CASE WHEN a.ts = b.ts THEN a.alt_ft ELSE a.alt_ft + (minute - a.ts) / (b.ts - a.ts) * (b.alt_ft - a.alt_ft) END AS alt_ft,
       b.ts - a.ts AS gap_s
FROM a JOIN b USING (callsign, flight_seq, minute)"""

CALLSIGN_CHANGES = f"""{_ALL_SESSIONS_CTE}, p AS (
  SELECT icao, callsign, flight_seq, min(ts) AS first_ts, max(ts) AS last_ts FROM s WHERE icao <> '' GROUP BY ALL
)
SELECT a.icao, a.callsign AS from_callsign, a.flight_seq AS from_seq, b.callsign AS to_callsign, b.flight_seq AS to_seq,
       b.first_ts - a.last_ts AS gap_s
FROM p a JOIN p b ON a.icao = b.icao AND a.callsign <> b.callsign AND b.first_ts - a.last_ts <= 3600
 AND (a.first_ts < b.first_ts OR a.first_ts = b.first_ts AND (a.last_ts < b.last_ts OR a.last_ts = b.last_ts AND a.callsign < b.callsign))"""

_RECOVERED = """SELECT p.* REPLACE (CASE WHEN callsign <> '' THEN callsign ELSE coalesce((
  SELECT q.callsign FROM {src} q WHERE q.icao = p.icao AND p.icao <> '' AND q.callsign <> '' AND abs(q.ts - p.ts) <= 3600
  ORDER BY abs(q.ts - p.ts), q.ts, q.callsign LIMIT 1), callsign) END AS callsign) FROM {src} p"""
RECOVER_CALLSIGNS = _RECOVERED.format(src="positions")

# Deduplication removes rows and recovery changes callsigns only.
HISTORY_CHANGES = f"""WITH once AS ({DEDUPLICATE_POSITIONS}), repaired AS ({_RECOVERED.format(src="once")})
SELECT s.id, CASE WHEN r.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN r.id IS NULL THEN CAST([] AS VARCHAR[]) ELSE ['callsign'] END AS changed_columns
FROM positions s LEFT JOIN repaired r ON s.id = r.id WHERE r.id IS NULL OR s.callsign IS DISTINCT FROM r.callsign"""

HOLDING_PATTERNS = f"""{_ALL_SESSIONS_CTE}, r AS (
  SELECT callsign, flight_seq, ts, radians(lat) AS lat, radians(lon) AS lon FROM s
  QUALIFY row_number() OVER (PARTITION BY callsign, flight_seq, ts ORDER BY id DESC) = 1
), n AS (
  SELECT *, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2 FROM r WINDOW w AS (PARTITION BY callsign, flight_seq ORDER BY ts)
), legs AS (
  SELECT *, degrees(atan2(sin(lon2 - lon) * cos(lat2), cos(lat) * sin(lat2) - sin(lat) * cos(lat2) * cos(lon2 - lon))) AS course FROM n
  WHERE 2 * 6371.0 * asin(sqrt(least(pow(sin((lat2 - lat) / 2), 2) + cos(lat) * cos(lat2) * pow(sin((lon2 - lon) / 2), 2), 1))) >= 0.1
), turns AS (
  SELECT *, coalesce(course - lag(course) OVER (PARTITION BY callsign, flight_seq ORDER BY ts), 0) AS d FROM legs
), sides AS (
  SELECT *, CASE WHEN abs(abs(d) - 180) <= 1e-6 THEN 0 WHEN d > 180 THEN d - 360 WHEN d < -180 THEN d + 360 ELSE d END AS turn FROM turns
), sums AS (
  SELECT *, sum(turn) OVER (PARTITION BY callsign, flight_seq ORDER BY ts) AS turned FROM sides
), circled AS (
  SELECT callsign, flight_seq, (max(turned) - min(turned)) / 360 AS rounds FROM sums GROUP BY ALL
)
SELECT callsign, flight_seq, first_ts, last_ts, rounds FROM circled JOIN sessions USING (callsign, flight_seq) WHERE rounds >= 1"""
