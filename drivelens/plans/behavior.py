"""Behaviour summary jobs over the record history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivelens.operators import behavior, episodes, forecast, hotspots, profiles, trips
from drivelens.schema import BEHAVIOR_FLAGS
from drivelens.sources.tables import read_records

# Aggregates of the driver summary in DuckDB SQL, shared by the reference queries.
_SUMMARY_SELECT = """
    ROUND(AVG(speed), 1) AS avg_speed,
    COUNT(rapid_speedup) AS rapid_speedup_count,
    COUNT(rapid_slowdown) AS rapid_slowdown_count,
    COUNT(neutral_slide) AS neutral_slide_count,
    CAST(SUM(neutral_slide_s) AS BIGINT) AS neutral_slide_total_s,
    COUNT(overspeed) AS overspeed_count,
    CAST(SUM(overspeed_s) AS BIGINT) AS overspeed_total_s,
    COUNT(fatigue) AS fatigue_count,
    COUNT(throttle_stop) AS throttle_stop_count,
    COUNT(oil_leak) AS oil_leak_count"""

DRIVER_SUMMARY_SQL = f"SELECT driver_id, {_SUMMARY_SELECT} FROM telemetry GROUP BY driver_id"

DRIVER_AVG_SPEED_SQL = "SELECT driver_id, ROUND(AVG(speed), 1) AS avg_speed FROM telemetry GROUP BY driver_id"

DRIVER_BEHAVIOR_COUNTS_SQL = """
SELECT driver_id,
       COUNT(rapid_speedup) AS rapid_speedup_count,
       COUNT(rapid_slowdown) AS rapid_slowdown_count,
       COUNT(neutral_slide) AS neutral_slide_count,
       COUNT(overspeed) AS overspeed_count,
       COUNT(fatigue) AS fatigue_count,
       COUNT(throttle_stop) AS throttle_stop_count,
       COUNT(oil_leak) AS oil_leak_count
FROM telemetry GROUP BY driver_id"""

DRIVER_DURATION_TOTALS_SQL = """
SELECT driver_id,
       CAST(SUM(neutral_slide_s) AS BIGINT) AS neutral_slide_total_s,
       CAST(SUM(overspeed_s) AS BIGINT) AS overspeed_total_s
FROM telemetry GROUP BY driver_id"""

SUMMARY_LABELS_SQL = """
SELECT driver_id,
       ROUND(AVG(speed), 1) AS avg_speed,
       COUNT(rapid_speedup) AS rapidly_speedup,
       COUNT(rapid_slowdown) AS rapidly_slowdown,
       COUNT(neutral_slide) AS neutral_slide,
       CAST(SUM(neutral_slide_s) AS BIGINT) AS total_neutral_slide,
       COUNT(overspeed) AS overspeed,
       CAST(SUM(overspeed_s) AS BIGINT) AS total_overspeed,
       COUNT(fatigue) AS fatigue_driving,
       COUNT(throttle_stop) AS throttle_stop,
       COUNT(oil_leak) AS oil_leak
FROM telemetry GROUP BY driver_id"""

DRIVER_SUMMARY_STRICT_SQL = """
SELECT driver_id,
       ROUND(AVG(speed), 1) AS avg_speed,
       COUNT(*) FILTER (WHERE rapid_speedup = '1') AS rapid_speedup_count,
       COUNT(*) FILTER (WHERE rapid_slowdown = '1') AS rapid_slowdown_count,
       COUNT(*) FILTER (WHERE neutral_slide = '1') AS neutral_slide_count,
       CAST(SUM(neutral_slide_s) AS BIGINT) AS neutral_slide_total_s,
       COUNT(*) FILTER (WHERE overspeed = '1') AS overspeed_count,
       CAST(SUM(overspeed_s) AS BIGINT) AS overspeed_total_s,
       COUNT(*) FILTER (WHERE fatigue = '1') AS fatigue_count,
       COUNT(*) FILTER (WHERE throttle_stop = '1') AS throttle_stop_count,
       COUNT(*) FILTER (WHERE oil_leak = '1') AS oil_leak_count
FROM telemetry GROUP BY driver_id"""

DRIVER_DAY_SUMMARY_SQL = f"""
SELECT driver_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, {_SUMMARY_SELECT}
FROM telemetry GROUP BY 1, 2"""

PLATE_SUMMARY_SQL = f"""
SELECT plate, COUNT(DISTINCT driver_id) AS drivers, {_SUMMARY_SELECT}
FROM telemetry GROUP BY plate"""

SITE_SUMMARY_SQL = """
SELECT site_name, COUNT(*) AS records, COUNT(DISTINCT driver_id) AS drivers,
       ROUND(AVG(speed), 1) AS avg_speed, COUNT(overspeed) AS overspeed_count,
       COUNT(rapid_slowdown) AS rapid_slowdown_count
FROM telemetry WHERE site_name IS NOT NULL GROUP BY site_name"""

TOP_OVERSPEED_DRIVERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY overspeed_total_s DESC, driver_id) AS INTEGER) AS rank,
       driver_id, overspeed_total_s, overspeed_count
FROM (SELECT driver_id, CAST(SUM(overspeed_s) AS BIGINT) AS overspeed_total_s,
             COUNT(overspeed) AS overspeed_count
      FROM telemetry WHERE driver_id IS NOT NULL GROUP BY driver_id) t
WHERE overspeed_total_s IS NOT NULL
ORDER BY overspeed_total_s DESC, driver_id LIMIT 20"""


_SET_FLAGS = " + ".join(f"COUNT(*) FILTER (WHERE {f} = '1')" for f in BEHAVIOR_FLAGS)

DRIVER_DAY_RISK_TREND_SQL = f"""
WITH daily AS (
  SELECT driver_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS records,
         ({_SET_FLAGS}) / COUNT(*) AS risk_score
  FROM telemetry WHERE event_time IS NOT NULL GROUP BY 1, 2),
sloped AS (
  SELECT *, COUNT(*) OVER w AS days, regr_slope(risk_score, day - DATE '2025-03-01') OVER w AS slope
  FROM daily WINDOW w AS (PARTITION BY driver_id))
SELECT driver_id, day, records, risk_score,
       CASE WHEN days = 1 THEN NULL WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS trend
FROM sloped"""

def _episodes_sql(start_flag: str, end_flag: str, duration: str) -> str:
    """Episodes in DuckDB SQL: each flagged start takes the first end marker
    at or after it; every end marker closes one episode."""
    return f"""
WITH m AS (
  SELECT driver_id, event_time AS t, {start_flag} = '1' AS is_start,
         COALESCE({end_flag} = '1', false) AS is_end, speed, {duration} AS secs
  FROM telemetry
  WHERE driver_id IS NOT NULL AND event_time IS NOT NULL AND ({start_flag} = '1' OR {end_flag} = '1')),
s AS (
  SELECT a.driver_id, a.t, a.speed,
         (SELECT MIN(b.t) FROM m b WHERE b.driver_id = a.driver_id AND b.is_end AND b.t >= a.t) AS episode_end
  FROM m a WHERE a.is_start),
g AS (
  SELECT driver_id, episode_end, MIN(t) AS episode_start, COUNT(*) AS flagged_records, MAX(speed) AS max_speed
  FROM s GROUP BY 1, 2),
e AS (SELECT driver_id, t AS episode_end, MAX(secs) AS reported_s FROM m WHERE is_end GROUP BY 1, 2)
SELECT COALESCE(g.driver_id, e.driver_id) AS driver_id, g.episode_start,
       COALESCE(g.episode_end, e.episode_end) AS episode_end, COALESCE(g.flagged_records, 0) AS flagged_records,
       g.max_speed, e.reported_s,
       date_diff('second', g.episode_start, COALESCE(g.episode_end, e.episode_end)) AS span_s
FROM g FULL OUTER JOIN e ON g.driver_id = e.driver_id AND g.episode_end = e.episode_end"""


BEHAVIOR_EPISODES_SQL = _episodes_sql("overspeed", "overspeed_end", "overspeed_s")
NEUTRAL_SLIDE_EPISODES_SQL = _episodes_sql("neutral_slide", "neutral_slide_end", "neutral_slide_s")


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's average speed, behaviour counts and duration totals."""
    return behavior.driver_summary(read_records(spark, data_dir))


def driver_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed per driver."""
    return behavior.driver_avg_speed(read_records(spark, data_dir))


def driver_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records carrying each behaviour flag, per driver."""
    return behavior.driver_behavior_counts(read_records(spark, data_dir))


def driver_duration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neutral-slide and overspeed seconds per driver."""
    return behavior.driver_duration_totals(read_records(spark, data_dir))


def summary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driver summary under its display-label column names."""
    return behavior.with_labels(behavior.driver_summary(read_records(spark, data_dir)))


def driver_summary_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver summary counting only flags equal to '1'."""
    return behavior.driver_summary(read_records(spark, data_dir), strict_flags=True)


def driver_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour summary per driver and UTC day."""
    return behavior.driver_day_summary(read_records(spark, data_dir))


def plate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour summary per vehicle plate."""
    return behavior.plate_summary(read_records(spark, data_dir))


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity and behaviour per site name."""
    return behavior.site_summary(read_records(spark, data_dir))


def top_overspeed_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 drivers with the most overspeed seconds."""
    return behavior.top_overspeed_drivers(read_records(spark, data_dir), k=20)


def behavior_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overspeed episodes per driver, from start flags and end markers."""
    return episodes.overspeed_episodes(read_records(spark, data_dir))


def neutral_slide_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coasting-in-neutral episodes per driver, from start flags and end markers."""
    return episodes.neutral_slide_episodes(read_records(spark, data_dir))


def driver_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers grouped into low, medium and high risk profiles."""
    return profiles.risk_profiles(read_records(spark, data_dir))


def driver_day_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's risk score per day, with its trend, to show who is improving."""
    return profiles.daily_risk_trend(read_records(spark, data_dir))


# Whether a coordinate is a GPS fix, for a column and its limit.
FIX_SQL = r"regexp_full_match({0}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST({0} AS DOUBLE) <> 0 AND abs(TRY_CAST({0} AS DOUBLE)) <= {1}"

DANGER_HOTSPOTS_SQL = f"""
WITH fixes AS (
  SELECT CAST(floor(CAST(latitude AS DECIMAL(30,24)) * 100) AS INT) AS cell_lat,
         CAST(floor(CAST(longitude AS DECIMAL(30,24)) * 100) AS INT) AS cell_lon, driver_id,
         COALESCE({" OR ".join(f"COALESCE({c} = '1', false)" for c in BEHAVIOR_FLAGS)}) AS danger
  FROM telemetry WHERE {FIX_SQL.format("latitude", 90)} AND {FIX_SQL.format("longitude", 180)}),
fleet AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE danger) AS d FROM fixes),
cells AS (SELECT cell_lat, cell_lon, COUNT(*) AS records, COUNT(*) FILTER (WHERE danger) AS dangerous_records,
                 COUNT(DISTINCT driver_id) AS drivers FROM fixes GROUP BY 1, 2)
SELECT cells.*, (dangerous_records / records) / (d / n) AS risk_ratio
FROM cells, fleet WHERE dangerous_records * n > records * d"""

_FIXES_CTE = DANGER_HOTSPOTS_SQL.rsplit("SELECT cells.*", 1)[0].strip()

DANGER_ZONES_SQL = f"""{_FIXES_CTE.replace("WITH", "WITH RECURSIVE", 1)},
hot AS (SELECT cell_lat AS a, cell_lon AS b FROM cells, fleet WHERE dangerous_records * n > records * d),
reached AS (
  SELECT a, b, a AS x, b AS y FROM hot
  UNION SELECT r.a, r.b, h.a, h.b FROM reached r JOIN hot h ON abs(h.a - r.x) + abs(h.b - r.y) = 1),
placed AS (SELECT x, y, MIN((a, b)) AS zone FROM reached GROUP BY x, y)
SELECT zone[1] AS zone_lat, zone[2] AS zone_lon, COUNT(DISTINCT (x, y)) AS cells, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE danger) AS dangerous_records, COUNT(DISTINCT driver_id) AS drivers,
       (COUNT(*) FILTER (WHERE danger) / COUNT(*)) / (SELECT d / n FROM fleet) AS risk_ratio
FROM fixes JOIN placed ON cell_lat = x AND cell_lon = y GROUP BY zone"""


def danger_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring danger hotspots joined, so that each dangerous area is known as a whole."""
    return hotspots.danger_zones(read_records(spark, data_dir))


def danger_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells where dangerous driving is more frequent than in the whole fleet."""
    return hotspots.danger_hotspots(read_records(spark, data_dir))


_DANGER = f"({' OR '.join(f"COALESCE({c} = '1', false)" for c in BEHAVIOR_FLAGS)})"

DRIVER_PLACE_ADJUSTED_RISK_SQL = f"""
WITH fixes AS (
  SELECT floor(CAST(latitude AS DECIMAL(30,24)) * 100) AS a, floor(CAST(longitude AS DECIMAL(30,24)) * 100) AS b,
         driver_id, CAST({_DANGER} AS INT) AS danger
  FROM telemetry WHERE {FIX_SQL.format("latitude", 90)} AND {FIX_SQL.format("longitude", 180)}),
placed AS (SELECT driver_id, danger, AVG(danger) OVER (PARTITION BY a, b) AS share FROM fixes)
SELECT driver_id, COUNT(*) AS records, CAST(SUM(danger) AS BIGINT) AS dangerous_records, SUM(share) AS expected_records,
       CASE WHEN SUM(share) > 0 THEN SUM(danger) / SUM(share) END AS risk_ratio
FROM placed GROUP BY driver_id"""

# Every record with its trip, as the CTE ``placed``; ``lat`` and ``lon`` are NULL without a GPS fix.
_TRIPS_CTE = f"""
WITH r AS (
  SELECT *, CASE WHEN {FIX_SQL.format("latitude", 90)} AND {FIX_SQL.format("longitude", 180)} THEN CAST(latitude AS DOUBLE) END AS lat,
         CASE WHEN {FIX_SQL.format("latitude", 90)} AND {FIX_SQL.format("longitude", 180)} THEN CAST(longitude AS DOUBLE) END AS lon,
         LAG(event_time) OVER (PARTITION BY driver_id ORDER BY event_time) AS before
  FROM telemetry WHERE driver_id IS NOT NULL AND event_time IS NOT NULL),
placed AS (
  SELECT *, MAX(CASE WHEN before IS NULL OR event_time - before > INTERVAL 30 MINUTE THEN event_time END)
              OVER (PARTITION BY driver_id ORDER BY event_time) AS trip_start
  FROM r)"""

DRIVER_TRIPS_SQL = f"""{_TRIPS_CTE},
legs AS (
  SELECT driver_id, trip_start, radians(lat) AS a, radians(LAG(lat) OVER w) AS b, radians(lon - LAG(lon) OVER w) AS d
  FROM placed WHERE lat IS NOT NULL WINDOW w AS (PARTITION BY driver_id, trip_start ORDER BY event_time, lat, lon)),
km AS (SELECT driver_id, trip_start,
              SUM(2 * 6371 * asin(sqrt(least(1, sin((a - b) / 2) ** 2 + cos(a) * cos(b) * sin(d / 2) ** 2)))) AS km
       FROM legs WHERE b IS NOT NULL GROUP BY 1, 2)
SELECT p.driver_id, p.trip_start, MAX(event_time) AS trip_end, COUNT(*) AS records,
       CAST({_SET_FLAGS} AS BIGINT) AS behavior_count, COALESCE(ANY_VALUE(km.km), 0) AS distance_km
FROM placed p LEFT JOIN km ON p.driver_id = km.driver_id AND p.trip_start = km.trip_start GROUP BY 1, 2"""

_BITS = [f"CASE WHEN BOOL_OR({flag} = '1') THEN {1 << i} ELSE 0 END" for i, flag in enumerate(BEHAVIOR_FLAGS)]
_NAMES = ", ".join(f"CASE WHEN part & {1 << i} <> 0 THEN '{flag}' END" for i, flag in enumerate(BEHAVIOR_FLAGS))
_CHANCE = " * ".join(
    f"(CASE WHEN part & {1 << i} = 0 THEN 1 ELSE (SELECT COUNT(*) FROM t WHERE shown & {1 << i} <> 0) / (SELECT COUNT(*) FROM t) END)"
    for i in range(len(BEHAVIOR_FLAGS))
)

DANGER_SCENARIOS_SQL = f"""{_TRIPS_CTE},
t AS (SELECT driver_id, trip_start, {" + ".join(_BITS)} AS shown FROM placed GROUP BY 1, 2),
c AS (SELECT part, COUNT(*) AS trips, COUNT(DISTINCT driver_id) AS drivers
      FROM t, range(1, 128) AS parts(part) WHERE shown & part = part AND bit_count(part) > 1 GROUP BY part)
SELECT concat_ws(',', {_NAMES}) AS behaviors, trips, drivers, trips / (SELECT COUNT(*) FROM t) / ({_CHANCE}) AS lift FROM c"""


def driver_place_adjusted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers compared fairly: dangerous records against what the fleet shows in the same places."""
    return hotspots.place_adjusted_risk(read_records(spark, data_dir))


def driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's trips, with distance driven and dangerous behaviours."""
    return trips.driver_trips(read_records(spark, data_dir))


def danger_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviours that occur together on a trip more or less often than by chance."""
    return trips.danger_scenarios(read_records(spark, data_dir))


def overspeed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's chance to overspeed on the latest day, learned from the days before."""
    return forecast.overspeed_forecast(read_records(spark, data_dir))
