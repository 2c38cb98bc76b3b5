"""Speed monitoring jobs over the record history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelens.functions.time import iso_date, utc_day
from drivelens.operators import speed, speed_levels
from drivelens.operators.behavior import avg_speed
from drivelens.sources.tables import read_records

_DAY = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"

DAILY_AVG_SPEED_SQL = f"""
SELECT driver_id, {_DAY} AS day, ROUND(AVG(speed), 1) AS avg_speed
FROM telemetry GROUP BY 1, 2"""

DAILY_SPEED_ORDERED_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY driver_id ASC NULLS FIRST, day ASC NULLS FIRST) AS position,
       driver_id, day, avg_speed
FROM ({DAILY_AVG_SPEED_SQL}) d"""

SPEED_SERIES_SQL = f"""
SELECT driver_id,
       COALESCE(LIST(strftime(day, '%Y-%m-%d') ORDER BY day) FILTER (WHERE day IS NOT NULL),
                CAST([] AS VARCHAR[])) AS dates,
       COALESCE(LIST(avg_speed ORDER BY day) FILTER (WHERE day IS NOT NULL),
                CAST([] AS DOUBLE[])) AS avg_speeds
FROM ({DAILY_AVG_SPEED_SQL}) d GROUP BY driver_id"""

HOURLY_AVG_SPEED_SQL = """
SELECT driver_id, date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour,
       ROUND(AVG(speed), 1) AS avg_speed, COUNT(*) AS records
FROM telemetry WHERE event_time IS NOT NULL GROUP BY 1, 2"""

DRIVER_SPEED_CHANGE_SQL = f"""
SELECT driver_id, day, avg_speed,
       LAG(day) OVER (PARTITION BY driver_id ORDER BY day) AS prev_day,
       ROUND(avg_speed - LAG(avg_speed) OVER (PARTITION BY driver_id ORDER BY day), 1) AS change
FROM ({DAILY_AVG_SPEED_SQL}) d WHERE day IS NOT NULL"""

FLEET_DAILY_TOTALS_SQL = f"""
SELECT {_DAY} AS day, COUNT(*) AS records, COUNT(DISTINCT driver_id) AS drivers,
       ROUND(AVG(speed), 1) AS avg_speed, COUNT(overspeed) AS overspeed_count,
       COUNT(rapid_speedup) AS rapid_speedup_count, COUNT(rapid_slowdown) AS rapid_slowdown_count,
       COUNT(fatigue) AS fatigue_count
FROM telemetry WHERE event_time IS NOT NULL GROUP BY 1"""

DRIVER_ACTIVITY_SPAN_SQL = f"""
SELECT driver_id, MIN(event_time) AS first_seen, MAX(event_time) AS last_seen,
       COUNT(DISTINCT {_DAY}) AS active_days, COUNT(DISTINCT plate) AS plates, COUNT(*) AS records
FROM telemetry GROUP BY driver_id"""

SPEED_DISTRIBUTION_SQL = """
SELECT driver_id, CAST(10 * floor(speed / 10) AS INTEGER) AS band_low, COUNT(*) AS records
FROM telemetry WHERE speed IS NOT NULL GROUP BY 1, 2"""

SPEED_ROUNDING_SQL = """
SELECT driver_id, AVG(speed) AS mean_speed, ROUND(AVG(speed), 1) AS avg_speed
FROM telemetry GROUP BY driver_id"""

EVENT_DAY_SQL = f"""
SELECT driver_id, event_time, {_DAY} AS day, strftime({_DAY}, '%Y-%m-%d') AS day_text FROM telemetry"""

SPEED_OUTLIER_RECORDS_SQL = """
WITH s AS (
  SELECT driver_id, AVG(speed) AS m, STDDEV_POP(speed) AS sd
  FROM telemetry WHERE driver_id IS NOT NULL AND speed IS NOT NULL GROUP BY driver_id)
SELECT t.driver_id, t.plate, t.event_time, t.speed, t.source_file, (t.speed - s.m) / s.sd AS z
FROM telemetry t JOIN s ON t.driver_id = s.driver_id
WHERE t.speed IS NOT NULL AND s.sd > 0 AND abs(t.speed - s.m) > 3 * s.sd"""


def daily_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed per driver and UTC day."""
    return speed.daily_avg_speed(read_records(spark, data_dir))


def daily_speed_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily averages numbered by driver, then day."""
    return speed.daily_speed_ordered(read_records(spark, data_dir))


def speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's daily speed series as aligned arrays."""
    return speed.speed_series(read_records(spark, data_dir))


def series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's speed series as a JSON object for the chart."""
    return speed.series_json(speed.speed_series(read_records(spark, data_dir)))


def hourly_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed per driver and UTC hour."""
    return speed.hourly_avg_speed(read_records(spark, data_dir))


def driver_speed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each driver's average speed."""
    return speed.driver_speed_change(read_records(spark, data_dir))


def fleet_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide totals per UTC day."""
    return speed.fleet_daily_totals(read_records(spark, data_dir))


def driver_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each driver was first and last seen, and on how many days."""
    return speed.driver_activity_span(read_records(spark, data_dir))


def speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed histogram per driver in 10 km/h bands."""
    return speed.speed_distribution(read_records(spark, data_dir))


def approx_driver_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile speed per driver."""
    return speed.approx_speed_quantiles(read_records(spark, data_dir))


def approx_daily_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drivers and plates per UTC day."""
    return speed.approx_daily_distinct(read_records(spark, data_dir))


def speed_outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records far from their driver's typical speed."""
    return speed.speed_outliers(read_records(spark, data_dir))


def speed_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's exact mean speed beside its half-up rounding to one decimal."""
    return read_records(spark, data_dir).groupBy("driver_id").agg(F.avg("speed").alias("mean_speed"), avg_speed())


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's UTC calendar day, as a date and as yyyy-MM-dd text."""
    records = read_records(spark, data_dir)
    return records.select("driver_id", "event_time", utc_day("event_time").alias("day")).withColumn(
        "day_text", iso_date("day")
    )


def speed_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each driver's usual speed changed lastingly."""
    return speed_levels.speed_level_changes(read_records(spark, data_dir))
