"""Data-quality audit jobs over the record history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivelens.operators import audit, cleaning
from drivelens.schema import ALL_FLAG_FIELDS, RECORD_FIELDS, TABLE_FIELDS
from drivelens.session import fresh_path
from drivelens.sources.tables import read_records

_DAY = "CAST(event_time AT TIME ZONE 'UTC' AS DATE)"
_FILE_DAY = r"CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)"

FILE_RECORD_COUNTS_SQL = f"""
SELECT source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {_DAY} < {_FILE_DAY}) AS late_rows,
       COUNT(*) FILTER (WHERE event_time IS NULL) AS null_time_rows,
       MIN(event_time) AS min_time, MAX(event_time) AS max_time,
       COUNT(DISTINCT driver_id) AS drivers
FROM telemetry GROUP BY source_file"""

DEDUP_EXACT_RECORDS_SQL = f"""
SELECT {", ".join(RECORD_FIELDS)}, COUNT(*) AS copies, MIN(source_file) AS first_file
FROM telemetry GROUP BY ALL"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls, "
    f"COUNT(DISTINCT {c}) AS \"distinct\" FROM telemetry"
    for c in TABLE_FIELDS
)

FLAG_VALUE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS flag, {c} AS value, COUNT(*) AS records FROM telemetry GROUP BY {c}" for c in ALL_FLAG_FIELDS
)

DURATION_FLAG_MISMATCH_SQL = """
SELECT 'neutral_slide' AS behavior,
       COUNT(*) FILTER (WHERE neutral_slide_s IS NOT NULL AND neutral_slide_end IS NULL) AS duration_no_end,
       COUNT(*) FILTER (WHERE neutral_slide_end IS NOT NULL AND neutral_slide_s IS NULL) AS end_no_duration
FROM telemetry
UNION ALL
SELECT 'overspeed',
       COUNT(*) FILTER (WHERE overspeed_s IS NOT NULL AND overspeed_end IS NULL),
       COUNT(*) FILTER (WHERE overspeed_end IS NOT NULL AND overspeed_s IS NULL)
FROM telemetry"""

DRIVER_PLATES_SQL = """
SELECT driver_id, plate, COUNT(*) AS records, MIN(event_time) AS first_seen, MAX(event_time) AS last_seen
FROM telemetry WHERE driver_id IS NOT NULL AND plate IS NOT NULL GROUP BY 1, 2"""

LATE_RECORDS_SQL = f"""
SELECT {", ".join(TABLE_FIELDS)}, CAST(date_diff('day', {_DAY}, {_FILE_DAY}) AS INTEGER) AS days_late
FROM telemetry WHERE {_DAY} < {_FILE_DAY}"""


def file_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, late rows and time range per daily file."""
    return audit.file_record_counts(read_records(spark, data_dir))


def dedup_exact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with their copy counts."""
    return audit.dedup_exact(read_records(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs and distinct values per column."""
    return audit.column_null_profile(read_records(spark, data_dir))


def flag_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values found in each flag and end marker."""
    return audit.flag_value_audit(read_records(spark, data_dir))


def duration_flag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durations without end markers and end markers without durations."""
    return audit.duration_flag_mismatch(read_records(spark, data_dir))


def driver_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates used by each driver."""
    return audit.driver_plates(read_records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered in a file dated after their own day."""
    return audit.late_records(read_records(spark, data_dir))


GPS_FIX_AUDIT_SQL = """
SELECT driver_id, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coords,
       COUNT(*) FILTER (WHERE TRY_CAST(latitude AS DOUBLE) = 0 OR TRY_CAST(longitude AS DOUBLE) = 0) AS no_fix_records
FROM telemetry GROUP BY driver_id"""


def gps_fix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without coordinates or without a GPS fix, per driver."""
    return audit.gps_fix_audit(read_records(spark, data_dir))


def site_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site names written in several ways (case, spacing, Unicode form)."""
    return audit.site_name_variants(read_records(spark, data_dir))


_NO_FIX = (
    "latitude IS NULL OR longitude IS NULL OR COALESCE(TRY_CAST(latitude AS DOUBLE) = 0, false) "
    "OR COALESCE(TRY_CAST(longitude AS DOUBLE) = 0, false)"
)
_CORRECTED = (
    {c: f"NULLIF(upper(trim({c})), '')" for c in ("driver_id", "plate")}
    | {c: f"CASE WHEN NOT ({_NO_FIX}) THEN {c} END" for c in ("latitude", "longitude")}
    | {c: f"CASE WHEN {c} = '1' THEN {c} END" for c in ALL_FLAG_FIELDS}
)

CLEAN_RECORDS_SQL = f"""
WITH corrected AS (SELECT {", ".join(f"{_CORRECTED.get(c, c)} AS {c}" for c in TABLE_FIELDS)} FROM telemetry)
SELECT {", ".join(f"corrected.{c}" for c in RECORD_FIELDS)}, MIN(source_file) AS source_file, COUNT(*) AS copies
FROM corrected GROUP BY {", ".join(f"corrected.{c}" for c in RECORD_FIELDS)}"""


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record history with its known faults corrected, written as a table of its own."""
    path = fresh_path(spark, "clean-records")
    cleaned = cleaning.clean_records(read_records(spark, data_dir))
    cleaned.write.parquet(path)
    return spark.read.schema(cleaned.schema).parquet(path)
