"""Keep reports current as files land, without reading again what has not changed.

A history table grows load by load, and a manifest says which load holds a file's present rows. Reports
are published the same way: both are written to a folder of their own, and become current together by
one entry in a list. A run that stops at any point leaves the last complete reports in force, and the
next one finishes the work.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelens.functions.time import utc_day
from drivelens.operators import behavior, speed
from drivelens.plans import export, ingest
from drivelens.schema import BEHAVIOR_FLAGS, SUMMARY_COLUMNS, TABLE_SCHEMA
from drivelens.session import fresh_path
from drivelens.sources.landing import records_from_lines
from drivelens.sources.tables import read_records, read_table

_PUBLISHED_SCHEMA = "load_id bigint, version bigint"


def _last_published(spark: SparkSession, reports_path: str) -> tuple[int, int] | None:
    """The load and the version of the current reports."""
    spark.createDataFrame([], _PUBLISHED_SCHEMA).write.mode("ignore").parquet(f"{reports_path}/published")
    last = spark.read.schema(_PUBLISHED_SCHEMA).parquet(f"{reports_path}/published").agg(F.max(F.struct("version", "load_id"))).first()[0]
    return None if last is None else (last["load_id"], last["version"])


def publish_reports(spark: SparkSession, table_path: str, manifest_path: str, reports_path: str) -> bool:
    """Publish the driver report and the speed chart data of the present history, unless they are current."""
    load_id, last = ingest.last_load(spark, manifest_path), _last_published(spark, reports_path)
    if last is not None and last[0] == load_id:
        return False
    version = time.time_ns()
    records = ingest.read_history(spark, table_path, manifest_path)
    export.write_report_csv(behavior.driver_summary(records), f"{reports_path}/version={version}/summary")
    export.write_series_json(speed.speed_series(records), f"{reports_path}/version={version}/speed")
    spark.createDataFrame([(load_id, version)], _PUBLISHED_SCHEMA).write.mode("append").parquet(f"{reports_path}/published")
    return True


def read_reports(spark: SparkSession, reports_path: str) -> tuple[DataFrame, DataFrame]:
    """The current driver report and speed chart data."""
    last = _last_published(spark, reports_path)
    if last is None:
        raise ValueError(f"no reports have been published to {reports_path}")
    folder = f"{reports_path}/version={last[1]}"
    return export.read_report_csv(spark, f"{folder}/summary"), export.read_series_json(spark, f"{folder}/speed")


def daily_speed_changes(versions: DataFrame) -> DataFrame:
    """Daily average speeds that differ between two versions of the history, from rows with ``is_old`` and ``is_new``.

    One row per driver and day whose average was added, removed or changed. Rows that both versions share
    are read once.
    """
    daily = versions.where("event_time IS NOT NULL").groupBy("driver_id", utc_day("event_time").alias("day")).agg(
        *[F.round(F.avg(F.when(F.col(own), F.col("speed"))), 1).alias(name) for own, name in (("is_old", "old_avg_speed"), ("is_new", "new_avg_speed"))],
        F.bool_or("is_old").alias("was"), F.bool_or("is_new").alias("is"),
    )
    differs = ~F.col("old_avg_speed").eqNullSafe(F.col("new_avg_speed"))
    status = F.when(~F.col("was"), "added").when(~F.col("is"), "removed").when(differs, "changed")
    return daily.select("driver_id", "day", status.alias("status"), "old_avg_speed", "new_avg_speed").where("status IS NOT NULL")


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, publish both reports anew, and list every daily average speed that this changes.

    The refresh runs twice, as after a repeated call: the second finds nothing to do.
    """
    table, manifest, reports = (fresh_path(spark, name) for name in ("history", "manifest", "reports"))
    ingest.write_history(read_records(spark, data_dir), table)
    ingest.start_manifest(spark, manifest)
    before = ingest.last_load(spark, manifest)
    for _ in range(2):
        ingest.load_landed_files(spark, read_table(spark, data_dir, "landing_lines"), table, manifest)
        publish_reports(spark, table, manifest, reports)
    return daily_speed_changes(ingest.read_versions(spark, table, manifest, TABLE_SCHEMA, before))


# What a file's records add to each driver's summary.
_COUNTS = {f"{flag}_count": flag for flag in BEHAVIOR_FLAGS} | {"speed_count": "speed"}
_SUMS = {"neutral_slide_total_s": "neutral_slide_s", "overspeed_total_s": "overspeed_s", "speed_sum": "speed"}
_TOTALS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("source_file", "driver_id")] + [T.StructField(name, T.LongType()) for name in [*_COUNTS, *_SUMS]]
)


def file_totals(records: DataFrame) -> DataFrame:
    """Each file's share in each driver's summary: counts and sums that can be added up."""
    counts = [F.count(column).alias(name) for name, column in _COUNTS.items()]
    return records.groupBy("source_file", "driver_id").agg(*counts, *[F.sum(column).alias(name) for name, column in _SUMS.items()])


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """The driver summary from stored file totals, with the number of files that each driver occurs in.

    Averages are divided and rounded once, at the end.
    """
    parts = {name: F.sum(name).alias(name) for name in [*_COUNTS, *_SUMS] if name in SUMMARY_COLUMNS}
    parts["avg_speed"] = F.round(F.try_divide(F.sum("speed_sum"), F.sum("speed_count")), 1).alias("avg_speed")
    return totals.groupBy("driver_id").agg(*[parts[name] for name in SUMMARY_COLUMNS], F.count(F.lit(1)).alias("files"))


def refresh_driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driver summary after landed files replaced their own share in the stored totals, and nothing else.

    The old records are read once, to store their totals; the refresh itself reads only landed lines. It
    runs twice, as after a repeated call: the second finds nothing to do.
    """
    table, manifest = fresh_path(spark, "totals"), fresh_path(spark, "manifest")
    ingest.write_first_load(file_totals(read_records(spark, data_dir)), table)
    for _ in range(2):
        lines = read_table(spark, data_dir, "landing_lines")
        ingest.load_landed_files(spark, lines, table, manifest, stored=lambda wanted: file_totals(records_from_lines(wanted)))
    return summary_from_totals(ingest.read_versions(spark, table, manifest, _TOTALS_SCHEMA).where("is_new"))


_NEW_RECORDS = f"""{ingest.PARSED_LINES_CTE},
old AS (SELECT driver_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, speed FROM telemetry WHERE event_time IS NOT NULL),
fresh AS (
  SELECT driver_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, speed FROM telemetry
  WHERE event_time IS NOT NULL AND source_file NOT IN (SELECT file_name FROM landing_lines)
  UNION ALL SELECT driver_id, CAST(event_time AS DATE), speed FROM parsed WHERE event_time IS NOT NULL)"""

REFRESH_REPORTS_SQL = f"""{_NEW_RECORDS},
o AS (SELECT driver_id, day, ROUND(AVG(speed), 1) AS v FROM old GROUP BY 1, 2),
n AS (SELECT driver_id, day, ROUND(AVG(speed), 1) AS v FROM fresh GROUP BY 1, 2)
SELECT COALESCE(o.driver_id, n.driver_id) AS driver_id, COALESCE(o.day, n.day) AS day,
       CASE WHEN o.day IS NULL THEN 'added' WHEN n.day IS NULL THEN 'removed' ELSE 'changed' END AS status,
       o.v AS old_avg_speed, n.v AS new_avg_speed
FROM o FULL OUTER JOIN n ON o.day = n.day AND o.driver_id IS NOT DISTINCT FROM n.driver_id
WHERE o.day IS NULL OR n.day IS NULL OR o.v IS DISTINCT FROM n.v"""

_SUMMED = "speed, rapid_speedup, rapid_slowdown, neutral_slide, neutral_slide_s, overspeed, overspeed_s, fatigue, throttle_stop, oil_leak"

REFRESH_DRIVER_SUMMARY_SQL = f"""{ingest.PARSED_LINES_CTE},
fresh AS (
  SELECT driver_id, source_file, {_SUMMED} FROM telemetry WHERE source_file NOT IN (SELECT file_name FROM landing_lines)
  UNION ALL SELECT driver_id, file_name, {_SUMMED} FROM parsed)
SELECT driver_id, ROUND(AVG(speed), 1) AS avg_speed, COUNT(rapid_speedup) AS rapid_speedup_count,
       COUNT(rapid_slowdown) AS rapid_slowdown_count, COUNT(neutral_slide) AS neutral_slide_count,
       CAST(SUM(neutral_slide_s) AS BIGINT) AS neutral_slide_total_s, COUNT(overspeed) AS overspeed_count,
       CAST(SUM(overspeed_s) AS BIGINT) AS overspeed_total_s, COUNT(fatigue) AS fatigue_count,
       COUNT(throttle_stop) AS throttle_stop_count, COUNT(oil_leak) AS oil_leak_count,
       COUNT(DISTINCT source_file) AS files
FROM fresh GROUP BY driver_id"""
