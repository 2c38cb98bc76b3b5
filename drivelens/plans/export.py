"""Report jobs: write results to storage in their published form and read them back.

Writers take the output path; each job reads back what it wrote, so its
result shows exactly what a consumer of the files would see. Job wrappers
place their output below the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelens.operators import behavior, speed
from drivelens.plans.ingest import read_records_by_day, write_records_by_day
from drivelens.schema import SUMMARY_LABELS, TABLE_FIELDS, label_column_name
from drivelens.session import fresh_path
from drivelens.sources.tables import read_records

_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("driver_id", T.StringType()), T.StructField("avg_speed", T.DoubleType())]
    + [T.StructField(src, T.LongType()) for _, src in SUMMARY_LABELS[2:]]
)

_SERIES_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.StringType()),
        T.StructField("dates", T.ArrayType(T.StringType())),
        T.StructField("avg_speeds", T.ArrayType(T.DoubleType())),
    ]
)


RECORDS_BY_DAY_EXPORT_SQL = (
    f"SELECT {', '.join(TABLE_FIELDS)}, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day FROM telemetry"
)


def write_summary(summary: DataFrame, path: str) -> None:
    """Write a driver summary as Parquet, losslessly (NULLs and any text kept)."""
    summary.write.mode("overwrite").parquet(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a summary written by :func:`write_summary`."""
    return spark.read.schema(_SUMMARY_SCHEMA).parquet(path)


def write_report_csv(summary: DataFrame, path: str) -> None:
    """Publish the labelled driver summary as CSV.

    The header line holds the display labels in report order, NULL cells
    stay empty (never 0), and fields with commas or quotes are quoted with
    quotes doubled, so a driver id survives unchanged.
    """
    labelled = summary.select(*[F.col(src).alias(label) for label, src in SUMMARY_LABELS])
    (
        labelled.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Quoted empty fields are read through this marker so that an empty text
# value stays distinct from an empty (NULL) cell.
_EMPTY_MARK = "\u0000"


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_report_csv`, as summary_labels columns."""
    fields = [
        T.StructField(label_column_name(label), _SUMMARY_SCHEMA[src].dataType) for label, src in SUMMARY_LABELS
    ]
    raw = (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .option("multiLine", True)  # ids may hold line breaks
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in fields
        ]
    )


def write_series_json(series: DataFrame, path: str) -> None:
    """Publish speed series as JSON lines: one object per driver with
    ``driver_id``, ``dates`` and ``avg_speeds``; NULL averages stay null."""
    series.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_series_json(spark: SparkSession, path: str) -> DataFrame:
    """Read series written by :func:`write_series_json`."""
    return spark.read.schema(_SERIES_SCHEMA).json(path)


def summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driver summary as read back from its written files."""
    path = fresh_path(spark, "summary")
    write_summary(behavior.driver_summary(read_records(spark, data_dir)), path)
    return read_summary(spark, path)


def driver_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled driver report, published as CSV and read back."""
    path = fresh_path(spark, "report")
    write_report_csv(behavior.driver_summary(read_records(spark, data_dir)), path)
    return read_report_csv(spark, path)


def records_by_day_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record table written partitioned by UTC day, as read back."""
    path = fresh_path(spark, "by-day")
    write_records_by_day(read_records(spark, data_dir), path)
    return read_records_by_day(spark, path, TABLE_FIELDS + ["day"])


def speed_monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's daily speed chart data, published as JSON and read back."""
    path = fresh_path(spark, "speed-monitor")
    write_series_json(speed.speed_series(read_records(spark, data_dir)), path)
    return read_series_json(spark, path)
