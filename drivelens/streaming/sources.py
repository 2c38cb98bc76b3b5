"""Streams of landed telemetry files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelens.sources.landing import read_text, records_from_lines, relative_name

# Spark ignores files much older than the newest one; landed files may carry any date.
_ANY_AGE = "36500d"


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of files as they land below ``folder``, as ``(file_name, line)``.

    Files are taken oldest first, ``files_per_batch`` per micro-batch; the
    checkpoint of the query that consumes the stream records which files
    were taken, so a restart takes each file exactly once, however old it is.
    """
    return stream_arrivals(spark, folder, files_per_batch).drop("arrived_at")


def stream_arrivals(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The lines of :func:`stream_lines` with ``arrived_at``, the time at which their file was written."""
    source = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", _ANY_AGE)
    name = relative_name(F.col("_metadata.file_path"), folder).alias("file_name")
    return read_text(source, folder).select(name, "line", F.col("_metadata.file_modification_time").alias("arrived_at"))


def stream_records(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Typed record rows of files as they land, parsed like a batch load
    (no ``id``: a stream has no stable row positions)."""
    return records_from_lines(stream_lines(spark, folder, files_per_batch))
