"""The typed record table: reading it, numbering rows and naming it for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelens.session import fresh_path


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written once to the cluster's shared folder, and read back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed record history (``telemetry``) of a data folder."""
    return read_table(spark, data_dir, "telemetry")


def with_record_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique 64-bit row id.

    Ids are unique but neither consecutive nor stable between runs: they
    encode the partition and the position in it. Persist the table after
    adding them (e.g. to Parquet) when ids must last. An existing column of
    that name is kept as it is.
    """
    if name in df.columns:
        return df
    return df.withColumn(name, F.monotonically_increasing_id())


def register_records(df: DataFrame, name: str = "records", cache: bool = False) -> DataFrame:
    """Publish ``df`` as the temporary view ``name`` for SQL use.

    With ``cache=True`` the rows are kept in executor memory (spilling to
    disk) across queries; the caller unpersists it when done. Returns the
    view as a DataFrame.
    """
    if cache:
        df = df.persist()
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
