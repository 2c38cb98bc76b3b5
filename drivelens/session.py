"""Spark session settings the library is designed for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days, adaptive execution so
# joins switch to broadcast only when a side is measured small at run time,
# and skewed shuffle partitions are split (one driver can hold a large share
# of all records).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "drivelens", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings.

    Extra ``conf`` entries (dots written as underscores are not translated;
    pass the real keys through a dict) override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage files write below it. It is an
    error to run them without one, since a machine-local folder would not
    survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their files")
    return path


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/drivelens-{purpose}-{uuid.uuid4().hex[:12]}"
