"""Correct the known faults of the record history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelens.operators.audit import dedup_exact
from drivelens.schema import ALL_FLAG_FIELDS, RECORD_FIELDS, SOURCE_FILE


def clean_name(column: str) -> Column:
    """A driver id or plate without outer spaces and in upper case; NULL if nothing is left."""
    return F.nullif(F.upper(F.trim(column)), F.lit(""))


def clean_records(df: DataFrame) -> DataFrame:
    """One corrected row per record, with its least ``source_file`` and number of ``copies``.

    Driver ids and plates lose outer spaces and become upper case, so that each driver is one group
    in every report; empty ones become NULL. Coordinates without a GPS fix (one missing or zero)
    become NULL, and so do flags other than ``1``. Rows that are then equal are one record. Cleaning
    a clean table changes nothing but ``copies``.
    """
    names = {c: clean_name(c) for c in ("driver_id", "plate")}
    zero = F.col("latitude").try_cast("double") == 0, F.col("longitude").try_cast("double") == 0
    lost = F.col("latitude").isNull() | F.col("longitude").isNull()
    for test in zero:
        lost = lost | F.coalesce(test, F.lit(False))
    fixes = {c: F.when(~lost, F.col(c)) for c in ("latitude", "longitude")}
    flags = {c: F.when(F.col(c) == "1", F.col(c)) for c in ALL_FLAG_FIELDS}
    return dedup_exact(df.withColumns(names | fixes | flags)).select(
        *RECORD_FIELDS, F.col("first_file").alias(SOURCE_FILE), "copies"
    )
