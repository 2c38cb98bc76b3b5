"""Data-quality audits of the record table.

Every audit is one aggregation (partial on the map side) or one filter;
multi-column profiles unpivot first so that a single grouping serves all
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelens.functions.time import file_date, utc_day
from drivelens.schema import ALL_FLAG_FIELDS, DURATIONS, RECORD_FIELDS, SOURCE_FILE, TABLE_FIELDS


def is_late(event_time: str = "event_time", source: str = SOURCE_FILE):
    """True when a record's UTC day is before the date in its file's name."""
    return utc_day(event_time) < file_date(source)


def file_record_counts(df: DataFrame) -> DataFrame:
    """Per source file: rows, late rows, NULL-time rows, time range and drivers."""
    return df.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(is_late(), F.lit(False))).alias("late_rows"),
        F.count_if(F.col("event_time").isNull()).alias("null_time_rows"),
        F.min("event_time").alias("min_time"),
        F.max("event_time").alias("max_time"),
        F.count_distinct("driver_id").alias("drivers"),
    )


def dedup_exact(df: DataFrame) -> DataFrame:
    """One row per distinct 19-field record (NULL equals NULL, source file
    ignored), with its number of ``copies`` and the least ``first_file``.

    Files are ranked by name and the least rank is taken, since Spark can
    hash-aggregate numbers but has to sort for a least string. The ranks
    have one row per file, so they are broadcast.
    """
    files = df.select(F.col(SOURCE_FILE).alias("first_file")).distinct()
    files = F.broadcast(files.withColumn("_rank", F.row_number().over(Window.orderBy("first_file"))))
    numbered = df.join(files, F.col(SOURCE_FILE).eqNullSafe(F.col("first_file")))
    groups = numbered.groupBy(*RECORD_FIELDS).agg(F.count(F.lit(1)).alias("copies"), F.min("_rank").alias("_rank"))
    return groups.join(files, "_rank").select(*RECORD_FIELDS, "copies", "first_file")


def column_null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: table rows, NULLs and distinct non-NULL values (exact).

    One aggregation computes every column's figures; Spark plans the
    distinct counts together, expanding each row once per column.
    """
    columns = columns or [c for c in TABLE_FIELDS if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.count_distinct(c).alias(f"d_{c}"))
    wide = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"), F.col(f"d_{c}").alias("distinct"))
            for c in columns
        ]
    )
    return wide.select("rows", F.inline(per_column)).select("column_name", "rows", "nulls", "distinct")


def flag_value_audit(df: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """Records per flag column and value, NULL included as a value."""
    flags = flags or ALL_FLAG_FIELDS
    long = df.select(*flags).unpivot([], flags, "flag", "value")
    return long.groupBy("flag", "value").agg(F.count(F.lit(1)).alias("records"))


def duration_flag_mismatch(df: DataFrame) -> DataFrame:
    """Per behaviour: durations without their end marker, end markers without a duration."""
    aggs = []
    for name, (duration, end) in DURATIONS.items():
        aggs.append(F.count_if(F.col(duration).isNotNull() & F.col(end).isNull()).alias(f"{name}_dn"))
        aggs.append(F.count_if(F.col(end).isNotNull() & F.col(duration).isNull()).alias(f"{name}_nd"))
    wide = df.agg(*aggs)
    per_behavior = F.array(
        *[
            F.struct(
                F.lit(name).alias("behavior"),
                F.col(f"{name}_dn").alias("duration_no_end"),
                F.col(f"{name}_nd").alias("end_no_duration"),
            )
            for name in DURATIONS
        ]
    )
    return wide.select(F.inline(per_behavior))


def driver_plates(df: DataFrame) -> DataFrame:
    """Each (driver, plate) pair seen, with records and time range."""
    return (
        df.where(F.col("driver_id").isNotNull() & F.col("plate").isNotNull())
        .groupBy("driver_id", "plate")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def late_records(df: DataFrame) -> DataFrame:
    """Records whose UTC day is before their file's date, with ``days_late``."""
    return df.where(is_late()).select(
        *TABLE_FIELDS, F.datediff(file_date(SOURCE_FILE), utc_day("event_time")).alias("days_late")
    )


def gps_fix_audit(df: DataFrame) -> DataFrame:
    """Per driver: records, records without coordinates and records without a
    GPS fix (a coordinate reading exactly zero, e.g. ``0.000000``)."""
    lat = F.col("latitude").try_cast("double")
    lon = F.col("longitude").try_cast("double")
    return df.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_coords"),
        F.count_if((lat == 0) | (lon == 0)).alias("no_fix_records"),
    )


# Whitespace collapsed when comparing site names: space, tab, line breaks.
_SPACES = "[ \\t\\n\\r\\f\\u000b]+"


def site_name_key(col: str = "site_name"):
    """A site name compared the way people read it: surrounding whitespace
    dropped, inner runs of whitespace as one space, and compared under the
    case-insensitive Unicode collation (canonically equivalent forms such
    as composed and decomposed accents are equal)."""
    trimmed = F.regexp_replace(F.col(col), f"^{_SPACES}|{_SPACES}$", "")
    return F.collate(F.regexp_replace(trimmed, _SPACES, " "), "UNICODE_CI")


def site_name_variants(df: DataFrame) -> DataFrame:
    """Site names written in more than one way.

    One row per site whose records use several spellings that differ only
    in case, spacing or Unicode form: the least spelling (code-point order)
    as ``site_name``, every ``spelling`` sorted, their count and the
    records. Spellings per site are few, so the list is bounded.
    """
    grouped = (
        df.where(F.col("site_name").isNotNull())
        .groupBy(site_name_key().alias("_key"))
        .agg(
            F.min("site_name").alias("site_name"),
            F.sort_array(F.collect_set("site_name")).alias("spellings"),
            F.count(F.lit(1)).alias("records"),
        )
    )
    return grouped.where(F.size("spellings") > 1).select(
        "site_name", "spellings", F.size("spellings").cast("bigint").alias("spelling_count"), "records"
    )
