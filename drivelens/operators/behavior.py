"""Per-driver (or per-plate, per-day, per-site) behaviour summaries.

Each summary is a single ``groupBy().agg()``: Spark aggregates partially
on the map side, so even a driver holding a large share of all records
reaches the shuffle as one partial row per input partition.

Rules shared by every summary:

* groups compare keys exactly (case and spaces matter); a NULL key is one group;
* repeated rows count each time;
* ``avg_speed`` is the mean of non-NULL speeds rounded half-up to one
  decimal, NULL when there are none;
* a flag count is the number of rows whose flag is non-NULL, whatever its
  value, unless ``strict_flags`` asks for rows equal to ``'1'`` only;
* duration totals sum non-NULL seconds whatever the flags say, NULL when
  there are none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelens.functions.time import utc_day
from drivelens.schema import BEHAVIOR_FLAGS, SUMMARY_COLUMNS, SUMMARY_LABELS, label_column_name


def avg_speed(col: str = "speed") -> Column:
    """Mean speed rounded half-up to one decimal."""
    return F.round(F.avg(col), 1).alias("avg_speed")


def flag_count(flag: str, strict: bool = False) -> Column:
    """Rows carrying a flag: non-NULL, or exactly ``'1'`` when ``strict``."""
    counted = F.count_if(F.col(flag) == F.lit("1")) if strict else F.count(flag)
    return counted.cast("bigint").alias(f"{flag}_count")


def duration_total(col: str, name: str) -> Column:
    """Sum of non-NULL durations in seconds; NULL when there are none."""
    return F.sum(col).cast("bigint").alias(name)


def summary_aggs(strict_flags: bool = False) -> list[Column]:
    """Aggregates of a behaviour summary, in summary column order."""
    by_name = {f"{flag}_count": flag_count(flag, strict_flags) for flag in BEHAVIOR_FLAGS}
    by_name["avg_speed"] = avg_speed()
    by_name["neutral_slide_total_s"] = duration_total("neutral_slide_s", "neutral_slide_total_s")
    by_name["overspeed_total_s"] = duration_total("overspeed_s", "overspeed_total_s")
    return [by_name[c] for c in SUMMARY_COLUMNS]


def summarize(df: DataFrame, keys: list[Column | str], strict_flags: bool = False) -> DataFrame:
    """Behaviour summary of ``df`` grouped by ``keys``."""
    return df.groupBy(*keys).agg(*summary_aggs(strict_flags))


def driver_summary(df: DataFrame, strict_flags: bool = False) -> DataFrame:
    """One row per driver: average speed, seven flag counts, two duration totals."""
    return summarize(df, ["driver_id"], strict_flags)


def driver_avg_speed(df: DataFrame) -> DataFrame:
    """Average speed per driver."""
    return df.groupBy("driver_id").agg(avg_speed())


def driver_behavior_counts(df: DataFrame, strict_flags: bool = False) -> DataFrame:
    """Per driver, the number of records carrying each behaviour flag."""
    return df.groupBy("driver_id").agg(*[flag_count(f, strict_flags) for f in BEHAVIOR_FLAGS])


def driver_duration_totals(df: DataFrame) -> DataFrame:
    """Per driver, total neutral-slide and overspeed seconds."""
    return df.groupBy("driver_id").agg(
        duration_total("neutral_slide_s", "neutral_slide_total_s"),
        duration_total("overspeed_s", "overspeed_total_s"),
    )


def with_labels(summary: DataFrame) -> DataFrame:
    """The summary with its eleven report columns, named for their display
    labels (lower-cased, spaces as underscores), in report order."""
    return summary.select(*[F.col(src).alias(label_column_name(label)) for label, src in SUMMARY_LABELS])


def display_header() -> list[str]:
    """The report's header line: the display labels in column order."""
    return [label for label, _ in SUMMARY_LABELS]


def driver_day_summary(df: DataFrame, strict_flags: bool = False) -> DataFrame:
    """Behaviour summary per driver and UTC calendar day (NULL time: NULL day)."""
    return summarize(df, ["driver_id", utc_day("event_time").alias("day")], strict_flags)


def plate_summary(df: DataFrame, strict_flags: bool = False) -> DataFrame:
    """Behaviour summary per vehicle plate, with the number of distinct drivers."""
    return df.groupBy("plate").agg(
        F.count_distinct("driver_id").alias("drivers"), *summary_aggs(strict_flags)
    )


def site_summary(df: DataFrame) -> DataFrame:
    """Records, distinct drivers, average speed, overspeed and slow-down counts
    per non-NULL site name (compared exactly, Unicode form included)."""
    return (
        df.where(F.col("site_name").isNotNull())
        .groupBy("site_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("driver_id").alias("drivers"),
            avg_speed(),
            flag_count("overspeed"),
            flag_count("rapid_slowdown"),
        )
    )


def top_overspeed_drivers(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` drivers with the most overspeed seconds.

    Drivers without a total are left out. Ranks run 1..k without gaps,
    ties ordered by driver id. The ordered ``limit`` runs as a distributed
    top-k (each partition keeps its best ``k``), so only ``k`` rows per
    partition reach the final task.
    """
    totals = (
        df.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(duration_total("overspeed_s", "overspeed_total_s"), flag_count("overspeed"))
        .where(F.col("overspeed_total_s").isNotNull())
    )
    order = [F.col("overspeed_total_s").desc(), F.col("driver_id").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "driver_id",
        "overspeed_total_s",
        "overspeed_count",
    )
