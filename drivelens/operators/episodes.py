"""Behaviour episodes rebuilt from start flags and end markers.

A record flagged ``'1'`` for a behaviour (``overspeed``, ``neutral_slide``)
is inside an episode; the episode closes at the driver's first record
whose end marker (``overspeed_end``, ``neutral_slide_end``) is ``'1'`` at
or after it. Every end marker closes one episode, which may have no flagged
start records (its start was not reported). Flagged records with no later
end marker form the driver's open episode. Records without a driver or a
time cannot be placed and are left out.

Each start finds its closing marker inside its (driver, UTC hour) first,
with a window over that hour's flagged records only. Starts with no marker
later in their hour take the first marker of the driver's next hour that
has one, found on a small table with one row per driver and hour. No
window ever spans all of one driver's records, so a driver holding a large
share of the data is split by hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelens.functions.time import utc_hour


def episodes(df: DataFrame, start_flag: str, end_flag: str, duration: str) -> DataFrame:
    """One row per episode of a behaviour: driver, first flagged time,
    closing marker time (NULL when open), flagged records, top speed,
    reported seconds and the span between first flag and marker in seconds."""
    marks = (
        df.where(
            F.col("driver_id").isNotNull()
            & F.col("event_time").isNotNull()
            & ((F.col(start_flag) == "1") | (F.col(end_flag) == "1"))
        )
        .select(
            "driver_id",
            F.col("event_time").alias("t"),
            utc_hour("event_time").alias("bucket"),
            (F.col(start_flag) == "1").alias("is_start"),
            F.coalesce(F.col(end_flag) == "1", F.lit(False)).alias("is_end"),
            "speed",
            F.col(duration).alias("reported_s"),
        )
    )
    end_time = F.when(F.col("is_end"), F.col("t"))
    later_in_bucket = (
        Window.partitionBy("driver_id", "bucket").orderBy("t", "is_end").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    local = marks.withColumn("local_end", F.min(end_time).over(later_in_bucket))

    bucket_ends = marks.groupBy("driver_id", "bucket").agg(F.min(end_time).alias("first_end"))
    later_buckets = Window.partitionBy("driver_id").orderBy("bucket").rowsBetween(1, Window.unboundedFollowing)
    carried = bucket_ends.select("driver_id", "bucket", F.min("first_end").over(later_buckets).alias("next_end"))

    starts = (
        local.where(F.col("is_start"))
        .join(carried, ["driver_id", "bucket"], "left")
        .select("driver_id", "t", "speed", F.coalesce("local_end", "next_end").alias("episode_end"))
    )
    grouped = starts.groupBy("driver_id", "episode_end").agg(
        F.min("t").alias("episode_start"),
        F.count(F.lit(1)).alias("flagged_records"),
        F.max("speed").alias("max_speed"),
    )
    ends = (
        marks.where(F.col("is_end"))
        .groupBy("driver_id", F.col("t").alias("episode_end"))
        .agg(F.max("reported_s").alias("reported_s"))
    )
    episodes = grouped.join(ends, ["driver_id", "episode_end"], "full")
    span = F.unix_seconds(F.col("episode_end")) - F.unix_seconds(F.col("episode_start"))
    return episodes.select(
        "driver_id",
        "episode_start",
        "episode_end",
        F.coalesce("flagged_records", F.lit(0)).alias("flagged_records"),
        "max_speed",
        "reported_s",
        span.alias("span_s"),
    )


def overspeed_episodes(df: DataFrame) -> DataFrame:
    """Overspeed episodes from ``overspeed`` flags and ``overspeed_end`` markers."""
    return episodes(df, "overspeed", "overspeed_end", "overspeed_s")


def neutral_slide_episodes(df: DataFrame) -> DataFrame:
    """Coasting-in-neutral episodes from ``neutral_slide`` flags and ``neutral_slide_end`` markers."""
    return episodes(df, "neutral_slide", "neutral_slide_end", "neutral_slide_s")
