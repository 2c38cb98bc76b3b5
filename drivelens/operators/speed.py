"""Speed over time: daily and hourly averages, series for charts, changes,
fleet totals, distributions, quantiles and outliers.

All groupings aggregate partially before the shuffle. Per-driver windows
run only over already-aggregated daily rows, whose number per driver is
bounded by the days covered, never over raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelens.functions.time import iso_date, utc_day, utc_hour
from drivelens.operators.behavior import avg_speed, flag_count
from drivelens.operators.numbering import with_global_row_number


def daily_avg_speed(df: DataFrame) -> DataFrame:
    """Average speed per driver and UTC calendar day; NULL times form a NULL day."""
    return df.groupBy("driver_id", utc_day("event_time").alias("day")).agg(avg_speed())


def daily_speed_ordered(df: DataFrame) -> DataFrame:
    """Daily averages with their position by driver, then day (NULLs first)."""
    daily = daily_avg_speed(df)
    order = [F.col("driver_id").asc_nulls_first(), F.col("day").asc_nulls_first()]
    numbered = with_global_row_number(daily, order, "position")
    return numbered.select("position", "driver_id", "day", "avg_speed")


def speed_series(df: DataFrame) -> DataFrame:
    """Each driver's daily averages as aligned, date-ordered arrays.

    ``dates`` holds yyyy-MM-dd strings and ``avg_speeds`` the matching
    averages, NULL kept in place. The NULL-day group is left out, so a
    driver with only NULL times gets empty arrays. Points are sorted as
    (day, average) structs, which keeps the two arrays aligned.
    """
    daily = daily_avg_speed(df)
    point = F.when(F.col("day").isNotNull(), F.struct("day", "avg_speed"))
    per_driver = daily.groupBy("driver_id").agg(F.sort_array(F.collect_list(point)).alias("points"))
    return per_driver.select(
        "driver_id",
        F.transform("points", lambda p: iso_date(p["day"])).alias("dates"),
        F.transform("points", lambda p: p["avg_speed"]).alias("avg_speeds"),
    )


def series_json(series: DataFrame) -> DataFrame:
    """One JSON object per driver with ``dates`` and ``avg_speeds`` arrays;
    a NULL average is written as JSON null."""
    return series.select("driver_id", F.to_json(F.struct("dates", "avg_speeds")).alias("json"))


def hourly_avg_speed(df: DataFrame) -> DataFrame:
    """Average speed and record count per driver and UTC clock hour."""
    return (
        df.where(F.col("event_time").isNotNull())
        .groupBy("driver_id", utc_hour("event_time").alias("hour"))
        .agg(avg_speed(), F.count(F.lit(1)).alias("records"))
    )


def driver_speed_change(df: DataFrame) -> DataFrame:
    """Day-over-day change of each driver's average speed.

    ``prev_day`` is the driver's latest earlier day with records (gaps are
    not filled); ``change`` is rounded half-up to one decimal and NULL when
    either average is NULL.
    """
    daily = daily_avg_speed(df).where(F.col("day").isNotNull())
    w = Window.partitionBy("driver_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_avg = F.lag("avg_speed").over(w)
    return daily.select(
        "driver_id",
        "day",
        "avg_speed",
        prev_day.alias("prev_day"),
        F.round(F.col("avg_speed") - prev_avg, 1).alias("change"),
    )


def fleet_daily_totals(df: DataFrame) -> DataFrame:
    """Fleet-wide records, distinct drivers, average speed and behaviour counts per UTC day."""
    return (
        df.where(F.col("event_time").isNotNull())
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("driver_id").alias("drivers"),
            avg_speed(),
            flag_count("overspeed"),
            flag_count("rapid_speedup"),
            flag_count("rapid_slowdown"),
            flag_count("fatigue"),
        )
    )


def driver_activity_span(df: DataFrame) -> DataFrame:
    """First and last report, active UTC days, plates used and records, per driver."""
    return df.groupBy("driver_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct(utc_day("event_time")).alias("active_days"),
        F.count_distinct("plate").alias("plates"),
        F.count(F.lit(1)).alias("records"),
    )


def speed_distribution(df: DataFrame, band: int = 10) -> DataFrame:
    """Records per driver and speed band; ``band_low`` is the band's lower bound."""
    band_low = (F.floor(F.col("speed") / F.lit(band)) * F.lit(band)).cast("int")
    return (
        df.where(F.col("speed").isNotNull())
        .groupBy("driver_id", band_low.alias("band_low"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def approx_speed_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of speed per driver.

    Each value is an actual speed of the driver whose rank is within
    ``n / accuracy`` of the exact rank; ``n`` is exact. The quantile
    sketches merge across partitions, so a heavy driver costs no more
    memory than a light one.
    """
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return (
        df.where(F.col("speed").isNotNull())
        .groupBy("driver_id")
        .agg(F.count("speed").alias("n"), q.alias("_q"))
        .select("driver_id", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95"))
    )


def approx_daily_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers and plates per UTC day (HyperLogLog++), exact records."""
    return (
        df.where(F.col("event_time").isNotNull())
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("driver_id", rsd).alias("drivers"),
            F.approx_count_distinct("plate", rsd).alias("plates"),
        )
    )


def speed_outliers(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Records more than ``threshold`` population standard deviations from
    their driver's mean speed, with their z-score.

    Per-driver statistics come from one aggregation and are joined back on
    the driver. They are the side that is hashed, so the records stream past
    them unsorted and a task holds no driver's records, however many.
    """
    rows = df.where(F.col("driver_id").isNotNull() & F.col("speed").isNotNull())
    stats = rows.groupBy("driver_id").agg(F.avg("speed").alias("_m"), F.stddev_pop("speed").alias("_s"))
    z = (F.col("speed") - F.col("_m")) / F.col("_s")
    return (
        rows.select("driver_id", "plate", "event_time", "speed", "source_file")
        .join(stats.hint("shuffle_hash"), "driver_id")
        .where((F.col("_s") > 0) & (F.abs(F.col("speed") - F.col("_m")) > F.lit(threshold) * F.col("_s")))
        .select("driver_id", "plate", "event_time", "speed", "source_file", z.alias("z"))
    )
