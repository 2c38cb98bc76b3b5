"""Which drivers will overspeed on the next day, learned from the days before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelens.functions.time import utc_day

FEATURES = ["day_rate", "last_day", "record_rate", "activity"]

# How many days of an average driver each driver's own history is mixed with.
PRIOR_DAYS = 2


def _history(days: DataFrame) -> DataFrame:
    """For each driver-day, what was known of the driver before it; drivers without a history count as average."""
    before = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    fleet = days.agg(F.struct(F.avg(F.col("overspeed").cast("int")).alias("days"), (F.sum("flagged") / F.sum("records")).alias("records"))).scalar()
    known = {name: F.coalesce(F.sum(F.col(name).cast("long")).over(before), F.lit(0)) for name in ("overspeed", "flagged", "records")}
    n_days = F.count("records").over(before)
    return days.select(
        "driver_id", "day", "overspeed",
        ((known["overspeed"] + PRIOR_DAYS * fleet["days"]) / (n_days + PRIOR_DAYS)).alias("day_rate"),
        F.coalesce(F.last(F.col("overspeed").cast("double"), ignorenulls=True).over(before), fleet["days"]).alias("last_day"),
        ((known["flagged"] + 20 * fleet["records"]) / (known["records"] + 20)).alias("record_rate"),
        F.log1p(known["records"] / F.greatest(n_days, F.lit(1))).alias("activity"),
    )


def overspeed_forecast(df: DataFrame) -> DataFrame:
    """Each driver's chance to overspeed on the latest day of the data, and whether that came true.

    A logistic regression learns from all earlier days how the history before a day tells whether the
    driver overspeeds on it; nothing of the latest day enters. ``overspeed_seen`` is NULL for drivers
    without a record that day. Drivers seen on that day only, and records without a driver or a time, are
    left out.
    """
    flagged = F.coalesce(F.col("overspeed") == "1", F.lit(False))
    days = df.where("event_time IS NOT NULL AND driver_id IS NOT NULL").groupBy("driver_id", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(flagged).alias("flagged"), F.bool_or(flagged).alias("overspeed")
    )
    target = df.agg(F.max(utc_day("event_time"))).scalar()
    past = days.where(F.col("day") < target)
    coming = past.select("driver_id").distinct().select("driver_id", target.alias("day"))
    rows = _history(past.unionByName(coming, allowMissingColumns=True))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    learned = rows.where("overspeed IS NOT NULL").withColumn("label", F.col("overspeed").cast("double"))
    seen = days.where(F.col("day") == target).select("driver_id", F.col("overspeed").alias("overspeed_seen"))
    if learned.isEmpty():
        return seen.limit(0).select("driver_id", F.lit(0.0).alias("probability"), "overspeed_seen")
    model = LogisticRegression(regParam=1e-3).fit(learned)
    scored = model.transform(rows.where("overspeed IS NULL")).select("driver_id", F.element_at(vector_to_array("probability"), -1).alias("probability"))
    return scored.join(seen, "driver_id", "left")
