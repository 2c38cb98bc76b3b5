"""Streaming jobs over landed telemetry.

Append-only results (parsed records, alerts) go to a file sink whose
checkpoint and commit log deliver every row exactly once across restarts.

Aggregates run in update mode, so state for closed days is evicted at the
watermark. Each micro-batch's updated rows are written by ``foreachBatch``
to a changelog folder named by the batch id; a replayed batch overwrites
its own folder, so restarts never count a file twice. Every few batches the
latest row of each key is written as a snapshot, and :func:`current_view`
reads the last snapshot and the changes after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drivelens.functions.time import day_end, utc_day
from drivelens.operators.behavior import avg_speed, summary_aggs
from drivelens.operators.numbering import default_partitions
from drivelens.schema import SUMMARY_COLUMNS, TABLE_FIELDS
from drivelens.sources.landing import records_from_lines

ALERT_FIELDS = ["driver_id", "plate", "event_time", "speed", "site_name", "source_file"]


def _run(writer, checkpoint: str, wait: bool, **settings: str) -> StreamingQuery:
    """Start a query that drains its source, with late rows judged by the watermark of their own batch.

    Spark judges them by the batch before when a query may chain several
    stateful operators; those here have one at most. A query keeps the
    settings it was started with, so the session's own are put back at once.
    """
    conf = SparkSession.active().conf
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"} | settings
    before = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.set(name, value)
    if wait:
        query.awaitTermination()
    return query


def append_records(records: DataFrame, table_path: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Append parsed records of each landed file to a Parquet record table."""
    writer = records.select(*TABLE_FIELDS).writeStream.format("parquet").option("path", table_path)
    return _run(writer.outputMode("append"), checkpoint, wait)


def overspeed_alerts(records: DataFrame) -> DataFrame:
    """One alert per record whose overspeed flag is exactly '1'."""
    return records.where(F.col("overspeed") == F.lit("1")).select(*ALERT_FIELDS)


def append_alerts(records: DataFrame, path: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Deliver overspeed alerts to a Parquet sink, each alert once across restarts."""
    writer = overspeed_alerts(records).writeStream.format("parquet").option("path", path)
    return _run(writer.outputMode("append"), checkpoint, wait)


# Watermarks start at 1970; days are moved on by this many while the stream runs, so that earlier ones count too.
_DAYS_AHEAD = 1_000_000


def live_daily_avg_speed(records: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Each driver's daily average speed, with days closing at the watermark.

    The watermark for a micro-batch is the latest event time of earlier
    batches minus ``delay``; a record whose UTC day ended at or before it
    is dropped as late, as are records without a time.
    """
    ahead = F.timestamp_micros(F.unix_micros("event_time") + _DAYS_AHEAD * 86_400_000_000)
    timed = records.where(F.col("event_time").isNotNull()).withColumn("event_time", ahead).withWatermark("event_time", delay)
    daily = timed.groupBy("driver_id", F.window("event_time", "1 day")).agg(avg_speed())
    return daily.select("driver_id", F.date_sub(utc_day(F.col("window.start")), _DAYS_AHEAD).alias("day"), "avg_speed")


_SPEED_SPAN = 2**32
_SPEED_OFFSET = 2**31


def live_latest_speed(records: DataFrame) -> DataFrame:
    """Each driver's latest speed by event time; the higher speed wins a tie.

    (time, speed) pairs are packed into one ``decimal(38,0)`` — the time in
    microseconds above the 32-bit speed — whose maximum is the latest time
    with its highest speed. A numeric maximum keeps the streaming
    aggregation hash-based; a struct maximum would sort every batch.
    """
    span = F.lit(_SPEED_SPAN).cast("decimal(38,0)")
    packed = F.unix_micros("event_time").cast("decimal(38,0)") * span + (
        F.col("speed").cast("decimal(38,0)") + F.lit(_SPEED_OFFSET)
    )
    latest = (
        records.where(F.col("event_time").isNotNull() & F.col("speed").isNotNull())
        .groupBy("driver_id")
        .agg(F.max(packed.cast("decimal(38,0)")).alias("_latest"))
    )
    micros = F.expr(f"(_latest - pmod(_latest, {_SPEED_SPAN}BD)) div {_SPEED_SPAN}BD")
    speed = F.expr(f"pmod(_latest, {_SPEED_SPAN}BD)") - F.lit(_SPEED_OFFSET)
    return latest.select(
        "driver_id",
        F.timestamp_micros(micros.cast("long")).alias("event_time"),
        speed.cast("int").alias("speed"),
    )


def live_driver_summary(records: DataFrame) -> DataFrame:
    """The per-driver behaviour summary over every record seen so far."""
    return records.groupBy("driver_id").agg(*summary_aggs())


SNAPSHOT_EVERY = 20
STATE_PARTITIONS = 16


def _latest_rows(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The latest value of every key, from the last snapshot in ``log`` and the changes after it."""
    last = log.where("kind = 'snapshot'").agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    recent = log.where((F.col("batch_id") > last) | ((F.col("batch_id") == last) & (F.col("kind") == "snapshot")))
    latest = recent.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def write_changelog(
    updates: DataFrame,
    path: str,
    checkpoint: str,
    keys: list[str],
    wait: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Run an update-mode aggregate whose rows are told apart by ``keys``,
    writing each batch's changed rows to ``<path>/kind=change/batch_id=<n>``.

    Every ``snapshot_every`` batches the latest row of each key goes to
    ``<path>/kind=snapshot``, so readers never go through the whole log.
    Replays overwrite what their own batch wrote. Changes before the last
    snapshot are no longer read; they are left for the owner to archive.

    The aggregate's state is dealt to at most ``state_partitions`` partitions,
    or to the session's number of shuffle partitions if that is smaller. State
    has one row per key, however many records land, while every batch visits
    all partitions and each of them reports on all others to Spark's driver.
    Give more for many millions of keys; a checkpoint keeps its first number.
    """
    spark, values = updates.sparkSession, [c for c in updates.columns if c not in keys]
    # An empty snapshot before the first batch, so that the log can be read before it has any.
    spark.createDataFrame([], updates.schema).write.mode("ignore").parquet(f"{path}/kind=snapshot/batch_id=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/kind=change/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            log = spark.read.parquet(path)
            earlier = log.where((F.col("kind") == "change") | (F.col("batch_id") < batch_id))
            snapshot = _latest_rows(earlier, keys, values)
            snapshot.write.mode("overwrite").parquet(f"{path}/kind=snapshot/batch_id={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
    partitions = min(state_partitions, default_partitions(updates))
    return _run(writer, checkpoint, wait, **{"spark.sql.shuffle.partitions": str(partitions)})


def current_view(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest value of every key in a changelog written by :func:`write_changelog`."""
    return _latest_rows(spark.read.parquet(path), keys, values)


DAILY_KEYS, DAILY_VALUES = ["driver_id", "day"], ["avg_speed"]
LATEST_KEYS, LATEST_VALUES = ["driver_id"], ["event_time", "speed"]
SUMMARY_KEYS, SUMMARY_VALUES = ["driver_id"], SUMMARY_COLUMNS


def late_rows_report(
    spark: SparkSession, lines: DataFrame, path: str, checkpoint: str, delay_hours: int = 1, wait: bool = True
) -> StreamingQuery:
    """Per landed file, the rows the daily-speed stream drops as late and
    the rows without a time; a file of blank lines has neither.

    ``lines`` is the stream of landed lines. The watermark rule is applied
    explicitly: each batch logs the latest event time so far under
    ``<path>/maxima``, so a batch reads one earlier entry, and its watermark
    is that time minus ``delay_hours``. Both logs are keyed by batch id, so
    replays are idempotent.
    """
    maxima_path = f"{path}/maxima"
    # An entry before the first batch, so there is always an earlier one.
    spark.createDataFrame([(None,)], "max_time timestamp").write.mode("ignore").parquet(f"{maxima_path}/batch_id=-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = spark.read.parquet(f"{maxima_path}/batch_id={batch_id - 1}").scalar()
        watermark = before - F.expr(f"INTERVAL {int(delay_hours)} HOURS")
        records = records_from_lines(batch)
        counts = records.groupBy(F.col("source_file").alias("file_name")).agg(
            F.count_if(day_end("event_time") <= watermark).alias("late_rows"),
            F.count_if(F.col("event_time").isNull()).alias("null_time_rows"),
        )
        per_file = batch.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)
        per_file.write.mode("overwrite").parquet(f"{path}/report/batch_id={batch_id}")
        records.agg(F.greatest(F.max("event_time"), before).alias("max_time")).write.mode("overwrite").parquet(
            f"{maxima_path}/batch_id={batch_id}"
        )
        batch.unpersist()

    return _run(lines.writeStream.foreachBatch(handle), checkpoint, wait)


def read_late_rows_report(spark: SparkSession, path: str) -> DataFrame:
    """Late and NULL-time row counts per file from :func:`late_rows_report`."""
    report = spark.read.parquet(f"{path}/report")
    return report.groupBy("file_name").agg(
        F.max_by(F.struct("late_rows", "null_time_rows"), F.col("batch_id")).alias("_v")
    ).select("file_name", "_v.late_rows", "_v.null_time_rows")


_SEEN_SCHEMA = "driver_id string, last_seen timestamp, raised_at timestamp"


def silent_driver_alarms(
    spark: SparkSession, arrivals: DataFrame, path: str, checkpoint: str, silent_hours: int = 48, wait: bool = True
) -> StreamingQuery:
    """Raise an alarm for each driver whose latest report is over ``silent_hours`` old when a file lands.

    ``arrivals`` is the stream of landed lines with the time at which they arrived, one moment a batch. Each
    batch writes when every driver was last seen, and since when the alarm for that silence stands, under
    ``<path>/seen``; the next one reads only that. Drivers without new rows are so checked too. New alarms go
    to ``<path>/alarms``. Both are named by batch, so a replay overwrites its own and no alarm is raised twice.
    A driver who returns and falls silent again gives another alarm.
    """
    for part in ("seen", "alarms"):
        spark.createDataFrame([], _SEEN_SCHEMA).write.mode("ignore").parquet(f"{path}/{part}/batch_id=-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.schema(_SEEN_SCHEMA).parquet(f"{path}/seen/batch_id={batch_id - 1}")
        now = batch.agg(F.max("arrived_at")).scalar()
        reported = records_from_lines(batch).where("driver_id IS NOT NULL AND event_time IS NOT NULL").groupBy("driver_id").agg(
            F.max("event_time").alias("last_seen")
        )
        both = before.unionByName(reported.withColumn("raised_at", F.lit(None).cast("timestamp")))
        # An alarm stands for one silence: a later report has none yet.
        latest = both.groupBy("driver_id").agg(F.max(F.struct("last_seen", "raised_at")).alias("latest")).select("driver_id", "latest.*")
        silent = F.col("last_seen") < now - F.expr(f"INTERVAL {int(silent_hours)} HOURS")
        checked = latest.withColumn("raised_at", F.coalesce("raised_at", F.when(silent, now)))
        checked.write.mode("overwrite").parquet(f"{path}/seen/batch_id={batch_id}")
        raised = spark.read.schema(_SEEN_SCHEMA).parquet(f"{path}/seen/batch_id={batch_id}")
        new = raised.where("raised_at IS NOT NULL").join(before.where("raised_at IS NOT NULL"), ["driver_id", "last_seen"], "left_anti")
        new.select("driver_id", "last_seen", "raised_at").write.mode("overwrite").parquet(f"{path}/alarms/batch_id={batch_id}")

    return _run(arrivals.writeStream.foreachBatch(handle), checkpoint, wait)


def read_silent_driver_alarms(spark: SparkSession, path: str) -> DataFrame:
    """Every alarm raised by :func:`silent_driver_alarms`, also for drivers who have returned since."""
    return spark.read.parquet(f"{path}/alarms").select("driver_id", "last_seen", "raised_at")
