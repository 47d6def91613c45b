"""Streams over the live drop-off feed: landing typed events, trailing leaders and alerts for silent drivers.

All read the feed files with the fixed schema through Structured Streaming
and keep a folder per batch that a repeated batch writes anew (see ``batches``),
so a stop and restart neither loses nor repeats a message.

Trailing leaders are emitted per 20-second tick once the tick's windows are
closed. Event-time progress is the greatest drop-off seen so far; with
allowed lateness L, every tick up to (progress - L) is final. A message
that arrives later than that for a final tick is late by the feed's own
definition (its drop-off is more than L behind an earlier-arrived one) and
is left out of the already-emitted ticks. Each batch computes only the ticks
between the previous batch's limit and its own, from the events of the last
24 hours before them, so every (tick, horizon) row is written exactly once.

Alerts work alike: a driver's silence is final once event time, less the
allowed lateness, has passed its end. Each batch raises the alerts that fell
due since the batch before, whether or not the driver is heard of again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.numbers import exact
from ..functions.timecols import epoch_seconds, from_epoch_seconds, ts_text
from ..operators.leaders import DEFAULT_HOURS, DROPOFF_EVENTS_SQL, dropoff_events, leaders_on_grid, usable_message
from ..schema import FEED_SCHEMA
from .batches import read_rows, write_batch

EVENT_SCHEMA = (
    "seq bigint, arrival_ts timestamp, dropoff_ts timestamp_ntz, driver string, vehicle string, "
    "distance double"
)
QUARANTINE_SCHEMA = (
    "seq bigint, arrival_ts timestamp, driver string, vehicle string, dropoff_datetime_s string, "
    "trip_distance double"
)
LEADER_EVENT_SCHEMA = "driver string, t bigint, d decimal(37,10), batch_id bigint, dropoff_day string"
PROGRESS_SCHEMA = "max_t bigint"
ALERT_SCHEMA = "driver string, last_dropoff_ts timestamp_ntz, alert_ts timestamp_ntz"
LEADER_SCHEMA = "as_of timestamp_ntz, hours int, driver string, distance double, trips bigint"


def _feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(
    stream: DataFrame, checkpoint_dir: str, fn, available_now: bool, trigger_interval: str = "20 seconds"
) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


# --- landing the feed ----------------------------------------------------------

def process_feed_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Split one micro-batch into typed events and quarantined messages."""
    batch = batch.persist()
    try:
        events = dropoff_events(batch, keep=("seq", "arrival_ts", "vehicle"))
        events = events.select("seq", "arrival_ts", "dropoff_ts", "driver", "vehicle", "distance")
        write_batch(events, f"{table_dir}/events", batch_id)
        rejected = batch.where(~usable_message()).select(
            "seq", "arrival_ts", "driver", "vehicle", "dropoff_datetime_s", "trip_distance"
        )
        write_batch(rejected, f"{table_dir}/quarantine", batch_id)
    finally:
        batch.unpersist()


def start_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuously land feed messages as typed events, quarantining unusable ones."""
    stream = _feed_stream(spark, source_dir, files_per_batch)
    return _start(stream, checkpoint_dir, lambda df, bid: process_feed_batch(df, bid, table_dir), available_now)


def landed_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_rows(spark, f"{table_dir}/events", EVENT_SCHEMA)


def quarantined_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_rows(spark, f"{table_dir}/quarantine", QUARANTINE_SCHEMA)


# --- trailing leaders on the stream ---------------------------------------------

def _advance(batch: DataFrame, batch_id: int, state_dir: str, lateness_s: int) -> tuple[int, int] | None:
    """Store the batch's events; the stretch of event time that became final with it, as (after, up to) seconds.

    None while there has been no event. The first stretch begins just before the first batch's earliest event.
    """
    t = epoch_seconds(F.col("dropoff_ts"))
    events = dropoff_events(batch, keep=()).select(
        "driver", t.alias("t"), exact(F.col("distance")).alias("d"), ts_text(F.col("dropoff_ts"), 10).alias("dropoff_day")
    ).persist()
    try:
        write_batch(events, f"{state_dir}/events", batch_id, ("dropoff_day",))
        seen = events.agg(F.max("t").alias("max_t"), F.min("t").alias("min_t")).first()
    finally:
        events.unpersist()
    # Progress is carried from batch to batch, so only the previous batch's row is read.
    earlier = read_rows(batch.sparkSession, f"{state_dir}/progress/batch_id={batch_id - 1}", PROGRESS_SCHEMA).first()
    before = earlier["max_t"] if earlier else None
    reached = max((x for x in (before, seen["max_t"]) if x is not None), default=None)
    write_batch(batch.sparkSession.createDataFrame([(reached,)], PROGRESS_SCHEMA), f"{state_dir}/progress", batch_id)
    if reached is None:
        return None
    return (seen["min_t"] - 1 if before is None else before - lateness_s), reached - lateness_s


def _events_between(spark: SparkSession, state_dir: str, batch_id: int, after: int, before: int) -> DataFrame:
    """Stored events strictly between two moments, from the folders of their days alone."""
    rows = read_rows(spark, f"{state_dir}/events", LEADER_EVENT_SCHEMA).where(F.col("batch_id") <= batch_id)
    return rows.where(F.col("dropoff_day").between(_day_text(after), _day_text(before))).where(
        (F.col("t") > after) & (F.col("t") < before)
    ).select("driver", "t", "d")


def process_leader_batch(
    batch: DataFrame,
    batch_id: int,
    state_dir: str,
    step_s: int,
    hours: tuple[int, ...],
    lateness_s: int,
) -> None:
    """Store the batch's events, advance event-time progress, emit newly closed ticks."""
    final = _advance(batch, batch_id, state_dir, lateness_s)
    if final is None:
        return
    first_tick = final[0] - final[0] % step_s + step_s
    last_tick = final[1] - final[1] % step_s
    if first_tick <= last_tick:
        events = _events_between(batch.sparkSession, state_dir, batch_id, first_tick - max(hours) * 3600, last_tick)
        write_batch(leaders_on_grid(events, first_tick, last_tick, step_s, hours), f"{state_dir}/leaders", batch_id)


def _day_text(epoch_s: int) -> str:
    """The calendar day as stored with the events: years have four digits and run from 1 to 9999."""
    day = dt.date(1970, 1, 1).toordinal() + epoch_s // 86_400
    return dt.date.fromordinal(min(max(day, 1), dt.date.max.toordinal())).isoformat()


def start_stream_leaders(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    step_s: int = 20,
    hours: tuple[int, ...] = DEFAULT_HOURS,
    lateness_s: int = 7200,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep trailing 24/4/1-hour leaders current on the feed, one row per closed tick and horizon."""
    stream = _feed_stream(spark, source_dir, files_per_batch)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        process_leader_batch(df, batch_id, state_dir, step_s, hours, lateness_s)

    return _start(stream, checkpoint_dir, each_batch, available_now)


def emitted_leaders(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_rows(spark, f"{state_dir}/leaders", LEADER_SCHEMA)


# --- silent drivers -------------------------------------------------------------

def process_silence_batch(batch: DataFrame, batch_id: int, state_dir: str, silence_s: int, lateness_s: int) -> None:
    """Store the batch's events and raise the alerts whose silence has become final."""
    final = _advance(batch, batch_id, state_dir, lateness_s)
    if final is None or final[0] >= final[1]:
        return
    after, until = final
    events = _events_between(batch.sparkSession, state_dir, batch_id, after - silence_s, until)
    moments = events.select("driver", "t").distinct()
    heard_again = F.lead("t").over(Window.partitionBy("driver").orderBy("t"))
    due = F.col("t") + silence_s
    silent = moments.withColumn("next", heard_again).where(
        (due > after) & (due <= until) & (F.col("next").isNull() | (F.col("next") >= due))
    )
    alerts = silent.select("driver", from_epoch_seconds(F.col("t")).alias("last_dropoff_ts"), from_epoch_seconds(due).alias("alert_ts"))
    write_batch(alerts, f"{state_dir}/alerts", batch_id)


def start_silence_alerts(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    silence_s: int = 4 * 3600,
    lateness_s: int = 7200,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise one alert each time a driver has reported no drop-off for ``silence_s`` seconds of event time."""
    stream = _feed_stream(spark, source_dir, files_per_batch)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        process_silence_batch(df, batch_id, state_dir, silence_s, lateness_s)

    return _start(stream, checkpoint_dir, each_batch, available_now)


def raised_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_rows(spark, f"{state_dir}/alerts", ALERT_SCHEMA)


# Expected-result SQL (DuckDB dialect): the landed events table after the feed is read.
INGEST_DROPOFF_FEED_SQL = r"""SELECT seq, arrival_ts,
  try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') AS dropoff_ts, driver, vehicle, trip_distance AS distance
FROM dropoff_feed
WHERE driver IS NOT NULL AND trip_distance IS NOT NULL AND isfinite(trip_distance)
  AND regexp_matches(dropoff_datetime_s, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
  AND try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

SILENT_DRIVERS_SQL = f"""WITH ev AS (SELECT DISTINCT driver, dropoff_ts FROM ({DROPOFF_EVENTS_SQL})),
heard AS (SELECT *, lead(dropoff_ts) OVER (PARTITION BY driver ORDER BY dropoff_ts) AS again FROM ev)
SELECT driver, dropoff_ts AS last_dropoff_ts, dropoff_ts + INTERVAL 4 HOUR AS alert_ts FROM heard
WHERE dropoff_ts + INTERVAL 6 HOUR <= (SELECT max(dropoff_ts) FROM ev)
  AND (again IS NULL OR again >= dropoff_ts + INTERVAL 4 HOUR)"""
