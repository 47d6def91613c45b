"""Keeping the clean trips and their reports current while raw trip files arrive.

A Structured Streaming query reads the raw trip files with the fixed schema
and maintains tables under a state folder. Each micro-batch adds

* ``counters`` and ``minute_counts`` - its raw, valid and unparseable rows and
  its drop-offs per minute, which only ever add up;
* ``survivors`` - its preferred row per trip key, in drop-off order. The clean
  table is the preferred row per key over all batches.

The drop-off time is part of a trip's key, so copies of a trip always share a
drop-off day. Each batch therefore recomputes what the days it touches
contribute to the reports, from those days' survivors alone, in one pass:

* ``day_totals`` - per drop-off day and half hour, the speed-weighted seconds driven in
  it, and the fares, tips and number of the trips that have their midpoint in it.

A day counts with the rows of the last batch that touched it. Files are written
per batch, not per day, so a batch over many days stays in few files. Rows may
arrive in any order and days late; nothing is dropped for lateness. A batch that is run again writes
the same rows in the same places (see ``batches``) and the query checkpoints
its source offsets, so a stop and restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.numbers import exact
from ..functions.timecols import HALF_HOUR_S, ts_text
from ..operators.cleaning import (
    assign_period,
    dedupe_trips,
    is_valid_trip,
    midpoint_period,
    normalize_trips,
    valid_trips,
)
from ..operators.earnings import peaks_from_totals
from ..operators.speeds import SPEED_WEIGHT, mean_speed, period_pieces, speed_sums, trip_speed
from ..operators.traffic import traffic_per_minute
from ..schema import CLEAN_COLUMNS, RAW_SCHEMA, TRIP_COLUMNS
from ..sources.trip_files import READ_OPTIONS
from .batches import read_rows, write_batch

SURVIVOR_SCHEMA = (
    "vehicle string, driver string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
    "distance double, fare double, tip double, duration_s bigint, batch_id bigint, dropoff_day string"
)
DAY_SCHEMA = (
    f"period timestamp_ntz, wsum {SPEED_WEIGHT}, far_wsum double, secs bigint, "
    "fare decimal(38,10), tip decimal(38,10), n bigint, dropoff_day string, batch_id bigint"
)
MINUTE_SCHEMA = "period timestamp_ntz, trips bigint"
COUNTER_SCHEMA = "raw bigint, valid bigint, exceptions bigint"


def _paths(state_dir: str) -> dict[str, str]:
    names = ("survivors", "minute_counts", "day_totals", "counters")
    return {n: f"{state_dir.rstrip('/')}/{n}" for n in names}


def _survivors(trips: DataFrame) -> DataFrame:
    """The preferred row per trip key, with its drop-off day."""
    return dedupe_trips(trips).select(*TRIP_COLUMNS, ts_text(F.col("dropoff_ts"), 10).alias("dropoff_day"))


# --- folding in one micro-batch ------------------------------------------------

def process_trip_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add one micro-batch of raw trips to the state tables."""
    paths = _paths(state_dir)
    typed = normalize_trips(batch, keep=("dropoff_datetime_s",)).persist()
    try:
        counts = typed.agg(
            F.count(F.lit(1)).alias("raw"),
            F.count_if(is_valid_trip()).alias("valid"),
            F.count_if(~F.col("parse_ok")).alias("exceptions"),
        )
        write_batch(counts, paths["counters"], batch_id)
        write_batch(traffic_per_minute(typed), paths["minute_counts"], batch_id)
        # In drop-off order, so that reading some days can skip most of a file.
        arrived = _survivors(valid_trips(typed)).sortWithinPartitions("dropoff_ts")
        write_batch(arrived, paths["survivors"], batch_id)
    finally:
        typed.unpersist()
    stored = read_rows(batch.sparkSession, paths["survivors"], SURVIVOR_SCHEMA).where(F.col("batch_id") == batch_id)
    # At most one entry for each calendar day.
    days = [row.dropoff_day for row in stored.select("dropoff_day").distinct().collect()]
    _refresh_days(batch.sparkSession, paths, batch_id, days)


def _refresh_days(spark: SparkSession, paths: dict[str, str], batch_id: int, days: list[str]) -> None:
    """Recompute what the clean trips of these drop-off days add to each half hour."""
    stored = read_rows(spark, paths["survivors"], SURVIVOR_SCHEMA)
    trips = _survivors(stored.where((F.col("batch_id") <= batch_id) & F.col("dropoff_day").isin(days)))
    timed = trips.withColumns({"mph": trip_speed(), "mid": midpoint_period(F.col("pickup_ts"), F.col("dropoff_ts"))})
    pieces = period_pieces(timed, HALF_HOUR_S, ["dropoff_day", "mph", "mid", "fare", "tip"])
    # A trip's midpoint lies in exactly one of its pieces.
    here = F.col("mid") == F.col("period")
    totals = pieces.groupBy("dropoff_day", "period").agg(
        *speed_sums(),
        F.sum("seconds").alias("secs"),
        *[F.sum(F.when(here, exact(F.col(c)))).cast("decimal(38,10)").alias(c) for c in ("fare", "tip")],
        F.count_if(here).alias("n"),
    )
    write_batch(totals, paths["day_totals"], batch_id)


def _day_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """What each drop-off day adds to the half hours, as of the last batch that touched the day."""
    last = F.max("batch_id").over(Window.partitionBy("dropoff_day"))
    rows = read_rows(spark, _paths(state_dir)["day_totals"], DAY_SCHEMA)
    return rows.withColumn("last", last).where("batch_id = last").drop("last")


# --- starting the stream ---------------------------------------------------------------

def read_trip_stream(
    spark: SparkSession, source_dir: str, source_format: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Raw trip files arriving in ``source_dir`` as a stream with the fixed schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source_format == "csv":
        return reader.options(**READ_OPTIONS).option("header", "false").csv(source_dir)
    return reader.format(source_format).load(source_dir)


def start_trip_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    source_format: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    trigger_interval: str = "20 seconds",
) -> StreamingQuery:
    """Start the query that keeps the state tables current with the raw trip files in ``source_dir``.

    With ``available_now`` it processes what is there and stops (a scheduled
    incremental run); otherwise it keeps running. Either way it resumes from
    its checkpoint in ``checkpoint_dir``.
    """

    def each_batch(df: DataFrame, batch_id: int) -> None:
        process_trip_batch(df, batch_id, state_dir)

    raw = read_trip_stream(spark, source_dir, source_format, files_per_batch)
    writer = raw.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(each_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


# --- reading the maintained results -----------------------------------------

def current_clean_trips(spark: SparkSession, state_dir: str) -> DataFrame:
    """The clean trips table: the preferred survivor per trip key."""
    survivors = read_rows(spark, _paths(state_dir)["survivors"], SURVIVOR_SCHEMA).drop("batch_id", "dropoff_day")
    return assign_period(dedupe_trips(survivors)).select(*CLEAN_COLUMNS)


def current_traffic_per_minute(spark: SparkSession, state_dir: str) -> DataFrame:
    counts = read_rows(spark, _paths(state_dir)["minute_counts"], MINUTE_SCHEMA)
    return counts.groupBy("period").agg(F.sum("trips").cast("bigint").alias("trips"))


def current_quality_counters(spark: SparkSession, state_dir: str) -> DataFrame:
    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)

    rows = read_rows(spark, _paths(state_dir)["counters"], COUNTER_SCHEMA).agg(total("raw"), total("valid"), total("exceptions"))
    clean = _day_totals(spark, state_dir).agg(total("n"))
    # Both sides are one row.
    return rows.join(clean).select(
        "raw",
        "valid",
        (F.col("raw") - F.col("valid")).alias("invalid"),
        "exceptions",
        (F.col("valid") - F.col("n")).alias("duplicates"),
        F.col("n").alias("clean"),
    )


def current_average_speeds(spark: SparkSession, state_dir: str, decimals: int = 6) -> DataFrame:
    sums = _day_totals(spark, state_dir).groupBy("period").agg(*[F.sum(c).alias(c) for c in ("wsum", "far_wsum", "secs")])
    return sums.select("period", mean_speed(decimals).alias("mph")).orderBy("period")


def current_peak_periods(spark: SparkSession, state_dir: str) -> DataFrame:
    return peaks_from_totals(_day_totals(spark, state_dir).where("n > 0").groupBy("period").agg(
        F.sum("fare").cast("decimal(38,10)").alias("fare"), F.sum("tip").cast("decimal(38,10)").alias("tip")
    ))
