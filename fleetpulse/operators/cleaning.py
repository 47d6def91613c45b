"""Typing, validation and deduplication of raw trip rows.

The cleaning job is: normalize -> validate -> dedupe -> assign the midpoint
half hour. Validation runs before deduplication, so an invalid row never
displaces a valid one. Everything is column expressions plus one keyed
aggregation (the dedupe shuffle), so Catalyst prunes the 17 raw columns down
to the seven that are used and the whole projection stays in codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import is_finite
from ..functions.timecols import (
    HALF_HOUR_S,
    epoch_seconds,
    floor_seconds,
    from_epoch_seconds,
    parse_wallclock,
)
from ..schema import CLEAN_COLUMNS, RAW_NAMES, TRIP_COLUMNS, TRIP_KEY

NORMALIZED_COLUMNS = TRIP_COLUMNS + ["parse_ok"]


def normalize_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows -> typed trips, one output row per input row.

    Both times are parsed as zone-less wall clock; an unparseable time becomes
    null and marks the row with ``parse_ok = false`` instead of failing the job.
    Missing measures become 0; NaN and infinities are kept for validation to
    reject. ``duration_s`` is the signed wall-clock difference in seconds.
    ``keep`` names extra input columns to carry in front.
    """
    pickup = parse_wallclock(F.col("pickup_datetime_s"))
    dropoff = parse_wallclock(F.col("dropoff_datetime_s"))
    return (
        raw.select(
            *keep,
            F.col("vehicle"),
            F.col("driver"),
            pickup.alias("pickup_ts"),
            dropoff.alias("dropoff_ts"),
            F.coalesce(F.col("trip_distance"), F.lit(0.0)).alias("distance"),
            F.coalesce(F.col("fare_amount"), F.lit(0.0)).alias("fare"),
            F.coalesce(F.col("tip_amount"), F.lit(0.0)).alias("tip"),
        )
        .withColumn(
            "duration_s", epoch_seconds(F.col("dropoff_ts")) - epoch_seconds(F.col("pickup_ts"))
        )
        .withColumn("parse_ok", F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
    )


def midpoint_period(pickup_ts: Column, dropoff_ts: Column, width_s: int = HALF_HOUR_S) -> Column:
    """The ``width_s`` bucket holding the midpoint, truncated to a whole second."""
    mid = F.floor((epoch_seconds(pickup_ts) + epoch_seconds(dropoff_ts)) / 2).cast("bigint")
    return from_epoch_seconds(floor_seconds(mid, width_s))


def assign_period(trips: DataFrame, width_s: int = HALF_HOUR_S) -> DataFrame:
    """Add ``period``: the half hour (starting :00 or :30) holding the trip's midpoint."""
    return trips.withColumn("period", midpoint_period(F.col("pickup_ts"), F.col("dropoff_ts"), width_s))


def is_valid_trip() -> Column:
    """The validation rule on normalized columns (null-safe: null counts as failing)."""
    rule = (
        F.col("pickup_ts").isNotNull()
        & F.col("dropoff_ts").isNotNull()
        & (F.col("pickup_ts") < F.col("dropoff_ts"))
        & is_finite(F.col("distance"))
        & (F.col("distance") > 0)
        & is_finite(F.col("fare"))
        & (F.col("fare") > 0)
        & is_finite(F.col("tip"))
        & (F.col("tip") >= 0)
    )
    return F.coalesce(rule, F.lit(False))


def valid_trips(trips: DataFrame, max_duration_s: int | None = None) -> DataFrame:
    """Keep typed trips that pass validation: both times, pickup before drop-off,
    finite positive distance and fare, finite non-negative tip. Ids are not checked.

    ``max_duration_s`` optionally also rejects trips lasting longer (off by
    default: the standard rules set no upper bound).
    """
    kept = trips.where(is_valid_trip())
    if max_duration_s is not None:
        kept = kept.where(F.col("duration_s") <= F.lit(max_duration_s))
    return kept


def rejection_reason() -> Column:
    """First validation rule a normalized row breaks, or null for a valid row."""
    return (
        F.when(~F.col("parse_ok"), F.lit("bad_time"))
        .when(~(F.col("pickup_ts") < F.col("dropoff_ts")), F.lit("not_after_pickup"))
        .when(~(is_finite(F.col("distance")) & (F.col("distance") > 0)), F.lit("bad_distance"))
        .when(~(is_finite(F.col("fare")) & (F.col("fare") > 0)), F.lit("bad_fare"))
        .when(~(is_finite(F.col("tip")) & (F.col("tip") >= 0)), F.lit("bad_tip"))
    )


def survivor_order() -> Column:
    """Preference among rows sharing a key: greatest distance, fare, tip, duration.

    ``pickup_ts`` is last only to carry it along; with the key's drop-off fixed
    it follows from the duration, so fully tied rows agree in every column.
    """
    return F.struct(
        F.col("distance"), F.col("fare"), F.col("tip"), F.col("duration_s"), F.col("pickup_ts")
    )


def dedupe_trips(valid: DataFrame) -> DataFrame:
    """One trip per (driver, vehicle, dropoff_ts): the preferred valid row, whole.

    A single keyed aggregation: ``max`` over the preference struct keeps the
    row and needs no sort window. Null ids group with null. Idempotent.
    """
    best = valid.groupBy(*TRIP_KEY).agg(F.max(survivor_order()).alias("best"))
    return best.select(
        F.col("vehicle"),
        F.col("driver"),
        F.col("best.pickup_ts").alias("pickup_ts"),
        F.col("dropoff_ts"),
        F.col("best.distance").alias("distance"),
        F.col("best.fare").alias("fare"),
        F.col("best.tip").alias("tip"),
        F.col("best.duration_s").alias("duration_s"),
        F.lit(True).alias("parse_ok"),
    )


def clean_trips(raw: DataFrame) -> DataFrame:
    """The shared cleaning job: normalize, validate, dedupe, add the midpoint period."""
    trips = dedupe_trips(valid_trips(normalize_trips(raw)))
    return assign_period(trips).select(*CLEAN_COLUMNS)


def clean_trips_with(raw: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    """Clean trips with further raw columns of the row that was kept.

    Of rows that still tie, the one with the smallest extra values counts, in the given order, NaN and then null last.
    """
    measures = ("distance", "fare", "tip", "duration_s")
    order = F.struct(
        *[(-F.col(c)).alias(c) for c in measures],
        *[F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in extra], "pickup_ts",
    )
    best = valid_trips(normalize_trips(raw, keep=extra)).groupBy(*TRIP_KEY).agg(F.min(order).alias("best"))
    trips = best.select(
        *TRIP_KEY, "best.pickup_ts", *[(-F.col(f"best.{c}")).alias(c) for c in measures],
        *[F.col(f"best.{c}.value").alias(c) for c in extra],
    )
    return assign_period(trips).select(*CLEAN_COLUMNS, *extra)


def clean_from_trips(trips: DataFrame) -> DataFrame:
    """Cleaning for rows that are already typed (the output of normalize_trips)."""
    return assign_period(dedupe_trips(valid_trips(trips))).select(*CLEAN_COLUMNS)


def quality_report(raw: DataFrame) -> DataFrame:
    """Cleaning counters in one pass: raw, valid, invalid, exceptions, duplicates, clean.

    Counted with aggregates, never accumulators, so retried tasks do not
    double-count. Rows are first reduced per dedupe key (map-side combine
    keeps a hot key cheap); ``clean`` counts keys with a valid row. Invalid
    rows all share one empty key (a valid key always has a drop-off time),
    so they collapse map-side and only valid keys are shuffled.
    """
    norm = normalize_trips(raw).withColumn("ok", is_valid_trip())
    flagged = norm.select(
        *[F.when(F.col("ok"), F.col(c)).alias(c) for c in TRIP_KEY],
        "ok",
        (~F.col("parse_ok")).alias("exc"),
    )
    per_key = flagged.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ok")).alias("v"),
        F.count_if(F.col("exc")).alias("e"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("exceptions"),
        F.count_if(F.col("v") > 0).cast("bigint").alias("clean"),
    )
    return totals.select(
        "raw",
        "valid",
        (F.col("raw") - F.col("valid")).alias("invalid"),
        "exceptions",
        (F.col("valid") - F.col("clean")).alias("duplicates"),
        "clean",
    )


def quarantine_invalid_trips(raw: DataFrame) -> DataFrame:
    """Every raw row that validation rejects, unchanged, with the first rule it breaks."""
    pickup = parse_wallclock(F.col("pickup_datetime_s"))
    dropoff = parse_wallclock(F.col("dropoff_datetime_s"))
    typed = raw.select(
        *RAW_NAMES,
        pickup.alias("pickup_ts"),
        dropoff.alias("dropoff_ts"),
        F.coalesce(F.col("trip_distance"), F.lit(0.0)).alias("distance"),
        F.coalesce(F.col("fare_amount"), F.lit(0.0)).alias("fare"),
        F.coalesce(F.col("tip_amount"), F.lit(0.0)).alias("tip"),
    ).withColumn("parse_ok", F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
    return (
        typed.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(*RAW_NAMES, "reason")
    )


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Dedupe keys claimed by two or more valid rows, with how many rows claim each."""
    return (
        valid_trips(normalize_trips(raw))
        .groupBy(*TRIP_KEY)
        .agg(F.count(F.lit(1)).alias("valid_rows"))
        .where(F.col("valid_rows") > 1)
    )


def count_rows(df: DataFrame, name: str = "trips") -> DataFrame:
    """One row with the number of rows; 0 for empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


__all__ = [
    "NORMALIZED_COLUMNS",
    "assign_period",
    "clean_from_trips",
    "clean_trips",
    "count_rows",
    "dedupe_trips",
    "duplicate_keys",
    "is_valid_trip",
    "midpoint_period",
    "normalize_trips",
    "quality_report",
    "quarantine_invalid_trips",
    "rejection_reason",
    "survivor_order",
    "valid_trips",
]


# Expected-result SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the cleaning queries return; tests compare against it.
TIME_TEXT_SQL = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"

def normalized_trips_cte(source: str, extra: tuple[str, ...] = ()) -> str:
    """The cleaning steps as DuckDB CTEs (norm, valid, dedup, clean) over ``source``, with ``extra`` raw columns."""
    more = "".join(f", {c}" for c in extra)
    return f"""
norm0 AS (
  SELECT vehicle, driver,
    CASE WHEN regexp_matches(pickup_datetime_s, {TIME_TEXT_SQL})
         THEN try_strptime(pickup_datetime_s, '%Y-%m-%d %H:%M:%S') END AS pickup_ts,
    CASE WHEN regexp_matches(dropoff_datetime_s, {TIME_TEXT_SQL})
         THEN try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') END AS dropoff_ts,
    coalesce(trip_distance, 0.0) AS distance,
    coalesce(fare_amount, 0.0) AS fare,
    coalesce(tip_amount, 0.0) AS tip{more}
  FROM {source}
),
norm AS (
  SELECT *, epoch_us(dropoff_ts) // 1000000 - epoch_us(pickup_ts) // 1000000 AS duration_s,
         (pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL) AS parse_ok
  FROM norm0
),
valid AS (
  SELECT * FROM norm
  WHERE parse_ok AND pickup_ts < dropoff_ts
    AND isfinite(distance) AND distance > 0
    AND isfinite(fare) AND fare > 0
    AND isfinite(tip) AND tip >= 0
),
dedup AS (
  SELECT vehicle, driver, pickup_ts, dropoff_ts, distance, fare, tip, duration_s, parse_ok{more} FROM (
    SELECT *, row_number() OVER (PARTITION BY driver, vehicle, dropoff_ts
                                 ORDER BY distance DESC, fare DESC, tip DESC, duration_s DESC{more}) AS rn
    FROM valid) WHERE rn = 1
),
clean AS (
  SELECT vehicle, driver, pickup_ts, dropoff_ts, distance, fare, tip, duration_s,
    make_timestamp(((epoch_us(pickup_ts) // 1000000 + epoch_us(dropoff_ts) // 1000000) // 2
       - ((epoch_us(pickup_ts) // 1000000 + epoch_us(dropoff_ts) // 1000000) // 2) % 1800) * 1000000) AS period{more}
  FROM dedup
)
"""


NORMALIZED_TRIPS_CTE_SQL = normalized_trips_cte("trip_records")

NORMALIZE_TRIPS_SQL = f"WITH {NORMALIZED_TRIPS_CTE_SQL} SELECT vehicle, driver, pickup_ts, dropoff_ts, distance, fare, tip, duration_s, parse_ok FROM norm"

ASSIGN_PERIOD_SQL = f"""WITH {NORMALIZED_TRIPS_CTE_SQL}
SELECT vehicle, driver, pickup_ts, dropoff_ts, distance, fare, tip, duration_s, parse_ok,
  make_timestamp(((epoch_us(pickup_ts) // 1000000 + epoch_us(dropoff_ts) // 1000000) // 2
     - ((epoch_us(pickup_ts) // 1000000 + epoch_us(dropoff_ts) // 1000000) // 2) % 1800) * 1000000) AS period
FROM norm"""

VALID_TRIPS_SQL = f"WITH {NORMALIZED_TRIPS_CTE_SQL} SELECT vehicle, driver, pickup_ts, dropoff_ts, distance, fare, tip, duration_s, parse_ok FROM valid"

DEDUPE_TRIPS_SQL = f"WITH {NORMALIZED_TRIPS_CTE_SQL} SELECT * FROM dedup"

CLEAN_TRIPS_SQL = f"WITH {NORMALIZED_TRIPS_CTE_SQL} SELECT * FROM clean"

QUALITY_REPORT_SQL = f"""WITH {NORMALIZED_TRIPS_CTE_SQL},
counts AS (
  SELECT (SELECT count(*) FROM norm) AS raw,
         (SELECT count(*) FROM valid) AS valid,
         (SELECT count(*) FROM norm WHERE NOT parse_ok) AS exceptions,
         (SELECT count(*) FROM dedup) AS clean
)
SELECT raw, valid, raw - valid AS invalid, exceptions, valid - clean AS duplicates, clean FROM counts"""

QUARANTINE_INVALID_TRIPS_SQL = f"""WITH typed AS (
  SELECT *,
    CASE WHEN regexp_matches(pickup_datetime_s, {TIME_TEXT_SQL})
         THEN try_strptime(pickup_datetime_s, '%Y-%m-%d %H:%M:%S') END AS p,
    CASE WHEN regexp_matches(dropoff_datetime_s, {TIME_TEXT_SQL})
         THEN try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') END AS d,
    coalesce(trip_distance, 0.0) AS dist, coalesce(fare_amount, 0.0) AS fa, coalesce(tip_amount, 0.0) AS ti
  FROM trip_records
), judged AS (
  SELECT *, CASE
    WHEN p IS NULL OR d IS NULL THEN 'bad_time'
    WHEN NOT (p < d) THEN 'not_after_pickup'
    WHEN NOT (isfinite(dist) AND dist > 0) THEN 'bad_distance'
    WHEN NOT (isfinite(fa) AND fa > 0) THEN 'bad_fare'
    WHEN NOT (isfinite(ti) AND ti >= 0) THEN 'bad_tip' END AS reason
  FROM typed
)
SELECT vehicle, driver, pickup_datetime_s, dropoff_datetime_s, trip_time_in_secs, trip_distance,
  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, payment_type, fare_amount,
  surcharge, mta_tax, tip_amount, tolls_amount, total_amount, reason
FROM judged WHERE reason IS NOT NULL"""

DUPLICATE_KEYS_SQL = f"""WITH {NORMALIZED_TRIPS_CTE_SQL}
SELECT driver, vehicle, dropoff_ts, count(*) AS valid_rows FROM valid
GROUP BY driver, vehicle, dropoff_ts HAVING count(*) > 1"""

COUNT_RAW_TRIPS_SQL = "SELECT count(*) AS trips FROM trip_records"
