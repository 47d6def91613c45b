"""Half-hour splitting of trips and time-weighted traffic speeds.

A trip is split into the half hours its interval [pickup, drop-off) overlaps
with ``explode(sequence(...))`` over whole wall-clock seconds: a regular time
grid needs no interval join. Speeds are then averaged per half hour,
weighted by the seconds each trip spent in it. The per-period aggregation is
a hash aggregate with map-side combine, so a busy half hour costs no more
than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import HALF_HOUR_S, epoch_seconds, floor_seconds, from_epoch_seconds


# Buckets are enumerated in blocks of this many buckets, so no single row
# builds an array longer than one block plus one entry per block, however
# long its trip lasts.
PIECES_PER_BLOCK = 48


def period_pieces(trips: DataFrame, width_s: int, keep: list[str]) -> DataFrame:
    """Split [pickup_ts, dropoff_ts) into ``width_s`` buckets: ``keep`` + (period, seconds).

    Every bucket the interval overlaps gets one row, without a cap. The
    buckets are enumerated in two levels (blocks, then buckets inside a
    block), which keeps per-row memory small for trips lasting days or more.
    """
    s = epoch_seconds(F.col("pickup_ts"))
    e = epoch_seconds(F.col("dropoff_ts"))
    # Reversed or empty intervals have no fragment; a trip ending exactly on
    # a boundary gets no empty last piece (the grid stops at e - 1).
    spans = trips.select(*keep, s.alias("_s"), e.alias("_e")).where(F.col("_s") < F.col("_e"))
    first = floor_seconds(F.col("_s"), width_s)
    last = floor_seconds(F.col("_e") - 1, width_s)
    block = width_s * PIECES_PER_BLOCK
    blocks = F.sequence(floor_seconds(first, block), floor_seconds(last, block), F.lit(block).cast("bigint"))
    in_blocks = spans.select(*keep, "_s", "_e", F.explode(blocks).alias("_b"))
    starts = F.sequence(
        F.greatest(floor_seconds(F.col("_s"), width_s), F.col("_b")),
        F.least(floor_seconds(F.col("_e") - 1, width_s), F.col("_b") + (block - width_s)),
        F.lit(width_s).cast("bigint"),
    )
    exploded = in_blocks.select(*keep, "_s", "_e", F.explode(starts).alias("_p"))
    seconds = F.least(F.col("_e"), F.col("_p") + width_s) - F.greatest(F.col("_s"), F.col("_p"))
    return exploded.select(
        *keep, from_epoch_seconds(F.col("_p")).alias("period"), seconds.cast("bigint").alias("seconds")
    )


def split_by_period(trips: DataFrame, width_s: int = HALF_HOUR_S) -> DataFrame:
    """One row per trip and half hour it overlaps, with the overlap in seconds.

    Trips are identified by (driver, vehicle, dropoff_ts). Per trip the
    seconds sum to its duration. Long trips are split fully, never capped.
    """
    return period_pieces(trips, width_s, ["driver", "vehicle", "dropoff_ts"])


def trip_speed() -> Column:
    """Whole-trip speed in miles per hour; null for a trip without duration."""
    return F.try_divide(F.col("distance"), F.col("duration_s") / F.lit(3600.0))


def speed_fragments(trips: DataFrame, width_s: int = HALF_HOUR_S) -> DataFrame:
    """The split_by_period rows, each with the whole trip's speed (mph)."""
    with_speed = trips.withColumn("mph", trip_speed())
    return period_pieces(with_speed, width_s, ["driver", "vehicle", "dropoff_ts", "mph"]).select(
        "driver", "vehicle", "dropoff_ts", "period", "seconds", "mph"
    )


def weighted_mean(df: DataFrame, keys: list[str], value: str, weight: str, name: str = "mean") -> DataFrame:
    """Sum(value * weight) / sum(weight) per key; null where the weights sum to 0.

    A row without a value, or without a weight, takes no part.
    """
    counted = F.when(F.col(value).isNotNull(), F.col(weight))
    return df.groupBy(*keys).agg(
        F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(counted).cast("double")).alias(name)
    )


# Exact type for speed x seconds sums: a sum that does not depend on the
# order rows are added in, so the report is the same for any partitioning,
# and a streaming update can take a replaced trip's share back out exactly.
SPEED_WEIGHT = "decimal(38,12)"


# Speed x seconds from which on a piece is summed as a double instead, so that an absurd distance cannot stop the report.
FAR = 1e20


def speed_sums() -> list[Column]:
    """Sums of ``mph`` x ``seconds``: ``wsum`` for ordinary pieces, exact, and ``far_wsum`` for absurd ones."""
    weight = F.col("mph") * F.col("seconds")
    ordinary = F.abs(weight) < FAR
    return [
        F.sum(F.when(ordinary, weight).cast(SPEED_WEIGHT)).cast(SPEED_WEIGHT).alias("wsum"),
        F.sum(F.when(~ordinary, weight)).alias("far_wsum"),
    ]


def mean_speed(decimals: int = 6) -> Column:
    """Mean speed from the columns that ``speed_sums`` makes and the seconds in ``secs``."""
    whole = F.coalesce(F.col("wsum").cast("double"), F.lit(0.0)) + F.coalesce("far_wsum", F.lit(0.0))
    weighted = F.when(F.coalesce("wsum", "far_wsum").isNotNull(), whole)
    return F.round(F.try_divide(weighted, F.col("secs").cast("double")), decimals)


def average_speeds(trips: DataFrame, width_s: int = HALF_HOUR_S, decimals: int = 6) -> DataFrame:
    """Time-weighted mean speed of traffic per half hour, in period order.

    Only fragment rows are needed: the explode feeds a partial hash aggregate
    directly, so nothing wider than (period, seconds, mph) is shuffled.
    """
    frags = period_pieces(trips.withColumn("mph", trip_speed()), width_s, ["mph"])
    sums = frags.groupBy("period").agg(*speed_sums(), F.sum("seconds").alias("secs"))
    return sums.select("period", mean_speed(decimals).alias("mph")).orderBy("period")


def approx_speed_median_per_period(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median whole-trip speed per midpoint half hour.

    ``percentile_approx`` keeps a mergeable quantile sketch per period
    (partial aggregation before the shuffle), so a hot period does not
    gather its rows in one task. The median resists the unbounded speeds
    validation lets through.
    """
    return (
        trips.withColumn("mph", trip_speed())
        .where(F.col("mph").isNotNull())
        .groupBy("period")
        .agg(F.percentile_approx("mph", 0.5, accuracy).alias("median_mph"))
    )


# Expected-result SQL (DuckDB dialect) stating what the speed queries return.
def _fragments_sql() -> str:
    from .cleaning import NORMALIZED_TRIPS_CTE_SQL

    return f"""WITH {NORMALIZED_TRIPS_CTE_SQL},
spans AS (
  SELECT driver, vehicle, dropoff_ts, distance / (duration_s / 3600.0) AS mph,
         epoch_us(pickup_ts) // 1000000 AS s, epoch_us(dropoff_ts) // 1000000 AS e
  FROM clean
),
frag AS (
  SELECT driver, vehicle, dropoff_ts, mph, s, e, unnest(range(s - s % 1800, e, 1800)) AS p FROM spans
),
pieces AS (
  SELECT driver, vehicle, dropoff_ts, make_timestamp(p * 1000000) AS period,
         least(e, p + 1800) - greatest(s, p) AS seconds, mph
  FROM frag
)"""


SPLIT_BY_PERIOD_SQL = _fragments_sql() + " SELECT driver, vehicle, dropoff_ts, period, seconds FROM pieces"

SPEED_FRAGMENTS_SQL = _fragments_sql() + " SELECT driver, vehicle, dropoff_ts, period, seconds, mph FROM pieces"

AVERAGE_SPEEDS_SQL = _fragments_sql() + """
SELECT period, round(CAST(sum(CAST(mph * seconds AS DECIMAL(38,12))) AS DOUBLE) / sum(seconds), 6) AS mph
FROM pieces GROUP BY period ORDER BY period"""
