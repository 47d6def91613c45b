"""Arrival-order checks on the live drop-off feed: late messages and redeliveries.

Arrival order is (arrival_ts, seq). A running maximum over the whole feed in
arrival order is a prefix scan; it is computed in two levels so no task holds
the whole feed: a running maximum inside each arrival bucket, plus the
maximum of all earlier buckets, which comes from one small row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import epoch_seconds
from .leaders import dropoff_events


def late_feed_rows(feed: DataFrame, lateness_s: int = 7200, bucket_s: int = 60) -> DataFrame:
    """Events whose drop-off is more than ``lateness_s`` behind the greatest
    drop-off among events that arrived before them.

    Returns seq, dropoff_ts, prior_max and behind_s (whole seconds).
    Arrival buckets of ``bucket_s`` seconds bound what one task sorts (a
    minute of arrivals by default); the carried maximum needs one small row
    per bucket.
    """
    ev = dropoff_events(feed, keep=("seq", "arrival_ts")).withColumn(
        "_b", F.floor(F.unix_micros(F.col("arrival_ts")) / F.lit(bucket_s * 1_000_000)).cast("bigint")
    )
    order = [F.col("arrival_ts"), F.col("seq")]
    in_bucket = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ev.withColumn("_local_prior", F.max("dropoff_ts").over(in_bucket))

    # One row per arrival bucket: its maximum, then the maximum of all
    # earlier buckets. Bounded by the feed's time span, not its size.
    per_bucket = ev.groupBy("_b").agg(F.max("dropoff_ts").alias("_bmax"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_b", F.max("_bmax").over(earlier).alias("_carry"))

    joined = local.join(carried, "_b", "left")
    prior = F.greatest(F.col("_local_prior"), F.col("_carry"))
    behind = epoch_seconds(F.col("prior_max")) - epoch_seconds(F.col("dropoff_ts"))
    return (
        joined.select("seq", "dropoff_ts", prior.alias("prior_max"))
        .where(F.col("prior_max").isNotNull())
        .select("seq", "dropoff_ts", "prior_max", behind.alias("behind_s"))
        .where(F.col("behind_s") > F.lit(lateness_s))
    )


PAYLOAD = ["driver", "vehicle", "dropoff_datetime_s", "trip_distance"]


def feed_redeliveries(feed: DataFrame) -> DataFrame:
    """Messages repeating the payload of an earlier-arrived message, with the first one's seq.

    Payloads compare exactly, null equal to null and NaN equal to NaN (Spark's
    grouping semantics). The first arrival per payload is found by an
    aggregation, which combines map-side, so one payload repeated very often
    does not gather in one task; the join back then lets adaptive execution
    split a hot payload.
    """
    firsts = feed.groupBy(*PAYLOAD).agg(
        F.min(F.struct("arrival_ts", "seq")).alias("_first"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    msgs = feed.select(*PAYLOAD, "arrival_ts", "seq")
    cond = [msgs[c].eqNullSafe(firsts[c]) for c in PAYLOAD]
    joined = msgs.join(firsts, cond, "inner")
    return joined.where(
        F.struct(msgs["arrival_ts"], msgs["seq"]) != F.col("_first")
    ).select(msgs["seq"].alias("seq"), F.col("_first.seq").alias("first_seq"))


# Expected-result SQL (DuckDB dialect) stating what the feed checks return.
LATE_FEED_ROWS_SQL = r"""WITH ev AS (
  SELECT seq, arrival_ts, try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') AS dropoff_ts
  FROM dropoff_feed
  WHERE driver IS NOT NULL AND trip_distance IS NOT NULL AND isfinite(trip_distance)
    AND regexp_matches(dropoff_datetime_s, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
    AND try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), p AS (
  SELECT seq, dropoff_ts, max(dropoff_ts) OVER (ORDER BY arrival_ts, seq
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM ev
)
SELECT seq, dropoff_ts, prior_max,
       epoch_us(prior_max) // 1000000 - epoch_us(dropoff_ts) // 1000000 AS behind_s
FROM p WHERE prior_max IS NOT NULL AND dropoff_ts < prior_max - INTERVAL 2 HOUR"""

FEED_REDELIVERIES_SQL = """WITH r AS (
  SELECT seq, first_value(seq) OVER (
           PARTITION BY driver, vehicle, dropoff_datetime_s, trip_distance ORDER BY arrival_ts, seq) AS first_seq
  FROM dropoff_feed
)
SELECT seq, first_seq FROM r WHERE seq <> first_seq"""
