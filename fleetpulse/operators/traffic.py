"""Drop-off traffic counts per minute, hour and day on uncleaned rows.

Counting reads only the drop-off text column of the raw table. Minutes are
counted once from the rows; hours and days are re-aggregated from the
minute counts, which are bounded by the time span rather than the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    epoch_seconds,
    floor_seconds,
    from_epoch_seconds,
    parse_wallclock,
)

GRAIN_SECONDS = {"minute": MINUTE_S, "hour": HOUR_S, "day": DAY_S}


def _minute_counts_s(raw: DataFrame) -> DataFrame:
    t = epoch_seconds(parse_wallclock(F.col("dropoff_datetime_s")))
    return (
        raw.select(floor_seconds(t, MINUTE_S).alias("_p"))
        .where(F.col("_p").isNotNull())
        .groupBy("_p")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def _coarsen_s(counts: DataFrame, width_s: int) -> DataFrame:
    return counts.groupBy(floor_seconds(F.col("_p"), width_s).alias("_p")).agg(F.sum("trips").alias("trips"))


def _as_ts(counts: DataFrame) -> DataFrame:
    return counts.select(from_epoch_seconds(F.col("_p")).alias("period"), F.col("trips").cast("bigint").alias("trips"))


def traffic_per_minute(raw: DataFrame) -> DataFrame:
    """Drop-offs per minute; rows whose drop-off is not a valid time are left out."""
    return _as_ts(_minute_counts_s(raw))


def traffic_per_hour(raw: DataFrame) -> DataFrame:
    return _as_ts(_coarsen_s(_minute_counts_s(raw), HOUR_S))


def traffic_per_day(raw: DataFrame) -> DataFrame:
    return _as_ts(_coarsen_s(_coarsen_s(_minute_counts_s(raw), HOUR_S), DAY_S))


def traffic(raw: DataFrame, grain: str) -> DataFrame:
    if grain not in GRAIN_SECONDS:
        raise ValueError(f"unknown grain {grain!r}; use minute, hour or day")
    return {"minute": traffic_per_minute, "hour": traffic_per_hour, "day": traffic_per_day}[grain](raw)


def traffic_rollup(raw: DataFrame) -> DataFrame:
    """Minute, hour and day counts in one result, tagged by grain.

    The minute counts are computed once and reused by both coarser grains.
    """
    minutes = _minute_counts_s(raw)
    hours = _coarsen_s(minutes, HOUR_S)
    days = _coarsen_s(hours, DAY_S)
    parts = [_as_ts(d).select(F.lit(g).alias("grain"), "period", "trips") for g, d in
             (("minute", minutes), ("hour", hours), ("day", days))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _report_order(df: DataFrame) -> DataFrame:
    """Report row order: count ascending, equal counts by later period first."""
    return df.orderBy(F.col("trips").asc(), F.col("period").desc())


def busiest(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k periods with most drop-offs (ties to the earlier period), listed by count ascending.

    A top-k: Spark keeps k rows per task and merges them, no full sort.
    """
    top = counts.orderBy(F.col("trips").desc(), F.col("period").asc()).limit(k)
    return _report_order(top)


def latest(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most recent periods with drop-offs, listed by count ascending."""
    top = counts.orderBy(F.col("period").desc()).limit(k)
    return _report_order(top)


# Expected-result SQL (DuckDB dialect) stating what the traffic queries return.
def _traffic_sql(width: int) -> str:
    return rf"""WITH t AS (
  SELECT epoch_us(CASE WHEN regexp_matches(dropoff_datetime_s, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$')
                       THEN try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') END) // 1000000 AS s
  FROM trip_records
), c AS (
  SELECT make_timestamp((s - s % {width}) * 1000000) AS period, count(*) AS trips FROM t
  WHERE s IS NOT NULL GROUP BY 1
)"""


TRAFFIC_PER_MINUTE_SQL = _traffic_sql(60) + " SELECT period, trips FROM c"
TRAFFIC_PER_HOUR_SQL = _traffic_sql(3600) + " SELECT period, trips FROM c"
TRAFFIC_PER_DAY_SQL = _traffic_sql(86400) + " SELECT period, trips FROM c"

TRAFFIC_ROLLUP_SQL = f"""SELECT 'minute' AS grain, * FROM ({TRAFFIC_PER_MINUTE_SQL})
UNION ALL SELECT 'hour', * FROM ({TRAFFIC_PER_HOUR_SQL})
UNION ALL SELECT 'day', * FROM ({TRAFFIC_PER_DAY_SQL})"""


def _busiest_sql(width: int) -> str:
    return _traffic_sql(width) + """,
k AS (SELECT * FROM c ORDER BY trips DESC, period ASC LIMIT 20)
SELECT period, trips FROM k ORDER BY trips ASC, period DESC"""


def _latest_sql(width: int) -> str:
    return _traffic_sql(width) + """,
k AS (SELECT * FROM c ORDER BY period DESC LIMIT 20)
SELECT period, trips FROM k ORDER BY trips ASC, period DESC"""


BUSIEST_MINUTES_SQL = _busiest_sql(60)
BUSIEST_HOURS_SQL = _busiest_sql(3600)
BUSIEST_DAYS_SQL = _busiest_sql(86400)
LATEST_MINUTES_SQL = _latest_sql(60)
LATEST_HOURS_SQL = _latest_sql(3600)
LATEST_DAYS_SQL = _latest_sql(86400)
