"""The real-time leader board as one batch job.

Two days of drop-offs are loaded from the raw trip file, kept once in the
shared checkpoint folder (so every tick reuses them and a lost executor does
not rescan the raw file), counted once, and the trailing 24, 4 and 1 hour
leaders are computed at every 20-second tick of the second day. Ticks with
an empty window give no row and do not stop the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.leaders import DEFAULT_HOURS, dropoff_events, dropoff_text_between, dropoffs_between, leader_history
from ..session import ensure_checkpoint_dir

LOAD_FROM = "2013-01-01 00:00:00"
LOAD_UNTIL = "2013-01-03 00:00:00"
BOARD_START = "2013-01-02 00:00:00"
BOARD_END = "2013-01-03 00:00:00"


def realtime_leader_board(
    spark: SparkSession,
    raw: DataFrame,
    load_from: str = LOAD_FROM,
    load_until: str = LOAD_UNTIL,
    start: str = BOARD_START,
    end: str = BOARD_END,
    step_s: int = 20,
    hours: tuple[int, ...] = DEFAULT_HOURS,
) -> DataFrame:
    """Leaders at every tick from ``start`` to ``end`` with the loaded event count on each row."""
    ensure_checkpoint_dir(spark)
    window = dropoff_text_between(raw.select("driver", "dropoff_datetime_s", "trip_distance"), load_from, load_until)
    events = dropoffs_between(dropoff_events(window, keep=()), load_from, load_until).checkpoint()
    loaded = events.count()
    board = leader_history(events, start, end, step_s, hours)
    return board.withColumn("loaded", F.lit(loaded).cast("bigint"))


# Expected-result SQL (DuckDB dialect): brute-force leaders at every tick over the
# two days of drop-offs taken from the raw trip table, with the loaded count.
def _board_sql() -> str:
    from ..operators.leaders import leader_history_sql

    events = r"""SELECT try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') AS dropoff_ts, driver,
    trip_distance AS distance
  FROM trip_records
  WHERE driver IS NOT NULL AND trip_distance IS NOT NULL AND isfinite(trip_distance)
    AND regexp_matches(dropoff_datetime_s, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
    AND try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') > TIMESTAMP '2013-01-01 00:00:00'
    AND try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2013-01-03 00:00:00'"""
    return leader_history_sql(events, f", (SELECT count(*) FROM ({events})) AS loaded")


REALTIME_LEADER_BOARD_SQL = _board_sql()
