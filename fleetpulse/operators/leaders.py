"""Drop-off events and trailing-window distance leaders.

A trailing window at moment T with horizon h holds the drop-offs with
T - h < t < T, open at both ends. Leaders are chosen by the exact decimal sum
of distance, ties to the smallest driver id; ``trips`` counts every row in
the window, of every driver.

``leader_history`` evaluates that query at every tick of a regular grid
without fanning each event out to every tick it touches. Each event adds
its distance from the first tick after it and removes it after the last tick
it still counts for; a running sum per (horizon, driver) over those change
points then gives each driver's window total as constant spans of ticks.
Pre-aggregating the change points per tick bounds what a hot driver adds to
one task. The spans are then combined over a binary tree of ticks (see
``leaders_on_grid``), so the work grows with events x log(ticks) rather than
with events x ticks or active drivers x ticks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import exact, is_finite, to_double
from ..functions.timecols import epoch_seconds, from_epoch_seconds, parse_wallclock

DEFAULT_HOURS = (24, 4, 1)
STRETCH_BITS = 7  # leading distances are compared over stretches of 2 ** 7 ticks


def _ntz(value: dt.datetime | str) -> Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def _sec_literal(value: dt.datetime | str) -> int:
    if isinstance(value, str):
        value = dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    return int((value - dt.datetime(1970, 1, 1)).total_seconds())


def dropoff_events(feed: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Typed drop-off events: rows with a driver, a valid drop-off time and a finite distance.

    Zero and negative distances are kept; ids are copied exactly; repeats
    stay separate rows. ``keep`` lists extra input columns to carry in front.
    """
    ts = parse_wallclock(F.col("dropoff_datetime_s"))
    return feed.where(usable_message()).select(
        *keep, ts.alias("dropoff_ts"), F.col("driver"), F.col("trip_distance").alias("distance")
    )


def usable_message() -> Column:
    """True for a message with a driver, a valid drop-off time and a finite distance."""
    ok = (
        F.col("driver").isNotNull()
        & parse_wallclock(F.col("dropoff_datetime_s")).isNotNull()
        & F.col("trip_distance").isNotNull()
        & is_finite(F.col("trip_distance"))
    )
    return F.coalesce(ok, F.lit(False))


def dropoff_text_between(raw: DataFrame, lo: dt.datetime | str, hi: dt.datetime | str) -> DataFrame:
    """Rows whose drop-off text lies strictly between ``lo`` and ``hi`` as text.

    For texts of the exact ``yyyy-MM-dd HH:mm:ss`` shape, text order is time
    order, and texts of any other shape are dropped later by parsing, so
    this filter keeps every row the time filter keeps. Being a plain column
    comparison it reaches the Parquet scan, which can then skip files and
    row groups outside the range.
    """
    def text(v):
        return v.strftime("%Y-%m-%d %H:%M:%S") if isinstance(v, dt.datetime) else v

    c = F.col("dropoff_datetime_s")
    return raw.where((c > F.lit(text(lo))) & (c < F.lit(text(hi))))


def dropoffs_between(events: DataFrame, lo: dt.datetime | str, hi: dt.datetime | str) -> DataFrame:
    """Events with lo < dropoff_ts < hi (open at both ends)."""
    return events.where((F.col("dropoff_ts") > _ntz(lo)) & (F.col("dropoff_ts") < _ntz(hi)))


def _leader_of(per_driver: DataFrame, group: list[str]) -> DataFrame:
    """Greatest distance (ties to the smallest id) and total count per group.

    One aggregation: the minimum of (-distance, driver) is the leader, and
    the count sum covers all drivers, with partial aggregation per task.
    """
    return per_driver.groupBy(*group).agg(
        F.min(F.struct((-F.col("distance")).alias("neg"), F.col("driver").alias("driver"))).alias("best"),
        F.sum("n").alias("trips"),
    )


def best_driver(events: DataFrame) -> DataFrame:
    """The driver with the greatest exact distance sum over all events, and the event count."""
    per_driver = events.groupBy("driver").agg(
        F.sum(exact(F.col("distance"))).alias("distance"), F.count(F.lit(1)).alias("n")
    )
    best = _leader_of(per_driver, []).where(F.col("best").isNotNull())
    return best.select(
        F.col("best.driver").alias("driver"),
        to_double(-F.col("best.neg")).alias("distance"),
        F.col("trips").cast("bigint").alias("trips"),
    )


def trailing_leaders(
    events: DataFrame, as_of: dt.datetime | str, hours: tuple[int, ...] = DEFAULT_HOURS
) -> DataFrame:
    """Leader per horizon for one moment; one scan over the widest window."""
    t_sec = _sec_literal(as_of)
    widest = max(hours) * 3600
    t = epoch_seconds(F.col("dropoff_ts"))
    in_widest = events.where((t > F.lit(t_sec - widest)) & (t < F.lit(t_sec)))
    per_h = in_widest.select(
        F.explode(F.array(*[F.lit(h) for h in hours])).alias("hours"),
        F.col("driver"),
        F.col("distance"),
        t.alias("_t"),
    ).where(F.col("_t") > F.lit(t_sec) - F.col("hours") * 3600)
    per_driver = per_h.groupBy("hours", "driver").agg(
        F.sum(exact(F.col("distance"))).alias("distance"), F.count(F.lit(1)).alias("n")
    )
    best = _leader_of(per_driver, ["hours"])
    return best.select(
        _ntz(as_of).alias("as_of"),
        F.col("hours").cast("int").alias("hours"),
        F.col("best.driver").alias("driver"),
        to_double(-F.col("best.neg")).alias("distance"),
        F.col("trips").cast("bigint").alias("trips"),
    )


def window_spans(
    events_s: DataFrame, origin_s: int, step_s: int, hours: tuple[int, ...]
) -> DataFrame:
    """Constant spans of each driver's trailing-window total on the tick grid.

    ``events_s`` has ``driver``, ``t`` (epoch seconds) and ``d`` (exact
    distance). Ticks are ``origin_s + k * step_s``. Returns
    (hours, driver, span_from, span_next, distance, n): from tick ``span_from``
    up to the tick before ``span_next`` the driver's window holds ``n`` rows
    summing to ``distance``. Spans with no rows are dropped.
    """
    if step_s <= 0 or any(h * 3600 < step_s for h in hours):
        raise ValueError("step must be positive and not longer than any horizon")
    t = F.col("t")
    h_s = F.col("hours").cast("bigint") * 3600
    first = t - F.pmod(t - F.lit(origin_s), F.lit(step_s)) + F.lit(step_s)
    stop = t + h_s - 1
    leave = stop - F.pmod(stop - F.lit(origin_s), F.lit(step_s)) + F.lit(step_s)
    changes = events_s.select(
        F.explode(F.array(*[F.lit(h) for h in hours])).alias("hours"), "driver", "t", "d"
    ).select(
        "hours",
        "driver",
        F.explode(
            F.array(
                F.struct(first.alias("tick"), F.col("d").alias("dd"), F.lit(1).alias("dn")),
                F.struct(leave.alias("tick"), (-F.col("d")).alias("dd"), F.lit(-1).alias("dn")),
            )
        ).alias("c"),
    )
    per_tick = changes.groupBy("hours", "driver", F.col("c.tick").alias("tick")).agg(
        F.sum("c.dd").alias("dd"), F.sum("c.dn").alias("dn")
    )
    w = Window.partitionBy("hours", "driver").orderBy("tick")
    running = per_tick.select(
        "hours",
        "driver",
        F.col("tick").alias("span_from"),
        F.lead("tick").over(w).alias("span_next"),
        F.sum("dd").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("distance"),
        F.sum("dn").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
    )
    return running.where(F.col("n") > 0)


def leader_history(
    events: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    step_s: int = 20,
    hours: tuple[int, ...] = DEFAULT_HOURS,
) -> DataFrame:
    """trailing_leaders at every tick start, start + step, ..., end (inclusive), as one batch.

    A tick and horizon with an empty window has no row.
    """
    t0, t1 = _sec_literal(start), _sec_literal(end)
    widest = max(hours) * 3600
    t = epoch_seconds(F.col("dropoff_ts"))
    events_s = events.select(F.col("driver"), t.alias("t"), exact(F.col("distance")).alias("d")).where(
        (F.col("t") > F.lit(t0 - widest)) & (F.col("t") < F.lit(t1))
    )
    return leaders_on_grid(events_s, t0, t1, step_s, hours)


def dyadic_blocks(first: Column, last: Column, levels: int) -> Column:
    """The aligned blocks that exactly cover tick indexes ``first`` .. ``last``.

    A block (level, index) covers indexes index * 2**level up to
    (index + 1) * 2**level - 1. Any range splits into at most two blocks per
    level; this is the usual bottom-up segment-tree walk, with the walk's
    bounds at each level in closed form.
    """
    parts = []
    for level in range(levels + 1):
        lo = F.shiftright(first + ((1 << level) - 1), level)
        hi = F.shiftright(last + 1, level)
        inside = lo < hi
        parts.append(F.when(inside & (F.pmod(lo, F.lit(2)) == 1),
                            F.struct(F.lit(level).alias("level"), lo.alias("block"))))
        parts.append(F.when(inside & (F.pmod(hi, F.lit(2)) == 1),
                            F.struct(F.lit(level).alias("level"), (hi - 1).alias("block"))))
    return F.filter(F.array(*parts), lambda b: b.isNotNull())


def _on_ticks(spans: DataFrame, levels: int, *measures: Column) -> DataFrame:
    """Aggregate spans (``hours``, ``first`` to ``last`` tick index) at every tick that they cover.

    ``measures`` are aggregates that can be taken in two steps: per block of ticks, then over a tick's blocks.
    """
    blocks = spans.withColumn("b", F.explode(dyadic_blocks(F.col("first"), F.col("last"), levels)))
    per_block = blocks.groupBy("hours", F.col("b.level").alias("level"), F.col("b.block").alias("block")).agg(*measures)
    in_block = F.expr("sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)")
    return per_block.withColumn("tick_index", F.explode(in_block)).groupBy("hours", "tick_index").agg(*measures)


def _able_to_lead(spans: DataFrame, greatest: DataFrame) -> DataFrame:
    """The parts of spans whose distance reaches the least leading one of their stretch of ticks."""
    least = greatest.groupBy("hours", F.shiftright("tick_index", STRETCH_BITS).alias("stretch")).agg(F.min("distance").alias("least"))
    stretches = F.sequence(F.shiftright("first", STRETCH_BITS), F.shiftright("last", STRETCH_BITS))
    # One row per horizon and stretch of time, however many drivers and drop-offs there are.
    able = spans.withColumn("stretch", F.explode(stretches)).join(F.broadcast(least), ["hours", "stretch"]).where("distance >= least")
    start = F.shiftleft("stretch", STRETCH_BITS)
    return able.withColumns({
        "first": F.greatest("first", start), "last": F.least("last", start + ((1 << STRETCH_BITS) - 1)),
    })


def leaders_on_grid(
    events_s: DataFrame, t0: int, t1: int, step_s: int, hours: tuple[int, ...]
) -> DataFrame:
    """Leaders at ticks t0, t0 + step, ..., <= t1 from (driver, t, d) events.

    Each span of a driver's constant window total covers a range of ticks.
    Rather than copying it to every tick, the range is split into at most
    two aligned blocks per level of a binary tree over the ticks; measures
    are aggregated per block, and each tick then combines the blocks that
    cover it. Rows grow with spans x log(ticks), not with drivers x ticks,
    and ticks that no window covers cost nothing.

    Spark sorts what it aggregates to a text, so the greatest distances are
    found first, as numbers, and only spans that can reach them are then
    asked for their driver.
    """
    # No span outlasts the widest window, and no block its span.
    levels = (max(hours) * 3600 // step_s + 1).bit_length()
    lo = F.greatest(F.col("span_from"), F.lit(t0))
    hi = F.least(F.coalesce(F.col("span_next") - step_s, F.lit(t1)), F.lit(t1))
    spans = window_spans(events_s, t0, step_s, hours).where(lo <= hi).select(
        "hours", "driver", "distance", "n",
        ((lo - F.lit(t0)) / F.lit(step_s)).cast("bigint").alias("first"),
        ((hi - F.lit(t0)) / F.lit(step_s)).cast("bigint").alias("last"),
    )
    # Both uses of this read the distance and the trips, so it is worked out once.
    greatest = _on_ticks(spans, levels, F.max("distance").alias("distance"), F.sum("n").alias("n")).where("n > 0")
    able = _able_to_lead(spans, greatest).withColumn("best", F.struct((-F.col("distance")).alias("neg"), "driver"))
    best = _on_ticks(able, levels, F.min("best").alias("best")).join(greatest, ["hours", "tick_index"])
    tick = F.lit(t0) + F.col("tick_index") * F.lit(step_s)
    return best.select(
        from_epoch_seconds(tick).alias("as_of"),
        F.col("hours").cast("int").alias("hours"),
        F.col("best.driver").alias("driver"),
        to_double(F.col("distance")).alias("distance"),
        F.col("n").cast("bigint").alias("trips"),
    )


# Expected-result SQL (DuckDB dialect) stating what the drop-off queries return.
DROPOFF_EVENTS_SQL = r"""SELECT seq,
  try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') AS dropoff_ts, driver, trip_distance AS distance
FROM dropoff_feed
WHERE driver IS NOT NULL AND trip_distance IS NOT NULL AND isfinite(trip_distance)
  AND regexp_matches(dropoff_datetime_s, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
  AND try_strptime(dropoff_datetime_s, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

DROPOFFS_BETWEEN_SQL = f"""SELECT * FROM ({DROPOFF_EVENTS_SQL})
WHERE dropoff_ts > TIMESTAMP '2013-01-01 00:00:00' AND dropoff_ts < TIMESTAMP '2013-01-03 00:00:00'"""

BEST_DRIVER_SQL = f"""WITH ev AS ({DROPOFF_EVENTS_SQL}),
d AS (SELECT driver, sum(CAST(distance AS DECIMAL(28,10))) AS distance FROM ev GROUP BY driver)
SELECT driver, CAST(distance AS DOUBLE) AS distance, (SELECT count(*) FROM ev) AS trips
FROM d ORDER BY d.distance DESC, driver ASC LIMIT 1"""

TRAILING_LEADERS_SQL = f"""WITH ev AS ({DROPOFF_EVENTS_SQL}),
h AS (SELECT unnest([24, 4, 1]) AS hours),
w AS (SELECT h.hours, ev.driver, ev.distance FROM h JOIN ev
      ON ev.dropoff_ts > TIMESTAMP '2013-01-02 00:00:00' - h.hours * INTERVAL 1 HOUR
     AND ev.dropoff_ts < TIMESTAMP '2013-01-02 00:00:00'),
d AS (SELECT hours, driver, sum(CAST(distance AS DECIMAL(28,10))) AS distance, count(*) AS n FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hours ORDER BY distance DESC, driver) AS rn,
             sum(n) OVER (PARTITION BY hours) AS trips FROM d)
SELECT TIMESTAMP '2013-01-02 00:00:00' AS as_of, CAST(hours AS INTEGER) AS hours, driver,
       CAST(distance AS DOUBLE) AS distance, CAST(trips AS BIGINT) AS trips
FROM r WHERE rn = 1"""

def leader_history_sql(events_sql: str, extra: str = "") -> str:
    """Brute-force leaders at every tick of 2013-01-02 over the events of ``events_sql``."""
    return f"""WITH ev AS ({events_sql}),
ticks AS (SELECT unnest(range(TIMESTAMP '2013-01-02 00:00:00', TIMESTAMP '2013-01-03 00:00:01', INTERVAL 20 SECOND)) AS as_of),
h AS (SELECT unnest([24, 4, 1]) AS hours),
w AS (SELECT t.as_of, h.hours, ev.driver, ev.distance FROM ticks t, h, ev
      WHERE ev.dropoff_ts > t.as_of - h.hours * INTERVAL 1 HOUR AND ev.dropoff_ts < t.as_of),
d AS (SELECT as_of, hours, driver, sum(CAST(distance AS DECIMAL(28,10))) AS distance, count(*) AS n
      FROM w GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY as_of, hours ORDER BY distance DESC, driver) AS rn,
             sum(n) OVER (PARTITION BY as_of, hours) AS trips FROM d)
SELECT as_of, CAST(hours AS INTEGER) AS hours, driver, CAST(distance AS DOUBLE) AS distance,
       CAST(trips AS BIGINT) AS trips{extra}
FROM r WHERE rn = 1"""


LEADER_HISTORY_SQL = leader_history_sql(DROPOFF_EVENTS_SQL)
