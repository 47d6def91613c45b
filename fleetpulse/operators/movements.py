"""What drivers and vehicles do between their trips: shifts, waits for the next passenger, last known places.

A vehicle or driver can hold a large share of all trips. So their trips are put in order within a day only, and
what a day needs to know of the days before it is carried over from one summary per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import EXACT, exact, to_double
from ..functions.places import EARTH_RADIUS_MILES, area, area_sql, miles, usable_place, usable_place_sql
from ..functions.timecols import DAY_S, epoch_seconds, from_epoch_seconds
from .cleaning import normalized_trips_cte
from .leaders import DROPOFF_EVENTS_SQL
from .medians import exact_medians

BREAK_S = 6 * 3600


def _joined_spans(spans: DataFrame, keys: list[str], break_s: int) -> DataFrame:
    """Join spans of a key that no ``break_s`` seconds without any span separate; their measures add up."""
    earlier = Window.partitionBy(*keys).orderBy("start", "end")
    latest_end = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") - latest_end >= break_s, F.lit(True)).cast("int")
    numbered = spans.withColumn("opens", opens).withColumn("number", F.sum("opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("trips").alias("trips"),
        *[F.sum(c).cast("decimal(38,10)").alias(c) for c in ("distance", "earnings")],
    ).drop("number")


def driver_shifts(trips: DataFrame, break_s: int = BREAK_S) -> DataFrame:
    """Each driver's trips between two breaks: hours on duty, trips, distance and takings.

    A break is a stretch of at least ``break_s`` seconds in which none of the driver's trips runs. Trips are
    joined to pieces of shifts within each day, and the few pieces of a driver's days to shifts. Trips without
    a driver are left out.
    """
    start, end = epoch_seconds(F.col("pickup_ts")), epoch_seconds(F.col("dropoff_ts"))
    spans = trips.where("driver is not null").select(
        "driver", F.floor(start / DAY_S).alias("day"), start.alias("start"), end.alias("end"), F.lit(1).alias("trips"),
        exact(F.col("distance")).alias("distance"), (exact(F.col("fare")) + exact(F.col("tip"))).cast(EXACT).alias("earnings"),
    )
    shifts = _joined_spans(_joined_spans(spans, ["driver", "day"], break_s).drop("day"), ["driver"], break_s)
    return shifts.select(
        "driver", from_epoch_seconds(F.col("start")).alias("shift_start"), from_epoch_seconds(F.col("end")).alias("shift_end"),
        (F.col("end") - F.col("start")).alias("duty_s"), F.col("trips").cast("bigint").alias("trips"),
        to_double(F.col("distance")).alias("distance"), to_double(F.col("earnings")).alias("earnings"),
    )


def _best_so_far(rows: DataFrame, best: Column, order: list[str]) -> DataFrame:
    """Add ``earlier``: the smallest ``best`` among the vehicle's rows before this one, of this day and all days before.

    ``rows`` have ``vehicle`` and ``day``; rows where ``best`` is null add nothing.
    """
    # Ordered by every column, so that the days' summaries read the same columns as the rows and share their shuffle.
    others = [c for c in rows.columns if c not in ("vehicle", "day", *order)]
    today = Window.partitionBy("vehicle", "day").orderBy(*order, *others)
    known = rows.where("vehicle is not null and day is not null").withColumns({
        "today": F.min(best).over(today.rowsBetween(Window.unboundedPreceding, -1)), "next": F.lead("day").over(today),
    })
    days = known.where("next is null").select("vehicle", "day", F.least("today", best).alias("day_best"))
    before = Window.partitionBy("vehicle").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("vehicle", "day", F.min("day_best").over(before).alias("carried"))
    return known.join(carried, ["vehicle", "day"]).withColumn("earlier", F.least("today", "carried")).drop("today", "next", "carried")


def waits(trips: DataFrame) -> DataFrame:
    """Each vehicle's waits: from a drop-off that no other of its trips spans to its next pickup.

    ``trips`` are clean trips with coordinates. Columns: ``vehicle``, ``start`` and ``end`` (seconds since 1970),
    ``from_lon``, ``from_lat`` (the drop-off) and ``to_lon``, ``to_lat`` (the pickup). Where several trips end
    or start a wait, the one with the earliest drop-off counts, then the smallest driver, null last.
    """
    start, end = epoch_seconds(F.col("pickup_ts")), epoch_seconds(F.col("dropoff_ts"))
    rows = trips.where("vehicle is not null").select(
        "vehicle", F.floor(start / DAY_S).alias("day"), start.alias("start"), end.alias("end"),
        F.col("driver").isNull().alias("unnamed"), "driver", "pickup_longitude", "pickup_latitude",
        "dropoff_longitude", "dropoff_latitude",
    )
    # The smallest of these is the latest drop-off.
    ends = F.struct((-F.col("end")).alias("minus_end"), "unnamed", "driver", "dropoff_longitude", "dropoff_latitude")
    known = _best_so_far(rows, ends, ["start", "end", "unnamed", "driver"]).withColumn("idle_from", -F.col("earlier.minus_end"))
    # Of trips that start together, only the first can find the vehicle idle: it is on that trip for the others.
    return known.where(F.col("idle_from") <= F.col("start")).select(
        "vehicle", F.col("idle_from").alias("start"), F.col("start").alias("end"),
        F.col("earlier.dropoff_longitude").alias("from_lon"), F.col("earlier.dropoff_latitude").alias("from_lat"),
        F.col("pickup_longitude").alias("to_lon"), F.col("pickup_latitude").alias("to_lat"),
    )


def waits_after_dropoff(trips: DataFrame) -> DataFrame:
    """Waits per drop-off area and hour of day, with the median of their seconds and of the miles driven empty.

    Waits that begin or end at an unusable place are left out.
    """
    keys = ["lon", "lat", "hour"]
    known = waits(trips).where(usable_place("from_lon", "from_lat") & usable_place("to_lon", "to_lat")).select(
        area("from_lon").alias("lon"), area("from_lat").alias("lat"),
        F.floor(F.pmod("start", F.lit(DAY_S)) / 3600).cast("int").alias("hour"),
        (F.col("end") - F.col("start")).alias("wait_s"), miles("from_lon", "from_lat", "to_lon", "to_lat").alias("empty_miles"),
    )
    # Both measures are taken from one pass over the waits.
    measured = known.select(*keys, F.inline(F.array(
        F.struct(F.lit(False).alias("in_miles"), F.col("wait_s").cast("double").alias("value")),
        F.struct(F.lit(True).alias("in_miles"), F.col("empty_miles").alias("value")),
    )))
    medians = exact_medians(measured, [*keys, "in_miles"], "value", F.when(F.col("in_miles"), 0.25).otherwise(60))
    return medians.groupBy(*keys).agg(
        F.max("values").alias("waits"), F.max(F.when(~F.col("in_miles"), F.col("value"))).alias("wait_s"),
        F.max(F.when(F.col("in_miles"), F.col("value"))).alias("empty_miles"),
    )


def last_known_places(events: DataFrame, trips: DataFrame) -> DataFrame:
    """For each live drop-off, where and when the vehicle's latest recorded trip up to then ended.

    ``events`` have ``seq``, ``vehicle`` and ``dropoff_ts``; ``trips`` are clean trips with drop-off coordinates.
    Trips that end at an unusable place are ignored; of several that end together, the smallest driver's counts,
    null last. Without such a trip, or without a vehicle, time, place and age are null.
    """
    t = epoch_seconds(F.col("dropoff_ts"))
    place = F.struct((-t).alias("minus_t"), F.col("driver").isNull().alias("unnamed"), "driver", "dropoff_longitude", "dropoff_latitude")
    recorded = trips.where(usable_place("dropoff_longitude", "dropoff_latitude") & F.col("vehicle").isNotNull()).select(
        "vehicle", t.alias("t"), F.lit(0).alias("live"), place.alias("place")
    )
    asked = events.select("vehicle", t.alias("t"), F.lit(1).alias("live"), "seq", "dropoff_ts")
    both = asked.where("vehicle is not null").unionByName(recorded, allowMissingColumns=True)
    # At the same second trips come first: a trip that ends with the event is already known.
    found = _best_so_far(both.withColumn("day", F.floor(F.col("t") / DAY_S)), F.col("place"), ["t", "live"]).where("live = 1")
    nameless = asked.where("vehicle is null").withColumn("earlier", F.lit(None).cast(found.schema["earlier"].dataType))
    return found.select(nameless.columns).unionByName(nameless).select(
        "seq", "vehicle", "dropoff_ts", from_epoch_seconds(-F.col("earlier.minus_t")).alias("last_ts"),
        F.col("earlier.dropoff_longitude").alias("last_lon"), F.col("earlier.dropoff_latitude").alias("last_lat"),
        (F.col("t") + F.col("earlier.minus_t")).alias("age_s"),
    )


# Expected-result SQL (DuckDB dialect): what each report returns, without splitting by day.
DRIVER_SHIFTS_SQL = f"""WITH {normalized_trips_cte("trip_records")},
ordered AS (SELECT *, max(dropoff_ts) OVER (PARTITION BY driver ORDER BY pickup_ts, dropoff_ts, vehicle
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
            FROM clean WHERE driver IS NOT NULL),
numbered AS (SELECT *, sum(CASE WHEN pickup_ts - earlier < INTERVAL 6 HOUR THEN 0 ELSE 1 END)
                       OVER (PARTITION BY driver ORDER BY pickup_ts, dropoff_ts, vehicle) AS shift FROM ordered)
SELECT driver, min(pickup_ts) AS shift_start, max(dropoff_ts) AS shift_end,
  date_diff('second', min(pickup_ts), max(dropoff_ts)) AS duty_s, count(*) AS trips,
  CAST(sum(CAST(distance AS DECIMAL(28,10))) AS DOUBLE) AS distance,
  CAST(sum(CAST(fare AS DECIMAL(28,10)) + CAST(tip AS DECIMAL(28,10))) AS DOUBLE) AS earnings
FROM numbered GROUP BY driver, shift"""

_PLACES = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")

WAITS_AFTER_DROPOFF_SQL = f"""WITH {normalized_trips_cte("trip_records", _PLACES)},
trips AS (SELECT * FROM clean WHERE vehicle IS NOT NULL),
idle AS (SELECT * FROM trips a WHERE NOT EXISTS (
  SELECT 1 FROM trips b WHERE b.vehicle = a.vehicle AND b.pickup_ts < a.dropoff_ts AND a.dropoff_ts < b.dropoff_ts)),
starts AS (SELECT DISTINCT ON (vehicle, dropoff_ts) vehicle, dropoff_ts AS t, dropoff_longitude AS x1, dropoff_latitude AS y1
           FROM idle ORDER BY vehicle, dropoff_ts, driver NULLS LAST),
ends AS (SELECT DISTINCT ON (vehicle, pickup_ts) vehicle, pickup_ts AS t, pickup_longitude AS x2, pickup_latitude AS y2
         FROM trips ORDER BY vehicle, pickup_ts, dropoff_ts, driver NULLS LAST),
paired AS (SELECT starts.*, (SELECT min(t) FROM ends WHERE ends.vehicle = starts.vehicle AND ends.t >= starts.t) AS until FROM starts),
waits AS (SELECT p.*, x2, y2 FROM paired p JOIN ends e ON e.vehicle = p.vehicle AND e.t = p.until
          WHERE {usable_place_sql("x1", "y1")} AND {usable_place_sql("x2", "y2")})
SELECT {area_sql("x1")} AS lon, {area_sql("y1")} AS lat, CAST(hour(t) AS INTEGER) AS hour, count(*) AS waits,
  median(date_diff('second', t, until)) AS wait_s,
  median(2 * {EARTH_RADIUS_MILES} * asin(sqrt(least(1, pow(sin(radians(y2 - y1) / 2), 2)
    + cos(radians(y1)) * cos(radians(y2)) * pow(sin(radians(x2 - x1) / 2), 2))))) AS empty_miles
FROM waits GROUP BY 1, 2, 3"""

LAST_KNOWN_PLACES_SQL = f"""WITH {normalized_trips_cte("trip_records", _PLACES[2:])},
usable AS (SELECT vehicle, dropoff_ts AS t, driver, dropoff_longitude AS x, dropoff_latitude AS y FROM clean
           WHERE {usable_place_sql("dropoff_longitude", "dropoff_latitude")}),
events AS (SELECT f.seq, f.vehicle, e.dropoff_ts FROM dropoff_feed f JOIN ({DROPOFF_EVENTS_SQL}) e ON e.seq = f.seq)
SELECT DISTINCT ON (seq) seq, e.vehicle, dropoff_ts, t AS last_ts, x AS last_lon, y AS last_lat,
  date_diff('second', t, dropoff_ts) AS age_s
FROM events e LEFT JOIN usable u ON u.vehicle = e.vehicle AND u.t <= e.dropoff_ts
ORDER BY seq, t DESC NULLS LAST, u.driver NULLS LAST"""
