"""Where and when traffic departs from the ordinary: crowded areas and half hours of unusual speed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.places import area, area_sql, usable_place, usable_place_sql
from ..functions.timecols import DAY_S, epoch_seconds
from .cleaning import normalized_trips_cte
from .fleet import COORDINATES
from .speeds import AVERAGE_SPEEDS_SQL

SPREADS = 5
NEAR = (-1, 0, 1)


def unusual_traffic(speeds: DataFrame, spreads: float = SPREADS) -> DataFrame:
    """Half hours whose mean speed is more than ``spreads`` spreads from what is usual for their weekday and time.

    ``speeds`` has one row per half hour: ``period`` and ``mph``. The usual speed is the median of the same weekday
    and time, and the spread the median distance from it. A group has one row a week, so it fits a task.
    """
    # Seconds since the start of the week name the weekday and time.
    slot = F.pmod(epoch_seconds(F.col("period")), F.lit(7 * DAY_S)).alias("slot")
    known = speeds.where("mph is not null").select("period", "mph", slot)
    usual = known.groupBy("slot").agg(F.median("mph").alias("usual_mph"))
    compared = known.join(usual, "slot").withColumn("off", F.abs(F.col("mph") - F.col("usual_mph")))
    spread = compared.groupBy("slot").agg(F.median("off").alias("spread_mph"))
    return compared.join(spread, "slot").where(F.col("off") > F.lit(spreads) * F.col("spread_mph")).select(
        "period", "mph", "usual_mph", "spread_mph"
    )


def _neighbours(cells: DataFrame, names: list[str], counted: str, total: str) -> DataFrame:
    """For each place next to a cell, or the cell itself, the sum of ``counted`` over the cells around it."""
    around = cells
    for name in names:
        step = F.explode(F.array(*map(F.lit, NEAR))).alias("step")
        around = around.select("*", step).withColumn(name, F.col(name) + F.col("step")).drop("step")
    return around.groupBy(*names).agg(F.sum(counted).alias(total))


def hot_spots(trips: DataFrame) -> DataFrame:
    """Score of each drop-off area and day by how far trips there and next to it exceed the average (Getis-Ord).

    ``trips`` are valid trips with their four coordinates; rows with an unusable place are left out. Cells are all
    pairs of an area and a day that occur. Most are empty and are never built: empty cells add nothing to a sum, and
    the number of cells around one is its areas around it times its days around it. No score where all cells are equal.
    """
    known = trips.where(usable_place(*COORDINATES[:2]) & usable_place(*COORDINATES[2:])).select(
        area(COORDINATES[2]).alias("lon"), area(COORDINATES[3]).alias("lat"),
        F.unix_date(F.col("dropoff_ts").cast("date")).alias("number"), "driver", "vehicle", "dropoff_ts",
    )
    spots = known.distinct().groupBy("lon", "lat", "number").agg(F.count("*").alias("trips"))
    areas, days = (spots.select(*c).distinct().withColumn("one", F.lit(1)) for c in (("lon", "lat"), ("number",)))
    whole = spots.agg(F.sum("trips").alias("all"), F.sum(F.col("trips") * F.col("trips")).alias("squares")).first()
    n = float(areas.count() * days.count())
    spread = F.lit(max(n * (whole.squares or 0) - (whole["all"] or 0) ** 2, 0.0))
    k = (F.col("areas") * F.col("days")).cast("double")
    scored = (
        spots.join(_neighbours(spots, ["lon", "lat", "number"], "trips", "near"), ["lon", "lat", "number"])
        .join(_neighbours(areas, ["lon", "lat"], "one", "areas"), ["lon", "lat"])
        .join(_neighbours(days, ["number"], "one", "days"), "number")
    )
    beyond = F.lit(n) * F.col("near") - k * F.lit(float(whole["all"] or 0))
    score = F.try_divide(beyond, F.sqrt(spread * F.try_divide(F.lit(n) * k - k * k, F.lit(n - 1))))
    return scored.select(F.date_from_unix_date("number").alias("day"), "lon", "lat", "trips", F.round(score, 6).alias("score"))


# Expected-result SQL (DuckDB dialect).
UNUSUAL_TRAFFIC_SQL = f"""WITH speeds AS (SELECT * FROM ({AVERAGE_SPEEDS_SQL}) WHERE mph IS NOT NULL),
usual AS (SELECT *, median(mph) OVER (PARTITION BY dayofweek(period), CAST(period AS TIME)) AS usual_mph FROM speeds),
spread AS (SELECT *, median(abs(mph - usual_mph)) OVER (PARTITION BY dayofweek(period), CAST(period AS TIME)) AS spread_mph FROM usual)
SELECT period, mph, usual_mph, spread_mph FROM spread WHERE abs(mph - usual_mph) > 5 * spread_mph"""

HOT_SPOTS_SQL = f"""WITH {normalized_trips_cte("trip_records", COORDINATES)},
found AS (SELECT DISTINCT {area_sql(COORDINATES[2])} AS lon, {area_sql(COORDINATES[3])} AS lat, CAST(dropoff_ts AS DATE) AS day,
            driver, vehicle, dropoff_ts
          FROM (SELECT * FROM valid WHERE {usable_place_sql(*COORDINATES[:2])} AND {usable_place_sql(*COORDINATES[2:])})),
spots AS (SELECT lon, lat, day, count(*) AS x FROM found GROUP BY 1, 2, 3),
cells AS (SELECT a.*, d.day, coalesce(x, 0) AS x FROM (SELECT DISTINCT lon, lat FROM spots) a CROSS JOIN (SELECT DISTINCT day FROM spots) d
          LEFT JOIN spots s ON s.lon = a.lon AND s.lat = a.lat AND s.day = d.day),
whole AS (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS s FROM cells),
near AS (SELECT c.day, c.lon, c.lat, c.x, sum(o.x) AS around, count(*) AS k FROM spots c
         JOIN cells o ON abs(o.lon - c.lon) <= 1 AND abs(o.lat - c.lat) <= 1 AND abs(o.day - c.day) <= 1 GROUP BY ALL)
SELECT day, lon, lat, x AS trips, round((around - k * m) / nullif(s * sqrt((n * k - k * k) / nullif(n - 1, 0)), 0), 6) AS score
FROM near, whole"""
