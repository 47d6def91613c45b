"""Trips that could have shared a ride: together in time, pickup place and drop-off place."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.places import EARTH_RADIUS_MILES, miles, usable_place, usable_place_sql
from ..functions.timecols import epoch_seconds
from .cleaning import normalized_trips_cte

APART_S = 300
APART_MILES = 1.0
MILES_PER_DEGREE = 69  # a little less than a degree of latitude has
# Boxes are this many times as wide as trips may be apart. Wider ones need fewer copies, but more pairs to compare.
TIME_WIDTH, PLACE_WIDTH = 6, 4
TRIP = ("driver", "vehicle", "dropoff_ts", "pickup_ts")
BOX = ("slot", "strip", "cell")


def _slot(apart_s: int, shift: int) -> Column:
    """Number of the stretch of time that holds the pickup, or a moment as far from it as trips may be apart."""
    return F.floor((F.col("t") + shift * apart_s) / (TIME_WIDTH * apart_s))


def _strip(lat: Column, apart_miles: float) -> Column:
    """Number of the strip of latitude, PLACE_WIDTH times as wide as trips may be apart."""
    return F.floor(lat * MILES_PER_DEGREE / (PLACE_WIDTH * apart_miles))


def _cell(lon: Column, strip: Column, apart_miles: float, shift: int) -> Column:
    """Number of the cell of a strip that holds a longitude, or one as far west or east of it as trips may be apart.

    A strip is divided into equal cells all round the Earth, so none ends at the date line. Near a pole there is one.
    """
    degrees = PLACE_WIDTH * apart_miles / MILES_PER_DEGREE
    # The latitude nearest to a pole of any trip that meets others in this strip, where a mile is the most degrees.
    most = F.greatest(F.abs(strip), F.abs(strip + 1)) * degrees + 1.001 * apart_miles / MILES_PER_DEGREE
    around = F.greatest(F.cos(F.radians(F.least(most, F.lit(90.0)))), F.lit(1e-9))
    reach = 2 * F.degrees(F.asin(F.least(F.lit(1.0), math.sin(min(0.5005 * apart_miles / EARTH_RADIUS_MILES, math.pi / 2)) / around)))
    cells = F.greatest(F.floor(360 / (PLACE_WIDTH * reach)), F.lit(1))
    return F.pmod(F.floor((lon + 180 + shift * reach) * cells / 360), cells)


def in_reach(rows: DataFrame, apart_s: int, apart_miles: float, lon: str, lat: str) -> DataFrame:
    """Each row once for every box (``slot``, ``strip``, ``cell``) that holds a time and place close enough to its own."""

    def either(one: Column, other: Column) -> Column:
        return F.explode(F.array_distinct(F.array(one, other)))

    # The reach is a little longer than trips may be apart, so that rounding loses no pair.
    aside = 1.001 * apart_miles / MILES_PER_DEGREE
    rows = rows.withColumn("slot", either(_slot(apart_s, -1), _slot(apart_s, 1)))
    rows = rows.withColumn("strip", either(_strip(F.col(lat) - aside, apart_miles), _strip(F.col(lat) + aside, apart_miles)))
    return rows.withColumn("cell", either(*[_cell(F.col(lon), F.col("strip"), apart_miles, shift) for shift in (-1, 1)]))


def shareable_trips(trips: DataFrame, apart_s: int = APART_S, apart_miles: float = APART_MILES) -> DataFrame:
    """Each trip that could have shared a ride, with the number of other vehicles' trips that fit.

    Two trips fit if their pickups are at most ``apart_s`` seconds and ``apart_miles`` apart, and their drop-offs
    at most ``apart_miles``. ``trips`` are clean trips with coordinates; those without a vehicle or with an unusable
    place are left out.

    Trips meet in boxes of time and pickup place. One side of the join stands in its own box, the other in every box
    it could reach, so each pair meets once.
    """
    places = [f"{end}_{axis}" for end in ("pickup", "dropoff") for axis in ("longitude", "latitude")]
    rows = trips.where(F.col("vehicle").isNotNull() & usable_place(*places[:2]) & usable_place(*places[2:]))
    rows = rows.select(*TRIP, *places, epoch_seconds(F.col("pickup_ts")).alias("t"))
    lon, lat = places[:2]
    own = rows.withColumns({"slot": _slot(apart_s, 0), "strip": _strip(F.col(lat), apart_miles)})
    own = own.withColumn("cell", _cell(F.col(lon), F.col("strip"), apart_miles, 0))
    other = in_reach(rows, apart_s, apart_miles, lon, lat).select(
        *BOX, *[F.col(c).alias(f"other_{c}") for c in ("vehicle", "t", *places)]
    )

    def near(lon: str, lat: str) -> Column:
        # The latitudes rule most pairs out before the distance is worked out.
        band = F.abs(F.col(lat) - F.col(f"other_{lat}")) * MILES_PER_DEGREE <= apart_miles
        return band & (miles(lon, lat, f"other_{lon}", f"other_{lat}") <= apart_miles)

    pairs = own.join(other, list(BOX)).where(
        (F.col("vehicle") != F.col("other_vehicle")) & (F.abs(F.col("t") - F.col("other_t")) <= apart_s)
        & near(*places[2:]) & near(*places[:2])
    )
    return pairs.groupBy(*TRIP).agg(F.count("*").alias("partners"))


def _miles_sql(end: str) -> str:
    lon, lat = f"{end}_longitude", f"{end}_latitude"
    return (f"2 * {EARTH_RADIUS_MILES} * asin(sqrt(least(1, pow(sin(radians(b.{lat} - a.{lat}) / 2), 2) "
            f"+ cos(radians(a.{lat})) * cos(radians(b.{lat})) * pow(sin(radians(b.{lon} - a.{lon}) / 2), 2))))")


_PLACES = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")

# Expected-result SQL (DuckDB dialect): every pair of trips within the time is compared.
SHAREABLE_TRIPS_SQL = f"""WITH {normalized_trips_cte("trip_records", _PLACES)},
usable AS (SELECT * FROM clean WHERE vehicle IS NOT NULL AND {usable_place_sql(*_PLACES[:2])} AND {usable_place_sql(*_PLACES[2:])})
SELECT a.driver, a.vehicle, a.dropoff_ts, a.pickup_ts, count(*) AS partners
FROM usable a JOIN usable b ON b.pickup_ts >= a.pickup_ts - INTERVAL {APART_S} SECOND
  AND b.pickup_ts <= a.pickup_ts + INTERVAL {APART_S} SECOND AND a.vehicle <> b.vehicle
WHERE {_miles_sql("pickup")} <= {APART_MILES} AND {_miles_sql("dropoff")} <= {APART_MILES}
GROUP BY ALL"""
