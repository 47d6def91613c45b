"""Coordinates in degrees: which ones can be used, the area that holds a place, and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import is_finite

EARTH_RADIUS_MILES = 3_959


def usable_place(lon: str, lat: str) -> Column:
    """Whether both coordinates are known, not zero and possible."""
    usable = F.lit(True)
    for name, most in ((lon, 180), (lat, 90)):
        usable &= is_finite(F.col(name)) & (F.col(name) != 0) & (F.abs(name) <= most)
    return F.coalesce(usable, F.lit(False))


def area(coordinate: str) -> Column:
    """Number of the 0.01 degree wide strip that holds a coordinate; areas are a longitude's and a latitude's strip."""
    # The decimal is the shortest text of the double, so a strip's edge is exact.
    return (F.floor(F.col(coordinate).cast("decimal(38,30)"), F.lit(2)) * 100).cast("int")


def miles(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Great-circle distance."""
    north, east = F.radians(F.col(lat2) - F.col(lat1)) / 2, F.radians(F.col(lon2) - F.col(lon1)) / 2
    chord = F.pow(F.sin(north), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


# The same rules in DuckDB SQL, for the expected results that tests compare with.
def usable_place_sql(lon: str, lat: str) -> str:
    return " AND ".join(
        f"coalesce(isfinite({c}) AND {c} <> 0 AND abs({c}) <= {most}, false)" for c, most in ((lon, 180), (lat, 90))
    )


def area_sql(coordinate: str) -> str:
    return f"CAST(floor(CAST(CAST({coordinate} AS VARCHAR) AS DECIMAL(24,18)) * 100) AS INTEGER)"
