"""Distance per driver and calendar year, and the driver of each year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import exact_sum, to_double
from ..functions.timecols import year_of
from .ranking import greatest_then_smallest_id, top_one


def _distance_exact(trips: DataFrame) -> DataFrame:
    return trips.groupBy(year_of(F.col("period")).alias("year"), F.col("driver")).agg(
        exact_sum(F.col("distance")).alias("distance")
    )


def driver_distance_by_year(trips: DataFrame) -> DataFrame:
    """Exact distance per driver and year of the midpoint period (null drivers form one group)."""
    d = _distance_exact(trips)
    return d.select("year", "driver", to_double(F.col("distance")).alias("distance"))


def driver_of_the_year(trips: DataFrame) -> DataFrame:
    """The driver with the greatest distance in each year; ties to the smallest id, null last."""
    best = top_one(_distance_exact(trips), ["year"], greatest_then_smallest_id("distance", "driver"))
    return best.select("year", "driver", to_double(F.col("distance")).alias("distance")).orderBy("year")


# Expected-result SQL (DuckDB dialect) stating what the driver queries return.
def _distance_sql(tail: str) -> str:
    from .cleaning import NORMALIZED_TRIPS_CTE_SQL

    return f"""WITH {NORMALIZED_TRIPS_CTE_SQL},
d AS (SELECT CAST(year(period) AS INTEGER) AS year, driver, sum(CAST(distance AS DECIMAL(28,10))) AS distance
      FROM clean GROUP BY 1, 2)
{tail}"""


DRIVER_DISTANCE_BY_YEAR_SQL = _distance_sql("SELECT year, driver, CAST(distance AS DOUBLE) AS distance FROM d")

DRIVER_OF_THE_YEAR_SQL = _distance_sql("""SELECT year, driver, CAST(distance AS DOUBLE) AS distance FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY distance DESC, driver ASC NULLS LAST) AS rn FROM d)
WHERE rn = 1 ORDER BY year""")
