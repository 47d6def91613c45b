"""Money reports over clean trips: period totals, peaks and vehicle earnings.

Sums are exact decimals (so totals do not drift and ties are real ties) and
are returned as doubles. Coarser calendar grains are re-aggregated from the
finer totals instead of rescanning trips, so the three earnings grains cost
one scan and one shuffle of the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import exact, exact_sum, to_double
from ..functions.places import area, area_sql, usable_place, usable_place_sql
from ..functions.timecols import ts_text
from .cleaning import normalized_trips_cte
from .ranking import greatest_then_smallest_id, top_one

# Calendar grains and the length of their label taken from yyyy-MM-dd.
GRAIN_LABEL_LENGTH = {"day": 10, "month": 7, "year": 4}


def period_totals_exact(trips: DataFrame) -> DataFrame:
    return trips.groupBy("period").agg(exact_sum(F.col("fare")).alias("fare"), exact_sum(F.col("tip")).alias("tip"))


def period_totals(trips: DataFrame) -> DataFrame:
    """Fare and tip sums per midpoint half hour; trips are not prorated."""
    t = period_totals_exact(trips)
    return t.select("period", to_double(F.col("fare")).alias("fare"), to_double(F.col("tip")).alias("tip"))


def peaks_from_totals(totals: DataFrame) -> DataFrame:
    """MAX FARE and MAX TIP rows from exact period totals, chosen independently."""
    long = totals.unpivot(
        ["period"], [("fare"), ("tip")], "measure", "total"
    ).select(
        F.when(F.col("measure") == "fare", F.lit("MAX FARE")).otherwise(F.lit("MAX TIP")).alias("comment"),
        "period",
        "total",
    )
    best = top_one(long, ["comment"], [F.col("total").desc(), F.col("period").asc()])
    return best.select("comment", "period", to_double(F.col("total")).alias("value"))


def peak_periods(trips: DataFrame) -> DataFrame:
    """The half hour with the highest total fare and, independently, the highest total tip.

    Ties go to the earliest period; empty input gives no rows.
    """
    return peaks_from_totals(period_totals_exact(trips))


def _earnings_exact(trips: DataFrame, grain: str) -> DataFrame:
    label = ts_text(F.col("period"), GRAIN_LABEL_LENGTH[grain])
    return trips.groupBy(label.alias("period"), F.col("vehicle")).agg(
        F.sum(exact(F.col("fare")) + exact(F.col("tip"))).alias("earnings")
    )


def _coarsen(finer: DataFrame, grain: str) -> DataFrame:
    label = F.substring(F.col("period"), 1, GRAIN_LABEL_LENGTH[grain])
    return finer.groupBy(label.alias("period"), F.col("vehicle")).agg(F.sum("earnings").alias("earnings"))


def vehicle_earnings_exact(trips: DataFrame, grain: str) -> DataFrame:
    """Exact fare + tip per vehicle and day, month or year of the midpoint period."""
    if grain not in GRAIN_LABEL_LENGTH:
        raise ValueError(f"unknown grain {grain!r}; use day, month or year")
    return _earnings_exact(trips, grain)


def vehicle_earnings(trips: DataFrame, grain: str) -> DataFrame:
    """Earnings (fare plus tip; tolls, tax and surcharge excluded) per vehicle and grain."""
    e = vehicle_earnings_exact(trips, grain)
    return e.select("period", "vehicle", to_double(F.col("earnings")).alias("earnings"))


def vehicle_earnings_rollup(trips: DataFrame) -> DataFrame:
    """Day, month and year earnings in one result, months and years summed from days."""
    day = _earnings_exact(trips, "day")
    month = _coarsen(day, "month")
    year = _coarsen(month, "year")
    tagged = [d.select(F.lit(g).alias("grain"), "period", "vehicle", "earnings") for g, d in
              (("day", day), ("month", month), ("year", year))]
    out = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    return out.select("grain", "period", "vehicle", to_double(F.col("earnings")).alias("earnings"))


def top_vehicles(earnings_exact: DataFrame) -> DataFrame:
    """The vehicle with the greatest earnings per period label, in period order."""
    best = top_one(earnings_exact, ["period"], greatest_then_smallest_id("earnings", "vehicle"))
    return best.select("period", "vehicle", to_double(F.col("earnings")).alias("earnings")).orderBy("period")


def top_vehicle_per_day(trips: DataFrame) -> DataFrame:
    return top_vehicles(_earnings_exact(trips, "day"))


def top_vehicle_per_month(trips: DataFrame) -> DataFrame:
    """Judged on month totals of all vehicles, not on daily winners."""
    return top_vehicles(_coarsen(_earnings_exact(trips, "day"), "month"))


def top_vehicle_per_year(trips: DataFrame) -> DataFrame:
    return top_vehicles(_coarsen(_earnings_exact(trips, "day"), "year"))


# English month names in calendar order, upper case, as the chart labels them.
MONTH_NAMES = [
    "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
    "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
]


def top_earner_chart_series(trips: DataFrame, year: int = 2013) -> DataFrame:
    """One year of daily top earnings for the top-earner chart.

    Per listed day: its top earnings, the year's maximum of those, the
    upper-case month name and the month's position on the year axis,
    100 x (day of year of the month's first listed day) / days in the year.
    The year filter applies to the trips before any shuffle; the result has
    at most 366 rows, so its whole-result windows stay small.
    """
    in_year = trips.where(ts_text(F.col("period"), 4) == F.lit(f"{year:04d}"))
    daily = top_one(_earnings_exact(in_year, "day"), ["period"], greatest_then_smallest_id("earnings", "vehicle"))
    days = daily.select(F.to_date(F.col("period")).alias("day"), to_double(F.col("earnings")).alias("earnings"))
    whole = Window.partitionBy(F.lit(1))
    month_no = F.month(F.col("day"))
    per_month = Window.partitionBy(month_no)
    days_in_year = F.dayofyear(F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    return days.select(
        "day",
        "earnings",
        F.max("earnings").over(whole).alias("year_max"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_no).alias("month"),
        (F.lit(100.0) * F.min(F.dayofyear(F.col("day"))).over(per_month) / days_in_year).alias("month_pos"),
    ).orderBy("day")


def earnings_cube(trips: DataFrame) -> DataFrame:
    """Takings by payment type, pickup area and day, at each of the eight levels from single cells to the grand total.

    ``trips`` are clean trips with ``payment_type`` and pickup coordinates. ``by_payment``, ``by_area`` and ``by_day``
    tell what a row is broken down by; other columns are null. A missing payment type or an unusable place is a
    group of its own. Trips are added up by cell first, so that only the cells are counted at every level.
    """
    known = usable_place("pickup_longitude", "pickup_latitude")
    place = F.when(known, F.struct(area("pickup_longitude").alias("lon"), area("pickup_latitude").alias("lat")))
    cells = trips.select(
        "payment_type", place.alias("area"), F.col("period").cast("date").alias("day"),
        (exact(F.col("fare")) + exact(F.col("tip"))).alias("takings"),
    ).groupBy("payment_type", "area", "day").agg(F.count("*").alias("n"), F.sum("takings").cast("decimal(38,10)").alias("takings"))
    levels = cells.cube("payment_type", "area", "day").agg(
        *[(F.grouping(c) == 0).alias(f"by_{name}") for c, name in (("payment_type", "payment"), ("area", "area"), ("day", "day"))],
        F.sum("n").alias("trips"), F.sum("takings").alias("takings"),
    )
    return levels.where("trips > 0").select(
        "by_payment", "by_area", "by_day", "payment_type", "area.lon", "area.lat", "day", "trips",
        to_double(F.col("takings")).alias("earnings"),
    )


# Expected-result SQL (DuckDB dialect) stating what the money queries return.
def _clean_sql(tail: str) -> str:
    from .cleaning import NORMALIZED_TRIPS_CTE_SQL

    return f"WITH {NORMALIZED_TRIPS_CTE_SQL}, {tail}"


PERIOD_TOTALS_SQL = _clean_sql("""t AS (
  SELECT period, sum(CAST(fare AS DECIMAL(28,10))) AS fare, sum(CAST(tip AS DECIMAL(28,10))) AS tip
  FROM clean GROUP BY period)
SELECT period, CAST(fare AS DOUBLE) AS fare, CAST(tip AS DOUBLE) AS tip FROM t""")

PEAK_PERIODS_SQL = _clean_sql("""t AS (
  SELECT period, sum(CAST(fare AS DECIMAL(28,10))) AS fare, sum(CAST(tip AS DECIMAL(28,10))) AS tip
  FROM clean GROUP BY period),
f AS (SELECT 'MAX FARE' AS comment, period, fare AS v FROM t ORDER BY fare DESC, period LIMIT 1),
p AS (SELECT 'MAX TIP' AS comment, period, tip AS v FROM t ORDER BY tip DESC, period LIMIT 1)
SELECT comment, period, CAST(v AS DOUBLE) AS value FROM f
UNION ALL SELECT comment, period, CAST(v AS DOUBLE) AS value FROM p""")


def _earnings_sql(fmt: str) -> str:
    return f"""e AS (
  SELECT strftime(period, '{fmt}') AS period, vehicle,
         sum(CAST(fare AS DECIMAL(28,10)) + CAST(tip AS DECIMAL(28,10))) AS earnings
  FROM clean GROUP BY 1, 2)"""


VEHICLE_EARNINGS_DAILY_SQL = _clean_sql(_earnings_sql("%Y-%m-%d") + " SELECT period, vehicle, CAST(earnings AS DOUBLE) AS earnings FROM e")
VEHICLE_EARNINGS_MONTHLY_SQL = _clean_sql(_earnings_sql("%Y-%m") + " SELECT period, vehicle, CAST(earnings AS DOUBLE) AS earnings FROM e")
VEHICLE_EARNINGS_YEARLY_SQL = _clean_sql(_earnings_sql("%Y") + " SELECT period, vehicle, CAST(earnings AS DOUBLE) AS earnings FROM e")

VEHICLE_EARNINGS_ROLLUP_SQL = _clean_sql("""
d AS (SELECT strftime(period, '%Y-%m-%d') AS period, vehicle,
             sum(CAST(fare AS DECIMAL(28,10)) + CAST(tip AS DECIMAL(28,10))) AS earnings FROM clean GROUP BY 1, 2),
m AS (SELECT strftime(period, '%Y-%m') AS period, vehicle,
             sum(CAST(fare AS DECIMAL(28,10)) + CAST(tip AS DECIMAL(28,10))) AS earnings FROM clean GROUP BY 1, 2),
y AS (SELECT strftime(period, '%Y') AS period, vehicle,
             sum(CAST(fare AS DECIMAL(28,10)) + CAST(tip AS DECIMAL(28,10))) AS earnings FROM clean GROUP BY 1, 2)
SELECT 'day' AS grain, period, vehicle, CAST(earnings AS DOUBLE) AS earnings FROM d
UNION ALL SELECT 'month', period, vehicle, CAST(earnings AS DOUBLE) FROM m
UNION ALL SELECT 'year', period, vehicle, CAST(earnings AS DOUBLE) FROM y""")


def _top_vehicle_sql(fmt: str) -> str:
    return _clean_sql(_earnings_sql(fmt) + """,
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY earnings DESC, vehicle ASC NULLS LAST) AS rn FROM e)
SELECT period, vehicle, CAST(earnings AS DOUBLE) AS earnings FROM r WHERE rn = 1 ORDER BY period""")


TOP_VEHICLE_PER_DAY_SQL = _top_vehicle_sql("%Y-%m-%d")
TOP_VEHICLE_PER_MONTH_SQL = _top_vehicle_sql("%Y-%m")
TOP_VEHICLE_PER_YEAR_SQL = _top_vehicle_sql("%Y")

TOP_EARNER_CHART_SERIES_SQL = _clean_sql(_earnings_sql("%Y-%m-%d") + """,
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY earnings DESC, vehicle ASC NULLS LAST) AS rn
      FROM e WHERE period LIKE '2013-%'),
days AS (SELECT CAST(period AS DATE) AS day, CAST(earnings AS DOUBLE) AS earnings FROM r WHERE rn = 1)
SELECT day, earnings, max(earnings) OVER () AS year_max, upper(monthname(day)) AS month,
  100.0 * min(dayofyear(day)) OVER (PARTITION BY month(day)) / 365 AS month_pos
FROM days ORDER BY day""")

EARNINGS_CUBE_SQL = f"""WITH {normalized_trips_cte("trip_records", ("payment_type", "pickup_longitude", "pickup_latitude"))},
cells AS (
  SELECT payment_type, CAST(period AS DATE) AS day, CAST(fare AS DECIMAL(28,10)) + CAST(tip AS DECIMAL(28,10)) AS takings,
    CASE WHEN {usable_place_sql("pickup_longitude", "pickup_latitude")}
         THEN {{'lon': {area_sql("pickup_longitude")}, 'lat': {area_sql("pickup_latitude")}}} END AS area
  FROM clean
)
SELECT grouping(payment_type) = 0 AS by_payment, grouping(area) = 0 AS by_area, grouping(day) = 0 AS by_day,
  payment_type, area.lon AS lon, area.lat AS lat, day, count(*) AS trips, CAST(sum(takings) AS DOUBLE) AS earnings
FROM cells GROUP BY CUBE (payment_type, area, day) HAVING count(*) > 0"""
