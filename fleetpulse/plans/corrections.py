"""What a delivery changes in reports that are already published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import format_hundredths
from ..functions.timecols import minute_label
from ..operators import drivers, earnings, speeds
from . import requests as rq


def report_rows(trips: DataFrame) -> DataFrame:
    """The rows of all six batch reports, as texts: ``report``, ``item``, ``winner`` and ``value``.

    ``item`` says which row of the report it is, ``winner`` the vehicle, driver or half hour that it names.
    """

    def rows(report: str, df: DataFrame, item: Column, winner: Column, value: str) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"), item.cast("string").alias("item"), winner.cast("string").alias("winner"),
            format_hundredths(F.col(value)).alias("value"),
        )

    period = minute_label(F.col("period"))
    tops = {rq.TOP_PER_DAY: earnings.top_vehicle_per_day, rq.TOP_PER_MONTH: earnings.top_vehicle_per_month,
            rq.TOP_PER_YEAR: earnings.top_vehicle_per_year}
    return reduce(DataFrame.unionByName, [
        rows(rq.AVERAGE_SPEEDS, speeds.average_speeds(trips), period, F.lit(None), "mph"),
        rows(rq.PEAK_PERIODS, earnings.peak_periods(trips), F.col("comment"), period, "value"),
        rows(rq.DRIVER_OF_THE_YEAR, drivers.driver_of_the_year(trips), F.col("year"), F.col("driver"), "distance"),
        *[rows(name, top(trips), F.col("period"), F.col("vehicle"), "earnings") for name, top in tops.items()],
    ])


def report_corrections(published: DataFrame, merged: DataFrame) -> DataFrame:
    """Every report row that differs between two versions of the clean trips, or that only one of them has.

    Columns: ``report``, ``item``, and the winner and value before and after; those of a missing row are null.
    """
    sides = [
        report_rows(trips).select("report", "item", F.struct("winner", "value").alias(name))
        for name, trips in (("old", published), ("new", merged))
    ]
    both = sides[0].join(sides[1], ["report", "item"], "full_outer")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "report", "item", F.col("old.winner").alias("old_winner"), F.col("old.value").alias("old_value"),
        F.col("new.winner").alias("new_winner"), F.col("new.value").alias("new_value"),
    )
