"""Approximate queries against exact answers: distinct counts and median ranks."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.functions.timecols import floor_ts
from fleetpulse.operators import speeds


def _within(estimate: int, exact: int) -> bool:
    if exact < 40:
        return abs(estimate - exact) <= 2
    return abs(estimate - exact) <= round(0.05 * exact)


def test_distinct_drivers_per_day(spark, tables):
    got = {r["day"]: r["drivers"] for r in jobs.approx_distinct_drivers_per_day(spark, tables).collect()}
    clean = jobs.clean_trips(spark, tables)
    exact = {
        r["day"]: r["n"]
        for r in clean.groupBy(F.to_date(F.col("dropoff_ts").cast("string")).alias("day"))
        .agg(F.countDistinct("driver").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


def test_distinct_vehicles_per_hour(spark, tables):
    got = {r["period"]: r["vehicles"] for r in jobs.approx_distinct_vehicles_per_hour(spark, tables).collect()}
    clean = jobs.clean_trips(spark, tables)
    exact = {
        r["period"]: r["n"]
        for r in clean.groupBy(floor_ts(F.col("dropoff_ts"), 3600).alias("period"))
        .agg(F.countDistinct("vehicle").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    assert all(_within(got[p], exact[p]) for p in exact)


def test_median_speed_lies_between_allowed_ranks(spark, tables):
    got = {r["period"]: r["median_mph"] for r in jobs.approx_speed_median_per_period(spark, tables).collect()}
    clean = jobs.clean_trips(spark, tables).withColumn("mph", speeds.trip_speed())
    w = Window.partitionBy("period").orderBy("mph")
    ranked = clean.select("period", "mph", F.row_number().over(w).alias("rank"),
                          F.count(F.lit(1)).over(Window.partitionBy("period")).alias("n"))
    bounds = ranked.where(
        (F.col("rank") == F.greatest(F.lit(1), F.floor(F.col("n") * 0.49)))
        | (F.col("rank") == F.least(F.col("n"), F.ceil(F.col("n") * 0.51)))
    ).groupBy("period").agg(F.min("mph").alias("lo"), F.max("mph").alias("hi"))
    limits = {r["period"]: (r["lo"], r["hi"]) for r in bounds.collect()}
    assert set(got) == set(limits)
    for p, (lo, hi) in limits.items():
        assert lo - 1e-9 <= got[p] <= hi + 1e-9 and not math.isnan(got[p])
