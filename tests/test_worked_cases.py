"""Worked cases for midpoint periods, splitting, weighted means, speeds, peaks and earnings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trip_rows import raw_frame, trip
from fleetpulse.operators import cleaning, earnings, speeds


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def typed(spark, rows):
    return cleaning.assign_period(cleaning.normalize_trips(raw_frame(spark, rows)))


MIDPOINT_CASES = [
    ("2014-02-07 08:02:10", "2014-02-07 08:20:40", "2014-02-07 08:00:00"),
    ("2014-02-07 08:20:00", "2014-02-07 08:39:58", "2014-02-07 08:00:00"),
    ("2014-02-07 08:20:00", "2014-02-07 08:39:59", "2014-02-07 08:00:00"),
    ("2014-02-07 08:20:00", "2014-02-07 08:40:00", "2014-02-07 08:30:00"),
    ("2014-02-07 10:00:00", "2014-02-07 16:10:00", "2014-02-07 13:00:00"),
    ("2014-02-07 23:50:00", "2014-02-08 00:20:00", "2014-02-08 00:00:00"),
    # A reversed interval still gets the half hour of its midpoint.
    ("2014-02-07 09:31:00", "2014-02-07 09:30:58", "2014-02-07 09:30:00"),
]


def test_midpoint_period(spark):
    rows = [trip(p, d) for p, d, _ in MIDPOINT_CASES]
    got = [r["period"] for r in typed(spark, rows).collect()]
    assert got == [ts(x) for _, _, x in MIDPOINT_CASES]


def pieces(spark, pickup, dropoff, distance=1.0):
    clean = cleaning.clean_trips(raw_frame(spark, [trip(pickup, dropoff, distance)]))
    return sorted((r["period"], r["seconds"], r["mph"]) for r in speeds.speed_fragments(clean).collect())


def test_split_over_four_half_hours(spark):
    got = pieces(spark, "2014-05-01 05:50:00", "2014-05-01 07:10:00", 16.0)
    assert [(p.strftime("%H:%M"), s) for p, s, _ in got] == [("05:30", 600), ("06:00", 1800), ("06:30", 1800), ("07:00", 600)]
    assert all(m == pytest.approx(12.0) for _, _, m in got)


def test_split_ending_on_boundary_has_no_empty_piece(spark):
    got = pieces(spark, "2014-05-01 11:00:00", "2014-05-01 12:30:00", 27.0)
    assert [(p.strftime("%H:%M"), s) for p, s, _ in got] == [("11:00", 1800), ("11:30", 1800), ("12:00", 1800)]
    assert all(m == pytest.approx(18.0) for _, _, m in got)


def test_split_uneven(spark):
    got = pieces(spark, "2014-06-02 21:14:30", "2014-06-02 22:05:10")
    assert [(p.strftime("%H:%M"), s) for p, s, _ in got] == [("21:00", 930), ("21:30", 1800), ("22:00", 310)]


def test_weighted_mean(spark):
    df = spark.createDataFrame([("A", 2, 4.0), ("A", 6, 8.0), ("B", 10, 1.5), ("B", 30, 2.5)],
                               "key string, weight bigint, value double")
    got = {r["key"]: r["mean"] for r in speeds.weighted_mean(df, ["key"], "value", "weight").collect()}
    assert got == {"A": 7.0, "B": 2.25}


def test_average_speeds(spark):
    rows = [
        trip("2014-05-01 06:10:00", "2014-05-01 07:10:00", 12.0, driver="A"),
        trip("2014-05-01 06:40:00", "2014-05-01 07:20:00", 20.0, driver="B"),
        trip("2014-05-01 06:00:00", "2014-05-01 06:30:00", 9.0, driver="C"),
    ]
    got = speeds.average_speeds(cleaning.clean_trips(raw_frame(spark, rows))).collect()
    # 12, 30 and 18 mph, weighted by the seconds spent in each half hour.
    assert [(r["period"].strftime("%H:%M"), r["mph"]) for r in got] == [("06:00", 15.6), ("06:30", 19.2), ("07:00", 24.0)]


def test_peak_periods(spark):
    data = [("09:02", 12.5, 4.0), ("09:11", 7.5, 3.25), ("09:40", 25.75, 2.0), ("10:01", 11.1, 6.0), ("10:20", 9.9, 0.5)]
    rows = [trip(f"2014-05-01 {t}:00", f"2014-05-01 {t}:40", 1.0, fare, tip) for t, fare, tip in data]
    totals = {r["period"].strftime("%H:%M"): (r["fare"], r["tip"])
              for r in earnings.period_totals(typed(spark, rows)).collect()}
    assert totals == {"09:00": (20.0, 7.25), "09:30": (25.75, 2.0), "10:00": (21.0, 6.5)}
    peaks = {r["comment"]: (r["period"].strftime("%H:%M"), r["value"])
             for r in earnings.peak_periods(typed(spark, rows)).collect()}
    assert peaks == {"MAX FARE": ("09:30", 25.75), "MAX TIP": ("09:00", 7.25)}


EARNINGS = {
    "K": {"2014-03-05": [12.5, 8.0], "2014-03-06": [10.0], "2014-04-01": [5.0]},
    "L": {"2014-03-05": [18.0], "2014-03-06": [4.0, 10.25], "2014-04-01": [5.5]},
    "M": {"2014-03-05": [6.0], "2014-03-06": [7.0, 5.0], "2014-04-01": [30.0]},
}


def earnings_trips(spark):
    return typed(spark, [
        trip(f"{date} {10 + i}:00:00", f"{date} {10 + i}:05:00", 1.0, fare, 0.0, vehicle=vehicle)
        for vehicle, days in EARNINGS.items() for date, fares in days.items() for i, fare in enumerate(fares)
    ])


def test_top_vehicles(spark):
    trips = earnings_trips(spark)
    assert [tuple(r) for r in earnings.top_vehicle_per_day(trips).collect()] == [
        ("2014-03-05", "K", 20.5), ("2014-03-06", "L", 14.25), ("2014-04-01", "M", 30.0)
    ]
    # March goes to the best month in total, not to the best day.
    assert [tuple(r) for r in earnings.top_vehicle_per_month(trips).collect()] == [("2014-03", "L", 32.25), ("2014-04", "M", 30.0)]
    assert [tuple(r) for r in earnings.top_vehicle_per_year(trips).collect()] == [("2014", "M", 48.0)]


def test_earnings_exclude_tolls_and_surcharge(spark):
    rows = typed(spark, [trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", 1.0, 0.1, 0.2)])
    got = earnings.vehicle_earnings(rows, "day").collect()
    assert got[0]["earnings"] == 0.3
    assert earnings.vehicle_earnings(rows, "day").where(F.col("earnings") != 0.3).count() == 0


def test_split_long_trip_has_every_half_hour(spark):
    # A trip lasting 40 days crosses many enumeration blocks.
    got = pieces(spark, "2013-01-01 00:10:00", "2013-02-10 00:20:00", 100.0)
    assert len(got) == 40 * 48 + 1
    assert sum(s for _, s, _ in got) == 40 * 86400 + 600
    assert len({p for p, _, _ in got}) == len(got)


def test_weighted_mean_with_zero_weights_is_null(spark):
    df = spark.createDataFrame([("Z", 0, 5.0), ("Z", 0, 7.0), ("Y", 2, 3.0)], "key string, weight bigint, value double")
    got = {r["key"]: r["mean"] for r in speeds.weighted_mean(df, ["key"], "value", "weight").collect()}
    assert got == {"Z": None, "Y": 3.0}
