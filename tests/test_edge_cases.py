"""Edge cases of cleaning, ranking, traffic, trailing windows and report formatting."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from trip_rows import raw_frame, trip
from fleetpulse.functions.numbers import format_hundredths
from fleetpulse.operators import cleaning, drivers, earnings, leaders, traffic


def test_null_measures(spark):
    rows = [
        trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", 1.0, 5.0, None, driver="a"),
        trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", 1.0, None, 1.0, driver="b"),
        trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", None, 5.0, 1.0, driver="c"),
    ]
    valid = cleaning.valid_trips(cleaning.normalize_trips(raw_frame(spark, rows))).collect()
    assert [(r["driver"], r["tip"]) for r in valid] == [("a", 0.0)]


@pytest.mark.parametrize(
    "row",
    [
        trip("2013-01-01 10:00:00", "2013-01-01 10:00:00"),
        trip("2013-01-01 10:10:00", "2013-01-01 10:00:00"),
        trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", tip=-1.0),
        trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", distance=float("nan")),
        trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", fare=float("inf")),
        trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", tip=float("nan")),
        trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", distance=-2.0),
    ],
)
def test_invalid_rows_are_rejected_without_failing(spark, row):
    assert cleaning.valid_trips(cleaning.normalize_trips(raw_frame(spark, [row]))).count() == 0
    assert cleaning.quarantine_invalid_trips(raw_frame(spark, [row])).count() == 1


@pytest.mark.parametrize(
    "text",
    ["n/a", None, "2013-1-1 10:00:00", "2013-02-30 10:00:00", "2013-01-01 24:00:00", "2013-01-01T10:00:00",
     "2013-01-01 10:00:00 ", "2013-01-01 10:00:00.000", "01/05/2013 10:00:00", "2013-01-01 10:00", ""],
)
def test_bad_time_texts_are_exceptions(spark, text):
    raw = raw_frame(spark, [trip(text, "2013-01-01 10:10:00")])
    norm = cleaning.normalize_trips(raw).collect()[0]
    assert norm["pickup_ts"] is None and norm["parse_ok"] is False
    q = cleaning.quality_report(raw).collect()[0]
    assert (q["raw"], q["valid"], q["invalid"], q["exceptions"], q["clean"]) == (1, 0, 1, 1, 0)
    assert cleaning.quarantine_invalid_trips(raw).collect()[0]["reason"] == "bad_time"


def test_daylight_saving_gap_is_ignored(spark):
    raw = raw_frame(spark, [trip("2013-03-10 01:50:00", "2013-03-10 03:10:00")])
    row = cleaning.assign_period(cleaning.normalize_trips(raw)).collect()[0]
    assert row["duration_s"] == 4800
    assert row["period"] == dt.datetime(2013, 3, 10, 2, 30)


def test_dedupe_tie_breaks(spark):
    base = dict(pickup="2013-01-01 10:00:00", dropoff="2013-01-01 10:30:00")
    pairs = [
        ({"distance": 2.0}, {"distance": 1.0, "fare": 99.0}),
        ({"fare": 3.0}, {"fare": 2.0, "tip": 9.0}),
        ({"tip": 2.0}, {"tip": 1.0}),
        ({"pickup": "2013-01-01 09:59:00"}, {}),
    ]
    rows = []
    for i, (win, lose) in enumerate(pairs):
        w = dict(base, distance=1.0, fare=1.0, tip=0.0, driver=f"d{i}")
        w.update(win)
        los = dict(base, distance=1.0, fare=1.0, tip=0.0, driver=f"d{i}")
        los.update(lose)
        for r in (los, w):
            rows.append(trip(r["pickup"], r["dropoff"], r["distance"], r["fare"], r["tip"], driver=r["driver"]))
    got = {r["driver"]: r for r in cleaning.clean_trips(raw_frame(spark, rows)).collect()}
    assert got["d0"]["distance"] == 2.0 and got["d0"]["fare"] == 1.0
    assert got["d1"]["fare"] == 3.0 and got["d1"]["tip"] == 0.0
    assert got["d2"]["tip"] == 2.0
    assert got["d3"]["duration_s"] == 31 * 60


def test_invalid_row_never_displaces_valid(spark):
    rows = [
        trip("2013-01-01 10:00:00", "2013-01-01 10:30:00", 1.0, 5.0),
        trip("2013-01-01 10:00:00", "2013-01-01 10:30:00", 50.0, 5.0, -1.0),
    ]
    raw = raw_frame(spark, rows)
    assert [r["distance"] for r in cleaning.clean_trips(raw).collect()] == [1.0]
    q = cleaning.quality_report(raw).collect()[0]
    assert (q["valid"], q["duplicates"], q["clean"]) == (1, 0, 1)


def test_null_ids_form_their_own_group(spark):
    rows = [
        trip("2013-01-01 10:00:00", "2013-01-01 10:30:00", 1.0, driver=None, vehicle=None),
        trip("2013-01-01 10:00:00", "2013-01-01 10:30:00", 2.0, driver=None, vehicle=None),
        trip("2013-01-01 10:00:00", "2013-01-01 10:30:00", 3.0, driver="", vehicle=""),
        trip("2013-01-01 10:00:00", "2013-01-01 10:30:00", 4.0, driver=" ", vehicle=""),
    ]
    got = sorted(r["distance"] for r in cleaning.clean_trips(raw_frame(spark, rows)).collect())
    assert got == [2.0, 3.0, 4.0]


def test_year_follows_the_midpoint(spark):
    raw = raw_frame(spark, [trip("2013-12-31 23:50:00", "2014-01-01 00:20:00", 7.0)])
    got = drivers.driver_distance_by_year(cleaning.clean_trips(raw)).collect()
    assert [(r["year"], r["distance"]) for r in got] == [(2014, 7.0)]
    earn = earnings.vehicle_earnings(cleaning.clean_trips(raw), "year").collect()
    assert earn[0]["period"] == "2014"


def test_ties_go_to_smallest_id_and_earliest_period(spark):
    rows = [
        trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", 5.0, 10.0, 1.0, vehicle="B", driver="y"),
        trip("2013-01-01 11:00:00", "2013-01-01 11:10:00", 5.0, 10.0, 1.0, vehicle="A", driver="x"),
        trip("2013-01-01 12:00:00", "2013-01-01 12:10:00", 5.0, 10.0, 1.0, vehicle=None, driver=None),
    ]
    clean = cleaning.clean_trips(raw_frame(spark, rows))
    assert earnings.top_vehicle_per_day(clean).collect()[0]["vehicle"] == "A"
    assert drivers.driver_of_the_year(clean).collect()[0]["driver"] == "x"
    peaks = {r["comment"]: r["period"] for r in earnings.peak_periods(clean).collect()}
    assert peaks["MAX FARE"] == dt.datetime(2013, 1, 1, 10, 0)


def test_empty_input_gives_no_winners(spark):
    clean = cleaning.clean_trips(raw_frame(spark, []))
    assert earnings.peak_periods(clean).count() == 0
    assert earnings.top_vehicle_per_day(clean).count() == 0
    assert drivers.driver_of_the_year(clean).count() == 0
    q = cleaning.quality_report(raw_frame(spark, [])).collect()[0]
    assert tuple(q) == (0, 0, 0, 0, 0, 0)
    feed = spark.createDataFrame([], "seq bigint, driver string, dropoff_datetime_s string, trip_distance double")
    assert leaders.best_driver(leaders.dropoff_events(feed)).count() == 0


def test_busiest_and_latest_differ(spark):
    rows = [trip("2013-01-01 09:00:00", "2013-01-01 10:00:30") for _ in range(3)]
    rows += [trip("2013-01-01 09:00:00", f"2013-01-01 10:{m:02d}:10") for m in range(1, 21)]
    counts = traffic.traffic_per_minute(raw_frame(spark, rows))
    busiest = traffic.busiest(counts, 20).collect()
    latest = traffic.latest(counts, 20).collect()
    first = dt.datetime(2013, 1, 1, 10, 0)
    assert first in [r["period"] for r in busiest]
    assert first not in [r["period"] for r in latest]
    assert busiest[-1]["period"] == first and busiest[-1]["trips"] == 3
    # Equal counts list the later minute first.
    assert busiest[0]["period"] > busiest[1]["period"]


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, driver string, dropoff_datetime_s string, trip_distance double")


def test_trailing_windows_are_open_at_both_ends(spark):
    rows = [
        (1, "a", "2013-01-01 23:00:00", 1.0),   # T - 1 h: out of the 1 h window
        (2, "a", "2013-01-01 23:00:01", 2.0),   # T - 1 h + 1 s: in
        (3, "b", "2013-01-01 23:59:59", 4.0),   # T - 1 s: in
        (4, "c", "2013-01-02 00:00:00", 100.0),  # T: out
    ]
    got = leaders.trailing_leaders(leaders.dropoff_events(feed_rows(spark, rows)), "2013-01-02 00:00:00", (1,)).collect()
    assert [(r["driver"], r["distance"], r["trips"]) for r in got] == [("b", 4.0, 2)]


def test_trailing_leaders_count_negative_and_all_drivers(spark):
    rows = [(1, "a", "2013-01-01 23:30:00", 5.0), (2, "a", "2013-01-01 23:40:00", -3.0),
            (3, "b", "2013-01-01 23:45:00", 1.5), (4, "b", "2013-01-01 23:45:00", 1.5)]
    got = leaders.trailing_leaders(leaders.dropoff_events(feed_rows(spark, rows)), "2013-01-02 00:00:00", (1,)).collect()
    # a: 5 - 3 = 2; b: 1.5 + 1.5 = 3 (a redelivered row counts again).
    assert [(r["driver"], r["distance"], r["trips"]) for r in got] == [("b", 3.0, 4)]


def test_report_number_format(spark):
    df = spark.createDataFrame([(0.5,), (0.125,), (12345.678,), (2.675,)], "x double")
    assert [r[0] for r in df.select(format_hundredths(F.col("x"))).collect()] == [".50", ".12", "12345.68", "2.67"]


def test_results_do_not_depend_on_partitioning(spark, tables):
    from fleetpulse import jobs

    a = jobs.average_speeds(spark, tables).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.average_speeds(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert not any(math.isnan(r["mph"]) for r in a)


def test_results_do_not_depend_on_session_time_zone(spark, tables):
    from fleetpulse import jobs

    names = ["average_speeds", "traffic_per_hour", "top_vehicle_per_day", "leader_history"]
    before = {n: getattr(jobs, n)(spark, tables).collect() for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    for other in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", other)
        try:
            for n in names:
                assert sorted(map(tuple, getattr(jobs, n)(spark, tables).collect())) == sorted(map(tuple, before[n]))
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)


def test_optional_maximum_duration(spark):
    rows = [trip("2013-01-01 10:00:00", "2013-01-03 10:00:00"), trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", driver="e")]
    norm = cleaning.normalize_trips(raw_frame(spark, rows))
    assert cleaning.valid_trips(norm).count() == 2
    assert [r["driver"] for r in cleaning.valid_trips(norm, max_duration_s=86400).collect()] == ["e"]
