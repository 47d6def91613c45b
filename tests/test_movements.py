"""Shifts, waits, last known places, medians and report corrections, on rows made up for these tests."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
import re
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import cleaning, fleet, flow, movements, sharing
from fleetpulse.operators.medians import exact_medians
from fleetpulse.plans import corrections, merge
from trip_rows import raw_frame, trip


def day_trip(day, start, end, *measures, **extra):
    return trip(f"2013-01-{day:02d} {start}:00", f"2013-01-{day:02d} {end}:00", *measures, **extra)


@pytest.mark.parametrize("width", [0.5, 7, 1000])
def test_medians_of_any_width_equal_sorting(spark, width):
    rng = random.Random(1)
    groups = {k: [rng.choice([0.0, 2.5, rng.uniform(0, 50)]) for _ in range(k)] for k in range(1, 25)}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k int, v double")
    got = {r.k: r.v for r in exact_medians(rows, ["k"], "v", width).collect()}
    assert got == {k: pytest.approx(statistics.median(vs)) for k, vs in groups.items()}


def test_medians_come_with_counts_and_widths_may_differ_by_key(spark):
    rows = spark.createDataFrame([(k, float(v)) for k in (1, 2) for v in (3, 3, 3, 8, 20, 90)[k - 1:]], "k int, v double")
    got = exact_medians(rows, ["k"], "v", F.when(F.col("k") == 1, 0.5).otherwise(60)).collect()
    assert sorted((r.k, r.v, r["values"]) for r in got) == [(1, 5.5, 6), (2, 8.0, 5)]


def test_shifts_end_after_exactly_six_hours(spark):
    rows = [
        day_trip(1, "08:00", "09:00", driver="a"), day_trip(1, "15:00", "15:30", driver="a"),  # six hours later: a new shift
        day_trip(1, "08:00", "09:00", driver="b"), day_trip(1, "14:59", "15:30", driver="b"),
        trip("2013-01-01 23:00:00", "2013-01-03 10:00:00", driver="c"), day_trip(2, "01:00", "01:10", driver="c"),  # spans the other
        day_trip(3, "15:59", "16:10", driver="c"),
        day_trip(1, "08:00", "09:00", driver=None),
    ]
    shifts = movements.driver_shifts(cleaning.clean_trips(raw_frame(spark, rows))).collect()
    assert sorted((r.driver, r.trips, r.duty_s) for r in shifts) == [
        ("a", 1, 1800), ("a", 1, 3600), ("b", 2, 27000), ("c", 3, 41 * 3600 + 600)
    ]


def test_a_wait_begins_when_no_trip_of_the_vehicle_runs(spark):
    rows = [
        day_trip(1, "10:00", "10:30", driver="a"), day_trip(1, "10:20", "10:50", driver="b"),  # 10:30 is inside this trip
        day_trip(1, "10:50", "11:00", driver="c"),  # no time to wait
        day_trip(3, "12:00", "12:10", driver="d"), day_trip(3, "12:00", "12:20", driver="e"),
    ]
    typed = cleaning.clean_trips_with(raw_frame(spark, rows), fleet.COORDINATES)
    found = movements.waits(typed).withColumn("from", F.timestamp_seconds("start")).collect()
    assert sorted(r.end - r.start for r in found) == [0, 49 * 3600]


def test_waits_equal_looking_at_all_trips_of_the_vehicle(spark):
    # Made-up trips: some last for days, some lack an id or a place, and some rows come twice.
    rng = random.Random(5)
    midnight = dt.datetime(2013, 1, 1)
    raw = []
    for _ in range(250):
        start = rng.randrange(6 * 1440)
        times = [str(midnight + dt.timedelta(minutes=m)) for m in (start, start + rng.choices([5, 10, 30, 2000], [20, 20, 20, 1])[0])]
        lon = {f"{end}_longitude": rng.choice([None, 0.0, -73.985, -73.995, -74.005]) for end in ("pickup", "dropoff")}
        raw.append(trip(*times, vehicle=rng.choice([None, "V", "W", "X", "Y"]), driver=rng.choice([None, "a", "b"]), **lon,
                        pickup_latitude=40.755, dropoff_latitude=40.755))
    typed = cleaning.clean_trips_with(raw_frame(spark, raw + raw[:50]), fleet.COORDINATES)
    got = {(r.lon, r.hour): (r.waits, r.wait_s, r.empty_miles) for r in movements.waits_after_dropoff(typed).collect()}

    trips = [r for r in typed.collect() if r.vehicle is not None]

    def by_name(r):
        return r.driver is None, r.driver or ""

    found = collections.defaultdict(list)
    for vehicle, end in {(r.vehicle, r.dropoff_ts) for r in trips}:
        own = [r for r in trips if r.vehicle == vehicle]
        later = [r for r in own if r.pickup_ts >= end]
        if later and not any(r.pickup_ts < end < r.dropoff_ts for r in own):
            last = min((r for r in own if r.dropoff_ts == end), key=by_name)
            following = min(later, key=lambda r: (r.pickup_ts, r.dropoff_ts, by_name(r)))
            a, b = last.dropoff_longitude, following.pickup_longitude
            if a and b:
                miles = 2 * 3_959 * math.asin(math.cos(math.radians(40.755)) * abs(math.sin(math.radians(b - a) / 2)))
                found[math.floor(a * 100), end.hour].append(((following.pickup_ts - end).total_seconds(), miles))
    assert len(found) > 10
    assert got == {k: (len(v), *[pytest.approx(statistics.median(m), abs=1e-9) for m in zip(*v)]) for k, v in found.items()}


def test_waits_are_worked_out_once_for_all_columns(spark):
    place = dict.fromkeys(fleet.COORDINATES, 40.5)
    rows = [day_trip(day, f"{h:02d}:00", f"{h:02d}:20", **place) for day in range(1, 5) for h in range(8, 20)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = movements.waits_after_dropoff(cleaning.clean_trips_with(raw_frame(spark, rows), fleet.COORDINATES))
        assert sum(r.waits for r in report.collect()) == len(rows) - 1
        plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"SortMergeJoin [^\n]*\[vehicle#\d+, day#", plan)) == 1
    # The trips go to their vehicle's days once, and so does what each day needs to know of those before.
    assert len(re.findall(r"- Exchange hashpartitioning\(vehicle#\d+, day#", plan)) == 2


def test_no_trips_give_empty_reports(spark):
    none = cleaning.clean_trips_with(raw_frame(spark, []), fleet.COORDINATES)
    assert movements.driver_shifts(none).count() == movements.waits_after_dropoff(none).count() == 0
    events = spark.createDataFrame([(1, "V", None), (2, None, None)], "seq long, vehicle string, at string").select(
        "seq", "vehicle", F.to_timestamp_ntz(F.lit("2013-01-01 00:00:00")).alias("dropoff_ts")
    )
    assert sorted((r.seq, r.last_ts, r.age_s) for r in movements.last_known_places(events, none).collect()) == [(1, None, None), (2, None, None)]


def test_corrections_turn_the_old_reports_into_the_new(spark):
    old = [day_trip(1, "10:00", "10:20", driver="a", vehicle="V"), day_trip(2, "11:00", "11:20", driver="b", vehicle="W")]
    new = [day_trip(1, "10:05", "10:20", 9.0, 99.0, driver="a", vehicle="V"), day_trip(3, "09:00", "09:20", driver="c", vehicle="X")]
    published = cleaning.clean_trips(raw_frame(spark, old))
    merged = merge.merge_clean_trips(published, raw_frame(spark, new))
    before, after = (
        {(r.report, r.item): (r.winner, r.value) for r in corrections.report_rows(t).collect()} for t in (published, merged)
    )
    changed = corrections.report_corrections(published, merged).collect()
    assert changed and all((r.old_winner, r.old_value) == before.get((r.report, r.item), (None, None)) for r in changed)
    before.update({(r.report, r.item): (r.new_winner, r.new_value) for r in changed})
    assert {k: v for k, v in before.items() if v != (None, None)} == after
    again = merge.merge_clean_trips(merged, raw_frame(spark, new))
    assert corrections.report_corrections(merged, again).count() == 0


def test_importance_solves_the_flow_equation(spark):
    rng = random.Random(4)
    # Area 9 is only ever reached, area 8 only ever left.
    flows = {(u, v): rng.randint(1, 9) for u in range(9) for v in [*range(8), 9] if rng.random() < 0.4} | {(8, 0): 2, (0, 9): 5}
    rows = spark.createDataFrame([(u, 0, v, 0, n) for (u, v), n in flows.items()], "from_lon int, from_lat int, to_lon int, to_lat int, trips long")
    moves = np.full((10, 10), 0.1)
    for u in range(10):
        leaving = sum(n for (a, _), n in flows.items() if a == u)
        if leaving:
            moves[u] = [flows.get((u, v), 0) / leaving for v in range(10)]
    want = np.linalg.solve(np.eye(10) - 0.85 * moves.T, np.full(10, 0.015))
    got = {r.lon: r for r in flow.area_importance(rows).collect()}
    assert [got[v].importance for v in range(10)] == [pytest.approx(x, rel=1e-4) for x in want]
    assert (got[9].trips_from, got[8].trips_to) == (0, 0)
    assert flow.area_importance(rows.limit(0)).count() == 0


def test_shareable_trips_meet_across_boxes(spark):
    # Pickups on both sides of the date line, half a mile and five minutes apart; a third trip ends too far away.
    rows = [
        ("d1", "v1", 0, 600, 179.996, 10.0, 179.0, 10.5),
        ("d2", "v2", 300, 900, -179.997, 10.0, 179.0, 10.51),
        (None, "v3", 300, 960, -179.997, 10.0, 179.0, 10.53),
        ("d4", "v1", 10, 700, 179.996, 10.0, 179.0, 10.5),
        ("d5", "v5", 301, 900, 179.996, 10.0, 179.0, 10.5),
        ("d6", "v6", 0, 600, None, 10.0, 179.0, 10.5),
    ]
    trips = spark.createDataFrame(
        rows, "driver string, vehicle string, p long, d long, pickup_longitude double, pickup_latitude double, "
        "dropoff_longitude double, dropoff_latitude double"
    ).selectExpr("*", "timestamp_ntz'2013-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, p) as pickup_ts",
                 "timestamp_ntz'2013-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, d) as dropoff_ts")
    got = {r.driver: r.partners for r in sharing.shareable_trips(trips).collect()}
    assert got == {"d1": 1, "d2": 3, "d4": 2, "d5": 2}


def test_shareable_trips_equal_comparing_all_pairs(spark):
    # Made-up trips all over the Earth, many of them near a pole or the date line.
    rng = random.Random(3)
    places = [(rng.uniform(-180, 180), rng.choice([-1, 1]) * rng.uniform(80, 90)) for _ in range(150)]
    places += [(rng.choice([-1, 1]) * rng.uniform(170, 180), rng.uniform(-80, 80)) for _ in range(250)]
    places += [(rng.uniform(-30, 30), rng.uniform(-30, 30)) for _ in range(200)]
    rows = [(f"d{i}", f"v{i % 50}", rng.randrange(5000), *place, *place) for i, place in enumerate(places)]
    pickup = "timestamp_ntz'2013-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, t)"
    trips = spark.createDataFrame(
        rows, "driver string, vehicle string, t long, pickup_longitude double, pickup_latitude double, "
        "dropoff_longitude double, dropoff_latitude double"
    ).selectExpr("*", f"{pickup} as pickup_ts", f"{pickup} as dropoff_ts").drop("t")

    def miles(a, b):
        (lon1, lat1), (lon2, lat2) = [map(math.radians, row[3:5]) for row in (a, b)]
        chord = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 3_959 * math.asin(math.sqrt(min(1, chord)))

    for apart_s, apart_miles in ((900, 300.0), (300, 1500.0)):
        want = {a[0]: sum(a[1] != b[1] and abs(a[2] - b[2]) <= apart_s and miles(a, b) <= apart_miles for b in rows) for a in rows}
        got = {r.driver: r.partners for r in sharing.shareable_trips(trips, apart_s, apart_miles).collect()}
        assert got == {driver: n for driver, n in want.items() if n}
        assert len(got) > 100


def test_shareable_trips_are_copied_to_few_boxes(spark):
    trips = spark.range(20_000).selectExpr("id % 86400 * 37 as t", "-74 + rand(1) / 2 as lon", "40.5 + rand(2) / 2 as lat")
    assert sharing.in_reach(trips, 300, 1.0, "lon", "lat").count() < 4 * 20_000
