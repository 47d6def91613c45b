"""Fleet use and odd inputs, on rows made up for these tests."""

from __future__ import annotations


import pytest

from fleetpulse.operators import cleaning, drivers, fleet, leaders, speeds
from fleetpulse.plans import batch_reports
from fleetpulse.schema import RAW_NAMES
from fleetpulse.sources import csv_lines, trip_files
from trip_rows import raw_frame, trip


def clean(spark, rows):
    return cleaning.clean_trips(raw_frame(spark, rows))


def day_trip(start, end, **extra):
    return trip(f"2013-01-01 {start}:00", end if len(end) > 5 else f"2013-01-01 {end}:00", **extra)


def test_busy_time_counts_shared_seconds_once(spark):
    trips = clean(spark, [day_trip("10:00", "10:20"), day_trip("10:10", "10:30"), day_trip("23:50", "2013-01-02 00:05:00"),
                          day_trip("11:00", "11:10", vehicle=None)])
    got = {(r.day.isoformat(), r.vehicle): r.busy_s for r in fleet.vehicle_busy_time(trips).collect()}
    assert got == {("2013-01-01", "V"): 2400, ("2013-01-02", "V"): 300}


def test_overlapping_trips_across_days(spark):
    trips = clean(spark, [day_trip("10:00", "10:20"), day_trip("10:10", "10:30"), day_trip("10:20", "10:40"),
                          day_trip("09:00", "2013-01-03 09:00:00", vehicle="W"),
                          trip("2013-01-02 12:00:00", "2013-01-02 12:10:00", vehicle="W"), day_trip("05:00", "05:10")])
    got = {(r.vehicle, r.pickup_ts.strftime("%d %H:%M")): r.overlaps for r in fleet.overlapping_trips(trips).collect()}
    assert got == {("V", "01 10:00"): 1, ("V", "01 10:10"): 2, ("V", "01 10:20"): 1, ("W", "01 09:00"): 1, ("W", "02 12:00"): 1}


def test_areas_use_the_decimal_that_was_written(spark):
    place = dict(pickup_longitude=-73.95, pickup_latitude=40.29, dropoff_longitude=-73.951, dropoff_latitude=40.7)
    rows = [day_trip("10:00", "10:20", **place), day_trip("10:00", "10:20", **place),
            day_trip("11:00", "11:20", **dict(place, pickup_latitude=0.0))]
    typed = cleaning.normalize_trips(raw_frame(spark, rows), keep=fleet.COORDINATES)
    got = [tuple(r) for r in fleet.trips_between_areas(typed.where(cleaning.is_valid_trip())).collect()]
    assert got == [(-7395, 4029, -7396, 4070, 1)]


def test_live_and_batch_side_by_side(spark):
    feed = spark.createDataFrame([(1, "D", "2013-01-01 10:20:00", 0.1), (2, "D", "2013-01-01 10:30:00", 0.2)],
                                 "seq long, driver string, dropoff_datetime_s string, trip_distance double")
    trips = clean(spark, [day_trip("10:00", "10:20", distance=0.5), day_trip("10:00", "10:25", driver=None),
                          trip("2013-01-02 10:00:00", "2013-01-02 10:10:00")])
    got = {r.driver: tuple(r)[2:] for r in fleet.live_batch_reconciliation(leaders.dropoff_events(feed), trips).collect()}
    assert got == {"D": (2, 1, 0.3, 0.5, -0.2), None: (0, 1, 0.0, 1.0, -1.0)}


def test_large_csv_files_are_split_and_texts_survive_export(spark, scratch_dir):
    raw_frame(spark, [day_trip("10:00", "10:20")] * 3000).coalesce(1).write.csv(f"{scratch_dir}/plain")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        assert trip_files.read_trips(spark, f"{scratch_dir}/plain").rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    texts = ["a\rb", "a\nb", "a\r\nb", 'say "x", y']
    raw = raw_frame(spark, [day_trip("10:00", "10:20", payment_type=t) for t in texts])
    back = trip_files.export_trips_gzip(spark, raw, f"{scratch_dir}/gzip")
    assert sorted(r.payment_type for r in back.collect()) == sorted(texts)


def test_quotes_inside_fields_and_exact_number_shapes(spark):
    values = ["V", "D", "2013-01-01 10:00:00", "2013-01-01 10:20:00", "1200", "1.5", "0", "0", "0", "0", 'say "hi" x',
              "10.00\r", "1", "1", "1", "1", "1"]
    lines = spark.createDataFrame([("f", 1, ",".join(values))], "file_name string, line_no long, line string")
    row = csv_lines.load_trip_csv(lines).first()
    assert (row.payment_type, row.fare_amount, row.trip_distance) == ('say "hi" x', None, 1.5)
    parsed = csv_lines.parsed_lines(lines).first()
    assert parsed.kind == "row" and [parsed[c] for c in RAW_NAMES] == [row[c] for c in RAW_NAMES]


def test_time_with_a_line_break_is_not_a_time(spark):
    typed = cleaning.normalize_trips(raw_frame(spark, [trip("2013-01-01 10:00:00\n", "2013-01-01 10:20:00")])).first()
    assert not typed.parse_ok


def test_huge_distance_does_not_stop_the_report(spark):
    trips = clean(spark, [day_trip("10:00", "10:20", distance=1e19), day_trip("11:00", "11:20", distance=0.1),
                          day_trip("12:00", "12:20", distance=0.2, driver="E"), day_trip("13:00", "13:20", distance=0.1, driver="E")])
    got = {r.driver: r.distance for r in drivers.driver_distance_by_year(trips).collect()}
    assert got == {"D": 1e19, "E": 0.3}


def test_reports_count_rows_not_lines(spark, scratch_dir):
    raw = raw_frame(spark, [day_trip("10:00", "10:20", vehicle="V\nW")])
    status = {r.report: r.rows for r in batch_reports.run_batch_reports(spark, raw, scratch_dir).collect()}
    assert set(status.values()) <= {1, 2} and sorted(status.values()).count(2) == 1  # two peaks, one row elsewhere


def test_first_broken_rule_is_the_reason(spark):
    rows = [trip("n/a", "2013-01-01 10:20:00"), day_trip("10:20", "10:00"), day_trip("10:00", "10:20", distance=0.0),
            day_trip("10:00", "10:20", fare=-1.0), day_trip("10:00", "10:20", tip=float("nan")), day_trip("10:00", "10:20")]
    reasons = [r.reason for r in cleaning.quarantine_invalid_trips(raw_frame(spark, rows)).collect()]
    assert len(reasons) == 5 == len(set(reasons))
    assert reasons[0] == "bad_time"


def test_one_absurd_distance_does_not_stop_the_speed_report(spark):
    ordinary = [day_trip("10:00", "10:20", distance=2.0), day_trip("11:00", "11:20", distance=3.0, driver="E")]
    want = {r.period: r.mph for r in speeds.average_speeds(clean(spark, ordinary)).collect()}
    absurd = day_trip("12:00", "12:20", distance=1e23)
    got = {r.period: r.mph for r in speeds.average_speeds(clean(spark, [*ordinary, absurd])).collect()}
    far = set(got) - set(want)
    assert {p: got[p] for p in want} == want and [got[p] for p in far] == [pytest.approx(3e23)]


def test_rows_without_a_value_add_no_weight(spark):
    rows = spark.createDataFrame([("k", 10.0, 1.0), ("k", None, 3.0), ("k", 7.0, None), ("n", None, 2.0)], "k string, v double, w double")
    assert {r.k: r["mean"] for r in speeds.weighted_mean(rows, ["k"], "v", "w").collect()} == {"k": 10.0, "n": None}
