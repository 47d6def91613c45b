"""Multi-step jobs and the laws that tie the reports together."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from trip_rows import raw_frame, trip
from fleetpulse import jobs
from fleetpulse.operators import cleaning, leaders, speeds, traffic
from fleetpulse.plans import batch_reports, merge, requests, traffic_statistics
from fleetpulse.sources import csv_lines


def test_resolve_arguments():
    assert requests.resolve_arguments(["all"]) == requests.ALL_REPORTS
    assert requests.resolve_arguments(["topVehicleEarnings", "AverageSpeeds", "AVERAGESPEEDS"]) == [
        "AverageSpeeds", "TopVehicleEarnings_PerDay", "TopVehicleEarnings_PerMonth", "TopVehicleEarnings_PerYear"
    ]
    assert requests.resolve_arguments([" AverageSpeeds", None, "", "BestDriver", "ÀverageSpeeds"]) == []
    assert requests.resolve_arguments(None) == []


def test_resolve_report_requests(spark):
    # Made-up argument lists in the shape the job receives them.
    df = spark.createDataFrame(
        [(1, ["ALL", "hdfs"]), (2, None), (3, []), (4, [None, "driveroftheyear", "DriverOfTheYear"]), (5, ["x"])],
        "request_id bigint, args array<string>",
    )
    got = sorted((r["request_id"], r["report"], r["hdfs"]) for r in requests.resolve_report_requests(df).collect())
    assert [g for g in got if g[0] == 1] == sorted((1, r, True) for r in requests.ALL_REPORTS)
    assert [g for g in got if g[0] != 1] == [(4, "DriverOfTheYear", False)]


def test_run_batch_reports_writes_each_report(spark, scratch_dir):
    rows = [
        trip("2013-01-01 00:15:00", "2013-01-01 01:15:00", 10.0, 8.0, 1.0, driver="a", vehicle="v1"),
        trip("2013-01-01 00:45:00", "2013-01-01 01:45:00", 20.0, 9.5, 0.5, driver="b", vehicle="v2"),
    ]
    status = batch_reports.run_batch_reports(spark, raw_frame(spark, rows), f"{scratch_dir}/run").collect()
    assert {r["report"]: (r["rows"], r["status"]) for r in status} == {
        "AverageSpeeds": (4, "ok"),
        "MaxFareAndMaxTipPeriods": (2, "ok"),
        "DriverOfTheYear": (1, "ok"),
        "TopVehicleEarnings_PerDay": (1, "ok"),
        "TopVehicleEarnings_PerMonth": (1, "ok"),
        "TopVehicleEarnings_PerYear": (1, "ok"),
    }
    with open(f"{scratch_dir}/run/AverageSpeeds") as fh:
        assert fh.read().splitlines()[0] == "2013-01-01 00:00,10.00"
    with open(f"{scratch_dir}/run/DriverOfTheYear") as fh:
        assert fh.read().splitlines() == ["20.00,b,2013"]
    with open(f"{scratch_dir}/run/MaxFareAndMaxTipPeriods") as fh:
        assert fh.read().splitlines() == ["MAX FARE,2013-01-01 01:00,9.50", "MAX TIP,2013-01-01 00:30,1.00"]
    with open(f"{scratch_dir}/run/TopVehicleEarnings_PerYear") as fh:
        assert fh.read().splitlines() == ["10.00,2013,v2"]
    assert os.path.isdir(f"{scratch_dir}/run/quality_report")


def test_traffic_statistics_files(spark, scratch_dir):
    rows = [trip("2013-01-01 09:00:00", f"2013-01-01 10:{m:02d}:00") for m in range(3)] * 2
    out = traffic_statistics.traffic_statistics(spark, raw_frame(spark, rows), f"{scratch_dir}/stats")
    assert out.count() == 5
    names = sorted(os.path.basename(p) for p in glob.glob(f"{scratch_dir}/stats/*"))
    assert names == ["busiestDays.csv", "busiestHours.csv", "busiestMinutes.csv"]
    with open(f"{scratch_dir}/stats/busiestMinutes.csv") as fh:
        assert fh.read().splitlines() == ["2013-01-01 10:02,2.0", "2013-01-01 10:01,2.0", "2013-01-01 10:00,2.0"]
    with open(f"{scratch_dir}/stats/busiestDays.csv") as fh:
        assert fh.read().splitlines() == ["2013-01-01 00:00,6.0"]


def test_merge_equals_cleaning_the_union(spark, tables):
    raw = spark.read.parquet(f"{tables}/trip_records.parquet")
    lines = spark.read.parquet(f"{tables}/trip_csv_lines.parquet")
    delivery = csv_lines.load_trip_csv(lines).drop("file_name", "line_no")
    merged = merge.merge_clean_trips(cleaning.clean_trips(raw), delivery)
    expected = cleaning.clean_trips(raw.unionByName(delivery))
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    again = merge.merge_clean_trips(merged, delivery)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_cleaning_and_traffic_laws(spark, tables):
    raw = spark.read.parquet(f"{tables}/trip_records.parquet")
    q = cleaning.quality_report(raw).collect()[0]
    assert q["raw"] == q["valid"] + q["invalid"]
    assert q["exceptions"] <= q["invalid"]
    assert q["clean"] == q["valid"] - q["duplicates"]
    dups = cleaning.duplicate_keys(raw).agg(F.sum(F.col("valid_rows") - 1)).collect()[0][0]
    assert dups == q["duplicates"]
    assert cleaning.quarantine_invalid_trips(raw).count() == q["invalid"]

    clean = cleaning.clean_trips(raw)
    assert cleaning.dedupe_trips(clean.drop("period").withColumn("parse_ok", F.lit(True))).count() == clean.count()
    split = speeds.split_by_period(clean).groupBy("driver", "vehicle", "dropoff_ts").agg(F.sum("seconds").alias("s"))
    mismatched = split.join(clean, [split[c].eqNullSafe(clean[c]) for c in ("driver", "vehicle", "dropoff_ts")]).where(
        F.col("s") != F.col("duration_s")
    )
    assert mismatched.count() == 0

    totals = {g: r for g, r in (
        (r["grain"], r["t"]) for r in traffic.traffic_rollup(raw).groupBy("grain").agg(F.sum("trips").alias("t")).collect()
    )}
    assert totals["minute"] == totals["hour"] == totals["day"]


def test_history_agrees_with_single_moment(spark, tables):
    events = jobs._events(spark, tables)
    history = leaders.leader_history(events, "2013-01-02 00:00:00", "2013-01-02 06:00:00", 20)
    for moment in ("2013-01-02 00:00:00", "2013-01-02 03:17:40", "2013-01-02 06:00:00"):
        single = leaders.trailing_leaders(events, moment)
        at = history.where(F.col("as_of") == F.lit(moment).cast("timestamp_ntz"))
        assert sorted(map(tuple, at.collect())) == sorted(map(tuple, single.collect()))


def test_command_line_reports(spark, scratch_dir):
    from fleetpulse.__main__ import main
    from fleetpulse.sources.trip_files import export_trips

    rows = [trip("2013-01-01 00:15:00", "2013-01-01 01:15:00", 10.0, 8.0, 1.0)]
    export_trips(raw_frame(spark, rows), f"{scratch_dir}/trips", "none")
    assert main(["reports", f"{scratch_dir}/trips", f"{scratch_dir}/out", "averagespeeds"]) == 0
    with open(f"{scratch_dir}/out/AverageSpeeds") as fh:
        assert fh.read().splitlines() == ["2013-01-01 00:00,10.00", "2013-01-01 00:30,10.00", "2013-01-01 01:00,10.00"]


def test_trip_sql(spark):
    from fleetpulse.sources.trip_files import trip_sql

    raw = raw_frame(spark, [trip("2013-01-01 10:00:00", "2013-01-01 10:10:00", 2.5)])
    assert trip_sql(raw, "SELECT sum(trip_distance) AS d FROM trip").collect()[0]["d"] == 2.5


def test_a_failing_report_does_not_stop_the_others(spark, scratch_dir, monkeypatch):
    def broken(trips, path):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setitem(batch_reports.REPORT_WRITERS, "DriverOfTheYear", broken)
    rows = [trip("2013-01-01 00:15:00", "2013-01-01 01:15:00", 10.0, 8.0, 1.0)]
    status = {r["report"]: r["status"] for r in
              batch_reports.run_batch_reports(spark, raw_frame(spark, rows), f"{scratch_dir}/run").collect()}
    assert status.pop("DriverOfTheYear") == "failed"
    assert set(status.values()) == {"ok"} and len(status) == 5


def test_command_line_count_and_statistics(spark, scratch_dir, capsys):
    from fleetpulse.__main__ import main
    from fleetpulse.sources.trip_files import export_trips

    rows = [trip("2013-01-01 09:00:00", f"2013-01-01 10:0{m}:00") for m in range(3)]
    export_trips(raw_frame(spark, rows), f"{scratch_dir}/trips", "none")
    assert main(["count", f"{scratch_dir}/trips"]) == 0
    assert capsys.readouterr().out.strip().splitlines()[-1] == "3"
    assert main(["statistics", f"{scratch_dir}/trips", f"{scratch_dir}/stats"]) == 0
    with open(f"{scratch_dir}/stats/busiestHours.csv") as fh:
        assert fh.read().splitlines() == ["2013-01-01 10:00,3.0"]


def test_merge_order_does_not_matter(spark, tables):
    raw = spark.read.parquet(f"{tables}/trip_records.parquet")
    lines = spark.read.parquet(f"{tables}/trip_csv_lines.parquet")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    first = lines.where(F.col("file_name") == files[0])
    rest = lines.where(F.col("file_name") != files[0])
    base = cleaning.clean_trips(raw)
    ab = merge.incremental_trip_merge(merge.incremental_trip_merge(base, first), rest)
    ba = merge.incremental_trip_merge(merge.incremental_trip_merge(base, rest), first)
    assert ab.exceptAll(ba).count() == 0 and ba.exceptAll(ab).count() == 0
