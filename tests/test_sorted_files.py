"""Raw trips written in drop-off order as numbered files, on rows made up for these tests."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from trip_rows import raw_frame, trip

from fleetpulse import jobs
from fleetpulse.schema import RAW_NAMES
from fleetpulse.sources import trip_files

TIMES = ["2013-01-02 00:00:00", None, "2013-01-01 10:00:00", "bad", "2013-01-03 09:00:00", "2013-01-01 10:00:00"]


@pytest.mark.parametrize("copies", [1, 40])
def test_files_are_full_and_in_order(spark, scratch_dir, copies):
    rows = [trip("2013-01-01 00:00:00", t, vehicle=f"v{i}") for i, t in enumerate(TIMES)] * copies
    raw = raw_frame(spark, rows).repartition(3)
    got = trip_files.write_sorted_trips(raw, f"{scratch_dir}/sorted", 7).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    assert [r.file_no for r in got] == [i // 7 for i in range(len(rows))]
    times = [r.dropoff_ts for r in got]
    known = [t for t in times if t]
    assert known == sorted(known) and times[len(known):] == [None] * 2 * copies
    assert Counter(tuple(r[c] for c in RAW_NAMES) for r in got) == Counter(map(tuple, raw.collect()))
    for number in range((len(rows) + 6) // 7):
        [file] = glob.glob(f"{scratch_dir}/sorted/file_no={number}/*.csv")
        with open(file) as lines:
            assert [line.split(",")[0] for line in lines] == [r.vehicle for r in got if r.file_no == number]


def test_empty_table(spark, scratch_dir):
    assert trip_files.write_sorted_trips(raw_frame(spark, []), f"{scratch_dir}/sorted").count() == 0


def test_whole_table(spark, tables):
    got = jobs.sorted_trip_files(spark, tables)
    assert got.selectExpr("count(*) = max(position) and count(distinct position) = count(*)").first()[0]
    assert got.select(*RAW_NAMES).exceptAll(jobs._raw(spark, tables)).isEmpty()
