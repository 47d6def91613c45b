"""The trailing-leader history: its binary-tree split of tick ranges, and who leads at each tick."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from fleetpulse.operators import leaders
from fleetpulse.operators.leaders import dyadic_blocks


def test_blocks_partition_every_range(spark):
    rng = random.Random(7)
    ranges = [(a, b) for a in range(0, 20) for b in range(a, 21)]
    ranges += [(a, a + rng.randrange(0, 4400)) for a in (rng.randrange(0, 4321) for _ in range(200))]
    ranges = sorted({(a, min(b, 4320)) for a, b in ranges})
    df = spark.createDataFrame(ranges, "a bigint, b bigint")
    blocks = df.select("a", "b", F.explode(dyadic_blocks(F.col("a"), F.col("b"), 13)).alias("blk")).collect()
    covered: dict[tuple[int, int], list[int]] = {r: [] for r in ranges}
    per_level: dict[tuple[int, int], dict[int, int]] = {r: {} for r in ranges}
    for row in blocks:
        level, block = row["blk"]["level"], row["blk"]["block"]
        covered[(row["a"], row["b"])].extend(range(block << level, (block + 1) << level))
        counts = per_level[(row["a"], row["b"])]
        counts[level] = counts.get(level, 0) + 1
    for (a, b), ticks in covered.items():
        assert sorted(ticks) == list(range(a, b + 1))
        assert all(n <= 2 for n in per_level[(a, b)].values())


def test_only_spans_that_can_lead_are_asked_for_their_driver(spark):
    # One hundred drivers all day long; another leads them at a single tick.
    rows = [(24, f"d{i}", i, 0, 999) for i in range(100)] + [(24, "once", 200, 500, 500)]
    spans = spark.createDataFrame(rows, "hours int, driver string, distance long, first long, last long")
    greatest = spark.createDataFrame([(24, t, 200 if t == 500 else 99) for t in range(1000)], "hours int, tick_index long, distance long")
    able = leaders._able_to_lead(spans, greatest).select("driver", "first", "last").collect()
    assert {r.driver for r in able} == {"d99", "once"}
    assert sorted(t for r in able if r.driver == "d99" for t in range(r.first, r.last + 1)) == list(range(1000))


def test_ties_and_negative_distances_lead_as_in_a_single_window(spark):
    # Made-up events: whole distances, so that drivers tie, some of them below zero.
    rng = random.Random(2)
    rows = [(rng.choice("abcdefgh"), rng.randrange(7200), rng.randint(-3, 3)) for _ in range(300)]
    events = spark.createDataFrame(rows, "driver string, t long, d long").withColumn("d", F.col("d").cast("decimal(37,10)"))
    got = {(r.as_of, r.hours): (r.driver, r.distance, r.trips) for r in leaders.leaders_on_grid(events, 0, 12000, 60, (2, 1)).collect()}
    want = {}
    for tick, hours in itertools.product(range(0, 12001, 60), (2, 1)):
        inside = [(driver, d) for driver, t, d in rows if tick - hours * 3600 < t < tick]
        totals = collections.Counter()
        for driver, d in inside:
            totals[driver] += d
        if totals:
            driver = min(totals, key=lambda name: (-totals[name], name))
            want[dt.datetime(1970, 1, 1) + dt.timedelta(seconds=tick), hours] = (driver, totals[driver], len(inside))
    assert got == want
