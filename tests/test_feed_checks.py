"""Late messages and redeliveries on small made-up feeds."""

from __future__ import annotations

import datetime as dt

from fleetpulse.operators import feed
from fleetpulse.schema import FEED_SCHEMA

BASE = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)


def frame(spark, rows):
    return spark.createDataFrame(
        [(seq, BASE + dt.timedelta(seconds=arrive), driver, vehicle, drop, dist)
         for seq, arrive, driver, vehicle, drop, dist in rows],
        FEED_SCHEMA,
    )


def test_redeliveries_match_null_and_nan_payloads(spark):
    nan = float("nan")
    rows = [
        (1, 10, "a", "v", "2013-01-01 10:00:00", 1.5),
        (2, 20, "a", "v", "2013-01-01 10:00:00", 1.5),
        (3, 5, "a", "v", "2013-01-01 10:00:00", 1.5),
        (4, 30, None, None, None, nan),
        (5, 31, None, None, None, nan),
        (6, 31, "a", "v ", "2013-01-01 10:00:00", 1.5),
        (7, 40, "b", "v", "2013-01-01 11:00:00", None),
        (8, 40, "b", "v", "2013-01-01 11:00:00", None),
    ]
    got = sorted(tuple(r) for r in feed.feed_redeliveries(frame(spark, rows)).collect())
    # seq 3 arrived first; seq 7 and 8 arrive together, so seq breaks the tie.
    assert got == [(1, 3), (2, 3), (5, 4), (8, 7)]


def test_late_rows_follow_arrival_order(spark):
    rows = [
        (1, 0, "a", "v", "2013-01-01 10:00:00", 1.0),
        (2, 60, "a", "v", "2013-01-01 14:00:00", 1.0),
        (3, 120, "a", "v", "2013-01-01 12:00:00", 1.0),   # exactly 2 h behind: not late
        (4, 180, "a", "v", "2013-01-01 11:59:59", 1.0),   # 2 h 1 s behind: late
        (5, 7200, "a", "v", "2013-01-01 09:00:00", 1.0),  # an hour later, still behind 14:00
        (6, 240, None, "v", "2013-01-01 01:00:00", 1.0),  # no driver: not an event
    ]
    got = sorted((r["seq"], r["behind_s"]) for r in feed.late_feed_rows(frame(spark, rows), 7200, 3600).collect())
    assert got == [(4, 7201), (5, 18000)]
