"""Streams over trip files and the drop-off feed: equal to the batch jobs, across restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from trip_rows import raw_frame, trip
from fleetpulse.operators import cleaning, earnings, leaders, speeds, traffic
from fleetpulse.schema import FEED_SCHEMA
from fleetpulse.streaming import feed_stream, trip_stream


def _rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def trip_batches():
    first = [
        trip("2013-01-01 10:00:00", "2013-01-01 10:40:00", 2.0, 10.0, 1.0, driver="a"),
        trip("2013-01-01 11:00:00", "2013-01-01 11:20:00", 3.0, 12.0, 0.0, driver="b"),
        trip("bad", "2013-01-01 11:20:00", 3.0, 12.0, 0.0, driver="c"),
        trip("2013-01-01 11:00:00", "2013-01-01 11:20:00", 3.0, 12.0, 0.0, driver="b"),
    ]
    second = [
        # Arrives later and beats the first batch's survivor of key a (longer
        # trip from an earlier pickup, so it moves to other half hours).
        trip("2013-01-01 09:10:00", "2013-01-01 10:40:00", 9.0, 30.0, 2.0, driver="a"),
        # Loses to the survivor of key b.
        trip("2013-01-01 11:00:00", "2013-01-01 11:20:00", 1.0, 99.0, 0.0, driver="b"),
        # A row days late for a new key.
        trip("2012-12-30 08:00:00", "2012-12-30 08:30:00", 4.0, 15.0, 3.0, driver="d"),
        trip("2013-01-01 12:00:00", "2013-01-01 12:00:00", 4.0, 15.0, 3.0, driver="e"),
        # A far date.
        trip("2500-01-01 12:00:00", "2500-01-01 12:10:00", 4.0, 15.0, 3.0, driver="f"),
    ]
    return first, second


def test_trip_stream_matches_batch_across_restart(spark, scratch_dir):
    first, second = trip_batches()
    src, state, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    raw_frame(spark, first).coalesce(1).write.parquet(f"{src}/a")
    trip_stream.start_trip_stream(spark, f"{src}/*", state, ckpt).awaitTermination()
    raw_frame(spark, second).coalesce(1).write.parquet(f"{src}/b")
    trip_stream.start_trip_stream(spark, f"{src}/*", state, ckpt).awaitTermination()

    raw = raw_frame(spark, first + second)
    clean = cleaning.clean_trips(raw)
    assert _rounded(trip_stream.current_clean_trips(spark, state).collect()) == _rounded(clean.collect())
    assert _rounded(trip_stream.current_quality_counters(spark, state).collect()) == _rounded(
        cleaning.quality_report(raw).collect()
    )
    assert _rounded(trip_stream.current_traffic_per_minute(spark, state).collect()) == _rounded(
        traffic.traffic_per_minute(raw).collect()
    )
    assert trip_stream.current_average_speeds(spark, state).collect() == speeds.average_speeds(clean).collect()
    assert _rounded(trip_stream.current_peak_periods(spark, state).collect()) == _rounded(
        earnings.peak_periods(clean).collect()
    )


def test_retried_batch_is_not_counted_twice(spark, scratch_dir):
    first, second = trip_batches()
    state = f"{scratch_dir}/state"
    trip_stream.process_trip_batch(raw_frame(spark, first), 0, state)
    trip_stream.process_trip_batch(raw_frame(spark, second), 1, state)
    trip_stream.process_trip_batch(raw_frame(spark, second), 1, state)
    raw = raw_frame(spark, first + second)
    assert trip_stream.current_quality_counters(spark, state).collect() == cleaning.quality_report(raw).collect()
    assert trip_stream.current_average_speeds(spark, state).collect() == speeds.average_speeds(
        cleaning.clean_trips(raw)
    ).collect()


def test_batch_without_valid_trips(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    bad = raw_frame(spark, [trip("bad", "2013-01-01 11:20:00", 3.0, 12.0, 0.0)])
    trip_stream.process_trip_batch(bad, 0, state)
    assert trip_stream.current_clean_trips(spark, state).count() == 0
    assert trip_stream.current_average_speeds(spark, state).count() == 0
    assert trip_stream.current_quality_counters(spark, state).collect() == cleaning.quality_report(bad).collect()


def feed_frame(spark, rows):
    base = dt.datetime(2013, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    out = []
    for seq, arrive_min, driver, drop, dist in rows:
        out.append((seq, base + dt.timedelta(minutes=arrive_min), driver, "V", drop, dist))
    return spark.createDataFrame(out, FEED_SCHEMA)


def feed_rows():
    # Made-up feed: drivers a, b, c over a few hours, one redelivery, one bad time.
    rows = []
    seq = 0
    for minute in range(0, 300, 7):
        seq += 1
        drop = (dt.datetime(2013, 1, 1) + dt.timedelta(minutes=minute, seconds=seq % 20)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append((seq, minute + 1, "abc"[seq % 3], drop, float(seq % 5) - 1.0))
    rows.append((seq + 1, 301, "a", rows[-1][3], rows[-1][4]))
    rows.append((seq + 2, 302, "b", "n/a", 1.0))
    return rows


def test_feed_ingest_lands_every_message_once(spark, scratch_dir):
    rows = feed_rows()
    src, table, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    feed_frame(spark, rows[:20]).coalesce(1).write.parquet(f"{src}/a")
    feed_stream.start_feed_ingest(spark, f"{src}/*", table, ckpt).awaitTermination()
    feed_frame(spark, rows[20:]).coalesce(1).write.parquet(f"{src}/b")
    feed_stream.start_feed_ingest(spark, f"{src}/*", table, ckpt).awaitTermination()
    events = feed_stream.landed_events(spark, table)
    rejected = feed_stream.quarantined_messages(spark, table)
    seqs = [r["seq"] for r in events.collect()] + [r["seq"] for r in rejected.collect()]
    assert sorted(seqs) == [r[0] for r in rows]
    assert rejected.count() == 1


def test_stream_leaders_match_batch_history(spark, scratch_dir):
    rows = feed_rows()
    src, state, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    for i, part in enumerate((rows[:15], rows[15:30], rows[30:])):
        feed_frame(spark, part).coalesce(1).write.parquet(f"{src}/{i}")
    feed_stream.start_stream_leaders(spark, f"{src}/*", state, ckpt, lateness_s=1800, files_per_batch=1).awaitTermination()
    got = feed_stream.emitted_leaders(spark, state)
    events = leaders.dropoff_events(feed_frame(spark, rows))
    last_drop = max(r["dropoff_ts"] for r in events.collect())
    limit = last_drop - dt.timedelta(seconds=1800)
    want = leaders.leader_history(events, "2013-01-01 00:00:00", limit.strftime("%Y-%m-%d %H:%M:%S"), 20)
    assert got.count() == got.select("as_of", "hours").distinct().count()
    assert _rounded(got.collect()) == _rounded(want.collect())


def test_one_wrong_date_does_not_inflate_the_ticks(spark, scratch_dir):
    # Made-up feed: an ordinary message, then one dated 86 years ahead.
    rows = [(1, 1, "a", "2013-01-01 00:00:30", 2.0), (2, 2, "b", "2099-01-01 00:00:00", 1.0)]
    for batch, row in enumerate(rows):
        events = feed_frame(spark, [row])
        feed_stream.process_leader_batch(events, batch, f"{scratch_dir}/state", 20, (1,), 7200)
    got = feed_stream.emitted_leaders(spark, f"{scratch_dir}/state").orderBy("as_of").collect()
    # Ticks strictly between 00:00:30 and 01:00:30.
    assert [got[0].as_of, got[-1].as_of] == [dt.datetime(2013, 1, 1, 0, 0, 40), dt.datetime(2013, 1, 1, 1, 0, 20)]
    assert len(got) == 180
    assert {(r.hours, r.driver, r.distance, r.trips) for r in got} == {(1, "a", 2.0, 1)}


def test_batch_that_failed_halfway_is_repeated_whole(spark, scratch_dir, monkeypatch):
    first, second = trip_batches()
    state = f"{scratch_dir}/state"
    trip_stream.process_trip_batch(raw_frame(spark, first), 0, state)

    def crash(*_):
        raise OSError("made-up crash after the batch has stored its trips")

    with monkeypatch.context() as patched:
        patched.setattr(trip_stream, "_refresh_days", crash)
        with pytest.raises(OSError):
            trip_stream.process_trip_batch(raw_frame(spark, second), 1, state)
    trip_stream.process_trip_batch(raw_frame(spark, second), 1, state)
    raw = raw_frame(spark, first + second)
    clean = cleaning.clean_trips(raw)
    assert trip_stream.current_quality_counters(spark, state).collect() == cleaning.quality_report(raw).collect()
    assert trip_stream.current_average_speeds(spark, state).collect() == speeds.average_speeds(clean).collect()
    assert _rounded(trip_stream.current_clean_trips(spark, state).collect()) == _rounded(clean.collect())


@pytest.mark.parametrize("early", ["0001-01-01 00:00:00", "0213-01-05 10:00:00"])
def test_an_early_date_loses_no_leaders(spark, scratch_dir, early):
    rows = feed_rows()
    wrong = (900, 0, "a", early, 5.0)
    for batch, part in enumerate(([wrong, *rows[:20]], rows[20:], rows[20:])):
        # The last batch is run twice.
        feed_stream.process_leader_batch(feed_frame(spark, part), min(batch, 1), f"{scratch_dir}/state", 20, (4, 1), 1800)
    got = feed_stream.emitted_leaders(spark, f"{scratch_dir}/state")
    events = leaders.dropoff_events(feed_frame(spark, rows))
    limit = max(r["dropoff_ts"] for r in events.collect()) - dt.timedelta(seconds=1800)
    want = leaders.leader_history(events, "2013-01-01 00:00:00", limit.strftime("%Y-%m-%d %H:%M:%S"), 20, (4, 1))
    assert want.count() > 500
    assert _rounded(got.where("as_of >= '2013-01-01'").collect()) == _rounded(want.collect())
    assert got.where("as_of < '2013-01-01'").select("driver").distinct().collect() == [("a",)]


def test_each_silence_raises_one_alert(spark, scratch_dir):
    # Made-up feed: minutes after midnight at which drivers report; "quiet" is never heard of again.
    reports = {"busy": range(0, 1200, 60), "pausing": (0, 10, 249, 250, 490, 491, 1000), "quiet": (5, 5), "late": (1100,)}
    rows = [(m, d) for d, minutes in reports.items() for m in minutes]
    rows = [(i, m, d, f"2013-01-01 {m // 60:02d}:{m % 60:02d}:00", 1.0) for i, (m, d) in enumerate(sorted(rows))]
    src, state, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    for i, part in enumerate((rows[:9], rows[9:20], rows[20:])):
        feed_frame(spark, part).coalesce(1).write.parquet(f"{src}/{i}")
        feed_stream.start_silence_alerts(spark, f"{src}/*", state, ckpt).awaitTermination()
    got = sorted((r.driver, r.last_dropoff_ts.hour * 60 + r.last_dropoff_ts.minute, (r.alert_ts - r.last_dropoff_ts).seconds)
                 for r in feed_stream.raised_alerts(spark, state).collect())
    # 250 to 490 minutes is four hours to the second; the silence after 1000 is not final yet.
    assert got == [("pausing", 250, 14400), ("pausing", 491, 14400), ("quiet", 5, 14400)]


def test_a_batch_over_many_days_writes_few_files(spark, scratch_dir):
    first = dt.datetime(2013, 1, 1, 10)
    days = [(first + dt.timedelta(days=n)).strftime("%Y-%m-%d") for n in range(60)]
    rows = [trip(f"{day} 10:00:00", f"{day} 10:40:00", driver=str(n)) for n, day in enumerate(days)]
    # The third batch replaces trips of one day alone; the other days keep their totals.
    late = trip(f"{days[7]} 08:00:00", f"{days[7]} 10:40:00", 9.0, driver="7")
    for batch, part in enumerate((rows[:40], rows[20:], [late])):
        trip_stream.process_trip_batch(raw_frame(spark, part), batch, f"{scratch_dir}/state")
    files = [f for f in Path(scratch_dir).rglob("*.parquet") if f.is_file()]
    assert len(files) < 60
    clean = cleaning.clean_trips(raw_frame(spark, [*rows, late]))
    assert trip_stream.current_average_speeds(spark, f"{scratch_dir}/state").collect() == speeds.average_speeds(clean).collect()
    assert trip_stream.current_quality_counters(spark, f"{scratch_dir}/state").first().clean == 60
    assert _rounded(trip_stream.current_peak_periods(spark, f"{scratch_dir}/state").collect()) == _rounded(
        earnings.peak_periods(clean).collect()
    )
