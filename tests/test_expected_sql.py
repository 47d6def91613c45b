"""Each job against SQL stating its expected result, run by DuckDB over the same tables (sf0.001)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from fleetpulse import jobs
from fleetpulse.operators import cleaning, drivers, earnings, feed, leaders, movements, outliers, sharing, speeds, traffic
from fleetpulse.plans import batch_reports, merge, realtime, requests
from fleetpulse.plans import traffic_statistics as statistics
from fleetpulse.sources import csv_lines, report_files, trip_files

CASES = {
    "normalize_trips": (jobs.normalize_trips, cleaning.NORMALIZE_TRIPS_SQL),
    "assign_period": (jobs.assign_period, cleaning.ASSIGN_PERIOD_SQL),
    "valid_trips": (jobs.valid_trips, cleaning.VALID_TRIPS_SQL),
    "dedupe_trips": (jobs.dedupe_trips, cleaning.DEDUPE_TRIPS_SQL),
    "clean_trips": (jobs.clean_trips, cleaning.CLEAN_TRIPS_SQL),
    "quality_report": (jobs.quality_report, cleaning.QUALITY_REPORT_SQL),
    "quarantine_invalid_trips": (jobs.quarantine_invalid_trips, cleaning.QUARANTINE_INVALID_TRIPS_SQL),
    "duplicate_keys": (jobs.duplicate_keys, cleaning.DUPLICATE_KEYS_SQL),
    "count_raw_trips": (jobs.count_raw_trips, cleaning.COUNT_RAW_TRIPS_SQL),
    "split_by_period": (jobs.split_by_period, speeds.SPLIT_BY_PERIOD_SQL),
    "speed_fragments": (jobs.speed_fragments, speeds.SPEED_FRAGMENTS_SQL),
    "average_speeds": (jobs.average_speeds, speeds.AVERAGE_SPEEDS_SQL),
    "period_totals": (jobs.period_totals, earnings.PERIOD_TOTALS_SQL),
    "peak_periods": (jobs.peak_periods, earnings.PEAK_PERIODS_SQL),
    "vehicle_earnings_daily": (jobs.vehicle_earnings_daily, earnings.VEHICLE_EARNINGS_DAILY_SQL),
    "vehicle_earnings_monthly": (jobs.vehicle_earnings_monthly, earnings.VEHICLE_EARNINGS_MONTHLY_SQL),
    "vehicle_earnings_yearly": (jobs.vehicle_earnings_yearly, earnings.VEHICLE_EARNINGS_YEARLY_SQL),
    "vehicle_earnings_rollup": (jobs.vehicle_earnings_rollup, earnings.VEHICLE_EARNINGS_ROLLUP_SQL),
    "top_vehicle_per_day": (jobs.top_vehicle_per_day, earnings.TOP_VEHICLE_PER_DAY_SQL),
    "top_vehicle_per_month": (jobs.top_vehicle_per_month, earnings.TOP_VEHICLE_PER_MONTH_SQL),
    "top_vehicle_per_year": (jobs.top_vehicle_per_year, earnings.TOP_VEHICLE_PER_YEAR_SQL),
    "top_earner_chart_series": (jobs.top_earner_chart_series, earnings.TOP_EARNER_CHART_SERIES_SQL),
    "driver_distance_by_year": (jobs.driver_distance_by_year, drivers.DRIVER_DISTANCE_BY_YEAR_SQL),
    "driver_of_the_year": (jobs.driver_of_the_year, drivers.DRIVER_OF_THE_YEAR_SQL),
    "traffic_per_minute": (jobs.traffic_per_minute, traffic.TRAFFIC_PER_MINUTE_SQL),
    "traffic_per_hour": (jobs.traffic_per_hour, traffic.TRAFFIC_PER_HOUR_SQL),
    "traffic_per_day": (jobs.traffic_per_day, traffic.TRAFFIC_PER_DAY_SQL),
    "traffic_rollup": (jobs.traffic_rollup, traffic.TRAFFIC_ROLLUP_SQL),
    "busiest_minutes": (jobs.busiest_minutes, traffic.BUSIEST_MINUTES_SQL),
    "busiest_hours": (jobs.busiest_hours, traffic.BUSIEST_HOURS_SQL),
    "busiest_days": (jobs.busiest_days, traffic.BUSIEST_DAYS_SQL),
    "latest_minutes": (jobs.latest_minutes, traffic.LATEST_MINUTES_SQL),
    "latest_hours": (jobs.latest_hours, traffic.LATEST_HOURS_SQL),
    "latest_days": (jobs.latest_days, traffic.LATEST_DAYS_SQL),
    "dropoff_events": (jobs.dropoff_events, leaders.DROPOFF_EVENTS_SQL),
    "dropoffs_between": (jobs.dropoffs_between, leaders.DROPOFFS_BETWEEN_SQL),
    "best_driver": (jobs.best_driver, leaders.BEST_DRIVER_SQL),
    "trailing_leaders": (jobs.trailing_leaders, leaders.TRAILING_LEADERS_SQL),
    "leader_history": (jobs.leader_history, leaders.LEADER_HISTORY_SQL),
    "late_feed_rows": (jobs.late_feed_rows, feed.LATE_FEED_ROWS_SQL),
    "feed_redeliveries": (jobs.feed_redeliveries, feed.FEED_REDELIVERIES_SQL),
    "export_trips_gzip": (jobs.export_trips_gzip, trip_files.EXPORT_TRIPS_GZIP_SQL),
    "load_trip_csv": (jobs.load_trip_csv, csv_lines.LOAD_TRIP_CSV_SQL),
    "malformed_csv_lines": (jobs.malformed_csv_lines, csv_lines.MALFORMED_CSV_LINES_SQL),
    "quality_report_by_file": (jobs.quality_report_by_file, csv_lines.QUALITY_REPORT_BY_FILE_SQL),
    "resolve_report_requests": (jobs.resolve_report_requests, requests.RESOLVE_REPORT_REQUESTS_SQL),
    "incremental_trip_merge": (jobs.incremental_trip_merge, merge.INCREMENTAL_TRIP_MERGE_SQL),
    "realtime_leader_board": (jobs.realtime_leader_board, realtime.REALTIME_LEADER_BOARD_SQL),
    "write_report": (jobs.write_report, report_files.WRITE_REPORT_SQL),
    "traffic_statistics": (jobs.traffic_statistics, statistics.TRAFFIC_STATISTICS_SQL),
    "driver_shifts": (jobs.driver_shifts, movements.DRIVER_SHIFTS_SQL),
    "waits_after_dropoff": (jobs.waits_after_dropoff, movements.WAITS_AFTER_DROPOFF_SQL),
    "last_known_places": (jobs.last_known_places, movements.LAST_KNOWN_PLACES_SQL),
    "shareable_trips": (jobs.shareable_trips, sharing.SHAREABLE_TRIPS_SQL),
    "earnings_cube": (jobs.earnings_cube, earnings.EARNINGS_CUBE_SQL),
    "unusual_traffic": (jobs.unusual_traffic, outliers.UNUSUAL_TRAFFIC_SQL),
    "hot_spots": (jobs.hot_spots, outliers.HOT_SPOTS_SQL),
    "run_batch_reports": (jobs.run_batch_reports, batch_reports.RUN_BATCH_REPORTS_SQL),
}

# Jobs whose rows come in a defined order.
ORDERED = {"average_speeds", "top_vehicle_per_day", "top_vehicle_per_month", "top_vehicle_per_year",
           "driver_of_the_year", "top_earner_chart_series", "busiest_minutes", "busiest_hours", "busiest_days",
           "latest_minutes", "latest_hours", "latest_days"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), "" if v is None else v) for v in row)


@pytest.fixture(scope="module")
def small_tables(data_root):
    return f"{data_root.rstrip('/')}/sf0.001"


@pytest.fixture(scope="module")
def duck(small_tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("trip_records", "trip_csv_lines", "dropoff_feed", "report_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_tables}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, small_tables, duck, name):
    job, sql = CASES[name]
    got = [tuple(_norm(v) for v in r) for r in job(spark, small_tables).collect()]
    want = [tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_sort_key) == sorted(want, key=_sort_key)
