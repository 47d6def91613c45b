"""Runnable jobs: each reads the tables it needs from a folder and returns its result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet file per table (``trip_records.parquet``, ``trip_csv_lines.parquet``,
``dropoff_feed.parquet``, ``report_requests.parquet``). Jobs that write files
(reports, exports, quarantines) put them in a fresh folder under the shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import approx, cleaning, drivers, earnings, feed, fleet, flow, leaders, movements, outliers, sharing, speeds, traffic
from .session import new_run_dir, read_table
from .plans import batch_reports, corrections, landing, merge, realtime, requests
from .plans import traffic_statistics as stats_plan
from .sources import csv_lines, report_files, trip_files

# Fixed moments of the trailing-leader reports, as wall-clock texts.
LEADERS_AS_OF = "2013-01-02 00:00:00"
HISTORY_START = "2013-01-02 00:00:00"
HISTORY_END = "2013-01-03 00:00:00"
LOAD_FROM = "2013-01-01 00:00:00"
LOAD_UNTIL = "2013-01-03 00:00:00"
# Year shown by the top-earner chart.
CHART_YEAR = 2013
# 24 hours (the widest horizon) before the first moment reported.
WINDOWS_FROM = "2013-01-01 00:00:00"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_files.read_trips(spark, f"{tables_dir.rstrip('/')}/trip_records.parquet", fmt="parquet")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_trips(_raw(spark, tables_dir))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaders.dropoff_events(read_table(spark, tables_dir, "dropoff_feed"))


def _events_between(spark: SparkSession, tables_dir: str, lo: str, hi: str) -> DataFrame:
    feed_rows = leaders.dropoff_text_between(read_table(spark, tables_dir, "dropoff_feed"), lo, hi)
    return leaders.dropoff_events(feed_rows)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_csv_lines")


# --- cleaning -------------------------------------------------------------

def normalize_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip rows as typed trips, one per row; unparseable times are marked, not fatal."""
    return cleaning.normalize_trips(_raw(spark, tables_dir))


def assign_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips with the half hour holding each trip's midpoint."""
    return cleaning.assign_period(cleaning.normalize_trips(_raw(spark, tables_dir)))


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips that pass validation (times in order, finite positive distance and fare, tip >= 0)."""
    return cleaning.valid_trips(cleaning.normalize_trips(_raw(spark, tables_dir)))


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid trip per (driver, vehicle, drop-off): the longest, then highest-earning row."""
    return cleaning.dedupe_trips(cleaning.valid_trips(cleaning.normalize_trips(_raw(spark, tables_dir))))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean trips every batch report reads: validated, deduplicated, with midpoint period."""
    return _clean(spark, tables_dir)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, valid, invalid, unparseable, duplicate and clean row counts of one cleaning run."""
    return cleaning.quality_report(_raw(spark, tables_dir))


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows with the first rule each breaks, written to a quarantine table."""
    return landing.quarantine_trips(spark, _raw(spark, tables_dir), new_run_dir(spark, "trip-quarantine"))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys claimed by two or more valid rows, with how many rows claim each."""
    return cleaning.duplicate_keys(_raw(spark, tables_dir))


def count_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw trip rows."""
    return cleaning.count_rows(_raw(spark, tables_dir), "trips")


# --- delivered CSV files ----------------------------------------------------

def load_trip_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A delivery of CSV lines landed as typed raw rows, malformed lines quarantined."""
    return landing.land_delivery(spark, _lines(spark, tables_dir), new_run_dir(spark, "delivery"))


def malformed_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines that are not one 17-field record, with the reason, quarantined."""
    return landing.quarantine_delivery(spark, _lines(spark, tables_dir), new_run_dir(spark, "delivery-quarantine"))


def quality_report_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, skipped, malformed, parsed, valid, invalid, unparseable."""
    return csv_lines.quality_report_by_file(_lines(spark, tables_dir))


# --- speeds -------------------------------------------------------------------

def split_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean trip split into the half hours it overlaps, with seconds in each."""
    return speeds.split_by_period(_clean(spark, tables_dir))


def speed_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The half-hour pieces of each clean trip with the trip's overall speed."""
    return speeds.speed_fragments(_clean(spark, tables_dir))


def average_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-weighted average traffic speed per half hour (the flagship report)."""
    return speeds.average_speeds(_clean(spark, tables_dir))


def approx_speed_median_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median trip speed per midpoint half hour."""
    return speeds.approx_speed_median_per_period(_clean(spark, tables_dir))


# --- money ------------------------------------------------------------------

def period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare and tip totals per midpoint half hour."""
    return earnings.period_totals(_clean(spark, tables_dir))


def peak_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The half hours with the highest fare total and the highest tip total."""
    return earnings.peak_periods(_clean(spark, tables_dir))


def vehicle_earnings_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare plus tip per vehicle and day."""
    return earnings.vehicle_earnings(_clean(spark, tables_dir), "day")


def vehicle_earnings_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare plus tip per vehicle and month."""
    return earnings.vehicle_earnings(_clean(spark, tables_dir), "month")


def vehicle_earnings_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare plus tip per vehicle and year."""
    return earnings.vehicle_earnings(_clean(spark, tables_dir), "year")


def vehicle_earnings_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle earnings at day, month and year grain in one result."""
    return earnings.vehicle_earnings_rollup(_clean(spark, tables_dir))


def top_vehicle_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-earning vehicle of each day."""
    return earnings.top_vehicle_per_day(_clean(spark, tables_dir))


def top_vehicle_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-earning vehicle of each month, on month totals."""
    return earnings.top_vehicle_per_month(_clean(spark, tables_dir))


def top_vehicle_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-earning vehicle of each year."""
    return earnings.top_vehicle_per_year(_clean(spark, tables_dir))


def top_earner_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily top earnings of 2013 with the year's maximum and month positions, for the chart."""
    # A trip whose midpoint falls in the year cannot end before the year
    # starts, and all rows of a trip key share its drop-off, so this text
    # filter (pushed to the scan) keeps every trip the chart needs.
    raw = _raw(spark, tables_dir)
    from_year = raw.where(F.col("dropoff_datetime_s") >= F.lit(f"{CHART_YEAR:04d}-01-01 00:00:00"))
    return earnings.top_earner_chart_series(cleaning.clean_trips(from_year), CHART_YEAR)


# --- drivers ------------------------------------------------------------------

def driver_distance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance per driver and calendar year."""
    return drivers.driver_distance_by_year(_clean(spark, tables_dir))


def driver_of_the_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver who drove furthest in each year."""
    return drivers.driver_of_the_year(_clean(spark, tables_dir))


def approx_distinct_drivers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct drivers per drop-off day."""
    return approx.approx_distinct_drivers_per_day(_clean(spark, tables_dir))


def approx_distinct_vehicles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vehicles per drop-off hour."""
    return approx.approx_distinct_vehicles_per_hour(_clean(spark, tables_dir))


# --- traffic ------------------------------------------------------------------

def _drop_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).select("dropoff_datetime_s")


def traffic_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-offs per minute on uncleaned rows."""
    return traffic.traffic_per_minute(_drop_column(spark, tables_dir))


def traffic_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-offs per hour on uncleaned rows."""
    return traffic.traffic_per_hour(_drop_column(spark, tables_dir))


def traffic_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-offs per calendar day on uncleaned rows."""
    return traffic.traffic_per_day(_drop_column(spark, tables_dir))


def traffic_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off counts at minute, hour and day grain in one result."""
    return traffic.traffic_rollup(_drop_column(spark, tables_dir))


def busiest_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 minutes with most drop-offs, by count ascending."""
    return traffic.busiest(traffic.traffic_per_minute(_drop_column(spark, tables_dir)), 20)


def busiest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 hours with most drop-offs, by count ascending."""
    return traffic.busiest(traffic.traffic_per_hour(_drop_column(spark, tables_dir)), 20)


def busiest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 days with most drop-offs, by count ascending."""
    return traffic.busiest(traffic.traffic_per_day(_drop_column(spark, tables_dir)), 20)


def latest_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 latest minutes with drop-offs, by count ascending."""
    return traffic.latest(traffic.traffic_per_minute(_drop_column(spark, tables_dir)), 20)


def latest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 latest hours with drop-offs, by count ascending."""
    return traffic.latest(traffic.traffic_per_hour(_drop_column(spark, tables_dir)), 20)


def latest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 latest days with drop-offs, by count ascending."""
    return traffic.latest(traffic.traffic_per_day(_drop_column(spark, tables_dir)), 20)


# --- drop-off feed and leaders ---------------------------------------------

def dropoff_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live drop-off messages as typed events of driver, time and distance."""
    return _events(spark, tables_dir)


def dropoffs_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off events strictly between 2013-01-01 and 2013-01-03."""
    return leaders.dropoffs_between(_events_between(spark, tables_dir, LOAD_FROM, LOAD_UNTIL), LOAD_FROM, LOAD_UNTIL)


def best_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The driver with the greatest total distance over all drop-off events."""
    return leaders.best_driver(_events(spark, tables_dir))


def trailing_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24, 4 and 1 hour distance leaders at 2013-01-02 00:00."""
    events = _events_between(spark, tables_dir, WINDOWS_FROM, LEADERS_AS_OF)
    return leaders.trailing_leaders(events, LEADERS_AS_OF)


def leader_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24, 4 and 1 hour leaders at every 20-second tick of 2013-01-02."""
    events = _events_between(spark, tables_dir, WINDOWS_FROM, HISTORY_END)
    return leaders.leader_history(events, HISTORY_START, HISTORY_END, 20)


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages more than 2 hours behind the event time already seen."""
    return feed.late_feed_rows(read_table(spark, tables_dir, "dropoff_feed"), 7200)


def feed_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages that repeat an earlier message's payload, with the first one's seq."""
    return feed.feed_redeliveries(read_table(spark, tables_dir, "dropoff_feed"))


# --- files ----------------------------------------------------------------------

def export_trips_gzip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trips exported as gzip CSV and read back."""
    out = new_run_dir(spark, "trip-export")
    return trip_files.export_trips_gzip(spark, _raw(spark, tables_dir), out)


def sorted_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trips in drop-off order, written as numbered CSV files of equal length for time-limited jobs."""
    return trip_files.write_sorted_trips(_raw(spark, tables_dir), new_run_dir(spark, "sorted-trips"))


def trip_sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the raw trips as view ``trip`` and return ``SELECT * FROM trip``."""
    trip_files.register_trip_view(_raw(spark, tables_dir), "trip")
    return spark.sql("SELECT * FROM trip")


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the average-speed report file and return its lines."""
    out = new_run_dir(spark, "speed-report")
    return report_files.write_report(spark, speeds.average_speeds(_clean(spark, tables_dir)), f"{out}/AverageSpeeds")


# --- multi-step jobs ---------------------------------------------------------

def resolve_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports each recorded batch-job argument list asks for."""
    return requests.resolve_report_requests(read_table(spark, tables_dir, "report_requests"))


def run_batch_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean once, write all six batch reports to a new run folder, return their status."""
    return batch_reports.run_batch_reports(spark, _raw(spark, tables_dir), new_run_dir(spark, "batch-reports"))


def traffic_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the minute, hour and day traffic report files; return their rows."""
    return stats_plan.traffic_statistics(spark, _raw(spark, tables_dir), new_run_dir(spark, "traffic-statistics"))


def realtime_leader_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing leaders every 20 s of 2013-01-02 over two days of raw drop-offs, with the loaded count."""
    return realtime.realtime_leader_board(spark, _raw(spark, tables_dir))


def _merged_delivery(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean trips of trip_records, and those after trip_csv_lines is merged into them as a delivery."""
    run = new_run_dir(spark, "trip-merge")
    _clean(spark, tables_dir).write.parquet(f"{run}/clean_v0")
    existing = spark.read.parquet(f"{run}/clean_v0")
    delivered = landing.land_delivery(spark, _lines(spark, tables_dir), f"{run}/delivery")
    merge.merge_clean_trips(existing, delivered).write.parquet(f"{run}/clean_v1")
    return existing, spark.read.parquet(f"{run}/clean_v1")


def incremental_trip_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean table from trip_records, then merge trip_csv_lines into it as a delivery."""
    return _merged_delivery(spark, tables_dir)[1]


def report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the six batch reports that the delivery in trip_csv_lines changes."""
    return corrections.report_corrections(*_merged_delivery(spark, tables_dir))


# --- fleet use and parameterised steps ---------------------------------------------

def weighted_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed of each half hour's trip pieces, weighted by their seconds."""
    return speeds.weighted_mean(speed_fragments(spark, tables_dir), ["period"], "mph", "seconds")


def vehicle_earnings_by_grain(spark: SparkSession, tables_dir: str, grain: str = "month") -> DataFrame:
    """Earnings of every vehicle per day, month or year."""
    return earnings.vehicle_earnings(_clean(spark, tables_dir), grain)


def best_driver_between(
    spark: SparkSession, tables_dir: str, lo: str = "2013-01-01 00:00:00", hi: str = "2013-01-03 00:00:00"
) -> DataFrame:
    """The driver who drove furthest strictly inside a time range of the live feed."""
    return leaders.best_driver(leaders.dropoffs_between(_events_between(spark, tables_dir, lo, hi), lo, hi))


def vehicle_busy_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds per day in which each vehicle was on a trip."""
    return fleet.vehicle_busy_time(_clean(spark, tables_dir))


def overlapping_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips that overlap another trip of their vehicle, which no real vehicle can drive."""
    return fleet.overlapping_trips(_clean(spark, tables_dir))


def trips_between_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid trips from each pickup area to each drop-off area."""
    typed = cleaning.normalize_trips(_raw(spark, tables_dir), keep=fleet.COORDINATES)
    return fleet.trips_between_areas(typed.where(cleaning.is_valid_trip()))


def live_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's daily trips and distance in the live feed against the clean trips."""
    return fleet.live_batch_reconciliation(_events(spark, tables_dir), _clean(spark, tables_dir))


# --- movements ------------------------------------------------------------------------

def driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's shifts: trips that no break of six hours separates, with hours on duty and takings."""
    return movements.driver_shifts(_clean(spark, tables_dir))


def waits_after_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long vehicles wait for their next passenger, and how far they drive empty, by area and hour of day."""
    return movements.waits_after_dropoff(cleaning.clean_trips_with(_raw(spark, tables_dir), fleet.COORDINATES))


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that could have shared a ride with another, to judge what ride sharing would save."""
    return sharing.shareable_trips(cleaning.clean_trips_with(_raw(spark, tables_dir), fleet.COORDINATES))


def last_known_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the vehicle of each live drop-off was last recorded."""
    events = leaders.dropoff_events(read_table(spark, tables_dir, "dropoff_feed"), keep=("seq", "vehicle"))
    return movements.last_known_places(events, cleaning.clean_trips_with(_raw(spark, tables_dir), fleet.COORDINATES[2:]))


def earnings_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takings by payment type, pickup area and day at every level."""
    places = ("payment_type", *fleet.COORDINATES[:2])
    return earnings.earnings_cube(cleaning.clean_trips_with(_raw(spark, tables_dir), places))


# --- outliers ---------------------------------------------------------------------------

def unusual_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half hours in which traffic was far slower or faster than usual for that weekday and time."""
    return outliers.unusual_traffic(average_speeds(spark, tables_dir))


def hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off areas and days scored by how far they and their neighbours exceed the average."""
    typed = cleaning.normalize_trips(_raw(spark, tables_dir), keep=fleet.COORDINATES)
    return outliers.hot_spots(typed.where(cleaning.is_valid_trip()))


def area_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas with the share of time that vehicles following the trips would spend there, to place taxi stands."""
    return flow.area_importance(trips_between_areas(spark, tables_dir))
