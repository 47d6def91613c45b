"""The batch report job: clean once, then compute and write each requested report.

The cleaned trips are written once as a Parquet table in the run folder and
read back by every report. That cuts the lineage (a lost executor re-reads
the table instead of re-running the dedupe shuffle) and keeps the six
reports from cleaning six times. A failing report is recorded and the rest
still run. The run's cleaning counters are written beside the reports.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import format_hundredths
from ..functions.timecols import minute_label
from ..operators import cleaning, drivers, earnings, speeds
from ..sources.report_files import write_single_csv
from . import requests as rq

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("status", T.StringType(), False),
    ]
)


def _speeds_file(trips: DataFrame, path: str) -> None:
    df = speeds.average_speeds(trips).select(
        "period", minute_label(F.col("period")).alias("p"), format_hundredths(F.col("mph")).alias("v")
    )
    write_single_csv(df, path, [F.col("period")], ["p", "v"])


def _peaks_file(trips: DataFrame, path: str) -> None:
    df = earnings.peak_periods(trips).select(
        "comment",
        minute_label(F.col("period")).alias("p"),
        format_hundredths(F.col("value")).alias("v"),
    )
    write_single_csv(df, path, [F.col("comment").asc()], ["comment", "p", "v"])


def _drivers_file(trips: DataFrame, path: str) -> None:
    df = drivers.driver_of_the_year(trips).select(
        "year", format_hundredths(F.col("distance")).alias("d"), "driver"
    )
    write_single_csv(df, path, [F.col("year")], ["d", "driver", "year"])


def _earnings_file(top: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, str], None]:
    def write(trips: DataFrame, path: str) -> None:
        df = top(trips).select(format_hundredths(F.col("earnings")).alias("e"), "period", "vehicle")
        write_single_csv(df, path, [F.col("period")], ["e", "period", "vehicle"])

    return write


log = logging.getLogger(__name__)

REPORT_WRITERS: dict[str, Callable[[DataFrame, str], None]] = {
    rq.AVERAGE_SPEEDS: _speeds_file,
    rq.PEAK_PERIODS: _peaks_file,
    rq.DRIVER_OF_THE_YEAR: _drivers_file,
    rq.TOP_PER_DAY: _earnings_file(earnings.top_vehicle_per_day),
    rq.TOP_PER_MONTH: _earnings_file(earnings.top_vehicle_per_month),
    rq.TOP_PER_YEAR: _earnings_file(earnings.top_vehicle_per_year),
}


def run_batch_reports(
    spark: SparkSession, raw: DataFrame, run_dir: str, args: list[str] | None = None
) -> DataFrame:
    """Clean ``raw`` once and write each selected report under ``run_dir``.

    ``args`` are the job's arguments (report names, ``ALL``), resolved as the
    report requests are; ``None`` means ``ALL``. Returns one row per selected
    report: its name, the rows written and ``ok`` or ``failed``.
    """
    selected = rq.resolve_arguments(["ALL"] if args is None else args)
    clean_path = f"{run_dir}/clean_trips"
    cleaning.clean_trips(raw).write.mode("errorifexists").parquet(clean_path)
    trips = spark.read.parquet(clean_path)
    cleaning.quality_report(raw).write.mode("errorifexists").parquet(f"{run_dir}/quality_report")

    status = []
    for report in selected:
        path = f"{run_dir}/{report}"
        try:
            REPORT_WRITERS[report](trips, path)
            rows = spark.read.csv(path, quote='"', escape='"', multiLine=True).count()
            status.append((report, rows, "ok"))
        except Exception:
            log.exception("report %s failed", report)
            status.append((report, None, "failed"))
    return spark.createDataFrame(status, STATUS_SCHEMA)


# Expected-result SQL (DuckDB dialect): every report written, with its row count.
def _batch_reports_sql() -> str:
    from ..operators.drivers import DRIVER_OF_THE_YEAR_SQL
    from ..operators.earnings import (
        PEAK_PERIODS_SQL,
        TOP_VEHICLE_PER_DAY_SQL,
        TOP_VEHICLE_PER_MONTH_SQL,
        TOP_VEHICLE_PER_YEAR_SQL,
    )
    from ..operators.speeds import AVERAGE_SPEEDS_SQL

    parts = [
        (rq.AVERAGE_SPEEDS, AVERAGE_SPEEDS_SQL),
        (rq.PEAK_PERIODS, PEAK_PERIODS_SQL),
        (rq.DRIVER_OF_THE_YEAR, DRIVER_OF_THE_YEAR_SQL),
        (rq.TOP_PER_DAY, TOP_VEHICLE_PER_DAY_SQL),
        (rq.TOP_PER_MONTH, TOP_VEHICLE_PER_MONTH_SQL),
        (rq.TOP_PER_YEAR, TOP_VEHICLE_PER_YEAR_SQL),
    ]
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS rows, 'ok' AS status" for name, sql in parts
    )


RUN_BATCH_REPORTS_SQL = _batch_reports_sql()
