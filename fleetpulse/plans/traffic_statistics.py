"""The traffic statistics job: minute, hour and day drop-off counts, 20 latest periods each.

Only the drop-off column of the raw file is read. The 60 result rows are
computed in one job and checkpointed to the shared folder, so the three
report files are written from that small table without rescanning the raw
file. Each file lists its rows by count ascending as ``yyyy-MM-dd HH:mm``
and the count written as a decimal number; a grain with no rows writes no
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import minute_label
from ..operators.traffic import latest, traffic_rollup
from ..session import ensure_checkpoint_dir
from ..sources.report_files import write_single_csv

# Report file written for each grain.
GRAIN_FILES = {"minute": "busiestMinutes.csv", "hour": "busiestHours.csv", "day": "busiestDays.csv"}


def traffic_statistics(spark: SparkSession, raw: DataFrame, out_dir: str, k: int = 20) -> DataFrame:
    """Write the three latest-periods reports under ``out_dir`` and return their rows.

    The result is (grain, period, trips): per grain the ``k`` most recent
    periods that have drop-offs, which is what this job has always reported
    under the "busiest" file names.
    """
    ensure_checkpoint_dir(spark)
    rollup = traffic_rollup(raw.select("dropoff_datetime_s"))
    parts = [
        latest(rollup.where(F.col("grain") == g).select("period", "trips"), k).select(
            F.lit(g).alias("grain"), "period", "trips"
        )
        for g in GRAIN_FILES
    ]
    result = parts[0].unionByName(parts[1]).unionByName(parts[2]).checkpoint()

    present = {r["grain"] for r in result.groupBy("grain").count().collect()}
    for grain, name in GRAIN_FILES.items():
        if grain not in present:
            continue
        rows = result.where(F.col("grain") == grain).select(
            "trips",
            "period",
            minute_label(F.col("period")).alias("label"),
            F.col("trips").cast("double").cast("string").alias("count"),
        )
        write_single_csv(rows, f"{out_dir}/{name}", [F.col("trips").asc(), F.col("period").desc()], ["label", "count"])
    return result


# Expected-result SQL (DuckDB dialect): the 20 latest periods of each grain.
def _statistics_sql() -> str:
    from ..operators.traffic import LATEST_DAYS_SQL, LATEST_HOURS_SQL, LATEST_MINUTES_SQL

    return f"""SELECT 'minute' AS grain, * FROM ({LATEST_MINUTES_SQL})
UNION ALL SELECT 'hour', * FROM ({LATEST_HOURS_SQL})
UNION ALL SELECT 'day', * FROM ({LATEST_DAYS_SQL})"""


TRAFFIC_STATISTICS_SQL = _statistics_sql()
