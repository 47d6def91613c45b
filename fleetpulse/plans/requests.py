"""Resolving the argument lists given to the batch report job.

Each argument is upper-cased (full Unicode rules) and compared exactly, with
no trimming. ``ALL`` selects all six reports and ``TOPVEHICLEEARNINGS`` the
three earnings reports; null and unknown arguments are ignored. Resolution is
row-local array work, so it needs no shuffle however many requests there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report names in the order the job runs them.
AVERAGE_SPEEDS = "AverageSpeeds"
PEAK_PERIODS = "MaxFareAndMaxTipPeriods"
DRIVER_OF_THE_YEAR = "DriverOfTheYear"
TOP_PER_DAY = "TopVehicleEarnings_PerDay"
TOP_PER_MONTH = "TopVehicleEarnings_PerMonth"
TOP_PER_YEAR = "TopVehicleEarnings_PerYear"

ALL_REPORTS = [AVERAGE_SPEEDS, PEAK_PERIODS, DRIVER_OF_THE_YEAR, TOP_PER_DAY, TOP_PER_MONTH, TOP_PER_YEAR]

# Upper-cased argument -> reports it selects.
ARGUMENT_REPORTS = {
    "ALL": ALL_REPORTS,
    "AVERAGESPEEDS": [AVERAGE_SPEEDS],
    "MAXFAREANDMAXTIPPERIODS": [PEAK_PERIODS],
    "DRIVEROFTHEYEAR": [DRIVER_OF_THE_YEAR],
    "TOPVEHICLEEARNINGS": [TOP_PER_DAY, TOP_PER_MONTH, TOP_PER_YEAR],
}

# Argument that asks for the cluster file system instead of local files.
HDFS_ARGUMENT = "HDFS"


def resolve_arguments(args: list[str | None] | None) -> list[str]:
    """The reports one argument list selects, each once, in run order."""
    chosen = set()
    for a in args or []:
        if a is not None:
            chosen.update(ARGUMENT_REPORTS.get(a.upper(), []))
    return [r for r in ALL_REPORTS if r in chosen]


def resolve_report_requests(requests: DataFrame) -> DataFrame:
    """One row per request and selected report, with whether HDFS was asked for."""
    table = F.create_map(
        *[x for k, v in ARGUMENT_REPORTS.items() for x in (F.lit(k), F.array(*[F.lit(r) for r in v]))]
    )
    upper_args = F.transform(F.filter(F.coalesce(F.col("args"), F.array().cast("array<string>")),
                                      lambda a: a.isNotNull()), lambda a: F.upper(a))
    selected = F.array_distinct(
        F.flatten(F.transform(upper_args, lambda a: F.coalesce(F.try_element_at(table, a), F.array().cast("array<string>"))))
    )
    hdfs = F.exists(upper_args, lambda a: a == F.lit(HDFS_ARGUMENT))
    return requests.select(
        F.col("request_id"), F.explode(selected).alias("report"), hdfs.alias("hdfs")
    )


# Expected-result SQL (DuckDB dialect) stating what request resolution returns.
_MAPPING_ROWS = ", ".join(f"('{arg}', '{rep}')" for arg, reps in ARGUMENT_REPORTS.items() for rep in reps)

RESOLVE_REPORT_REQUESTS_SQL = f"""WITH a AS (
  SELECT request_id, upper(x) AS u FROM (SELECT request_id, unnest(args) AS x FROM report_requests) WHERE x IS NOT NULL
), m AS (SELECT * FROM (VALUES {_MAPPING_ROWS}) AS m(arg, report)),
h AS (SELECT request_id, bool_or(u = '{HDFS_ARGUMENT}') AS hdfs FROM a GROUP BY request_id)
SELECT DISTINCT a.request_id, m.report, h.hdfs FROM a JOIN m ON a.u = m.arg JOIN h USING (request_id)"""
