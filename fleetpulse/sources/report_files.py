"""Report files: one headerless CSV file per report, in report row order.

Reports are aggregates whose size is bounded by the time span they cover
(half hours, days, years), not by the number of trips, so gathering one into
a single writer task to get exactly one ordered file is cheap. The heavy
work before it stays distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import format_hundredths
from ..functions.timecols import minute_label

REPORT_CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "nullValue": ""}


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, the path object and the JVM view."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_single_csv(df: DataFrame, path: str, order: list[Column], columns: list[str] | None = None) -> None:
    """Write ``df`` as exactly one headerless CSV file at ``path``, rows in ``order``.

    The rows are sorted in the single writer task and then projected to
    ``columns`` (all by default), so sort keys need not be written. Spark
    writes into a helper folder next to the target; its one part file is
    renamed to ``path`` and the helper folder, made by this call, removed.
    An empty ``df`` gives an empty file.
    """
    spark = df.sparkSession
    parts = path + ".parts"
    out = df.repartition(1).sortWithinPartitions(*order)
    if columns is not None:
        out = out.select(*columns)
    out.write.options(**REPORT_CSV_OPTIONS).mode("errorifexists").csv(parts)
    fs, parts_path, jvm = hadoop_fs(spark, parts)
    target = jvm.org.apache.hadoop.fs.Path(path)
    written = [s.getPath() for s in fs.listStatus(parts_path) if s.getPath().getName().startswith("part-")]
    if written:
        fs.rename(written[0], target)
    else:
        fs.create(target, False).close()
    fs.delete(parts_path, True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A written report read back as text, one row per line."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_speed_report(speeds: DataFrame, path: str) -> None:
    """Write the average-speed report: ``yyyy-MM-dd HH:mm,mph`` with mph as ``#.00``, period order."""
    lines = speeds.select(
        F.col("period"),
        minute_label(F.col("period")).alias("period_label"),
        format_hundredths(F.col("mph")).alias("value"),
    )
    write_single_csv(lines, path, [F.col("period")], ["period_label", "value"])


def write_report(spark: SparkSession, speeds: DataFrame, path: str) -> DataFrame:
    """Write the average-speed report file and return its lines as read back."""
    write_speed_report(speeds, path)
    return read_lines(spark, path)


# Expected-result SQL (DuckDB dialect): the speed report's lines, formatted
# with two decimals and no leading zero before the point.
def _write_report_sql() -> str:
    from ..operators.speeds import AVERAGE_SPEEDS_SQL

    return f"""SELECT strftime(period, '%Y-%m-%d %H:%M') || ',' ||
       regexp_replace(printf('%.2f', mph), '^(-?)0\\.', '\\1.') AS line
FROM ({AVERAGE_SPEEDS_SQL})"""


WRITE_REPORT_SQL = _write_report_sql()
