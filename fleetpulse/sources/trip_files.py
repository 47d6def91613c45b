"""Reading and writing raw trip files with the fixed 17-column schema.

The trip file is headerless CSV. It is always read with the fixed schema
(no inference, so no extra pass over the data) and in PERMISSIVE mode: a
number that does not parse becomes null instead of failing the job. The
path may be a file, a folder or a glob on any Hadoop file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.timecols import parse_wallclock
from ..schema import RAW_NAMES, RAW_SCHEMA
from ..session import ensure_checkpoint_dir

ROWS_PER_FILE = 10_000_000

# CSV dialect for trip files written by this library: RFC 4180 quoting
# (a quote inside a quoted field is doubled), blanks kept as they are, an
# empty unquoted field meaning null and a quoted empty field an empty text.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

# Reading: an unquoted empty field is null and a quoted empty field is an
# empty text. Spark turns any field equal to ``nullValue`` into null, so the
# null marker for unquoted empty fields must differ from the empty text.
READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000", emptyValue="", mode="PERMISSIVE")
# With line breaks inside quoted fields a file can only be read as a whole, by one task. The
# fixed line separator keeps carriage returns in texts as they are.
MULTI_LINE_OPTIONS = dict(READ_OPTIONS, multiLine="true", lineSep="\n")


def read_trips(spark: SparkSession, path: str, fmt: str = "csv", header: bool = False, multi_line: bool = False) -> DataFrame:
    """Scan raw trips with the fixed schema from CSV (default) or Parquet.

    Each line is one trip, so large CSV files are split over many tasks.
    ``multi_line`` is for files whose quoted texts hold line breaks.
    """
    if fmt == "parquet":
        return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_NAMES)
    if fmt != "csv":
        raise ValueError(f"unsupported trip file format {fmt!r}")
    options = MULTI_LINE_OPTIONS if multi_line else READ_OPTIONS
    return spark.read.schema(RAW_SCHEMA).options(**options).option("header", str(header).lower()).csv(path)


def export_trips(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write raw trips as compressed headerless CSV files that read back unchanged.

    Written in parallel, one file per partition; doubles are written in their
    shortest round-trip form, NaN and infinities by name.
    """
    (
        df.select(*RAW_NAMES)
        .write.options(**CSV_OPTIONS)
        .option("header", "false")
        .option("compression", compression)
        .mode("errorifexists")
        .csv(path)
    )


def export_trips_gzip(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Export ``raw`` as gzip CSV under ``path`` and return the rows read back."""
    export_trips(raw, path, "gzip")
    return read_trips(spark, path, "csv", multi_line=True)


def write_sorted_trips(raw: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write all raw trips in drop-off order as headerless CSV files of ``rows_per_file`` rows each.

    File n is the only one in the folder ``file_no=n``; the last may be shorter. Trips
    without a valid drop-off time come last. Returns the rows with ``position`` (from 1,
    over all files), ``file_no`` and ``dropoff_ts``. An empty table writes no file.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    # The row's own number splits times that very many trips share over several tasks.
    order = [F.col("dropoff_ts").isNull(), F.col("dropoff_ts"), F.col("tie")]
    timed = raw.select(
        parse_wallclock(F.col("dropoff_datetime_s")).alias("dropoff_ts"), F.monotonically_increasing_id().alias("tie"), *RAW_NAMES
    )
    # In sorted partitions, the upper bits of the generated id number the partition, the lower 33 the row in it.
    ranged = timed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    placed = ranged.withColumns(
        {"part": F.shiftright("id", 33), "place": F.col("id").bitwiseAND(F.lit((1 << 33) - 1))}
    ).drop("id", "tie").checkpoint()
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start")
    )
    # One row per shuffle partition, so the table is small at any number of trips.
    numbered = placed.join(F.broadcast(starts), "part").withColumn("position", F.col("start") + F.col("place") + 1).select(
        "position", F.floor((F.col("position") - 1) / rows_per_file).cast("int").alias("file_no"), "dropoff_ts", *RAW_NAMES
    )
    (
        numbered.repartition("file_no").sortWithinPartitions("file_no", "position")
        .select("file_no", *RAW_NAMES)
        .write.options(**CSV_OPTIONS).option("header", "false").partitionBy("file_no").mode("errorifexists").csv(path)
    )
    return numbered


def register_trip_view(raw: DataFrame, name: str = "trip") -> DataFrame:
    """Expose raw trips as a temporary view for ad-hoc SQL (``SELECT ... FROM trip``)."""
    raw.createOrReplaceTempView(name)
    return raw.sparkSession.table(name)


# Expected-result SQL (DuckDB dialect): the gzip export reads back as the raw table,
# and the ``trip`` view shows the raw table as it is.
EXPORT_TRIPS_GZIP_SQL = "SELECT * FROM trip_records"
TRIP_SQL_VIEW_SQL = "SELECT * FROM trip_records"


def trip_sql(raw: DataFrame, query: str, name: str = "trip") -> DataFrame:
    """Run an ad-hoc SQL ``query`` against the raw trips registered as view ``name``."""
    register_trip_view(raw, name)
    return raw.sparkSession.sql(query)
