"""Landing jobs: typed tables and quarantines written as Parquet tables.

Each job writes its tables into a folder it is given (a new folder per
run), then returns what it wrote, read back, so the result is the stored
table and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.cleaning import quarantine_invalid_trips
from ..schema import RAW_SCHEMA
from ..sources.csv_lines import malformed_csv_lines, parsed_lines


def land_delivery(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write a delivery's lines, parsed once, to ``out_dir/lines`` and return the typed rows.

    The table is partitioned by ``kind``: ``row`` holds the trips, ``quote`` and
    ``field_count`` the malformed lines with their text, ``skip`` blank and header lines.
    """
    parsed_lines(lines).write.mode("errorifexists").partitionBy("kind").parquet(f"{out_dir}/lines")
    schema = T.StructType([
        T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *RAW_SCHEMA.fields,
        T.StructField("kind", T.StringType()),
    ])
    return spark.read.schema(schema).parquet(f"{out_dir}/lines").where("kind = 'row'").drop("kind")


def quarantine_delivery(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the malformed lines of a delivery to ``out_dir/malformed_lines`` and return them."""
    malformed_csv_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/malformed_lines")
    return spark.read.parquet(f"{out_dir}/malformed_lines")


def quarantine_trips(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write every rejected raw row with its reason to ``out_dir/rejected_trips`` and return them."""
    quarantine_invalid_trips(raw).write.mode("errorifexists").parquet(f"{out_dir}/rejected_trips")
    return spark.read.parquet(f"{out_dir}/rejected_trips")
