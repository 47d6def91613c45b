"""Tables that a stream writes batch by batch with Spark's Parquet writer.

A micro-batch that Spark runs again, after a failure or a restart, has the same id and the same input. So each
batch writes a folder of its own, ``batch_id=N``, and a repeated batch puts the same rows in place of its first try.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Store what one batch adds to a table."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch_id={batch_id}")


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored so far; none if nothing has been written yet."""
    nothing = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(nothing.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing
