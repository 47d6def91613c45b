"""Per-group winners with a total, deterministic order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_one(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group under ``order``.

    Planned as a window with a group limit (``WindowGroupLimit``), which
    Spark also applies before the shuffle, so each task forwards at most one
    row per group it holds.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def greatest_then_smallest_id(measure: str, ident: str) -> list[Column]:
    """Order: greatest measure first; ties to the smallest id, a null id last."""
    return [F.col(measure).desc(), F.col(ident).asc_nulls_last()]
