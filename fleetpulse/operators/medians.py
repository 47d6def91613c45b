"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: list[str], value: str, width: float | Column) -> DataFrame:
    """The median of ``value`` per key, and how many ``values`` it has; of an even number, the mean of the middle two.

    Values are first counted in stretches of ``width``, which may depend on the key. They are put in order within
    their stretch only, so no task sorts a whole group. Keys and values must not be null.
    """
    counted = rows.groupBy(*keys, value).agg(F.count("*").alias("n")).withColumn("stretch", F.floor(F.col(value) / width))
    within = Window.partitionBy(*keys, "stretch").orderBy(value)
    # The join below asks for known stretches. Asked for here, it holds for both of its sides, and they share one shuffle.
    placed = counted.where(F.col("stretch").isNotNull()).withColumns({
        "place": F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, 0)), "next": F.lead(value).over(within),
    })
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    # The place of a stretch's last value is the number of values that it holds.
    stretches = placed.where(F.col("next").isNull()).withColumnRenamed("place", "held").select(
        *keys, "stretch", "held", (F.sum("held").over(so_far) - F.col("held")).alias("before"), F.sum("held").over(group).alias("all")
    )
    lower, upper = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1
    middle = stretches.where((F.col("before") < upper) & (F.col("before") + F.col("held") >= lower)).drop("held")
    ranked = placed.join(middle, [*keys, "stretch"]).withColumn("rank", F.col("before") + F.col("place"))
    return ranked.where((F.col("rank") >= lower) & (F.col("rank") - F.col("n") < upper)).groupBy(*keys).agg(
        F.avg(value).alias(value), F.max("all").alias("values")
    )
