"""Approximate distinct counts over clean trips.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group that merges
across tasks, so distinct counts per day or hour never gather ids in one
place, however hot a day is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import HOUR_S, floor_ts, ts_text

# Relative standard deviation of the sketches: 1%, well inside a 5% bound.
DEFAULT_RSD = 0.01


def approx_distinct_drivers_per_day(trips: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct non-null drivers with a clean trip ending on each day."""
    day = F.to_date(ts_text(F.col("dropoff_ts"), 10))
    return trips.groupBy(day.alias("day")).agg(
        F.approx_count_distinct("driver", rsd).cast("bigint").alias("drivers")
    )


def approx_distinct_vehicles_per_hour(trips: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct non-null vehicles with a clean trip ending in each hour."""
    return trips.groupBy(floor_ts(F.col("dropoff_ts"), HOUR_S).alias("period")).agg(
        F.approx_count_distinct("vehicle", rsd).cast("bigint").alias("vehicles")
    )
