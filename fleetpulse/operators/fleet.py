"""How the fleet is used: busy time, impossible overlaps, traffic between areas, live against batch.

One vehicle can hold a large share of all trips, so nothing here sorts a
vehicle's whole history in one task: work is split by vehicle and day, and
only daily totals are carried from day to day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import exact, to_double
from ..functions.places import area, usable_place
from ..functions.timecols import DAY_S, epoch_seconds

COORDINATES = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")


def _day(number: Column) -> Column:
    return F.date_add(F.lit("1970-01-01").cast("date"), number.cast("int"))


def vehicle_busy_time(trips: DataFrame) -> DataFrame:
    """Seconds per day and vehicle in which at least one of its trips runs; shared seconds count once."""
    start, end = epoch_seconds(F.col("pickup_ts")), epoch_seconds(F.col("dropoff_ts"))
    spans = trips.where("vehicle is not null").select("vehicle", start.alias("start"), end.alias("end")).where("start < end")
    days = F.sequence(F.floor(F.col("start") / DAY_S), F.floor((F.col("end") - 1) / DAY_S))
    daily = spans.select("vehicle", "start", "end", F.explode(days).alias("day")).select(
        "vehicle", "day", F.greatest("start", F.col("day") * DAY_S).alias("start"),
        F.least("end", (F.col("day") + 1) * DAY_S).alias("end"),
    )
    earlier = Window.partitionBy("vehicle", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new_from = F.greatest(F.col("start"), F.coalesce(F.max("end").over(earlier), F.col("start")))
    return (
        daily.withColumn("new_s", F.greatest(F.col("end") - new_from, F.lit(0)))
        .groupBy("day", "vehicle").agg(F.sum("new_s").cast("bigint").alias("busy_s"))
        .select(_day(F.col("day")).alias("day"), "vehicle", "busy_s")
    )


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Trips that overlap others of the same vehicle, with how many.

    The trips that overlap one are those that start before its end, less those
    that end by its start, less itself. Both counts are running sums over the
    vehicle's starts and ends, within a day and over the days before.
    """
    key = ["driver", "vehicle", "dropoff_ts", "pickup_ts"]
    # At the same second ends come first: a trip may start when another ends.
    moments = F.array(
        F.struct(epoch_seconds(F.col("dropoff_ts")).alias("t"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
        F.struct(epoch_seconds(F.col("pickup_ts")).alias("t"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
    )
    events = trips.where("vehicle is not null").select(*key, F.inline(moments)).withColumn("day", F.floor(F.col("t") / DAY_S))
    before = Window.partitionBy("vehicle").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("vehicle", "day").agg(F.sum("starts").alias("s"), F.sum("ends").alias("e")).select(
        "vehicle", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("s", "e")]
    )
    so_far = Window.partitionBy("vehicle", "day").orderBy("t", "starts").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumns({"s": F.sum("starts").over(so_far), "e": F.sum("ends").over(so_far)}).join(
        days, ["vehicle", "day"]
    )
    share = F.when(F.col("ends") == 1, F.col("s") + F.col("s_before")).otherwise(-F.col("e") - F.col("e_before"))
    return counted.groupBy(*key).agg((F.sum(share) - 1).cast("bigint").alias("overlaps")).where("overlaps > 0")


def trips_between_areas(trips: DataFrame) -> DataFrame:
    """Distinct trips from each pickup cell to each drop-off cell of 0.01 by 0.01 degree.

    ``trips`` are valid trips with their four coordinates; rows with a missing,
    zero or impossible coordinate are left out.
    """
    names = dict(zip(("from_lon", "from_lat", "to_lon", "to_lat"), COORDINATES))
    known = trips.where(usable_place(*COORDINATES[:2]) & usable_place(*COORDINATES[2:]))
    cells = [area(column).alias(name) for name, column in names.items()]
    return known.select(*cells, "driver", "vehicle", "dropoff_ts").distinct().groupBy(*names).agg(
        F.count("*").alias("trips")
    )


def live_batch_reconciliation(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips and distance per day and driver in the live feed and in the clean trips, for days with live events."""

    def counted(rows: DataFrame, name: str, other: str) -> DataFrame:
        per_driver = rows.groupBy(F.col("dropoff_ts").cast("date").alias("day"), "driver").agg(
            F.count("*").alias(f"{name}_trips"), F.sum(exact(F.col("distance"))).alias(f"{name}_sum")
        )
        return per_driver.withColumns({f"{other}_trips": F.lit(0), f"{other}_sum": F.lit(0).cast("decimal(38,10)")})

    live, batch = counted(events, "live", "batch"), counted(trips, "batch", "live")
    both = live.unionByName(batch.join(live.select("day").distinct(), "day", "left_semi")).groupBy("day", "driver").agg(
        *[F.sum(c).alias(c) for c in ("live_trips", "batch_trips", "live_sum", "batch_sum")]
    )
    return both.select(
        "day", "driver", F.col("live_trips").cast("bigint"), F.col("batch_trips").cast("bigint"),
        to_double(F.col("live_sum")).alias("live_distance"), to_double(F.col("batch_sum")).alias("batch_distance"),
        to_double(F.col("live_sum") - F.col("batch_sum")).alias("difference"),
    )
