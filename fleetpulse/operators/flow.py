"""Where the flow of trips carries vehicles in the long run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

STEPS_AT_ONCE = 4


def area_importance(flows: DataFrame, follow: float = 0.85, error: float = 1e-4) -> DataFrame:
    """Importance of each area: the share of time a vehicle spends there that follows the trips.

    ``flows`` has the ``trips`` between areas (``from_lon``, ``from_lat``, ``to_lon``, ``to_lat``). With probability
    ``follow`` a vehicle takes one of the trips that start where it is; otherwise, or where no trip starts, it goes to
    any area. Returns ``lon``, ``lat``, ``trips_from``, ``trips_to`` and ``importance``, which adds up to 1 and is
    within a relative ``error``.

    Vehicles are started evenly and followed trip by trip; what arrives at each area is added up until the rest
    cannot matter. Those that reach an area without trips would start evenly again, which scales all areas alike,
    so they are dropped and the sums are scaled at the end.
    """
    spark = flows.sparkSession
    ensure_checkpoint_dir(spark)
    start, end = F.struct(F.col("from_lon").alias("lon"), F.col("from_lat").alias("lat")), F.struct(
        F.col("to_lon").alias("lon"), F.col("to_lat").alias("lat"))
    flows = flows.select(start.alias("start"), end.alias("end"), "trips").checkpoint()
    none = F.lit(0).cast("long")
    areas = flows.select(F.col("start").alias("area"), F.col("trips").alias("trips_from"), none.alias("trips_to")).unionByName(
        flows.select(F.col("end").alias("area"), none.alias("trips_from"), F.col("trips").alias("trips_to"))
    ).groupBy("area").agg(F.sum("trips_from").alias("trips_from"), F.sum("trips_to").alias("trips_to")).checkpoint()
    n = max(areas.count(), 1)
    leaving = areas.select(F.col("area").alias("start"), "trips_from")
    shares = flows.join(leaving, "start").select("start", "end", (F.lit(follow) * F.col("trips") / F.col("trips_from")).alias("share")).checkpoint()

    reached = areas.select("area", F.lit((1 - follow) / n).alias("total"), F.lit((1 - follow) / n).alias("moving"))
    while True:
        for _ in range(STEPS_AT_ONCE):
            arriving = shares.join(reached.select(F.col("area").alias("start"), "moving"), "start").groupBy(
                F.col("end").alias("area")).agg(F.sum(F.col("share") * F.col("moving")).alias("arriving"))
            came = F.coalesce("arriving", F.lit(0.0))
            reached = reached.join(arriving, "area", "left").select("area", (F.col("total") + came).alias("total"), came.alias("moving"))
        reached = reached.checkpoint()
        sums = reached.agg(F.sum("moving").alias("moving"), F.sum("total").alias("total")).first()
        # All that is still to come is less than this sum; no area has less than an even part of what was started.
        if (sums.moving or 0.0) * follow / (1 - follow) <= error / 2 * (1 - follow) / n:
            break
    return areas.join(reached, "area").select(
        "area.lon", "area.lat", "trips_from", "trips_to", (F.col("total") / F.lit(sums.total or 1.0)).alias("importance")
    )
