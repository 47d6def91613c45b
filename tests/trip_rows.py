"""Raw trip rows for tests."""

from __future__ import annotations

from fleetpulse.schema import RAW_NAMES, RAW_SCHEMA


def raw_frame(spark, rows: list[dict]):
    """Raw trip rows with every unnamed column null."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_NAMES) for r in rows], RAW_SCHEMA)


def trip(pickup, dropoff, distance=1.0, fare=1.0, tip=0.0, vehicle="V", driver="D", **extra) -> dict:
    row = {
        "vehicle": vehicle,
        "driver": driver,
        "pickup_datetime_s": pickup,
        "dropoff_datetime_s": dropoff,
        "trip_distance": distance,
        "fare_amount": fare,
        "tip_amount": tip,
        "surcharge": 0.5,
        "tolls_amount": 2.0,
    }
    row.update(extra)
    return row
