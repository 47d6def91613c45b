"""Fixed schemas of the trip data.

The raw trip file is headerless with 17 positional columns; it is always
read with this schema and never with inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = [
    ("vehicle", T.StringType()),
    ("driver", T.StringType()),
    ("pickup_datetime_s", T.StringType()),
    ("dropoff_datetime_s", T.StringType()),
    ("trip_time_in_secs", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.StringType()),
    ("fare_amount", T.DoubleType()),
    ("surcharge", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
        T.StructField("driver", T.StringType(), True),
        T.StructField("vehicle", T.StringType(), True),
        T.StructField("dropoff_datetime_s", T.StringType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
    ]
)

# Typed trip columns produced by normalize_trips.
TRIP_COLUMNS = [
    "vehicle",
    "driver",
    "pickup_ts",
    "dropoff_ts",
    "distance",
    "fare",
    "tip",
    "duration_s",
]

# A trip is identified by who drove which vehicle and when it ended.
TRIP_KEY = ["driver", "vehicle", "dropoff_ts"]

CLEAN_COLUMNS = TRIP_COLUMNS + ["period"]
