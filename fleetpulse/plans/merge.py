"""Merging a new delivery of raw trip files into an existing clean trips table.

The delivery is parsed with the fixed schema (malformed lines go to a
quarantine), validated and deduplicated on its own, which is small work.
Only the keys the delivery touches are then compared with the existing
table: the old rows for those keys are found with a semi join and the rest
of the table passes through an anti join. Neither join shuffles the big
table when the delivery's key set is small, because adaptive execution turns
them into broadcast joins from the measured size of the delivery side;
otherwise they run as ordinary shuffle joins, which share one shuffle of the
big table because they read the same columns of it. Per key the preferred row
wins, whichever delivery it came from, so merging the same delivery twice,
or deliveries in another order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleaning import assign_period, dedupe_trips, normalize_trips, valid_trips
from ..schema import CLEAN_COLUMNS, RAW_NAMES, TRIP_COLUMNS, TRIP_KEY
from ..sources.csv_lines import load_trip_csv, malformed_csv_lines


def _key_match(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in TRIP_KEY]


def merge_clean_trips(existing: DataFrame, incoming_raw: DataFrame) -> DataFrame:
    """The clean table after upserting the valid survivors of ``incoming_raw`` by trip key."""
    new_best = dedupe_trips(valid_trips(normalize_trips(incoming_raw.select(*RAW_NAMES))))
    keys = new_best.select(*TRIP_KEY)
    # Without the period, which follows from the times, both joins read the same columns and share their shuffle.
    old = existing.select(*TRIP_COLUMNS)
    touched_old = old.join(keys, _key_match(old, keys), "left_semi")
    untouched = old.join(keys, _key_match(old, keys), "left_anti")
    contenders = touched_old.withColumn("parse_ok", F.lit(True)).unionByName(new_best)
    winners = dedupe_trips(contenders).select(*TRIP_COLUMNS)
    return assign_period(untouched.unionByName(winners)).select(*CLEAN_COLUMNS)


def incremental_trip_merge(existing: DataFrame, delivery_lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Parse a delivery of CSV lines, quarantine malformed lines, and merge the rest."""
    if quarantine_path is not None:
        malformed_csv_lines(delivery_lines).write.mode("errorifexists").parquet(quarantine_path)
    return merge_clean_trips(existing, load_trip_csv(delivery_lines))


# Expected-result SQL (DuckDB dialect): the merged table is the cleaning job over the
# union of the old raw rows and the delivery's parsed rows.
def _merge_sql() -> str:
    from ..operators.cleaning import normalized_trips_cte
    from ..sources.csv_lines import LOAD_TRIP_CSV_SQL

    cols = ", ".join(RAW_NAMES)
    union = f"(SELECT {cols} FROM trip_records UNION ALL SELECT {cols} FROM ({LOAD_TRIP_CSV_SQL}))"
    return f"WITH {normalized_trips_cte(union)} SELECT * FROM clean"


INCREMENTAL_TRIP_MERGE_SQL = _merge_sql()
