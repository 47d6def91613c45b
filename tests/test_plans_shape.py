"""Physical plan properties that matter at scale: pruning, pushdown, no cross joins."""

from __future__ import annotations

import re

from trip_rows import raw_frame, trip

from fleetpulse import jobs
from fleetpulse.operators import cleaning
from fleetpulse.plans.merge import merge_clean_trips


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reads_only_the_columns_it_uses(spark, tables):
    text = plan_text(jobs.average_speeds(spark, tables))
    read = text[text.index("ReadSchema: struct<") :].split(">")[0]
    for unused in ("pickup_longitude", "payment_type", "total_amount", "tolls_amount", "trip_time_in_secs"):
        assert unused not in read
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_feed_time_range_reaches_the_scan(spark, tables):
    text = plan_text(jobs.trailing_leaders(spark, tables))
    pushed = text[text.index("PushedFilters: [") :].split("]")[0]
    # The plan text abbreviates long filter lists, so match the prefixes.
    assert "GreaterThan(dropoff_datetime_s" in pushed and "LessThan(dro" in pushed


def test_traffic_reads_one_column(spark, tables):
    text = plan_text(jobs.traffic_rollup(spark, tables))
    assert "ReadSchema: struct<dropoff_datetime_s:string>" in text


def test_history_has_no_cross_join(spark, tables):
    text = plan_text(jobs.leader_history(spark, tables))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_merging_a_large_delivery_shuffles_the_old_trips_once(spark, scratch_dir):
    hours = [f"2013-01-01 {h:02d}:00:00" for h in range(12)]
    old = [trip(a, b, driver=str(n)) for n, (a, b) in enumerate(zip(hours, hours[1:]))]
    cleaning.clean_trips(raw_frame(spark, old)).write.parquet(f"{scratch_dir}/clean")
    delivery = raw_frame(spark, [trip(hours[0], hours[4], 5.0, driver="3"), trip(hours[0], hours[1], driver="new")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_clean_trips(spark.read.parquet(f"{scratch_dir}/clean"), delivery)
        rows = merged.collect()
        text = plan_text(merged)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {tuple(r) for r in rows} == {tuple(r) for r in cleaning.clean_trips(raw_frame(spark, old).union(delivery)).collect()}
    assert len(rows) == len(old) + 1
    assert re.search(r"ReusedExchange \[[^\]]*distance", text.split("== Initial Plan ==")[0])
