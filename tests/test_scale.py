"""Test query plan properties that matter only on large or skewed data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    make_dt_interval,
    spark_partition_id,
    when,
)

from ordermill.delivery import waits
from ordermill.delivery.ratings import delivery_report
from ordermill.delivery.territories import find_regular_couriers
from ordermill.functions.times import start_of_day
from ordermill.operators import hot_keys
from ordermill.operators.hot_keys import HOT_KEY_ROWS_SETTING
from ordermill.operators.joins import skew_join
from ordermill.plans.jobs import JOBS
from tests.comparison import assert_matches_sql, get_physical_plan, get_reference_sql

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Expected shuffle counts for reports that isolate hot keys, when the input has no hot keys. A final
# sort and a regrouping by another key each add one shuffle.
SHUFFLE_COUNTS = {
    "order_item_modifiers": 1,
    "delivery_version_history": 1,
    "runner_trip_overlap": 1,
    "delivery_report": 3,
    "distance_by_customer": 4,
    "pickup_minutes_by_runner": 4,
    "prep_time_by_order_size": 4,
}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    facts = spark.range(60_000, numPartitions=8).select(
        key, F.hash("id").alias("value")
    )
    joined = skew_join(facts, facts.groupBy("key").count(), "key")
    result = joined.groupBy("key").agg(F.max(col("value") + col("count")))
    assert len(result.collect()) == 40_001
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("name", [*SHUFFLE_COUNTS, "delivery_territories"])
def test_results_match_reference_sql_with_hot_keys(spark, configure, awkward_dir, name):
    configure({HOT_KEY_ROWS_SETTING: 40 if name == "runner_trip_overlap" else 6})
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


def make_hot_key_order(spark, n_rows):
    """Build ``n_rows`` rows for one order, one second apart, each with a pickup an hour later."""
    order_time = start_of_day(date(2024, 3, 4)) + make_dt_interval(secs=col("id"))
    return spark.range(n_rows).select(
        *(
            lit(1).alias(name)
            for name in ("order_id", "customer_id", "pizza_id", "runner_id")
        ),
        *(lit(3).alias(name) for name in ("distance_km", "duration_min", "rating")),
        order_time.alias("order_time"),
        (order_time + expr("INTERVAL 1 HOUR")).alias("pickup_time"),
    )


@pytest.fixture
def pairs_per_task(monkeypatch, configure):
    """Record per-task output row counts of the first hot-key join when a report is built."""
    configure({"spark.sql.shuffle.partitions": 40})
    original_block_join = hot_keys.block_join
    row_counts = []

    def block_join_spy(*args):
        joined = original_block_join(*args)
        if not row_counts:
            task_counts = (
                joined.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
            row_counts.extend(count for _, count in task_counts.collect())
        return joined

    monkeypatch.setattr(hot_keys, "block_join", block_join_spy)
    return row_counts


def test_hot_key_join_output_is_distributed_across_tasks(spark, pairs_per_task):
    df = make_hot_key_order(spark, 20_000)
    waits.prep_time_by_order_size(df, df)
    assert sum(pairs_per_task) == 20_000**2 and max(pairs_per_task) < 20_000**2 / 15


def test_hot_key_join_preserves_mean_wait_times(spark, pairs_per_task):
    df = make_hot_key_order(spark, 3_000)
    actual = waits.prep_time_by_order_size(df, df).first()
    lags = np.arange(-2_999, 3_000)
    minutes = np.trunc((lags + 3600) / 60)
    pair_counts = 3_000 - abs(lags)
    means = [
        np.average(values, weights=pair_counts)
        for values in (np.fmod(minutes, 60), minutes)
    ]
    assert len(pairs_per_task) > 4 and actual == pytest.approx((3_000**2, *means))


def test_distinct_waits_join_only_min_and_max_timestamps_per_minute(
    spark, pairs_per_task
):
    df = make_hot_key_order(spark, 20_000)
    actual = waits.pickup_minutes_by_runner(df, df).first()
    assert sum(pairs_per_task) == (2 * 334) ** 2
    minutes = np.unique(np.trunc((np.arange(-19_999, 20_000) + 3600) / 60))
    assert actual == pytest.approx(
        (1, np.unique(np.fmod(minutes, 60)).mean(), minutes.mean())
    )


def test_delivery_report_distributes_hot_key_across_tasks(spark, pairs_per_task):
    df = make_hot_key_order(spark, 3_001)
    report = delivery_report(df, df, df.limit(1))
    assert max(pairs_per_task) < 3_001**2 / 4
    assert report.agg(F.sum("num_pizzas")).first()[0] == 3_001**2


def test_find_regular_couriers_avoids_join_explosion_on_hot_key(spark):
    # Order 0 has 200,000 customers and as many couriers. Customer -1 always has courier -1.
    entity_id = greatest("id", lit(-1))
    df = spark.range(-3, 200_000).select(
        least("id", lit(0)).alias("order_id"),
        entity_id.alias("customer_id"),
        entity_id.alias("runner_id"),
        lit(None).alias("cancellation"),
    )
    assert find_regular_couriers(df, df).collect() == [(-1, -1)]


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_each_table_is_shuffled_once_without_hot_keys(
    spark, configure, awkward_dir, name
):
    configure(NO_BROADCASTS)
    assert (
        get_physical_plan(JOBS[name](spark, awkward_dir)).count("Exchange")
        == SHUFFLE_COUNTS[name]
    )


def test_order_aggregates_join_without_extra_shuffle(spark, configure, awkward_dir):
    configure(NO_BROADCASTS)
    plan = get_physical_plan(JOBS["rating_by_wait"](spark, awkward_dir))
    assert plan.count("Exchange hashpartitioning(order_id") == 3


def test_scans_use_predicate_pushdown_and_column_pruning(spark, configure, awkward_dir):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    points_plan = get_physical_plan(JOBS["welcome_week_points"](spark, awkward_dir))
    assert "LessThan(order_date,2021-02-01)" in points_plan
    deliveries_plan = get_physical_plan(
        JOBS["deliveries_by_runner"](spark, awkward_dir)
    )
    assert "ReadSchema: struct<runner_id:bigint,cancellation:string>" in deliveries_plan
