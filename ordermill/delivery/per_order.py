"""Aggregate the logs to one row per order to prevent join fan-out.

Partial aggregation before the shuffle keeps very large orders cheap, and the summaries are
co-partitioned, so joining them needs no second shuffle. Spark prunes columns a report does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from ordermill.delivery.cleaning import is_delivered, is_modified, is_valid_rating
from ordermill.functions.times import add_minutes, whole_seconds_between
from ordermill.operators.joins import skew_join


def summarise_items(items: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each order's minimum ``customer_id``, earliest ``order_time`` and ``n_items``."""
    return items.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        count("*").alias("n_items"),
        *extra_aggs,
    )


def summarise_handovers(deliveries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each order's ``delivered`` flag, ``first_pickup`` and trip details.

    The trip details use the earliest times, the minimum courier id and the maximum distance and
    duration across delivered handovers.
    """

    def if_delivered(value: Column) -> Column:
        return when(is_delivered(), value)

    pickup_time = col("pickup_time")
    duration_min = col("duration_min_corrected")
    return deliveries.groupBy("order_id").agg(
        bool_or(is_delivered()).alias("delivered"),
        F.min(pickup_time).alias("first_pickup"),
        F.min(if_delivered(pickup_time)).alias("departure"),
        F.min(if_delivered(add_minutes(pickup_time, duration_min))).alias("arrival"),
        F.min(if_delivered(col("runner_id"))).alias("runner_id"),
        F.max(if_delivered(col("distance_km"))).alias("distance_km"),
        F.max(if_delivered(duration_min)).alias("duration_min"),
        *extra_aggs,
    )


def summarise_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid ratings into ``n_ratings`` and ``total_stars`` per order."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy("order_id")
        .agg(
            count("*").alias("n_ratings"),
            F.sum("rating").alias("total_stars"),
            *extra_aggs,
        )
    )


def count_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count delivered handovers per order as ``times_delivered``, omitting orders with none."""
    delivered = deliveries.filter(is_delivered())
    return delivered.groupBy("order_id").agg(count("*").alias("times_delivered"))


def delivered_items(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per item in a delivered order, with the order's ``times_delivered``.

    ``modified`` is computed first so that ``exclusions`` and ``extras`` can be pruned before the
    join when a report needs only the flag.
    """
    flagged = items.withColumn("modified", is_modified())
    return skew_join(flagged, count_deliveries(deliveries), "order_id")


def order_facts(
    items: DataFrame, deliveries: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build one row per order in ``items``: customer, size, status, wait, trip and mean rating."""
    delivered = col("delivered")
    status = (
        when(delivered, "delivered")
        .when(~delivered, "cancelled")
        .otherwise("unassigned")
    )
    return (
        summarise_items(items)
        .join(summarise_handovers(deliveries), "order_id", "left")
        .join(summarise_ratings(ratings), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_time",
            "n_items",
            status.alias("status"),
            whole_seconds_between(col("order_time"), col("departure")).alias(
                "wait_seconds"
            ),
            "distance_km",
            "duration_min",
            (col("total_stars") / col("n_ratings")).alias("avg_rating"),
        )
    )
