"""Data integrity checks for orphaned, duplicate and invalid records.

Each audit returns one row per ``rule``, with the row counts ``n_checked`` and ``n_failed``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from ordermill.delivery.cleaning import is_valid_rating
from ordermill.functions.numbers import sum_or_zero
from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize


def audit_foreign_key(
    rule: str, rows: DataFrame, lookup: DataFrame, key: str
) -> DataFrame:
    """Count the rows whose ``key`` is null or missing from ``lookup``, which needs unique keys."""
    lookup_keys = lookup.select(key, lit(True).alias("known"))
    key_counts = rows.groupBy(key).count().join(lookup_keys, key, "left")
    count = col("count")
    return _aggregate_rule_counts(
        key_counts, **{rule: (count, when(col("known").isNull(), count))}
    )


def audit_orders(
    items: DataFrame, deliveries: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Check that each order's items, deliveries and ratings are consistent, in one shuffle.

    Deliveries are rechecked only for the rare orders that have pickups both before and after the
    order time.
    """
    one = lit(1)
    sources = [
        items.select("order_id", one.alias("item"), "order_time"),
        deliveries.select("order_id", one.alias("handover"), "pickup_time"),
        ratings.select("order_id", one.alias("rated"), "rating"),
    ]
    order_stats = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources)
        .groupBy("order_id")
        .agg(
            F.count("item").alias("items"),
            F.count("handover").alias("handovers"),
            F.count("rated").alias("ratings"),
            count_if(~is_valid_rating()).alias("off_scale"),
            F.min("order_time").alias("placed"),
            F.count("pickup_time").alias("pickups"),
            (F.min("pickup_time") < F.min("order_time")).alias("any_early"),
            (F.max("pickup_time") < F.min("order_time")).alias("all_early"),
        )
    )
    n_items = col("items")
    n_deliveries = col("handovers")
    n_ratings = col("ratings")
    has_id = col("order_id").isNotNull()
    checks = {
        "no_handover": ("items", when(n_deliveries == 0, n_items)),
        "no_items": ("handovers", when(n_items == 0, n_deliveries)),
        "repeated_handover": ("handovers", when(n_deliveries > 1, n_deliveries)),
        "pickup_before_order": ("handovers", when(col("all_early"), col("pickups"))),
        "unknown_order": ("ratings", when(n_deliveries == 0, n_ratings)),
        "repeated_rating": ("ratings", when(has_id & (n_ratings > 1), n_ratings)),
        "rating_out_of_range": ("ratings", col("off_scale")),
    }
    recheck_key = when(
        col("any_early") & ~col("all_early"), struct("order_id", "placed")
    )
    totals = materialize(
        order_stats.groupBy(recheck_key.alias("undecided")).agg(
            *(
                F.sum(source).alias(source)
                for source in ("items", "handovers", "ratings")
            ),
            *(F.sum(failed).alias(rule) for rule, (_, failed) in checks.items()),
        )
    )
    deliveries_to_recheck = skew_join(
        deliveries, totals.select("undecided.*"), "order_id"
    )
    early_pickups = deliveries_to_recheck.filter(col("pickup_time") < col("placed"))
    counts = totals.unionByName(
        early_pickups.select(one.alias("pickup_before_order")), allowMissingColumns=True
    )
    rules = {rule: (col(source), col(rule)) for rule, (source, _) in checks.items()}
    return _aggregate_rule_counts(counts, **rules)


def _aggregate_rule_counts(
    rows: DataFrame, **rules: tuple[Column, Column]
) -> DataFrame:
    """Sum the checked and failed counts over ``rows``, returning one row per rule."""
    totals = [
        struct(
            lit(rule).alias("rule"),
            sum_or_zero(checked).alias("n_checked"),
            sum_or_zero(failed).alias("n_failed"),
        )
        for rule, (checked, failed) in rules.items()
    ]
    return rows.agg(array(*totals).alias("rules")).select(inline("rules"))
