"""Order volume reports.

``delivered`` is the output of :func:`ordermill.delivery.per_order.delivered_items`, computed once
and shared by the reports in a run. Each item counts once per delivered handover of its order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    hour,
    lit,
    when,
)

from ordermill.delivery.per_order import count_deliveries, summarise_items
from ordermill.functions.sketches import distinct_estimate, distinct_sketch
from ordermill.functions.times import weekday_from_sunday
from ordermill.operators.hot_keys import Join, apply_with_skew_handling
from ordermill.operators.ranking import ascending, top_k


def order_totals(items: DataFrame) -> DataFrame:
    """Count items with a non-null ``pizza_id`` and distinct orders, including cancelled ones."""
    return items.agg(
        count("pizza_id").alias("n_items"), count_distinct("order_id").alias("n_orders")
    )


def delivered_by_product(delivered: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Count delivered items by pizza name."""
    return _count_delivered(delivered.join(pizza_names, "pizza_id"), "pizza_name")


def customer_product_mix(delivered: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Count each customer's delivered items by pizza name, sorted by customer."""
    keys = ("customer_id", "pizza_name")
    return _count_delivered(delivered.join(pizza_names, "pizza_id"), *keys).orderBy(
        *ascending(*keys)
    )


def largest_delivery(items: DataFrame, deliveries: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` orders by delivered item count, breaking ties by lowest order id."""

    def compute_order_sizes(
        join: Join, items: DataFrame, deliveries: DataFrame
    ) -> DataFrame:
        size = (col("n_items") * col("times_delivered")).alias("num_pizzas_ordered")
        return join(summarise_items(items), count_deliveries(deliveries)).select(
            "order_id", size
        )

    order_sizes = apply_with_skew_handling(
        [items, deliveries], "order_id", compute_order_sizes
    )
    return top_k(order_sizes, "num_pizzas_ordered", "order_id", k)


def modification_breakdown(delivered: DataFrame) -> DataFrame:
    """Count each customer's delivered items by modification status, sorted by customer."""
    status = when(col("modified"), "modified").otherwise("unmodified")
    labelled = delivered.withColumn("modification_status", status)
    keys = ("customer_id", "modification_status")
    return _count_delivered(labelled, *keys).orderBy(*ascending(*keys))


def fully_modified_items(delivered: DataFrame) -> DataFrame:
    """Count the delivered items with both exclusions and extras; no row if there are none."""
    fully_modified = delivered.filter(
        col("exclusions").isNotNull() & col("extras").isNotNull()
    )
    status = lit("exclusions and extras").alias("modification_status")
    return _count_delivered(fully_modified, status)


def volume_by_hour(items: DataFrame) -> DataFrame:
    """Count all items by hour of the day, sorted by hour."""
    return _count_volume_by_period(items, "hour", hour("order_time"))


def volume_by_weekday(items: DataFrame) -> DataFrame:
    """Count all items by day of the week, from Sunday (0) to Saturday (6)."""
    return _count_volume_by_period(items, "dow", weekday_from_sunday(col("order_time")))


def approx_active_customers(
    items: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct customers over the trailing ``window_days`` for each day with orders.

    One sketch is built per day, and the rolling windows merge sketches rather than raw rows.
    """
    daily_sketches = (
        items.filter(col("customer_id").isNotNull() & col("order_time").isNotNull())
        .groupBy(col("order_time").cast("date").alias("day"))
        .agg(distinct_sketch("customer_id").alias("customers"))
    )
    age, sketch = col("age"), col("customers")
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(max(window_days))))))
        .groupBy(date_add("day", age).alias("order_date"))
        .agg(
            bool_or(age == 0).alias("has_orders"),
            *(
                distinct_estimate(when(age < n, sketch)).alias(f"active_{n}d")
                for n in window_days
            ),
        )
        .filter("has_orders")
        .drop("has_orders")
    )


def _count_delivered(delivered: DataFrame, *keys: Column | str) -> DataFrame:
    return delivered.groupBy(*keys).agg(F.sum("times_delivered").alias("n_items"))


def _count_volume_by_period(
    items: DataFrame, output_col: str, period: Column
) -> DataFrame:
    counts = items.groupBy(period.alias(output_col)).agg(count("*").alias("n_items"))
    return counts.orderBy(*ascending(output_col))
