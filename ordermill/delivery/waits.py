"""Wait times from order to pickup. Cancelled handovers are included if they have a pickup time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    explode,
    hour,
    lit,
    percentile_approx,
    sum_distinct,
    try_divide,
    when,
)

from ordermill.delivery.per_order import summarise_handovers, summarise_items
from ordermill.functions.numbers import integer_divide, weighted_mean
from ordermill.functions.times import (
    elapsed,
    hour_start,
    minute_component,
    seconds_between,
    whole_minutes_between,
)
from ordermill.operators.hot_keys import Join, apply_with_skew_handling
from ordermill.operators.intervals import count_interval_boundaries
from ordermill.operators.ranking import ascending

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def pickup_minutes_by_runner(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Average each courier's minutes to pickup, deduplicating equal wait times within an order.

    ``avg_minutes`` keeps the original logic, in which a wait of 75 minutes counts as 15.
    ``avg_minutes_corrected`` uses the full wait time. Sorted by courier.
    """

    def aggregate_distinct_waits(
        join: Join, items: DataFrame, deliveries: DataFrame
    ) -> DataFrame:
        minutes = col("minutes")
        order_times = _get_time_bounds_per_minute(items, ["order_id"], "order_time")
        pickups = deliveries.filter(col("pickup_time").isNotNull())
        pickup_times = _get_time_bounds_per_minute(
            pickups, ["order_id", "runner_id"], "pickup_time"
        )
        return (
            join(order_times, pickup_times)
            .withColumn(
                "minutes", whole_minutes_between(col("order_time"), col("pickup_time"))
            )
            .groupBy("runner_id", "order_id", minute_component(minutes).alias("field"))
            .agg(
                sum_distinct(minutes).alias("total"),
                count_distinct(minutes).alias("waits"),
            )
        )

    return (
        apply_with_skew_handling(
            [items, deliveries], "order_id", aggregate_distinct_waits, paired=True
        )
        .groupBy("runner_id")
        .agg(
            avg("field").alias("avg_minutes"),
            try_divide(F.sum("total"), F.sum("waits")).alias("avg_minutes_corrected"),
        )
        .orderBy(*ascending("runner_id"))
    )


def prep_time_by_order_size(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Average the per-order mean minutes to pickup, grouped and sorted by order size.

    An item counts once for each pickup of its order. ``avg_minutes`` drops the full hours of each
    wait, as the original report does, and ``avg_minutes_corrected`` keeps them.
    """

    def compute_order_means(
        join: Join, items: DataFrame, deliveries: DataFrame
    ) -> DataFrame:
        minutes = col("minutes")
        n_pairs = col("n_pairs")
        return (
            _compute_item_wait_times(join, items, deliveries)
            .groupBy("order_id")
            .agg(
                F.sum(n_pairs).alias("num_pizzas"),
                weighted_mean(minute_component(minutes), n_pairs).alias("field"),
                weighted_mean(minutes, n_pairs).alias("elapsed"),
            )
        )

    return (
        apply_with_skew_handling(
            [items, deliveries], "order_id", compute_order_means, paired=True
        )
        .groupBy("num_pizzas")
        .agg(
            avg("field").alias("avg_minutes"),
            avg("elapsed").alias("avg_minutes_corrected"),
        )
        .orderBy("num_pizzas")
    )


def kitchen_backlog(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the order count and peak backlog at order time for each hour with new orders.

    The sweep line runs independently within each hour, starting from zero. The global running
    total that adds the backlog carried over from earlier hours then needs only one row per hour.
    """
    queued_orders = _get_order_pickup_times(items, deliveries).filter(
        col("first_pickup") > col("order_time")
    )
    n_placed = col("starts")
    delta = col("starts") - col("ends")
    hour_window = Window.partitionBy("hour_start").orderBy("instant")
    hourly_stats = (
        count_interval_boundaries(queued_orders, [], "order_time", "first_pickup")
        .withColumn("hour_start", hour_start(col("instant")))
        .withColumn("growth", F.sum(delta).over(hour_window))
        .groupBy("hour_start")
        .agg(
            F.sum(n_placed).alias("n_placed"),
            F.max(when(n_placed > 0, col("growth"))).alias("peak_growth"),
            F.sum(delta).alias("net_growth"),
        )
    )
    opening_backlog = F.sum("net_growth").over(Window.orderBy("hour_start")) - col(
        "net_growth"
    )
    peak_backlog = (opening_backlog + col("peak_growth")).alias("peak_waiting")
    return hourly_stats.select("hour_start", "n_placed", peak_backlog).filter(
        col("n_placed") > 0
    )


def approx_wait_quantiles(
    items: DataFrame, deliveries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the seconds to pickup, grouped by the order's hour of day."""
    waits = _get_order_pickup_times(items, deliveries).filter(
        col("first_pickup") >= col("order_time")
    )
    seconds = seconds_between(col("order_time"), col("first_pickup"))
    estimates = percentile_approx(
        seconds, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return waits.groupBy(hour("order_time").alias("hour")).agg(
        count("*").alias("n_orders"),
        *(
            estimates[index].alias(f"p{p}_seconds")
            for index, p in enumerate(percentiles)
        ),
    )


def _get_order_pickup_times(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    orders = summarise_items(items).join(summarise_handovers(deliveries), "order_id")
    return orders.select("order_time", "first_pickup")


def _get_time_bounds_per_minute(
    df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return the min and max ``time_column`` per key and clock minute as ``elapsed`` intervals.

    Waits between two clock minutes have at most two whole-minute values; the bounds cover both.
    """
    minute = integer_divide(col(time_column).cast("bigint"), lit(60))
    by_minute = df.withColumn(time_column, elapsed(col(time_column))).groupBy(
        *keys, minute
    )
    bounds = by_minute.agg(
        array_distinct(array(F.min(time_column), F.max(time_column))).alias("ends")
    )
    return bounds.select(*keys, explode("ends").alias(time_column))


def _compute_item_wait_times(
    join: Join, items: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute order-to-pickup ``minutes``; ``n_pairs`` counts the item-handover pairs per row."""
    item_counts = items.groupBy("order_id", "order_time").agg(
        count("*").alias("n_items")
    )
    pickup_counts = (
        deliveries.filter(col("pickup_time").isNotNull())
        .groupBy("order_id", "runner_id", "pickup_time")
        .agg(count("*").alias("n_handovers"))
    )
    item_counts = item_counts.withColumn("start", elapsed(col("order_time")))
    pickup_counts = pickup_counts.withColumn("end", elapsed(col("pickup_time")))
    return join(item_counts, pickup_counts).select(
        "order_id",
        "runner_id",
        whole_minutes_between(col("start"), col("end")).alias("minutes"),
        (col("n_items") * col("n_handovers")).alias("n_pairs"),
    )
