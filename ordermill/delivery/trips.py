"""Trip distance, duration and speed reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    sum_distinct,
    try_divide,
    when,
)

from ordermill.delivery.cleaning import is_delivered
from ordermill.functions.numbers import rounded_mean, rounded_ratio
from ordermill.functions.times import period_number, add_minutes, whole_seconds_between
from ordermill.operators.hot_keys import Join, split_hot_keys, apply_with_skew_handling
from ordermill.operators.intervals import count_interval_boundaries
from ordermill.operators.joins import skew_join
from ordermill.operators.partitions import repartition_by_row_count
from ordermill.operators.ranking import ascending, lower_median
from ordermill.operators.windows import add_window_columns

_DECIMAL_TYPE = "decimal(10,2)"


def rounded_speed(duration_column: str) -> Column:
    """Return ``distance_km`` per minute to two decimal places, or null for a zero duration."""
    # Scale to integers, which divide much faster than decimals.
    distance = (col("distance_km") * 100).cast("bigint")
    return rounded_ratio(distance, col(duration_column).cast("bigint") * 100).cast(
        _DECIMAL_TYPE
    )


def distance_by_customer(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the average distance travelled per customer, sorted by customer.

    ``avg_distance_km`` weights each handover by its item count. ``avg_distance_km_corrected``
    counts each distinct distance once per order.
    """

    def join_order_distances(
        join: Join, items: DataFrame, deliveries: DataFrame
    ) -> DataFrame:
        distances = deliveries.groupBy("order_id").agg(
            count("distance_km").alias("handovers"),
            F.sum("distance_km").alias("handover_km"),
            count_distinct("distance_km").alias("trips"),
            sum_distinct("distance_km").alias("trip_km"),
        )
        item_counts = items.groupBy("order_id", "customer_id").count()
        return join(item_counts, distances.filter(col("trips") > 0))

    n_items = col("count")
    avg_per_item = rounded_ratio(
        F.sum(n_items * col("handover_km")), F.sum(n_items * col("handovers"))
    )
    avg_per_trip = rounded_ratio(F.sum("trip_km"), F.sum("trips"))
    return (
        apply_with_skew_handling([items, deliveries], "order_id", join_order_distances)
        .groupBy("customer_id")
        .agg(
            avg_per_item.cast(_DECIMAL_TYPE).alias("avg_distance_km"),
            avg_per_trip.cast(_DECIMAL_TYPE).alias("avg_distance_km_corrected"),
        )
        .orderBy(*ascending("customer_id"))
    )


def duration_spread(deliveries: DataFrame) -> DataFrame:
    """Compute the range (max minus min) of both the original and the corrected durations."""

    def compute_range(duration_column: str) -> Column:
        return F.max(duration_column) - F.min(duration_column)

    return deliveries.agg(
        compute_range("duration_min").alias("difference"),
        compute_range("duration_min_corrected").alias("difference_corrected"),
    )


def runner_speed(deliveries: DataFrame) -> DataFrame:
    """Average each courier's per-trip speed in km/min, using original and corrected durations."""

    def compute_mean_speed(duration_column: str) -> Column:
        speed = try_divide(col("distance_km").cast("double"), duration_column)
        return rounded_mean(speed).cast(_DECIMAL_TYPE)

    return (
        deliveries.groupBy("runner_id")
        .agg(
            compute_mean_speed("duration_min").alias("avg_speed"),
            compute_mean_speed("duration_min_corrected").alias("avg_speed_corrected"),
        )
        .orderBy(*ascending("runner_id"))
    )


def speed_outliers(deliveries: DataFrame, factor: int = 3) -> DataFrame:
    """Find trips more than ``factor`` times faster or slower than their courier's median.

    Courier pay is based on self-reported distance, so these trips should be reviewed.
    """
    trips = _get_trip_intervals(
        deliveries.filter(col("distance_km") > 0), "distance_km"
    )
    trips = trips.withColumn("speed", rounded_speed("duration_min"))
    medians = lower_median(trips, "runner_id", "speed").withColumnRenamed(
        "median", "median_speed"
    )
    speed = col("speed")
    median_speed = col("median_speed")
    is_outlier = (speed > factor * median_speed) | (factor * speed < median_speed)
    return skew_join(trips, medians, "runner_id").filter(is_outlier)


def runner_trip_overlap(deliveries: DataFrame) -> DataFrame:
    """Compute each courier's overlapping trip count, peak concurrency and total busy time.

    Uses a sweep line over trip start and end times; back-to-back trips do not overlap. Each
    courier is processed in a single task, except for hot keys, which are partitioned by week.
    """
    [non_hot_df], hot_dfs = split_hot_keys([deliveries], "runner_id")
    n_boundaries = 2 * deliveries.count()
    overlaps = _compute_trip_overlaps(
        repartition_by_row_count(non_hot_df, "runner_id", n_boundaries), block=None
    )
    if not hot_dfs:
        return overlaps
    return overlaps.unionByName(
        _compute_trip_overlaps(hot_dfs[0], period_number(col("instant"), days=7))
    )


def _compute_trip_overlaps(deliveries: DataFrame, block: Column | None) -> DataFrame:
    trips = _get_trip_intervals(
        deliveries.filter(col("pickup_time").isNotNull()), "pickup_time"
    )
    trips = trips.withColumn(
        "arrival", add_minutes(col("pickup_time"), col("duration_min"))
    )
    timeline = add_window_columns(
        count_interval_boundaries(trips, ["runner_id"], "pickup_time", "arrival"),
        ["runner_id"],
        ["instant"],
        block,
        totals={"under_way": col("starts") - col("ends")},
        following={"next": struct("instant", "ends")},
    )
    n_active = col("under_way")
    is_non_overlapping = (
        (col("starts") == 1) & (n_active == 1) & (col("next.ends") == 1)
    )
    seconds_to_next = whole_seconds_between(col("instant"), col("next.instant"))
    return timeline.groupBy("runner_id").agg(
        F.sum("starts").alias("n_trips"),
        (F.sum("starts") - count_if(is_non_overlapping)).alias("n_overlapping"),
        F.max(n_active).alias("max_concurrent"),
        F.sum(when(n_active > 0, seconds_to_next)).alias("busy_seconds"),
    )


def _get_trip_intervals(deliveries: DataFrame, extra_key: str) -> DataFrame:
    """Return distinct delivered trips with a courier and positive duration, keeping ``extra_key``."""
    minutes = col("duration_min_corrected")
    return (
        deliveries.filter(is_delivered() & col("runner_id").isNotNull() & (minutes > 0))
        .select("order_id", "runner_id", extra_key, minutes.alias("duration_min"))
        .distinct()
    )
