"""Structured Streaming jobs.

By default, a job processes all available files and stops. Set ``every`` to a trigger interval, such
as ``"1 minute"``, to keep it running. A restart with the same ``output_dir`` reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.inputs import load
from ordermill.sources.bucketing import DAYS_PER_PERIOD, IDS_PER_RANGE
from ordermill.sources.folders import resolve_output_folder, subfolder
from ordermill.sources.tables import read_stream, read_table
from ordermill.streaming import deliveries, loyalty, orders


def stream_clean_order_items(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean incoming order items, enrich them with pizza names and append them to a table."""
    return orders.cleaned_items_job(
        read_stream(spark, source_dir, "customer_orders"),
        read_table(spark, source_dir, "pizza_names"),
        subfolder(resolve_output_folder(spark, output_dir), "stream_clean_order_items"),
    ).run(every)


def stream_hourly_volume(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    days_per_bucket: int = DAYS_PER_PERIOD,
) -> DataFrame:
    """Maintain pizza and order counts in hourly tumbling windows."""
    return orders.hourly_volume_job(
        read_stream(spark, source_dir, "customer_orders"),
        subfolder(resolve_output_folder(spark, output_dir), "stream_hourly_volume"),
        days_per_bucket=days_per_bucket,
    ).run(every)


def stream_extras_demand(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain request counts for each extra topping in 24-hour sliding windows."""
    return orders.extras_demand_job(
        read_stream(spark, source_dir, "customer_orders"),
        read_table(spark, source_dir, "pizza_toppings"),
        subfolder(resolve_output_folder(spark, output_dir), "stream_extras_demand"),
    ).run(every)


def stream_loyalty_points(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a running points balance for each member."""
    return loyalty.points_balances_job(
        read_stream(spark, source_dir, "purchases"),
        *load(spark, source_dir, "menu", "members"),
        subfolder(resolve_output_folder(spark, output_dir), "stream_loyalty_points"),
    ).run(every)


def stream_order_pickups(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    days_per_bucket: int = DAYS_PER_PERIOD,
) -> DataFrame:
    """Join the order and pickup streams and append the wait time for each match."""
    return deliveries.order_pickups_job(
        read_stream(spark, source_dir, "customer_orders"),
        read_stream(spark, source_dir, "runner_orders"),
        subfolder(resolve_output_folder(spark, output_dir), "stream_order_pickups"),
        days_per_bucket=days_per_bucket,
    ).run(every)


def stream_delivery_state(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Maintain the latest cleaned delivery state for each corrected order."""
    return deliveries.delivery_state_job(
        read_stream(spark, source_dir, "runner_order_updates"),
        subfolder(resolve_output_folder(spark, output_dir), "stream_delivery_state"),
        ids_per_range=ids_per_range,
    ).run(every)


def stream_runner_shifts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    days_per_bucket: int = DAYS_PER_PERIOD,
) -> DataFrame:
    """Sessionize each courier's pickups into shifts."""
    return deliveries.runner_shifts_job(
        read_stream(spark, source_dir, "runner_orders"),
        subfolder(resolve_output_folder(spark, output_dir), "stream_runner_shifts"),
        days_per_bucket=days_per_bucket,
    ).run(every)
