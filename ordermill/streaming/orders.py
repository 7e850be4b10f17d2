"""Streaming jobs for order items. Each takes the raw orders stream and a dedicated folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ordermill.delivery.cleaning import clean_order_items
from ordermill.delivery.toppings import explode_topping_requests
from ordermill.functions.times import hour_start
from ordermill.sources.bucketing import DAYS_PER_PERIOD, ByPeriod
from ordermill.sources.folders import subfolder
from ordermill.sources.versioned import VersionedTable
from ordermill.streaming.job import (
    StreamingJob,
    cached,
    foreach_batch,
    get_job_table,
    build_upsert_job,
)

# Tables with a few rows per hour stay small at any input volume, so a bucket can span a year.
_DAYS_PER_SUMMARY_BUCKET = 365


def cleaned_items_job(
    customer_orders: DataFrame, pizza_names: DataFrame, folder: str
) -> StreamingJob:
    """Clean each order item, enrich it with the pizza name and append it exactly once."""
    enriched_items = clean_order_items(customer_orders).join(
        pizza_names, "pizza_id", "left"
    )
    output_df = enriched_items.select(
        "order_id",
        "customer_id",
        "pizza_id",
        "pizza_name",
        "exclusions",
        "extras",
        "order_time",
    )
    output_path = subfolder(folder, "result")
    writer = output_df.writeStream.format("parquet").option("path", output_path)
    reader = output_df.sparkSession.read.schema(output_df.schema)
    return StreamingJob(writer, folder, lambda: reader.parquet(output_path))


def extras_demand_job(
    customer_orders: DataFrame,
    toppings: DataFrame,
    folder: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamingJob:
    """Maintain request counts for each extra topping over sliding windows."""
    window = F.window("order_time", window_duration, slide_duration)
    request_counts = (
        explode_topping_requests(clean_order_items(customer_orders), toppings, "extras")
        .groupBy(window, "topping_id")
        .agg(count("*").alias("n_requests"))
        .select(col("window.start").alias("window_start"), "topping_id", "n_requests")
    )
    bucketing = ByPeriod("window_start", _DAYS_PER_SUMMARY_BUCKET)
    return build_upsert_job(
        request_counts, ["window_start", "topping_id"], bucketing, folder
    )


def hourly_volume_job(
    customer_orders: DataFrame, folder: str, days_per_bucket: int = DAYS_PER_PERIOD
) -> StreamingJob:
    """Maintain the item count and exact distinct order count for each clock hour.

    A deduplication table of each hour's orders keeps late-arriving items from counting as new orders.
    """
    timestamped_orders = customer_orders.filter(col("order_time").isNotNull())
    items = timestamped_orders.select(
        hour_start(col("order_time")).alias("hour_start"), "order_id"
    )
    dedup_table = get_job_table(
        items, folder, "seen", ByPeriod("hour_start", days_per_bucket), "order_id"
    )
    volumes_table = VersionedTable(
        items.sparkSession,
        subfolder(folder, "result"),
        "hour_start timestamp_ntz, n_items bigint, n_orders bigint",
        ByPeriod("hour_start", _DAYS_PER_SUMMARY_BUCKET),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_orders = dedup_table.read(
            parts=dedup_table.append_unseen(batch, batch_id).added
        )
        counts = _with_counts(batch, n_items=1).union(
            _with_counts(new_orders, n_orders=1)
        )
        with cached(_aggregate_volumes(counts)) as increments:
            volumes_table.upsert(
                increments, ["hour_start"], _aggregate_volumes, batch_id
            )

    return StreamingJob(foreach_batch(items, process_batch), folder, volumes_table.read)


def _with_counts(df: DataFrame, n_items: int = 0, n_orders: int = 0) -> DataFrame:
    return df.withColumns({"n_items": lit(n_items), "n_orders": lit(n_orders)})


def _aggregate_volumes(volumes: DataFrame) -> DataFrame:
    return volumes.groupBy("hour_start").agg(
        F.sum("n_items").alias("n_items"), F.sum("n_orders").alias("n_orders")
    )
