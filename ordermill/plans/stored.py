"""Jobs that create or update a persisted table and return its resulting contents."""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermill.delivery import catalogue, pay, per_order, ratings
from ordermill.delivery.corrections import CourierLog
from ordermill.delivery.earnings import DailyEarnings, assign_load_number
from ordermill.plans.inputs import load
from ordermill.sources.bucketing import IDS_PER_RANGE
from ordermill.sources.folders import resolve_output_folder, subfolder
from ordermill.sources.schemas import SCHEMAS
from ordermill.sources.storage import (
    materialize,
    recreate_catalog_table,
    release,
    replace_table,
)
from ordermill.sources.tables import read_table

RATINGS_TABLE = "ordermill_ratings"

# Start dates of the second and third incremental loads of the earnings history.
LOAD_STARTS = (date(2021, 5, 1), date(2021, 6, 1))
_LOG_TIMES = {
    "items": "order_time",
    "deliveries": "pickup_time",
    "runner_order_updates": "updated_at",
}

# New pizzas to add to the catalogue.
NEW_PRODUCTS = [
    {
        "pizza_id": 3,
        "pizza_name": "Supreme",
        "toppings": "1, 2, 3, 4, 5, 6, 7, 8, 9, 10",
    },
]


def clean_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the courier log with typed columns."""
    [deliveries] = load(spark, source_dir, "deliveries")
    return replace_table(
        deliveries, resolve_output_folder(spark, output_dir), "clean_deliveries"
    )


def clean_order_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order items with missing exclusions and extras normalized to null."""
    [items] = load(spark, source_dir, "items")
    return replace_table(
        items, resolve_output_folder(spark, output_dir), "clean_order_items"
    )


def replace_ratings(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    table: str = RATINGS_TABLE,
) -> DataFrame:
    """Recreate the ratings catalog table and populate it from the source."""
    folder = resolve_output_folder(spark, output_dir)
    ratings_df = read_table(spark, source_dir, "ratings")
    return recreate_catalog_table(
        ratings_df, table, SCHEMAS["ratings"], folder, "replace_ratings"
    )


def delivery_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Load the ratings, then report each rated order's customer, courier, timing and size."""
    stored_ratings = replace_ratings(spark, source_dir, output_dir)
    items, deliveries = load(spark, source_dir, "items", "deliveries")
    return ratings.delivery_report(items, deliveries, stored_ratings, corrected)


def delivery_report_corrected(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the delivery report without wrapping waits at 60 minutes or truncating durations."""
    return delivery_report(spark, source_dir, output_dir, corrected=True)


def add_products(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    products: Sequence[Mapping] = NEW_PRODUCTS,
) -> DataFrame:
    """Overwrite the catalogue from the source tables, then append the new pizzas."""
    folder = subfolder(resolve_output_folder(spark, output_dir), "catalogue")
    catalogue.write_catalogue(
        *load(spark, source_dir, "pizza_names", "pizza_recipes"), folder
    )
    fields = {
        "pizza_id": pa.int64(),
        "pizza_name": pa.string(),
        "toppings": pa.string(),
    }
    new_products = spark.createDataFrame(
        pa.Table.from_pylist(list(products), pa.schema(fields))
    )
    return catalogue.add_products(new_products, folder)


def order_facts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order fact table, with one cleaned row per order."""
    facts = per_order.order_facts(
        *load(spark, source_dir, "items", "deliveries", "ratings")
    )
    return replace_table(facts, resolve_output_folder(spark, output_dir), "order_facts")


def merge_delivery_updates(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Upsert late-arriving corrections into the stored courier log.

    The first run copies ``runner_orders``. Later runs against the same folder write only new data.
    """
    folder = subfolder(resolve_output_folder(spark, output_dir), "courier_log")
    courier_log = CourierLog(spark, folder, ids_per_range)
    courier_log.load(read_table(spark, source_dir, "runner_orders"))
    courier_log.merge(read_table(spark, source_dir, "runner_order_updates"))
    return courier_log.read()


def daily_earnings_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Apply new orders and late-arriving corrections to the daily earnings table.

    Later runs against the same folder recompute only the days that changed.
    """
    folder = subfolder(resolve_output_folder(spark, output_dir), "daily_earnings")
    earnings = DailyEarnings(spark, folder, ids_per_range=ids_per_range)
    earnings.load(*load(spark, source_dir, "items", "deliveries", "pizza_names"))
    earnings.refresh(read_table(spark, source_dir, "runner_order_updates"))
    return earnings.read()


def daily_earnings_append(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
    load_number: int | None = None,
    load_starts: Sequence[date] = LOAD_STARTS,
) -> DataFrame:
    """Load the logs incrementally into the daily earnings table and return a snapshot per load.

    The history is split into loads at ``load_starts``. To append a subsequent load, pass a
    ``source_dir`` containing only the new rows, along with the next ``load_number``.
    """
    folder = subfolder(
        resolve_output_folder(spark, output_dir), "daily_earnings_by_load"
    )
    earnings = DailyEarnings(spark, folder, ids_per_range=ids_per_range)
    *logs, pizza_names = load(spark, source_dir, *_LOG_TIMES, "pizza_names")
    if load_number is not None:
        earnings.append(load_number, *logs, pizza_names)
        return earnings.history()
    load_number_cols = [
        assign_load_number(ts_col, load_starts) for ts_col in _LOG_TIMES.values()
    ]
    for current_load in range(1, len(load_starts) + 2):
        batches = (
            df.filter(col == current_load) for df, col in zip(logs, load_number_cols)
        )
        earnings.append(current_load, *batches, pizza_names)
    return earnings.history()


def runner_pay_adjustments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger of courier pay adjustments caused by each late-arriving correction.

    The existing table is replaced only after the ledger is reconciled with the corrected log.
    """
    trips, updates = load(spark, source_dir, "paid_trips", "updates")
    trips = materialize(trips)
    ledger = materialize(pay.pay_adjustments(trips, updates))
    pay.reconcile(ledger, trips, updates)
    published = replace_table(
        ledger, resolve_output_folder(spark, output_dir), "runner_pay_adjustments"
    )
    release(trips, ledger)
    return published
