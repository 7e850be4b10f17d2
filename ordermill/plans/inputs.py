"""Load source and derived input tables for jobs."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.delivery.cleaning import clean_deliveries, clean_order_items
from ordermill.delivery.corrections import clean_updates
from ordermill.delivery.pay import paid_trips
from ordermill.delivery.per_order import delivered_items
from ordermill.sources.tables import read_table

# Maps each derived table to its transformation and upstream dependencies.
_DERIVED_TABLES = {
    "items": (clean_order_items, ["customer_orders"]),
    "deliveries": (clean_deliveries, ["runner_orders"]),
    "updates": (clean_updates, ["runner_order_updates"]),
    "paid_trips": (paid_trips, ["deliveries"]),
    "delivered_items": (delivered_items, ["items", "deliveries"]),
}


def load(spark: SparkSession, source_dir: str, *table_names: str) -> list[DataFrame]:
    """Load source tables, or derived tables such as ``items`` and ``deliveries``."""
    return [_load_table(spark, source_dir, table_name) for table_name in table_names]


def _load_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    if table_name not in _DERIVED_TABLES:
        return read_table(spark, source_dir, table_name)
    transform, dependencies = _DERIVED_TABLES[table_name]
    return transform(*load(spark, source_dir, *dependencies))
