"""Jobs that audit source data quality and correction history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ordermill.delivery import corrections
from ordermill.plans.inputs import load
from ordermill.quality import formats
from ordermill.quality.integrity import audit_foreign_key, audit_orders
from ordermill.quality.quarantine import PARSERS, quarantine_invalid_rows
from ordermill.sources.folders import resolve_output_folder, subfolder
from ordermill.sources.tables import read_table


def quarantine_bad_values(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined rows for both raw tables, and return the invalid values."""
    checked_dir = subfolder(resolve_output_folder(spark, output_dir), "checked")
    invalid_dfs = [
        quarantine_invalid_rows(
            read_table(spark, source_dir, table), table, checked_dir
        )
        for table in PARSERS
    ]
    return reduce(DataFrame.unionByName, invalid_dfs)


def raw_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the formats of courier-entered values and report which can be parsed."""
    return formats.raw_format_profile(*load(spark, source_dir, "runner_orders"))


def source_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned, duplicate and invalid source rows per integrity rule."""
    items, deliveries, ratings = load(
        spark, source_dir, "items", "deliveries", "ratings"
    )
    pizza_names, runners = load(spark, source_dir, "pizza_names", "runners")
    purchases, menu = load(spark, source_dir, "purchases", "menu")
    audit_dfs = [
        audit_foreign_key("unknown_product", purchases, menu, "product_id"),
        audit_foreign_key("unknown_pizza", items, pizza_names, "pizza_id"),
        audit_foreign_key("unknown_runner", deliveries, runners, "runner_id"),
        audit_orders(items, deliveries, ratings),
    ]
    return reduce(DataFrame.unionByName, audit_dfs)


def delivery_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each corrected order's courier and cancellation status."""
    return corrections.delivery_version_history(
        *load(spark, source_dir, "runner_order_updates")
    )
