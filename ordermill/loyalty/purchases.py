"""Purchase transformations shared by several reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count

from ordermill.functions.numbers import sum_or_zero


def menu_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Inner join purchases to the menu, adding ``product_name`` and ``price``."""
    return purchases.join(menu, "product_id")


def filter_attributed_purchases(purchases: DataFrame) -> DataFrame:
    """Keep purchases with a non-null ``customer_id`` and ``order_date``."""
    return purchases.filter(
        col("customer_id").isNotNull() & col("order_date").isNotNull()
    )


def visit_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Aggregate menu purchases into ``n_items`` and ``spend`` per customer and date."""
    return (
        menu_purchases(filter_attributed_purchases(purchases), menu)
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("n_items"), sum_or_zero("price").alias("spend"))
    )


def visit_baskets(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Collect the distinct menu ``products`` purchased per customer and date."""
    return (
        menu_purchases(filter_attributed_purchases(purchases), menu)
        .groupBy("customer_id", "order_date")
        .agg(collect_set("product_id").alias("products"))
    )
