"""Customer spend and purchase reports. Null customer IDs and product names each form one group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, desc

from ordermill.loyalty.purchases import menu_purchases
from ordermill.operators.ranking import get_top_per_group, top_k


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's total menu spend, or null if none of their products has a price."""
    priced_purchases = menu_purchases(purchases, menu)
    return priced_purchases.groupBy("customer_id").agg(
        F.sum("price").alias("total_amt_spent")
    )


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Count distinct purchase dates per customer."""
    return purchases.groupBy("customer_id").agg(
        count_distinct("order_date").alias("visit_days")
    )


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the distinct product names each customer bought on their first purchase date.

    Null dates sort last, so undated purchases count only if the customer has no dated ones.
    """
    first_dates = purchases.groupBy("customer_id", "product_id").agg(
        F.min("order_date").alias("since")
    )
    first_products = get_top_per_group(
        menu_purchases(first_dates, menu), "customer_id", asc_nulls_last("since")
    )
    return first_products.select("customer_id", "product_name").distinct()


def product_popularity(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Count purchases per product name. ``is_top`` flags the best seller, breaking ties by name."""
    counts = _count_purchases(purchases, menu, "product_name")
    best_seller = top_k(counts, "times_purchased", "product_name").select(
        "product_name"
    )
    return counts.withColumn(
        "is_top", col("product_name").eqNullSafe(best_seller.scalar())
    )


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's most frequently purchased product names, including ties."""
    counts = _count_purchases(purchases, menu, "customer_id", "product_name")
    return get_top_per_group(counts, "customer_id", desc("times_purchased"))


def _count_purchases(purchases: DataFrame, menu: DataFrame, *keys: str) -> DataFrame:
    return (
        menu_purchases(purchases, menu)
        .groupBy(*keys)
        .agg(count("*").alias("times_purchased"))
    )
