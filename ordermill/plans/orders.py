"""Reports on order volumes and revenue."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.delivery import orders, revenue
from ordermill.plans.inputs import load


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count ordered pizzas and distinct orders."""
    return orders.order_totals(*load(spark, source_dir, "items"))


def delivered_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count delivered pizzas by product."""
    return orders.delivered_by_product(
        *load(spark, source_dir, "delivered_items", "pizza_names")
    )


def customer_product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count delivered pizzas by customer and product."""
    return orders.customer_product_mix(
        *load(spark, source_dir, "delivered_items", "pizza_names")
    )


def largest_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the delivered order with the most pizzas."""
    return orders.largest_delivery(*load(spark, source_dir, "items", "deliveries"))


def modification_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the modified and unmodified pizzas delivered to each customer."""
    return orders.modification_breakdown(*load(spark, source_dir, "delivered_items"))


def fully_modified_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many delivered pizzas had both exclusions and extras."""
    return orders.fully_modified_items(*load(spark, source_dir, "delivered_items"))


def volume_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count ordered pizzas by hour of day."""
    return orders.volume_by_hour(*load(spark, source_dir, "items"))


def volume_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count ordered pizzas by day of week."""
    return orders.volume_by_weekday(*load(spark, source_dir, "items"))


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct active customers over trailing 7-day and 28-day windows for each day."""
    return orders.approx_active_customers(*load(spark, source_dir, "items"))


def gross_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the list prices of all delivered pizzas."""
    return revenue.gross_revenue(
        *load(spark, source_dir, "delivered_items", "pizza_names")
    )


def revenue_with_extras(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calculate revenue from delivered pizzas, including fees for extras."""
    return revenue.revenue_with_extras(
        *load(spark, source_dir, "delivered_items", "pizza_names")
    )


def net_earnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calculate revenue from delivered orders minus courier pay."""
    return revenue.net_earnings(
        *load(spark, source_dir, "items", "deliveries", "pizza_names")
    )


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate volume, distinct customers and revenue by month and pizza, with subtotals."""
    return revenue.revenue_rollup(
        *load(spark, source_dir, "delivered_items", "pizza_names")
    )


def revenue_lost_to_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate cancelled orders and lost revenue by month and cancellation cause."""
    tables = load(spark, source_dir, "items", "deliveries", "pizza_names")
    return revenue.revenue_lost_to_cancellations(*tables)
