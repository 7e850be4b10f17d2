"""Reports on recipes, toppings and order items."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.delivery import catalogue, tickets, toppings
from ordermill.plans.inputs import load


def recipe_ingredients(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each pizza's standard ingredients by name."""
    tables = load(spark, source_dir, "pizza_recipes", "pizza_names", "pizza_toppings")
    return catalogue.recipe_ingredients(*tables)


def top_extra(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most frequently added topping."""
    return toppings.top_extra(*load(spark, source_dir, "items", "pizza_toppings"))


def top_exclusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most frequently excluded topping."""
    return toppings.top_exclusion(*load(spark, source_dir, "items", "pizza_toppings"))


def topping_request_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute extra and exclusion rates by pizza and topping."""
    tables = load(spark, source_dir, "items", "pizza_recipes", "pizza_toppings")
    return toppings.topping_request_rates(*tables)


def ingredient_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the portions of each ingredient delivered per day."""
    tables = load(
        spark, source_dir, "items", "deliveries", "pizza_recipes", "pizza_toppings"
    )
    return toppings.ingredient_usage(*tables)


def frequent_extra_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find frequent itemsets of extras ordered on the same pizza."""
    return toppings.frequent_extra_sets(
        *load(spark, source_dir, "items", "pizza_toppings")
    )


def approx_common_customisations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the most common pizza customisations."""
    return toppings.approx_common_customisations(*load(spark, source_dir, "items"))


def order_item_modifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number the pizzas in each order and return their exclusions and extras as arrays."""
    return tickets.order_item_modifiers(*load(spark, source_dir, "items"))


def order_item_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a human-readable label for each ordered pizza."""
    tables = load(spark, source_dir, "items", "pizza_names", "pizza_toppings")
    return tickets.order_item_labels(*tables)


def kitchen_ingredient_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the final ingredient list for each ordered pizza."""
    tables = load(spark, source_dir, "items", "pizza_recipes", "pizza_toppings")
    return tickets.kitchen_ingredient_lists(*tables)
