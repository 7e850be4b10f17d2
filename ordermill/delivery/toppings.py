"""Topping demand reports. Lists are exploded and pre-aggregated before any shuffle."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from ordermill.delivery.catalogue import parse_recipes
from ordermill.delivery.cleaning import is_modified
from ordermill.delivery.per_order import delivered_items
from ordermill.functions.numbers import sum_or_zero
from ordermill.functions.parsing import (
    LIST_SEPARATOR,
    parse_id_list,
    parse_integer,
    split_list,
)
from ordermill.operators.frequent import frequent_itemsets, heavy_hitters
from ordermill.operators.lookups import map_ids_to_values
from ordermill.operators.ranking import top_k
from ordermill.sources.storage import materialize


def explode_topping_requests(
    items: DataFrame, toppings: DataFrame, column: str
) -> DataFrame:
    """Explode the list in ``column``, keeping only known toppings. Supports streaming input."""
    elements = items.withColumn("element", explode(split_list(col(column))))
    requests = elements.withColumn("topping_id", parse_integer(col("element"))).drop(
        "element"
    )
    return requests.join(toppings, "topping_id")


def top_extra(items: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """Find the ``k`` topping names most often added, including in cancelled orders."""
    return _get_most_requested(items, toppings, "extras", k)


def top_exclusion(items: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """Find the ``k`` topping names most often excluded, including in cancelled orders."""
    return _get_most_requested(items, toppings, "exclusions", k)


def topping_request_rates(
    items: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Compute the share of each pizza's items that add or exclude each topping."""
    totals = items.groupBy("pizza_id").agg(F.count("*").alias("n_ordered"))
    in_recipe = coalesce(array_contains("recipe", col("topping_id")), lit(False))
    return (
        _count_array_elements(
            items,
            ["pizza_id"],
            extra=_parse_distinct_ids("extras"),
            exclusion=_parse_distinct_ids("exclusions"),
        )
        .join(toppings, "topping_id")
        .join(totals, "pizza_id")
        .join(parse_recipes(recipes), "pizza_id", "left")
        .select(
            "pizza_id",
            "topping_id",
            "kind",
            col("count").alias("n_items"),
            (col("count") / col("n_ordered")).alias("share"),
            in_recipe.alias("in_recipe"),
        )
    )


def ingredient_usage(
    items: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Sum the portions of each topping per day, counting each delivered item once.

    Items, exclusions and extras are pre-aggregated before the recipe join, so recipes are
    exploded once per day and pizza instead of once per item.
    """
    counts = _count_array_elements(
        delivered_items(
            items.withColumn("order_date", to_date("order_time")), deliveries
        ),
        ["order_date", "pizza_id"],
        item=array(lit(None)),
        exclusion=_parse_distinct_ids("exclusions"),
        extra=parse_id_list(col("extras")),
    )
    kind = col("kind")
    topping_id = col("topping_id")
    count = col("count")
    affected_ids = (
        when(kind == "item", col("recipe"))
        .when(kind == "exclusion", F.filter("recipe", lambda x: x == topping_id))
        .otherwise(array(topping_id))
    )
    delta = when(kind == "exclusion", -count).otherwise(count)
    return (
        counts.join(parse_recipes(recipes), "pizza_id", "left")
        .select(
            "order_date",
            explode(affected_ids).alias("topping_id"),
            delta.alias("change"),
        )
        .join(toppings, "topping_id")
        .groupBy("order_date", "topping_id", "topping_name")
        .agg(F.sum("change").alias("n_portions"))
        .filter(col("n_portions") > 0)
    )


def frequent_extra_sets(
    items: DataFrame,
    toppings: DataFrame,
    min_share: Fraction = Fraction(1, 100),
    min_baskets: int = 10,
) -> DataFrame:
    """Find frequent itemsets of known extras, of any size, treating each pizza as a basket.

    Support must reach both ``min_baskets`` and ``min_share`` of the pizzas with a known extra.
    """
    extras_counts = items.groupBy("extras").agg(F.count("*").alias("weight"))
    known_ids = toppings.select("topping_id", "topping_id")
    baskets = materialize(
        map_ids_to_values(
            extras_counts,
            {"items": sort_array(_parse_distinct_ids("extras"))},
            known_ids,
        )
        .groupBy("items")
        .agg(F.sum("weight").alias("weight"))
    ).filter(size("items") > 0)
    n_baskets = baskets.agg(sum_or_zero("weight")).first()[0]
    return frequent_itemsets(
        baskets, max(min_baskets, math.ceil(min_share * n_baskets))
    ).select(
        array_join(col("itemset").cast("array<string>"), LIST_SEPARATOR).alias(
            "topping_ids"
        ),
        size("itemset").alias("set_size"),
        col("support").alias("n_baskets"),
    )


def approx_common_customisations(
    items: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find pizza and modifier combinations that make up ``min_share`` of modified items."""
    combinations = items.filter(is_modified()).select(
        "pizza_id", "exclusions", "extras"
    )
    return heavy_hitters(combinations, min_share).withColumnRenamed("count", "n_items")


def _get_most_requested(
    items: DataFrame, toppings: DataFrame, column: str, k: int
) -> DataFrame:
    requests = explode_topping_requests(items, toppings, column)
    counts = requests.groupBy("topping_name").agg(F.count("*").alias("n_requests"))
    return top_k(counts, "n_requests", "topping_name", k)


def _parse_distinct_ids(column: str) -> Column:
    return array_distinct(parse_id_list(col(column)))


def _count_array_elements(
    items: DataFrame, keys: list[str], **arrays: Column
) -> DataFrame:
    """Count the elements of several id arrays in one pass; ``kind`` identifies the source array."""
    tagged_arrays = [
        struct(lit(kind).alias("kind"), ids.alias("ids"))
        for kind, ids in arrays.items()
    ]
    return (
        items.select(*keys, inline(array(*tagged_arrays)))
        .select(*keys, "kind", explode("ids").alias("topping_id"))
        .groupBy(*keys, "kind", "topping_id")
        .count()
    )
