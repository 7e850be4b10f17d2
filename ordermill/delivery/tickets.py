"""Kitchen tickets and receipt lines, with one row per ordered pizza."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    size,
    sort_array,
    spark_partition_id,
    transform,
    when,
)

from ordermill.delivery.catalogue import parse_recipes
from ordermill.delivery.cleaning import is_modified
from ordermill.functions.parsing import LIST_SEPARATOR, parse_id_list, split_list
from ordermill.operators.lookups import map_ids_to_values
from ordermill.operators.ranking import add_row_numbers

# Label prefix for the topping names of each modifier column.
LABEL_HEADINGS = {"exclusions": " - Exclude ", "extras": " - Extra "}


def order_item_modifiers(items: DataFrame) -> DataFrame:
    """Number each order's pizzas and split exclusions and extras into unvalidated string arrays."""
    return add_row_numbers(
        items, "order_id", ["pizza_id", "exclusions", "extras"]
    ).select(
        "order_id",
        col("number").cast("int").alias("pizza_number_in_order"),
        split_list(col("exclusions")).alias("exclusions"),
        split_list(col("extras")).alias("extras"),
    )


def order_item_labels(
    items: DataFrame, names: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Label each known pizza, e.g. ``'Garden - Exclude basil - Extra corn'``, sorted by order."""
    id_lists = {
        f"{column}_names": parse_id_list(col(column)) for column in LABEL_HEADINGS
    }
    parts = [col("pizza_name")]
    for names_column, heading in zip(id_lists, LABEL_HEADINGS.values()):
        section = concat(lit(heading), array_join(names_column, LIST_SEPARATOR))
        parts.append(when(size(names_column) > 0, section))
    label = when(coalesce(*parts).isNotNull(), concat_ws("", *parts))
    return (
        map_ids_to_values(items.join(names, "pizza_id"), id_lists, toppings).select(
            "order_id", label.alias("order_item")
        )
        # The secondary sort key spreads a very large order across tasks to avoid skew.
        .orderBy("order_id", spark_partition_id())
    )


def kitchen_ingredient_lists(
    items: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """List each pizza's ingredients by name, e.g. ``'capers, 2x rocket'``.

    Ingredients are the recipe minus exclusions, plus all extras. Most pizzas are unmodified, so
    the standard list is precomputed once per recipe.
    """
    formatted = _format_ingredient_counts(col("portions"))
    standard_recipes = map_ids_to_values(
        parse_recipes(recipes), {"portions": col("recipe")}, toppings
    )
    pizzas = items.join(
        standard_recipes.select("pizza_id", "recipe", formatted.alias("standard")),
        "pizza_id",
        "left",
    ).withColumn("excluded", parse_id_list(col("exclusions")))

    included_ids = F.filter(
        "recipe", lambda topping: array_position("excluded", topping) == 0
    )
    portions = concat(coalesce(included_ids, array()), parse_id_list(col("extras")))
    modified_portions = when(is_modified(), portions).otherwise(array())
    ingredients = when(is_modified(), formatted).otherwise(
        coalesce("standard", lit(""))
    )
    return map_ids_to_values(pizzas, {"portions": modified_portions}, toppings).select(
        "order_id", "pizza_id", ingredients.alias("ingredients")
    )


def _format_ingredient_counts(portions: Column) -> Column:
    def add_count_prefix(name: Column) -> Column:
        count = size(portions) - size(array_remove(portions, name))
        return when(count > 1, concat(count, lit("x "), name)).otherwise(name)

    distinct_names = sort_array(array_distinct(portions))
    has_duplicates = size(array_distinct(portions)) < size(portions)
    entries = when(
        has_duplicates, transform(distinct_names, add_count_prefix)
    ).otherwise(distinct_names)
    return array_join(entries, LIST_SEPARATOR)
