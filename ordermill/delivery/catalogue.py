"""The catalogue of pizzas and their recipes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from ordermill.functions.parsing import LIST_SEPARATOR, parse_id_list
from ordermill.sources.storage import append_to_table, replace_table


def parse_recipes(recipes: DataFrame) -> DataFrame:
    """Return each ``pizza_id`` with its ``recipe`` as an array of topping ids."""
    return recipes.select("pizza_id", parse_id_list(col("toppings")).alias("recipe"))


def recipe_ingredients(
    recipes: DataFrame, pizza_names: DataFrame, toppings: DataFrame
) -> DataFrame:
    """List the standard toppings per pizza name, ordered by pizza id and recipe position."""
    recipe_toppings = parse_recipes(recipes).select(
        "pizza_id", posexplode("recipe").alias("position", "topping_id")
    )
    sorted_toppings = sort_array(
        collect_list(struct("pizza_id", "position", "topping_name"))
    )
    return (
        recipe_toppings.join(pizza_names, "pizza_id")
        .join(toppings, "topping_id")
        .groupBy("pizza_name")
        .agg(
            array_join(sorted_toppings["topping_name"], LIST_SEPARATOR).alias(
                "ingredients"
            )
        )
    )


def write_catalogue(pizza_names: DataFrame, recipes: DataFrame, base_dir: str) -> None:
    """Create or overwrite both catalogue tables in ``base_dir``."""
    replace_table(pizza_names, base_dir, "pizza_names")
    replace_table(recipes, base_dir, "pizza_recipes")


def add_products(products: DataFrame, base_dir: str) -> DataFrame:
    """Append pizzas to the catalogue in ``base_dir`` and return the full catalogue.

    ``products`` has ``pizza_id``, ``pizza_name`` and ``toppings``. Rows are not validated or
    deduplicated, so a job that may be rerun should call :func:`write_catalogue` first.
    """
    pizza_names = append_to_table(products, base_dir, "pizza_names")
    recipes = append_to_table(products, base_dir, "pizza_recipes")
    return pizza_names.join(recipes, "pizza_id")
