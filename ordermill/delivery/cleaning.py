"""Clean the two raw logs. Both steps preserve all rows, need no shuffle and support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ordermill.functions import parsing

# The valid ratings, from worst to best.
VALID_RATINGS = (1, 2, 3, 4, 5)


def clean_deliveries(runner_orders: DataFrame, *also_keep: str) -> DataFrame:
    """Parse the free-text columns of the courier log; unparseable values become null.

    ``duration_min`` parses only two characters to match the original reports, so it is wrong for
    many short and all very long trips. New code should use ``duration_min_corrected``.
    """
    return runner_orders.select(
        "order_id",
        "runner_id",
        parsing.parse_timestamp(col("pickup_time")).alias("pickup_time"),
        parsing.parse_kilometres(col("distance")).alias("distance_km"),
        parsing.parse_two_character_minutes(col("duration")).alias("duration_min"),
        parsing.parse_minutes(col("duration")).alias("duration_min_corrected"),
        parsing.parse_cancellation(col("cancellation")).alias("cancellation"),
        *also_keep,
    )


def clean_order_items(customer_orders: DataFrame) -> DataFrame:
    """Normalise missing-value placeholders in ``exclusions`` and ``extras`` to null."""
    return customer_orders.withColumns(
        {name: parsing.null_if_missing(col(name)) for name in ("exclusions", "extras")}
    )


def is_delivered() -> Column:
    """Return whether a cleaned handover was delivered, i.e. not cancelled."""
    return col("cancellation").isNull()


def is_modified() -> Column:
    """Return whether a cleaned item has exclusions or extras."""
    return col("exclusions").isNotNull() | col("extras").isNotNull()


def is_valid_rating() -> Column:
    """Return whether ``rating`` is in the valid range, or null for a null rating."""
    return col("rating").between(min(VALID_RATINGS), max(VALID_RATINGS))
