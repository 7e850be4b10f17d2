"""Quarantine raw rows that contain unparseable values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, forall, lit, when

from ordermill.functions import parsing
from ordermill.sources.storage import replace_table


def _validate_id_list(text: Column) -> Column:
    """Return ``text`` if every list element parses as an integer, otherwise null."""
    elements = parsing.split_list(text)
    return when(forall(elements, lambda x: parsing.parse_integer(x).isNotNull()), text)


# The manually entered columns of each raw table, mapped to the parser that validates them.
PARSERS = {
    "runner_orders": {
        "pickup_time": parsing.parse_timestamp,
        "distance": parsing.parse_kilometres,
        "duration": parsing.parse_two_character_minutes,
    },
    "customer_orders": {"exclusions": _validate_id_list, "extras": _validate_id_list},
}


def quarantine_invalid_rows(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Write the raw ``table`` to ``folder``, partitioned by validity, and return invalid values.

    A single write routes each complete row to either the ``verdict=accepted`` or the
    ``verdict=quarantined`` partition. Missing values are treated as valid.
    """
    invalid_values = {
        name: when(parse(col(name)).isNull(), parsing.null_if_missing(col(name)))
        for name, parse in PARSERS[table].items()
    }
    verdict = when(coalesce(*invalid_values.values()).isNull(), "accepted").otherwise(
        "quarantined"
    )
    stored_df = replace_table(
        df.withColumn("verdict", verdict), folder, table, ["verdict"]
    )
    return (
        stored_df.filter(col("verdict") == "quarantined")
        .withColumns({"source_table": lit(table), **invalid_values})
        .unpivot(
            ["source_table", "order_id"],
            list(invalid_values),
            "column_name",
            "raw_value",
        )
        .filter(col("raw_value").isNotNull())
        .select("source_table", "column_name", "order_id", "raw_value")
    )
