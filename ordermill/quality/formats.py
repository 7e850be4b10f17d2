"""Format profiling for the raw timestamps, distances and durations entered by couriers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from ordermill.functions.parsing import null_if_missing, parse_minutes
from ordermill.quality.quarantine import PARSERS

FREE_TEXT = "<free text>"

# A format has up to 24 characters, at least one digit and at most one word. The rest is free text.
_FORMAT = r"(?s)\A(?=.{1,24}\z)(?=.*[0-9])\P{L}*\p{L}*\P{L}*\z"
_CORRECTED_PARSERS = {"duration": parse_minutes}


def raw_format_profile(runner_orders: DataFrame) -> DataFrame:
    """Count total and parseable values by format pattern for each manually entered column.

    ``shape`` is the text with every digit masked as 9, such as ``'9.9 km'``, or ``FREE_TEXT``.
    A frequent pattern with a low ``n_readable`` count is a format worth supporting in the parser.
    ``n_readable_originally`` counts the values that the original parser also parses correctly.
    The original duration parser reads only two characters.
    """
    profile_structs = []
    for column_name, original_parser in PARSERS["runner_orders"].items():
        raw_value = col(column_name)
        parsed_value = _CORRECTED_PARSERS.get(column_name, original_parser)(raw_value)
        profile_structs.append(
            struct(
                lit(column_name).alias("column_name"),
                _format_pattern(null_if_missing(raw_value)).alias("shape"),
                parsed_value.isNotNull().alias("readable"),
                (original_parser(raw_value) == parsed_value).alias(
                    "readable_originally"
                ),
            )
        )
    return (
        runner_orders.select(inline(array(*profile_structs)))
        .filter(col("shape").isNotNull())
        .groupBy("column_name", "shape")
        .agg(
            count("*").alias("n_values"),
            count_if("readable").alias("n_readable"),
            count_if("readable_originally").alias("n_readable_originally"),
        )
    )


def _format_pattern(text: Column) -> Column:
    masked = regexp_replace(text, "[0-8]", "9")
    return when(text.rlike(_FORMAT), masked).when(text.isNotNull(), FREE_TEXT)
