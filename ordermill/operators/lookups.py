"""Mapping arrays of ids to values through a lookup table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from ordermill.operators.joins import skew_join

# Maximum number of entries inlined in the query plan as a map literal, which Spark scans linearly.
MAX_INLINE_ENTRIES = 500


def map_ids_to_values(
    df: DataFrame,
    id_arrays: Mapping[str, Column],
    lookup_df: DataFrame,
    max_inline_entries: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Add a column of values for each non-null array of ids, preserving order and duplicates.

    ``lookup_df`` has two columns, a unique id and its value. Unknown ids and null values are
    skipped. A small lookup table is inlined as a map literal to avoid a shuffle. A larger one is
    joined to the distinct arrays.
    """
    lookup_df = lookup_df.toDF("id", "value").dropna()
    entries = lookup_df.take(max_inline_entries + 1)
    if len(entries) > max_inline_entries:
        for output_col, ids in id_arrays.items():
            df = _map_ids_by_join(
                df.withColumn("_ids", ids), lookup_df, output_col
            ).drop("_ids")
        return df

    lookup_map = map_from_arrays(
        *(
            lit([entry[field.name] for entry in entries]).cast(
                ArrayType(field.dataType)
            )
            for field in lookup_df.schema
        )
    )
    return df.withColumns(
        {
            output_col: array_compact(
                transform(ids, lambda element: lookup_map[element])
            )
            for output_col, ids in id_arrays.items()
        }
    )


def _map_ids_by_join(df: DataFrame, lookup_df: DataFrame, output_col: str) -> DataFrame:
    arrays = df.select("_ids").distinct()
    elements = arrays.select("_ids", posexplode("_ids").alias("position", "id"))
    values = sort_array(collect_list(struct("position", "value")))["value"]
    mapped = (
        skew_join(elements, lookup_df, "id")
        .groupBy("_ids")
        .agg(values.alias(output_col))
    )
    return skew_join(df, mapped, "_ids", "left").withColumn(
        output_col, coalesce(output_col, array())
    )
