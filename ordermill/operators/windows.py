"""Running totals, lag and lead for window partitions that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lead, lit, max_by, min_by, struct

_NO_COLUMNS: Mapping[str, Column] = MappingProxyType({})


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None,
    *,
    totals: Mapping[str, Column] = _NO_COLUMNS,
    previous: Mapping[str, Column] = _NO_COLUMNS,
    following: Mapping[str, Column] = _NO_COLUMNS,
) -> DataFrame:
    """Add window columns partitioned by non-null ``keys`` and sorted ascending by ``order_by``.

    ``totals`` are running sums that include the current row. ``previous`` and ``following`` are
    lag and lead values, null at the partition boundaries. ``order_by`` must be unique within a
    partition.

    ``block`` splits each partition into blocks for separate tasks, e.g. by the week of a timestamp.
    It must be non-null and non-decreasing along ``order_by``. One summary row per block propagates
    values across block boundaries. Pass ``None`` if the partitions are known to be small.
    """
    if block is None:
        return df.withColumns(
            _build_window_columns(keys, order_by, totals, previous, following)
        )

    # Wrap lag and lead values in a struct to distinguish a null value from a missing row.
    previous = {name: struct(value.alias("value")) for name, value in previous.items()}
    following = {
        name: struct(value.alias("value")) for name, value in following.items()
    }
    block_keys = [*keys, "_block"]
    df = df.withColumn("_block", block)
    boundary_df = _compute_block_boundary_values(
        df, keys, order_by, totals, previous, following
    )
    block_cols = _build_window_columns(
        block_keys, order_by, totals, previous, following
    )

    columns = {
        name: block_cols[name] + coalesce(f"_carried_{name}", lit(0)) for name in totals
    }
    for name in (*previous, *following):
        columns[name] = coalesce(block_cols[name], f"_carried_{name}")["value"]
    temp_cols = [name for name in boundary_df.columns if name not in keys]
    return (
        df.join(boundary_df, block_keys, "left").withColumns(columns).drop(*temp_cols)
    )


def _compute_block_boundary_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
    following: Mapping[str, Column],
) -> DataFrame:
    """For each block, return the totals of preceding blocks and its boundary lag/lead values."""
    sort_key = struct(*order_by)
    summary_df = df.groupBy(*keys, "_block").agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(max_by(value, sort_key).alias(name) for name, value in previous.items()),
        *(min_by(value, sort_key).alias(name) for name, value in following.items()),
    )
    window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return summary_df.select(
        *keys,
        "_block",
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in totals
        ),
        *(lag(name).over(window).alias(f"_carried_{name}") for name in previous),
        *(lead(name).over(window).alias(f"_carried_{name}") for name in following),
    )


def _build_window_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
    following: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        **{
            name: F.sum(value).over(cumulative_window) for name, value in totals.items()
        },
        **{name: lag(value).over(window) for name, value in previous.items()},
        **{name: lead(value).over(window) for name, value in following.items()},
    }
