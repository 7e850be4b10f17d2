"""Top-k rows, row numbers, medians and quantile bounds, without sorting a hot key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    count,
    desc,
    floor,
    isnull,
    log2,
    max_by,
    signum,
    struct,
    when,
)

from ordermill.functions.numbers import integer_divide
from ordermill.operators.hot_keys import (
    replicate_rows,
    split_hot_keys,
    with_range_blocks,
)
from ordermill.operators.joins import skew_join
from ordermill.operators.windows import add_window_columns

_BLOCKS_PER_DOUBLING = 16


def ascending(*names: str) -> list[Column]:
    """Return sort expressions in the order used by all reports: ascending, with nulls last."""
    return [asc_nulls_last(name) for name in names]


def top_k(df: DataFrame, score_col: str, tiebreak_col: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` rows by ``score_col``, breaking ties by ascending ``tiebreak_col``."""
    return df.orderBy(desc(score_col), *ascending(tiebreak_col)).limit(k)


def get_top_per_group(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return each key's top rows by ``order_by``, including ties, with a ``rank`` of 1.

    Pass pre-aggregated rows: all tied rows for a key are shuffled to one task.
    """
    rank = F.rank().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") == 1)


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Return each key's latest row by ``order_by``, with ``summed`` columns totalled per key.

    Unlike a window, this allows partial aggregation before the shuffle.
    """
    record = struct(*(name for name in df.columns if name not in (key, *summed)))
    latest_df = df.groupBy(key).agg(
        max_by(record, struct(*order_by)).alias("latest"),
        *(F.sum(name).alias(name) for name in summed),
    )
    return latest_df.select(key, "latest.*", *summed).select(*df.columns)


def add_row_numbers(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Number the rows of each non-null ``key`` from 1, sorted by ``order_by`` with nulls last.

    Returns the ``key``, ``order_by`` and ``number`` columns. Non-skewed keys use a single window.
    Hot-key rows are aggregated to counts, numbered by range block and then expanded again.
    """
    [non_skewed_df], hot_dfs = split_hot_keys([df.select(key, *order_by)], key)
    window = Window.partitionBy(key).orderBy(*ascending(*order_by))
    numbered_df = non_skewed_df.withColumn(
        "number", F.row_number().over(window).cast("bigint")
    )
    if not hot_dfs:
        return numbered_df

    nulls_last = [
        col for name in order_by for col in (isnull(name).alias(f"no_{name}"), name)
    ]
    counts_df = (
        hot_dfs[0]
        .groupBy(key, *order_by)
        .count()
        .withColumn("position", struct(*nulls_last))
    )
    cumulative_df = add_window_columns(
        with_range_blocks(counts_df, [key, "position"]),
        [key],
        ["position"],
        F.col("block"),
        totals={"through": F.col("count")},
    )
    expanded_df = replicate_rows(cumulative_df.drop("position", "block"), "count")
    row_number = F.col("through") - F.col("count") + F.col("copy")
    return numbered_df.unionByName(
        expanded_df.select(key, *order_by, row_number.alias("number"))
    )


def lower_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's exact ``median``, ignoring nulls and using the lower one for even counts.

    Only a histogram is sorted, so this suits low-cardinality values, such as rounded numbers.
    """
    histogram_df = df.groupBy(key, value_col).agg(count(value_col).alias("count"))
    window = Window.partitionBy(key)
    in_upper_half = 2 * F.sum("count").over(window.orderBy(value_col)) >= F.sum(
        "count"
    ).over(window)
    upper_half_df = histogram_df.withColumn("reaches_half", in_upper_half).filter(
        "reaches_half"
    )
    return (
        upper_half_df.filter(F.col("count") > 0)
        .groupBy(key)
        .agg(F.min(value_col).alias("median"))
    )


def quantile_bounds(
    df: DataFrame, key: str, value_col: str, num_bins: int
) -> DataFrame:
    """Return each key's exact ``bounds`` between ``num_bins`` equal-frequency numeric bins.

    Bound ``i`` (1-based) is the smallest value that has at least ``i / num_bins`` of the rows
    strictly below it, or null if there is none. Equal values therefore fall in the same bin.
    """
    histogram_df = df.groupBy(key, value_col).count()
    signed_log = signum(value_col) * log2(1 + F.abs(value_col))
    cumulative_df = add_window_columns(
        histogram_df,
        [key],
        [value_col],
        floor(signed_log * _BLOCKS_PER_DOUBLING),
        totals={"through": F.col("count")},
    )
    sizes_df = histogram_df.groupBy(key).agg(F.sum("count").alias("size"))
    bin_index = integer_divide(
        (F.col("through") - F.col("count")) * num_bins, F.col("size")
    )
    bounds = [F.min(when(bin_index >= i, F.col(value_col))) for i in range(1, num_bins)]
    return (
        skew_join(cumulative_df, sizes_df, key)
        .groupBy(key)
        .agg(array(*bounds).alias("bounds"))
    )
