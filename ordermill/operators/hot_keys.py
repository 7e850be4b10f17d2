"""Skew handling that processes hot keys with a separate query plan.

The cheapest plan for per-key work shuffles each table once by key and runs everything else within
partitions, but it puts all rows of a key in one task. A skew-tolerant plan needs several more
shuffles, so hot keys are isolated and only their rows incur that cost.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from ordermill.operators.joins import skew_join
from ordermill.operators.partitions import repartition_by_row_count, count_total_rows
from ordermill.sources.storage import materialize

# Approximate row count at which a key is split across tasks. Configurable per session.
HOT_KEY_ROWS = 50_000
HOT_KEY_ROWS_SETTING = "spark.ordermill.hotKeyRows"

_PROBES_PER_HOT_KEY = 50
# Ratio of a task's join output limit to its input row limit.
_PAIRS_PER_ROW = 20
_MIN_COPIES_PER_CHUNK = 10_000

Join = Callable[[DataFrame, DataFrame], DataFrame]


def split_hot_keys(
    tables: Sequence[DataFrame], key: str, paired: bool = False
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split each table into regular-key and hot-key rows, based on counts across all tables.

    Every row goes to exactly one side, with all other rows of its key. The second list is empty if
    no key is hot. With ``paired`` (many-to-many joins), a key is also hot when the product of its
    two largest per-table row counts reaches the join output limit. Counts are estimated from a
    sample of the key column; a misclassified key affects performance but not the result.
    """
    threshold = _get_hot_key_threshold(tables[0])
    # Two moderate counts can have a large product, which takes a higher sample rate to detect.
    sample_rate = min(1.0, _PROBES_PER_HOT_KEY * (10 if paired else 1) / threshold)
    tagged = (
        table.select(key, lit(i).alias("table")) for i, table in enumerate(tables)
    )
    sample_by_key = (
        reduce(DataFrame.union, tagged)
        .sample(sample_rate, seed=0)
        .dropna()
        .groupBy(key)
    )
    is_hot = count("*") >= sample_rate * threshold
    if paired:
        estimated_counts = [
            count_if(col("table") == i) / sample_rate for i in range(len(tables))
        ]
        sorted_counts = sort_array(array(*estimated_counts), asc=False)
        is_hot |= sorted_counts[0] * sorted_counts[1] >= _PAIRS_PER_ROW * threshold
    hot_keys = sample_by_key.agg(is_hot.alias("is_hot")).filter("is_hot").select(key)
    if hot_keys.isEmpty():
        return list(tables), []
    # Materialize so that both sides see the same keys even when tasks are retried.
    hot_keys = materialize(hot_keys)
    return (
        [skew_join(table, hot_keys, key, "left_anti") for table in tables],
        [skew_join(table, hot_keys, key, "left_semi") for table in tables],
    )


def apply_with_skew_handling(
    tables: Sequence[DataFrame],
    key: str,
    transform: Callable[..., DataFrame],
    paired: bool = False,
) -> DataFrame:
    """Apply ``transform(join, *tables)``, whose aggregations and joins must all include ``key``.

    ``join`` is an inner join of distinct rows on the key; set ``paired`` if it is many-to-many.
    Regular keys are repartitioned into partitions of bounded row count, so neither the join nor
    the aggregations shuffle again. For hot keys, each aggregation combines map-side and each join
    is split across tasks.
    """

    def join_hot_keys(left: DataFrame, right: DataFrame) -> DataFrame:
        # Materialize so that Spark knows both sizes in advance. If it found one side small only
        # after shuffling the other, it would read each hot key in a single task.
        return (block_join if paired else skew_join)(
            materialize(left), materialize(right), key
        )

    regular_tables, hot_tables = split_hot_keys(tables, key, paired)
    n_rows = count_total_rows(tables)
    repartitioned = (
        repartition_by_row_count(table, key, n_rows) for table in regular_tables
    )
    result = transform(lambda a, b: a.join(b, key), *repartitioned)
    return (
        result.unionByName(transform(join_hot_keys, *hot_tables))
        if hot_tables
        else result
    )


def block_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join distinct rows on ``key``, bounding the number of pairs that a task produces per key.

    Adaptive query execution (AQE) detects skew by input bytes, so it misses a small input with a
    huge output. Here each side of a key is hashed into blocks, and the pair of block ids is used
    to salt the join key.
    """
    rows_per_block = math.isqrt(_PAIRS_PER_ROW * _get_hot_key_threshold(left))
    n_blocks = ceil(count("*") / rows_per_block)
    left_block_counts = left.groupBy(key).agg(n_blocks.alias("_lefts"))
    block_counts = left_block_counts.join(
        right.groupBy(key).agg(n_blocks.alias("_rights")), key
    )
    block_counts, join_keys = materialize(block_counts), [key, "_lefts", "_rights"]
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            skew_join(df, block_counts, key)
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_col))
            .withColumn(replica_col, _explode_range(replica_col))
            .repartition(n_partitions, *join_keys)
        )

    joined = add_salt(left, "_lefts", "_rights").join(
        add_salt(right, "_rights", "_lefts"), join_keys
    )
    return joined.drop("_lefts", "_rights")


def with_range_blocks(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition distinct rows by ``order_cols`` and add the partition id as ``block``."""
    # Materialize because Spark may sample different range bounds each time it runs the shuffle.
    return materialize(
        rows.repartitionByRange(*order_cols).withColumn("block", spark_partition_id())
    )


def replicate_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times (must be at least 1), numbered from 1 in column ``copy``.

    Copies are distributed in chunks, so a row with billions of them is spread over many tasks.
    """
    chunk_size = greatest(ceil(sqrt(copies)), lit(_MIN_COPIES_PER_CHUNK))
    chunks = rows.withColumn("_first", explode(sequence(lit(1), copies, chunk_size)))
    # Set the partition count explicitly, or AQE would coalesce the tiny chunk rows into one task.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_end = least(col("_first") + chunk_size - 1, copies)
    return (
        chunks.repartition(n_partitions, *chunks.columns)
        .withColumn("copy", explode(sequence("_first", chunk_end)))
        .drop("_first")
    )


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))
