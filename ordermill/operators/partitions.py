"""Repartitioning based on row count.

Adaptive query execution coalesces partitions by compressed size. Narrow rows compress to a few
bytes but take hundreds in downstream hash tables and sorts, so a coalesced task can exceed its memory.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

# Target number of rows grouped or sorted in one task. Configurable per session.
ROWS_PER_TASK = 500_000
ROWS_PER_TASK_SETTING = "spark.ordermill.rowsPerTask"


def count_total_rows(tables: Sequence[DataFrame]) -> int:
    """Count the rows of all ``tables`` in one pass."""
    return reduce(DataFrame.union, (table.select() for table in tables)).count()


def repartition_by_row_count(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by ``key`` into enough partitions to hold ``n_rows`` rows in total.

    Tables given the same ``n_rows`` are co-partitioned and join on the key without another shuffle.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    )
    if n_partitions <= 1:
        return df.repartition(key)
    return df.repartition(max(n_partitions, spark.sparkContext.defaultParallelism), key)
