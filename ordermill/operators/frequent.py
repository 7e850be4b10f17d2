"""Heavy hitter detection and frequent itemset mining."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize, release


def heavy_hitters(df: DataFrame, min_share: float) -> DataFrame:
    """Find distinct rows making up at least ``min_share`` of ``df``, with their exact ``count``.

    A Misra-Gries summary yields at most ``2 / min_share`` candidates with no false negatives. A
    second pass counts only those, so the long tail is never shuffled.
    """
    row_hash = xxhash64(*df.columns)
    summary = df.select(row_hash.alias("row")).freqItems(["row"], min_share / 2)
    candidate = when(row_hash.isin(summary.first()[0]), struct(*df.columns))
    counts = materialize(df.groupBy(candidate.alias("row")).count())
    is_frequent = col("count") >= min_share * counts.agg(F.sum("count")).scalar()
    return counts.filter(is_frequent & col("row").isNotNull()).select("row.*", "count")


def frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Find every non-empty ``itemset`` whose ``support`` is at least ``min_support``.

    ``baskets`` has ``items``, a sorted array without duplicates, and ``weight``, the number of such
    baskets. Each pass extends the frequent itemsets by one item. MLlib's FP-growth is not used
    because it does not support weights and builds a popular item's whole tree in one task.
    """
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("itemset"), "items", "weight"
    )
    levels = []
    while True:
        exploded = prefixes.select("*", posexplode("items").alias("position", "item"))
        candidates = exploded.select(
            array_append("itemset", col("item")).alias("itemset"),
            F.slice("items", col("position") + 2, size("items")).alias("items"),
            "weight",
        )
        support = candidates.groupBy("itemset").agg(F.sum("weight").alias("support"))
        frequent = materialize(support.filter(col("support") >= min_support))
        levels.append(frequent)
        if frequent.isEmpty():
            release(prefixes)
            return reduce(DataFrame.unionByName, levels)
        next_prefixes = skew_join(
            candidates.filter(size("items") > 0), frequent, "itemset", "left_semi"
        )
        prefixes = materialize(next_prefixes, instead_of=[prefixes])
