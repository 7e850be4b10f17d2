"""Mergeable quantile sketches with a relative error bound, represented as DataFrames.

A sketch counts non-negative values in buckets whose bounds grow geometrically (Masson et al.,
"DDSketch", 2019). Merging sums the counts, so the result is independent of how rows are partitioned
across tasks or days. Each group has one row per non-empty ``bucket``: about 230 per order of
magnitude.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log, percentile, when

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Far enough below every other bucket that its value underflows to exactly 0.
_ZERO_BUCKET = -(2**20)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch the non-null values of each group, returning its keys, ``bucket`` and ``count``."""
    log_bucket = ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    bucket = when(col(value_col) > 0, log_bucket).otherwise(_ZERO_BUCKET).cast("int")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge by ``keys`` and return each group's size ``n`` and a column per named quantile."""
    bucket_value = F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR)
    quantiles = percentile(bucket_value, list(probabilities.values()), col("count"))
    quantile_cols = [quantiles[i].alias(name) for i, name in enumerate(probabilities)]
    return sketches.groupBy(*keys).agg(F.sum("count").alias("n"), *quantile_cols)
