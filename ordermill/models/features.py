"""Features for linear models: piecewise linear bases, Fourier terms and target encoding."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count,
    greatest,
    hour,
    least,
    lit,
    minute,
    pmod,
    sin,
    when,
    xxhash64,
)

from ordermill.functions.numbers import sum_or_zero
from ordermill.operators.joins import skew_join

_FOLDS = 5


def piecewise_linear_basis(value: Column, knots: Sequence[float]) -> list[Column]:
    """Return one term per knot interval, rising linearly from 0 to 1 and clamped outside it.

    A null value yields all zeros.
    """
    return [
        least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))
        for low, high in pairwise(knots)
    ]


def daily_fourier_terms(timestamp: Column, harmonics: int = 4) -> list[Column]:
    """Return sine and cosine terms that model daily seasonality."""
    angle = (hour(timestamp) + minute(timestamp) / 60) * (2 * math.pi / 24)
    return [
        trig_fn(angle * k) for k in range(1, harmonics + 1) for trig_fn in (sin, cos)
    ]


def smoothed_mean(value: Column, prior_weight: float) -> Column:
    """Aggregate ``value`` to a mean shrunk toward zero by ``prior_weight`` pseudo-observations."""
    return sum_or_zero(value) / (count(value) + prior_weight)


def with_target_encoding(
    df: DataFrame, training: DataFrame, key: str, target: Column, prior_weight: float
) -> DataFrame:
    """Add ``<key>_record``, the key's mean ``target`` in the training data, shrunk toward zero.

    Both inputs need ``order_id``, and ``df`` also needs ``is_training``. Training rows are encoded
    out-of-fold, with folds assigned by order, to prevent target leakage.
    """
    fold = pmod(xxhash64("order_id"), _FOLDS).cast("int")
    # The last entry includes all folds and is used for held-out rows.
    out_of_fold_targets = [
        when(fold != excluded, target) for excluded in range(_FOLDS + 1)
    ]
    out_of_fold_means = array(
        *(smoothed_mean(value, prior_weight) for value in out_of_fold_targets)
    )
    encodings = training.groupBy(key).agg(out_of_fold_means.alias("_records"))
    encoding = col("_records")[when(col("is_training"), fold).otherwise(_FOLDS)]
    joined = skew_join(df, encodings, key, "left")
    return joined.withColumn(f"{key}_record", coalesce(encoding, lit(0.0))).drop(
        "_records"
    )
