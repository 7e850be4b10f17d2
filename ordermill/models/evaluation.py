"""Evaluation metrics for predictions on held-out data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, try_divide

from ordermill.operators.hot_keys import with_range_blocks
from ordermill.operators.windows import add_window_columns


@dataclass(frozen=True)
class BacktestResult:
    """Predictions from the cutoff onward, with a single row of metrics in ``quality``."""

    predictions: DataFrame
    quality: DataFrame


def evaluate_risk_scores(predictions: DataFrame, label_col: str) -> DataFrame:
    """Compute the exact ROC AUC of ``risk``, the mean risk and the observed positive rate."""
    positives = col("positives")
    negatives = col("negatives")
    counts_by_score = predictions.groupBy("risk").agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
        F.sum("risk").alias("total_risk"),
    )
    with_blocks = with_range_blocks(counts_by_score, ["risk"])
    cumulative_counts = add_window_columns(
        with_blocks, [], ["risk"], col("block"), totals={"through": negatives}
    )
    negatives_below = col("through") - negatives / 2
    n = F.sum(positives + negatives)
    mean_negatives_below = try_divide(
        F.sum(positives * negatives_below), F.sum(positives)
    )
    return cumulative_counts.agg(
        coalesce(n, lit(0)).alias("n_examples"),
        try_divide(mean_negatives_below, F.sum(negatives)).alias("area_under_roc"),
        (F.sum("total_risk") / n).alias("mean_risk"),
        (F.sum(positives) / n).alias("true_share"),
    )


def evaluate_forecasts(
    predictions: DataFrame, actual_col: str, forecasts: Mapping[str, Column]
) -> DataFrame:
    """Compute the mean absolute error of each named forecast."""
    return predictions.agg(
        count("*").alias("n_examples"),
        *(
            avg(F.abs(forecast - col(actual_col))).alias(f"{name}_error")
            for name, forecast in forecasts.items()
        ),
    )
