"""Lapse (churn) prediction for restaurant customers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count_if,
    datediff,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from ordermill.functions.numbers import sum_or_zero
from ordermill.loyalty.purchases import filter_attributed_purchases
from ordermill.models.evaluation import BacktestResult, evaluate_risk_scores
from ordermill.models.features import piecewise_linear_basis
from ordermill.models.linear import fit_logistic_regression
from ordermill.sources.storage import materialize

_RECENT_DAYS = (30, 90)


def customer_lapse_model(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    cutoff: date,
    horizon_days: int = 60,
) -> BacktestResult:
    """Predict each existing customer's risk of no purchase in the ``horizon_days`` from ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, so both its features and its
    labels precede the cutoff.
    """
    visits = materialize(
        filter_attributed_purchases(purchases)
        .join(menu, "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(sum_or_zero("price").cast("double").alias("spend"))
    )
    training_cutoff = cutoff - timedelta(days=horizon_days)
    training = materialize(
        _build_customer_snapshot(visits, members, training_cutoff, horizon_days)
    )
    risk = fit_logistic_regression(training, col("lapsed"), _build_features())
    customers = _build_customer_snapshot(visits, members, cutoff, horizon_days)
    predictions = customers.select("customer_id", "lapsed", risk.alias("risk"))
    predictions = materialize(predictions, instead_of=[visits, training])
    return BacktestResult(predictions, evaluate_risk_scores(predictions, "lapsed"))


def _build_customer_snapshot(
    visits: DataFrame, members: DataFrame, snapshot_date: date, horizon_days: int
) -> DataFrame:
    """Build customer features from before ``snapshot_date`` and the subsequent ``lapsed`` label."""
    days_ago = datediff(lit(snapshot_date), "order_date")
    is_historical = days_ago > 0
    return (
        visits.filter(col("order_date") < snapshot_date + timedelta(days=horizon_days))
        .groupBy("customer_id")
        .agg(
            bool_and(is_historical).alias("lapsed"),
            count_if(is_historical).alias("visits"),
            F.min(when(is_historical, days_ago)).alias("recency"),
            F.max(when(is_historical, days_ago)).alias("tenure"),
            avg(when(is_historical, col("spend"))).alias("spend"),
            *(
                count_if(days_ago.between(1, n)).alias(f"visits_{n}d")
                for n in _RECENT_DAYS
            ),
        )
        .filter(col("visits") > 0)
        .join(members.filter(col("join_date") < snapshot_date), "customer_id", "left")
        .withColumn("days_as_member", datediff(lit(snapshot_date), "join_date"))
    )


def _build_features() -> list[Column]:
    visits = col("visits")
    recency = col("recency")
    tenure = col("tenure")
    # Pad the active span by 30 days so that one or two visits do not imply a daily visit rate.
    missed_visits = recency * visits / (tenure - recency + 30)
    return [
        *piecewise_linear_basis(recency, (0, 14, 45, 120)),
        *piecewise_linear_basis(missed_visits, (0, 1, 3, 8)),
        *(log1p(f"visits_{n}d") for n in _RECENT_DAYS),
        log(visits),
        log(tenure),
        log1p("spend"),
        isnotnull("days_as_member"),
        col("days_as_member") < recency,
    ]
