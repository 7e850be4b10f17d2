"""Order cancellation and low-rating risk models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnull

from ordermill.delivery.cleaning import is_modified
from ordermill.delivery.per_order import (
    summarise_handovers,
    summarise_items,
    summarise_ratings,
)
from ordermill.functions.times import start_of_day, whole_minutes_between
from ordermill.models.evaluation import BacktestResult, evaluate_risk_scores
from ordermill.models.features import (
    daily_fourier_terms,
    piecewise_linear_basis,
    with_target_encoding,
)
from ordermill.models.linear import fit_logistic_regression
from ordermill.sources.storage import materialize

_SIZE_KNOTS = (1, 4, 10, 50)
_TO_DOOR_KNOTS_MINUTES = (15, 30, 45, 60, 90, 120)
_PRIOR_ORDERS = 30


def cancellation_risk_model(
    items: DataFrame, deliveries: DataFrame, cutoff: date
) -> BacktestResult:
    """Predict whether every handover of an order placed on or after ``cutoff`` will be cancelled.

    Uses only features available at order time: time of day, order size, customer and courier.
    """
    orders = _join_orders_to_handovers(items, deliveries).withColumn(
        "cancelled", ~col("delivered")
    )
    features = [*daily_fourier_terms(col("order_time"), harmonics=6), *_size_features()]
    return _run_backtest(
        orders, "cancelled", ["n_items", "n_modified"], features, cutoff
    )


def low_rating_model(
    items: DataFrame,
    deliveries: DataFrame,
    ratings: DataFrame,
    cutoff: date,
    max_low_rating: int = 2,
) -> BacktestResult:
    """Predict whether a rated order placed on or after ``cutoff`` gets at most ``max_low_rating``.

    Features cover delivery status, delivery timings, order size, customer and courier.
    """
    order_time = col("order_time")
    labels = summarise_ratings(
        ratings, (F.min("rating") <= max_low_rating).alias("low")
    )
    orders = _join_orders_to_handovers(items, deliveries).join(labels, "order_id")
    timings = {
        "to_pickup": whole_minutes_between(order_time, col("departure")),
        "to_door": whole_minutes_between(order_time, col("arrival")),
    }
    features = [
        col("delivered"),
        isnull("to_door"),
        isnull("to_pickup") & isnull("duration_min"),
        col("to_pickup") < 0,
        *piecewise_linear_basis(col("to_door"), _TO_DOOR_KNOTS_MINUTES),
        *piecewise_linear_basis(col("to_pickup"), (0, 60, 120)),
        *piecewise_linear_basis(col("duration_min"), (0, 60, 120)),
        *_size_features(),
    ]
    input_cols = ["n_items", "n_modified", "delivered", "duration_min", *timings]
    return _run_backtest(
        orders.withColumns(timings), "low", input_cols, features, cutoff
    )


def _join_orders_to_handovers(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    # Take the courier from any handover: using only delivered ones would leak the label.
    handovers = summarise_handovers(deliveries, F.min("runner_id").alias("courier_id"))
    orders = summarise_items(items, count_if(is_modified()).alias("n_modified"))
    return orders.join(handovers, "order_id")


def _size_features() -> list[Column]:
    return [
        *piecewise_linear_basis(col("n_items"), _SIZE_KNOTS),
        col("n_modified") / col("n_items"),
    ]


def _run_backtest(
    orders: DataFrame,
    label_col: str,
    input_cols: Sequence[str],
    features: Sequence[Column],
    cutoff: date,
) -> BacktestResult:
    """Backtest a logistic regression on ``features`` plus customer and courier target encodings."""
    entity_cols = ("customer_id", "courier_id")
    orders = materialize(
        orders.select("order_id", "order_time", label_col, *entity_cols, *input_cols)
    )
    examples = orders.withColumn(
        "is_training", col("order_time") < start_of_day(cutoff)
    )
    train_df = examples.filter("is_training")
    target = col(label_col).cast("double")
    residual = target - (train_df.agg(avg(target)).first()[0] or 0.0)
    for entity_col in entity_cols:
        examples = with_target_encoding(
            examples, train_df, entity_col, residual, _PRIOR_ORDERS
        )
    examples = materialize(examples, instead_of=[orders])

    encodings = [col(f"{entity_col}_record") for entity_col in entity_cols]
    risk = fit_logistic_regression(
        examples.filter("is_training"), col(label_col), [*features, *encodings]
    )
    test_df = examples.filter(~col("is_training"))
    predictions = test_df.select("order_id", label_col, risk.alias("risk"))
    return BacktestResult(predictions, evaluate_risk_scores(predictions, label_col))
