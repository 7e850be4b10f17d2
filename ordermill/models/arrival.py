"""Delivery ETA prediction from information available at order time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile,
    percentile_approx,
    when,
)

from ordermill.delivery.per_order import summarise_handovers, summarise_items
from ordermill.functions.times import start_of_day, seconds_between
from ordermill.models.evaluation import BacktestResult
from ordermill.models.features import (
    daily_fourier_terms,
    piecewise_linear_basis,
    with_target_encoding,
)
from ordermill.models.linear import fit_ridge_regression
from ordermill.sources.storage import materialize

_SIZE_KNOTS = (1, 2, 4, 8, 20, 150)
_CUSTOMER_PRIOR_ORDERS = 1


def delivery_eta_model(
    items: DataFrame, deliveries: DataFrame, cutoff: date, on_time: float = 0.9
) -> BacktestResult:
    """Compute predicted and promised delivery minutes for orders placed on or after ``cutoff``.

    Log minutes are regressed on order size, time of day and the customer's delivery history, a
    proxy for the unknown address. The prediction adds the median training residual, and the promise
    adds the ``on_time`` quantile. Customers without history get separate margins. Orders with a
    missing timestamp, or an arrival before the order time, are excluded.
    """
    if not 0.5 <= on_time < 1:
        raise ValueError("on_time must be at least 0.5 and below 1")
    orders = materialize(_with_arrival_labels(items, deliveries, cutoff))
    log_minutes = log(greatest("actual_minutes", lit(1.0)))
    size_terms = piecewise_linear_basis(col("n_items"), _SIZE_KNOTS)
    features = [*size_terms, *daily_fourier_terms(col("order_time"), harmonics=6)]

    history = orders.filter("is_training")
    history = history.withColumn(
        "delay", log_minutes - fit_ridge_regression(history, log_minutes, features)
    )
    encoded_orders = with_target_encoding(
        orders, history, "customer_id", col("delay"), _CUSTOMER_PRIOR_ORDERS
    )
    examples = materialize(encoded_orders, instead_of=[orders])
    training = examples.filter("is_training")
    encoding = col("customer_id_record")

    # Add interaction terms because travel is a smaller share of a large order's delivery time.
    fitted = fit_ridge_regression(
        training,
        log_minutes,
        [*features, encoding, *(encoding * term for term in size_terms)],
    )
    median_margin, promise_margin = _compute_error_margins(
        training, log_minutes - fitted, encoding == 0, [0.5, on_time]
    )
    predictions = examples.filter(~col("is_training")).select(
        "order_id",
        "actual_minutes",
        exp(fitted + median_margin).alias("predicted_minutes"),
        exp(fitted + promise_margin).alias("promised_minutes"),
    )
    return BacktestResult(predictions, _evaluate_quotes(predictions, training, on_time))


def _with_arrival_labels(
    items: DataFrame, deliveries: DataFrame, cutoff: date
) -> DataFrame:
    order_time = col("order_time")
    arrival = col("arrival")
    orders = summarise_items(items)
    delivered_orders = orders.join(summarise_handovers(deliveries), "order_id").filter(
        arrival >= order_time
    )
    return delivered_orders.select(
        *orders.columns,
        (seconds_between(order_time, arrival) / 60).alias("actual_minutes"),
        (order_time < start_of_day(cutoff)).alias("is_training"),
    )


def _compute_error_margins(
    training: DataFrame, residual: Column, is_new: Column, quantiles: list[float]
) -> list[Column]:
    """Compute the ``quantiles`` of ``residual`` separately for new and returning customers."""
    # Rounding to 0.001 keeps the histogram small; its exact quantiles don't depend on partitioning.
    residuals = training.withColumn("error", F.round(residual, 3))
    new_margins, returning_margins = residuals.agg(
        *(
            percentile(when(in_segment, col("error")), quantiles)
            for in_segment in (is_new, ~is_new)
        )
    ).first()
    fallback = new_margins or returning_margins or [0.0] * len(quantiles)
    margin_pairs = zip(new_margins or fallback, returning_margins or fallback)
    return [when(is_new, new).otherwise(returning) for new, returning in margin_pairs]


def _evaluate_quotes(
    predictions: DataFrame, training: DataFrame, on_time: float
) -> DataFrame:
    """Evaluate ETAs against constant baselines: the training median and ``on_time`` quantile."""
    actual = col("actual_minutes")

    def training_quantile(quantile: float) -> Column:
        return training.agg(percentile_approx(actual, quantile)).scalar()

    def scaled_pinball_loss(promise: Column) -> Column:
        return avg(
            greatest((actual - promise) * on_time / (1 - on_time), promise - actual)
        )

    with_baselines = predictions.withColumns(
        {"median": training_quantile(0.5), "quantile": training_quantile(on_time)}
    )
    return with_baselines.agg(
        count("*").alias("n_examples"),
        avg(F.abs(col("predicted_minutes") - actual)).alias("model_error"),
        avg(F.abs(col("median") - actual)).alias("baseline_error"),
        avg((actual <= col("promised_minutes")).cast("int")).alias("share_on_time"),
        scaled_pinball_loss(col("promised_minutes")).alias("promise_cost"),
        scaled_pinball_loss(col("quantile")).alias("baseline_cost"),
    )
