"""Trip duration prediction from features available at pickup."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, exp, lit, log, median

from ordermill.delivery.cleaning import is_delivered
from ordermill.delivery.per_order import summarise_handovers
from ordermill.functions.times import start_of_day
from ordermill.models.evaluation import BacktestResult, evaluate_forecasts
from ordermill.models.features import (
    daily_fourier_terms,
    piecewise_linear_basis,
    smoothed_mean,
)
from ordermill.models.linear import fit_ridge_regression
from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize

# The last knots let the curve decrease at distances that are likely data entry errors.
_DISTANCE_KNOTS_KM = (0, 1.5, 3, 5, 8, 12, 18, 26, 36, 200)
_COURIER_PRIOR_TRIPS = 2


def trip_duration_model(deliveries: DataFrame, cutoff: date) -> BacktestResult:
    """Predict the duration in minutes of single-trip deliveries departing on or after ``cutoff``.

    Log duration is modelled as a piecewise linear function of distance, plus daily seasonality,
    plus a courier effect. The quality metrics use the training median as the baseline.
    """
    trips = materialize(
        summarise_handovers(
            deliveries.filter(is_delivered()), count("*").alias("n_trips")
        )
        .filter(
            (col("n_trips") == 1) & (col("distance_km") > 0) & (col("duration_min") > 0)
        )
        .select("order_id", "runner_id", "departure", "distance_km", "duration_min")
    )
    before_cutoff = col("departure") < start_of_day(cutoff)
    train_df = trips.filter(before_cutoff)
    test_df = trips.filter(~before_cutoff)

    log_minutes = log("duration_min")
    distance_basis = piecewise_linear_basis(
        col("distance_km").cast("double"), _DISTANCE_KNOTS_KM
    )
    log_estimate = fit_ridge_regression(
        train_df, log_minutes, distance_basis + daily_fourier_terms(col("departure"))
    )
    courier_effects = (
        train_df.withColumn("surprise", log_minutes - log_estimate)
        .groupBy("runner_id")
        .agg(smoothed_mean(col("surprise"), _COURIER_PRIOR_TRIPS).alias("pace"))
    )
    predictions = materialize(
        skew_join(test_df, courier_effects, "runner_id", "left").select(
            "order_id",
            col("duration_min").alias("actual_minutes"),
            exp(log_estimate + coalesce("pace", lit(0.0))).alias("predicted_minutes"),
        )
    )
    forecasts = {
        "model": col("predicted_minutes"),
        "baseline": train_df.agg(median("duration_min")).scalar(),
    }
    return BacktestResult(
        predictions, evaluate_forecasts(predictions, "actual_minutes", forecasts)
    )
