"""Model training and evaluation jobs.

Each predictive job returns its predictions for the holdout set. It also logs the evaluation
metrics and writes them to the ``<job>_quality`` table in ``output_dir``.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import (
    arrival,
    demand,
    lapse,
    membership_effect,
    order_risk,
    recommendations,
    segments,
    trip_duration,
)
from ordermill.models.evaluation import BacktestResult
from ordermill.plans.inputs import load
from ordermill.sources.folders import resolve_output_folder
from ordermill.sources.storage import replace_table

log = logging.getLogger(__name__)

# Holdout start dates for the predictive models and the demand forecast, respectively.
MODEL_CUTOFF = date(2021, 5, 1)
FORECAST_CUTOFF = date(2021, 6, 1)


def trip_duration_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Predict trip duration in minutes from distance, courier and time of day."""
    [deliveries] = load(spark, source_dir, "deliveries")
    backtest = trip_duration.trip_duration_model(deliveries, cutoff)
    return _reported(backtest, "trip_duration_model", output_dir)


def delivery_eta_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Predict an incoming order's delivery time in minutes, with a 90th-percentile upper bound."""
    backtest = arrival.delivery_eta_model(
        *load(spark, source_dir, "items", "deliveries"), cutoff
    )
    return _reported(backtest, "delivery_eta_model", output_dir)


def cancellation_risk_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Predict whether an incoming order will be cancelled."""
    tables = load(spark, source_dir, "items", "deliveries")
    backtest = order_risk.cancellation_risk_model(*tables, cutoff)
    return _reported(backtest, "cancellation_risk_model", output_dir)


def low_rating_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Predict whether a completed order will receive a low rating."""
    tables = load(spark, source_dir, "items", "deliveries", "ratings")
    backtest = order_risk.low_rating_model(*tables, cutoff)
    return _reported(backtest, "low_rating_model", output_dir)


def customer_lapse_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Predict restaurant customer churn, defined as 60 days without a visit."""
    tables = load(spark, source_dir, "purchases", "menu", "members")
    backtest = lapse.customer_lapse_model(*tables, cutoff)
    return _reported(backtest, "customer_lapse_model", output_dir)


def hourly_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast hourly pizza demand for the next four weeks."""
    [items] = load(spark, source_dir, "items")
    backtest = demand.hourly_demand_forecast(items, cutoff)
    return _reported(backtest, "hourly_demand_forecast", output_dir)


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """For each restaurant customer, recommend five products they have not yet purchased."""
    tables = load(spark, source_dir, "purchases", "menu")
    backtest = recommendations.product_recommendations(*tables, cutoff)
    return _reported(backtest, "product_recommendations", output_dir)


def customer_taste_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster restaurant customers into six segments by the products they purchase."""
    return segments.customer_taste_segments(
        *load(spark, source_dir, "purchases", "menu")
    )


def membership_effect_model(
    spark: SparkSession, source_dir: str, last_day: date | None = None
) -> DataFrame:
    """Estimate the causal effect of membership on spend in the first four weeks after joining."""
    tables = load(spark, source_dir, "purchases", "menu", "members")
    return membership_effect.membership_effect_model(*tables, last_day=last_day)


def _reported(
    backtest: BacktestResult, model: str, output_dir: str | None
) -> DataFrame:
    folder = resolve_output_folder(backtest.quality.sparkSession, output_dir)
    metrics = replace_table(backtest.quality, folder, f"{model}_quality")
    log.info("held-out quality of %s: %s", model, metrics.first().asDict())
    return backtest.predictions
