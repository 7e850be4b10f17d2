"""Hourly pizza demand forecasting."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    floor,
    lit,
    pmod,
    to_date,
    try_divide,
    when,
)

from ordermill.functions.times import start_of_day, add_minutes
from ordermill.models.evaluation import BacktestResult, evaluate_forecasts
from ordermill.sources.storage import materialize

_HOURS_PER_WEEK = 7 * 24


def hourly_demand_forecast(
    items: DataFrame, cutoff: date, weeks: int = 4, half_life_weeks: float = 26.0
) -> BacktestResult:
    """Forecast hourly item counts for the ``weeks`` starting at ``cutoff``.

    Weekly totals are extrapolated from the historical trend and distributed by an hour-of-week
    seasonal profile. Historical weights decay exponentially, halving every ``half_life_weeks``.
    The metrics compare the forecast with a baseline of mean hourly demand.
    """
    order_time = col("order_time")
    hour = col("hour")
    count = col("count")
    # Hours and weeks are offsets from the cutoff, so historical offsets are negative.
    hours_from_cutoff = datediff(to_date(order_time), lit(cutoff)) * 24 + F.hour(
        order_time
    )
    week = floor(hour / _HOURS_PER_WEEK)
    hour_of_week = pmod(hour, _HOURS_PER_WEEK)
    hourly_counts = materialize(
        items.filter(order_time < start_of_day(cutoff + timedelta(weeks=weeks)))
        .groupBy(hours_from_cutoff.alias("hour"))
        .count()
    )
    history = hourly_counts.filter(hour < 0)
    weighted_count = count * F.pow(2.0, week / half_life_weeks)
    demand_share = try_divide(
        F.sum(weighted_count), history.agg(F.sum(weighted_count)).scalar()
    )
    profile = history.groupBy(hour_of_week.alias("slot")).agg(
        demand_share.alias("share")
    )
    weekly_totals = history.groupBy(week).agg(F.sum(count), F.min(hour_of_week))
    weekly_forecast = _forecast_weekly_total(
        sorted(weekly_totals.collect()), dict(profile.collect()), half_life_weeks, week
    )

    predictions = (
        items.sparkSession.range(weeks * _HOURS_PER_WEEK)
        .toDF("hour")
        .join(hourly_counts, "hour", "left")
        .join(profile, hour_of_week == col("slot"), "left")
        .select(
            add_minutes(start_of_day(cutoff), hour * 60).alias("hour_start"),
            coalesce(count, lit(0)).alias("actual_items"),
            (coalesce("share", lit(0.0)) * weekly_forecast).alias("predicted_items"),
        )
    )
    forecasts = {
        "model": col("predicted_items"),
        "baseline": history.agg(F.sum(count) / -F.min(hour)).scalar(),
    }
    return BacktestResult(
        predictions, evaluate_forecasts(predictions, "actual_items", forecasts)
    )


def _forecast_weekly_total(
    history: list[tuple[int, int, int]],
    hourly_shares: dict[int, float],
    half_life: float,
    week: Column,
) -> Column:
    """Forecast the total for ``week`` from (week, total, first hour with demand) history rows.

    Fits a linear trend by weighted least squares, treating missing weeks as zero demand. The slope
    is shrunk toward zero when the history is noisy or short. A negative trend decays exponentially
    so the forecast stays positive.
    """
    if not history:
        return lit(0.0)
    first_week, _, first_slot = history[0]
    weeks = np.arange(first_week, 0)
    totals = np.zeros(len(weeks))
    coverage = np.ones(len(weeks))
    totals[[row[0] - first_week for row in history]] = [row[1] for row in history]
    # Trading may have started mid-week, so adjust the first week's total and weight for coverage.
    unobserved_share = sum(
        share or 0 for slot, share in hourly_shares.items() if slot < first_slot
    )
    coverage[0] = max(1 - unobserved_share, 1 / _HOURS_PER_WEEK)
    totals = totals / coverage
    weights = coverage * 2 ** (weeks / half_life)

    mean_week = np.average(weeks, weights=weights)
    level = np.average(totals, weights=weights)
    centred_weeks = weeks - mean_week
    centred_totals = totals - level
    slope = (
        weights @ (centred_weeks * centred_totals) / (weights @ centred_weeks**2 or 1)
    )
    scaled_explained_ss = max(len(weeks) - 2, 0) * (
        weights @ (slope * centred_weeks) ** 2
    )
    residual_ss = weights @ (centred_totals - slope * centred_weeks) ** 2
    growth_rate = (
        slope * scaled_explained_ss / ((scaled_explained_ss + residual_ss) * level or 1)
    )

    change = (week - float(mean_week)) * float(growth_rate)
    return when(change > 0, 1 + change).otherwise(exp(change)) * float(level)
