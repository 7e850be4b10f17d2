"""Courier retention analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    desc,
    isnull,
    lead,
    least,
    lit,
    product,
    trunc,
    when,
)


def runner_survival_curve(
    runners: DataFrame, deliveries: DataFrame, last_day: date, absence_days: int = 28
) -> DataFrame:
    """Compute a Kaplan-Meier curve of days to first lapse for each quarterly sign-up cohort.

    A registered courier is active on any day with a pickup, cancelled or not, and lapses after
    ``absence_days`` consecutive inactive days. Couriers who have not lapsed by ``last_day`` are
    right-censored: at risk until then, but not counted as lapsed. Couriers who were never active
    are excluded, and those without a registration date form a single cohort.
    """
    has_lapsed = col("lapse_day") <= last_day
    tenure = datediff(least("lapse_day", lit(last_day)), "first_day").alias(
        "tenure_days"
    )
    exit_counts = (
        _get_first_active_periods(deliveries, last_day, absence_days)
        .join(runners, "runner_id")
        .groupBy(trunc("registration_date", "quarter").alias("cohort"), tenure)
        .agg(
            count_if(has_lapsed).alias("n_lapsed"),
            count_if(~has_lapsed).alias("n_censored"),
        )
    )
    cohort_window = Window.partitionBy("cohort")
    n_exits = F.sum(col("n_lapsed") + col("n_censored"))
    survival = product(1 - col("n_lapsed") / col("n_at_risk"))
    return (
        exit_counts.withColumn(
            "n_at_risk", n_exits.over(cohort_window.orderBy(desc("tenure_days")))
        )
        .withColumn("survival", survival.over(cohort_window.orderBy("tenure_days")))
        .select(
            "cohort", "tenure_days", "n_at_risk", "n_lapsed", "n_censored", "survival"
        )
    )


def _get_first_active_periods(
    deliveries: DataFrame, last_day: date, absence_days: int
) -> DataFrame:
    """Return each courier's ``first_day`` and ``lapse_day``, ignoring pickups after ``last_day``."""
    day = col("day")
    pickups = deliveries.select(
        "runner_id", col("pickup_time").cast("date").alias("day")
    )
    # Deduplicate to one row per courier and day, which bounds the size of each window partition.
    active_days = pickups.filter(day <= last_day).distinct()
    gap_days = datediff(
        lead(day).over(Window.partitionBy("runner_id").orderBy(day)), day
    )
    is_period_end = isnull("pause") | (col("pause") > absence_days)
    lapse_day = date_add(F.min(when(is_period_end, day)), absence_days)
    by_courier = active_days.withColumn("pause", gap_days).groupBy("runner_id")
    return by_courier.agg(F.min(day).alias("first_day"), lapse_day.alias("lapse_day"))
