"""Reports on couriers, trips and waiting times."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.delivery import (
    couriers,
    pay,
    ratings,
    retention,
    territories,
    trips,
    waits,
)
from ordermill.plans.inputs import load

# The last day with complete data in the courier log.
LAST_LOGGED_DAY = date(2021, 6, 30)


def deliveries_by_runner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count successful deliveries per courier."""
    return couriers.deliveries_by_runner(*load(spark, source_dir, "deliveries"))


def runner_signups_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count courier sign-ups by week of the year."""
    return couriers.runner_signups_by_week(*load(spark, source_dir, "runners"))


def runner_delivery_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each courier's cancellation rate (a fraction) and delivery rate (a percentage)."""
    return couriers.runner_delivery_rate(*load(spark, source_dir, "deliveries"))


def runner_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each registered courier's trips, ratings and days to first pickup."""
    tables = load(spark, source_dir, "runners", "runner_orders", "ratings")
    return couriers.runner_scorecard(*tables)


def runner_weekly_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate trips, distance and pay by courier and week."""
    return pay.runner_weekly_pay(*load(spark, source_dir, "paid_trips"))


def runner_survival_curve(
    spark: SparkSession, source_dir: str, last_day: date = LAST_LOGGED_DAY
) -> DataFrame:
    """Compute courier survival by quarterly cohort, treating the first 4-week absence as churn."""
    tables = load(spark, source_dir, "runners", "deliveries")
    return retention.runner_survival_curve(*tables, last_day)


def distance_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean delivery distance per customer."""
    return trips.distance_by_customer(*load(spark, source_dir, "items", "deliveries"))


def duration_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the difference between the maximum and minimum trip durations."""
    return trips.duration_spread(*load(spark, source_dir, "deliveries"))


def runner_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each courier's mean speed."""
    return trips.runner_speed(*load(spark, source_dir, "deliveries"))


def speed_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find trips whose speed is an outlier relative to the courier's median."""
    return trips.speed_outliers(*load(spark, source_dir, "deliveries"))


def runner_trip_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise overlapping trips per courier."""
    return trips.runner_trip_overlap(*load(spark, source_dir, "deliveries"))


def pickup_minutes_by_runner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each courier's mean minutes from order to pickup."""
    return waits.pickup_minutes_by_runner(
        *load(spark, source_dir, "items", "deliveries")
    )


def prep_time_by_order_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean minutes to pickup by order size."""
    return waits.prep_time_by_order_size(
        *load(spark, source_dir, "items", "deliveries")
    )


def kitchen_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the peak number of orders awaiting pickup in each hour."""
    return waits.kitchen_backlog(*load(spark, source_dir, "items", "deliveries"))


def approx_wait_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate quantiles of pickup wait time by hour of the day."""
    return waits.approx_wait_quantiles(*load(spark, source_dir, "items", "deliveries"))


def rating_by_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate ratings by the time from order to delivery."""
    return ratings.rating_by_wait(
        *load(spark, source_dir, "items", "deliveries", "ratings")
    )


def reorder_rate_by_rating(
    spark: SparkSession, source_dir: str, last_day: date | None = None
) -> DataFrame:
    """Compute the 30-day reorder rate by the rating that the customer gave."""
    tables = load(spark, source_dir, "items", "ratings")
    return ratings.reorder_rate_by_rating(*tables, last_day=last_day)


def adjusted_runner_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute courier ratings adjusted for customer rating bias."""
    tables = load(spark, source_dir, "items", "deliveries", "ratings")
    return ratings.adjusted_runner_ratings(*tables)


def delivery_territories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group couriers and their regular customers into territories (connected components)."""
    edges_df = territories.find_regular_couriers(
        *load(spark, source_dir, "items", "deliveries")
    )
    return territories.delivery_territories(edges_df)
