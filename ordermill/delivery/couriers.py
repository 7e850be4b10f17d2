"""Courier volumes, reliability and scorecards. Null courier ids form one group unless noted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    percentile,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from ordermill.delivery.cleaning import clean_deliveries, is_delivered
from ordermill.delivery.per_order import summarise_ratings
from ordermill.functions.numbers import rounded_ratio
from ordermill.functions.times import week_from_new_year
from ordermill.operators.joins import skew_join
from ordermill.operators.ranking import ascending
from ordermill.sources.storage import materialize


def deliveries_by_runner(deliveries: DataFrame) -> DataFrame:
    """Count delivered handovers per courier, omitting couriers with none."""
    return (
        deliveries.filter(is_delivered())
        .groupBy("runner_id")
        .agg(count("*").alias("n_orders"))
    )


def runner_signups_by_week(runners: DataFrame) -> DataFrame:
    """Count sign-ups per week from 1 January, combined across years and sorted by week."""
    week = week_from_new_year(col("registration_date")).alias("week")
    return (
        runners.groupBy(week)
        .agg(count("*").alias("n_runners"))
        .orderBy(*ascending("week"))
    )


def runner_delivery_rate(deliveries: DataFrame) -> DataFrame:
    """Compute each courier's delivery rate, sorted by courier.

    ``delivered_percent`` is the legacy metric and, despite its name, holds the cancelled fraction.
    ``delivered_percent_corrected`` is the percentage delivered.
    """
    handover_count = count("*")
    cancelled_fraction = rounded_ratio(count("cancellation"), handover_count)
    delivered_pct = rounded_ratio(100 * count_if(is_delivered()), handover_count)
    return (
        deliveries.groupBy("runner_id")
        .agg(
            cancelled_fraction.cast("decimal(3,2)").alias("delivered_percent"),
            delivered_pct.cast("decimal(5,2)").alias("delivered_percent_corrected"),
        )
        .orderBy(*ascending("runner_id"))
    )


def runner_scorecard(
    runners: DataFrame, runner_orders: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Summarise every registered courier, including those with no trips.

    Takes the raw log because only rows that are identical before cleaning count as duplicates.
    All metrics except ``n_trips`` cover delivered trips only.
    """
    # Shuffle a digest instead of the raw row, since a note can be thousands of characters long.
    digest = unhex(sha2(to_json(struct("*")), 256))
    cleaned = clean_deliveries(runner_orders.withColumn("digest", digest), "digest")
    flagged = cleaned.withColumn("delivered", is_delivered()).drop(
        "cancellation", "duration_min"
    )
    trips = materialize(flagged.distinct().drop("digest"))
    by_duration = trips.groupBy("runner_id", "delivered", "duration_min_corrected").agg(
        count("*").alias("n"),
        F.sum("distance_km").alias("km"),
        F.min("pickup_time").alias("pickup"),
    )

    def if_delivered(col_name: str) -> Column:
        return when(col("delivered"), col(col_name))

    trip_stats = by_duration.groupBy("runner_id").agg(
        F.sum("n").alias("n_trips"),
        F.sum(if_delivered("n")).alias("n_delivered"),
        F.sum(if_delivered("km")).cast("decimal(20,2)").alias("total_km"),
        percentile(if_delivered("duration_min_corrected"), 0.5, col("n")).alias(
            "median_minutes"
        ),
        F.min(if_delivered("pickup")).cast("date").alias("first_day"),
    )
    delivered_orders = trips.filter("delivered").select("runner_id", "order_id")
    avg_ratings = (
        skew_join(delivered_orders.distinct(), summarise_ratings(ratings), "order_id")
        .groupBy("runner_id")
        .agg((F.sum("total_stars") / F.sum("n_ratings")).alias("avg_rating"))
    )
    return (
        runners.join(trip_stats, "runner_id", "left")
        .join(avg_ratings, "runner_id", "left")
        .fillna(0, ["n_trips", "n_delivered"])
        .withColumn("days_to_first_pickup", datediff("first_day", "registration_date"))
        .drop("first_day", "registration_date")
    )
