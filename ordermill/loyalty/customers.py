"""Profiles, visit streaks and RFM scores, with one row per identified customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from ordermill.functions.numbers import MONEY_TOTAL_TYPE
from ordermill.loyalty.purchases import filter_attributed_purchases, visit_spend
from ordermill.operators.ranking import quantile_bounds
from ordermill.sources.storage import materialize


def customer_loyalty_profile(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Build a profile for each buyer or member. Unknown products count as unpriced items."""
    identified_purchases = purchases.filter(col("customer_id").isNotNull())
    visits = identified_purchases.groupBy("customer_id").agg(
        count("*").alias("n_items"),
        count_distinct("order_date").alias("visit_days"),
        F.min("order_date").alias("first_visit"),
        F.max("order_date").alias("last_visit"),
    )
    sort_key = when(col("product_name").isNotNull(), struct(-col("n"), "product_name"))
    purchase_stats = (
        identified_purchases.join(menu, "product_id")
        .groupBy("customer_id", "product_name")
        .agg(count("*").alias("n"), F.sum("price").alias("spend"))
        .groupBy("customer_id")
        .agg(
            F.sum("spend").cast(MONEY_TOTAL_TYPE).alias("total_spent"),
            min_by("product_name", sort_key).alias("favourite_product"),
        )
    )
    buyers = visits.join(purchase_stats, "customer_id", "left")
    profiles = members.join(buyers, "customer_id", "full")
    return profiles.fillna(0, ["n_items", "visit_days", "total_spent"])


def visit_streaks(purchases: DataFrame) -> DataFrame:
    """Count each customer's consecutive-day visit streaks and find the longest streak and gap."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    visits = (
        filter_attributed_purchases(purchases)
        .select("customer_id", "order_date")
        .distinct()
    )
    # Gaps and islands: date minus row number is constant within a streak, so it is the group key.
    streaks = (
        visits.withColumns(
            {
                "streak": date_sub("order_date", row_number().over(customer_window)),
                "gap": datediff("order_date", lag("order_date").over(customer_window)),
            }
        )
        .groupBy("customer_id", "streak")
        .agg(
            count("*").cast("int").alias("length"),
            F.min("order_date").alias("start"),
            F.max("gap").alias("gap"),
        )
    )
    return streaks.groupBy("customer_id").agg(
        count("*").alias("n_streaks"),
        F.max("length").alias("longest_streak"),
        min_by("start", struct(-col("length"), "start")).alias("streak_start"),
        F.max("gap").alias("longest_gap"),
    )


def rfm_scores(purchases: DataFrame, menu: DataFrame, levels: int = 5) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to ``levels`` by percentile rank.

    To avoid ranking all customers three times, this computes the quantile boundaries of each
    metric and compares each customer against them.
    """
    customers = materialize(
        visit_spend(purchases, menu)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_visit"),
            count("*").alias("visit_days"),
            F.sum("spend").cast(MONEY_TOTAL_TYPE).alias("total_spent"),
        )
    )
    metrics = {
        "r_score": unix_date("last_visit"),
        "f_score": col("visit_days"),
        "m_score": col("total_spent"),
    }
    metric_values = customers.select(
        *(metric.cast(MONEY_TOTAL_TYPE).alias(name) for name, metric in metrics.items())
    ).unpivot([], None, "score", "value")
    bounds = dict(quantile_bounds(metric_values, "score", "value", levels).collect())

    def compute_score(name: str) -> Column:
        thresholds = [bound for bound in bounds.get(name, []) if bound is not None]
        return sum(
            ((metrics[name] >= bound).cast("int") for bound in thresholds), lit(1)
        )

    latest_visit = customers.agg(F.max("last_visit")).scalar()
    return customers.select(
        "customer_id",
        datediff(latest_visit, "last_visit").alias("recency_days"),
        "visit_days",
        "total_spent",
        *(compute_score(name).alias(name) for name in metrics),
    )
