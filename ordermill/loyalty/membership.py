"""Purchase reports relative to each customer's join date. Null dates never match."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from ordermill.functions.numbers import MONEY_TOTAL_TYPE
from ordermill.functions.times import calendar_months_between, month_start
from ordermill.loyalty.purchases import (
    filter_attributed_purchases,
    menu_purchases,
    visit_spend,
)
from ordermill.operators.joins import AsOfDirection, as_of_join, skew_join


def first_purchase_as_member(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return all purchases from each member's first visit on or after their join date."""
    nearest = _get_purchases_nearest_join_date(
        purchases, menu, members, AsOfDirection.ON_OR_AFTER
    )
    return nearest.select("customer_id", "product_name")


def last_purchase_before_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return all purchases from each member's last visit before joining, under two definitions.

    ``reading`` is ``'on_or_before'`` (includes the join date) or ``'before'`` (excludes it).
    """
    nearest = _get_purchases_nearest_join_date(
        purchases, menu, members, AsOfDirection.ON_OR_BEFORE, AsOfDirection.BEFORE
    )
    return nearest.select(col("side").alias("reading"), "customer_id", "product_name")


def pre_membership_totals(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return item count and spend strictly before joining, for members with such purchases."""
    return (
        skew_join(menu_purchases(purchases, menu), members, "customer_id")
        .filter(col("order_date") < col("join_date"))
        .groupBy("customer_id")
        .agg(count("*").alias("total_items"), F.sum("price").alias("total_spent"))
    )


def purchase_ledger(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return every menu purchase with two membership flags.

    ``member`` indicates whether the customer ever joined. ``member_corrected`` indicates whether
    they had joined by the purchase date.
    """
    return menu_purchases(
        skew_join(purchases, members, "customer_id", "left"), menu
    ).select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        _yes_or_no(col("join_date").isNotNull()).alias("member"),
        _yes_or_no(_is_member_at_purchase()).alias("member_corrected"),
    )


def ranked_purchase_ledger(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return every menu purchase, ranking those made as a member by date.

    ``ranking`` also counts purchases before joining; ``ranking_corrected`` starts at 1 on joining.
    Same-day purchases tie and leave gaps, as with ``RANK``. Ranks are derived from running totals
    of daily counts to avoid sorting all of a customer's purchases in one partition.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")

    def rank_from_counts(item_count: Column) -> Column:
        return F.sum(item_count).over(customer_window) - col("n_items") + 1

    daily_ranks = (
        visit_spend(purchases, menu)
        .join(members, "customer_id")
        .withColumns(
            {
                "ranking": rank_from_counts(col("n_items")),
                "ranking_corrected": rank_from_counts(
                    when(_is_member_at_purchase(), col("n_items"))
                ),
            }
        )
        .filter(_is_member_at_purchase())
        .select("customer_id", "order_date", "ranking", "ranking_corrected")
    )
    ranked_purchases = skew_join(
        purchases, daily_ranks, ["customer_id", "order_date"], "left"
    )
    return menu_purchases(ranked_purchases, menu).select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        _yes_or_no(col("ranking").isNotNull()).alias("member"),
        "ranking",
        "ranking_corrected",
    )


def membership_lift(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, days: int = 28
) -> DataFrame:
    """Compare each monthly cohort's visits and spend in the ``days`` before and after joining.

    The join date belongs to the after period.
    """
    cohorts = _with_join_month(members)
    days_since_join = datediff("order_date", "join_date")
    periods = {
        "before": days_since_join.between(-days, -1),
        "after": days_since_join.between(0, days - 1),
    }
    activity = (
        visit_spend(purchases, menu)
        .join(cohorts, "customer_id")
        .groupBy("join_month")
        .agg(
            *(
                count_if(in_period).alias(f"visits_{name}")
                for name, in_period in periods.items()
            ),
            *(
                F.sum(when(in_period, col("spend")))
                .cast(MONEY_TOTAL_TYPE)
                .alias(f"spend_{name}")
                for name, in_period in periods.items()
            ),
        )
    )
    cohort_sizes = cohorts.groupBy("join_month").agg(count("*").alias("n_members"))
    return cohort_sizes.join(activity, "join_month", "left").fillna(0)


def member_cohort_retention(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Compute monthly retention: the share of each join cohort making a purchase as a member."""
    last_visit_of_month = (
        filter_attributed_purchases(purchases)
        .groupBy("customer_id", month_start(col("order_date")))
        .agg(F.max("order_date").alias("order_date"))
    )
    cohorts = _with_join_month(members)
    months_since = calendar_months_between(col("join_month"), col("order_date"))
    active_counts = (
        last_visit_of_month.join(cohorts, "customer_id")
        .filter(_is_member_at_purchase())
        .groupBy("join_month", months_since.alias("months_since"))
        .agg(count("*").alias("n_active"))
    )
    cohort_sizes = cohorts.groupBy("join_month").agg(count("*").alias("cohort_size"))
    retention = col("n_active") / col("cohort_size")
    return active_counts.join(cohort_sizes, "join_month").withColumn(
        "retention", retention
    )


def _get_purchases_nearest_join_date(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    *directions: AsOfDirection,
) -> DataFrame:
    # Join product names last to keep them out of the shuffles.
    on_menu = purchases.join(menu, "product_id", "left_semi")
    nearest = as_of_join(
        on_menu, members, "customer_id", "order_date", "join_date", directions
    )
    return menu_purchases(nearest, menu)


def _with_join_month(members: DataFrame) -> DataFrame:
    dated_members = members.filter(col("join_date").isNotNull())
    return dated_members.withColumn("join_month", month_start(col("join_date")))


def _is_member_at_purchase() -> Column:
    return col("join_date") <= col("order_date")


def _yes_or_no(condition: Column) -> Column:
    return when(condition, "Y").otherwise("N")
