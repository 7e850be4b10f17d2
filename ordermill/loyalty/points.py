"""Loyalty points accrual rules and balances."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from ordermill.functions.numbers import MONEY_TOTAL_TYPE, sum_or_zero
from ordermill.functions.times import calendar_months_between, month_start
from ordermill.loyalty.purchases import filter_attributed_purchases, menu_purchases
from ordermill.operators.joins import skew_join


@dataclass(frozen=True)
class PointsScheme:
    """Points per currency unit, with a multiplier for bonus products and the welcome period."""

    rate: int = 10
    multiplier: int = 2
    bonus_products: tuple[str, ...] = ("sushi",)
    welcome_days: int = 7

    def is_bonus_product(self) -> Column:
        """Return whether ``product_name`` always earns the multiplier."""
        return col("product_name").isin(*self.bonus_products)

    def in_welcome_period(self) -> Column:
        """Return whether ``order_date`` is in the ``welcome_days`` starting on ``join_date``."""
        return datediff("order_date", "join_date").between(0, self.welcome_days - 1)

    def points(self, has_bonus: Column) -> Column:
        """Compute the points for ``price``, applying the multiplier where ``has_bonus`` is true."""
        return col("price") * when(has_bonus, self.rate * self.multiplier).otherwise(
            self.rate
        )


STANDARD_SCHEME = PointsScheme()


def member_earnings(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: PointsScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Return members' dated menu purchases, including pre-join ones, with the points ``earned``.

    Multipliers do not stack: a bonus product in the welcome period is multiplied only once.
    """
    member_purchases = menu_purchases(
        skew_join(filter_attributed_purchases(purchases), members, "customer_id"), menu
    )
    has_bonus = scheme.is_bonus_product() | scheme.in_welcome_period()
    return member_purchases.withColumns(
        {"multiplied": has_bonus, "earned": scheme.points(has_bonus)}
    )


def loyalty_points(
    purchases: DataFrame,
    menu: DataFrame,
    customers: Collection[str] | None = None,
    scheme: PointsScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Sum points per customer regardless of membership, optionally filtered to ``customers``.

    Products with a null name are excluded.
    """
    if customers is not None:
        purchases = purchases.filter(col("customer_id").isin(list(customers)))
    total_points = F.sum(scheme.points(scheme.is_bonus_product())).cast(
        MONEY_TOTAL_TYPE
    )
    named_purchases = menu_purchases(
        purchases, menu.filter(col("product_name").isNotNull())
    )
    return named_purchases.groupBy("customer_id").agg(total_points.alias("points"))


def welcome_week_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    cutoff: date,
    scheme: PointsScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Sum each member's points earned before ``cutoff``.

    ``points_corrected`` counts every purchase. ``points`` follows the original definition, which
    undercounts: it drops base-rate purchases that have a null product name or join date, or fall
    on the day after the welcome period. It also deduplicates purchases by date, price and points.
    """
    days_since_join = datediff("order_date", "join_date")
    is_counted = col("multiplied") | (
        col("product_name").isNotNull() & (days_since_join != scheme.welcome_days)
    )
    grouped_earnings = (
        member_earnings(
            purchases.filter(col("order_date") < cutoff), menu, members, scheme
        )
        .groupBy(
            "customer_id",
            "order_date",
            "price",
            when(is_counted, col("earned")).alias("once"),
        )
        .agg(F.sum("earned").alias("in_full"))
    )
    return grouped_earnings.groupBy("customer_id").agg(
        F.sum("once").cast(MONEY_TOTAL_TYPE).alias("points"),
        F.sum("in_full").cast(MONEY_TOTAL_TYPE).alias("points_corrected"),
    )


def points_balances(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: PointsScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Return the item count, points balance and last visit date of each member with purchases."""
    return (
        member_earnings(purchases, menu, members, scheme)
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_items"),
            sum_or_zero("earned").cast(MONEY_TOTAL_TYPE).alias("points"),
            F.max("order_date").alias("last_visit"),
        )
    )


def monthly_points_statement(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: PointsScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Return each member's monthly points and running balance.

    Inactive months between their first and last purchase get zero points and a forward-filled
    balance.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    months_to_next = calendar_months_between(
        col("month"), lead("month").over(customer_window)
    )
    active_months = (
        member_earnings(purchases, menu, members, scheme)
        .groupBy("customer_id", month_start(col("order_date")).alias("month"))
        .agg(sum_or_zero("earned").cast(MONEY_TOTAL_TYPE).alias("earned"))
        .withColumns(
            {
                "balance": F.sum("earned").over(customer_window).cast(MONEY_TOTAL_TYPE),
                "idle_months": coalesce(months_to_next - 1, lit(0)),
            }
        )
    )
    all_months = active_months.withColumn(
        "later", explode(sequence(lit(0), "idle_months"))
    )
    return all_months.select(
        "customer_id",
        add_months("month", "later").alias("statement_month"),
        when(col("later") == 0, col("earned")).otherwise(0).alias("points_earned"),
        "balance",
    )
