"""Revenue and courier pay.

``delivered`` is the result of :func:`ordermill.delivery.per_order.delivered_items`. Its items count
once for each delivered handover of their order.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    grouping_id,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    row_number,
    sum_distinct,
    when,
)

from ordermill.delivery.cleaning import is_delivered
from ordermill.delivery.per_order import summarise_handovers, summarise_items
from ordermill.functions.numbers import MONEY_TOTAL_TYPE, sum_or_zero
from ordermill.functions.parsing import CANCELLED_SUFFIX, LIST_SEPARATOR, split_list
from ordermill.functions.times import month_start
from ordermill.operators.hot_keys import Join, apply_with_skew_handling

EARNINGS_TOTAL_TYPE = "decimal(24,3)"


@dataclass(frozen=True)
class Tariff:
    """Prices keyed by exact pizza name, the fee for extras and the courier pay rate."""

    prices: Mapping[str, Decimal | int]
    extra_fee: Decimal | int = 1
    pay_per_km: Decimal = Decimal("0.30")

    def price(self) -> Column:
        """Return the price for ``pizza_name``, or null if it has no price."""
        price = lit(None)
        for name, amount in self.prices.items():
            price = when(col("pizza_name") == name, lit(amount)).otherwise(price)
        return price.cast("decimal(12,2)")

    def price_list(self, names: DataFrame) -> DataFrame:
        """Filter ``names`` to priced pizzas and add a ``price`` column."""
        return names.filter(col("pizza_name").isin(*self.prices)).withColumn(
            "price", self.price()
        )


# Standard list prices. Pizzas not listed here generate no revenue.
STANDARD_TARIFF = Tariff(prices={"Meatlovers": 12, "Vegetarian": 10})


def gross_revenue(
    delivered: DataFrame, names: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Sum the list prices of delivered pizzas. The total is null if none has a price."""
    priced_items = delivered.join(tariff.price_list(names), "pizza_id")
    by_price = priced_items.groupBy("price").agg(
        F.sum("times_delivered").alias("n_items")
    )
    return by_price.agg(
        F.sum(col("price") * col("n_items")).cast(MONEY_TOTAL_TYPE).alias("revenue")
    )


def revenue_with_extras(
    delivered: DataFrame, names: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute revenue from delivered, priced pizzas, including fees for extras.

    ``revenue_corrected`` charges the fee per listed extra. ``revenue`` keeps the original logic:
    it charges per character, and omits a pizza name entirely if none of its items has extras.
    """
    extras = col("extras")
    times_delivered = col("times_delivered")
    n_chars = length(replace(extras, lit(LIST_SEPARATOR)))
    by_name = (
        delivered.join(tariff.price_list(names), "pizza_id")
        .groupBy("pizza_name", "price")
        .agg(
            F.sum(times_delivered).alias("n_items"),
            F.sum(times_delivered * n_chars).alias("characters"),
            sum_or_zero(times_delivered * array_size(split_list(extras))).alias(
                "elements"
            ),
        )
    )

    def sum_revenue(units_column: str) -> Column:
        amount = col("price") * col("n_items") + lit(tariff.extra_fee) * col(
            units_column
        )
        return F.sum(amount).cast(MONEY_TOTAL_TYPE)

    return by_name.agg(
        sum_revenue("characters").alias("revenue"),
        sum_revenue("elements").alias("revenue_corrected"),
    )


def net_earnings(
    items: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Sum delivered list prices minus courier pay, which is paid once per order and distance.

    Handovers without a distance and orders without a priced pizza add neither revenue nor pay.
    """

    def compute_order_totals(
        join: Join, priced_items: DataFrame, handovers: DataFrame
    ) -> DataFrame:
        distances = handovers.groupBy("order_id").agg(
            count("distance_km").alias("handovers"),
            sum_distinct("distance_km").alias("km"),
        )
        return join(
            priced_items.groupBy("order_id").agg(F.sum("price").alias("value")),
            distances,
        )

    earnings = col("value") * col("handovers") - col("km") * lit(tariff.pay_per_km)
    priced_items = items.join(tariff.price_list(names), "pizza_id")
    orders = apply_with_skew_handling(
        [priced_items, deliveries.filter(is_delivered())],
        "order_id",
        compute_order_totals,
    )
    return orders.agg(F.sum(earnings).cast(EARNINGS_TOTAL_TYPE).alias("net_earnings"))


def revenue_rollup(
    delivered: DataFrame, names: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Aggregate delivered items, customers and revenue by month and pizza, by each, and overall.

    A distinct count inside a cube would shuffle every customer once per level. Instead, one row
    per customer is flagged in each group they belong to, and the cube counts the flagged rows.
    """

    def is_first_row(*keys: str) -> Column:
        window = Window.partitionBy("customer_id", *keys).orderBy(
            "order_month", "pizza_name"
        )
        return row_number().over(window) == 1

    # The order must match the cube's grouping ids.
    level_flags = {
        "month_pizza": lit(True),
        "month": is_first_row("order_month"),
        "pizza": is_first_row("pizza_name"),
        "total": is_first_row(),
    }
    per_customer = (
        delivered.join(names, "pizza_id")
        .withColumn("order_month", month_start(col("order_time")))
        .groupBy("order_month", "pizza_name", "customer_id")
        .agg(F.sum("times_delivered").alias("n"))
        .repartition("customer_id")
        .withColumns({"value": col("n") * tariff.price(), **level_flags})
    )
    is_flagged = array(*level_flags)[grouping_id()]
    cube = per_customer.cube("order_month", "pizza_name").agg(
        lit(list(level_flags))[grouping_id()].alias("level"),
        F.sum("n").alias("n_items"),
        count(when(is_flagged, col("customer_id"))).alias("n_customers"),
        F.sum("value").cast(MONEY_TOTAL_TYPE).alias("revenue"),
    )
    return cube.select(
        "level", "order_month", "pizza_name", "n_items", "n_customers", "revenue"
    )


def revenue_lost_to_cancellations(
    items: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Aggregate lost revenue by month and cause for orders whose handovers were all cancelled.

    The ``cause`` of ``'Kitchen Cancellation'`` is ``'Kitchen'``; for a bare ``'Cancellation'`` it
    is null. An order with several causes uses the first alphabetically.
    """
    cause = regexp_extract("cancellation", rf"(?<!\S)(\S+) {CANCELLED_SUFFIX}\z", 1)
    order_causes = summarise_handovers(
        deliveries, F.min(nullif(cause, lit(""))).alias("cause")
    )
    priced_items = items.join(tariff.price_list(names), "pizza_id", "left")
    return (
        summarise_items(priced_items, F.sum("price").alias("value"))
        .join(order_causes.filter(~col("delivered")), "order_id")
        .groupBy(month_start(col("order_time")).alias("order_month"), "cause")
        .agg(
            count("*").alias("n_orders"),
            F.sum("n_items").alias("n_items"),
            sum_or_zero("value").cast(MONEY_TOTAL_TYPE).alias("lost_revenue"),
        )
    )
