"""Delivery territories inferred from the customer-courier graph."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from ordermill.delivery.cleaning import is_delivered
from ordermill.operators.graphs import connected_components
from ordermill.operators.hot_keys import Join, apply_with_skew_handling
from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize


def find_regular_couriers(
    items: DataFrame,
    deliveries: DataFrame,
    min_deliveries: int = 3,
    min_share: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Link each customer to the couriers who made a minimum number and share of their deliveries.

    Avoids a Cartesian product for orders with many customers and many couriers. Customer totals
    are computed from counts alone, and a customer is joined to couriers only if a courier who
    delivered all of their orders would qualify. This limits each customer's pairs to
    ``1 / min_share`` times their order count.
    """
    customers = items.select("order_id", "customer_id").dropna()
    couriers = (
        deliveries.filter(is_delivered()).select("order_id", "runner_id").dropna()
    )
    orders = materialize(
        apply_with_skew_handling(
            [customers, couriers], "order_id", _with_courier_counts
        )
    )

    count = col("count")
    total = col("total")
    n_couriers = col("n_couriers")
    meets_min_share = count * min_share.denominator >= total * min_share.numerator
    meets_thresholds = meets_min_share & (count >= min_deliveries)
    candidates = (
        orders.groupBy("customer_id")
        .agg(F.count("*").alias("count"), F.sum(n_couriers).alias("total"))
        .filter(meets_thresholds)
        .drop("count")
    )
    multi_courier_orders = skew_join(
        orders.filter(n_couriers > 1), candidates, "customer_id", "left_semi"
    )
    pairs = orders.filter(n_couriers == 1).unionByName(
        skew_join(
            multi_courier_orders.drop("runner_id"), couriers.distinct(), "order_id"
        )
    )
    pair_counts = pairs.groupBy("customer_id", "runner_id").count()
    return (
        skew_join(pair_counts, candidates, "customer_id")
        .filter(meets_thresholds)
        .drop("count", "total")
    )


def delivery_territories(links: DataFrame) -> DataFrame:
    """Assign a territory to each connected component of ``links``, using its smallest courier id.

    Each customer is contracted into their lowest-id courier, so connected components runs on the
    much smaller courier graph.
    """
    links = materialize(links)
    customer_nodes = links.groupBy("customer_id").agg(F.min("runner_id").alias("node"))
    edges = skew_join(links, customer_nodes, "customer_id").select("runner_id", "node")
    customers = customer_nodes.select(lit("customer"), "customer_id", "node")
    couriers = links.select(lit("runner"), "runner_id", col("runner_id").alias("node"))
    parties = customers.union(couriers.distinct()).toDF("kind", "party_id", "node")
    return skew_join(parties, connected_components(edges), "node", "left").select(
        "kind", "party_id", coalesce("component", "node").alias("territory_id")
    )


def _with_courier_counts(
    join: Join, customers: DataFrame, couriers: DataFrame
) -> DataFrame:
    courier_counts = couriers.groupBy("order_id").agg(
        count_distinct("runner_id").alias("n_couriers"),
        F.min("runner_id").alias("runner_id"),
    )
    return join(customers.distinct(), courier_counts)
