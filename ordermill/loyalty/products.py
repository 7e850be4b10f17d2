"""Product affinity and customer reach metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_format, explode, lead, lit

from ordermill.functions.sketches import distinct_estimate, distinct_sketch
from ordermill.functions.times import month_start
from ordermill.loyalty.purchases import filter_attributed_purchases, visit_baskets
from ordermill.operators.cooccurrence import cooccurrence_counts
from ordermill.operators.graphs import page_rank
from ordermill.sources.storage import materialize


def product_pairs(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Count the visits in which each pair of products was bought together.

    ``lift`` is the ratio of that count to the expected count if the two sold independently.
    """
    a = col("a")
    b = col("b")
    basket_count = col("n_rows")
    symmetric_counts = cooccurrence_counts(
        visit_baskets(purchases, menu), "products", "products"
    )
    counts = materialize(symmetric_counts.filter((a <= b) | a.isNull()))
    total_baskets = counts.filter(a.isNull()).select(basket_count).scalar()
    marginal_counts = counts.filter(a == b)
    product_of_marginals = col("with_a").cast("double") * col("with_b")
    lift = basket_count.cast("double") * total_baskets / product_of_marginals
    return (
        counts.filter(a < b)
        .join(marginal_counts.select(a, basket_count.alias("with_a")), "a")
        .join(marginal_counts.select(b, basket_count.alias("with_b")), "b")
        .select(
            a.alias("product_a"),
            b.alias("product_b"),
            basket_count.alias("n_baskets"),
            lift.alias("lift"),
        )
    )


def next_visit_product_rank(
    purchases: DataFrame, menu: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Score every menu product by PageRank over the visit-to-visit transition graph.

    Each product in a visit has an edge to each product in the same customer's next visit.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    transitions = (
        visit_baskets(purchases, menu)
        .withColumn("next_products", lead("products").over(customer_window))
        .filter(col("next_products").isNotNull())
    )
    edges = cooccurrence_counts(transitions, "products", "next_products").dropna()
    nodes = menu.select(col("product_id").alias("node"))
    scores = page_rank(nodes, edges.toDF("source", "target", "weight"), damping)
    return scores.withColumnRenamed("node", "product_id")


def approx_product_reach(purchases: DataFrame) -> DataFrame:
    """Estimate each product's distinct customers per month and overall (period ``'all'``).

    Sketches are built once per product and month, then merged for the overall estimate.
    """
    monthly_sketches = (
        filter_attributed_purchases(purchases)
        .filter(col("product_id").isNotNull())
        .groupBy("product_id", month_start(col("order_date")).alias("month"))
        .agg(count("*").alias("n"), distinct_sketch("customer_id").alias("customers"))
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("product_id", "period")
        .agg(
            F.sum("n").alias("n_purchases"),
            distinct_estimate("customers").alias("n_customers"),
        )
    )
