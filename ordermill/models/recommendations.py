"""Item-based recommendations of products that a customer has not yet purchased."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    log,
    log1p,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from ordermill.loyalty.purchases import filter_attributed_purchases, menu_purchases
from ordermill.models.evaluation import BacktestResult
from ordermill.operators.cooccurrence import cooccurrence_counts
from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize

# Fixed-point scale: weights are stored as integers so their sums do not depend on row order.
_WEIGHT_UNITS = 2**30
# Approximate number of weights summed when scoring one block of customers.
_TERMS_PER_BLOCK = 2**21


def product_recommendations(
    purchases: DataFrame,
    menu: DataFrame,
    cutoff: date,
    k: int = 5,
    smoothing: float = 20.0,
    affinity_scale: float = 2.0,
) -> BacktestResult:
    """Recommend ``k`` unpurchased menu products to each customer who bought before ``cutoff``.

    A product's score is its log buyer count plus the sum of its log co-purchase lift with each
    product in the customer's history. ``smoothing`` is a pseudo-count that shrinks the lift of
    rare pairs. A customer's purchases are not independent, so the sum is scaled by
    ``affinity_scale`` over the square root of the history size. The whole menu is modelled, and
    the weights stay distributed.

    The quality metrics count the customers who later buy a recommended product, compared with a
    baseline that recommends the most popular unpurchased products.
    """
    in_history = col("tried")
    popularity_rank = col("place")
    first_purchases = materialize(
        menu_purchases(filter_attributed_purchases(purchases), menu)
        .groupBy("customer_id", "product_id")
        .agg((F.min("order_date") < cutoff).alias("tried"))
    )
    products = materialize(
        _rank_by_popularity(first_purchases.filter(in_history), menu)
    )
    histories = skew_join(first_purchases, products, "product_id").groupBy(
        "customer_id"
    )
    customers = histories.agg(
        collect_list(when(in_history, popularity_rank)).alias("tried"),
        collect_list(when(~in_history, popularity_rank)).alias("discovered"),
    )
    customers = materialize(
        customers.filter(size("tried") > 0), instead_of=[first_purchases]
    )
    weights = _fit_weights(customers, smoothing)
    top_k = materialize(
        _rank_recommendations(customers, products, weights, k, affinity_scale),
        instead_of=[weights],
    )

    recommended = top_k.groupBy("customer_id").agg(
        collect_list("place").alias("offered")
    )
    metrics = customers.join(recommended, "customer_id", "left").agg(
        count_if(size("discovered") > 0).alias("n_examples"),
        count_if(arrays_overlap("offered", "discovered")).alias("model_hits"),
        count_if(arrays_overlap(_most_popular_untried(k), "discovered")).alias(
            "baseline_hits"
        ),
    )
    return BacktestResult(top_k.select("customer_id", "rank", "product_id"), metrics)


def _rank_by_popularity(customer_products: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each product's ``buyers`` count and its rank, ``place``, used as a surrogate key."""
    buyer_counts = menu.join(
        customer_products.groupBy("product_id").count(), "product_id", "left"
    )
    popularity_rank = (
        row_number().over(Window.orderBy(desc("count"), "product_id")).cast("bigint")
    )
    buyers = coalesce("count", lit(0))
    return buyer_counts.select(
        "product_id", buyers.alias("buyers"), popularity_rank.alias("place")
    )


def _most_popular_untried(k: int) -> Column:
    top_ranks = sequence(lit(1), size("tried") + k).cast("array<bigint>")
    return F.slice(array_except(top_ranks, "tried"), 1, k)


def _fit_weights(customers: DataFrame, smoothing: float) -> DataFrame:
    """Compute ``weight``, the smoothed log lift of product ``b`` given a purchase of ``a``.

    Pairs whose count is at most one standard deviation above the expected count are omitted and
    have an implicit weight of 0.
    """
    observed = col("n_rows")
    pairs = materialize(
        cooccurrence_counts(customers, "tried", "tried").filter("a <> b")
    )
    marginals = pairs.groupBy("a").agg(F.sum(observed).cast("double"))
    expected = col("with_a") * col("with_b") / pairs.agg(F.sum(observed)).scalar()
    lift = (observed + smoothing) / (expected + smoothing)
    weights = (
        pairs.join(marginals.toDF("a", "with_a"), "a")
        .join(marginals.toDF("b", "with_b"), "b")
        .filter(observed > expected + sqrt(expected))
        .select("a", "b", (log(lift) * _WEIGHT_UNITS).cast("bigint").alias("weight"))
    )
    return materialize(weights, instead_of=[pairs])


def _rank_recommendations(
    customers: DataFrame,
    products: DataFrame,
    weights: DataFrame,
    k: int,
    affinity_scale: float,
) -> DataFrame:
    """Return each customer's top ``k`` products. Those with no weight score on popularity alone."""
    customer_cols = ["customer_id", size("tried").alias("n_tried")]
    popular = customers.select(
        *customer_cols, explode(_most_popular_untried(k)), lit(0)
    )
    candidates = (
        _score_candidates(customers, products, weights, k, affinity_scale)
        .union(popular)
        .groupBy("customer_id", "n_tried", "place")
        .agg(F.sum("weight").alias("weight"))
    )
    affinity = col("weight") / _WEIGHT_UNITS / sqrt("n_tried")
    score = log1p("buyers") + affinity_scale * affinity
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(score.desc(), "place")
    )
    ranked = skew_join(candidates, products, "place").withColumn("rank", rank)
    return ranked.filter(col("rank") <= k).select(
        "customer_id", "rank", "product_id", "place"
    )


def _score_candidates(
    customers: DataFrame,
    products: DataFrame,
    weights: DataFrame,
    k: int,
    affinity_scale: float,
) -> DataFrame:
    """Sum ``weight`` for each customer's top ``k`` and ``k`` most popular unpurchased products.

    Each block of customers is scored by sparse matrix multiplication. The sums are final within
    a block, so products that cannot reach the top ``k`` are pruned before rows are emitted.
    """

    # Nested so that it is serialized by value for executors without this package installed.
    def score_block(block: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs, histories = pairs.sort_by("a"), block["tried"].combine_chunks()
        a, b, weight, prior = (
            pairs[name].to_numpy() for name in ("a", "b", "weight", "prior")
        )
        purchased = histories.flatten().to_numpy()
        n_purchased = histories.value_lengths().to_numpy()
        width = max(b.max(initial=0), purchased.max(initial=0)) + 1
        row_offsets = np.repeat(np.arange(len(block)) * width, n_purchased)

        pair_starts = np.searchsorted(a, purchased)
        n_pairs = np.searchsorted(a, purchased, side="right") - pair_starts
        pair_idx = np.repeat(
            pair_starts + n_pairs - np.cumsum(n_pairs), n_pairs
        ) + np.arange(n_pairs.sum())
        flat_idx = np.repeat(row_offsets, n_pairs) + b[pair_idx]
        sort_order = np.argsort(flat_idx)
        flat_idx = flat_idx[sort_order]
        pair_idx = pair_idx[sort_order]
        group_starts = np.flatnonzero(np.diff(flat_idx, prepend=-1))
        is_unpurchased = ~np.isin(flat_idx[group_starts], row_offsets + purchased)
        weight_sums = np.add.reduceat(weight[pair_idx], group_starts)[is_unpurchased]
        row_idx = flat_idx[group_starts[is_unpurchased]] // width
        pair_idx = pair_idx[group_starts[is_unpurchased]]

        score = prior[pair_idx] + affinity_scale * (
            weight_sums / _WEIGHT_UNITS / np.sqrt(n_purchased[row_idx])
        )
        # The sort is stable, so ties are broken by popularity rank.
        score_order = np.lexsort((-score, row_idx))
        mask = b[pair_idx] <= block["last_popular"].to_numpy()[row_idx]
        mask[
            score_order[np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) < k]
        ] = True
        row_idx = row_idx[mask]
        columns = [
            block["customer_id"].take(row_idx),
            n_purchased[row_idx],
            b[pair_idx[mask]],
            weight_sums[mask],
        ]
        return pa.table(columns, names=["customer_id", "n_tried", "place", "weight"])

    popularity = products.select("place", "buyers")
    n_terms = (
        weights.join(popularity.toDF("a", "buyers"), "a")
        .agg(F.sum("buyers"))
        .first()[0]
    )
    block_id = pmod(
        xxhash64("customer_id"), lit((n_terms or 0) // _TERMS_PER_BLOCK + 1)
    )
    max_popular_rank = array_max(_most_popular_untried(k)).alias("last_popular")
    blocks = customers.select(
        block_id.alias("block"), "customer_id", "tried", max_popular_rank
    )
    block_products = customers.select(
        block_id.alias("block"), explode("tried").alias("a")
    ).distinct()
    priors = products.select(col("place").alias("b"), log1p("buyers").alias("prior"))
    block_weights = skew_join(block_products, skew_join(weights, priors, "b"), "a")

    id_type = customers.schema["customer_id"].dataType.simpleString()
    output_schema = f"customer_id {id_type}, n_tried int, place bigint, weight bigint"
    cogrouped = blocks.groupBy("block").cogroup(block_weights.groupBy("block"))
    return cogrouped.applyInArrow(score_block, output_schema)
