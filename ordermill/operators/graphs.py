"""Connected components and PageRank on edge tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize, release

# Number of PageRank steps to run before materializing the state and checking convergence.
_STEPS_PER_PASS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id in its ``component``.

    ``edges`` is a two-column undirected edge list. Large-star and small-star steps alternate until
    every component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014), which takes about ``log(n)`` passes even for a chain. No step collects adjacency lists.
    """
    non_loop_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    canonical_edges = non_loop_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), instead_of=[edges])
    roots = edges.select("low").distinct().select("low", "low")
    return edges.union(roots).toDF("node", "component")


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    joined = skew_join(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to its smallest neighbour."""
    joined = skew_join(edges, _find_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, its stationary probability in a random walk.

    ``edges`` has a ``source``, a ``target`` and a positive ``weight``. The walk follows an edge
    with probability ``damping`` and otherwise teleports to a random node, as it always does from
    a dangling node. Iteration stops once the L1 change over a multi-step pass is within ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    edges = materialize(edges.select("source", "target", "weight"))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transition_prob = (damping * col("weight") / col("outflow")).alias("chance")
    transitions = materialize(
        skew_join(edges, out_weights, "source").select(
            "source", "target", transition_prob
        )
    )
    teleport_prob = when(isnull("outflow"), 1.0).otherwise(1 - damping).alias("jumping")
    nodes = nodes.join(out_weights.withColumnRenamed("source", "node"), "node", "left")
    state = nodes.select(
        "node", teleport_prob, lit(1.0).alias("mass"), lit(0.0).alias("score")
    )
    state = materialize(state, instead_of=[edges])

    # The error shrinks by the damping factor each step, so only rounding error remains after these passes.
    remaining_passes = math.ceil(math.log(tolerance / 2, damping) / _STEPS_PER_PASS) + 1
    while True:
        mass = col("mass")
        total_mass, teleport_mass, l1_delta = state.agg(
            F.sum(mass), avg(mass * col("jumping")), F.sum(F.abs(mass - col("score")))
        ).first()
        scores = state.select(
            "node", "jumping", (mass / lit(total_mass)).alias("score")
        )
        if total_mass is None or l1_delta <= tolerance or not remaining_passes:
            release(transitions)
            return scores.drop("jumping")
        state = materialize(
            _propagate_scores(scores, transitions, teleport_mass / total_mass),
            instead_of=[state],
        )
        remaining_passes -= 1


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, teleport_mass: float
) -> DataFrame:
    """Run one PageRank pass starting from ``score`` and add the result as ``mass``.

    The per-node ``teleport_mass`` is held fixed during the pass to avoid a global aggregation at
    every step. It is constant at convergence, so the fixed point is unchanged.
    """
    teleport_contribs = scores.select(
        "node", lit(teleport_mass).alias("mass"), "jumping", "score"
    )
    state = scores.withColumnRenamed("score", "mass")
    for _ in range(_STEPS_PER_PASS):
        sources = state.select(col("node").alias("source"), "mass")
        contrib = (col("mass") * col("chance")).alias("mass")
        edge_contribs = skew_join(transitions, sources, "source").select(
            col("target").alias("node"), contrib
        )
        state = (
            teleport_contribs.unionByName(edge_contribs, allowMissingColumns=True)
            .groupBy("node")
            .agg(*(F.sum(name).alias(name) for name in ("mass", "jumping", "score")))
        )
    return state
