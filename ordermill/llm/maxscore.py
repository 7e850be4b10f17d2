"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

The corpus is partitioned into shards, each indexed in one task, and the queries into blocks. Every
block is searched against every shard, and the per-shard top hits are merged. Nothing is broadcast
or collected.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from ordermill.llm.arrays import group_indices_by_label
from ordermill.llm.tasks import ddl_to_arrow_schema, ship_library, iter_tuples

# A query term's weight. Wrapping it in an object-dtype array prevents products from overflowing.
Factor = int | np.ndarray

MAX_SCORE = 2**63 - 1

_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"
_SEED_TERMS = 16


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert ``vec_id`` and ``embedding`` to the search schema: ``id``, ``terms``, ``weights``.

    Each dimension becomes a term with weight ``floor(scale * x)``, so shorter vectors are
    implicitly zero-padded. Weights are clamped to the 64-bit range. Vectors that are null or
    contain a null or non-finite value are dropped.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # This also filters out nulls and NaN, which Spark orders above infinity.
    return embeddings.filter(forall("embedding", lambda x: F.abs(x) < math.inf)).select(
        col("vec_id").alias("id"),
        transform("embedding", lambda _, dimension: dimension).alias("terms"),
        transform(scaled, lambda x: floor(x)).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    rows_per_shard: int = 16_384,
    queries_per_block: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` rows per query: ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs have an ``id`` and two parallel integer arrays: distinct ``terms`` and their signed
    ``weights``. The score is the inner product, clamped to +/- ``MAX_SCORE``, or 0 if no terms are
    shared. Ties are broken by ascending id. Rows with a null id or array are ignored. Corpus rows
    with duplicate ids are separate candidates; query rows with duplicate ids share one ranking.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = corpus.sparkSession
    queries = _drop_incomplete_vectors(queries).distinct()
    corpus = _drop_incomplete_vectors(corpus)
    n_shards = max(1, math.ceil(corpus.count() / rows_per_shard))
    n_blocks = max(
        math.ceil(queries.count() / queries_per_block),
        math.ceil(spark.sparkContext.defaultParallelism / n_shards),
    )
    schema = ddl_to_arrow_schema(_HITS_SCHEMA)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return schema.empty_table()
        index, hits = ShardIndex(shard), []
        for query_id, terms, weights in iter_tuples(
            block.select(range(3)).to_batches()
        ):
            ids, scores = index.search(
                terms, weights, k, query_id if skip_own_id else None
            )
            hits.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*hits)], schema=schema
        )

    ship_library(spark)
    # Deduplicate before indexing so that identical rows cannot overload a shard.
    deduped = corpus.groupBy("id", "terms", "weights").agg(count("*").alias("copies"))
    blocks = queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
        "shard", _explode_buckets(n_shards)
    )
    shards = deduped.withColumn("shard", _hash_bucket(n_shards)).withColumn(
        "block", _explode_buckets(n_blocks)
    )
    n_partitions = n_shards * n_blocks
    group_keys = ["shard", "block"]
    hits = (
        blocks.repartition(n_partitions, *group_keys)
        .groupBy(*group_keys)
        .cogroup(shards.repartition(n_partitions, *group_keys).groupBy(*group_keys))
        .applyInArrow(search_shard, _HITS_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _drop_incomplete_vectors(vectors: DataFrame) -> DataFrame:
    array_cols = [
        col(name).cast("array<bigint>").alias(name) for name in ("terms", "weights")
    ]
    return vectors.select(col("id").cast("bigint").alias("id"), *array_cols).dropna()


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("id", "terms", "weights"), lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


class Postings:
    """Posting list holding one term's weights across the rows of a shard."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shard_size: int):
        self._by_weight = rows[np.argsort(weights)]
        self._extremes = int(weights.min()), int(weights.max())
        self.magnitude = max(map(abs, self._extremes))
        self._rows, self._weights = rows, weights
        # Store frequent terms as a dense array, which is smaller and avoids a binary search.
        if 2 * len(rows) >= shard_size:
            self._rows = None
            self._weights = np.zeros(shard_size, np.int64)
            self._weights[rows] = weights

    def bound(self, factor: int) -> int:
        """Return an upper bound on the term's score contribution; rows without the term get 0."""
        return max(0, factor * self._extremes[0], factor * self._extremes[1])

    def champions(self, factor: Factor, limit: int) -> np.ndarray:
        """Return the champion list: the rows where the term contributes most to the score."""
        return self._by_weight[-limit:] if factor > 0 else self._by_weight[:limit]

    def traverse(self, factor: Factor, scores: np.ndarray) -> None:
        """Add the term's contribution to every row's score in place."""
        if self._rows is None:
            scores += factor * self._weights
        else:
            scores[self._rows] += factor * self._weights

    def probe(self, factor: Factor, rows: np.ndarray) -> np.ndarray:
        """Return the term's score contribution for the given rows."""
        if self._rows is None:
            return factor * self._weights[rows]
        positions = np.minimum(self._rows.searchsorted(rows), len(self._rows) - 1)
        return np.where(
            self._rows[positions] == rows, factor * self._weights[positions], 0
        )


@dataclass(slots=True)
class _QueryTerm:
    postings: Postings
    factor: Factor
    bound: int


class ShardIndex:
    """Inverted index over a table of ``id``, ``terms``, ``weights`` and ``copies``."""

    def __init__(self, shard: pa.Table):
        self._ids = shard["id"].to_numpy()
        self._copies = shard["copies"].to_numpy()
        rows = np.repeat(
            np.arange(len(shard)), pc.list_value_length(shard["terms"]).to_numpy()
        )
        weights = pc.list_flatten(shard["weights"]).fill_null(0).to_numpy()
        terms = (
            pc.list_flatten(shard["terms"]).combine_chunks().dictionary_encode("encode")
        )
        vocabulary = terms.dictionary.to_pylist()
        self._postings = {
            vocabulary[code]: Postings(rows[indices], weights[indices], len(shard))
            for code, indices in group_indices_by_label(terms.indices.to_numpy())
            if vocabulary[code] is not None
        }

    def search(
        self,
        terms: list[int],
        weights: list[int],
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the shard's top ``k`` rows for one query."""
        query = [
            _QueryTerm(postings, weight, postings.bound(weight))
            for term, weight in zip(terms, weights)
            if weight and (postings := self._postings.get(term))
        ]
        query.sort(key=lambda term: -term.bound)
        may_overflow = (
            sum(abs(term.factor) * term.postings.magnitude for term in query)
            > MAX_SCORE
        )
        for term in query if may_overflow else ():
            term.factor = np.array(term.factor, object)
        # ``suffix_bounds[i]`` is an upper bound on the total contribution of ``query[i:]``.
        suffix_bounds = [
            *accumulate((term.bound for term in reversed(query)), initial=0)
        ][::-1]
        eligible = self._ids != excluded_id
        threshold = self._opening_threshold(query, eligible, k)

        # A row cannot reach the threshold on non-essential terms alone.
        n_essential = sum(bound >= threshold for bound in suffix_bounds[:-1])
        scores = np.zeros(len(self._ids), object if may_overflow else np.int64)
        for term in query[:n_essential]:
            term.postings.traverse(term.factor, scores)

        rows = np.flatnonzero(
            eligible & (scores >= threshold - suffix_bounds[n_essential])
        )
        scores = scores[rows]
        for term, remaining_bound in zip(
            query[n_essential:], suffix_bounds[n_essential + 1 :]
        ):
            scores += term.postings.probe(term.factor, rows)
            competitive = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows[competitive]
            scores = scores[competitive]

        scores = scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        top_k = np.repeat(top_k, np.minimum(self._copies[rows[top_k]], k))[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def _opening_threshold(
        self, query: list[_QueryTerm], eligible: np.ndarray, k: int
    ) -> float:
        """Return a lower bound on the k-th best score, using the top terms' champion lists."""
        if not query:
            return -math.inf
        champions = [
            term.postings.champions(term.factor, 4 * k) for term in query[:_SEED_TERMS]
        ]
        rows = np.unique(np.concatenate(champions))
        rows = rows[eligible[rows]]
        if len(rows) < k:
            return -math.inf
        scores = sum(term.postings.probe(term.factor, rows) for term in query)
        kth_score = int(np.sort(scores)[-k])
        return min(kth_score, MAX_SCORE) if kth_score > -MAX_SCORE else -math.inf
