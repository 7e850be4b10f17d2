"""Tests for MaxScore top-k search against brute-force scoring of all pairs."""

import math
import random

import pyarrow as pa
import pytest

from ordermill.llm.maxscore import (
    Postings,
    ShardIndex,
    quantise_embeddings,
    top_k_search,
)
from tests.llm.corpora import to_multiset

VECTOR_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def random_vectors(count, n_terms, max_terms, min_weight):
    rng = random.Random(count)
    sampled_terms = (
        rng.sample(range(n_terms), rng.randint(0, max_terms)) for _ in range(count)
    )
    return [
        (n, terms, [rng.randint(min_weight, 4) for _ in terms])
        for n, terms in enumerate(sampled_terms)
    ]


def brute_force_top_k(queries, corpus, k):
    for query_id, *query in queries:
        query_weights = dict(zip(*query))
        scored = sorted(
            (
                -sum(
                    query_weights.get(term, 0) * weight for term, weight in zip(*vector)
                ),
                row_id,
            )
            for row_id, *vector in corpus
            if row_id != query_id
        )
        for rank, (negated_score, row_id) in enumerate(scored[:k], 1):
            yield query_id, rank, row_id, -negated_score


@pytest.mark.parametrize(
    "shape",
    [(12, 12, -4), (300, 9, 1), (40, 6, -9)],
    ids=["dense", "sparse", "negative"],
)
def test_search_matches_brute_force_with_ties_and_duplicates(spark, shape):
    corpus = random_vectors(500, *shape)
    corpus += [corpus[3]] * 7 + [(1000 + n, *corpus[10][1:]) for n in range(200)]
    queries = corpus[:500:10]
    input_dfs = (
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in (queries * 2, corpus)
    )
    hits_df = top_k_search(
        *input_dfs, 5, skip_own_id=True, rows_per_shard=250, queries_per_block=20
    )
    assert to_multiset(hits_df) == to_multiset(brute_force_top_k(queries, corpus, 5))


def test_non_essential_postings_are_probed_but_not_traversed(monkeypatch):
    rows = [([0, 1], [1, 50 + n]) if n < 10 else ([0], [1]) for n in range(1000)]
    terms, weights = zip(*rows)
    shard = pa.table(
        {"id": range(1000), "terms": terms, "weights": weights, "copies": [1] * 1000}
    )
    traversed_weights = []
    original_traverse = Postings.traverse

    def spy(self, query_weight, scores):
        traversed_weights.append(query_weight)
        original_traverse(self, query_weight, scores)

    monkeypatch.setattr(Postings, "traverse", spy)
    ids, scores = ShardIndex(shard).search([0, 1], [2, 3], k=2)
    assert (ids.tolist(), scores.tolist(), traversed_weights) == (
        [9, 8],
        [179, 176],
        [3],
    )


def test_invalid_vectors_are_skipped_and_short_vectors_are_padded(spark):
    rows = [(0, [1.0, -0.001]), (1, [0.5]), (2, []), (None, [1.0, 1.0]), (3, None)]
    rows += [(4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [-math.inf, 1.0])]
    embeddings_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    vectors_df = quantise_embeddings(
        embeddings_df.selectExpr("*", "1 AS id", "2 AS terms", "3 AS score")
    )
    hits_df = top_k_search(vectors_df.filter("id = 0"), vectors_df, 5)
    assert to_multiset(hits_df) == to_multiset(
        [(0, 1, 0, 65_537), (0, 2, 1, 32_768), (0, 3, 2, 0)]
    )


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [
        (0, [2.0**40, 2.0**40, 1.0]),
        (1, [2.0**40, -(2.0**40), 3.0]),
        (2, [0.5, 0.0, 0.0]),
    ]
    rows += [(3, [2.0**30]), (4, [3e38]), (5, [-3e38])]
    vectors_df = quantise_embeddings(
        spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    )
    hits_df = top_k_search(vectors_df.filter("id = 0"), vectors_df, 4, skip_own_id=True)
    int64_max = 2**63 - 1
    expected = [(3, int64_max), (4, int64_max), (2, 2**55), (1, 3 * 256**2)]
    assert [(row.id, row.score) for row in sorted(hits_df.collect())] == expected


def test_empty_queries_or_corpus_return_no_hits(spark):
    vectors_df = spark.createDataFrame([(1, [1], [1])], VECTOR_SCHEMA)
    assert top_k_search(vectors_df.limit(0), vectors_df, 3).isEmpty()
    assert top_k_search(vectors_df, vectors_df.limit(0), 3).isEmpty()
