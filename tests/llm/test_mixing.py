"""Tests for per-source targets, exponentially tilted sampling rates and rounding to copy counts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ordermill.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.comparison import get_physical_plan
from tests.llm.brute_force import split_words
from tests.llm.corpora import Document, make_edge_case_documents, to_multiset

RECIPE = MixConfig(cyclic_weights([3, 1, 2]), total_share=1.5)


def expected_targets(sizes):
    """Compute the ``RECIPE`` targets by repeatedly redistributing excess from capped sources."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: [3, 1, 2][index % 3] for index, name in enumerate(names)}
    targets, excess = dict.fromkeys(names, 0), 1.5 * sum(sizes.values())
    while excess > 1e-9:
        total_weight = sum(weights.values())
        for name, weight in weights.items():
            targets[name] += excess * weight / total_weight
        excess = sum(max(0, targets[name] - 2 * sizes[name]) for name in names)
        targets = {name: min(targets[name], 2 * sizes[name]) for name in names}
        weights = {
            name: w for name, w in weights.items() if targets[name] < 2 * sizes[name]
        }
    return targets


def group_by_source(plan_df):
    rows_by_source = {}
    for row in plan_df.collect():
        rows_by_source.setdefault(row.source, []).append(row)
    return rows_by_source


def test_tilted_rates_and_copy_counts_meet_source_targets(corpus):
    rng = random.Random(1)
    names = ["hot"] * 4 + ["Zeta", "alpha", "é", "😀", "～", "", None]
    documents = [
        Document(n, "w " * int(rng.lognormvariate(4, 1)), "en", rng.choice(names))
        for n in range(900)
    ]
    documents += [Document(7, "the same row", "en", "hot")] * 400
    plan_df = plan_mix(corpus(documents), RECIPE)
    rows_by_source = group_by_source(plan_df)
    targets = expected_targets(
        {name: sum(row.size for row in rows) for name, rows in rows_by_source.items()}
    )

    for name, rows in rows_by_source.items():
        size, rate, copies = np.array(
            [(row.size, row.rate, row.copies) for row in rows]
        ).T
        assert rows[0].target == pytest.approx(targets[name])
        assert size @ rate == pytest.approx(targets[name], rel=1e-5)
        assert size @ copies == pytest.approx(targets[name], rel=0.005)
        assert (np.abs(copies - rate) < 1).all() and copies.max() <= 2
        tilts = np.log(rate[rate < 2]) / size[rate < 2]
        assert np.allclose(tilts, tilts[:1])
    reordered_plan_df = plan_mix(corpus(documents[::-1]).repartition(5), RECIPE)
    assert to_multiset(reordered_plan_df.select("doc_id", "copies")) == to_multiset(
        plan_df.select("doc_id", "copies")
    )


def test_edge_case_rows_are_replicated_unchanged_according_to_plan(awkward):
    plan_df = plan_mix(awkward, RECIPE)
    expected_sizes = (
        (doc.doc_id, len(split_words(doc.text))) for doc in make_edge_case_documents()
    )
    assert to_multiset(plan_df.select("doc_id", "size")) == to_multiset(expected_sizes)
    assert plan_df.filter("size = 0 AND copies <> 1").isEmpty()

    mixed_df = mix_sources(awkward, RECIPE)
    assert mixed_df.columns == awkward.columns and set(to_multiset(mixed_df)) <= set(
        to_multiset(awkward)
    )
    expected_ids = (
        [row.doc_id] for row in plan_df.collect() for _ in range(row.copies)
    )
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(expected_ids)


def test_excludes_unweighted_sources_and_caps_upsampling_at_max_copies(corpus):
    sources = ["a", "b", "c", None, "empty"]
    documents_df = corpus([Document(n, "", "en", sources[n % 5]) for n in range(50)])
    size = when(~col("source").eqNullSafe("empty"), 10)
    config = MixConfig(
        named_weights({"a": 9, "b": 1, "empty": 5}), total_share=1.1, max_copies=3
    )
    plan_df = plan_mix(documents_df, config, size)
    sampled_sizes = {
        name: sum(r.size * r.copies for r in rows)
        for name, rows in group_by_source(plan_df).items()
    }
    assert sampled_sizes == {"a": 300, "b": 140, "c": 0, None: 0, "empty": 0}


def test_shuffles_documents_once_without_python_udfs(corpus, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    documents_df = corpus([Document(n, "a few words") for n in range(9)])
    plan = get_physical_plan(mix_sources(documents_df, RECIPE))
    assert (
        plan.count("Exchange") == 2 and "Python" not in plan and "InArrow" not in plan
    )


def test_empty_input_returns_empty_plan(corpus):
    assert plan_mix(corpus([]), RECIPE).isEmpty()
