"""Test SimHash fingerprints and the anchor-point join against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import simhash
from ordermill.llm.covering_code import anchor_offsets, compute_syndromes
from tests.llm import brute_force
from tests.llm.corpora import (
    Document,
    make_edge_case_documents,
    to_multiset,
    random_text,
)


def get_anchors(fingerprint):
    masks, bounds = anchor_offsets(3)
    [syndrome] = compute_syndromes(np.array([fingerprint], np.uint64))
    return np.uint64(fingerprint) ^ masks[bounds[syndrome] : bounds[syndrome + 1]]


def expected_groups(documents):
    fingerprints = [brute_force.simhash(document.text) for document in documents]
    groups = brute_force.hamming_groups(set(fingerprints), 2)
    for document, fingerprint in zip(documents, fingerprints):
        ids = {
            other.doc_id
            for other, other_fp in zip(documents, fingerprints)
            if other_fp in groups[fingerprint]
        }
        yield document.doc_id, fingerprint, min(ids - {None}, default=None)


def actual_groups(documents):
    return to_multiset(
        (doc_id, fp % 2**64, group_id)
        for doc_id, fp, group_id in simhash.find_near_duplicate_groups(
            documents
        ).collect()
    )


@settings(deadline=None)
@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=2))
def test_anchors_include_nearest_codeword_of_every_neighbour(fingerprint, flipped_bits):
    neighbour = fingerprint ^ sum(1 << bit for bit in flipped_bits)
    codeword = get_anchors(neighbour)[0]
    assert (int(codeword) ^ neighbour).bit_count() <= 1
    assert (
        codeword in get_anchors(fingerprint)
        and not compute_syndromes(get_anchors(fingerprint)).any()
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_hamming_edge_components_match_brute_force(spark, distance):
    rng, fingerprints = random.Random(distance), {0, -1, -(2**63), 2**63 - 1}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints |= {(1 << a) ^ (1 << b) for a in range(20) for b in range(a)}
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = simhash.find_hamming_edges(df, distance).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    expected = brute_force.hamming_groups(fingerprints, distance)
    assert brute_force.connected_groups(fingerprints, edges) == expected


def test_groups_match_brute_force_on_edge_cases(awkward):
    assert actual_groups(awkward) == to_multiset(
        expected_groups(make_edge_case_documents())
    )


def test_near_duplicates_are_grouped_transitively(corpus):
    words = random_text("chain", 4000).split()
    documents = [Document(60 - n, " ".join(words[3 * n :])) for n in range(30)]
    expected = list(expected_groups(documents))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert actual_groups(corpus(documents)) == to_multiset(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(awkward):
    deduplicated = simhash.drop_near_duplicates(awkward)
    assert deduplicated.columns == awkward.columns and to_multiset(
        deduplicated
    ) <= to_multiset(awkward)
    representatives = {
        row[:2]
        for row in expected_groups(make_edge_case_documents())
        if row[0] == row[2]
    }
    actual = [
        (row.doc_id, brute_force.simhash(row.text)) for row in deduplicated.collect()
    ]
    assert to_multiset(actual) == to_multiset(representatives)


def test_empty_table_returns_no_groups(corpus):
    assert simhash.find_near_duplicate_groups(corpus([])).isEmpty()
