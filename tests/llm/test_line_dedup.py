"""Tests for cuckoo filters and for the incremental line index against a full recomputation."""

import numpy as np
import pytest

from ordermill.llm import line_dedup
from ordermill.llm.cuckoo import CuckooFilter, FilterFullError
from ordermill.llm.line_dedup import LineIndex, LineRule
from tests.llm.brute_force import line_report
from tests.llm.corpora import (
    Document,
    make_edge_case_documents,
    to_multiset,
    random_text,
)

RULE = LineRule(min_chars=10, min_documents=3, n_shards=2)


def random_keys(seed, count):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def make_overlapping_documents(start, stop):
    """Build documents that all share a footer, with many lines shared between neighbouring IDs."""
    return [
        Document(
            n,
            f"{random_text(n, 24)}\n{random_text(f'shared{n // 4}', 120)}\nAll rights reserved",
        )
        for n in range(start, stop)
    ]


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    keys = random_keys(1, 6000)
    cuckoo = CuckooFilter(bytearray(CuckooFilter.of(keys).to_bytes()))
    assert cuckoo.contains(keys).all() and len(cuckoo.to_bytes()) < 3 * len(keys)
    assert cuckoo.contains(random_keys(2, 100_000)).mean() < 0.0005

    cuckoo.remove(keys[:3000])
    assert cuckoo.contains(keys[3000:]).all() and cuckoo.contains(keys[:3000]).sum() < 5
    with pytest.raises(FilterFullError):
        cuckoo.insert(random_keys(3, 6000))


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1], ids=["broadcast", "in place"])
def test_line_dedup_matches_brute_force_on_edge_cases(
    awkward, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    index = LineIndex.temporary(awkward)
    expected = list(line_report(make_edge_case_documents(), make_edge_case_documents()))
    assert sum(row[2] for row in expected) > 10
    assert to_multiset(index.report(awkward)) == to_multiset(expected)

    cleaned_df = index.remove_common_lines(awkward)
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        (row[0], row[3]) for row in expected
    )
    assert cleaned_df.columns == awkward.columns
    assert to_multiset(cleaned_df.drop("text")) == to_multiset(awkward.drop("text"))


def test_key_length_is_measured_in_code_points(corpus):
    documents = [Document(n, "é" * 39 + "\n" + "É" * 40) for n in range(5)]
    cleaned_df = line_dedup.remove_common_lines(
        corpus([*documents, Document(-1, "É" * 40)])
    )
    assert [len(row.text) for row in sorted(cleaned_df.collect())] == [
        0,
        39,
        39,
        39,
        39,
        80,
    ]


def test_delete_reverts_insert(spark, corpus, tmp_path):
    def assert_index_matches(documents):
        reopened = LineIndex(spark, str(tmp_path), RULE)
        expected = line_report(
            make_overlapping_documents(0, 40),
            documents,
            RULE.min_chars,
            RULE.min_documents,
        )
        assert to_multiset(
            reopened.report(corpus(make_overlapping_documents(0, 40)))
        ) == to_multiset(expected)

    index = LineIndex(spark, str(tmp_path), RULE)
    index.insert(corpus(make_overlapping_documents(0, 6)))
    initial_keys = to_multiset(index.common_keys())
    for _ in range(2):
        index.insert(corpus(make_overlapping_documents(6, 40)), batch="second day")
    assert_index_matches(make_overlapping_documents(0, 40))

    index.delete(corpus(make_overlapping_documents(6, 40)))
    log_paths = set(tmp_path.glob("references/*"))
    index.compact()
    [compacted_path] = set(tmp_path.glob("references/*")) - log_paths
    assert {
        row.doc_id for row in spark.read.parquet(str(compacted_path)).collect()
    } == set(range(6))
    assert to_multiset(index.common_keys()) == initial_keys
    with pytest.raises(ValueError, match="not in the index"):
        index.delete(corpus(make_overlapping_documents(5, 7)))
    assert_index_matches(make_overlapping_documents(0, 6))

    index.delete(corpus(make_overlapping_documents(0, 6)))
    assert_index_matches([])
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path))


def test_empty_input_returns_no_rows(corpus):
    assert line_dedup.remove_common_lines(corpus([])).isEmpty()
