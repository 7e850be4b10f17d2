"""Test byte- and word-level substring deduplication against brute-force window counts."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import suffix_array
from ordermill.llm.recompression import iter_levels, compute_window_anchors
from ordermill.llm.substring_dedup import remove_repeated_passages
from ordermill.llm.suffix_dedup import remove_repeated_bytes
from ordermill.llm.texts import hash_words
from ordermill.sources.folders import shared_folder
from tests.llm.brute_force import (
    find_duplicate_positions,
    positions_to_spans,
    split_words,
)
from tests.llm.corpora import (
    Document,
    make_edge_case_documents,
    to_multiset,
    random_text,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=60
).map(b"".join)
SAMPLE_WORDS = st.sampled_from([b"a", b"b", b"c"])


def assert_bytes_removed(table, documents, width, **sizes):
    texts = [(document.text or "").encode() for document in documents]
    expected = []
    for doc, text, removed in zip(
        documents, texts, find_duplicate_positions(texts, width)
    ):
        deduplicated = bytes(byte for i, byte in enumerate(text) if i not in removed)
        expected.append(
            (doc.doc_id, len(text), positions_to_spans(removed), deduplicated)
        )
    assert_result(remove_repeated_bytes(table, width, **sizes), expected)


def assert_words_removed(table, documents, width, **sizes):
    texts = [tuple(split_words(document.text)) for document in documents]
    expected = []
    for doc, text, removed in zip(
        documents, texts, find_duplicate_positions(texts, width)
    ):
        deduplicated = " ".join(word for i, word in enumerate(text) if i not in removed)
        expected.append(
            (doc.doc_id, len(text), positions_to_spans(removed), deduplicated)
        )
    assert_result(remove_repeated_passages(table, width, **sizes), expected)


def assert_result(result, expected):
    actual = (
        (*row[:2], tuple(map(tuple, row.spans)), row[3]) for row in result.collect()
    )
    assert to_multiset(actual) == to_multiset(expected)


BYTE_AND_WORD_CASES = pytest.mark.parametrize(
    "check, width",
    [(assert_bytes_removed, 200), (assert_words_removed, 35)],
    ids=["bytes", "words"],
)


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_BYTES, st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    expected_suffixes = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_array.build_suffix_array(data).tolist() == expected_suffixes

    suffixes = suffix_array.build_suffix_array(data, depth)
    suffixes = suffixes[suffixes % 7 > 0]
    prefixes = [data[start : start + depth] for start in suffixes]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        suffix_array.compute_lcp_array(data, suffixes, depth).tolist() == expected_lcp
    )


def test_suffix_order_is_unchanged_when_shard_is_too_large_for_packed_keys(monkeypatch):
    data = (random_text(1, 50) * 3).encode()
    packed_result = suffix_array.build_suffix_array(data)
    monkeypatch.setattr(suffix_array, "_PACKED_BITS", 4)
    assert (suffix_array.build_suffix_array(data) == packed_result).all()


@settings(deadline=None, max_examples=300)
@given(
    *(st.lists(SAMPLE_WORDS, min_size=min_size, max_size=70) for min_size in (0, 1, 0))
)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    [anchor], [offset] = compute_window_anchors(hash_words(window), len(window))
    anchors, positions = compute_window_anchors(
        hash_words(prefix + window + suffix), len(window)
    )
    assert (anchors[len(prefix)], positions[len(prefix)]) == (
        anchor,
        len(prefix) + offset,
    )


def test_recompression_maps_each_symbol_to_one_phrase():
    words = (
        (random_text(1, 200) + " ha" * 9 + " " + random_text(1, 200)).encode().split()
    )
    phrase_by_symbol, sizes = {}, []
    for level in iter_levels(hash_words(words), 35):
        sizes.append(len(level.names))
        for symbol, start, length in zip(level.names, level.starts, level.lengths):
            phrase = words[start : start + length]
            assert phrase_by_symbol.setdefault(symbol, phrase) == phrase
    assert sizes[-1] < sizes[0] / 4


@BYTE_AND_WORD_CASES
def test_deduplication_matches_brute_force_on_edge_cases(awkward, check, width):
    check(awkward, make_edge_case_documents(), width)


@BYTE_AND_WORD_CASES
def test_removes_duplicates_across_shards(corpus, check, width):
    # All texts share a phrase shorter than the window. Only pairs share enough context to match.
    phrase = random_text("phrase", 28, words_per_line=99)
    texts = [
        f"{random_text(n, 20)} {random_text(f'x{n // 2}', n // 2 % 12)} {phrase} {n}"
        for n in range(90)
    ]
    documents = [
        Document(n, text) for n, text in enumerate(texts)
    ] + make_edge_case_documents()
    check(corpus(documents), documents, width, shard_bytes=1, copies_per_shard=1)


def test_common_phrase_is_not_stored_once_per_window(spark, corpus):
    # Synthetic data: the same 150-byte phrase with different surrounding text in each document.
    phrase = random_text("phrase", 60, words_per_line=99)[:150]
    documents = [
        Document(n, f"{random_text(n, 30)} {phrase} {random_text(f'x{n}', 30)}")
        for n in range(1500)
    ]
    folder = Path(shared_folder(spark))
    existing_files = set(folder.glob("step-*/*.parquet"))
    assert_bytes_removed(corpus(documents), documents, 200)
    stored_bytes = sum(
        file.stat().st_size
        for file in set(folder.glob("step-*/*.parquet")) - existing_files
    )
    assert 0 < stored_bytes < 2 * sum(len(document.text) for document in documents)


def test_multi_pass_shuffle_matches_brute_force(corpus):
    # Synthetic data: pairs of texts with a common prefix.
    documents = [
        Document(n, f"{random_text(n // 2, 45)} {random_text(f'x{n}', 20)}")
        for n in range(40)
    ]
    n_bytes = sum(len(document.text) for document in documents)
    for copies_per_shard, wave_bytes in [(256, n_bytes), (1, 3 * n_bytes)]:
        sizes = {
            "shard_bytes": 1,
            "copies_per_shard": copies_per_shard,
            "wave_bytes": wave_bytes,
        }
        assert_bytes_removed(corpus(documents), documents, 40, **sizes)


@pytest.mark.parametrize(
    "check, width",
    [
        (assert_bytes_removed, 5),
        (assert_bytes_removed, 25),
        (assert_bytes_removed, 40),
        (assert_words_removed, 1),
        (assert_words_removed, 13),
    ],
)
def test_removes_overlapping_duplicates_with_two_word_vocabulary(corpus, check, width):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("ab", [4, 1], k=rng.randint(0, 60))) for _ in range(60)
    ]
    texts += [
        " ".join([letter] * n) for letter, n in zip("uvwxyz", (12, 13, 14, 20, 21, 22))
    ]
    documents = [Document(n, text) for n, text in enumerate(texts)]
    check(corpus(documents), documents, width, shard_bytes=2000, copies_per_shard=8)


@BYTE_AND_WORD_CASES
def test_empty_table_returns_no_rows(corpus, check, width):
    check(corpus([]), [], width)
