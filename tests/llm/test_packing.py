"""Tests for bin-packing local search and lossless sequence packing."""

import math
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.bin_search import best_fit_decreasing, improve_by_exchanges
from ordermill.llm.packing import assemble_sequences, pack_documents, place_pieces
from ordermill.llm.tokens import ids_crc32
from tests.llm.corpora import make_edge_case_documents, to_multiset


def bin_totals(lengths, bins):
    return np.bincount(np.unique(bins, return_inverse=True)[1], lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=40).map(np.array))
def test_exchanges_never_exceed_capacity_or_add_bins(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    before = bin_totals(lengths, initial_bins)
    after = bin_totals(lengths, improve_by_exchanges(lengths, initial_bins, 30))
    assert (
        after.max() <= 30
        and len(after) <= len(before)
        and after @ after >= before @ before
    )


@pytest.mark.parametrize(
    "contents, fullest",
    [
        ([[6], [4]], 10),
        ([[6, 3], [4, 4]], 10),
        ([[4, 5], [3, 3, 3]], 10),
        ([[6], [7]], 7),
    ],
    ids=["move", "one for one", "two for one", "nothing fits"],
)
def test_local_search_finds_each_exchange_type(contents, fullest):
    lengths = np.concatenate(contents)
    bins = np.repeat([0, 1], list(map(len, contents)))
    assert bin_totals(lengths, improve_by_exchanges(lengths, bins, 10)).max() == fullest


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3] * 30)
    initial_bins = best_fit_decreasing(lengths, 10)
    assert len(bin_totals(lengths, initial_bins)) == 70
    assert (
        len(bin_totals(lengths, improve_by_exchanges(lengths, initial_bins, 10))) == 60
    )


def test_local_search_converges_to_a_local_optimum():
    lengths = np.random.default_rng(5).lognormal(7, 0.4, 2000).astype(int).clip(1, 4096)
    bins = improve_by_exchanges(lengths, best_fit_decreasing(lengths, 4096), 4096)
    assert np.array_equal(improve_by_exchanges(lengths, bins, 4096), bins)


def test_nearly_full_sequences_are_repacked_across_pools(spark):
    # Any two pieces either fill at least 99% of a sequence or exceed its capacity.
    lengths = np.random.default_rng(2).integers(2030, 2060, 600)
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths.tolist())), "piece_id long, length int"
    )
    placements = place_pieces(pieces_df, 4096, pieces_per_pool=30).toPandas()
    assert sorted(placements.piece_id) == list(range(600))
    sequence_lengths = bin_totals(placements.length, placements.sequence_id)
    bins = improve_by_exchanges(lengths, best_fit_decreasing(lengths, 4096), 4096)
    assert sequence_lengths.max() == 4096
    assert sum(sequence_lengths == 4096) >= 0.95 * sum(
        bin_totals(lengths, bins) == 4096
    )


def test_small_pools_pack_near_optimally_after_merging_remainders(spark):
    lengths = np.random.default_rng(1).lognormal(4, 1, 3000).astype(int).clip(1, 512)
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths.tolist())), "piece_id long, length int"
    )
    placements = place_pieces(pieces_df, 512, pieces_per_pool=200).toPandas()
    assert sorted(placements.piece_id) == list(range(3000))
    assert placements.sequence_id.nunique() <= math.ceil(lengths.sum() / 512) + 2


@pytest.mark.parametrize("capacity", [64, 4096])
def test_pieces_preserve_all_tokens_and_are_contiguous(
    awkward, encoding, token_ids, capacity
):
    expected = []
    for doc_id, text, *_ in make_edge_case_documents():
        ids = np.array(token_ids(text), "<u2")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    ids_crc32(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )
    packed_df = pack_documents(awkward, encoding, capacity, pieces_per_pool=30)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(expected)

    ids_by_position = {
        (row.sequence_id, row.offset): row.ids for row in packed_df.collect()
    }
    for sequence_id, ids, pieces in assemble_sequences(packed_df).collect():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
        assert ids == b"".join(
            ids_by_position[sequence_id, offset] for offset in offsets
        )


def test_empty_input_returns_no_pieces(corpus, encoding):
    assert pack_documents(corpus([]), encoding).isEmpty()
