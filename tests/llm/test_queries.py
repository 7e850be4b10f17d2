"""Test the queries on a typical corpus against reference SQL or brute-force results."""

import hashlib
import math
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from ordermill.llm import queries, queries_sql
from ordermill.llm.lm_scoring import cross_entropy_difference
from tests.llm import brute_force
from tests.llm.corpora import to_multiset


@pytest.fixture(scope="module")
def texts(typical_dir):
    table = (
        pq.read_table(f"{typical_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


def checksum(ids):
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "common_lines", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, typical_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{typical_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries_sql, name.upper()))
        result = getattr(queries, name)(spark, typical_dir)
        assert result.columns == expected.columns and to_multiset(
            result
        ) == to_multiset(expected.fetchall())


def test_near_duplicates_match_brute_force(spark, typical_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    groups = brute_force.hamming_groups(set(fingerprints.values()), 2)
    min_id_by_group = {}
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min_id_by_group.setdefault(groups[fingerprint], doc_id),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert to_multiset(queries.near_duplicates(spark, typical_dir)) == to_multiset(
        expected
    )


def test_repeated_bytes_match_brute_force(spark, typical_dir, texts):
    encoded = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, text, removed in zip(
        texts, encoded, brute_force.find_duplicate_positions(encoded, 200)
    ):
        digest = hashlib.sha256(
            np.delete(np.frombuffer(text, np.uint8), list(removed))
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                len(removed),
                len(brute_force.positions_to_spans(removed)),
                digest,
            )
        )
    assert to_multiset(queries.repeated_bytes(spark, typical_dir)) == to_multiset(
        expected
    )


def test_stored_tokens_match_tokenizer(spark, typical_dir, texts, token_ids):
    expected, start = [], 0
    for doc_id, ids in zip(texts, map(token_ids, texts.values())):
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert to_multiset(queries.stored_tokens(spark, typical_dir)) == to_multiset(
        expected
    )


def test_packing_is_within_one_sequence_of_lower_bound(spark, typical_dir):
    lengths = (
        queries.packed_pieces(spark, typical_dir)
        .toPandas()
        .groupby("sequence_id")
        .length.sum()
    )
    assert lengths.max() <= 4096 and len(lengths) <= math.ceil(lengths.sum() / 4096) + 1


def test_source_mix_meets_all_targets(spark, typical_dir):
    plan = queries.source_mix(spark, typical_dir).toPandas()
    sources = plan.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max")
    )
    assert np.allclose(sources.taken, sources.target, rtol=0.005)
    assert sources.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (plan.taken <= 2 * plan["size"]).all()


def test_target_likeness_scores_every_document(spark, typical_dir, texts):
    scored = queries.target_likeness(spark, typical_dir).toPandas()
    assert sorted(scored.doc_id) == list(texts) and np.isfinite(scored.score).all()


def test_held_out_good_documents_score_better_than_garbled_ones(spark, typical_dir):
    documents, labels = (
        queries.read_table(spark, typical_dir, name) for name in ("documents", "labels")
    )
    scored = cross_entropy_difference(
        documents, labels.where("quality = 1 AND doc_id % 2 = 0")
    )
    labelled = scored.join(labels, "doc_id").join(documents, "doc_id").toPandas()
    good_scores = labelled.query("quality == 1 and doc_id % 2 == 1").score
    # The other low-quality documents are repeated ordinary prose, which per-token loss cannot detect.
    garbled_scores = labelled[
        (labelled.quality == 0) & labelled.text.str.contains("[#|]")
    ].score
    assert (
        np.less.outer(good_scores.to_numpy(), garbled_scores.to_numpy()).mean() > 0.95
    )
