"""Test encoding against the reference tokenizer, and round trips through the compressed store."""

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm import tokens
from ordermill.llm.token_store import TokenStore, write_token_store
from ordermill.llm.tokens import Encoding, ids_crc32, get_tokenizer_path
from tests.llm.corpora import (
    Document,
    make_edge_case_documents,
    to_multiset,
    random_text,
)

EDGE_CASE_FRAGMENTS = [
    "It",
    "'s",
    "'",
    ".",
    ",",
    " ",
    "\n",
    "a",
    "J",
    "̌",
    "Σ",
    "1",
    "<|endoftext|>",
    "\x1c",
]
TEXT_FRAGMENTS = (
    st.sampled_from(EDGE_CASE_FRAGMENTS)
    | st.text(max_size=3)
    | st.characters(max_codepoint=0xFF)
)
TEXTS = st.lists(TEXT_FRAGMENTS, max_size=25).map("".join)


def encode_texts(encoder, *texts):
    return [
        ids.tolist()
        for (ids,) in encoder.encode_rows((text.encode(),) for text in texts)
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(TEXTS, max_size=3))
def test_cached_word_encoding_matches_full_text_encoding(encoding, token_ids, texts):
    assert encode_texts(encoding.encoder(), *texts) == list(map(token_ids, texts))


def test_cache_eviction_preserves_token_ids(encoding, token_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_WORD_SLOTS", 64)
    small_cache_encoder = tokens.Encoder(
        encoding.definition.value, encoding.end_id, encoding.id_type
    )
    for text in [random_text(seed, 200, letters=(1, 30)) for seed in (1, 2, 1, 1)]:
        assert encode_texts(small_cache_encoder, text) == [token_ids(text)]


def test_whitespace_sensitive_tokenizer_encodes_full_text_with_ids_above_uint16(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\nThen more."
    expected_ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(Encoding.load(spark, path, 70_000).encoder(), text) == [
        [*expected_ids, 70_000]
    ]


def test_edge_case_documents_round_trip_in_order(
    awkward, encoding, token_ids, tmp_path
):
    store = write_token_store(awkward, str(tmp_path / "my store"), encoding)
    rows = store.read().orderBy("start").collect()
    expected = (
        (doc.doc_id, *token_ids(doc.text)) for doc in make_edge_case_documents()
    )
    assert to_multiset((row.doc_id, *row.ids) for row in rows) == to_multiset(expected)
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id or 0))
    assert [row.start for row in rows] == np.cumsum(
        [0, *(len(r.ids) for r in rows[:-1])]
    ).tolist()
    expected_audit = (
        (*row[:2], len(row.ids), ids_crc32(np.array(row.ids))) for row in rows
    )
    assert to_multiset(store.audit()) == to_multiset(expected_audit)


def test_short_document_can_be_read_by_offset_and_dictionary(
    spark, corpus, encoding, token_ids, tmp_path
):
    texts = [
        f"{random_text(n % 5, 40)} {random_text(f'own{n}', 4)}" for n in range(600)
    ]
    store = write_token_store(
        corpus(map(Document, range(600), texts)), str(tmp_path), encoding
    )
    n_bytes, n_tokens = store.index.selectExpr("sum(n_bytes)", "sum(n_tokens)").first()
    assert n_bytes < n_tokens

    run_dir = tmp_path / store.manifest["run"]
    entry = store.index.filter("doc_id = 77").first()
    frame = (run_dir / "data" / entry.file).read_bytes()[
        entry.offset : entry.offset + entry.n_bytes
    ]
    dictionary = zstandard.ZstdCompressionDict((run_dir / "dictionary").read_bytes())
    ids = np.frombuffer(zstandard.ZstdDecompressor(dictionary).decompress(frame), "<u2")
    assert ids.tolist() == token_ids(texts[77])
    selected_rows = store.read(store.index.filter("doc_id IN (3, 4, 9, 599)")).collect()
    assert [row.ids for row in sorted(selected_rows)] == [
        token_ids(texts[n]) for n in (3, 4, 9, 599)
    ]

    with pytest.raises(FileExistsError):
        write_token_store(corpus([]), str(tmp_path), encoding)
    # Swap in a fake dictionary and delete the checksum file, which would also detect the change.
    (run_dir / "dictionary").write_bytes(b"another dictionary")
    (run_dir / ".dictionary.crc").unlink(missing_ok=True)
    with pytest.raises(ValueError, match="does not match"):
        TokenStore(spark, str(tmp_path))


@pytest.mark.parametrize("documents", [[], [Document(1, None)]], ids=["none", "one"])
def test_stores_corpus_too_small_to_train_dictionary(
    corpus, encoding, tmp_path, documents
):
    store = write_token_store(corpus(documents), str(tmp_path), encoding)
    assert [tuple(row) for row in store.read().collect()] == [(1, 0, [1])] * len(
        documents
    )
