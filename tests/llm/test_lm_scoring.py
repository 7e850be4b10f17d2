"""Tests for cross-entropy difference scoring against leave-one-out reference models."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm.lm_scoring import NgramModelConfig, cross_entropy_difference
from tests.llm.corpora import Document, make_edge_case_documents, to_multiset


def chain(seed, step, n_words):
    """Generate text from a Markov chain that usually advances the word ID by ``step``."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(n_words):
        word_id = (word_id + step) % 23 if rng.random() < 0.7 else rng.randrange(23)
        words.append(f"w{word_id}")
    return " ".join(words)


def losses(documents, target_ids, config):
    words = [
        re.findall(r"\w+", (document.text or "").lower()) for document in documents
    ]
    counts = Counter(word for text in words for word in text)
    vocab = {
        word
        for word, n in counts.items()
        if n >= max(2, config.min_share * counts.total())
    }
    texts = [
        [word if word in vocab else "?" for word in text] + ["$"] for text in words
    ]

    def extract_ngrams(text, order):
        padded = ["^"] * (order - 1) + text
        return [tuple(padded[start : start + order]) for start in range(len(text))]

    def compute_loss(text, training_texts, target_size):
        scale = target_size / max(1, sum(map(len, training_texts)))
        probs = np.full(len(text), 1 / (len(vocab) + 2))
        for order in range(1, config.order + 1):
            ngrams = [
                ngram
                for other in training_texts
                for ngram in extract_ngrams(other, order)
            ]
            ngram_counts, context_counts = Counter(ngrams), Counter(
                ngram[:-1] for ngram in ngrams
            )
            prior = config.prior if order > 1 else len(vocab) + 2
            probs = [
                (scale * ngram_counts[ngram] + prior * prob)
                / (scale * context_counts[ngram[:-1]] + prior)
                for ngram, prob in zip(extract_ngrams(text, order), probs)
            ]
        return -np.log2(probs).mean()

    for held_out_index, text in enumerate(texts):
        training_indices = [n for n in range(len(texts)) if n != held_out_index]
        target_texts = [
            texts[n] for n in training_indices if documents[n].doc_id in target_ids
        ]
        target_size = sum(map(len, target_texts))
        yield len(text), compute_loss(text, target_texts, target_size), compute_loss(
            text, [texts[n] for n in training_indices], target_size
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_leave_one_out_models(spark, corpus, order):
    texts = [chain(n, 1 + n % 2, 10 + 3 * n) for n in range(20)] + [
        "Rare, (W1) w2.",
        "",
        None,
    ]
    documents = [Document(n, text) for n, text in enumerate(texts + texts[:2])]
    config = NgramModelConfig(order, min_share=0.035, prior=5)
    target_ids = [0, 2, 2, 4, 6, 8, 22, 999]
    target_df = spark.createDataFrame(
        [(n,) for n in [*target_ids, None]], "doc_id bigint"
    )
    scored_df = cross_entropy_difference(
        corpus(documents), target_df, config, tokens_per_shard=200
    )
    actual = np.array(sorted(scored_df.collect()))
    assert actual[:, 1:4] == pytest.approx(
        np.array(list(losses(documents, target_ids, config)))
    )
    assert actual[:, 4] == pytest.approx(actual[:, 2] - actual[:, 3])


def test_word_seen_twice_stays_in_vocabulary_of_large_corpus(spark, corpus):
    # Synthetic filler pushes every other word's frequency below one in two million.
    filler = ["x " * 100_000] * 42
    texts = ["apple", "pear", *filler, "apple", "pear", "plum"]
    documents_df = corpus([Document(n, text) for n, text in enumerate(texts)])
    scored_df = cross_entropy_difference(
        documents_df, spark.range(1).toDF("doc_id"), NgramModelConfig(1)
    )
    *_, apple_loss, pear_loss, plum_loss = (
        row.target_loss for row in sorted(scored_df.collect())
    )
    # The target has two tokens. The vocabulary has five: x, apple, pear, unknown and end-of-text.
    seen_loss = -math.log2(2 / 7)
    unseen_loss = -math.log2(1 / 7)
    assert [apple_loss, pear_loss, plum_loss] == pytest.approx(
        [seen_loss, (seen_loss + unseen_loss) / 2, (seen_loss + unseen_loss) / 2]
    )


@pytest.mark.parametrize("order", [2, 4])
def test_rare_words_are_counted_across_shards(spark, corpus, order):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(20)) for _ in range(24)]
    documents = [
        Document(n, f"{text} {chain(n, 1, 8)}") for n, text in enumerate(texts)
    ]
    config = NgramModelConfig(order, prior=5)
    target_df = spark.range(10).toDF("doc_id")
    scored_df = cross_entropy_difference(
        corpus(documents), target_df, config, tokens_per_shard=80
    )
    actual = np.array(sorted(scored_df.collect()))
    assert actual[:, 1:4] == pytest.approx(
        np.array(list(losses(documents, range(10), config)))
    )


def test_scores_separate_held_out_documents_by_word_order_alone(spark, corpus):
    documents_df = corpus([Document(n, chain(n, 1 + n % 2, 150)) for n in range(300)])
    scored_df = cross_entropy_difference(
        documents_df, spark.range(0, 100, 2).toDF("doc_id")
    )
    held_out = scored_df.filter("doc_id >= 100").collect()
    in_domain, out_of_domain = (
        [row.score for row in held_out if row.doc_id % 2 == parity] for parity in (0, 1)
    )
    assert max(in_domain) < min(out_of_domain)


def test_every_edge_case_row_gets_a_finite_score(awkward):
    scored_rows = cross_entropy_difference(
        awkward, awkward.filter("doc_id < 20")
    ).collect()
    assert to_multiset([row.doc_id] for row in scored_rows) == to_multiset(
        doc[:1] for doc in make_edge_case_documents()
    )
    assert all(math.isfinite(row.score) for row in scored_rows)


def test_empty_target_scores_zero_and_empty_input_returns_no_rows(corpus, awkward):
    scored_rows = cross_entropy_difference(awkward, corpus([])).collect()
    assert {row.score for row in scored_rows} == {0}
    assert cross_entropy_difference(corpus([]), awkward).isEmpty()
