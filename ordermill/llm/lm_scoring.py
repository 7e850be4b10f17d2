"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained, one on the target documents and one on the whole corpus. They share
the same vocabulary, order and smoothing, and the background counts are scaled to the size of the
target. A document resembles the target if its loss is lower under the target model. The loss is a
per-token mean, so it does not detect repetition within a text.

The vocabulary and count tables grow with the corpus and are never collected to the driver. Each
document shard pre-aggregates its word counts and shuffles them to hash buckets, which identify the
out-of-vocabulary words. N-gram counts are shuffled the same way, and the global totals are returned
to each shard. This avoids skew: an n-gram takes one entry per shard regardless of its frequency.
Words and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    monotonically_increasing_id,
    posexplode,
)

from ordermill.functions.numbers import sum_or_zero
from ordermill.llm.arrays import group_indices_by_label, mix64
from ordermill.llm.tasks import (
    Batches,
    ddl_to_arrow_schema,
    chunk_by_size,
    map_batches,
    get_shuffle_partitions,
    iter_tuples,
)
from ordermill.llm.texts import text_bytes, hash_words
from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize

# Special tokens are not words, so they use fixed values instead of hashes.
_START = np.uint64(1)
_END = np.uint64(2)
_UNKNOWN = np.uint64(3)
_MIN_COUNT = 2

_PUNCTUATION_TO_SPACE = bytes.maketrans(b'.,;:!?"()', b" " * 9)

_SHARDS_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>, words binary, counts binary, ids binary"
_WORD_COUNTS_SCHEMA = "bucket int, shard bigint, words binary, counts binary"
_UNKNOWN_WORDS_SCHEMA = "shard bigint, unknown binary, n_known bigint"
_NGRAM_COUNTS_SCHEMA = (
    "bucket int, shard bigint, ngrams binary, in_target binary, in_corpus binary"
)
_NGRAM_TOTALS_SCHEMA = "shard bigint, bucket int, in_target binary, in_corpus binary"
_LOSSES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class NgramModelConfig:
    """Settings shared by the target and background models.

    Tokens are words with punctuation removed and A-Z lowercased. The vocabulary includes every
    word that occurs at least twice, regardless of corpus size, unless ``min_share`` also sets a
    minimum relative frequency. All other words are counted and scored as a single unknown token.
    Each order is smoothed with ``prior`` pseudo-counts, distributed according to the order below.
    """

    order: int = 2
    min_share: float = 0.0
    prior: float = 1000.0

    def __post_init__(self):
        if self.order < 1:
            raise ValueError("order must be positive")


@dataclass(frozen=True)
class _Extent:
    """Document and token counts of a model's training data."""

    documents: int
    tokens: int

    @classmethod
    def of(cls, doc_index: DataFrame) -> "_Extent":
        return cls(*doc_index.agg(count("*"), sum_or_zero("n_tokens")).first())


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    config: NgramModelConfig = NgramModelConfig(),
    tokens_per_shard: int = 2**20,
) -> DataFrame:
    """Score each row: ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss``, ``score``.

    The target set is the documents whose ``doc_id`` is in ``target_ids``; null ids never match.
    Losses are in bits per token, and ``score`` is ``target_loss - background_loss``: lower is more
    like the target. Scoring is leave-one-out: a document's own counts are subtracted from both
    models, so being in the target is no advantage, but counts from its duplicates remain. The end
    marker counts as a token, so even null or empty text gets a score. If the target set is empty,
    both models are uniform and all scores are 0.
    """
    encoded = _encode(documents, tokens_per_shard)
    entries = posexplode(arrays_zip("doc_ids", "lengths")).alias("place", "entry")
    doc_index = encoded.select("shard", entries).select("shard", "place", "entry.*")
    doc_index = doc_index.toDF("shard", "place", "doc_id", "n_tokens")
    distinct_target_ids = target_ids.select("doc_id").distinct()
    target_docs = materialize(
        skew_join(doc_index, distinct_target_ids, "doc_id", "left_semi")
    )
    corpus = _Extent.of(doc_index)
    target = _Extent.of(target_docs)
    n_buckets = max(1, math.ceil(corpus.tokens / tokens_per_shard))
    # Rows are few but expensive to process, so AQE must not coalesce these partitions.
    n_partitions = min(n_buckets, get_shuffle_partitions(documents.sparkSession))

    min_count = max(
        _MIN_COUNT, math.ceil(config.min_share * (corpus.tokens - corpus.documents))
    )
    unknown = _find_unknown_words(encoded, min_count, n_buckets, n_partitions)
    # Add 2 because the models can also predict the unknown token and the end marker.
    vocab_size = unknown.agg(sum_or_zero("n_known")).first()[0] + 2
    schemas = {
        ddl: ddl_to_arrow_schema(ddl)
        for ddl in (_NGRAM_COUNTS_SCHEMA, _NGRAM_TOTALS_SCHEMA, _LOSSES_SCHEMA)
    }

    def count_ngrams(shard: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_NgramShard(shard, config).counts(n_buckets)),
            schemas[_NGRAM_COUNTS_SCHEMA],
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_sum_ngram_counts(bucket)), schemas[_NGRAM_TOTALS_SCHEMA]
        )

    def score_shard(rows: pa.Table, ngram_totals: pa.Table) -> pa.Table:
        shard = _NgramShard(rows, config)
        losses = shard.losses(ngram_totals, n_buckets, target, corpus, vocab_size)
        return pa.table([*shard.documents, *losses], schema=schemas[_LOSSES_SCHEMA])

    def group_by_shard() -> GroupedData:
        # Union in targets and unknown words as extra rows. A join would reshuffle all token ids.
        rows = encoded.drop("counts")
        for metadata in (
            target_docs.select("shard", "place"),
            unknown.select("shard", "unknown"),
        ):
            rows = rows.unionByName(metadata, allowMissingColumns=True)
        return rows.repartition(n_partitions, "shard").groupBy("shard")

    counts = (
        group_by_shard()
        .applyInArrow(count_ngrams, _NGRAM_COUNTS_SCHEMA)
        .repartition(n_partitions, "bucket")
    )
    totals = (
        counts.groupBy("bucket")
        .applyInArrow(sum_counts, _NGRAM_TOTALS_SCHEMA)
        .repartition(n_partitions, "shard")
    )
    losses = (
        group_by_shard()
        .cogroup(totals.groupBy("shard"))
        .applyInArrow(score_shard, _LOSSES_SCHEMA)
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _hash_tokens(text: bytes) -> np.ndarray:
    return np.append(
        hash_words(text.lower().translate(_PUNCTUATION_TO_SPACE).split()), _END
    )


def _encode(documents: DataFrame, tokens_per_shard: int) -> DataFrame:
    """Materialize one dictionary-encoded row per shard: ``ids`` index into its sorted ``words``."""
    schema = ddl_to_arrow_schema(_SHARDS_SCHEMA)

    def encode_shards(batches: Batches) -> Batches:
        tokenized = (
            (doc_id, _hash_tokens(text)) for doc_id, text in iter_tuples(batches)
        )
        for chunk in chunk_by_size(
            tokenized, lambda row: len(row[1]), tokens_per_shard
        ):
            doc_ids, tokens = zip(*chunk)
            token_ids, words = pd.factorize(np.concatenate(tokens), sort=True)
            shard = {
                "doc_ids": doc_ids,
                "lengths": [len(doc_tokens) for doc_tokens in tokens],
                "words": _pack_sorted(words),
                "counts": _pack(np.bincount(token_ids)),
                "ids": _pack(token_ids),
            }
            yield pa.RecordBatch.from_pylist([shard], schema)

    texts = documents.select(col("doc_id").cast("bigint"), text_bytes())
    encoded = map_batches(texts, encode_shards, _SHARDS_SCHEMA)
    # Materialize so that shard ids stay stable if a downstream task is retried.
    return materialize(encoded.withColumn("shard", monotonically_increasing_id()))


def _find_unknown_words(
    encoded: DataFrame, min_count: int, n_buckets: int, n_partitions: int
) -> DataFrame:
    """Materialize each shard's ``unknown`` words. ``n_known`` sums to the vocabulary size."""
    schemas = {
        ddl: ddl_to_arrow_schema(ddl)
        for ddl in (_WORD_COUNTS_SCHEMA, _UNKNOWN_WORDS_SCHEMA)
    }

    def split_by_bucket(batches: Batches) -> Batches:
        for shard, words, counts in iter_tuples(batches):
            words, counts = _unpack_sorted(words), _unpack(counts)
            rows = [
                (bucket, shard, _pack_sorted(words[indices]), _pack(counts[indices]))
                for bucket, indices in _buckets(words, n_buckets)
            ]
            yield pa.record_batch(
                list(map(list, zip(*rows))), schema=schemas[_WORD_COUNTS_SCHEMA]
            )

    def find_rare_words(bucket: pa.Table) -> pa.Table:
        shard_words = [_unpack_sorted(words) for words in bucket["words"].to_pylist()]
        counts = np.concatenate(
            [_unpack(part) for part in bucket["counts"].to_pylist()]
        )
        codes, words = pd.factorize(np.concatenate(shard_words))
        is_word = words != _END
        is_rare = np.bincount(codes, counts) < min_count
        masks = np.split(
            (is_word & is_rare)[codes], np.cumsum([len(part) for part in shard_words])
        )
        unknown = [_pack_sorted(part[mask]) for part, mask in zip(shard_words, masks)]
        n_known = [np.count_nonzero(is_word & ~is_rare)] + [0] * (len(shard_words) - 1)
        return pa.table(
            [bucket["shard"], unknown, n_known], schema=schemas[_UNKNOWN_WORDS_SCHEMA]
        )

    word_counts = map_batches(
        encoded.select("shard", "words", "counts"), split_by_bucket, _WORD_COUNTS_SCHEMA
    )
    buckets = word_counts.repartition(n_partitions, "bucket").groupBy("bucket")
    return materialize(buckets.applyInArrow(find_rare_words, _UNKNOWN_WORDS_SCHEMA))


def _buckets(hashes: np.ndarray, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    return group_indices_by_label(mix64(hashes) % np.uint64(n_buckets))


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with a byte shuffle followed by Zstandard."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    byte_planes = (
        values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    )
    return bytes([width]) + zstandard.compress(byte_planes, 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return byte_planes.T.copy().view(f"<u{packed[0]}").ravel().astype(np.int64)


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return _pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed).view(np.uint64))


def _sum_ngram_counts(bucket: pa.Table) -> Iterator[dict]:
    """Replace each shard's partial n-gram counts with global totals, preserving n-gram order."""
    rows = bucket.to_pylist()
    shard_ngrams = [_unpack_sorted(row["ngrams"]) for row in rows]
    codes = pd.factorize(np.concatenate(shard_ngrams))[0]
    offsets = np.cumsum([len(ngrams) for ngrams in shard_ngrams])
    for column in ("in_target", "in_corpus"):
        counts = np.concatenate([_unpack(row[column]) for row in rows])
        totals = np.bincount(codes, counts).astype(np.int64)[codes]
        for row, part in zip(rows, np.split(totals, offsets)):
            row[column] = _pack(part)
    return iter(rows)


class _NgramShard:
    """A shard of documents, with the n-gram of every order ending at each token."""

    def __init__(self, rows: pa.Table, config: NgramModelConfig):
        self._number = rows["shard"][0].as_py()
        self._prior = config.prior
        encoded = rows.filter(rows["ids"].is_valid())
        self.documents = [
            encoded[column][0].values for column in ("doc_ids", "lengths")
        ]
        self._lengths = self.documents[1].to_numpy()
        self._starts = np.cumsum(self._lengths) - self._lengths
        is_target = np.zeros(len(self._lengths), np.int8)
        is_target[rows["place"].drop_null().to_numpy()] = 1
        self._is_target = np.repeat(is_target, self._lengths)

        words = _unpack_sorted(encoded["words"][0].as_py())
        unknown = [
            _unpack_sorted(part) for part in rows["unknown"].drop_null().to_pylist()
        ]
        words[np.searchsorted(words, np.concatenate(unknown))] = _UNKNOWN
        ngrams = words[_unpack(encoded["ids"][0].as_py())]
        lagged_tokens = ngrams
        ngrams_by_order = []
        self._codes = []
        for lag in range(config.order):
            if lag:
                lagged_tokens = self._of_previous_token(lagged_tokens, _START)
                ngrams = mix64(ngrams) ^ lagged_tokens
            unique_ngrams, codes = np.unique(ngrams, return_inverse=True)
            self._codes.append(
                (codes + sum(map(len, ngrams_by_order))).astype(np.int32)
            )
            ngrams_by_order.append(unique_ngrams)
        self._ngrams = np.concatenate(ngrams_by_order)

    def counts(self, n_buckets: int) -> Iterator[dict]:
        """Yield one row per hash bucket, with its n-grams and their counts in this shard."""
        size = len(self._ngrams)
        in_corpus = sum(np.bincount(codes, minlength=size) for codes in self._codes)
        target_mask = self._is_target.astype(bool)
        in_target = sum(
            np.bincount(codes[target_mask], minlength=size) for codes in self._codes
        )
        for bucket, indices in _buckets(self._ngrams, n_buckets):
            yield {
                "bucket": bucket,
                "shard": self._number,
                "ngrams": _pack_sorted(self._ngrams[indices]),
                "in_target": _pack(in_target[indices]),
                "in_corpus": _pack(in_corpus[indices]),
            }

    def losses(
        self,
        totals: pa.Table,
        n_buckets: int,
        target: _Extent,
        corpus: _Extent,
        vocab_size: int,
    ) -> list[np.ndarray]:
        """Return each document's mean loss under the target and background models."""
        positions = np.concatenate(
            [indices for _, indices in _buckets(self._ngrams, n_buckets)]
        )
        totals = totals.sort_by("bucket")
        doc_counts_by_order = [
            self._counts_in_own_document(codes) for codes in self._codes
        ]
        doc_length = np.repeat(self._lengths, self._lengths)
        target_size = target.tokens - self._is_target * doc_length

        def compute_loss(
            column: str, extent: _Extent, is_member: np.ndarray
        ) -> np.ndarray:
            counts = np.empty(len(positions), np.int64)
            counts[positions] = np.concatenate(
                [_unpack(part) for part in totals[column].to_pylist()]
            )
            scale = target_size / np.maximum(extent.tokens - is_member * doc_length, 1)
            start_counts = ((extent.documents - is_member.astype(np.int64)) * scale)[
                self._starts
            ]
            prob = 1 / vocab_size
            context_counts = target_size
            prior = vocab_size
            for codes, doc_counts in zip(self._codes, doc_counts_by_order):
                scaled_counts = (counts[codes] - is_member * doc_counts) * scale
                prob = (scaled_counts + prior * prob) / (context_counts + prior)
                context_counts = self._of_previous_token(scaled_counts, start_counts)
                prior = self._prior
            return np.add.reduceat(-np.log2(prob), self._starts) / self._lengths

        corpus_mask = np.ones_like(self._is_target)
        return [
            compute_loss("in_target", target, self._is_target),
            compute_loss("in_corpus", corpus, corpus_mask),
        ]

    def _of_previous_token(
        self, values: np.ndarray, fill_value: int | np.ndarray
    ) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self._starts] = fill_value
        return shifted

    def _counts_in_own_document(self, codes: np.ndarray) -> np.ndarray:
        doc_indices = np.repeat(np.arange(len(self._lengths)), self._lengths)
        pair_codes = pd.factorize(doc_indices * len(self._ngrams) + codes)[0]
        return np.bincount(pair_codes).astype(np.int32)[pair_codes]
