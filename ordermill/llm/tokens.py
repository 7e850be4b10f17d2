"""Text tokenization inside Spark tasks, using a Hugging Face ``tokenizers`` file."""

import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel
from xxhash import xxh3_128_digest

from ordermill.llm.arrays import concat_ranges
from ordermill.llm.tasks import chunk_by_size

MAX_TOKENIZER_BYTES = 128 * 2**20

# With two-byte token ids, the word cache uses 61 MB per Python worker.
_WORD_SLOTS, _IDS_PER_SLOT = 2**21, 10
_BYTES_AT_ONCE = 2**18
_SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")
_BYTE_LEVEL = ByteLevel(add_prefix_space=False, use_regex=False)
# The word cache is enabled only if whole-text and word-by-word encoding agree on this text.
_PROBE = "  The cat's\tHat,\n\nIt is 12.5 (or so). Élan, déjà e\u0301 \u0301x end.\r\n".encode()


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as 32-bit integers, regardless of their storage dtype."""
    return zlib.crc32(ids.astype("<u4"))


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and its end-of-document token id.

    ``id_type`` is the narrowest little-endian unsigned type that holds all ids.
    """

    definition: Broadcast
    end_id: int
    id_type: str

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Encoding":
        """Load and broadcast a tokenizer file. The file only needs to exist on the driver."""
        if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        id_type = "<u2" if max_id < 2**16 else "<u4"
        return cls(spark.sparkContext.broadcast(definition), end_id, id_type)

    def encoder(self) -> "Encoder":
        """Return this Python worker's encoder, whose word cache is reused across tasks."""
        return _get_encoder(self.definition.value, self.end_id, self.id_type)


class Encoder:
    """Encodes UTF-8 texts as token ids, without adding the tokenizer's special tokens.

    A tokenizer with an end-of-word suffix encodes each word independently. Because words recur,
    caching their ids is several times faster than encoding whole texts and gives the same result.
    """

    def __init__(self, definition: str, end_id: int, id_type: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._end = np.array([end_id], id_type)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._words = self._tokenizer.model, _WordIdCache(
            self._encode_word, id_type
        )
        end_of_word_suffix = getattr(self._model, "end_of_word_suffix", None)
        probe_matches = self._encode_by_word([_PROBE])[
            0
        ].tolist() == self._encode_whole(_PROBE)
        self._by_word = end_of_word_suffix and probe_matches

    def encode_rows(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Replace the text in each row's last field with its ids plus the end-of-document id."""
        for chunk in chunk_by_size(rows, lambda row: len(row[-1]), _BYTES_AT_ONCE):
            texts = [row[-1] for row in chunk]
            encoded = (
                self._encode_by_word(texts)
                if self._by_word
                else map(self._encode_whole, texts)
            )
            for row, ids in zip(chunk, encoded):
                yield *row[:-1], np.concatenate(
                    [np.asarray(ids, self._end.dtype), self._end]
                )

    def _encode_whole(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _encode_word(self, word: bytes) -> list[int]:
        # Fast path: lowercase words skip normalisation and pre-tokenization, the slowest steps.
        if _SMALL_LETTERS.fullmatch(text := word.decode(errors="replace")):
            symbols = (
                text if text.isascii() else _BYTE_LEVEL.pre_tokenize_str(text)[0][0]
            )
            return [token.id for token in self._model.tokenize(symbols)]
        return self._encode_whole(word)

    def _encode_by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        words = [text.split() for text in _normalise_texts(texts)]
        ids, counts = self._words.look_up(list(chain.from_iterable(words)))
        return np.split(
            ids, np.append(0, np.cumsum(counts))[np.cumsum(list(map(len, words)))]
        )[:-1]


def _normalise_texts(texts: list[bytes]) -> list[bytes]:
    """Lowercase capitalised words and insert a space before trailing periods and commas.

    ``The end.`` becomes ``the end .``; a tokenizer that passes the probe encodes both identically.
    """
    joined = np.frombuffer(bytearray(b" ").join([b"", *texts, b""]), np.uint8)
    is_lower, is_upper = (joined - np.uint8(ord(first)) < 26 for first in "aA")
    joined[
        1 + np.flatnonzero((joined[:-2] <= ord(" ")) & is_upper[1:-1] & is_lower[2:])
    ] |= 0x20
    is_punctuation = (joined == ord(".")) | (joined == ord(","))
    insert_positions = 1 + np.flatnonzero(is_lower[:-1] & is_punctuation[1:])
    normalised = np.insert(joined, insert_positions, ord(" ")).tobytes()
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    bounds = (bounds + np.searchsorted(insert_positions, bounds)).tolist()
    return [normalised[start:end] for start, end in zip(bounds, bounds[1:])]


class _WordIdCache:
    """Fixed-size, direct-mapped cache of the token ids of recently seen words.

    Half of a word's 128-bit digest selects its slot, and the other half is the tag that
    identifies the cached word.
    """

    def __init__(self, encode: Callable[[bytes], list[int]], id_type: str):
        self._encode = encode
        self._tags = np.zeros(_WORD_SLOTS, np.int64)
        self._counts = np.zeros(_WORD_SLOTS, np.uint8)
        self._ids = np.zeros(_WORD_SLOTS * _IDS_PER_SLOT, id_type)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word."""
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.int64)
        tags = digests[::2]
        slots = digests[1::2] % len(self._tags)
        is_miss = self._tags[slots] != tags
        _, first_indices, inverse = np.unique(
            tags[is_miss], return_index=True, return_inverse=True
        )
        new_indices = np.flatnonzero(is_miss)[first_indices]
        encoded = [self._encode(words[i]) for i in new_indices.tolist()]
        new_ids = np.fromiter(chain.from_iterable(encoded), self._ids.dtype)
        new_counts = np.fromiter(map(len, encoded), np.int64)
        new_starts = np.cumsum(new_counts) - new_counts

        counts = self._counts[slots].astype(np.int64)
        counts[is_miss] = new_counts[inverse]
        ids = self._ids.take(concat_ranges(slots * _IDS_PER_SLOT, counts), mode="clip")
        ids[np.repeat(is_miss, counts)] = new_ids[
            concat_ranges(new_starts[inverse], new_counts[inverse])
        ]

        cacheable = np.flatnonzero(new_counts <= _IDS_PER_SLOT)
        target_slots, first_per_slot = np.unique(
            slots[new_indices[cacheable]], return_index=True
        )
        to_cache = cacheable[first_per_slot]
        self._tags[target_slots], self._counts[target_slots] = (
            tags[new_indices[to_cache]],
            new_counts[to_cache],
        )
        target_indices = concat_ranges(
            target_slots * _IDS_PER_SLOT, new_counts[to_cache]
        )
        self._ids[target_indices] = new_ids[
            concat_ranges(new_starts[to_cache], new_counts[to_cache])
        ]
        return ids, counts


@lru_cache(maxsize=1)
def _get_encoder(definition: str, end_id: int, id_type: str) -> Encoder:
    return Encoder(definition, end_id, id_type)
