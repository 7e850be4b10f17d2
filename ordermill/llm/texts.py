"""Text, word and row key helpers shared by the operators."""

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

# Matches the same words as ``bytes.split()`` on UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["row_id", "row_digest"]
ROW_KEY_SCHEMA = "row_id bigint, row_digest bigint"


def text_bytes(text_col: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary").alias("text")


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def with_row_key(documents: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and add the non-null ``ROW_KEY`` columns.

    The key is derived from the id and text, so it is deterministic across task retries. Rows share
    a key only if both match. The struct avoids collisions with the caller's column names.
    """
    return documents.select(
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("row_id"),
        xxhash64("doc_id", "text").alias("row_digest"),
        struct("*").alias("document"),
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across tasks."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
