"""Word-level exact substring deduplication using recompression.

Identical passages contain the same high-level interior symbols, so counting those symbols across
the corpus finds duplicate candidates with no false negatives. Passages that share a symbol are
then co-located and verified by comparing their words.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from ordermill.llm import repeats
from ordermill.llm.arrays import concat_ranges
from ordermill.llm.recompression import compute_window_anchors
from ordermill.llm.repeats import WINDOW_RANGE_SCHEMA, Segment
from ordermill.llm.tasks import (
    Batches,
    ddl_to_arrow_schema,
    map_batches,
    make_text_udf,
    iter_tuples,
)
from ordermill.llm.texts import with_row_key, text_bytes, hash_words
from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 35,
    *,
    shard_bytes: int = 2**18,
    copies_per_shard: int = 256,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    Returns each row's ``doc_id``, ``n_words``, maximal removed ``spans`` (``start`` and ``end`` word
    offsets) and ``kept_text`` (the remaining words joined by single spaces). Matching is
    case-sensitive, ignores whitespace differences and never crosses document boundaries. All
    occurrences are removed, including those within one document or across duplicate rows. Null
    texts yield no words, and texts shorter than ``min_words`` keep all their words.
    """
    rows = with_row_key(documents)
    windowing = _WordWindows(min_words)
    candidates = repeats.find_candidate_segments(rows, windowing, copies_per_shard)
    segments = repeats.extract_and_partition_segments(rows, candidates, windowing)
    verified = materialize(
        _verify_candidates(segments, min_words, shard_bytes), instead_of=[candidates]
    )

    within_shard = verified.filter(isnull("window"))
    salted = verified.filter(isnotnull("window"))
    shared_windows = salted.groupBy("window").count().filter(col("count") > 1)
    cross_shard = skew_join(
        salted.filter(isnotnull("first")), shared_windows, "window", "left_semi"
    )

    def remove_spans(text: bytes, ranges: list | None) -> tuple:
        words = text.split()
        spans = repeats.covered_spans(ranges, min_words)
        remaining = chain.from_iterable(
            words[part] for part in repeats.complement_slices(spans)
        )
        return len(words), spans, b" ".join(remaining if spans else words)

    return_type = (
        "n_words bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    remove_udf = make_text_udf(documents.sparkSession, remove_spans, return_type)
    return (
        repeats.with_repeated_ranges(rows, within_shard.unionByName(cross_shard))
        .select(
            "document.doc_id",
            remove_udf(text_bytes("document.text"), "stretches").alias("result"),
        )
        .select("doc_id", "result.*")
        .withColumn("kept_text", col("kept").cast("string"))
        .drop("kept")
    )


class _WordWindows(repeats.Windowing):
    """Word-level windows anchored on recompression symbols."""

    def units(self, text):
        return hash_words(text.split())

    def anchors(self, units):
        return compute_window_anchors(units, self.width)

    def cut(self, text, spans):
        words = text.split()
        return (b" ".join(words[start:end]) for start, end in spans)


def _verify_candidates(segments: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Find duplicates within each shard and emit the windows that need a cross-shard check.

    Rows with a null ``window`` are ranges repeated within a shard. The other rows are windows with
    a salted anchor, emitted once per shard, with a location only if they are unique in that shard.
    """
    ddl = f"{WINDOW_RANGE_SCHEMA}, window binary"
    schema = ddl_to_arrow_schema(ddl)

    def verify(batches: Batches) -> Batches:
        for shard in repeats.iter_shards(iter_tuples(batches), shard_bytes):
            windows = _extract_windows(shard, width)
            counts = Counter(windows)
            is_repeated = (
                np.fromiter(map(counts.__getitem__, windows), np.int64, len(windows))
                > 1
            )
            ranges = repeats.flags_to_window_ranges(shard, is_repeated)
            yield pa.record_batch([*ranges, [None] * len(ranges[0])], schema=schema)
            if locations := _collect_cross_shard_windows(shard, windows, is_repeated):
                location_columns = [list(column) for column in zip(*locations.values())]
                yield pa.record_batch(
                    [*location_columns, list(locations)], schema=schema
                )

    return map_batches(segments, verify, ddl)


def _extract_windows(shard: Sequence[Segment], width: int) -> list[bytes]:
    """Return the text of every window in the shard, in segment order."""
    text = b" ".join([b"", *(segment.content for segment in shard), b""])
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
    n_windows = np.array([segment.n_windows for segment in shard])
    n_words = n_windows + width - 1
    first_words = concat_ranges(np.cumsum(n_words) - n_words, n_windows)
    starts = spaces[first_words] + 1
    ends = spaces[first_words + width]
    return [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _collect_cross_shard_windows(
    shard: Sequence[Segment], windows: list[bytes], is_repeated: np.ndarray
) -> dict[bytes, tuple]:
    locations = {}
    start = 0
    null_location = (None,) * 4
    for segment in shard:
        segment_slice = slice(start, start + segment.n_windows)
        start = segment_slice.stop
        if segment.spread:
            locations.update(dict.fromkeys(windows[segment_slice], null_location))
            for offset in np.flatnonzero(~is_repeated[segment_slice]).tolist():
                location = segment.row_id, segment.row_digest, segment.first + offset, 1
                locations[windows[segment_slice.start + offset]] = location
    return locations
