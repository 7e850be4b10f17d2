"""Exact substring deduplication of a corpus using sharded suffix arrays.

Segments are sharded by content using minimizers, so all copies of a substring land in the same
shard and no all-pairs shard comparison is needed. Each shard builds a suffix array and finds its
duplicates from the longest common prefix (LCP) array. A passage with too many copies for one shard
is spread over several. Those shards compare short hashes of their distinct windows and shuffle
only the windows that may also occur in another shard, as sorted runs merged by binary search.
Hashes are used only for routing; equality is always checked on the bytes themselves.

The fraction of a corpus that has a frequent anchor grows with corpus size, so these shuffles run
in size-limited waves. Each wave frees its shuffle files before the next one starts.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    size,
)

from ordermill.llm import repeats
from ordermill.llm.arrays import (
    group_indices_by_label,
    concat_ranges,
    find_run_starts,
    mix64,
)
from ordermill.llm.repeats import WINDOW_RANGE_SCHEMA, Segment
from ordermill.llm.suffix_array import (
    compute_lcp_array,
    eight_byte_words,
    merge_runs,
    build_suffix_array,
)
from ordermill.llm.tasks import (
    Batches,
    ddl_to_arrow_schema,
    map_batches,
    get_shuffle_partitions,
    make_text_udf,
    iter_tuples,
)
from ordermill.llm.texts import with_row_key, text_bytes, hash_words
from ordermill.sources.storage import materialize, release

_WINDOWS_PER_MERGE = 2**18
_HASHES_PER_GROUP = 2**20
_MIN_WAVE_BYTES = 2**26
# The low bits of each hash store its position in the batch of bytes being anchored.
_POSITION_BITS = np.uint64(17)

# A listing holds a shard's distinct windows whose anchors are spread over several shards. The
# windows are stored overlapping, in the ``text`` of their segments. ``marks`` has one byte per
# byte of text, which is nonzero only where such a window starts.
_LISTING_SCHEMA = (
    "shard bigint, n_listed bigint, text binary, marks binary, owners binary"
)
_ALONE, _REPEATED = 1, 2
_HASH_DTYPE = np.dtype([("hash", "<u4"), ("start", "<i4"), ("alone", "?")])


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    shard_bytes: int = 2**17,
    copies_per_shard: int = 256,
    wave_bytes: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a duplicated substring of at least ``min_bytes`` bytes.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    ``end`` byte offsets) and the remaining bytes in ``kept``, which is binary because a span can
    end inside a character. All occurrences are removed, including those within one document or in
    duplicate rows. Matches never cross document boundaries. Null texts yield no bytes, and texts
    shorter than ``min_bytes`` are unchanged.

    Each wave shuffles about ``wave_bytes`` of segments or windows (default: half the corpus).
    """
    keyed_df = with_row_key(documents)
    windowing = _ByteWindows(min_bytes)
    wave_bytes = wave_bytes or max(
        _collect_sum(documents, octet_length("text")) // 2, _MIN_WAVE_BYTES
    )
    candidates = repeats.find_candidate_segments(keyed_df, windowing, copies_per_shard)
    # Materialize so the shuffled texts are freed before the segments are shuffled.
    segments = repeats.extract_segments(keyed_df, candidates, windowing)
    segments = materialize(segments, instead_of=[candidates])

    indexed = reduce(
        DataFrame.union, _index_shards(segments, min_bytes, shard_bytes, wave_bytes)
    )
    release(segments)
    listings = indexed.filter(isnotnull("shard"))
    collisions = list(_find_colliding_windows(listings, min_bytes, wave_bytes))
    cross_shard = _merge_shards(
        listings, reduce(DataFrame.union, collisions), min_bytes, wave_bytes
    )
    within_shard = indexed.filter(isnull("shard")).select(
        ddl_to_arrow_schema(WINDOW_RANGE_SCHEMA).names
    )
    repeated_ranges = reduce(DataFrame.union, cross_shard, within_shard)
    release(*collisions)

    def remove_spans(text: bytes, window_ranges: list | None) -> tuple:
        spans = repeats.covered_spans(window_ranges, min_bytes)
        return (
            len(text),
            spans,
            b"".join(text[part] for part in repeats.complement_slices(spans)),
        )

    return_type = (
        "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    remove_spans_udf = make_text_udf(documents.sparkSession, remove_spans, return_type)
    return (
        repeats.with_repeated_ranges(keyed_df, repeated_ranges)
        .select(
            "document.doc_id",
            remove_spans_udf(text_bytes("document.text"), "stretches").alias("result"),
        )
        .select("doc_id", "result.*")
    )


class _ByteWindows(repeats.Windowing):
    """Byte windows anchored at their minimizer, the 32-byte substring with the smallest hash."""

    def units(self, text):
        return np.frombuffer(text, np.uint8)

    def anchors(self, units):
        ngram_size = min(8, self.width)
        hashes = eight_byte_words(units.tobytes(), ">")[: len(units) - ngram_size + 1]
        hashes >>= np.uint64(64 - 8 * ngram_size)
        while 2 * ngram_size <= min(32, self.width):
            hashes = mix64(hashes[:-ngram_size]) + hashes[ngram_size:]
            ngram_size = 2 * ngram_size

        position_bits = max(_POSITION_BITS, np.uint64(self.width.bit_length() + 1))
        minimizers = (mix64(hashes) << position_bits) | np.arange(
            len(hashes), dtype=np.uint64
        )
        ngrams_per_window = self.width - ngram_size + 1
        n_covered = 1
        while n_covered < ngrams_per_window:
            step = min(n_covered, ngrams_per_window - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step
        anchors = minimizers >> position_bits
        return anchors, minimizers - (anchors << position_bits)

    def cut(self, text, spans):
        return (text[start:end] for start, end in spans)


def _window_record_dtype(width: int) -> np.dtype:
    """Return the dtype of a shard's distinct window: bytes, known-repeat flag and one location."""
    location_fields = [("row_id", "<i8"), ("row_digest", "<i8"), ("first", "<i8")]
    return np.dtype([("window", f"S{width}"), ("repeated", "?"), *location_fields])


def _collect_sum(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _plan_waves(n_bytes: int, wave_bytes: int, n_groups: int = 1) -> list[range]:
    """Split ``n_bytes`` into at least ``n_groups`` equal groups; return each wave's group ids."""
    n_waves = max(1, math.ceil(n_bytes / wave_bytes))
    n_groups = n_waves * max(1, math.ceil(n_groups / n_waves))
    return [range(wave, n_groups, n_waves) for wave in range(n_waves)]


def _sliding_windows(text: bytes, width: int) -> np.ndarray:
    return np.ndarray(len(text) - width + 1, f"S{width}", text, strides=1)


def _index_shards(
    segments: DataFrame, width: int, shard_bytes: int, wave_bytes: int
) -> Iterator[DataFrame]:
    """Materialize each wave's rows, which are either within-shard repeated ranges or listings."""
    ddl = f"{WINDOW_RANGE_SCHEMA}, {_LISTING_SCHEMA}"
    schema = ddl_to_arrow_schema(ddl)

    def index_partition(batches: Batches) -> Batches:
        for shard in repeats.iter_shards(iter_tuples(batches), shard_bytes):
            is_repeated, listing = _index_shard(shard, width)
            ranges = repeats.flags_to_window_ranges(shard, is_repeated)
            yield pa.record_batch(
                ranges + [pa.nulls(len(ranges[0]))] * 5, schema=schema
            )
            if listing:
                yield pa.record_batch(
                    [[None]] * 4 + [[value] for value in listing], schema=schema
                )

    for wave in _plan_waves(
        _collect_sum(segments, col("n_windows") + width - 1), wave_bytes
    ):
        wave_segments = segments.filter(pmod("route", lit(wave.step)) == wave.start)
        yield materialize(
            map_batches(repeats.partition_by_route(wave_segments), index_partition, ddl)
        )


def _index_shard(
    shard: Sequence[Segment], width: int
) -> tuple[np.ndarray, tuple | None]:
    """Flag the shard's repeated windows and list its distinct windows with spread anchors, if any.

    Segments are deduplicated by content before the suffix array is built.
    """
    seen: dict[bytes, int] = {}
    first_indices = [
        seen.setdefault(segment.content, i) for i, segment in enumerate(shard)
    ]
    distinct, inverse, counts = np.unique(
        first_indices, return_inverse=True, return_counts=True
    )
    data = b"".join(seen)
    fields = np.array([shard[i][:6] for i in distinct.tolist()])
    row_id, row_digest, first, n_windows, spread, route = fields.T
    sizes = n_windows + width - 1
    offsets = np.cumsum(sizes) - sizes
    segment_at = np.full(len(data), -1, np.int32)
    segment_at[concat_ranges(offsets, n_windows)] = np.repeat(
        np.arange(len(distinct)), n_windows
    )

    suffixes = build_suffix_array(data, depth=width)
    suffixes = suffixes[segment_at[suffixes] >= 0]
    segment_ids = segment_at[suffixes]
    matches_previous = compute_lcp_array(data, suffixes, width) == width
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = (
        matches_previous | np.roll(matches_previous, -1) | (counts[segment_ids] > 1)
    )
    flags = is_repeated[concat_ranges(offsets[inverse], n_windows[inverse])]

    listed_starts = suffixes[~matches_previous & (spread[segment_ids] == 1)]
    if not len(listed_starts):
        return flags, None
    marks = np.zeros(len(data), np.uint8)
    marks[listed_starts] = np.where(is_repeated[listed_starts], _REPEATED, _ALONE)
    selected = np.unique(segment_at[listed_starts])
    byte_indices = concat_ranges(offsets[selected], sizes[selected])
    segment_info = [
        row_id[selected],
        row_digest[selected],
        first[selected],
        np.cumsum(sizes[selected]) - sizes[selected],
    ]
    arrays = (
        np.frombuffer(data, np.uint8)[byte_indices],
        marks[byte_indices],
        np.array(segment_info),
    )
    # Each route belongs to exactly one shard, so it can serve as the shard id.
    return flags, (
        int(route[selected[0]]),
        len(listed_starts),
        *(array.tobytes() for array in arrays),
    )


def _group_records_by_hash(
    shards: DataFrame,
    build_records: Callable[..., tuple[np.ndarray, np.ndarray]],
    wave: range,
) -> GroupedData:
    """Group the packed ``records`` of all shards by hash bucket (``group``) for one wave.

    ``build_records`` takes the columns after ``shard`` and returns records and their hashes.
    """
    ddl = "group int, shard bigint, records binary"
    schema = ddl_to_arrow_schema(ddl)

    def bucket_records(batches: Batches) -> Batches:
        for shard, *listing in iter_tuples(batches):
            records, hashes = build_records(*listing)
            buckets = group_indices_by_label(hashes % np.uint64(wave.stop))
            if payloads := {
                group: records[indices].tobytes()
                for group, indices in buckets
                if group in wave
            }:
                values = [
                    list(payloads),
                    [shard] * len(payloads),
                    list(payloads.values()),
                ]
                yield pa.record_batch(values, schema=schema)

    n_partitions = get_shuffle_partitions(shards.sparkSession)
    return (
        map_batches(shards, bucket_records, ddl)
        .repartition(n_partitions, "group")
        .groupBy("group")
    )


def _find_colliding_windows(
    listings: DataFrame, width: int, wave_bytes: int
) -> Iterator[DataFrame]:
    """Materialize, per wave, the ``starts`` of the candidate duplicate windows in each ``shard``.

    A window is a candidate if it shares its hash with another window, and at least one window
    with that hash is not yet known to be repeated.
    """

    def hash_windows(text: bytes, marks: bytes) -> tuple[np.ndarray, np.ndarray]:
        mark_array = np.frombuffer(marks, np.uint8)
        starts = np.flatnonzero(mark_array)
        hashes = hash_words(_sliding_windows(text, width)[starts].tolist())
        records = np.empty(len(starts), _HASH_DTYPE)
        records["hash"], records["start"] = hashes >> np.uint64(32), starts
        records["alone"] = mark_array[starts] == _ALONE
        return records, hashes

    def find_collisions(group: pa.Table) -> pa.Table:
        payloads = group["records"].to_pylist()
        records = np.frombuffer(b"".join(payloads), _HASH_DTYPE)
        _, inverse, counts = np.unique(
            records["hash"], return_inverse=True, return_counts=True
        )
        is_candidate = ((counts > 1) & (np.bincount(inverse, records["alone"]) > 0))[
            inverse
        ]
        sizes = [len(payload) // _HASH_DTYPE.itemsize for payload in payloads]
        shard_ids = np.repeat(group["shard"].to_numpy(), sizes)[is_candidate]
        run_starts = find_run_starts(shard_ids)
        list_offsets = np.append(run_starts, len(shard_ids)).astype(np.int32)
        starts = pa.ListArray.from_arrays(list_offsets, records["start"][is_candidate])
        return pa.table({"shard": shard_ids[run_starts], "starts": starts})

    n_listed = _collect_sum(listings, col("n_listed"))
    n_groups = math.ceil(n_listed / _HASHES_PER_GROUP)
    for wave in _plan_waves(n_listed * _HASH_DTYPE.itemsize, wave_bytes, n_groups):
        grouped = _group_records_by_hash(
            listings.select("shard", "text", "marks"), hash_windows, wave
        )
        yield materialize(
            grouped.applyInArrow(find_collisions, "shard bigint, starts array<int>")
        )


def _merge_shards(
    listings: DataFrame, collisions: DataFrame, width: int, wave_bytes: int
) -> Iterator[DataFrame]:
    """Materialize, per wave, the windows that are unique in their shard but occur in another."""
    schema = ddl_to_arrow_schema(WINDOW_RANGE_SCHEMA)
    record_dtype = _window_record_dtype(width)

    def build_sorted_run(
        text: bytes, marks: bytes, segment_info: bytes, candidate_starts: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        windows = _sliding_windows(text, width)
        starts = np.array(candidate_starts)
        starts = starts[np.argsort(windows[starts])]
        row_id, row_digest, first, offsets = np.frombuffer(
            segment_info, np.int64
        ).reshape(4, -1)
        segment_ids = np.searchsorted(offsets, starts, side="right") - 1
        run = np.empty(len(starts), record_dtype)
        run["window"] = windows[starts]
        run["repeated"] = np.frombuffer(marks, np.uint8)[starts] == _REPEATED
        run["row_id"], run["row_digest"] = row_id[segment_ids], row_digest[segment_ids]
        run["first"] = first[segment_ids] + starts - offsets[segment_ids]
        return run, hash_words(run["window"].tolist())

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (np.frombuffer(run, record_dtype) for *_, run in iter_tuples(batches))
        for duplicates in _merge_and_find_repeats(runs):
            if len(duplicates):
                locations = [
                    duplicates[name].copy()
                    for name in ("row_id", "row_digest", "first")
                ]
                yield pa.record_batch(
                    [*locations, np.ones(len(duplicates), np.int64)], schema=schema
                )

    starts_by_shard = collisions.groupBy("shard").agg(
        flatten(collect_list("starts")).alias("wanted")
    )
    candidates = listings.select("shard", "text", "marks", "owners").join(
        starts_by_shard, "shard"
    )
    n_windows = _collect_sum(collisions, size("starts"))
    n_merges = math.ceil(n_windows / _WINDOWS_PER_MERGE)
    for wave in _plan_waves(n_windows * record_dtype.itemsize, wave_bytes, n_merges):
        grouped = _group_records_by_hash(candidates, build_sorted_run, wave)
        yield materialize(grouped.applyInArrow(merge_group, WINDOW_RANGE_SCHEMA))


def _merge_and_find_repeats(runs: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Incrementally merge sorted runs of similar size, yielding the duplicate records found."""
    stack: list[np.ndarray] = []

    def merge_top() -> np.ndarray:
        merged, duplicates = merge_runs(stack.pop(), stack.pop())
        stack.append(merged)
        return duplicates

    for run in runs:
        stack.append(run)
        while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
            yield merge_top()
    while len(stack) > 1:
        yield merge_top()
