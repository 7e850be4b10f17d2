"""Co-locate identical windows of a corpus without shuffling every window.

A window is a fixed number of consecutive units (bytes or words) in one document. Its anchor depends
only on its content, so identical windows have the same anchor. Adjacent windows usually share an
anchor and are shuffled together as one text segment. A segment is filtered out before the shuffle
if its anchor is unique in the corpus and it cannot contain an internal duplicate.
"""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, collect_set, pmod, struct, xxhash64

from ordermill.llm.arrays import concat_ranges
from ordermill.llm.tasks import (
    Batches,
    ddl_to_arrow_schema,
    chunk_by_size,
    map_batches,
    map_tuples,
    get_shuffle_partitions,
    iter_tuples,
)
from ordermill.llm.texts import ROW_KEY, ROW_KEY_SCHEMA, text_bytes
from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize

# A range of consecutive windows in one row: the first window's position and the window count.
WINDOW_RANGE_SCHEMA = f"{ROW_KEY_SCHEMA}, first bigint, n_windows bigint"

_UNITS_PER_BATCH = 2**16
_BYTES_PER_BATCH = 2**19
_WINDOWS_PER_SEGMENT = 4096


class Windowing(ABC):
    """Strategy for splitting text into sliding windows of ``width`` units and computing anchors."""

    def __init__(self, width: int):
        if width < 1:
            raise ValueError("a window must hold at least one unit")
        self.width = width

    @abstractmethod
    def units(self, text: bytes) -> np.ndarray:
        """Encode a text as integers, mapping equal units to equal values."""

    @abstractmethod
    def anchors(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's unsigned anchor and the anchor's position in ``units``.

        Identical windows must have the same anchor at the same offset from their start.
        """

    @abstractmethod
    def cut(self, text: bytes, spans: Iterable[tuple[int, int]]) -> Iterator[bytes]:
        """Yield the text of each half-open ``(start, end)`` span of units."""


class Segment(NamedTuple):
    """Consecutive windows sharing an anchor. ``spread`` marks an anchor salted across shards."""

    row_id: int
    row_digest: int
    first: int
    n_windows: int
    spread: bool
    route: int
    content: bytes


def find_candidate_segments(
    rows: DataFrame, windowing: Windowing, copies_per_shard: int
) -> DataFrame:
    """Materialize the ``segments`` that may contain a repeated window, grouped by row key.

    Rows without candidates are omitted. Segments with the same anchor share a partition key,
    ``route``. Anchors with more than ``copies_per_shard`` occurrences are salted across as many
    routes as needed, and their segments are marked ``spread``.
    """
    ddl = f"{WINDOW_RANGE_SCHEMA}, anchor bigint, weight bigint"
    schema = ddl_to_arrow_schema(ddl)

    def compute_anchors(batches: Batches) -> Batches:
        for chunk in chunk_by_size(
            iter_tuples(batches), lambda row: len(row[2]), _BYTES_PER_BATCH
        ):
            ids, digests, texts = zip(*chunk)
            if ranges := list(_iter_anchored_ranges(texts, windowing)):
                text_idx, *rest = map(np.concatenate, zip(*ranges))
                keys = [np.array(ids)[text_idx], np.array(digests)[text_idx]]
                yield pa.record_batch([*keys, *rest], schema=schema)

    anchored = materialize(map_batches(_select_text_bytes(rows), compute_anchors, ddl))
    counts = anchored.groupBy("anchor").agg(F.sum("weight").alias("copies"))
    repeated_anchors = materialize(counts.filter(col("copies") > 1))
    n_routes = ceil(col("copies") / copies_per_shard)
    route = xxhash64("anchor", pmod(xxhash64("row_digest", "first"), n_routes))
    segment = struct(
        "first", "n_windows", (n_routes > 1).alias("spread"), route.alias("route")
    )
    by_row = skew_join(anchored, repeated_anchors, "anchor").groupBy(*ROW_KEY)
    candidates = by_row.agg(collect_set(segment).alias("segments"))
    return materialize(candidates, instead_of=[anchored, repeated_anchors])


def extract_and_partition_segments(
    rows: DataFrame, candidates: DataFrame, windowing: Windowing
) -> DataFrame:
    """Extract candidate segments, then repartition and sort them for ``iter_shards``."""
    return partition_by_route(extract_segments(rows, candidates, windowing))


def extract_segments(
    rows: DataFrame, candidates: DataFrame, windowing: Windowing
) -> DataFrame:
    """Extract candidate segments from the texts as rows with the fields of ``Segment``."""

    def extract(records: Iterator[tuple]) -> Iterator[tuple]:
        key_counts = Counter()
        for *key, text, segments in records:
            # Two copies of a row mark all its windows as repeated. More would only add skew.
            key_counts[tuple(key)] += 1
            if key_counts[tuple(key)] <= 2:
                ranges = [tuple(segment.values()) for segment in segments]
                spans = (
                    (first, first + n + windowing.width - 1) for first, n, *_ in ranges
                )
                for segment, content in zip(ranges, windowing.cut(text, spans)):
                    yield *key, *segment, content

    ddl = f"{WINDOW_RANGE_SCHEMA}, spread boolean, route bigint, content binary"
    return map_tuples(
        skew_join(_select_text_bytes(rows), candidates, ROW_KEY), extract, ddl
    )


def partition_by_route(segments: DataFrame) -> DataFrame:
    """Repartition segments by ``route`` and sort within partitions for ``iter_shards``."""
    n_partitions = get_shuffle_partitions(segments.sparkSession)
    return segments.repartition(n_partitions, "route").sortWithinPartitions(
        "spread", "route"
    )


def iter_shards(segments: Iterable[tuple], shard_bytes: int) -> Iterator[list[Segment]]:
    """Batch a partition's segments into shards of about ``shard_bytes`` without splitting routes."""
    routes = (
        list(group)
        for _, group in groupby(map(Segment._make, segments), lambda s: s.route)
    )
    for chunk in chunk_by_size(
        routes, lambda route: sum(len(s.content) for s in route), shard_bytes
    ):
        yield list(chain.from_iterable(chunk))


def with_repeated_ranges(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add a ``stretches`` array of repeated window ranges to each keyed row, or null if none."""
    window_range = array("first", "n_windows")
    by_row = repeated.groupBy(*ROW_KEY).agg(
        collect_set(window_range).alias("stretches")
    )
    return skew_join(rows, by_row, ROW_KEY, "left")


def covered_spans(
    ranges: Iterable[Sequence[int]] | None, width: int
) -> list[tuple[int, int]]:
    """Convert window ranges to ``(start, end)`` unit spans, merging any that overlap or touch."""
    spans: list[tuple[int, int]] = []
    for start, n_windows in sorted(ranges or ()):
        end = start + n_windows + width - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def complement_slices(spans: Sequence[tuple[int, int]]) -> list[slice]:
    """Return the slices before, between and after the sorted ``spans``."""
    bounds = [0, *chain.from_iterable(spans), None]
    return [slice(start, end) for start, end in zip(bounds[::2], bounds[1::2])]


def flags_to_window_ranges(
    shard: Sequence[Segment], is_repeated: np.ndarray
) -> list[np.ndarray]:
    """Convert a boolean mask over a shard's windows to ``WINDOW_RANGE_SCHEMA`` columns."""
    row_id, row_digest, first, n_windows = np.array(
        [segment[:4] for segment in shard]
    ).T
    segment_idx = np.repeat(np.arange(len(shard)), n_windows)[is_repeated]
    position = concat_ranges(first, n_windows)[is_repeated]
    is_start = np.ones(len(segment_idx), bool)
    is_start[1:] = (np.diff(segment_idx) != 0) | (np.diff(position) != 1)
    starts = np.flatnonzero(is_start)
    idx = segment_idx[starts]
    return [
        row_id[idx],
        row_digest[idx],
        position[starts],
        np.diff(starts, append=len(is_start)),
    ]


def _select_text_bytes(rows: DataFrame) -> DataFrame:
    return rows.select(*ROW_KEY, text_bytes("document.text"))


def _iter_anchored_ranges(
    texts: Sequence[bytes], windowing: Windowing
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of segment columns: text index, first window, window count, anchor and weight.

    The weight is 2 if the anchor occurs at multiple positions in the segment, which may then
    contain an internal duplicate. Anchors are computed on the concatenated texts, and windows that
    cross a document boundary are dropped.
    """
    units_by_text = [windowing.units(text) for text in texts]
    text_ends = np.cumsum([len(text_units) for text_units in units_by_text])
    text_starts = np.append(0, text_ends[:-1])
    units = np.concatenate(units_by_text)
    after_last_window = text_ends - windowing.width + 1
    bounds = np.concatenate([text_starts, after_last_window])

    for offset in range(0, len(units) - windowing.width + 1, _UNITS_PER_BATCH):
        block = units[offset : offset + _UNITS_PER_BATCH + windowing.width - 1]
        anchors, positions = windowing.anchors(block)
        is_start = np.ones(len(anchors), bool)
        is_start[1:] = anchors[1:] != anchors[:-1]
        is_start[::_WINDOWS_PER_SEGMENT] = True
        is_start[
            bounds[(bounds >= offset) & (bounds < offset + len(is_start))] - offset
        ] = True

        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(is_start))
        weights = 1 + (
            np.minimum.reduceat(positions, starts)
            < np.maximum.reduceat(positions, starts)
        )
        text_idx = np.searchsorted(text_ends, starts + offset, side="right")
        in_bounds = starts + offset < after_last_window[text_idx]
        first = starts + offset - text_starts[text_idx]
        columns = text_idx, first, lengths, anchors[starts].view(np.int64), weights
        yield tuple(column[in_bounds] for column in columns)
