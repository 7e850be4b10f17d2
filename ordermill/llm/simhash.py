"""Near-duplicate detection using SimHash and an anchor-point join on Hamming distance.

Each fingerprint is assigned a home anchor in a covering code and is replicated to the anchors
within the covering radius plus the threshold (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).
By the triangle inequality, these include the home anchor of every matching fingerprint. Only
distinct fingerprints are shuffled and each anchor is home to at most 64, so even very large
duplicate groups cannot make an anchor a hot key.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from ordermill.llm.arrays import (
    group_indices_by_label,
    concat_ranges,
    find_run_starts,
    mix64,
)
from ordermill.llm.covering_code import (
    COVERING_RADIUS,
    anchor_offsets,
    compute_parities,
    compute_syndromes,
)
from ordermill.llm.tasks import (
    Batches,
    ddl_to_arrow_schema,
    chunk_by_size,
    map_batches,
    map_tuples,
    get_shuffle_partitions,
    make_text_udf,
)
from ordermill.llm.texts import ROW_KEY, with_row_key, text_bytes
from ordermill.operators.graphs import connected_components
from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize

SEED = 42
# A fingerprint is replicated to 33 anchors at distance 1, 684 at 2 and over 10,000 at 3.
MAX_HAMMING_DISTANCE = 3

_FINGERPRINTS_PER_CELL = 2**17
_MIN_CELL_BITS = 8
_REPLICAS_PER_BATCH = 2**21
_SHINGLES_PER_BATCH = 2**15
_FINGERPRINT_BATCH_SCHEMA = "cell int, visiting boolean, fingerprints binary"


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, bigint ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. The
    component ID is the smallest document ID in the component, and is null only if all its IDs are.
    Null texts and texts with no words have fingerprint 0 and therefore form one group.
    """
    grouped = _assign_duplicate_groups(
        with_row_key(documents), shingle_words, max_distance
    )
    return grouped.select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest ID with nulls last."""
    rows = with_row_key(documents)
    grouped = _assign_duplicate_groups(rows, shingle_words, max_distance)
    canonical_keys = grouped.select(*(f"keeper.{name}" for name in ROW_KEY)).distinct()
    # Identical rows are deduplicated map-side, and the join reuses the same shuffle.
    return (
        rows.dropDuplicates(ROW_KEY).join(canonical_keys, ROW_KEY).select("document.*")
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in over half its XXH64 shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges between distinct bigint ``fingerprint`` values within ``max_distance`` bits.

    Each task skips edges between fingerprints it has already connected. The returned edges
    ``(a, b)`` have the same connected components as the full edge set.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_HAMMING_DISTANCE}")
    cell_bits = max(
        _MIN_CELL_BITS, (fingerprints.count() // _FINGERPRINTS_PER_CELL).bit_length()
    )
    n_partitions = max(
        get_shuffle_partitions(fingerprints.sparkSession), 2**cell_bits // 8
    )
    schema = ddl_to_arrow_schema(_FINGERPRINT_BATCH_SCHEMA)

    def replicate_to_cells(batches: Batches) -> Batches:
        join = _AnchorJoin(max_distance, cell_bits)
        for batch in batches:
            for records in join.replicate(batch[0].to_numpy().view(np.uint64)):
                yield pa.record_batch(
                    [list(column) for column in zip(*records)], schema=schema
                )

    def find_edges(records: Iterator[tuple]) -> Iterator[tuple]:
        join = _AnchorJoin(max_distance, cell_bits)
        cells = groupby(records, itemgetter(0))
        return _spanning_forest(
            edge for cell in cells for edge in join.links_in_cell(*cell)
        )

    records = map_batches(
        fingerprints.select("fingerprint"),
        replicate_to_cells,
        _FINGERPRINT_BATCH_SCHEMA,
    )
    partitioned = records.repartition(n_partitions, "cell").sortWithinPartitions(
        "cell", "visiting"
    )
    return map_tuples(partitioned, find_edges, "a bigint, b bigint")


def _assign_duplicate_groups(
    rows: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each keyed row's ``fingerprint`` and ``keeper``, its group's canonical ID and key."""
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    simhash = make_text_udf(rows.sparkSession, hash_text, "bigint")(
        text_bytes("document.text")
    )
    hashed = materialize(
        rows.select(*ROW_KEY, "document.doc_id", simhash.alias("fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("keeper"))
    )

    components = connected_components(find_hamming_edges(distinct, max_distance))
    labelled = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    canonical_keys = labelled.groupBy("component").agg(F.min("keeper").alias("keeper"))
    by_fingerprint = skew_join(labelled.drop("keeper"), canonical_keys, "component")
    return skew_join(hashed, by_fingerprint, "fingerprint")


class _AnchorJoin:
    """Map and reduce sides of the anchor-point join, operating on fingerprints as 64-bit words.

    Anchors are bucketed into cells by a linear hash of all their bits. Linearity makes it possible
    to look up the XOR masks that map a fingerprint to the anchors of a given cell. A fingerprint is
    therefore shuffled only once per cell, packed into a record with many others, and is replicated
    to individual anchors on the reduce side.
    """

    def __init__(self, max_distance: int, cell_bits: int):
        self._max_distance = max_distance
        self._n_cells = 2**cell_bits
        self._checks = mix64(np.arange(1, cell_bits + 1, dtype=np.uint64))
        masks, bounds = anchor_offsets(COVERING_RADIUS + max_distance)
        self._home_masks = masks[bounds[:-1]]
        self._steps = [
            np.unique(self._cells(group)) for group in np.split(masks, bounds[1:-1])
        ]
        self._masks = masks[np.argsort(self._routes(masks, 0))]
        self._mask_routes = self._routes(self._masks, 0)

    def replicate(self, fingerprints: np.ndarray) -> Iterator[list[tuple]]:
        """Yield batches of shuffle records that pack ``fingerprints`` by destination cell."""
        batch_size = _REPLICAS_PER_BATCH // max(map(len, self._steps))
        for start in range(0, len(fingerprints), batch_size):
            labelled = self._addressed(fingerprints[start : start + batch_size])
            words, labels = map(np.concatenate, zip(*labelled))
            yield [
                (n // 2, bool(n % 2), words[idx].tobytes())
                for n, idx in group_indices_by_label(labels)
            ]

    def links_in_cell(
        self, cell: int, records: Iterable[tuple]
    ) -> Iterator[tuple[int, int]]:
        """Yield a cell's edges by comparing each replica with the fingerprints indexed at its anchor.

        Records with ``visiting`` set to false build the index and must come first.
        """
        index = None
        for probe_only, group in groupby(records, itemgetter(1)):
            payloads = map(itemgetter(2), group)
            if not probe_only:
                payloads = list(payloads)
                words = np.frombuffer(b"".join(payloads), np.uint64)
                index = _CellIndex(words, self._homes(words))
            for chunk in chunk_by_size(payloads, len, 2**17) if index else ():
                replicas = self._at_anchors(
                    np.frombuffer(b"".join(chunk), np.uint64), cell
                )
                yield from index.links(*replicas, self._max_distance)

    def _addressed(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-cell replicas and their labels: ``2 * cell``, plus 1 outside the home cell."""
        for syndrome, indices in group_indices_by_label(compute_syndromes(words)):
            group = words[indices]
            cells = self._cells(group)[:, None] ^ self._steps[syndrome]
            ring_distance = (
                cells - self._cells(self._homes(group))[:, None]
            ) % self._n_cells
            # A pair would match in both home cells, so only replicate in the shorter ring direction.
            selected = np.nonzero(ring_distance <= self._n_cells // 2)
            yield group[selected[0]], 2 * cells[selected] + (
                ring_distance[selected] > 0
            )

    def _at_anchors(
        self, words: np.ndarray, cell: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return replicas and their anchors, one per fingerprint and in-range anchor of ``cell``."""
        keys = self._routes(words, cell)
        first = self._mask_routes.searchsorted(keys)
        counts = self._mask_routes.searchsorted(keys, side="right") - first
        replicas = np.repeat(words, counts)
        return replicas, replicas ^ self._masks[concat_ranges(first, counts)]

    def _homes(self, words: np.ndarray) -> np.ndarray:
        return words ^ self._home_masks[compute_syndromes(words)]

    def _cells(self, words: np.ndarray) -> np.ndarray:
        return compute_parities(words, self._checks)

    def _routes(self, words: np.ndarray, cell: int) -> np.ndarray:
        """Return packed (syndrome, hash) keys of the masks mapping ``words`` to anchors in ``cell``."""
        return compute_syndromes(words) * self._n_cells + (self._cells(words) ^ cell)


class _CellIndex:
    """Index of one cell's fingerprints, keyed by home anchor."""

    def __init__(self, words: np.ndarray, anchors: np.ndarray):
        order = np.argsort(anchors)
        self._words = words[order]
        self._starts = find_run_starts(anchors[order])
        self._sizes = np.diff(self._starts, append=len(order))
        self._anchors = pd.Index(anchors[order][self._starts])

    def links(
        self, words: np.ndarray, anchors: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, int]]:
        indices = self._anchors.get_indexer(anchors)
        words = words[indices >= 0]
        indices = indices[indices >= 0]
        probes = np.repeat(words, self._sizes[indices])
        candidates = self._words[
            concat_ranges(self._starts[indices], self._sizes[indices])
        ]
        is_match = (np.bitwise_count(probes ^ candidates) <= max_distance) & (
            probes != candidates
        )
        return zip(
            probes[is_match].view(np.int64).tolist(),
            candidates[is_match].view(np.int64).tolist(),
        )


def _spanning_forest(edges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        if low != high:
            parents[high] = low
            yield a, b
