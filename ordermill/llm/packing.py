"""Pack documents into training sequences, splitting only those longer than one sequence.

Pieces are hash-partitioned into pools of bounded size, so each pool reflects the length
distribution of the corpus. A task packs a pool by best-fit decreasing and improves it by local
search. Underfull sequences are repartitioned into new pools and optimised again until their count
stops decreasing. The search shuffles only lengths, never tokens.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from ordermill.llm.arrays import find_run_starts
from ordermill.llm.bin_search import best_fit_decreasing, improve_by_exchanges
from ordermill.llm.tasks import (
    ddl_to_arrow_schema,
    map_tuples,
    ship_library,
    get_shuffle_partitions,
)
from ordermill.llm.texts import text_bytes
from ordermill.llm.tokens import Encoding, ids_crc32
from ordermill.sources.storage import materialize

_PLACEMENTS_SCHEMA = (
    "piece_id bigint, length bigint, sequence_id bigint, offset bigint, fill bigint"
)
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


def pack_documents(
    documents: DataFrame,
    encoding: Encoding,
    capacity: int = 4096,
    pieces_per_pool: int = 8192,
) -> DataFrame:
    """Tokenise each row, split it every ``capacity`` tokens and pack the pieces into sequences.

    Returns one row per piece: ``doc_id``, its ``piece`` index and ``start`` within the document,
    ``length``, serialized ``ids`` and their checksum ``ids_crc32``, ``sequence_id`` and ``offset``.
    Null or empty text encodes to just the end-of-text token. Duplicate rows are packed separately.
    Offsets are contiguous, and sequence ids are arbitrary.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def encode_and_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, ids in encoding.encoder().encode_rows(rows):
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                tokens = ids[start : start + capacity]
                yield doc_id, piece_index, start, len(tokens), ids_crc32(
                    tokens
                ), tokens.tobytes()

    texts = documents.select(col("doc_id").cast("bigint"), text_bytes())
    pieces = map_tuples(texts, encode_and_split, _PIECES_SCHEMA)
    # Materialize so that the generated ids stay stable across downstream task retries.
    pieces = materialize(pieces.withColumn("piece_id", monotonically_increasing_id()))
    placements = place_pieces(pieces, capacity, pieces_per_pool).drop("length")
    return pieces.join(placements, "piece_id").drop("piece_id")


def place_pieces(
    pieces: DataFrame, capacity: int, pieces_per_pool: int = 8192
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece.

    Each row must have a unique bigint ``piece_id`` and a ``length`` between 1 and ``capacity``.
    """
    pieces = pieces.select("piece_id", col("length").cast("bigint"))
    singletons = pieces.select("*", col("piece_id").alias("sequence_id"))
    is_full = col("length") == capacity
    completed = [singletons.filter(is_full).withColumn("offset", lit(0).cast("bigint"))]
    remaining = singletons.filter(~is_full)
    is_underfull = col("fill") < capacity
    n_pieces = remaining.count()
    prev_n_underfull = math.inf
    for iteration in count():
        n_pools = max(1, math.ceil(n_pieces / pieces_per_pool))
        placements = materialize(
            _optimise_pools(remaining, capacity, n_pools, iteration)
        )
        completed.append(placements.filter(~is_underfull).drop("fill"))
        remaining = placements.filter(is_underfull).drop("fill")
        counts = remaining.agg(F.count("*"), count_if(col("offset") == 0))
        n_pieces, n_underfull = counts.first()
        # With a single pool, all remaining sequences have already been optimised together.
        if n_pools == 1 or n_underfull >= prev_n_underfull:
            return reduce(DataFrame.unionByName, [*completed, remaining])
        prev_n_underfull = n_underfull


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences: ``sequence_id``, serialized ``ids`` and ``pieces``.

    ``pieces`` lists each ``offset``, ``length``, ``doc_id`` and ``piece`` for attention masking.
    """
    metadata = struct("offset", "length", "doc_id", "piece")
    parts = array_sort(collect_list(struct(metadata.alias("piece"), "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.piece").alias("pieces")
    )


def _optimise_pools(
    pieces: DataFrame, capacity: int, n_pools: int, iteration: int
) -> DataFrame:
    """Hash-partition whole sequences into pools, salted by ``iteration``, and optimise each pool.

    Iteration 0 starts from best-fit decreasing. ``fill`` is the token count of a piece's sequence.
    """
    schema = ddl_to_arrow_schema(_PLACEMENTS_SCHEMA)

    def optimise_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("piece_id")
        ids = pool["piece_id"].to_numpy()
        lengths = pool["length"].to_numpy()
        if iteration == 0:
            bins = best_fit_decreasing(lengths, capacity)
        else:
            bins = np.unique(pool["sequence_id"].to_numpy(), return_inverse=True)[1]
        bins = improve_by_exchanges(lengths, bins, capacity)

        order = np.argsort(bins, kind="stable")
        ids = ids[order]
        lengths = lengths[order]
        starts = find_run_starts(bins[order])
        bin_start = np.repeat(starts, np.diff(starts, append=len(ids)))
        offsets = np.cumsum(lengths) - lengths
        fills = np.bincount(bin_start, lengths).astype(np.int64)[bin_start]
        return pa.table(
            [ids, lengths, ids[bin_start], offsets - offsets[bin_start], fills],
            schema=schema,
        )

    ship_library(pieces.sparkSession)
    sequence_hash = xxhash64("sequence_id", lit(iteration))
    pooled = pieces.withColumn("pool", pmod(sequence_hash, lit(n_pools)))
    # Pools are small but CPU-intensive, so AQE must not coalesce these partitions.
    n_partitions = min(n_pools, get_shuffle_partitions(pieces.sparkSession))
    return (
        pooled.repartition(n_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(optimise_pool, _PLACEMENTS_SCHEMA)
    )
