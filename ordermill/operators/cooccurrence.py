"""Co-occurrence counts computed by matrix multiplication instead of exploding pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Maximum number of cells in a matrix built from a multi-row batch.
MAX_MATRIX_CELLS = 2**23


def cooccurrence_counts(
    df: DataFrame,
    left_col: str,
    right_col: str,
    max_matrix_cells: int = MAX_MATRIX_CELLS,
) -> DataFrame:
    """Count the rows that contain id ``a`` in ``left_col`` and id ``b`` in ``right_col``.

    Both columns are non-null bigint arrays, treated as sets. Returns ``a``, ``b`` and ``n_rows``
    for each observed pair. As in a rollup, an extra row with both ids null holds the total row count.

    Each task multiplies the incidence matrices of a batch of rows. This avoids exploding ``k``
    ids into ``k * k`` rows, and each batch emits each distinct pair once.
    """

    # Nested so that they are serialized by value for executors without this package installed.
    def build_incidence_matrix(id_sets: pa.ListArray, ids: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(id_sets), len(ids)), dtype=np.float32)
        row_idx = np.repeat(np.arange(len(id_sets)), id_sets.value_lengths().to_numpy())
        matrix[row_idx, np.searchsorted(ids, id_sets.flatten().to_numpy())] = 1
        return matrix

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "n_rows": pa.int64()})
        for batch in batches:
            a, b = (
                np.unique(id_sets.flatten().to_numpy()) for id_sets in batch.columns
            )
            width = max(len(a), len(b))
            if len(batch) > 1 and width * max(width, len(batch)) > max_matrix_cells:
                midpoint = len(batch) // 2
                yield from count_pairs(
                    iter([batch.slice(0, midpoint), batch.slice(midpoint)])
                )
                continue
            counts = build_incidence_matrix(
                batch.column(0), a
            ).T @ build_incidence_matrix(batch.column(1), b)
            i, j = counts.nonzero()
            yield pa.record_batch(
                [a[i], b[j], counts[i, j].astype(np.int64)], schema=schema
            )
            yield pa.record_batch([[None], [None], [len(batch)]], schema=schema)

    id_sets = df.select(col(left_col).alias("left"), col(right_col).alias("right"))
    partial_counts = id_sets.mapInArrow(
        count_pairs, "a bigint, b bigint, n_rows bigint"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("n_rows").alias("n_rows"))
