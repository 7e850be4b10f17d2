"""Helpers for running this package's Python and NumPy code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import ordermill
from ordermill.sources.folders import ScratchFolder

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]

# Arrow batches are converted to Python objects in slices of about this size.
_SLICE_BYTES = 2**20
_ROWS_PER_BATCH = 4096

_APPLICATIONS_WITH_LIBRARY: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(ordermill.__file__).parent
    if sc in _APPLICATIONS_WITH_LIBRARY or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = ScratchFolder(spark, "library")
    name = f"ordermill-{uuid.uuid4().hex}.zip"
    folder.publish(name, buffer.getvalue())
    folder.remove_at_exit()
    sc.addPyFile(folder.location(name))
    _APPLICATIONS_WITH_LIBRARY.add(sc)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], ddl: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making sure executors can import this library."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, ddl)


def map_tuples(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, serialized in Arrow batches."""
    schema = ddl_to_arrow_schema(ddl)

    def map_partition(batches: Batches) -> Batches:
        results = iter(func(iter_tuples(batches)))
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=schema
            )

    return map_batches(df, map_partition, ddl)


def make_text_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a per-document function in an Arrow UDF."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns):
        batch = pa.table(list(columns), names=[str(i) for i in range(len(columns))])
        chunks = [
            pa.array([func(*row) for row in rows], arrow_type)
            for rows in _iter_batch_slices(batch)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, spark_type)


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        for rows in _iter_batch_slices(batch):
            yield from rows


def chunk_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each once it reaches ``target_size``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += max(get_size(item), 1)
        if total >= target_size:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def _iter_batch_slices(batch: pa.RecordBatch | pa.Table) -> Iterator[Iterator[tuple]]:
    # Python workers are reused, and Arrow would otherwise retain the memory of earlier batches.
    pa.default_memory_pool().release_unused()
    step = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
    for start in range(0, len(batch), step):
        yield zip(*(column.to_pylist() for column in batch.slice(start, step).columns))
