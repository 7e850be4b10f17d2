"""Compressed on-disk storage for a tokenized corpus, with random access to each document.

Short documents compress poorly on their own, and a multi-document block must be decompressed in
full. Instead, each document gets its own small frame, compressed with a Zstandard dictionary that
is trained once on serialized token ids::

    manifest.json    token id dtype, end-of-document id, dictionary SHA-256, run folder
    <run>/dictionary the dictionary; empty if the corpus was too small to train one
    <run>/data/*.bin concatenated frames in ascending ``doc_id`` order
    <run>/index      Parquet: doc_id, file, offset and n_bytes of the frame, start, n_tokens

Each task attempt writes uniquely named files, and only files in the committed index are read. The
manifest is written last, so a failed run leaves no visible store and is safe to retry.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ordermill.llm.tasks import map_tuples, get_shuffle_partitions
from ordermill.llm.texts import text_bytes
from ordermill.llm.tokens import Encoding, ids_crc32
from ordermill.sources.folders import SharedFiles
from ordermill.sources.storage import materialize, release

# The dictionary targets short documents, so it is trained only on texts up to this many bytes.
SHORT_TEXT_BYTES = 8192

_MANIFEST = "manifest.json"
_READ_BYTES = 2**21
_INDEX_SCHEMA = "doc_id bigint, file string, offset bigint, n_bytes bigint, start bigint, n_tokens bigint"


def write_token_store(
    documents: DataFrame,
    folder: str,
    encoding: Encoding,
    *,
    sample_documents: int = 4096,
    dictionary_bytes: int = 110 * 1024,
    level: int = 3,
) -> "TokenStore":
    """Tokenize every row and write it to ``folder``, which must not already contain a store.

    A null or empty text is stored as just the end-of-document id. Rows are sorted by ``doc_id``
    with nulls last, and ties are broken by a hash of the text. The dictionary is trained on at
    most ``sample_documents`` short texts sampled across the corpus. ``folder`` must be on a file
    system that PyArrow can also open.
    """
    spark = documents.sparkSession
    run_id = uuid.uuid4().hex
    files = SharedFiles(spark, folder)
    if files.exists(_MANIFEST):
        raise FileExistsError(f"{folder} already holds a token store")
    texts = documents.select(col("doc_id").cast("bigint"), text_bytes())
    dictionary = _train_dictionary(
        texts, encoding, sample_documents, dictionary_bytes, level
    )
    files.publish(f"{run_id}/dictionary", dictionary)

    data_dir = files.location(f"{run_id}/data")
    frame_index = materialize(
        _write_frames(
            _range_partition_and_sort(texts), data_dir, encoding, dictionary, level
        )
    )
    _with_global_token_offsets(frame_index).write.parquet(
        files.location(f"{run_id}/index")
    )
    release(frame_index)
    manifest = {
        "run": run_id,
        "id_type": encoding.id_type,
        "end_id": encoding.end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    files.publish_text(_MANIFEST, json.dumps(manifest, indent=2))
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for the store in ``folder``. Verifies the dictionary checksum against the manifest."""

    def __init__(self, spark: SparkSession, folder: str):
        files = SharedFiles(spark, folder)
        self.manifest = json.loads(files.read_text(_MANIFEST))
        run_id = self.manifest["run"]
        self._dictionary = files.read(f"{run_id}/dictionary")
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(f"the dictionary in {folder} does not match its manifest")
        self._data = files.location(f"{run_id}/data")
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(
            files.location(f"{run_id}/index")
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for all documents or the given ``index`` rows.

        ``start`` is the document's global token offset. Only the requested frames are fetched.
        """
        selected_entries = self.index if entries is None else entries
        return self._decode(
            selected_entries, lambda ids: (ids.astype(np.int32),), "ids array<int>"
        )

    def audit(self) -> DataFrame:
        """Decode all documents and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
        ddl = "n_tokens bigint, ids_crc32 bigint"
        return self._decode(self.index, lambda ids: (len(ids), ids_crc32(ids)), ddl)

    def _decode(
        self, entries: DataFrame, to_values: Callable[[np.ndarray], tuple], ddl: str
    ) -> DataFrame:
        data_dir = self._data
        dictionary = self._dictionary
        id_type = self.manifest["id_type"]

        def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            codec = zstandard.ZstdDecompressor(_load_zstd_dictionary(dictionary))
            for doc_id, start, frame in _fetch_frames(rows, data_dir):
                yield doc_id, start, *to_values(
                    np.frombuffer(codec.decompress(frame), id_type)
                )

        # The index is much smaller than the data, so its input splits give too little parallelism.
        locations = entries.select("file", "offset", "n_bytes", "doc_id", "start")
        by_file = locations.repartition(
            get_shuffle_partitions(entries.sparkSession), "file"
        )
        sorted_locations = by_file.sortWithinPartitions("file", "offset")
        return map_tuples(
            sorted_locations, decode_partition, f"doc_id bigint, start bigint, {ddl}"
        )


def _load_zstd_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _train_dictionary(
    texts: DataFrame,
    encoding: Encoding,
    sample_documents: int,
    max_bytes: int,
    level: int,
) -> bytes:
    sample_modulus = max(1, math.ceil(texts.count() / sample_documents))
    row_hash = xxhash64("doc_id", "text")
    is_short = length("text") <= SHORT_TEXT_BYTES
    sample = texts.filter(is_short & (pmod(row_hash, lit(sample_modulus)) == 0)).select(
        row_hash.alias("d"), "text"
    )

    def train(rows: Iterator[tuple]) -> Iterator[tuple]:
        samples = [ids.tobytes() for _, ids in encoding.encoder().encode_rows(rows)]
        # A dictionary larger than a fraction of its samples would cost more space than it saves.
        dictionary_bytes = min(max_bytes, sum(map(len, samples)) // 16)
        try:
            yield (
                zstandard.train_dictionary(
                    dictionary_bytes, samples, level=level
                ).as_bytes(),
            )
        except zstandard.ZstdError:
            yield (b"",)

    limited_sample = sample.orderBy("d").limit(sample_documents)
    results = map_tuples(limited_sample, train, "dictionary binary").collect()
    return bytes(results[0].dictionary) if results else b""


def _range_partition_and_sort(texts: DataFrame) -> DataFrame:
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    partitioned = texts.repartitionByRange(
        get_shuffle_partitions(texts.sparkSession), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).select(
        spark_partition_id(), "doc_id", "text"
    )


def _write_frames(
    sorted_texts: DataFrame,
    data_dir: str,
    encoding: Encoding,
    dictionary: bytes,
    level: int,
) -> DataFrame:
    """Write one file per partition and return the index, with ``start`` relative to each file."""

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = zstandard.ZstdCompressor(
            level,
            _load_zstd_dictionary(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        fs, path = _resolve_filesystem(data_dir)
        for partition_id, documents in groupby(
            encoding.encoder().encode_rows(rows), itemgetter(0)
        ):
            fs.create_dir(path)
            name = f"{partition_id:06}-{uuid.uuid4().hex}.bin"
            offset = 0
            start = 0
            with fs.open_output_stream(f"{path}/{name}", buffer_size=2**20) as file:
                for _, doc_id, ids in documents:
                    n_bytes = file.write(codec.compress(ids.tobytes()))
                    yield doc_id, name, offset, n_bytes, start, len(ids), partition_id
                    offset, start = offset + n_bytes, start + len(ids)

    return map_tuples(sorted_texts, write_partition, f"{_INDEX_SCHEMA}, part int")


def _with_global_token_offsets(frame_index: DataFrame) -> DataFrame:
    sizes = frame_index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # The unpartitioned window is safe because it processes only one row per file.
    base_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    joined = frame_index.join(sizes.select("part", base_offset.alias("before")), "part")
    index = joined.withColumn("start", col("start") + col("before"))
    return index.sortWithinPartitions("start").drop("part", "before")


def _fetch_frames(
    entries: Iterator[tuple], data_dir: str
) -> Iterator[tuple[int, int, bytes]]:
    """Read the frames for entries sorted by file and offset, coalescing adjacent reads."""
    fs, path = _resolve_filesystem(data_dir)
    for name, file_entries in groupby(entries, itemgetter(0)):
        with fs.open_input_file(f"{path}/{name}") as file:
            for group in _group_adjacent_frames(file_entries):
                base_offset = group[0][1]
                content = file.read_at(sum(entry[2] for entry in group), base_offset)
                for _, offset, n_bytes, doc_id, start in group:
                    yield doc_id, start, content[
                        offset - base_offset : offset - base_offset + n_bytes
                    ]


def _group_adjacent_frames(entries: Iterator[tuple]) -> Iterator[list[tuple]]:
    group, end = [], None
    for entry in entries:
        _, offset, n_bytes, *_ = entry
        if group and (offset != end or end - group[0][1] >= _READ_BYTES):
            yield group
            group = []
        group.append(entry)
        end = offset + n_bytes
    yield group
