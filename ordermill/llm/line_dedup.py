"""Boilerplate line deduplication, backed by an index with incremental inserts and deletes.

A line's key is the line with surrounding whitespace stripped and A-Z lowercased, stored as a
128-bit digest. The index consists of three Parquet tables under one folder:

- ``references``: occurrence counts per key and document, as a change log of signed deltas;
- ``common``: the keys that occur in enough documents, each with the one document that retains it;
- ``filters``: the same keys in sharded cuckoo filters, at a few bytes per key.

The filters rule out almost all non-common lines, so documents with no candidate lines skip every
shuffle. Candidates are verified against the exact table, so a false positive never drops a line.
Deleting documents decrements their reference counts and removes keys that are no longer common
from the filters. The index then behaves as if those documents had never been inserted.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    split,
    transform,
    when,
)

from ordermill.llm.arrays import group_indices_by_label
from ordermill.llm.cuckoo import CuckooFilter, FilterFullError
from ordermill.llm.tasks import ddl_to_arrow_schema, ship_library
from ordermill.llm.texts import ROW_KEY, with_row_key, text_bytes
from ordermill.operators.joins import skew_join
from ordermill.sources.folders import ScratchFolder, SharedFiles, subfolder
from ordermill.sources.storage import materialize

# Filters up to this total size are broadcast. Above it, keys are shuffled to their filter's shard.
MAX_BROADCAST_BYTES = 64 * 2**20

_KEY = ["key_high", "key_low"]
_KEY_COLUMNS = "key_high bigint, key_low bigint"
_SCHEMAS = {
    "references": f"{_KEY_COLUMNS}, doc_id bigint, change bigint",
    "common": f"{_KEY_COLUMNS}, n_documents bigint, keeper bigint",
    "filters": "shard bigint, content binary",
}


@dataclass(frozen=True)
class LineRule:
    """Thresholds for a common key: at least ``min_chars`` code points and ``min_documents`` ids.

    Each of the ``n_shards`` filters is built in a single task; allow one per 5 million common keys.
    """

    min_chars: int = 40
    min_documents: int = 5
    n_shards: int = 256


@dataclass(frozen=True)
class _IndexSnapshot:
    """A committed version of the index, listing the folders that make up each table."""

    number: int = 0
    tables: Mapping[str, list[str]] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)


def remove_common_lines(documents: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return the documents without their common lines; see ``LineIndex.report``."""
    return LineIndex.temporary(documents, rule).remove_common_lines(documents)


class LineIndex:
    """An incremental line index stored in ``folder``. An existing index must have the same rule.

    Inserts and deletes commit atomically. Pass a ``batch`` name to make retries after a failure
    idempotent: a batch that was already committed is skipped.
    """

    def __init__(self, spark: SparkSession, folder: str, rule: LineRule = LineRule()):
        ship_library(spark)
        self._spark = spark
        self._folder = folder
        self._rule = rule
        self._files = SharedFiles(spark, folder)
        self._version = _IndexSnapshot()
        if versions := self._files.numbered("versions"):
            manifest = json.loads(self._files.read_text(f"versions/{max(versions)}"))
            if LineRule(**manifest["rule"]) != rule:
                raise ValueError(
                    f"the index in {folder} was built with {manifest['rule']}"
                )
            self._version = _IndexSnapshot(**manifest["version"])

    @classmethod
    def temporary(
        cls, documents: DataFrame, rule: LineRule = LineRule()
    ) -> "LineIndex":
        """Build an index of ``documents`` that is deleted when the application exits."""
        folder = ScratchFolder(documents.sparkSession, "lines")
        index = cls(documents.sparkSession, folder.path, rule)
        index.insert(documents)
        folder.remove_at_exit()
        return index

    def insert(self, documents: DataFrame, batch: str | None = None) -> None:
        """Add the lines of ``documents`` to the index."""
        self._change(documents, +1, batch)

    def delete(self, documents: DataFrame, batch: str | None = None) -> None:
        """Delete previously inserted documents, which must be passed with their original text.

        Deleting a line more times than it was inserted raises and leaves the index unchanged.
        """
        self._change(documents, -1, batch)

    def compact(self) -> None:
        """Compact the reference log into net counts so that later updates scan less data.

        Results are unaffected, and indexed documents can still be deleted.
        """
        refs = (
            self._table("references")
            .groupBy(*_KEY, "doc_id")
            .agg(F.sum("change").alias("net"))
        )
        self._commit(
            {"references": [self._write("references", refs.filter(col("net") != 0))]}
        )

    def common_keys(self) -> DataFrame:
        """Return each common key's digest, ``n_documents`` and ``keeper`` document id."""
        return self._table("common")

    def report(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for each row.

        Text is split on line feeds, and null or empty text counts as one empty line. Lines with a
        common key are kept only in the document with the highest id that contains the key. Rows
        that share an id count as one document, and null is treated as the lowest id.
        """
        n_lines = regexp_count(coalesce("document.text", lit("")), lit("\n")) + 1
        return self._with_dropped_lines(documents).select(
            "document.doc_id",
            n_lines.cast("bigint").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
            "text",
        )

    def remove_common_lines(self, documents: DataFrame) -> DataFrame:
        """Return every row with the remaining text, which is empty if all its lines are dropped."""
        rows = self._with_dropped_lines(documents)
        cleaned = col("document").withField("text", col("text"))
        return rows.select(cleaned.alias("document")).select("document.*")

    def _change(self, documents: DataFrame, sign: int, batch: str | None) -> None:
        if batch in self._version.batches:
            return
        lines = _explode_line_keys(with_row_key(documents), self._rule)
        log = self._write(
            "references", lines.select(*_KEY, "doc_id", lit(sign).cast("bigint"))
        )
        common = self._write(
            "common", self._recount(self._read("references", [log]), sign)
        )
        filters = self._write(
            "filters", self._updated_filters(self._read("common", [common]))
        )

        logs = [*self._version.tables.get("references", []), log]
        self._commit(
            {"references": logs, "common": [common], "filters": [filters]}, batch
        )

    def _commit(
        self, tables: Mapping[str, list[str]], batch: str | None = None
    ) -> None:
        snapshot = replace(
            self._version,
            number=self._version.number + 1,
            tables={**self._version.tables, **tables},
            batches=self._version.batches + ([batch] if batch else []),
        )
        manifest = json.dumps({"rule": asdict(self._rule), "version": asdict(snapshot)})
        self._files.publish_text(f"versions/{snapshot.number}", manifest)
        self._version = snapshot

    def _recount(self, changes: DataFrame, sign: int) -> DataFrame:
        """Return the common keys after applying ``changes``, recounting only the affected keys."""
        changed_keys = changes.select(*_KEY).distinct()
        history = skew_join(self._table("references"), changed_keys, _KEY, "left_semi")
        refs = (
            history.union(changes)
            .groupBy(*_KEY, "doc_id")
            .agg(F.sum("change").alias("times"))
        )
        if sign < 0 and not refs.filter(col("times") < 0).isEmpty():
            raise ValueError("some of the documents to delete are not in the index")
        by_key = refs.filter(col("times") > 0).groupBy(*_KEY)
        doc_counts = by_key.agg(
            count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
        )
        common = doc_counts.filter(col("n_documents") >= self._rule.min_documents)
        return (
            self._table("common")
            .join(changed_keys, _KEY, "left_anti")
            .unionByName(common)
        )

    def _updated_filters(self, common: DataFrame) -> DataFrame:
        before = self._table("common").select(*_KEY, lit(True).alias("before"))
        keys = before.join(common.select(*_KEY, lit(True).alias("after")), _KEY, "full")
        schema = ddl_to_arrow_schema(_SCHEMAS["filters"])

        def update_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
            hashes = keys["key_low"].to_numpy()
            in_old, in_new = (
                keys[name].is_valid().to_numpy() for name in ("before", "after")
            )
            if not in_new.any():
                return schema.empty_table()
            blob = _update_filter(
                stored["content"].to_pylist(), hashes, in_old, in_new
            ).to_bytes()
            return pa.table([keys["shard"][:1], [blob]], schema=schema)

        return self._beside_filters(keys).applyInArrow(
            update_shard, _SCHEMAS["filters"]
        )

    def _beside_filters(self, keys: DataFrame):
        """Cogroup distinct keys with the stored filters by shard."""
        sharded = keys.withColumn("shard", pmod("key_high", lit(self._rule.n_shards)))
        return sharded.groupBy("shard").cogroup(self._table("filters").groupBy("shard"))

    def _broadcast_filters(self) -> Broadcast | None:
        filters = self._table("filters")
        if (
            filters.agg(F.sum(length("content"))).first()[0] or 0
        ) > MAX_BROADCAST_BYTES:
            return None
        filters_by_shard = {shard: bytes(blob) for shard, blob in filters.collect()}
        return self._spark.sparkContext.broadcast(filters_by_shard)

    def _probe_in_place(self, lines: DataFrame) -> DataFrame:
        """Return the lines whose key matches a filter, shuffling each key to its shard."""

        def probe_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
            if not len(stored):
                return keys.select(_KEY).slice(0, 0)
            mask = CuckooFilter(stored["content"][0].as_py()).contains(
                keys["key_low"].to_numpy()
            )
            return keys.select(_KEY).filter(mask)

        shards = self._beside_filters(lines.select(*_KEY).distinct())
        return skew_join(
            lines, shards.applyInArrow(probe_shard, _KEY_COLUMNS), _KEY, "left_semi"
        )

    def _with_dropped_lines(self, documents: DataFrame) -> DataFrame:
        rows = with_row_key(documents)
        filters = self._broadcast_filters()
        candidates = _explode_line_keys(rows, self._rule, filters)
        if filters is None:
            candidates = self._probe_in_place(candidates)
            may_change = lit(True)
        else:
            may_change = size(_line_keys(self._rule, filters)) > 0
        common_lines = skew_join(candidates, self._table("common"), _KEY)
        to_drop = common_lines.filter(~col("doc_id").eqNullSafe(col("keeper")))
        dropped = materialize(
            to_drop.groupBy(*ROW_KEY).agg(collect_set("line").alias("dropped"))
        )
        # Force a sort-merge join: this table grows with the corpus, so never broadcast it.
        joined = skew_join(
            rows.filter(may_change), dropped.hint("merge"), ROW_KEY, "left"
        )
        cleaned = joined.select(
            "document", "dropped", _text_without_dropped_lines().alias("text")
        )
        unchanged = rows.filter(~may_change).select("document", "document.text")
        return cleaned.unionByName(unchanged, allowMissingColumns=True)

    def _table(self, name: str) -> DataFrame:
        return self._read(name, self._version.tables.get(name, []))

    def _read(self, name: str, parts: list[str]) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], _SCHEMAS[name]).limit(0)
        paths = [subfolder(self._folder, name, part) for part in parts]
        return self._spark.read.schema(_SCHEMAS[name]).parquet(*paths)

    def _write(self, name: str, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        columns = ddl_to_arrow_schema(_SCHEMAS[name]).names
        rows.toDF(*columns).write.parquet(subfolder(self._folder, name, part))
        return part


def _update_filter(
    stored: list[bytes], keys: np.ndarray, before: np.ndarray, after: np.ndarray
) -> CuckooFilter:
    """Update a shard's filter, or rebuild it from the exact keys if it is missing or full."""
    if stored:
        cuckoo_filter = CuckooFilter(bytearray(stored[0]))
        cuckoo_filter.remove(keys[before & ~after])
        try:
            cuckoo_filter.insert(keys[after & ~before])
            return cuckoo_filter
        except FilterFullError:
            pass
    return CuckooFilter.of(keys[after])


def _explode_line_keys(
    rows: DataFrame, rule: LineRule, filters: Broadcast | None = None
) -> DataFrame:
    doc_id = col("document.doc_id").cast("bigint").alias("doc_id")
    return rows.select(*ROW_KEY, doc_id, inline(_line_keys(rule, filters)))


def _line_keys(rule: LineRule, filters: Broadcast | None) -> Column:
    """Return the ``line`` number and key of a keyed row's lines passing length and filter checks."""

    def extract_line_keys(texts):
        offsets = [0]
        line_numbers = []
        digests = bytearray()
        for text in texts:
            for line_number, digest in _line_digests(text.as_py(), rule.min_chars):
                line_numbers.append(line_number)
                digests += digest
            offsets.append(len(line_numbers))
        key_high, key_low = np.frombuffer(digests, "<i8").reshape(-1, 2).T

        mask = np.full(len(line_numbers), filters is None)
        for shard, indices in (
            group_indices_by_label(key_high % rule.n_shards) if filters else ()
        ):
            if blob := filters.value.get(shard):
                mask[indices] = CuckooFilter(blob).contains(key_low[indices])
        fields = [np.array(line_numbers, np.int64)[mask], key_high[mask], key_low[mask]]
        lines = pa.StructArray.from_arrays(fields, ["line", *_KEY])
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(mask))[offsets], lines)

    return_type = f"array<struct<line bigint, {_KEY_COLUMNS}>>"
    return arrow_udf(extract_line_keys, return_type)(text_bytes("document.text"))


def _line_digests(text: bytes, min_chars: int) -> Iterator[tuple[int, bytes]]:
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        # A code point takes at most four bytes, so only short keys need decoding.
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            yield line_number, xxhash.xxh3_128_digest(key)


def _text_without_dropped_lines() -> Column:
    """Return the text of ``document`` without the lines whose numbers are in ``dropped``."""

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    # Bind the split result to a lambda argument so it is evaluated once rather than per line.
    cleaned_text = transform(array(split("document.text", "\n")), join_remaining_lines)[
        0
    ]
    return when(isnotnull("dropped"), cleaned_text).otherwise(col("document.text"))
