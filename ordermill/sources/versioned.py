"""Versioned Parquet tables with atomic upserts and appends."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ordermill.operators.joins import skew_join
from ordermill.sources.bucketing import Bucketing
from ordermill.sources.folders import SharedFiles, subfolder

# Compact a bucket once appends have grown it to this many parts, to keep reads cheap.
MAX_PARTS_PER_BUCKET = 32

_RANGES_PER_FILTER = 16


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. Each part is a folder with a subset of one bucket's rows."""

    bucketing: str
    number: int = 0
    batch_id: int = -1
    kept: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)

    @property
    def parts(self) -> list[str]:
        return self.kept + self.added

    def includes(self, batch_id: int | None) -> bool:
        """Return whether ``batch_id`` is already committed. Spark replays only the last batch."""
        if batch_id is not None and batch_id < self.batch_id:
            raise ValueError(
                f"batch {batch_id} follows {self.batch_id}: is the checkpoint lost?"
            )
        return batch_id == self.batch_id


def get_bucket_id(part: str) -> int:
    """Parse the bucket id from a part's path."""
    return int(part.rpartition("=")[2])


class VersionedTable:
    """A bucketed, copy-on-write table in which a commit rewrites only the affected buckets.

    An in-place partition overwrite deletes before it renames, so a failure in between causes
    unrecoverable data loss. Instead, each commit writes to a new folder and becomes visible
    atomically when a manifest file listing the current folders is published.

    Passing the micro-batch's ``batch_id`` makes a write idempotent: replayed batches are skipped.
    Concurrent writers are not supported, and ``bucketing`` is fixed by the first commit. Files are
    sorted by the non-null column ``sort_by``, which defaults to the bucketing column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        bucketing: Bucketing,
        sort_by: str | None = None,
    ):
        self._spark = spark
        self._files = SharedFiles(spark, folder)
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._bucketing = bucketing
        self._sort_by = sort_by or bucketing.column
        self._last_seen = Version(repr(bucketing))

    def current(self) -> Version:
        """Return the latest committed version, or version 0 before the first commit."""
        number = self._last_seen.number
        if number == 0:
            number = max(self._files.numbered("versions"), default=0)
        # A stream adds a version every minute, so list them only once and then probe for new ones.
        while self._files.exists(f"versions/{number + 1}"):
            number += 1
        if number > self._last_seen.number:
            latest = Version(**json.loads(self._files.read_text(f"versions/{number}")))
            if latest.bucketing != self._last_seen.bucketing:
                raise ValueError(
                    f"{self._folder} is already divided {latest.bucketing}"
                )
            self._last_seen = latest
        return self._last_seen

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.current().number > 0

    def read(
        self, buckets: Collection[int] | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or only the given ``buckets`` and ``parts``."""
        paths = [
            subfolder(self._folder, part)
            for part in (self.current().parts if parts is None else parts)
            if buckets is None or get_bucket_id(part) in buckets
        ]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_around(
        self,
        rows: DataFrame,
        bucket_radius: int = 0,
        parts: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the stored rows that may match ``rows`` on the ``sort_by`` column.

        The scan is pruned to the ``parts`` in buckets within ``bucket_radius`` of those of ``rows``.
        Per-bucket min/max bounds are pushed down to the scan, which skips most of the sorted files.
        """
        parts = self.current().parts if parts is None else parts
        if not parts:
            return self.read(parts=[])
        by_bucket = rows.groupBy(self._bucketing.bucket())
        sort_column = col(self._sort_by)
        bounds = by_bucket.agg(F.min(sort_column), F.max(sort_column)).collect()
        candidate_buckets = {
            bucket + offset
            for bucket, _, _ in bounds
            for offset in range(-bucket_radius, bucket_radius + 1)
        }
        return self.read(candidate_buckets, parts).filter(
            _build_range_filter(sort_column, sorted(row[1:] for row in bounds))
        )

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct bucket ids of ``rows``."""
        return {
            bucket
            for (bucket,) in rows.select(self._bucketing.bucket()).distinct().collect()
        }

    def rewrite(
        self,
        buckets: Collection[int],
        rows: DataFrame | None,
        batch_id: int | None = None,
    ) -> Version:
        """Truncate ``buckets`` and insert ``rows``, matched by column name, in one commit."""
        base_version = self.current()
        if base_version.includes(batch_id):
            return base_version
        new_version = Version(
            base_version.bucketing,
            base_version.number + 1,
            base_version.batch_id if batch_id is None else batch_id,
            kept=[
                part
                for part in base_version.parts
                if get_bucket_id(part) not in buckets
            ],
            added=[] if rows is None else self._write(rows, base_version.number + 1),
        )
        self._files.publish_text(
            f"versions/{new_version.number}", json.dumps(asdict(new_version))
        )
        return new_version

    def overwrite(self, rows: DataFrame) -> Version:
        """Replace all rows."""
        return self.rewrite(
            {get_bucket_id(part) for part in self.current().parts}, rows
        )

    def clear(self) -> Version:
        """Remove all rows."""
        return self.rewrite(
            {get_bucket_id(part) for part in self.current().parts}, None
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Version:
        """Append ``rows`` and return the version whose ``added`` parts contain them.

        If provided, ``combine`` aggregates a bucket's rows during compaction.
        """
        base_version = self.current()
        part_counts = Counter(get_bucket_id(part) for part in base_version.parts)
        buckets_to_compact = {
            bucket
            for bucket, count in part_counts.items()
            if count >= MAX_PARTS_PER_BUCKET
        }
        if buckets_to_compact and not base_version.includes(batch_id):
            existing_rows = self.read(buckets_to_compact)
            self.rewrite(
                buckets_to_compact, combine(existing_rows) if combine else existing_rows
            )
        return self.rewrite((), rows, batch_id)

    def append_unseen(self, rows: DataFrame, batch_id: int | None = None) -> Version:
        """Deduplicate ``rows`` and append those not yet in the table, using null-safe equality."""
        new_rows = rows.select(*self._schema.names).distinct()
        if self.exists():
            # Intersecting first lets Spark broadcast a small batch instead of shuffling the table.
            new_rows = new_rows.subtract(self.read_around(rows).intersect(new_rows))
        return self.append(new_rows, batch_id)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        batch_id: int | None = None,
    ) -> Version:
        """Insert ``rows``, replacing existing rows that have the same non-null ``keys``.

        If provided, ``combine`` receives the union of the matched and incoming rows, and its result
        is written instead. The keys must determine the bucket.
        """
        buckets = self.buckets_of(rows)
        existing_rows = self.read(buckets)
        changed_keys = rows.select(*keys).distinct()
        if combine:
            rows = combine(
                skew_join(existing_rows, changed_keys, keys, "left_semi").unionByName(
                    rows
                )
            )
        unchanged_rows = skew_join(existing_rows, changed_keys, keys, "left_anti")
        return self.rewrite(buckets, unchanged_rows.unionByName(rows), batch_id)

    def unused_folders(self) -> list[str]:
        """List unreferenced parts of old versions and failed writes, for a retention job to delete.

        Parts of a write that may still be in progress are excluded.
        """
        current = self.current()
        write_ids = self._files.names("data")
        past_write_ids = [
            write_id
            for write_id in write_ids
            if int(write_id.partition("-")[0]) <= current.number
        ]
        written_parts = {
            part for write_id in past_write_ids for part in self._parts_of(write_id)
        }
        return [
            subfolder(self._folder, part)
            for part in sorted(written_parts - set(current.parts))
        ]

    def _write(self, rows: DataFrame, number: int) -> list[str]:
        write_id = f"{number}-{uuid.uuid4().hex}"
        bucketed_df = rows.to(self._schema).withColumn(
            "bucket", self._bucketing.bucket()
        )
        rebalanced_df = bucketed_df.hint("rebalance", "bucket")
        sorted_df = rebalanced_df.sortWithinPartitions("bucket", self._sort_by)
        sorted_df.write.partitionBy("bucket").parquet(
            subfolder(self._folder, "data", write_id)
        )
        return self._parts_of(write_id)

    def _parts_of(self, write_id: str) -> list[str]:
        names = self._files.names(f"data/{write_id}")
        return [
            f"data/{write_id}/{name}" for name in names if name.startswith("bucket=")
        ]


def _build_range_filter(column: Column, ranges: Sequence[tuple]) -> Column:
    """Build a predicate covering the sorted, inclusive ``ranges``, merging them to cap its size."""
    chunk_size = max(1, math.ceil(len(ranges) / _RANGES_PER_FILTER))
    chunks = (
        ranges[start : start + chunk_size]
        for start in range(0, len(ranges), chunk_size)
    )
    predicates = [
        column.between(chunk[0][0], max(high for _, high in chunk)) for chunk in chunks
    ]
    return reduce(or_, predicates, lit(False))
