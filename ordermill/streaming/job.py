"""Helpers for building and running streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermill.sources.bucketing import Bucketing
from ordermill.sources.folders import subfolder
from ordermill.sources.versioned import VersionedTable


@dataclass(frozen=True)
class StreamingJob:
    """A configured streaming query that stores its checkpoint and tables under ``folder``.

    A job recreated on the same folder resumes from the checkpoint. ``read`` returns the current
    snapshot of the stored result.
    """

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every`` (e.g. ``"1 minute"``), or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = subfolder(self.folder, "checkpoint")
        return (
            self.writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, every: str | None = None) -> DataFrame:
        """Start the query, block until it finishes or is stopped, and return the stored result."""
        self.start(every).awaitTermination()
        return self.read()


def get_job_table(
    rows: DataFrame,
    folder: str,
    name: str,
    bucketing: Bucketing,
    sort_by: str | None = None,
) -> VersionedTable:
    """Return the versioned table ``name`` in the job's ``folder``, with the schema of ``rows``."""
    schema = rows.schema.simpleString()
    return VersionedTable(
        rows.sparkSession, subfolder(folder, name), schema, bucketing, sort_by
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def foreach_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an update-mode writer that passes each micro-batch and its id to ``process_batch``."""
    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def build_upsert_job(
    aggregated_df: DataFrame, keys: Sequence[str], bucketing: Bucketing, folder: str
) -> StreamingJob:
    """Build a job that stores a streaming aggregation by upserting each batch's updated rows."""
    table = get_job_table(aggregated_df, folder, "result", bucketing)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates:
            table.upsert(updates, keys, batch_id=batch_id)

    return StreamingJob(foreach_batch(aggregated_df, process_batch), folder, table.read)
