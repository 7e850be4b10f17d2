"""Readers for the source tables, each stored as a file or folder named ``<name>.parquet``."""

from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.folders import SharedFiles, subfolder
from ordermill.sources.schemas import SCHEMAS

# Process a backlog in micro-batches of about this size, to limit reprocessing after a restart.
BYTES_PER_BATCH = 64 * 2**30


class MissingColumnError(ValueError):
    """Raised when a source table is missing a column of its declared schema."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    relative_path = f"{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(subfolder(folder, relative_path))
    _require_columns(df, SharedFiles(spark, folder), relative_path)
    return df


def read_stream(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a table with its declared schema as a stream of existing and newly arriving files."""
    relative_path = f"{name}.parquet"
    files = SharedFiles(spark, folder)
    # The file stream source accepts only folders and globs, so express a single file as a glob.
    path = subfolder(
        folder,
        f"{{{relative_path}}}" if files.is_file(relative_path) else relative_path,
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    stream = reader.parquet(path)
    _require_columns(stream, files, relative_path)
    return stream


def _require_columns(df: DataFrame, files: SharedFiles, relative_path: str) -> None:
    """Raise if the files lack a declared column, which Spark would otherwise fill with nulls."""
    file_columns = _read_column_names(
        df.sparkSession, files.location(relative_path), files.modified_at(relative_path)
    )
    missing = [
        column for column in df.columns if file_columns and column not in file_columns
    ]
    if missing:
        raise MissingColumnError(
            f"{files.location(relative_path)} lacks the columns: {', '.join(missing)}"
        )


@lru_cache(maxsize=256)
def _read_column_names(
    spark: SparkSession, path: str, _modified_at: int
) -> frozenset[str]:
    """Return the lowercase column names in a table's files, or an empty set if it has no files.

    Schema inference runs a Spark job, so the result is cached until the table is modified.
    """
    try:
        return frozenset(column.lower() for column in spark.read.parquet(path).columns)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return frozenset()
