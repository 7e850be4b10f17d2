"""Plain Parquet storage for results and intermediate data. Results are never deleted.

A table is replaced by writing a new version to ``<folder>/<name>/<number>``. The current version is
the highest one with Spark's ``_SUCCESS`` marker. An interrupted job therefore leaves the table
unchanged, and readers of an older version are unaffected.
"""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.sources.folders import ScratchFolder, SharedFiles, subfolder

# Some clusters disable the _SUCCESS marker by default.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = threading.Lock()
_CATALOG_LOCK = threading.Lock()
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def get_current_version_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the latest complete version of table ``name`` in ``folder``."""
    files = SharedFiles(spark, folder)
    for version in sorted(files.numbered(name), reverse=True):
        if files.exists(f"{name}/{version}/_SUCCESS"):
            return subfolder(folder, name, str(version))
    raise FileNotFoundError(f"{subfolder(folder, name)} has no complete edition")


def read_stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of table ``name`` in ``folder``."""
    return spark.read.parquet(get_current_version_path(spark, folder, name))


def replace_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new version of table ``name`` in ``folder`` and read it back."""
    return _write_and_read_back(
        rows,
        _get_next_version_path(rows.sparkSession, folder, name),
        partition_by=partition_by,
    )


def append_to_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Append ``rows``, matched by column name, to a stored table and return the whole table."""
    path = get_current_version_path(rows.sparkSession, folder, name)
    return _write_and_read_back(
        rows.to(rows.sparkSession.read.parquet(path).schema), path, mode="append"
    )


def recreate_catalog_table(
    rows: DataFrame, table: str, schema: str, folder: str, name: str
) -> DataFrame:
    """Drop ``table`` from the catalog, recreate it at a new version of ``name`` and load ``rows``.

    Raises ``ValueError`` for a managed table, since dropping it would delete its data files.
    """
    spark = rows.sparkSession
    catalog = rows.sparkSession.catalog
    with _CATALOG_LOCK:
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType == "MANAGED"
        ):
            raise ValueError(
                f"{table} is a managed table; drop it yourself or choose another name"
            )
        location = _get_next_version_path(spark, folder, name)
        table_schema = StructType.fromDDL(schema)
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table})
        catalog.createTable(
            table, location, "parquet", table_schema, **_SUCCESS_MARKER_OPTIONS
        )
        rows.to(table_schema).write.insertInto(table)
        return spark.table(table)


def materialize(rows: DataFrame, instead_of: Sequence[DataFrame] = ()) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame that scans the written files.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics
    for broadcast decisions. The files are kept until released or until the application exits. The
    materialized DataFrames in ``instead_of`` are released as soon as the write completes.
    """
    folder = ScratchFolder(rows.sparkSession, "step")
    with _shuffle_cleanup_enabled(rows.sparkSession):
        materialized_df = _write_and_read_back(rows, folder.path)
    folder.remove_at_exit()
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    release(*instead_of)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            folder.remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when a write finishes, instead of waiting for garbage collection.

    A value set explicitly on the session is not overridden.
    """
    with _SHUFFLE_CLEANUP_LOCK:
        was_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        if was_unset:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _get_next_version_path(spark: SparkSession, folder: str, name: str) -> str:
    files = SharedFiles(spark, folder)
    return files.location(f"{name}/{max(files.numbered(name), default=0) + 1}")


def _write_and_read_back(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    rows.write.mode(mode).options(**_SUCCESS_MARKER_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
