"""Path and file system utilities for the cluster's shared storage."""

import tempfile
import threading
import uuid
from contextlib import closing
from functools import cache

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAKING_FOLDER = threading.Lock()


def subfolder(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate data.

    The setting is optional only in local mode, which falls back to a temporary folder that lasts
    for the lifetime of the process.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    with _MAKING_FOLDER:
        return _get_process_temp_dir().name


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="ordermill-", ignore_cleanup_errors=True)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return subfolder(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the job's output folder: ``chosen`` if provided, otherwise a new work folder."""
    return str(chosen) if chosen else new_work_folder(spark, "output")


class SharedFiles:
    """List, read and write small files under a folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, folder: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = lambda name: hadoop_path(subfolder(folder, name))
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def location(self, name: str) -> str:
        """Return the fully qualified URI of a file or folder."""
        return self._system.makeQualified(self._path(name)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._system.isFile(self._path(name))

    def modified_at(self, name: str) -> int:
        """Return the modification time of a file or folder, in epoch milliseconds."""
        return self._system.getFileStatus(self._path(name)).getModificationTime()

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def numbered(self, folder: str) -> list[int]:
        """Return the numeric entry names in a subfolder as integers."""
        return [int(name) for name in self.names(folder) if name.isdecimal()]

    def read(self, name: str) -> bytes:
        """Read a file as bytes."""
        with closing(self._system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        final_path = self._path(name)
        with closing(self._system.create(temp_path)) as stream:
            stream.write(content)
        if self.exists(name) or not self._system.rename(temp_path, final_path):
            raise FileExistsError(f"another writer has created {self.location(name)}")

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        return self.read(name).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file atomically."""
        self.publish(name, text.encode())


class ScratchFolder(SharedFiles):
    """A new folder at ``path`` for intermediate data. The library deletes only scratch folders."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = new_work_folder(spark, label)
        super().__init__(spark, self.path)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. It must already exist."""
        self._system.deleteOnExit(self._path(""))

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.cancelDeleteOnExit(self._path(""))
        self._system.delete(self._path(""), True)
