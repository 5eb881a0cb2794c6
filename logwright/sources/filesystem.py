"""File system operations that Spark's readers and writers lack, for any Hadoop file system URI."""

import time
from collections.abc import Collection, Iterable

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = _resolve(spark, uri)
    return filesystem.exists(path)


def is_file(spark: SparkSession, uri: str) -> bool:
    """Return whether the URI points to an existing file rather than a folder."""
    filesystem, path = _resolve(spark, uri)
    return filesystem.isFile(path)


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI of a path, including its file system scheme."""
    filesystem, path = _resolve(spark, uri)
    return filesystem.makeQualified(path).toUri().toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder is missing."""
    filesystem, path = _resolve(spark, folder)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def files_in(spark: SparkSession, uri: str, name_glob: str) -> list[str]:
    """List the URIs of files whose names match `name_glob`. `uri` may be a folder or a single file."""
    filesystem, path = _resolve(spark, uri)
    return _file_uris(
        filesystem.listStatus(
            path, spark._jvm.org.apache.hadoop.fs.GlobFilter(name_glob)
        )
    )


def files_matching(spark: SparkSession, pattern: str, name_glob: str) -> list[str]:
    """List file URIs like `files_in`, for every file and folder matching the glob `pattern`."""
    name_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(name_glob)
    resolved_globs = (_resolve(spark, glob) for glob in (pattern, f"{pattern}/*"))
    return [
        uri
        for filesystem, path in resolved_globs
        for uri in _file_uris(filesystem.globStatus(path, name_filter) or [])
    ]


def _file_uris(statuses) -> list[str]:
    return [
        status.getPath().toUri().toString() for status in statuses if status.isFile()
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _resolve(spark, folder)
    if not filesystem.exists(path):
        filesystem.mkdirs(path)


def touch(spark: SparkSession, uri: str) -> None:
    """Create an empty file if it does not exist."""
    filesystem, path = _resolve(spark, uri)
    filesystem.createNewFile(path)


class CreatedFolderTracker:
    """Tracks the folders created by this run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession, retention_seconds: float = 0):
        self._spark = spark
        self._retention_seconds = retention_seconds
        self._folders: set[str] = set()
        self._unwanted_since: dict[str, float] = {}

    def claim(self, folder: str) -> None:
        """Track a folder that is about to be written, unless it already exists."""
        if not exists(self._spark, folder):
            self._folders.add(folder)

    def adopt(self, folders: Iterable[str]) -> None:
        """Track folders that this run has just written."""
        self._folders.update(folders)

    def remove(self, keep: Collection[str] = ()) -> None:
        """Delete tracked folders that have been absent from `keep` for at least the retention period."""
        now = time.monotonic()
        stale_folders = self._folders.difference(keep)
        self._unwanted_since = {
            folder: self._unwanted_since.get(folder, now) for folder in stale_folders
        }
        for folder, stale_since in self._unwanted_since.items():
            if now - stale_since >= self._retention_seconds:
                filesystem, path = _resolve(self._spark, folder)
                filesystem.delete(path, True)
                self._folders.remove(folder)
