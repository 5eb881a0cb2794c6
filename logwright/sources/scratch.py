"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from logwright.sources.filesystem import CreatedFolderTracker
from logwright.sources.parquet import save_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[CreatedFolderTracker | None] = ContextVar(
    "scratch_scope", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def expose_library_to_workers(spark: SparkSession) -> None:
    """Make this library importable by Python workers in local mode. On a cluster, use `--py-files`."""
    if is_local_mode(spark):
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[2])
        )


def _get_scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_dir().name


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback folder for local sessions with none configured. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="logwright-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under `logwright/<application id>` in the shared folder.

    Results are read lazily from these paths, so they are retained until an enclosing `temporary_scratch` block exits.
    """
    root = _get_scratch_root(spark).rstrip("/")
    folder = f"{root}/logwright/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"
    if tracker := _scope.get():
        tracker.claim(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Results must be used or saved inside it."""
    tracker = CreatedFolderTracker(spark)
    token = _scope.set(tracker)
    try:
        yield
    finally:
        _scope.reset(token)
        tracker.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back for reuse. Unlike a cache, it survives executor loss."""
    return save_table(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the actions inside the block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
