"""Helpers for applying vectorised functions to a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logwright.llm.arrays import slice_by_budget
from logwright.sources.scratch import expose_library_to_workers

CHUNK_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 1 << 20

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about 1 MB, unless the session already configures a limit. Rows are never split.

    By default a batch holds 10,000 rows or 64 MB, which for documents is a task's entire input. The JVM makes several
    off-heap copies of it, and both the JVM and the Python worker retain much of that memory afterwards.
    Spark reads the setting at execution time, so it must stay set until a lazy result has been computed.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `use_small_batches` only to actions run inside the `with` block."""
    was_configured = spark.conf.get(_BATCH_BYTES_SETTING, None) is not None
    use_small_batches(spark)
    try:
        yield
    finally:
        if not was_configured:
            spark.conf.unset(_BATCH_BYTES_SETTING)


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(column, lit("")).alias(column)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def chunks_of(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a string or binary column into slices of at most `chunk_bytes`. An oversized value gets its own slice."""
    return slice_by_budget(
        pc.binary_length(column).fill_null(0).to_numpy(), chunk_bytes
    )


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain lists of columns in `schema` order.

    Spark allows invalid UTF-8 in strings and Arrow does not, so invalid bytes are converted to replacement characters.
    """
    expose_library_to_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    sanitized_columns = {
        name: make_valid_utf8(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(sanitized_columns).mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to all rows, in chunks holding about `chunk_bytes` of `size_column` data."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in chunks_of(batch[size_column], chunk_bytes):
                yield func(batch[row_slice])

    return map_arrow_partitions(df, process_partition, schema)
