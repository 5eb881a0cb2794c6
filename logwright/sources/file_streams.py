"""Streaming file sources. Each file is read once, so it must be complete when it is moved into the input folder."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, split
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from logwright.sources import filesystem, raw_files
from logwright.sources.scratch import expose_library_to_workers

# By default Spark ignores files a week older than the newest it has seen, which would drop late-arriving files.
_UNLIMITED_FILE_AGE = "3650000d"

_SPECIAL_NAME_FILES_PER_TASK = 16


class _SpecialNameStreamReader(DataSourceStreamReader):
    """Reader for files with special names. Offsets list these files; a batch is the difference between two offsets."""

    def __init__(self, folder: str):
        self._folder = folder

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": raw_files.list_special_name_files(self._folder)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        new_files = sorted(set(end["files"]) - set(start["files"]))
        return [
            InputPartition(new_files[i : i + _SPECIAL_NAME_FILES_PER_TASK])
            for i in range(0, len(new_files), _SPECIAL_NAME_FILES_PER_TASK)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return raw_files.decode_text_blocks(raw_files.opened(partition.value))


class _SpecialNameDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "logwright_odd_files"

    def streamReader(self, schema: StructType) -> _SpecialNameStreamReader:
        return _SpecialNameStreamReader(self.options["folder"])


def read_lines_stream(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of plain and gzip text files of any name as `value`, ignoring marker and checksum files.

    Spark's file source handles standard names. It would skip some special names, and one glob character in a batch
    makes it read the batch's other files twice, so special names use a custom data source. `max_files_per_batch`
    applies to standard names only. Both sources track the name of every file they have seen.
    """
    expose_library_to_workers(spark)
    spark.dataSource.register(_SpecialNameDataSource)
    standard_lines = _build_stream_reader(spark, max_files_per_batch).text(
        folder, pathGlobFilter=raw_files.STANDARD_NAME_GLOB
    )
    special_reader = spark.readStream.format(_SpecialNameDataSource.name()).schema(
        raw_files.BLOCK_SCHEMA
    )
    special_blocks = special_reader.load(folder=filesystem.qualify_uri(spark, folder))
    return standard_lines.union(special_blocks.select(explode(split("block", "\n"))))


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a folder of Parquet files, or a single Parquet file, as a stream."""
    if filesystem.is_file(spark, path):
        # The file source accepts a single file only as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        _build_stream_reader(spark, max_files_per_batch)
        .options(**(options or {}))
        .schema(schema)
        .parquet(path)
    )


def _build_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )
