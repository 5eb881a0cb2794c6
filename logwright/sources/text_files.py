"""Read lines from plain or gzip UTF-8 text files, stored in a file system or as rows of a table.

Lines end with LF, CRLF or CR. The final line terminator is optional, and a leading byte order mark is stripped.
"""

import io
import itertools
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    substring_index,
    url_decode,
)

from logwright.sources import filesystem
from logwright.sources.literals import create_literal_df
from logwright.sources.raw_files import (
    BLOCK_SCHEMA,
    GZIP_SUFFIX,
    is_auxiliary_file,
    opened,
    decode_text_blocks,
)
from logwright.sources.scratch import new_scratch_path, expose_library_to_workers

# Gzip files are not splittable. Above this size, it can be worth repartitioning the lines to parse them in parallel.
LARGE_FILE_BYTES = 8 << 20

# File names that Spark's batch readers skip or cannot open.
_UNREADABLE_NAME_GLOB = "{[._]*,*:*}"
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


@dataclass(frozen=True)
class _Input:
    """Input paths resolved to `patterns` for Spark's native readers, plus the file URIs `unreadable` by those readers."""

    spark: SparkSession
    patterns: list[str]
    unreadable: list[str]

    @classmethod
    def of(cls, spark: SparkSession, paths: str | Sequence[str]) -> "_Input":
        patterns, unreadable = [], []
        for path in [paths] if isinstance(paths, str) else paths:
            is_literal = filesystem.exists(spark, path)
            find_files = (
                filesystem.files_in if is_literal else filesystem.files_matching
            )
            matched_uris = find_files(spark, path, _UNREADABLE_NAME_GLOB)
            unreadable += [
                uri
                for uri in matched_uris
                if not is_auxiliary_file(_file_name_from_uri(uri))
            ]
            if not (is_literal and matched_uris and filesystem.is_file(spark, path)):
                patterns.append(
                    _GLOB_CHARACTER.sub(r"\\\g<0>", path) if is_literal else path
                )
        return cls(spark, patterns, unreadable)

    def load(self, file_format: str) -> DataFrame:
        df = self.spark.read.load(self.patterns, file_format)
        file_name = col("_metadata.file_name")
        return (
            df.where(~(file_name.startswith("_") | file_name.contains(":")))
            if self.unreadable
            else df
        )

    def unreadable_table(self) -> DataFrame:
        return create_literal_df(
            self.spark, [(uri,) for uri in self.unreadable], "uri string"
        )


def _file_name_from_uri(uri: str) -> str:
    return unquote(uri.rpartition("/")[2])


def _url_decode_name(name: Column) -> Column:
    """Decode a percent-encoded file name, preserving plus signs, which do not mean spaces in a URI path."""
    return url_decode(replace(name, lit("+"), lit("%2B"))).alias("file_name")


def _is_gzip_larger_than(size_bytes: int) -> Column:
    """Build a predicate for gzip files over `size_bytes`. It prunes whole files before they are read."""
    return col("_metadata.file_name").endswith(GZIP_SUFFIX) & (
        col("_metadata.file_size") > size_bytes
    )


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Return `file_name, value` for every line of the given files, folders or globs, including duplicates.

    An existing path is treated literally. Files of any name are read, except markers like `_SUCCESS`, checksums and
    temporary files. The lines of a large gzip file are shuffled only if it also exceeds one core's share of the input,
    since many large files already provide enough parallelism.
    """
    files = _Input.of(spark, paths)
    if not files.patterns:
        return read_listed_files(files.unreadable_table())
    lines = _read_natively(files, large_file_bytes)
    return (
        lines.union(read_listed_files(files.unreadable_table()))
        if files.unreadable
        else lines
    )


def _read_natively(files: _Input, large_file_bytes: int) -> DataFrame:
    lines = files.load("text")
    file_name = _url_decode_name(col("_metadata.file_name"))
    if lines.where(_is_gzip_larger_than(large_file_bytes)).isEmpty():
        return lines.select(file_name, "value")

    [total_bytes] = files.load("binaryFile").agg(F.sum("length")).first()
    bytes_per_core = total_bytes // files.spark.sparkContext.defaultParallelism
    is_oversized = _is_gzip_larger_than(max(large_file_bytes, bytes_per_core))
    rebalanced_lines = (
        lines.where(is_oversized).select(file_name, "value").hint("rebalance")
    )
    return (
        lines.where(~is_oversized)
        .select(file_name, "value")
        .unionByName(rebalanced_lines)
    )


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List `file_name, uri` for the files `read_lines` would read, without opening them. Empty files may be omitted."""
    files = _Input.of(spark, paths)
    uris = files.unreadable_table()
    if files.patterns:
        uris = uris.union(files.load("binaryFile").select("_metadata.file_path"))
    return uris.select(_url_decode_name(substring_index("uri", "/", -1)), "uri")


def read_listed_blocks(files: DataFrame) -> DataFrame:
    """Read the files in the `uri` column as `file_name, block`. Each file is read by a single task, in block order."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decode_text_blocks(
            opened(uri for batch in batches for uri in batch["uri"].to_pylist())
        )

    expose_library_to_workers(files.sparkSession)
    return files.select("uri").mapInArrow(decode, BLOCK_SCHEMA)


def read_listed_files(files: DataFrame) -> DataFrame:
    """Return `file_name, value` for every line of the files in the `uri` column. Intended for many small files."""
    return read_listed_blocks(files).select(
        "file_name", explode(split("block", "\n")).alias("value")
    )


def unpack_lines(files: DataFrame, spread: bool = False) -> DataFrame:
    """Decode `file_name, content` rows into one `file_name, value` row per line. An empty file yields one null line.

    With `spread`, the decoded text is rebalanced across tasks, which reduces skew if a few files hold most of it.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        return decode_text_blocks(
            (name.as_py(), io.BytesIO(content.as_py())) for name, content in rows
        )

    expose_library_to_workers(files.sparkSession)
    blocks = files.select("file_name", "content").mapInArrow(decode, BLOCK_SCHEMA)
    lines = explode_outer(split("block", "\n")).alias("value")
    return (blocks.hint("rebalance") if spread else blocks).select("file_name", lines)


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a unique `line_id` that increases within each input split. Save the result to keep IDs stable across jobs."""
    return lines.withColumn("line_id", monotonically_increasing_id())


def split_into_batches(lines: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split the `value` column from `read_lines` into up to `max_batches` DataFrames, in file name order.

    Each batch scans only its own files. Spark cannot read just part of a file, so a single input file is first split
    into several in the scratch folder.
    """
    if max_batches == 1:
        return [lines.select("value")]
    if len(lines.inputFiles()) <= 1:
        folder = new_scratch_path(lines.sparkSession, "instalments")
        lines.select("value").write.option(
            "maxRecordsPerFile", math.ceil(lines.count() / max_batches)
        ).parquet(folder)
        lines = (
            lines.sparkSession.read.schema("value string")
            .parquet(folder)
            .select("_metadata.file_name", "value")
        )
    names = sorted(set(map(_file_name_from_uri, lines.inputFiles())))
    files_per_batch = max(1, math.ceil(len(names) / max_batches))
    lower_bound_filters = [
        lit(True),
        *(col("file_name") >= name for name in names[files_per_batch::files_per_batch]),
        lit(False),
    ]
    return [
        lines.where(current_filter & ~next_filter).select("value")
        for current_filter, next_filter in itertools.pairwise(lower_bound_filters)
    ]
