"""Compact small log files into a gzip archive partitioned by month, skipping duplicate files."""

import hashlib
import logging
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from logwright.functions.calendar import month_label
from logwright.operators.lookup import Lookup
from logwright.operators.parsing import parse_lines
from logwright.sources.parquet import overwrite_table
from logwright.sources.raw_files import opened, decode_text_blocks
from logwright.sources.scratch import (
    materialize,
    expose_library_to_workers,
    temporary_scratch,
)
from logwright.sources.text_files import list_files, read_listed_files

log = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\ufeff"


class Archive(NamedTuple):
    """The archived `lines` as `month, value`, and the skipped duplicate files (`copies`) as `file_name, n_lines`."""

    lines: DataFrame
    copies: DataFrame


def archive_log_files(
    spark: SparkSession, input_path: str, output_path: str
) -> Archive:
    """Write log lines to `<output_path>/lines/month=yyyy-MM` by event time and record duplicate files in `copies`.

    Files with the same lines in the same order are duplicates, regardless of compression and line endings; only one
    is archived. Lines without a timestamp go to `month=unknown`. Rerunning overwrites both tables. The archive is read
    back for reconciliation, and the job fails unless the archived and duplicate line counts sum to the input count.
    """
    with temporary_scratch(spark):
        files = _with_fingerprints(list_files(spark, input_path))
        files = materialize(
            files.withColumn("id", monotonically_increasing_id()), "files"
        )
        canonical = Lookup(
            materialize(
                files.groupBy("digest").agg(F.min("id").alias("chosen")), "chosen"
            ),
            "digest",
        )
        files = canonical.attach(files)
        duplicates = overwrite_table(
            files.where("id != chosen").select("file_name", "n_lines"),
            output_path,
            "copies",
        )
        _write_by_month(files.where("id = chosen"), f"{output_path}/lines")
        n_input, n_skipped = (
            table.agg(zeroifnull(F.sum("n_lines"))).first()[0]
            for table in (files, duplicates)
        )

    lines = _read_by_month(spark, f"{output_path}/lines")
    n_archived = lines.count()
    if n_archived + n_skipped != n_input:
        raise RuntimeError(
            f"{n_input} lines were shipped, but {n_archived} are archived and {n_skipped} left out"
        )
    log.info("Archived %d lines and left out %d in copies", n_archived, n_skipped)
    return Archive(lines, duplicates)


def _with_fingerprints(files: DataFrame) -> DataFrame:
    """Add each file's `digest` (a hash of its lines only), `n_lines`, and `has_marks` (its text contains a BOM)."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [file | _fingerprint_file(file["uri"]) for file in batch.to_pylist()]
            )

    expose_library_to_workers(files.sparkSession)
    return files.mapInArrow(
        fingerprint_batches,
        "file_name string, uri string, digest string, n_lines bigint, has_marks boolean",
    )


def _fingerprint_file(uri: str) -> dict:
    digest = hashlib.sha256()
    n_lines = 0
    has_bom = False
    for batch in decode_text_blocks(opened([uri])):
        for block in batch["block"].drop_null().to_pylist():
            digest.update(f"{block}\n".encode())
            n_lines += block.count("\n") + 1
            has_bom |= _BYTE_ORDER_MARK in block
    return {"digest": digest.hexdigest(), "n_lines": n_lines, "has_marks": has_bom}


def _write_by_month(files: DataFrame, path: str) -> None:
    """Write lines by month. Readers strip a file's leading BOM, so BOM-prefixed lines each get two and a new file."""

    def build_writer(lines: DataFrame) -> DataFrameWriter:
        parsed = parse_lines(lines, ["time"], keep=["value"])
        by_month = parsed.select(
            coalesce(month_label("time"), lit("unknown")).alias("month"), "value"
        )
        return by_month.hint("rebalance", "month").write.partitionBy("month")

    starts_with_bom = col("value").startswith(_BYTE_ORDER_MARK)
    build_writer(read_listed_files(files).where(~starts_with_bom)).mode(
        "overwrite"
    ).text(path, "gzip")
    bom_lines = read_listed_files(files.where("has_marks")).where(starts_with_bom)
    escaped_lines = bom_lines.withColumn(
        "value", concat(lit(_BYTE_ORDER_MARK), "value")
    )
    build_writer(escaped_lines).mode("append").option("maxRecordsPerFile", 1).text(
        path, "gzip"
    )


def _read_by_month(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.schema("value string").text(path)
    month = col("month") if "month" in lines.columns else lit(None)
    return lines.select(month.cast("string").alias("month"), "value")
