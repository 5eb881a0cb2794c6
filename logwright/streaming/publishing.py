"""Publish a log to a topic, optionally running a consumer as well."""

import logging
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logwright.functions.log_fields import COMMON_LOG, LogFormat
from logwright.operators import summary
from logwright.operators.counts import add_up
from logwright.operators.messages import END_MARKER, encode_lines
from logwright.sources.literals import create_literal_df
from logwright.sources.parquet import overwrite_table
from logwright.sources.running_table import IncrementalTable
from logwright.sources.text_files import split_into_batches, read_lines
from logwright.sources.topics import Topic
from logwright.streaming.batch_reports import (
    count_batch,
    report_writer,
    total_pair_counts,
)
from logwright.streaming.runner import (
    AVAILABLE_NOW,
    run_available_now,
    receive_lines,
    run_batches,
    started,
)

log = logging.getLogger(__name__)


class ConcurrentRunResult(NamedTuple):
    """The (endpoint, weekday) counts for a whole log and the elapsed time to publish and consume it."""

    pair_counts: DataFrame
    seconds: float


def publish_log(
    spark: SparkSession, paths: str | Sequence[str], topic: Topic, instalments: int = 1
) -> None:
    """Publish every line of the log files from the executors, then send the end marker.

    Messages in a directory-backed topic become visible only when their job commits. The files are published in filename
    order across `instalments` jobs, so a consumer can start after the first job. A single file is split across jobs.
    """
    for lines in split_into_batches(read_lines(spark, paths), instalments):
        topic.send(encode_lines(lines))
    topic.send(encode_lines(create_literal_df(spark, [(END_MARKER,)], "value string")))


def publish_then_consume(
    spark: SparkSession,
    paths: str | Sequence[str],
    topic: Topic,
    output: str,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Publish a whole log, then consume it in a single batch unless the topic limits the batch size.

    Writes all (endpoint, weekday) counts and the yearly 404 report to separate directories. Returns the top pair and
    the ten years with the fewest 404s in one DataFrame.
    """
    publish_log(spark, paths, topic)
    totals_table = IncrementalTable(
        spark, f"{output}/_counts", summary.COUNTS_SCHEMA, combine=add_up
    )

    def append_batch_counts(lines: DataFrame, batch_id: int) -> None:
        totals_table.append(batch_id, count_batch(lines, log_format))

    run_batches(receive_lines(spark, topic), append_batch_counts, output, AVAILABLE_NOW)
    counts = totals_table.read()
    overwrite_table(
        summary.sort_pair_counts(summary.extract_pair_counts(counts)),
        output,
        summary.ENDPOINT_WEEKDAY,
    )
    overwrite_table(
        summary.fewest_not_found_years(summary.extract_year_counts(counts)),
        output,
        summary.NOT_FOUND_YEARS,
    )
    return summary.rank_summary(counts, pairs=1)


def publish_while_consuming(
    spark: SparkSession,
    paths: str | Sequence[str],
    topic: Topic,
    output: str,
    interval: str = "0 seconds",
    instalments: int = 8,
    log_format: LogFormat = COMMON_LOG,
) -> ConcurrentRunResult:
    """Publish a log while a concurrent consumer writes both summary reports for each micro-batch."""
    start_time = time.monotonic()
    writer = report_writer(spark, topic, output, log_format)
    with started(spark, writer, output, interval):
        publish_log(spark, paths, topic, instalments)
    run_available_now(spark, writer, output)
    elapsed_seconds = time.monotonic() - start_time
    log.info("Published and consumed the log in %.1f seconds", elapsed_seconds)
    return ConcurrentRunResult(total_pair_counts(spark, output), elapsed_seconds)
