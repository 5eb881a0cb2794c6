"""A consumer that writes both summary reports for each micro-batch to `<output>/<report>/batch_id=N`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from logwright.functions.log_fields import COMMON_LOG, LogFormat
from logwright.operators import summary
from logwright.operators.counts import add_up
from logwright.operators.parsing import parse_lines
from logwright.sources.parquet import read_table_or_empty, overwrite_batch
from logwright.sources.scratch import cached
from logwright.sources.topics import Topic
from logwright.streaming.runner import DEFAULT_INTERVAL, receive_lines, run_stream


def count_batch(lines: DataFrame, log_format: LogFormat = COMMON_LOG) -> DataFrame:
    """Parse a batch of log lines and compute its `summary_counts`."""
    return summary.summary_counts(
        parse_lines(lines, summary.SUMMARY_FIELDS, log_format=log_format)
    )


def save_batch_reports(
    counts: DataFrame, output: str, batch_id: int, top_pairs: int | None = None
) -> None:
    """Save a batch's pair counts (all, or the `top_pairs`) and its ten years with the fewest 404s. Skip empty counts."""
    with cached(counts):
        if counts.isEmpty():
            return
        pair_counts = summary.extract_pair_counts(counts)
        pair_counts = (
            summary.sort_pair_counts(pair_counts)
            if top_pairs is None
            else summary.busiest_pairs(pair_counts, top_pairs)
        )
        year_counts = summary.fewest_not_found_years(
            summary.extract_year_counts(counts)
        )
        overwrite_batch(pair_counts, output, summary.ENDPOINT_WEEKDAY, batch_id)
        overwrite_batch(year_counts, output, summary.NOT_FOUND_YEARS, batch_id)


def report_writer(
    spark: SparkSession, topic: Topic, output: str, log_format: LogFormat = COMMON_LOG
) -> DataStreamWriter:
    """Build the consumer's stream writer without starting it."""

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        save_batch_reports(count_batch(lines, log_format), output, batch_id)

    return (
        receive_lines(spark, topic)
        .select("value")
        .writeStream.foreachBatch(process_batch)
    )


def consume_reports(
    spark: SparkSession,
    topic: Topic,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Run the consumer until it terminates and return `total_pair_counts`."""
    run_stream(
        spark, report_writer(spark, topic, output, log_format), output, interval, topic
    )
    return total_pair_counts(spark, output)


def total_pair_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return `weekday, endpoint, count`, summed across all saved batches."""
    return add_up(
        read_table_or_empty(
            spark, f"{output}/{summary.ENDPOINT_WEEKDAY}", summary.PAIR_SCHEMA
        )
    )
