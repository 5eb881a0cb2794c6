"""Access log summary: the top endpoint and weekday pairs and the years with the fewest 404 responses."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from logwright.functions.log_fields import COMMON_LOG, LogFormat, is_valid_request
from logwright.operators import summary
from logwright.operators.parsing import parse_lines
from logwright.sources.literals import create_literal_df
from logwright.sources.parquet import save_table
from logwright.sources.text_files import read_lines

log = logging.getLogger(__name__)

_PARSED = "parsed"
_UNREADABLE = "unreadable"


class LogSummary(NamedTuple):
    """Both `reports` as one table, the input row count, and the count of rows with a time, endpoint and status."""

    reports: DataFrame
    raw_rows: int
    parsed_rows: int


def summarise_logs(
    spark: SparkSession, paths: str | Sequence[str], log_format: LogFormat = COMMON_LOG
) -> LogSummary:
    """Compute both reports and the row counts in a single pass over plain and gzip log files.

    Row counts come from the aggregation rather than from metrics, which would double-count on a stage retry.
    """
    requests = parse_lines(
        read_lines(spark, paths), summary.SUMMARY_FIELDS, log_format=log_format
    )
    parse_status = when(is_valid_request(), _PARSED).otherwise(_UNREADABLE)
    ranked = summary.rank_summary(
        summary.summary_counts(requests, parse_status)
    ).collect()

    row_counts = {
        row.report: row["count"]
        for row in ranked
        if row.report in (_PARSED, _UNREADABLE)
    }
    raw_rows = sum(row_counts.values())
    parsed_rows = row_counts.get(_PARSED, 0)
    log.info("Read %d raw rows and parsed %d of them", raw_rows, parsed_rows)
    reports = create_literal_df(
        spark,
        [row for row in ranked if row.report not in row_counts],
        summary.SUMMARY_SCHEMA,
    )
    return LogSummary(reports, raw_rows, parsed_rows)


def save_endpoint_weekday_report(lines: DataFrame, output_path: str) -> DataFrame:
    """Save the counts of all endpoint and weekday pairs in descending order and return the saved report."""
    counts = summary.endpoint_weekday_counts(parse_lines(lines, ["time", "endpoint"]))
    return save_table(summary.sort_pair_counts(counts), output_path)
