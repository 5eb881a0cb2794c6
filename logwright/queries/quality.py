"""Data quality queries for logs, shipped log files and topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logwright.operators import quality
from logwright.operators.deliveries import delivery_audit
from logwright.operators.parsing import LINE_FIELDS
from logwright.plans.log_analysis import save_malformed_lines
from logwright.queries import sql
from logwright.queries.inputs import read_access_requests
from logwright.sources.scratch import new_scratch_path
from logwright.sources.tables import read_table
from logwright.sources.text_files import unpack_lines


def log_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the access log's rows, columns and all-null rows before and after parsing."""
    return quality.log_table_shape(read_table(spark, data_dir, "access_log"))


LOG_TABLE_SHAPE_SQL = f"""
    SELECT 'raw' AS stage, count(*) AS n_rows, 1 AS n_columns, count(*) - count(value) AS null_rows FROM access_log
    UNION ALL
    SELECT 'parsed', count(*), 7, count(*) FILTER ({" AND ".join(f'"{name}" IS NULL' for name in LINE_FIELDS)})
    FROM {sql.ACCESS_REQUESTS}"""


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed access log lines with the names of their missing fields, and log the line count."""
    return save_malformed_lines(
        read_table(spark, data_dir, "access_log"), new_scratch_path(spark, "malformed")
    ).lines


MALFORMED_LINES_SQL = f"""
    SELECT line_id, value,
        concat_ws(',', {", ".join(f'if("{name}" IS NULL, {name!r}, NULL)' for name in LINE_FIELDS)}) AS missing
    FROM {sql.ACCESS_REQUESTS} WHERE missing <> ''"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per field, before and after filling null response sizes with 0."""
    return quality.null_profile(read_access_requests(spark, data_dir, *LINE_FIELDS))


NULL_PROFILE_SQL = f"""
    SELECT field, nulls_before, if(field = 'content_size', 0, nulls_before) AS nulls_after
    FROM (SELECT {", ".join(f'count(*) - count("{name}") AS "{name}"' for name in LINE_FIELDS)}
          FROM {sql.ACCESS_REQUESTS})
    UNPIVOT (nulls_before FOR field IN (COLUMNS(*)))"""


def parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched lines per regex pattern in the access and server logs."""
    access_coverage, server_coverage = (
        quality.parse_coverage(read_table(spark, data_dir, source)).select(
            lit(source).alias("source"), "*"
        )
        for source in ("access_log", "server_log")
    )
    return access_coverage.unionByName(server_coverage)


PARSE_COVERAGE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{name}' AS pattern,
        count(*) FILTER (regexp_matches(value, '{pattern}')) AS matched, count(*) - matched AS unmatched
    FROM {source}"""
    for source in ("access_log", "server_log")
    for name, pattern in sql.PATTERNS.items()
)


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, invalid line count and time range of each shipped log file."""
    return quality.file_quality(unpack_lines(read_table(spark, data_dir, "log_files")))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate access log lines, within or across files."""
    return quality.repeated_lines(read_table(spark, data_dir, "access_log"))


REPEATED_LINES_SQL = """
    SELECT min(line_id) AS first_line_id, value, count(*) AS copies, count(DISTINCT file_name) AS n_files
    FROM access_log WHERE value <> '' GROUP BY value HAVING copies > 1"""


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, offset gaps and messages out of event-time order per topic partition."""
    return delivery_audit(read_table(spark, data_dir, "log_messages"))


TOPIC_DELIVERY_AUDIT_SQL = f"""
    SELECT partition_id, count(*) AS messages, sum(copies - 1)::BIGINT AS redeliveries,
        count(*) FILTER (step > 1) AS gaps, count(*) FILTER (delay > 0) AS late_messages,
        greatest(max(delay), 0)::BIGINT AS max_lag_seconds
    FROM (
        SELECT *, msg_offset::HUGEINT - lag(msg_offset) OVER w AS step,
            max(epoch("time")) OVER w - epoch("time") AS delay
        FROM (SELECT partition_id, msg_offset, "time", count(*) AS copies FROM {sql.MESSAGES} GROUP BY ALL)
        WINDOW w AS (PARTITION BY partition_id ORDER BY msg_offset))
    GROUP BY partition_id"""
