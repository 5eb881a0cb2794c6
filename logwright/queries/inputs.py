"""Read and parse the log tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logwright.operators.parsing import parse_lines, parse_not_found
from logwright.sources.tables import read_table


def read_access_requests(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Return `line_id` and the given fields for every access log line."""
    return parse_lines(
        read_table(spark, data_dir, "access_log"), fields, keep=["line_id"]
    )


def read_access_not_found(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    """Return the given fields for every 404 response in the access log."""
    return parse_not_found(read_table(spark, data_dir, "access_log"), fields)


def read_server_requests(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Return `line_id` and the given fields for every server log line."""
    return parse_lines(
        read_table(spark, data_dir, "server_log"), fields, keep=["line_id"]
    )
