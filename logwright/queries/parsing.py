"""Queries that parse raw log lines into request records."""

from pyspark.sql import DataFrame, SparkSession

from logwright.functions.log_fields import EXTENDED_LOG, is_not_found
from logwright.operators import parsing
from logwright.plans import request_table
from logwright.queries import sql
from logwright.queries.inputs import read_access_requests
from logwright.sources.scratch import new_scratch_path
from logwright.sources.tables import read_table


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each access log line into seven fields, using null for any that cannot be parsed."""
    return read_access_requests(spark, data_dir, *parsing.LINE_FIELDS)


PARSE_ACCESS_LOG_SQL = f"""
    SELECT line_id, host, "timestamp", method, endpoint, protocol, status, content_size FROM {sql.ACCESS_REQUESTS}"""


def parse_extended_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the server log, allowing hostnames without dots and extra fields after the response size."""
    return parsing.parse_lines(
        read_table(spark, data_dir, "server_log"),
        keep=["line_id"],
        log_format=EXTENDED_LOG,
    )


_EXTENDED_PATTERNS = {
    "host": r"^([^\s\v]+)[\s\v]",
    "timestamp": r"\[(\d\d/[A-Za-z]{3}/\d{4}(?::\d\d){3}) [+-]\d{4}\]",
    "request": r'"([^\s\v"]+) +([^\s\v"]+)(?: +([^\s\v"]+))? *"',
    "status": r'" (\d{3})(?: |$)',
    "content_size": r'" \d{3} (\d+)(?: |$)',
}
PARSE_EXTENDED_LOG_SQL = f"""
    SELECT line_id, host, method, endpoint, protocol, status, content_size, "time"
    FROM {sql.parsed("server_log", _EXTENDED_PATTERNS)}"""


def request_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's wall-clock time with its year, day of month, hour and weekday."""
    return parsing.with_calendar(read_access_requests(spark, data_dir, "time"))


REQUEST_CALENDAR_SQL = f"""
    SELECT line_id, "time", year("time")::INT AS year, day("time")::INT AS day, hour("time")::INT AS hour,
        dayofweek("time")::INT + 1 AS weekday_number, dayname("time") AS weekday
    FROM {sql.ACCESS_REQUESTS}"""


def load_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid access log requests to a table partitioned by year and read it back."""
    lines = read_table(spark, data_dir, "access_log")
    return request_table.load_request_table(
        lines, new_scratch_path(spark, "request-table")
    ).requests.drop("year")


LOAD_REQUEST_TABLE_SQL = f"""
    SELECT line_id, host, method, endpoint, protocol, status, coalesce(content_size, 0) AS content_size, "time"
    FROM {sql.ACCESS_REQUESTS} WHERE "time" IS NOT NULL AND endpoint IS NOT NULL AND status IS NOT NULL"""


def not_ok_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a non-200 status, flagging 404s in `not_found`."""
    lines = read_table(spark, data_dir, "access_log")
    requests = parsing.parse_not_ok(
        lines, ["host", "time", "endpoint"], keep=["line_id"]
    )
    return requests.withColumn("not_found", is_not_found())


NOT_OK_REQUESTS_SQL = f"""
    SELECT line_id, host, "time", endpoint, status, status = 404 AS not_found
    FROM {sql.ACCESS_REQUESTS} WHERE status <> 200"""


def first_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 access log lines with their parsed fields."""
    return parsing.first_lines(read_table(spark, data_dir, "access_log"))


FIRST_LOG_LINES_SQL = f"""
    SELECT line_id, value, host, method, endpoint, protocol, status, content_size, "time"
    FROM {sql.ACCESS_REQUESTS} ORDER BY line_id LIMIT 15"""
