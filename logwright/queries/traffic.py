"""Queries that count and rank the access log's requests by status, host, endpoint, day and hour."""

from pyspark.sql import DataFrame, SparkSession

from logwright.operators import traffic
from logwright.operators.parsing import parse_not_ok
from logwright.queries import sql
from logwright.queries.inputs import read_access_not_found, read_access_requests
from logwright.sources.tables import read_table


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status code, with the natural log and rank of each count."""
    return traffic.status_counts(read_access_requests(spark, data_dir, "status"))


STATUS_COUNTS_SQL = f"""
    SELECT status, count(*) AS count, ln(count(*)) AS log_count,
        row_number() OVER (ORDER BY count(*) DESC, status NULLS FIRST)::INT AS rank
    FROM {sql.ACCESS_REQUESTS} GROUP BY status"""


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct status codes and total 404 responses."""
    return traffic.status_totals(read_access_requests(spark, data_dir, "status"))


STATUS_TOTALS_SQL = f"""
    SELECT count(DISTINCT coalesce(status, -1)) AS distinct_statuses, count(*) FILTER (status = 404) AS not_found
    FROM {sql.ACCESS_REQUESTS}"""


def unique_host_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct hosts."""
    return traffic.unique_host_count(read_access_requests(spark, data_dir, "host"))


UNIQUE_HOST_COUNT_SQL = (
    f"SELECT count(DISTINCT host) AS unique_hosts FROM {sql.ACCESS_REQUESTS}"
)


def host_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (host, day of month) pairs."""
    return traffic.host_day_pairs(read_access_requests(spark, data_dir, "host", "time"))


HOST_DAY_PAIRS_SQL = f"""
    SELECT DISTINCT host, day("time")::INT AS day
    FROM {sql.ACCESS_REQUESTS} WHERE host IS NOT NULL AND "time" IS NOT NULL"""


def daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hosts per day of month."""
    return traffic.daily_unique_hosts(
        read_access_requests(spark, data_dir, "host", "time")
    )


DAILY_UNIQUE_HOSTS_SQL = (
    f"SELECT day, count(*) AS count FROM ({HOST_DAY_PAIRS_SQL}) GROUP BY day"
)


def daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day of month."""
    return traffic.daily_requests(read_access_requests(spark, data_dir, "time"))


DAILY_REQUESTS_SQL = f"""
    SELECT day("time")::INT AS day, count(*) AS count FROM {sql.ACCESS_REQUESTS} WHERE "time" IS NOT NULL GROUP BY 1"""


def daily_requests_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total requests, distinct hosts and average requests per host for each day of month."""
    return traffic.daily_requests_per_host(
        read_access_requests(spark, data_dir, "host", "time")
    )


DAILY_REQUESTS_PER_HOST_SQL = f"""
    SELECT day, requests.count AS total_reqs, hosts.count AS total_hosts, requests.count / hosts.count AS avg_reqs
    FROM ({DAILY_REQUESTS_SQL}) AS requests JOIN ({DAILY_UNIQUE_HOSTS_SQL}) AS hosts USING (day)"""


def not_found_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404 responses per hour of day."""
    return traffic.not_found_by_hour(read_access_not_found(spark, data_dir, "time"))


NOT_FOUND_BY_HOUR_SQL = f"""
    SELECT hour("time")::INT AS hour, count(*) AS count
    FROM {sql.ACCESS_REQUESTS} WHERE status = 404 AND "time" IS NOT NULL GROUP BY 1"""


def weekday_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count and non-200 response rate per weekday and hour."""
    return traffic.weekday_hour_traffic(
        read_access_requests(spark, data_dir, "time", "status")
    )


WEEKDAY_HOUR_TRAFFIC_SQL = f"""
    SELECT dayname(slot) AS weekday, hour(slot)::INT AS hour, count("time") AS requests,
        count(*) FILTER (status <> 200) AS not_ok, not_ok / nullif(requests, 0) AS not_ok_share
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS slots(slot)
    LEFT JOIN {sql.ACCESS_REQUESTS} ON dayname("time") = dayname(slot) AND hour("time") = hour(slot)
    GROUP BY slot"""


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hosts by request count."""
    return traffic.top_hosts(read_access_requests(spark, data_dir, "host"))


TOP_HOSTS_SQL = sql.top_n(sql.ACCESS_REQUESTS, "host", 10)


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 endpoints by request count."""
    return traffic.top_endpoints(read_access_requests(spark, data_dir, "endpoint"))


TOP_ENDPOINTS_SQL = sql.top_n(sql.ACCESS_REQUESTS, "endpoint", 20)


def top_error_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 endpoints by non-200 response count."""
    return traffic.top_error_endpoints(
        parse_not_ok(read_table(spark, data_dir, "access_log"), ["endpoint"])
    )


TOP_ERROR_ENDPOINTS_SQL = sql.top_n(
    sql.ACCESS_REQUESTS, "endpoint", 10, "status <> 200"
)


def top_not_found_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 endpoints by 404 response count."""
    return traffic.top_not_found_endpoints(
        read_access_not_found(spark, data_dir, "endpoint")
    )


TOP_NOT_FOUND_ENDPOINTS_SQL = sql.top_n(
    sql.ACCESS_REQUESTS, "endpoint", 20, "status = 404"
)


def top_not_found_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hosts by 404 response count."""
    return traffic.top_not_found_hosts(read_access_not_found(spark, data_dir, "host"))


TOP_NOT_FOUND_HOSTS_SQL = sql.top_n(sql.ACCESS_REQUESTS, "host", 20, "status = 404")
