"""Queries that profile the hosts and endpoints in the access log."""

from pyspark.sql import DataFrame, SparkSession

from logwright.operators import directories, profiles
from logwright.queries import sql
from logwright.queries.inputs import read_access_requests


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's requests, distinct endpoints, active dates, 404s, bytes and top endpoint."""
    requests = read_access_requests(
        spark, data_dir, "host", "time", "endpoint", "status", "content_size"
    )
    return profiles.host_profiles(requests)


HOST_PROFILES_SQL = f"""
    SELECT host, count(*) AS requests, count(DISTINCT endpoint) AS endpoints,
        count(DISTINCT "time"::DATE) AS active_dates, count(*) FILTER (status = 404) AS not_found,
        coalesce(sum(content_size), 0)::DECIMAL(38, 0) AS total_bytes, min("time") AS first_time,
        max("time") AS last_time, first(endpoint ORDER BY uses DESC, endpoint) AS top_endpoint
    FROM (SELECT *, count(endpoint) OVER (PARTITION BY host, endpoint) AS uses FROM {sql.ACCESS_REQUESTS})
    WHERE host IS NOT NULL GROUP BY host"""


def endpoint_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each endpoint's traffic share, distinct hosts, non-200 responses and response sizes."""
    return profiles.endpoint_profiles(
        read_access_requests(
            spark, data_dir, "host", "endpoint", "status", "content_size"
        )
    )


ENDPOINT_PROFILES_SQL = f"""
    SELECT endpoint, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share, count(DISTINCT host) AS hosts,
        count(*) FILTER (status <> 200) AS not_ok, count(*) FILTER (status = 404) AS not_found,
        avg(coalesce(content_size, 0)) AS mean_size, max(coalesce(content_size, 0)) AS max_size
    FROM {sql.ACCESS_REQUESTS} WHERE endpoint IS NOT NULL GROUP BY endpoint"""


def broken_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints that returned 404 after their last 200 response."""
    return profiles.broken_endpoints(
        read_access_requests(spark, data_dir, "host", "time", "endpoint", "status")
    )


BROKEN_ENDPOINTS_SQL = f"""
    SELECT endpoint, last_ok, min("time") AS first_missing, count(*) AS not_found, count(DISTINCT host) AS hosts
    FROM (SELECT *, max("time") FILTER (status = 200) OVER (PARTITION BY endpoint) AS last_ok
          FROM {sql.ACCESS_REQUESTS})
    WHERE endpoint IS NOT NULL AND status = 404 AND "time" > last_ok GROUP BY endpoint, last_ok"""


def directory_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct hosts, 404s and bytes per site directory, including subdirectories."""
    return directories.directory_traffic(
        read_access_requests(
            spark, data_dir, "host", "endpoint", "status", "content_size"
        )
    )


DIRECTORY_TRAFFIC_SQL = f"""
    SELECT array_to_string(parts[1:level], '/') || '/' AS directory, (level - 1)::INT AS depth, count(*) AS requests,
        count(*) FILTER (level = len(parts) - 1) AS direct_requests, count(DISTINCT parts) AS paths,
        count(DISTINCT host) AS hosts, count(*) FILTER (status = 404) AS not_found,
        coalesce(sum(content_size), 0)::DECIMAL(38, 0) AS total_bytes
    FROM (SELECT *, unnest(range(1, len(parts))) AS level
          FROM (SELECT *, string_split(split_part(endpoint, '?', 1), '/') AS parts
                FROM {sql.ACCESS_REQUESTS} WHERE endpoint LIKE '/%'))
    GROUP BY 1, 2"""
