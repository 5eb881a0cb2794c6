"""Session and clickstream queries over the access log."""

from pyspark.sql import DataFrame, SparkSession

from logwright.operators import visits
from logwright.queries import sql
from logwright.queries.inputs import read_access_requests


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's requests with a 30-minute inactivity timeout."""
    return visits.host_sessions(
        read_access_requests(spark, data_dir, "host", "time", "endpoint", "status")
    )


HOST_SESSIONS_SQL = f"""
    SELECT host, min("time") AS start_time, max("time") AS end_time, count(*) AS requests,
        count(*) FILTER (status = 404) AS not_found, first(endpoint ORDER BY "time", line_id) AS entry_endpoint,
        last(endpoint ORDER BY "time", line_id) AS exit_endpoint
    FROM {sql.sessionized_requests(sql.ACCESS_REQUESTS)} GROUP BY host, visit"""


def host_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's peak request count over a 60-second sliding window to identify bots and scanners."""
    return visits.host_peak_rate(read_access_requests(spark, data_dir, "host", "time"))


HOST_PEAK_RATE_SQL = f"""
    SELECT host, max(rate) AS peak_requests, first("time" ORDER BY rate DESC, "time") AS peak_end, count(*) AS requests
    FROM (SELECT *, count(*) OVER (PARTITION BY host ORDER BY "time" RANGE INTERVAL 59 SECONDS PRECEDING) AS rate
          FROM {sql.ACCESS_REQUESTS} WHERE host IS NOT NULL AND "time" IS NOT NULL)
    GROUP BY host"""


def endpoint_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count endpoint-to-endpoint transitions and how many end in a 404, to trace broken links."""
    return visits.endpoint_transitions(
        read_access_requests(spark, data_dir, "host", "time", "endpoint", "status")
    )


ENDPOINT_TRANSITIONS_SQL = f"""
    SELECT from_endpoint, endpoint AS to_endpoint, count(*) AS count, count(*) FILTER (status = 404) AS not_found,
        count(*) / sum(count(*)) OVER (PARTITION BY from_endpoint) AS share
    FROM (SELECT *, lag(endpoint) OVER w AS from_endpoint, epoch("time") - lag(epoch("time")) OVER w AS pause
          FROM {sql.ACCESS_REQUESTS} WHERE host IS NOT NULL AND "time" IS NOT NULL AND endpoint IS NOT NULL
          WINDOW w AS (PARTITION BY host ORDER BY "time", line_id))
    WHERE pause <= 1800 GROUP BY from_endpoint, endpoint"""
