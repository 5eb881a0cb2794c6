"""Time series queries over the access log."""

from pyspark.sql import DataFrame, SparkSession

from logwright.operators import outages, trends
from logwright.queries import sql
from logwright.queries.inputs import read_access_requests

_DATED = f"""(
    SELECT *, "time"::DATE AS log_date, date_trunc('month', "time") AS month_start
    FROM {sql.ACCESS_REQUESTS} WHERE "time" IS NOT NULL)"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, distinct hosts, 404s and bytes per date, month, year and overall."""
    return trends.traffic_rollup(
        read_access_requests(spark, data_dir, "host", "time", "status", "content_size")
    )


TRAFFIC_ROLLUP_SQL = f"""
    SELECT level, if(width = 0, 'all', left(log_date::VARCHAR, width)) AS period, count(*) AS total_reqs,
        count(DISTINCT host) AS total_hosts, total_reqs / nullif(total_hosts, 0) AS avg_reqs,
        count(*) FILTER (status = 404) AS not_found, coalesce(sum(content_size), 0)::DECIMAL(38, 0) AS total_bytes
    FROM (SELECT *, unnest(['date', 'month', 'year', 'all']) AS level, unnest([10, 7, 4, 0]) AS width FROM {_DATED})
    GROUP BY 1, 2"""


def top_endpoints_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 endpoints by request count, with their counts for the previous month."""
    return trends.top_endpoints_per_month(
        read_access_requests(spark, data_dir, "time", "endpoint")
    )


TOP_ENDPOINTS_PER_MONTH_SQL = f"""
    WITH counts AS (SELECT month_start, endpoint, count(*) AS n FROM {_DATED} WHERE endpoint IS NOT NULL GROUP BY ALL)
    SELECT strftime(this.month_start, '%Y-%m') AS month, this.endpoint, this.n AS count,
        row_number() OVER (PARTITION BY this.month_start ORDER BY this.n DESC, this.endpoint)::INT AS rank,
        coalesce(previous.n, 0) AS previous_count
    FROM counts AS this LEFT JOIN counts AS previous
        ON previous.endpoint = this.endpoint AND previous.month_start + INTERVAL 1 MONTH = this.month_start
    QUALIFY rank <= 20"""


def new_and_returning_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning hosts per month."""
    return trends.new_and_returning_hosts(
        read_access_requests(spark, data_dir, "host", "time")
    )


NEW_AND_RETURNING_HOSTS_SQL = f"""
    SELECT strftime(month_start, '%Y-%m') AS month, count(*) AS hosts,
        count(*) FILTER (month_start = list_min(months)) AS new_hosts, hosts - new_hosts AS returning_hosts,
        count(*) FILTER (list_contains(months, month_start - INTERVAL 1 MONTH)) AS retained_hosts
    FROM (SELECT months, unnest(months) AS month_start
          FROM (SELECT list(DISTINCT month_start) AS months FROM {_DATED} WHERE host IS NOT NULL GROUP BY host))
    GROUP BY month_start"""


def not_found_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's 404 rate with the rate over the preceding seven days to reveal spikes."""
    return trends.not_found_trend(
        read_access_requests(spark, data_dir, "time", "status")
    )


NOT_FOUND_TREND_SQL = f"""
    SELECT *, not_found / requests AS share, sum(not_found) OVER prior / sum(requests) OVER prior AS prior_share
    FROM (SELECT log_date, count(*) AS requests, count(*) FILTER (status = 404) AS not_found
          FROM {_DATED} WHERE status IS NOT NULL GROUP BY log_date)
    WINDOW prior AS (ORDER BY log_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def server_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which most responses were 5xx errors, with counts of affected hosts and endpoints."""
    return outages.server_outages(
        read_access_requests(spark, data_dir, "host", "time", "endpoint", "status")
    )


SERVER_OUTAGES_SQL = f"""
    WITH lines AS (
        SELECT *, date_trunc('hour', "time") AS hour, status BETWEEN 500 AND 599 AS error
        FROM {sql.ACCESS_REQUESTS} WHERE "time" IS NOT NULL AND status IS NOT NULL
    ), hours AS (
        SELECT hour, failing, max(if(failing, NULL, hour)) OVER (ORDER BY hour) AS last_healthy
        FROM (SELECT hour, avg(error::INT) > 0.5 AS failing FROM lines GROUP BY hour)
    ), failing AS (
        SELECT *, count(*) OVER (PARTITION BY last_healthy, status) AS alike FROM lines JOIN hours USING (hour)
        WHERE failing)
    SELECT min("time") FILTER (error) AS start_time, max("time") FILTER (error) AS end_time,
        count(DISTINCT hour) AS hours, count(*) AS requests, count(*) FILTER (error) AS errors,
        count(DISTINCT host) FILTER (error) AS hosts, count(DISTINCT endpoint) FILTER (error) AS endpoints,
        first(status ORDER BY alike DESC, status) FILTER (error) AS top_status
    FROM failing GROUP BY last_healthy"""
