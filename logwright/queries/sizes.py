"""Queries that compute response size statistics from the access log."""

from pyspark.sql import DataFrame, SparkSession

from logwright.operators import sizes
from logwright.queries import sql
from logwright.queries.inputs import read_access_requests

_SIZES = (
    f"(SELECT status, coalesce(content_size, 0) AS size FROM {sql.ACCESS_REQUESTS})"
)


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, min, max, mean and standard deviation of response sizes as a single row."""
    return sizes.content_size_stats(
        read_access_requests(spark, data_dir, "content_size")
    )


CONTENT_SIZE_STATS_SQL = f"""
    SELECT min(size) AS min_content_size, max(size) AS max_content_size, avg(size) AS mean_content_size,
        stddev_samp(size) AS std_content_size, count(*) AS count_content_size
    FROM {_SIZES}"""


def describe_content_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same statistics as `content_size_stats`, with one row per statistic."""
    return sizes.describe_content_size(
        read_access_requests(spark, data_dir, "content_size")
    )


DESCRIBE_CONTENT_SIZE_SQL = f"""
    SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS statistic,
        unnest([count(*), avg(size), stddev_samp(size), min(size), max(size)]::DOUBLE[]) AS value
    FROM {_SIZES}"""


def content_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 response size per status code."""
    return sizes.content_size_percentiles(
        read_access_requests(spark, data_dir, "status", "content_size")
    )


CONTENT_SIZE_PERCENTILES_SQL = f"""
    SELECT status, n AS count, sorted[(50 * n + 99) // 100] AS p50, sorted[(90 * n + 99) // 100] AS p90,
        sorted[(99 * n + 99) // 100] AS p99
    FROM (SELECT status, count(*) AS n, list(size ORDER BY size) AS sorted
          FROM {_SIZES} WHERE status IS NOT NULL GROUP BY status)"""
