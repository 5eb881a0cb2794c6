"""Approximate aggregation queries that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from logwright.operators import sketches
from logwright.queries.inputs import read_access_requests
from logwright.sources.parquet import save_table
from logwright.sources.scratch import new_scratch_path
from logwright.sources.tables import read_stop_words, read_table


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 100 corpus words, with each count's error within 0.01% of the total word count."""
    return sketches.approx_top_words(
        read_table(spark, data_dir, "corpus_lines"), read_stop_words(spark, data_dir)
    )


def approx_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hosts per date, month, year and overall from persisted daily sketches."""
    daily_sketches = sketches.daily_host_sketches(
        read_access_requests(spark, data_dir, "host", "time")
    )
    return sketches.unique_host_estimates(
        save_table(daily_sketches, new_scratch_path(spark, "host-sketches"))
    )


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 response size per endpoint."""
    return sketches.approx_size_percentiles(
        read_access_requests(spark, data_dir, "endpoint", "content_size")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts and endpoints that account for at least 0.5% of requests."""
    return sketches.heavy_hitters(
        read_access_requests(spark, data_dir, "host", "endpoint")
    )
