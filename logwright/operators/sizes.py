"""Exact response size statistics. Null sizes are treated as 0 throughout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, zeroifnull

from logwright.operators.parsing import fill_content_size, drop_missing_fields
from logwright.operators.percentiles import exact_percentiles

PERCENTS = (50, 90, 99)


def total_bytes() -> Column:
    """Sum `content_size` as decimal(38,0), since a few corrupt values can overflow a bigint."""
    return zeroifnull(F.sum(col("content_size").cast("decimal(28,0)")))


def content_size_stats(requests: DataFrame) -> DataFrame:
    """Return one row with the min, max, mean and sample standard deviation of size, and the request count."""
    return fill_content_size(requests).agg(
        F.min("content_size").alias("min_content_size"),
        F.max("content_size").alias("max_content_size"),
        avg("content_size").alias("mean_content_size"),
        stddev_samp("content_size").alias("std_content_size"),
        count("*").alias("count_content_size"),
    )


def describe_content_size(requests: DataFrame) -> DataFrame:
    """Unpivot `content_size_stats` into five `statistic, value` rows: count, mean, stddev, min and max."""
    stats = content_size_stats(requests).toDF("min", "max", "mean", "stddev", "count")
    return stats.unpivot(
        [], ["count", "mean", "stddev", "min", "max"], "statistic", "value"
    )


def content_size_percentiles(
    requests: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return exact size percentiles per status as `status, count, p50, ...`. There are at most 1000 status codes."""
    size_counts = (
        fill_content_size(drop_missing_fields(requests, "status"))
        .groupBy("status", "content_size")
        .count()
    )
    return exact_percentiles(
        size_counts, ["status"], "content_size", percents, few_groups=True
    )
