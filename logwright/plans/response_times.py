"""Request volume, server errors and latency by endpoint, status, referrer and user agent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from logwright.functions.log_fields import EXTENDED_LOG, is_server_error
from logwright.operators.parsing import parse_lines, drop_missing_fields
from logwright.operators.percentiles import exact_percentiles
from logwright.sources.parquet import save_table
from logwright.sources.scratch import materialize
from logwright.sources.text_files import read_lines

REPORTS = ("endpoint", "status", "referrer", "agent")
PERCENTS = (50, 95)

_GROUP_KEYS = ["report", "label"]


def response_time_reports(lines: DataFrame) -> DataFrame:
    """Return `report, label, requests, server_errors, timed, p50, p95, slowest` per value of each `REPORTS` dimension.

    Percentiles use the nearest-rank method, `ceil(percent * timed / 100)`, and are null if there are no response times.
    """
    requests = parse_lines(lines, [*REPORTS, "response_time"], log_format=EXTENDED_LOG)
    requests = requests.withColumns(
        {"is_error": is_server_error(), "status": col("status").cast("string")}
    )
    unpivoted = drop_missing_fields(
        requests.unpivot(["response_time", "is_error"], REPORTS, *_GROUP_KEYS), "label"
    )
    histogram = unpivoted.groupBy(*_GROUP_KEYS, "response_time")
    histogram = histogram.agg(
        count("*").alias("count"), count_if("is_error").alias("errors")
    )
    histogram = materialize(histogram, "response-times")

    totals = histogram.groupBy(_GROUP_KEYS).agg(
        F.sum("count").alias("requests"),
        F.sum("errors").alias("server_errors"),
        F.sum(when(col("response_time").isNotNull(), col("count")).otherwise(0)).alias(
            "timed"
        ),
        F.max("response_time").alias("slowest"),
    )
    percentiles = exact_percentiles(
        drop_missing_fields(histogram, "response_time"),
        _GROUP_KEYS,
        "response_time",
        PERCENTS,
    )
    reports = totals.join(percentiles.drop("count"), _GROUP_KEYS, "left")
    return reports.select(*reports.drop("slowest").columns, "slowest")


def save_response_time_reports(
    spark: SparkSession, paths: str | Sequence[str], output_path: str
) -> DataFrame:
    """Save sorted reports for the log files to `<output_path>/report=NAME` (statuses ascending) and return them."""
    sort_keys = [
        "report",
        when(col("report") == "status", col("label").try_cast("int")),
        "label",
    ]
    reports = response_time_reports(read_lines(spark, paths))
    return (
        save_table(reports.orderBy(sort_keys), output_path, "report")
        .select(reports.columns)
        .orderBy(sort_keys)
    )
