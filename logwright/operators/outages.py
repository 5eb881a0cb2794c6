"""Detect outages: periods in which most requests returned server errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    min_by,
    struct,
    when,
    zeroifnull,
)

from logwright.functions.calendar import SECONDS_PER_HOUR, to_epoch_seconds
from logwright.functions.log_fields import is_server_error
from logwright.operators.lookup import Lookup
from logwright.operators.parsing import drop_missing_fields
from logwright.sources.scratch import materialize


def server_outages(requests: DataFrame) -> DataFrame:
    """Return one row per outage with its first and last error times, counts and most frequent error status.

    An outage is a sequence of failing hours, in each of which more than half of the requests return a 5xx status.
    Only a healthy hour ends an outage; an hour without requests does not. `hosts` and `endpoints` are distinct counts
    over the error responses.
    """
    is_error = is_server_error()
    error_columns = [
        when(is_error, col(name)).alias(name) for name in ("host", "endpoint", "status")
    ]
    hour = floor(to_epoch_seconds("time") / SECONDS_PER_HOUR).alias("hour")
    counts = drop_missing_fields(requests, "time", "status").groupBy(
        hour, *error_columns
    )
    counts = counts.agg(
        count("*").alias("count"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
    )
    counts = materialize(counts, "hourly-errors")

    # An unpartitioned window is safe here because there are at most 8,784 hourly rows per year.
    error_count = zeroifnull(F.sum(when(is_error, col("count")))).alias("errors")
    hours = counts.groupBy("hour").agg(
        (2 * error_count > F.sum("count")).alias("is_failing")
    )
    numbered = hours.withColumn(
        "outage", count_if(~col("is_failing")).over(Window.orderBy("hour"))
    )
    outage_lookup = Lookup(
        materialize(
            numbered.where("is_failing").select("hour", "outage"), "failing-hours"
        ),
        "hour",
    )

    outage_counts = drop_missing_fields(outage_lookup.attach(counts), "outage")
    status_counts = (
        outage_counts.where(is_error)
        .groupBy("outage", "status")
        .agg(F.sum("count").alias("count"))
    )
    most_frequent = min_by("status", struct(-col("count"), "status"))
    top_statuses = status_counts.groupBy("outage").agg(
        most_frequent.alias("top_status")
    )
    totals = outage_counts.groupBy("outage").agg(
        F.min(when(is_error, col("first"))).alias("start_time"),
        F.max(when(is_error, col("last"))).alias("end_time"),
        count_distinct("hour").alias("hours"),
        F.sum("count").alias("requests"),
        error_count,
        count_distinct("host").alias("hosts"),
        count_distinct("endpoint").alias("endpoints"),
    )
    return totals.join(top_statuses, "outage").drop("outage")
