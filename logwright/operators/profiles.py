"""Summary statistics per host or endpoint.

Each profile is pre-aggregated at a finer grain, which distributes skewed hosts and endpoints across all tasks and
turns exact distinct counts into plain counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    struct,
    when,
)

from logwright.functions.calendar import calendar_date
from logwright.functions.log_fields import NOT_FOUND, OK, is_not_found, is_not_ok
from logwright.operators.lookup import Lookup
from logwright.operators.parsing import (
    fill_content_size,
    filter_status,
    drop_missing_fields,
)
from logwright.operators.sizes import total_bytes
from logwright.sources.scratch import materialize


def host_profiles(requests: DataFrame) -> DataFrame:
    """Return requests, distinct endpoints and dates, 404s, bytes, first and last time, and top endpoint per host."""
    with_date = drop_missing_fields(requests, "host").withColumn(
        "date", calendar_date("time")
    )
    partial_aggs = with_date.groupingSets(
        [["host", "endpoint"], ["host", "date"]], "host", "endpoint", "date"
    ).agg(
        (grouping("endpoint") == 1).alias("by_date"),
        count("*").alias("lines"),
        count_if(is_not_found()).alias("missing"),
        total_bytes().alias("bytes"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    sum_exprs = {
        name: F.sum(when(col("by_date"), col(name)))
        for name in ("lines", "missing", "bytes")
    }
    top_endpoint = F.min(
        when(col("endpoint").isNotNull(), struct(-col("lines"), "endpoint"))
    )
    return partial_aggs.groupBy("host").agg(
        sum_exprs["lines"].alias("requests"),
        count("endpoint").alias("endpoints"),
        count("date").alias("active_dates"),
        sum_exprs["missing"].alias("not_found"),
        sum_exprs["bytes"].alias("total_bytes"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        top_endpoint["endpoint"].alias("top_endpoint"),
    )


def endpoint_profiles(requests: DataFrame) -> DataFrame:
    """Return request count and share, distinct hosts, non-200 and 404 counts, and mean and max size per endpoint."""
    per_host = (
        fill_content_size(drop_missing_fields(requests, "endpoint"))
        .groupBy("endpoint", "host")
        .agg(
            count("*").alias("lines"),
            count_if(is_not_ok()).alias("not_ok"),
            count_if(is_not_found()).alias("not_found"),
            F.sum(col("content_size").cast("double")).alias("bytes"),
            F.max("content_size").alias("max_size"),
        )
    )
    profiles = per_host.groupBy("endpoint").agg(
        F.sum("lines").alias("requests"),
        count("host").alias("hosts"),
        F.sum("not_ok").alias("not_ok"),
        F.sum("not_found").alias("not_found"),
        (F.sum("bytes") / F.sum("lines")).alias("mean_size"),
        F.max("max_size").alias("max_size"),
    )
    profiles = materialize(profiles, "endpoint-profiles")
    share = (col("requests") / profiles.agg(F.sum("requests")).scalar()).alias("share")
    return profiles.select(
        "endpoint",
        "requests",
        share,
        "hosts",
        "not_ok",
        "not_found",
        "mean_size",
        "max_size",
    )


def broken_endpoints(requests: DataFrame) -> DataFrame:
    """Find endpoints with 404s after their last 200, with the first time, count and distinct hosts of those 404s."""
    responses = drop_missing_fields(requests, "endpoint", "time").where(
        col("status").isin(OK, NOT_FOUND)
    )
    # Aggregate 200s to one row per endpoint; 404s are also grouped by host and time.
    counts = responses.groupBy(
        "endpoint",
        "status",
        when(is_not_found(), col("host")).alias("host"),
        when(is_not_found(), col("time")).alias("missing_at"),
    ).agg(count("*").alias("lines"), F.max("time").alias("latest"))
    counts = materialize(counts, "endpoint-answers")

    last_ok = Lookup(
        filter_status(counts, OK).select("endpoint", col("latest").alias("last_ok")),
        "endpoint",
    )
    not_found_after_ok = last_ok.attach(filter_status(counts, NOT_FOUND)).where(
        col("missing_at") > col("last_ok")
    )
    return not_found_after_ok.groupBy("endpoint", "last_ok").agg(
        F.min("missing_at").alias("first_missing"),
        F.sum("lines").alias("not_found"),
        count_distinct("host").alias("hosts"),
    )
