"""Request counts and rankings by status, host, endpoint, day and hour.

Each report excludes requests with null grouping keys. Days and hours are sorted, and rankings break ties by key.
All reports use map-side aggregation, so skewed hosts or endpoints add no extra cost.
"""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    dayofweek,
    hour,
    ln,
    pmod,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from logwright.functions.calendar import WEEKDAYS, calendar_date, weekday_name
from logwright.functions.log_fields import is_not_found, is_not_ok
from logwright.operators.parsing import (
    filter_not_ok,
    filter_status,
    drop_missing_fields,
)
from logwright.operators.ranking import count_desc_order, top_values

# "day_of_month" groups the same day number together across months and years.
Grain = Literal["day_of_month", "date"]
_DAY_EXTRACTOR_BY_GRAIN = {"day_of_month": dayofmonth, "date": calendar_date}

_HOURS_PER_DAY = 24


def status_counts(
    requests: DataFrame, by: Literal["count", "status"] = "count"
) -> DataFrame:
    """Return `status, count, log_count, rank`, sorted by descending count or ascending status. Includes null status."""
    # Status codes have three digits, so the unpartitioned window processes at most 1001 rows.
    rank = row_number().over(Window.orderBy(*count_desc_order("status")))
    counts = (
        requests.groupBy("status")
        .count()
        .withColumns({"log_count": ln("count"), "rank": rank})
    )
    return counts.orderBy({"count": "rank", "status": "status"}[by])


def status_totals(requests: DataFrame) -> DataFrame:
    """Return one row with `distinct_statuses` (null counts as a status) and the `not_found` response count."""
    counts = requests.groupBy("status").count()
    return counts.agg(
        count("*").alias("distinct_statuses"),
        zeroifnull(F.sum(when(is_not_found(), col("count")))).alias("not_found"),
    )


def unique_host_count(requests: DataFrame) -> DataFrame:
    """Return one row with the exact distinct host count as `unique_hosts`."""
    return requests.agg(count_distinct("host").alias("unique_hosts"))


def _with_day(requests: DataFrame, grain: Grain) -> DataFrame:
    return drop_missing_fields(requests, "time").withColumn(
        "day", _DAY_EXTRACTOR_BY_GRAIN[grain]("time")
    )


def host_day_pairs(requests: DataFrame, grain: Grain = "day_of_month") -> DataFrame:
    """Return the distinct `host, day` pairs."""
    return (
        _with_day(drop_missing_fields(requests, "host"), grain)
        .select("host", "day")
        .distinct()
    )


def daily_unique_hosts(requests: DataFrame, grain: Grain = "day_of_month") -> DataFrame:
    """Return the number of distinct hosts per day as `day, count`."""
    return host_day_pairs(requests, grain).groupBy("day").count().orderBy("day")


def daily_requests(requests: DataFrame, grain: Grain = "day_of_month") -> DataFrame:
    """Return the number of requests per day as `day, count`."""
    return _with_day(requests, grain).groupBy("day").count().orderBy("day")


def daily_requests_per_host(
    requests: DataFrame, grain: Grain = "day_of_month"
) -> DataFrame:
    """Return `day, total_reqs, total_hosts, avg_reqs` for each day with a host. Includes null-host requests."""
    by_day = _with_day(requests, grain).groupBy("day")
    totals = by_day.agg(
        count("*").alias("total_reqs"), count_distinct("host").alias("total_hosts")
    )
    averages = totals.withColumn("avg_reqs", try_divide("total_reqs", "total_hosts"))
    return averages.where(col("total_hosts") > 0).orderBy("day")


def not_found_by_hour(requests: DataFrame) -> DataFrame:
    """Return the number of 404 responses per hour of day as `hour, count`, omitting hours with none."""
    return (
        drop_missing_fields(filter_status(requests), "time")
        .groupBy(hour("time").alias("hour"))
        .count()
        .orderBy("hour")
    )


def weekday_hour_traffic(requests: DataFrame) -> DataFrame:
    """Return `weekday, hour, requests, not_ok, not_ok_share` for all 168 hours of the week, even without traffic."""
    hour_of_week = (dayofweek("time") - 1) * _HOURS_PER_DAY + hour("time")
    counts = (
        drop_missing_fields(requests, "time")
        .groupBy(hour_of_week.alias("id"))
        .agg(count("*").alias("requests"), count_if(is_not_ok()).alias("not_ok"))
    )
    hour_spine = requests.sparkSession.range(
        0, len(WEEKDAYS) * _HOURS_PER_DAY, numPartitions=1
    )
    return hour_spine.join(broadcast(counts), "id", "left").select(
        weekday_name((col("id") / _HOURS_PER_DAY).cast("int") + 1).alias("weekday"),
        pmod("id", _HOURS_PER_DAY).cast("int").alias("hour"),
        zeroifnull("requests").alias("requests"),
        zeroifnull("not_ok").alias("not_ok"),
        try_divide("not_ok", "requests").alias("not_ok_share"),
    )


def top_hosts(requests: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` hosts by request count as `host, count, rank`."""
    return top_values(requests, "host", n)


def top_endpoints(requests: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` endpoints by request count as `endpoint, count, rank`. Endpoints include the query string."""
    return top_values(requests, "endpoint", n)


def top_error_endpoints(requests: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` endpoints by non-200 response count as `endpoint, count, rank`."""
    return top_endpoints(filter_not_ok(requests), n)


def top_not_found_endpoints(requests: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` endpoints by 404 response count as `endpoint, count, rank`."""
    return top_endpoints(filter_status(requests), n)


def top_not_found_hosts(requests: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` hosts by 404 response count as `host, count, rank`."""
    return top_hosts(filter_status(requests), n)


def hosts_and_endpoints(requests: DataFrame) -> DataFrame:
    """Unpivot each request's host and endpoint into `kind, item` rows so both can be counted in one pass."""
    return requests.unpivot([], ["host", "endpoint"], "kind", "item").where(
        col("item").isNotNull()
    )
