"""Time series reports: daily and monthly trends in traffic, hosts and errors.

Windows partitioned by host run on one row per date or month, so their size is bounded regardless of request volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    lag,
    lit,
    map_from_arrays,
    sequence,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from logwright.functions.calendar import (
    calendar_date,
    explode_rollup_periods,
    month_label,
    month_start,
)
from logwright.functions.log_fields import is_not_found
from logwright.operators.parsing import drop_missing_fields
from logwright.operators.ranking import count_desc_order, top_rows_per_group
from logwright.operators.sizes import total_bytes


def traffic_rollup(requests: DataFrame) -> DataFrame:
    """Roll up requests, exact distinct hosts, 404s and bytes by `level, period`: date, month, year and grand total.

    Each host is counted only on its first date within a period. This makes host counts additive like the other
    measures, so every level can be derived from the daily aggregates.
    """
    measures = {
        "requests": count("*"),
        "not_found": count_if(is_not_found()),
        "bytes": total_bytes(),
    }
    host_days = (
        drop_missing_fields(requests, "time")
        .groupBy("host", calendar_date("time").alias("date"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn(
            "seen_on", lag("date").over(Window.partitionBy("host").orderBy("date"))
        )
    )
    is_first_by_level = {
        "date": lit(True),
        "month": isnull("seen_on") | (col("seen_on") < trunc("date", "month")),
        "year": isnull("seen_on") | (col("seen_on") < trunc("date", "year")),
        "all": isnull("seen_on"),
    }
    first_seen_counts = [
        count(when(is_first, col("host"))) for is_first in is_first_by_level.values()
    ]
    daily_totals = host_days.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in measures),
        map_from_arrays(lit(list(is_first_by_level)), array(*first_seen_counts)).alias(
            "first_hosts"
        ),
    )

    total_hosts = F.sum(col("first_hosts")[col("level")])
    return (
        daily_totals.select("*", explode_rollup_periods("date"))
        .groupBy("level", "period")
        .agg(
            F.sum("requests").alias("total_reqs"),
            total_hosts.alias("total_hosts"),
            try_divide(F.sum("requests"), total_hosts).alias("avg_reqs"),
            F.sum("not_found").alias("not_found"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def top_endpoints_per_month(requests: DataFrame, n: int = 20) -> DataFrame:
    """Return each month's top endpoints with prior-month counts as `month, endpoint, count, rank, previous_count`."""
    with_month = drop_missing_fields(
        requests.withColumn("month", month_start("time")), "month", "endpoint"
    )
    counts = with_month.groupBy("month", "endpoint").count()
    top_counts = top_rows_per_group(counts, ["month"], count_desc_order("endpoint"), n)
    # The counts are already partitioned by the join keys, so a hash join shuffles only the top rows and needs no sort.
    top_counts = top_counts.withColumn("previous_month", add_months("month", -1)).hint(
        "shuffle_hash"
    )
    previous_counts = counts.toDF("previous_month", "endpoint", "previous_count")
    return top_counts.join(
        previous_counts, ["previous_month", "endpoint"], "left"
    ).select(
        month_label("month").alias("month"),
        "endpoint",
        "count",
        "rank",
        zeroifnull("previous_count").alias("previous_count"),
    )


def new_and_returning_hosts(requests: DataFrame) -> DataFrame:
    """Count total, new, returning and retained hosts per month. Retained hosts were also active the previous month."""
    host_months = (
        drop_missing_fields(requests, "host", "time")
        .select("host", month_start("time").alias("month"))
        .distinct()
        .withColumn(
            "seen_in", lag("month").over(Window.partitionBy("host").orderBy("month"))
        )
    )
    monthly_counts = host_months.groupBy("month").agg(
        count("*").alias("hosts"),
        count_if(isnull("seen_in")).alias("new_hosts"),
        count("seen_in").alias("returning_hosts"),
        count_if(add_months("seen_in", 1) == col("month")).alias("retained_hosts"),
    )
    return monthly_counts.withColumn("month", month_label("month"))


def not_found_trend(requests: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Return each date's 404 rate (`share`) and the rate over the preceding `lookback_days` days (`prior_share`)."""
    daily_counts = (
        drop_missing_fields(requests, "time", "status")
        .groupBy(calendar_date("time").alias("date"))
        .agg(count("*").alias("lines"), count_if(is_not_found()).alias("missing"))
    )
    # Explode each date's counts onto the following calendar dates to avoid an unpartitioned window.
    exploded = daily_counts.withColumn(
        "ahead", explode(sequence(lit(0), lit(lookback_days)))
    )
    current = {
        name: F.sum(when(col("ahead") == 0, col(name))) for name in ("lines", "missing")
    }
    prior = {
        name: F.sum(when(col("ahead") > 0, col(name))) for name in ("lines", "missing")
    }
    daily_rates = exploded.groupBy(date_add("date", "ahead").alias("log_date")).agg(
        current["lines"].alias("requests"),
        current["missing"].alias("not_found"),
        (current["missing"] / current["lines"]).alias("share"),
        (prior["missing"] / prior["lines"]).alias("prior_share"),
    )
    return drop_missing_fields(daily_rates, "requests")
