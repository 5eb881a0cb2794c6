"""Per-host activity: sessionization, peak request rates and endpoint transitions.

Hosts are skewed (a proxy can account for a third of a log), so no operator sorts all of a host's rows in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    lead,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from logwright.functions.calendar import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    from_epoch_seconds,
)
from logwright.functions.log_fields import is_not_found
from logwright.operators.lookup import Lookup
from logwright.operators.parsing import drop_missing_fields
from logwright.operators.ranking import with_range_buckets
from logwright.sources.scratch import materialize

IDLE_SECONDS = 1800


def activity_spans(
    requests: DataFrame, idle_seconds: int = IDLE_SECONDS, extra: Sequence[Column] = ()
) -> DataFrame:
    """Return `host, start_time, end_time, requests` and any `extra` aggregates per host and `idle_seconds` bucket.

    Requests in the same time bucket always belong to the same session. Pre-aggregating them reduces each host to at
    most 48 spans a day (with a 30-minute timeout) before any sort, regardless of request volume.
    """
    time_bucket = floor(to_epoch_seconds("time") / idle_seconds).alias("slot")
    grouped = drop_missing_fields(requests, "host", "time").groupBy("host", time_bucket)
    bounds = [F.min("time").alias("start_time"), F.max("time").alias("end_time")]
    return grouped.agg(*bounds, count("*").alias("requests"), *extra).drop("slot")


def join_spans(
    spans: DataFrame,
    idle_seconds: int = IDLE_SECONDS,
    extra: Sequence[Column] = (),
    within: Column | None = None,
) -> DataFrame:
    """Merge spans that overlap or are at most `idle_seconds` apart into sessions, per host and optional `within` key.

    The resulting sessions are themselves spans and can be merged again.
    """
    keys = ["host"] if within is None else ["host", "within"]
    spans = spans if within is None else spans.withColumn("within", within)
    span_window = Window.partitionBy(keys).orderBy("start_time", "end_time")
    max_prior_end = F.max("end_time").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_timeout = col("start_time") - max_prior_end > make_dt_interval(
        secs=lit(idle_seconds)
    )
    sessionized = spans.withColumn("follows_pause", exceeds_timeout).withColumn(
        "visit", count_if("follows_pause").over(span_window)
    )
    bounds = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]
    sessions = sessionized.groupBy(*keys, "visit").agg(
        *bounds, F.sum("requests").alias("requests"), *extra
    )
    return sessions.drop("within", "visit")


def host_sessions(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Return one row per session with its 404 count and entry and exit endpoints. `line_id` breaks timestamp ties."""
    sort_key = struct("time", "line_id")
    span_aggs = [
        count_if(is_not_found()).alias("not_found"),
        min_by("endpoint", sort_key).alias("entry_endpoint"),
        max_by("endpoint", sort_key).alias("exit_endpoint"),
    ]
    session_aggs = [
        F.sum("not_found").alias("not_found"),
        min_by("entry_endpoint", "start_time").alias("entry_endpoint"),
        max_by("exit_endpoint", "start_time").alias("exit_endpoint"),
    ]
    return join_spans(
        activity_spans(requests, idle_seconds, span_aggs), idle_seconds, session_aggs
    )


def _with_overlapping_periods(df: DataFrame, lookback: int) -> DataFrame:
    """Bucket rows by `second` into a `period` of about a day, so window partitions need not span a whole host.

    Rows in the last `lookback` seconds of a period are duplicated into the next period and flagged as `borrowed`.
    """
    length = max(SECONDS_PER_DAY, lookback)
    periods = sequence(
        floor(col("second") / length), floor((col("second") + lookback) / length)
    )
    exploded = df.select("*", posexplode(periods).alias("copy", "period"))
    return exploded.withColumn("borrowed", col("copy") > 0).drop("copy")


def host_peak_rate(requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Return each host's `peak_requests` over a sliding window, the earliest `peak_end`, and total `requests`."""
    per_second = (
        drop_missing_fields(requests, "host", "time")
        .groupBy("host", to_epoch_seconds("time").alias("second"))
        .count()
    )
    lookback = window_seconds - 1
    sliding_window = (
        Window.partitionBy("host", "period")
        .orderBy("second")
        .rangeBetween(-lookback, Window.currentRow)
    )
    rates = _with_overlapping_periods(per_second, lookback).withColumn(
        "rate", F.sum("count").over(sliding_window)
    )
    peak_second = max_by("second", struct("rate", -col("second")))
    return (
        rates.where(~col("borrowed"))
        .groupBy("host")
        .agg(
            F.max("rate").alias("peak_requests"),
            from_epoch_seconds(peak_second).alias("peak_end"),
            F.sum("count").alias("requests"),
        )
    )


def endpoint_steps(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Return `from_endpoint, to_endpoint, status` for each pair of consecutive requests in a host's session.

    Even a single host and second can be a hot key, e.g. with a stuck clock. Rows are therefore paired first within runs
    that share a host, second and `line_id` range. Only each run's first and last rows are then sorted across the day.
    """
    second = to_epoch_seconds("time").alias("second")
    events = drop_missing_fields(requests, "host", "time", "endpoint").select(
        "host", second, "line_id", "endpoint", "status"
    )
    run_window = Window.partitionBy("host", "second", "run").orderBy("line_id")
    with_neighbours = with_range_buckets(
        materialize(events, "steps"), "line_id", "run"
    ).withColumns(
        {
            "before_in_run": lag("endpoint").over(run_window),
            "next_in_run": lead("line_id").over(run_window),
        }
    )
    within_runs = drop_missing_fields(with_neighbours, "before_in_run").select(
        "before_in_run", "endpoint", "status"
    )

    run_boundaries = with_neighbours.where(
        col("before_in_run").isNull() | col("next_in_run").isNull()
    )
    period_window = Window.partitionBy("host", "period").orderBy("second", "line_id")
    gap_seconds = col("second") - lag("second").over(period_window)
    previous_endpoint = when(
        gap_seconds <= idle_seconds, lag("endpoint").over(period_window)
    )
    with_previous = _with_overlapping_periods(run_boundaries, idle_seconds).withColumn(
        "before_run", previous_endpoint
    )
    run_starts = with_previous.where(~col("borrowed") & col("before_in_run").isNull())
    between_runs = drop_missing_fields(run_starts, "before_run").select(
        "before_run", "endpoint", "status"
    )
    return within_runs.union(between_runs).toDF(
        "from_endpoint", "to_endpoint", "status"
    )


def endpoint_transitions(
    requests: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return each endpoint pair's transition `count`, 404 count, and `share` of the source's outgoing transitions."""
    pairs = (
        endpoint_steps(requests, idle_seconds)
        .groupBy("from_endpoint", "to_endpoint")
        .agg(count("*").alias("count"), count_if(is_not_found()).alias("not_found"))
    )
    pairs = materialize(pairs, "endpoint-steps")
    outgoing_totals = Lookup(
        pairs.groupBy("from_endpoint").agg(F.sum("count").alias("leaving")),
        "from_endpoint",
    )
    return outgoing_totals.attach(pairs).select(
        *pairs.columns, (col("count") / col("leaving")).alias("share")
    )
