"""Streaming hourly traffic and visits. Lines may arrive years late, so no watermark is used, as it would drop them."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, least, pmod, year

from logwright.functions.calendar import SECONDS_PER_DAY, to_epoch_seconds, hour_start
from logwright.functions.log_fields import COMMON_LOG, LogFormat, is_not_found
from logwright.operators.parsing import parse_lines, drop_missing_fields
from logwright.operators.visits import IDLE_SECONDS, activity_spans, join_spans
from logwright.sources.period_table import PeriodTable
from logwright.sources.topics import Topic
from logwright.streaming.runner import DEFAULT_INTERVAL, receive_lines, run_batches

PERIOD_DAYS = 30

_HOUR_COUNTS = ("requests", "hosts", "not_found")


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _HOUR_COUNTS)
    )


def hour_table(spark: SparkSession, output: str) -> PeriodTable:
    """Return the table maintained by `stream_hours`, partitioned by year."""
    schema = "hour_start timestamp_ntz, requests bigint, hosts bigint, not_found bigint"
    return PeriodTable(spark, f"{output}/hours", schema, year("hour_start"))


def stream_hours(
    spark: SparkSession,
    topic: Topic,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Maintain counts of requests, exact distinct hosts and 404s per event-time hour.

    Streaming does not support distinct counts, so the state holds a running request count per hour and host. A host is
    new to an hour if all its requests arrived in the current batch. Each batch's deltas are upserted into the table.
    """
    hourly_table = hour_table(spark, output)
    parsed = parse_lines(
        receive_lines(spark, topic), ["host", "time", "status"], log_format=log_format
    )
    requests = drop_missing_fields(parsed, "time").select(
        hour_start("time").alias("hour_start"), "host", "status"
    )
    running_counts = (
        drop_missing_fields(requests, "host")
        .groupBy("hour_start", "host")
        .agg(count("*").alias("so_far"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_request_count = count_if(col("so_far").isNull())
        deltas = batch_df.groupBy("hour_start", "host").agg(
            batch_request_count.alias("requests"),
            F.max("so_far")
            .eqNullSafe(batch_request_count)
            .cast("bigint")
            .alias("hosts"),
            count_if(is_not_found()).alias("not_found"),
        )
        hourly_table.upsert(batch_id, _sum_hourly_counts(deltas), _sum_hourly_counts)

    run_batches(
        requests.unionByName(running_counts, allowMissingColumns=True),
        upsert_batch,
        output,
        interval,
        "update",
        topic,
    )
    return hourly_table.read()


class VisitTable:
    """The table maintained by `stream_visits`, with visits sessionized within periods of about `period_days`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        idle_seconds: int = IDLE_SECONDS,
        period_days: int = PERIOD_DAYS,
    ):
        self._idle_seconds = idle_seconds
        # Round up to a multiple of `idle_seconds` so that no activity span crosses a period boundary.
        self._length = (
            math.ceil(period_days * SECONDS_PER_DAY / idle_seconds) * idle_seconds
        )
        self._period = floor(to_epoch_seconds("start_time") / self._length)
        schema = "host string, start_time timestamp_ntz, end_time timestamp_ntz, requests bigint"
        self._stored = PeriodTable(spark, f"{output}/visits", schema, self._period)

    def add(self, requests: DataFrame, update_id: int) -> None:
        """Merge requests into the visits of their periods, rewriting only the affected partitions."""
        merge_spans = partial(
            join_spans, idle_seconds=self._idle_seconds, within=self._period
        )
        self._stored.upsert(
            update_id, activity_spans(requests, self._idle_seconds), merge_spans
        )

    def read(self) -> DataFrame:
        """Read all visits. Only those near a period boundary can span periods, so only they are merged again."""
        visits = self._stored.read()
        start_offset, end_offset = (
            pmod(to_epoch_seconds(time_col), self._length)
            for time_col in ("start_time", "end_time")
        )
        is_near_boundary = (
            least(start_offset, self._length - end_offset) <= self._idle_seconds
        )
        return visits.where(~is_near_boundary).unionByName(
            join_spans(visits.where(is_near_boundary), self._idle_seconds)
        )


def stream_visits(
    spark: SparkSession,
    topic: Topic,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    idle_seconds: int = IDLE_SECONDS,
    period_days: int = PERIOD_DAYS,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Sessionize requests into visits per host, including open visits. A late-arriving line can merge two visits.

    Each batch rewrites the periods that its lines fall into, so use a small `period_days` if traffic is heavy.
    """
    visit_table = VisitTable(spark, output, idle_seconds, period_days)
    requests = parse_lines(
        receive_lines(spark, topic), ["host", "time"], log_format=log_format
    )
    run_batches(requests, visit_table.add, output, interval, topic=topic)
    return visit_table.read()
