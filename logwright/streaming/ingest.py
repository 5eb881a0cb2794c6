"""Streaming ingestion jobs: the request table, per-partition message counts and deduplicated status counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count_if,
    expr,
    pmod,
    shiftright,
    zeroifnull,
)

from logwright.functions.log_fields import COMMON_LOG, LogFormat
from logwright.operators.counts import add_up
from logwright.operators.messages import is_end_marker
from logwright.operators.parsing import parse_lines
from logwright.sources.parquet import read_table_or_empty
from logwright.sources.running_table import IncrementalTable
from logwright.sources.scratch import cached
from logwright.sources.topics import MESSAGE_KEY, Topic
from logwright.streaming.runner import (
    DEFAULT_INTERVAL,
    receive_lines,
    receive_messages,
    run_batches,
    run_stream,
)

_BLOCK_KEY = ["partition_id", "block"]
_MAX_OFFSET_RANGES = 64


def stream_requests(
    spark: SparkSession,
    topic: Topic,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Parse every delivered log line, append it to `<output>/requests` and return that table.

    The file sink commits each batch's files to its metadata log, so readers never see rows from a failed attempt.
    """
    requests = parse_lines(
        receive_lines(spark, topic), keep=MESSAGE_KEY, log_format=log_format
    )
    table_path = f"{output}/requests"
    run_stream(
        spark,
        requests.writeStream.format("parquet").option("path", table_path),
        output,
        interval,
        topic,
    )
    return read_table_or_empty(spark, table_path, requests.schema)


def partition_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table maintained by `count_deliveries`."""
    schema = "partition_id bigint, n_lines bigint, n_markers bigint, last_offset bigint"
    return IncrementalTable(spark, f"{output}/partitions", schema)


def count_deliveries(
    spark: SparkSession, topic: Topic, output: str, interval: str = DEFAULT_INTERVAL
) -> DataFrame:
    """Consume a topic to its end and return `partition_id, n_lines, n_markers, last_offset`."""
    by_partition = receive_messages(spark, topic).groupBy("partition_id")
    counts = by_partition.agg(
        count_if(~is_end_marker()).alias("n_lines"),
        count_if(is_end_marker()).alias("n_markers"),
        F.max("msg_offset").alias("last_offset"),
    )
    table = partition_table(spark, output)
    run_batches(
        counts,
        lambda totals, batch_id: table.replace(batch_id, totals),
        output,
        interval,
        "complete",
        topic,
    )
    return table.read()


def status_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table maintained by `count_statuses_once`."""
    return IncrementalTable(
        spark, f"{output}/status_counts", "status int, count bigint"
    )


def count_statuses_once(
    spark: SparkSession,
    topic: Topic,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Maintain `status, count` totals, counting each message exactly once despite repeated or late redeliveries.

    Deduplication state can never expire, so offsets are tracked in bitmaps, one per block of 64 offsets, whereas
    `dropDuplicates` would keep a state row per offset.
    """
    seen_offsets_table = IncrementalTable(
        spark,
        f"{output}/_seen",
        "partition_id bigint, block bigint, offsets bigint",
        _merge_blocks,
    )
    totals_table = status_table(spark, output)

    def count_new_messages(batch_df: DataFrame, batch_id: int) -> None:
        blocks = batch_df.groupBy(
            "partition_id", shiftright("msg_offset", 6).alias("block"), "status"
        )
        with cached(
            blocks.agg(
                expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("arrived")
            )
        ) as batch_bitmaps:
            seen_bitmaps = seen_offsets_table.read(before=batch_id).where(
                _offset_range_filter(batch_bitmaps)
            )
            new_bits = col("arrived").bitwiseAND(bitwise_not(zeroifnull("offsets")))
            new_counts = batch_bitmaps.join(seen_bitmaps, _BLOCK_KEY, "left").select(
                "status", bit_count(new_bits).alias("count")
            )
            totals_table.replace(
                batch_id,
                add_up(new_counts.unionByName(totals_table.read(before=batch_id))),
            )
            seen_offsets_table.append(
                batch_id,
                batch_bitmaps.groupBy(*_BLOCK_KEY).agg(
                    bit_or("arrived").alias("offsets")
                ),
            )

    requests = parse_lines(
        receive_lines(spark, topic), ["status"], MESSAGE_KEY, log_format
    )
    run_batches(requests, count_new_messages, output, interval, topic=topic)
    return totals_table.read()


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    """Merge offset bitmaps into one row per block, sorted so that reads can skip data using Parquet statistics."""
    return (
        blocks.groupBy(*_BLOCK_KEY)
        .agg(bit_or("offsets").alias("offsets"))
        .orderBy(*_BLOCK_KEY)
    )


def _offset_range_filter(blocks: DataFrame) -> Column:
    """Build a predicate that covers all the given blocks with a bounded number of ranges."""
    bounds = [agg_fn(column) for column in _BLOCK_KEY for agg_fn in (F.min, F.max)]
    ranges = (
        blocks.groupBy(pmod("partition_id", _MAX_OFFSET_RANGES)).agg(*bounds).collect()
    )
    conditions = [
        "partition_id BETWEEN {} AND {} AND block BETWEEN {} AND {}".format(*row[1:])
        for row in ranges
    ]
    return expr(" OR ".join(conditions) or "false")
