"""Audit a topic's message delivery for duplicates, offset gaps and late events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from logwright.functions.calendar import to_epoch_seconds
from logwright.operators.messages import decode_messages
from logwright.operators.parsing import parse_lines
from logwright.operators.ranking import with_range_buckets
from logwright.sources.scratch import materialize

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def delivery_audit(deliveries: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Count messages, redeliveries, offset gaps and late messages per topic partition.

    A message is late if its event time is earlier than that of a message at a lower offset. A skewed partition can
    hold most of a topic, so offsets are split into `num_blocks` ranges with similar row counts. Each block carries
    forward the maximum offset and event time of the preceding blocks.
    """
    parsed = parse_lines(
        decode_messages(deliveries), ["time"], keep=["partition_id", "msg_offset"]
    )
    messages = parsed.groupBy("partition_id", "msg_offset").agg(
        count("*").alias("copies"), F.max(to_epoch_seconds("time")).alias("second")
    )
    messages = with_range_buckets(
        materialize(messages, "messages"), "msg_offset", "block", num_blocks
    )

    block_window = (
        Window.partitionBy("partition_id")
        .orderBy("block")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    preceding_max = messages.groupBy("partition_id", "block").agg(
        F.max(F.max("msg_offset")).over(block_window).alias("carried_offset"),
        F.max(F.max("second")).over(block_window).alias("carried_second"),
    )

    window = (
        Window.partitionBy("partition_id", "block")
        .orderBy("msg_offset")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    message_metrics = messages.join(preceding_max, ["partition_id", "block"]).select(
        "partition_id",
        "copies",
        (
            col("msg_offset")
            > greatest(F.max("msg_offset").over(window), "carried_offset") + 1
        ).alias("after_gap"),
        (
            greatest(F.max("second").over(window), "carried_second") - col("second")
        ).alias("lag"),
    )
    return message_metrics.groupBy("partition_id").agg(
        count("*").alias("messages"),
        F.sum(col("copies") - 1).alias("redeliveries"),
        count_if("after_gap").alias("gaps"),
        count_if(col("lag") > 0).alias("late_messages"),
        greatest(F.max("lag"), lit(0)).alias("max_lag_seconds"),
    )
