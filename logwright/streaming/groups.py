"""Consumer groups: independent consumers of one topic, each with its own starting offsets, checkpoint and reports."""

import json
from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logwright.functions.log_fields import COMMON_LOG, LogFormat, is_not_found
from logwright.operators import summary
from logwright.operators.messages import is_end_marker
from logwright.operators.parsing import parse_lines
from logwright.sources.literals import create_literal_df
from logwright.sources.running_table import IncrementalTable
from logwright.sources.scratch import cached
from logwright.sources.topics import MESSAGE_KEY, open_topic
from logwright.streaming.batch_reports import save_batch_reports
from logwright.streaming.runner import DEFAULT_INTERVAL, receive_messages, run_batches

_CONSUMED_SCHEMA = "partition_id bigint, first_offset bigint, last_offset bigint, n_lines bigint, not_found bigint"


def consume_as_group(
    spark: SparkSession,
    source: str,
    group: str,
    output: str,
    starting_offsets: Mapping[int, int] | None = None,
    source_options: Mapping[str, str] | None = None,
    interval: str = DEFAULT_INTERVAL,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Write both summary reports for each batch to `<output>/group=NAME` and return the group's consumption stats.

    `source` is the topic address. `starting_offsets` maps each partition to its first offset (default: earliest) and
    applies only to the group's first run; later runs resume from the checkpoint. The result has one row per partition:
    `consumer_group, partition_id, first_offset, last_offset, n_lines, not_found`.
    """
    group_dir = f"{output}/group={quote(group, safe='')}"
    topic = open_topic(
        source,
        None,
        group,
        _get_or_save_starting_offsets(spark, group_dir, starting_offsets),
        source_options,
    )
    stats_table = IncrementalTable(
        spark,
        f"{group_dir}/received",
        _CONSUMED_SCHEMA,
        combine=_aggregate_by_partition,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            save_batch_reports(summary.summary_counts(batch_df), group_dir, batch_id)
            flags = [col("is_line"), is_not_found().eqNullSafe(True)]
            rows = batch_df.select(
                "partition_id",
                "msg_offset",
                "msg_offset",
                *(flag.cast("long") for flag in flags),
            )
            stats_table.append(
                batch_id,
                _aggregate_by_partition(rows.toDF(*stats_table.read(before=0).columns)),
            )

    messages = receive_messages(spark, topic).withColumn("is_line", ~is_end_marker())
    requests = parse_lines(
        messages, summary.SUMMARY_FIELDS, [*MESSAGE_KEY, "is_line"], log_format
    )
    run_batches(requests, process_batch, group_dir, interval, topic=topic)
    return stats_table.read().select(lit(group).alias("consumer_group"), "*")


def _get_or_save_starting_offsets(
    spark: SparkSession, group_dir: str, requested_offsets: Mapping[int, int] | None
) -> dict[int, int]:
    """Return the group's starting offsets, persisting them on the first run so later runs cannot change them."""
    offsets_table = IncrementalTable(spark, f"{group_dir}/_start", "offsets string")
    if offsets_table.last_update() is None:
        offsets_table.replace(
            0,
            create_literal_df(
                spark, [(json.dumps(dict(requested_offsets or {})),)], "offsets string"
            ),
        )
    return {
        int(partition): offset
        for partition, offset in json.loads(
            offsets_table.read().first().offsets
        ).items()
    }


def _aggregate_by_partition(rows: DataFrame) -> DataFrame:
    return rows.groupBy("partition_id").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("not_found").alias("not_found"),
    )
