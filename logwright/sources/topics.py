"""Message topics backed by Kafka, or by a folder of Parquet files when no broker is available."""

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    lit,
    spark_partition_id,
    when,
)

from logwright.functions.rows import row_index_in_partition
from logwright.sources import filesystem
from logwright.sources.file_streams import read_parquet_stream
from logwright.sources.literals import create_literal_df
from logwright.sources.parquet import read_table_or_empty

MESSAGE_KEY = ("partition_id", "msg_offset")
MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, sent_at timestamp, value binary"
)

_TASK_BITS = 21


class Topic(Protocol):
    """Interface for publishing and consuming log lines. Consumed messages follow `MESSAGE_SCHEMA`."""

    def send(self, payloads: DataFrame) -> None:
        """Publish the binary `value` column as one unkeyed message per row."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the starting offsets."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages published so far as a batch."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires the `spark-sql-kafka-0-10` package. Delivery is at least once, as retried tasks resend.

    If set, `starting_offsets` must cover every partition. `options` are passed to both the source and the sink.
    """

    servers: str
    name: str
    max_messages_per_batch: int | None = None
    group_id: str | None = None
    starting_offsets: Mapping[int, int] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def writer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def reader_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        offsets = dict(self.starting_offsets)
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                json.dumps({self.name: offsets}) if offsets else "earliest"
            ),
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
            "kafka.group.id": self.group_id,
            **self.options,
        }
        return {key: str(value) for key, value in options.items() if value is not None}

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to `MESSAGE_SCHEMA`."""
        return records.select(
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("sent_at"),
            "value",
        )

    def send(self, payloads: DataFrame) -> None:
        payloads.select("value").write.format("kafka").options(
            **self.writer_options()
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Messages become visible when the producing job commits.

    Each producer task writes a new partition with a timestamp-based ID and offsets starting at 0, so producers never
    need to read the topic or coordinate. Partitions missing from `starting_offsets` are read from the beginning.
    """

    path: str
    max_files_per_batch: int | None = None
    starting_offsets: Mapping[int, int] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, payloads: DataFrame) -> None:
        base_partition_id = (time.time_ns() // 1_000_000) << _TASK_BITS
        messages = payloads.select(
            (lit(base_partition_id) + spark_partition_id()).alias("partition_id"),
            row_index_in_partition().alias("msg_offset"),
            current_timestamp().alias("sent_at"),
            "value",
        )
        messages.write.parquet(self.path, mode="append")

    def subscribe(self, spark: SparkSession) -> DataFrame:
        # A consumer may start before the first message is sent.
        filesystem.make_folder(spark, self.path)
        return self._from_start(
            read_parquet_stream(
                spark, self.path, MESSAGE_SCHEMA, self.max_files_per_batch, self.options
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._from_start(read_table_or_empty(spark, self.path, MESSAGE_SCHEMA))

    def _from_start(self, messages: DataFrame) -> DataFrame:
        if not self.starting_offsets:
            return messages
        schema = "partition_id bigint, start bigint"
        offsets_df = create_literal_df(
            messages.sparkSession, self.starting_offsets.items(), schema
        )
        joined_df = messages.join(broadcast(offsets_df), "partition_id", "left")
        return joined_df.where(
            col("start").isNull() | (col("msg_offset") >= col("start"))
        ).drop("start")


def open_topic(
    address: str,
    batch_limit: int | None = None,
    group_id: str | None = None,
    starting_offsets: Mapping[int, int] | None = None,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open a Kafka topic for `kafka://host:port[,host:port]/name`, or a folder topic for any other address.

    `batch_limit` caps the micro-batch size, in messages for Kafka and in files for a folder. `group_id` is the Kafka
    consumer group, and `options` are additional settings for Spark's Kafka or file source.
    """
    parsed_url = urlsplit(address)
    if parsed_url.scheme != "kafka":
        return FolderTopic(address, batch_limit, starting_offsets or {}, options or {})
    name = parsed_url.path.strip("/")
    if not parsed_url.netloc or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {address!r}")
    return KafkaTopic(
        parsed_url.netloc,
        name,
        batch_limit,
        group_id,
        starting_offsets or {},
        options or {},
    )


def offsets_at(messages: DataFrame, timestamp: datetime) -> dict[int, int]:
    """Return each partition's earliest offset sent at or after `timestamp`, or its last offset + 1 if there is none."""
    earliest_offset = F.min(when(col("sent_at") >= timestamp, col("msg_offset")))
    return dict(
        messages.groupBy("partition_id")
        .agg(coalesce(earliest_offset, F.max("msg_offset") + 1))
        .collect()
    )
