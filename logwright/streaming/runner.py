"""Streaming query lifecycle management.

Every streaming job takes an `output` directory, which also holds its checkpoint, and a trigger `interval`. Rerunning a
job with the same directory resumes from the checkpoint. With `AVAILABLE_NOW`, the job processes the available data and
returns. With any other interval, a topic consumer does the same after seeing the end marker, even if messages keep
arriving, while a text file stream runs until its query is stopped.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from logwright.operators.messages import decode_messages, is_end_marker
from logwright.sources import filesystem
from logwright.sources.topics import Topic

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "10 seconds"
AVAILABLE_NOW = "available-now"

BatchHandler = Callable[[DataFrame, int], None]

_CHECKPOINT = "_checkpoint"
_MARKER_METRIC = "end_markers"
_POLL_SECONDS = 0.2

_STREAM_SETTINGS = {
    # Without this, a Python source runs one batch per available-now trigger: after a failure, only the replayed batch.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
    # State grows with the stream's distinct keys, so keep it on disk in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def receive_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """Return a stream of the topic's decoded messages, with an observed end marker count for `run_stream`."""
    messages = decode_messages(topic.subscribe(spark))
    return messages.observe(_MARKER_METRIC, count_if(is_end_marker()).alias("seen"))


def receive_lines(spark: SparkSession, topic: Topic) -> DataFrame:
    """Return the `receive_messages` stream with end markers filtered out."""
    return receive_messages(spark, topic).where(~is_end_marker())


@contextmanager
def started(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str
) -> Iterator[StreamingQuery]:
    """Start a streaming query and stop it when the context exits."""
    trigger = (
        {"availableNow": True}
        if interval == AVAILABLE_NOW
        else {"processingTime": interval}
    )
    with _stream_settings(spark):
        query = (
            writer.option("checkpointLocation", f"{output}/{_CHECKPOINT}")
            .trigger(**trigger)
            .start()
        )
        try:
            yield query
        finally:
            query.stop()


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    interval: str,
    topic: Topic | None = None,
) -> None:
    """Run a streaming query to completion.

    Ordering is guaranteed only within a partition, so an end marker may arrive before lines from other partitions. The
    processing-time query is therefore followed by an available-now query that drains the backlog.
    """
    if interval != AVAILABLE_NOW and not _resumes_after_marker(spark, output, topic):
        with started(spark, writer, output, interval) as query:
            if not any(_iter_marker_counts(query)):
                return
    run_available_now(spark, writer, output)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output: str
) -> None:
    """Process only the data available when the query starts."""
    with started(spark, writer, output, AVAILABLE_NOW) as query:
        log.debug("Caught up, past %d end markers", sum(_iter_marker_counts(query)))


def run_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    output: str,
    interval: str,
    mode: str = "append",
    topic: Topic | None = None,
) -> None:
    """Call `run_stream` with a `foreachBatch` handler. After a failure, the last batch is replayed with the same ID."""
    run_stream(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(mode).foreachBatch(handler),
        output,
        interval,
        topic,
    )


def _resumes_after_marker(
    spark: SparkSession, output: str, topic: Topic | None
) -> bool:
    """On restart, check the topic for an end marker, since an earlier run may have consumed it just before failing."""
    if topic is None or not filesystem.exists(spark, f"{output}/{_CHECKPOINT}"):
        return False
    return not decode_messages(topic.read(spark)).where(is_end_marker()).isEmpty()


def _iter_marker_counts(query: StreamingQuery) -> Iterator[int]:
    """Yield the end marker count of each completed batch until the query terminates."""
    for progress in _iter_progress_reports(query):
        log.info(
            "Batch %d: %d rows in %d ms",
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
        )
        marker_metrics = progress.observedMetrics.get(_MARKER_METRIC)
        yield marker_metrics.seen if marker_metrics else 0


def _iter_progress_reports(query: StreamingQuery) -> Iterator[StreamingQueryProgress]:
    """Poll the query and yield each new progress report until it terminates."""
    terminated, seen_timestamps = False, set()
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        last_progress = query.lastProgress
        if last_progress and last_progress.timestamp not in seen_timestamps:
            recent_progress = query.recentProgress
            yield from (
                progress
                for progress in recent_progress
                if progress.timestamp not in seen_timestamps
            )
            seen_timestamps = {progress.timestamp for progress in recent_progress}


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults for config keys that are not set on the session."""
    missing_keys = [
        key for key in _STREAM_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _STREAM_SETTINGS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
