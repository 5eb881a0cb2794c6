"""Queries that run a streaming job over all files of a stored table and return the result."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logwright.queries import sql
from logwright.sources.scratch import new_scratch_path
from logwright.sources.tables import (
    read_stop_words,
    open_stored_topic,
    read_table_stream,
)
from logwright.sources.topics import offsets_at
from logwright.streaming import (
    activity,
    batch_reports,
    groups,
    ingest,
    intervals,
    rankings,
)
from logwright.streaming.runner import AVAILABLE_NOW

REPLAY_FROM = datetime(2025, 1, 6, 9, 1, tzinfo=UTC)


def consume_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report consumer and return its saved endpoint/weekday counts, summed across micro-batches."""
    output_path = new_scratch_path(spark, "batch-reports")
    return batch_reports.consume_reports(
        spark, open_stored_topic(data_dir), output_path, AVAILABLE_NOW
    )


STREAMED_PAIR_COUNTS_SQL = sql.pair_counts(sql.STREAMED_REQUESTS)


def stream_parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's messages, append them to a request table and return that table."""
    return ingest.stream_requests(
        spark,
        open_stored_topic(data_dir),
        new_scratch_path(spark, "requests"),
        AVAILABLE_NOW,
    )


STREAM_PARSE_REQUESTS_SQL = f"""
    SELECT partition_id, msg_offset, host, method, endpoint, protocol, status, content_size, "time"
    FROM {sql.STREAMED_REQUESTS}"""


def stream_until_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and return each partition's line count, EOF marker count and last offset."""
    return ingest.count_deliveries(
        spark,
        open_stored_topic(data_dir),
        new_scratch_path(spark, "deliveries"),
        AVAILABLE_NOW,
    )


STREAM_UNTIL_MARKER_SQL = """
    SELECT partition_id, count(*) FILTER (value IS DISTINCT FROM 'end_of_file'::BLOB) AS n_lines,
        count(*) - n_lines AS n_markers, max(msg_offset) AS last_offset
    FROM log_messages GROUP BY partition_id"""


def stream_status_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per status code, deduplicating redeliveries."""
    return ingest.count_statuses_once(
        spark,
        open_stored_topic(data_dir),
        new_scratch_path(spark, "statuses"),
        AVAILABLE_NOW,
    )


STREAM_STATUS_ONCE_SQL = f"""
    SELECT status, count(DISTINCT (partition_id, msg_offset)) AS count FROM {sql.STREAMED_REQUESTS} GROUP BY status"""

_BY_INTERVAL = f"""(
    SELECT *, floor(epoch_us(sent_at) / 10000000)::BIGINT AS interval_id
    FROM {sql.STREAMED_REQUESTS} WHERE "time" IS NOT NULL)"""


def stream_interval_busiest_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoint/weekday pair with the most requests per 10-second tumbling window on `sent_at`."""
    output_path = new_scratch_path(spark, "interval-pairs")
    return intervals.busiest_pair_per_interval(
        spark, open_stored_topic(data_dir), output_path, AVAILABLE_NOW
    )


STREAM_INTERVAL_BUSIEST_ENDPOINT_SQL = f"""
    SELECT interval_id, dayname("time") AS weekday, endpoint, count(*) AS count
    FROM {_BY_INTERVAL} WHERE endpoint IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY interval_id ORDER BY count(*) DESC, endpoint, weekday) = 1"""


def stream_interval_not_found_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 years with the fewest 404 responses per 10-second tumbling window on `sent_at`."""
    output_path = new_scratch_path(spark, "interval-years")
    return intervals.not_found_years_per_interval(
        spark, open_stored_topic(data_dir), output_path, AVAILABLE_NOW
    )


STREAM_INTERVAL_NOT_FOUND_YEARS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY interval_id ORDER BY count, year)::INT AS rank
    FROM (SELECT interval_id, year("time")::INT AS year, count(*) AS count
          FROM {_BY_INTERVAL} WHERE status = 404 GROUP BY 1, 2)
    QUALIFY rank <= 10"""


def stream_total_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the endpoint/weekday and yearly 404 reports over all messages in the topic."""
    return rankings.stream_summary(
        spark,
        open_stored_topic(data_dir),
        new_scratch_path(spark, "summary"),
        AVAILABLE_NOW,
    )


STREAM_TOTAL_REPORTS_SQL = sql.summary(sql.STREAMED_REQUESTS)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, distinct hosts and 404s per hour of event time."""
    return activity.stream_hours(
        spark,
        open_stored_topic(data_dir),
        new_scratch_path(spark, "hours"),
        AVAILABLE_NOW,
    )


STREAM_HOURLY_TRAFFIC_SQL = f"""
    SELECT date_trunc('hour', "time") AS hour_start, count(*) AS requests, count(DISTINCT host) AS hosts,
        count(*) FILTER (status = 404) AS not_found
    FROM {sql.STREAMED_REQUESTS} WHERE "time" IS NOT NULL GROUP BY 1"""


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's sessions, including those that are still open."""
    return activity.stream_visits(
        spark,
        open_stored_topic(data_dir),
        new_scratch_path(spark, "visits"),
        AVAILABLE_NOW,
    )


STREAM_HOST_SESSIONS_SQL = f"""
    SELECT host, min("time") AS start_time, max("time") AS end_time, count(*) AS requests
    FROM {sql.sessionized_requests(sql.STREAMED_REQUESTS)} GROUP BY host, visit"""


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words and top 100 long words by frequency in the streamed corpus."""
    lines = read_table_stream(spark, data_dir, "corpus_lines")
    output_path = new_scratch_path(spark, "word-lists")
    return rankings.stream_top_words(
        lines, output_path, AVAILABLE_NOW, read_stop_words(spark, data_dir)
    )


STREAM_TOP_WORDS_SQL = f"""
    SELECT 'all' AS word_list, * FROM ({sql.top_n(sql.CORPUS_WORDS, "word", 100)})
    UNION ALL
    SELECT 'long', * FROM ({sql.top_n(sql.CORPUS_WORDS, "word", 100, "length(word) >= 7")})"""


def replay_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize two consumer groups: `main` reads the whole topic, `replay` starts at the offsets for `REPLAY_FROM`."""
    topic = open_stored_topic(data_dir)
    output_path = new_scratch_path(spark, "groups")
    main_stats, replay_stats = (
        groups.consume_as_group(
            spark, topic.path, group, output_path, offsets, interval=AVAILABLE_NOW
        )
        for group, offsets in (
            ("main", None),
            ("replay", offsets_at(topic.read(spark), REPLAY_FROM)),
        )
    )
    return main_stats.union(replay_stats)


REPLAY_TOPIC_JOB_SQL = f"""
    SELECT consumer_group, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        count(*) FILTER (value IS DISTINCT FROM 'end_of_file') AS n_lines, count(*) FILTER (status = 404) AS not_found
    FROM (SELECT *, unnest(['main', 'replay']) AS consumer_group,
              min(msg_offset) FILTER (epoch(sent_at) >= {REPLAY_FROM.timestamp()}) OVER partitions AS replay_start
          FROM {sql.MESSAGES} WINDOW partitions AS (PARTITION BY partition_id))
    WHERE consumer_group = 'main' OR msg_offset >= replay_start GROUP BY 1, 2"""
