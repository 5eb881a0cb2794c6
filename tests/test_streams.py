import gzip
import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logwright.clustering.request_model import RequestModel
from logwright.functions.log_fields import EXTENDED_LOG
from logwright.queries import streams
from logwright.sources.file_streams import read_lines_stream
from logwright.sources.topics import FolderTopic
from logwright.streaming import (
    activity,
    batch_reports,
    clusters,
    ingest,
    intervals,
    publishing,
    rankings,
    runner,
)
from logwright.streaming.groups import consume_as_group
from logwright.streaming.runner import AVAILABLE_NOW
from tests.support import made_up, plain
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.made_up import NOON, log_line
from tests.support.streams import (
    MicroBatchTopic,
    delete_last_commit,
    get_parquet_mtimes,
)

EOF_MARKER = "end_of_file"
TRIGGER_INTERVAL = "100 milliseconds"
TIMEOUT_SECONDS = 90

SQL_BY_JOB = {
    batch_reports.consume_reports: streams.STREAMED_PAIR_COUNTS_SQL,
    ingest.stream_requests: streams.STREAM_PARSE_REQUESTS_SQL,
    ingest.count_deliveries: streams.STREAM_UNTIL_MARKER_SQL,
    ingest.count_statuses_once: streams.STREAM_STATUS_ONCE_SQL,
    intervals.busiest_pair_per_interval: streams.STREAM_INTERVAL_BUSIEST_ENDPOINT_SQL,
    intervals.not_found_years_per_interval: streams.STREAM_INTERVAL_NOT_FOUND_YEARS_SQL,
    rankings.stream_summary: streams.STREAM_TOTAL_REPORTS_SQL,
    activity.stream_hours: streams.STREAM_HOURLY_TRAFFIC_SQL,
    activity.stream_visits: streams.STREAM_HOST_SESSIONS_SQL,
}


@pytest.fixture
def feed(tmp_path) -> MicroBatchTopic:
    return MicroBatchTopic(tmp_path / "topic")


@pytest.fixture
def in_background(spark):
    """Run a job on a background thread and stop any active streaming queries on teardown."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit
        for query in spark.streams.active:
            query.stop()


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_result_is_unaffected_by_batching_restarts_and_replays(
    spark, odd_data, feed, output, job
):
    messages = made_up.make_edge_case_tables()["log_messages"]
    eof_markers = [message for message in messages if message[3] == EOF_MARKER.encode()]
    data_messages = [message for message in messages if message not in eof_markers]
    for batch in ([], data_messages[:500], eof_markers, data_messages[500:900]):
        feed.deliver(batch)
    job(spark, feed.topic, output, AVAILABLE_NOW)

    delete_last_commit(output)
    feed.deliver(data_messages[900:])
    job(spark, feed.topic, output, AVAILABLE_NOW)

    mtimes = get_parquet_mtimes(output)
    assert_matches_sql(
        job(spark, feed.topic, output, AVAILABLE_NOW), SQL_BY_JOB[job], odd_data
    )
    assert get_parquet_mtimes(output) == mtimes


@pytest.mark.parametrize("job", [*SQL_BY_JOB, clusters.refresh_clusters])
def test_job_stops_on_batch_containing_only_eof_marker(
    spark, feed, output, in_background, job
):
    feed.deliver_lines(log_line(status=404))
    feed.deliver_lines(EOF_MARKER)
    assert (
        not in_background(job, spark, feed.topic, output, TRIGGER_INTERVAL)
        .result(TIMEOUT_SECONDS)
        .isEmpty()
    )


def test_job_waits_for_eof_marker_and_drains_remaining_messages(
    spark, feed, output, in_background
):
    feed.deliver_lines(log_line(), EOF_MARKER.upper(), f" {EOF_MARKER}")
    job = in_background(
        ingest.count_deliveries, spark, feed.topic, output, TRIGGER_INTERVAL
    )
    with pytest.raises(TimeoutError):
        job.result(4)
    feed.deliver_lines(EOF_MARKER)
    feed.deliver_lines(log_line())
    feed.deliver_lines(log_line())
    assert_rows(job.result(TIMEOUT_SECONDS), [(0, 5, 1, 3000)])

    restarted_job = in_background(
        ingest.count_deliveries, spark, feed.topic, output, TRIGGER_INTERVAL
    )
    assert_rows(restarted_job.result(TIMEOUT_SECONDS), [(0, 5, 1, 3000)])


def test_job_stops_on_eof_marker_while_messages_keep_arriving(
    spark, feed, output, in_background
):
    feed.deliver_lines(log_line(), EOF_MARKER, log_line())
    job = in_background(
        batch_reports.consume_reports,
        spark,
        FolderTopic(feed.topic.path),
        output,
        TRIGGER_INTERVAL,
    )
    deadline = time.monotonic() + TIMEOUT_SECONDS
    while not job.done() and time.monotonic() < deadline:
        feed.deliver_lines(log_line(endpoint="/later"))
        time.sleep(0.05)
    assert_rows(job.result(0).where("endpoint = '/a'"), [("Tuesday", "/a", 2)])


def test_restarted_job_stops_when_eof_marker_is_already_committed(
    spark, feed, output, in_background
):
    feed.deliver_lines(log_line(), EOF_MARKER)
    with runner.started(
        spark,
        batch_reports.report_writer(spark, feed.topic, output),
        output,
        TRIGGER_INTERVAL,
    ) as query:
        query.processAllAvailable()
    restarted_job = in_background(
        batch_reports.consume_reports, spark, feed.topic, output, TRIGGER_INTERVAL
    )
    assert_rows(restarted_job.result(TIMEOUT_SECONDS), [("Tuesday", "/a", 1)])


def test_consumer_groups_have_independent_offsets_checkpoints_and_reports(
    spark, feed, output
):
    def consume(group, offsets=None):
        return consume_as_group(
            spark, feed.topic.path, group, output, offsets, interval=AVAILABLE_NOW
        )

    feed.deliver_lines(log_line(), EOF_MARKER, log_line(status=404))
    assert_rows(consume("main"), [("main", 0, 0, 2, 2, 1)])
    main_group_mtimes = get_parquet_mtimes(output)
    assert_rows(consume("replay", {0: 1}), [("replay", 0, 1, 2, 1, 1)])
    delete_last_commit(f"{output}/group=replay")
    feed.deliver(
        [(0, 0, made_up.SENT_AT, b"redelivered"), (0, 3, made_up.SENT_AT, None)]
    )
    assert_rows(consume("replay", {0: 99}), [("replay", 0, 1, 3, 2, 1)])
    assert main_group_mtimes.items() <= get_parquet_mtimes(output).items()
    assert plain.read_saved_column(
        f"{output}/group=replay/endpoint_weekday/batch_id=0", "count"
    ) == [1]


def test_stream_parses_extended_log_format(spark, feed, output):
    feed.deliver_lines(log_line("localhost") + ' "-" "agent" 777')
    requests = ingest.stream_requests(
        spark, feed.topic, output, AVAILABLE_NOW, EXTENDED_LOG
    )
    assert_rows(requests.select("host", "content_size"), [("localhost", 10)])


def test_sessions_merge_across_midnight_without_rewriting_unchanged_days(
    spark, feed, output
):
    midnight = NOON + timedelta(hours=12)
    minute = timedelta(minutes=1)
    feed.deliver_lines(log_line(), log_line(time=midnight - 30 * minute))
    feed.deliver_lines(log_line(time=midnight), log_line(time=midnight + minute))
    sessions = activity.stream_visits(
        spark, feed.topic, output, AVAILABLE_NOW, period_days=1
    )
    assert_rows(
        sessions.drop("host"),
        [(NOON, NOON, 1), (midnight - 30 * minute, midnight + minute, 3)],
    )
    update_dirs = [
        path.parts[-3]
        for path in get_parquet_mtimes(output)
        if "_versions" not in path.parts
    ]
    assert sorted(update_dirs) == ["update=0", "update=1"]


def test_every_batch_is_logged_once(spark, feed, output, caplog):
    caplog.set_level("INFO", "logwright")
    feed.deliver_lines(log_line(), log_line())
    feed.deliver_lines(log_line())
    ingest.count_deliveries(spark, feed.topic, output, AVAILABLE_NOW)
    assert [message.partition(" in ")[0] for message in caplog.messages] == [
        "Batch 0: 2 rows",
        "Batch 1: 1 rows",
    ]


def test_batch_failure_stops_job_and_restores_spark_conf(spark, feed, output):
    def fail_batch(*_):
        raise OSError("made-up failure")

    feed.deliver_lines(log_line())
    original_conf = spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        runner.run_batches(
            runner.receive_lines(spark, feed.topic),
            fail_batch,
            output,
            TRIGGER_INTERVAL,
        )
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_reports_are_saved_per_batch_without_rewriting_committed_batches(
    spark, feed, output
):
    feed.deliver_lines(log_line(status=404), *[log_line(endpoint="/b")] * 2)
    batch_reports.consume_reports(spark, feed.topic, output, AVAILABLE_NOW)
    first_batch_mtimes = get_parquet_mtimes(output)
    feed.deliver_lines(
        *(
            log_line(time=NOON.replace(year=year), status=404)
            for year in range(2000, 2012)
        )
    )
    batch_reports.consume_reports(spark, feed.topic, output, AVAILABLE_NOW)

    assert first_batch_mtimes.items() <= get_parquet_mtimes(output).items()
    assert plain.read_saved_column(
        f"{output}/endpoint_weekday/batch_id=0", "count"
    ) == [2, 1]
    assert plain.read_saved_column(f"{output}/not_found_years/batch_id=0", "year") == [
        2021
    ]
    assert plain.read_saved_column(
        f"{output}/not_found_years/batch_id=1", "year"
    ) == list(range(2000, 2010))


def test_year_enters_fewest_404_ranking_when_another_exceeds_its_count(
    spark, feed, output
):
    lines = [
        log_line(time=NOON.replace(year=year), status=404) for year in range(2000, 2011)
    ]
    feed.deliver_lines(*lines)
    feed.deliver_lines(lines[0])
    ranked_years = rankings.stream_summary(
        spark, feed.topic, output, AVAILABLE_NOW
    ).where("year IS NOT NULL")
    assert_rows(
        ranked_years.select("year", "rank"),
        [(2000 + rank, rank) for rank in range(1, 11)],
    )


def test_late_event_merges_two_sessions(spark, feed, output):
    half_hour = timedelta(minutes=30)
    feed.deliver_lines(log_line(time=NOON - half_hour), log_line(time=NOON + half_hour))
    assert activity.stream_visits(spark, feed.topic, output, AVAILABLE_NOW).count() == 2
    feed.deliver_lines(log_line())
    sessions = activity.stream_visits(spark, feed.topic, output, AVAILABLE_NOW)
    assert_rows(sessions, [("a.example.com", NOON - half_hour, NOON + half_hour, 3)])


def test_top_words_are_exact_across_batches_and_restarts(
    spark, odd_data, tmp_path, output
):
    input_dir = tmp_path / "corpus"
    input_dir.mkdir()
    texts = [row["value"] or "" for row in plain.table(odd_data, "corpus_lines")]
    for file_index in range(3):
        (input_dir / f"{file_index}.txt").write_text(
            "\n".join(texts[file_index::3]), encoding="utf-8"
        )
        top_words = rankings.stream_top_words(
            read_lines_stream(spark, str(input_dir)), output, AVAILABLE_NOW
        )
        assert not top_words.isEmpty()
        delete_last_commit(output)
    assert_matches_sql(top_words, streams.STREAM_TOP_WORDS_SQL, odd_data)


def test_file_stream_processes_each_file_once_regardless_of_age(
    spark, tmp_path, output
):
    input_dir = tmp_path / "shipped"
    input_dir.mkdir()
    lines = [line or "" for line in made_up.make_edge_case_log(0)[1:]]
    (input_dir / "new.log").write_text("\n".join(lines[:700]), encoding="utf-8")
    rankings.stream_not_found_leaders(
        read_lines_stream(spark, str(input_dir)), output, AVAILABLE_NOW
    )

    (input_dir / "old 1%.log.gz").write_bytes(
        gzip.compress("\n".join(lines[700:]).encode())
    )
    os.utime(input_dir / "old 1%.log.gz", (0, 0))
    for _ in range(2):
        top_not_found = rankings.stream_not_found_leaders(
            read_lines_stream(spark, str(input_dir)), output, AVAILABLE_NOW
        )
        assert_rows(top_not_found, plain.not_found_leaders(lines))


def test_cluster_model_is_trained_on_first_valid_batch_and_reused(
    spark, feed, tmp_path, output
):
    model_path = str(tmp_path / "model")
    feed.deliver([])
    feed.deliver_lines("junk")
    feed.deliver_lines(log_line(), log_line(), log_line(status=404, method="POST"))
    clusters.consume_clusters(spark, feed.topic, model_path, output, AVAILABLE_NOW)
    model_mtimes = get_parquet_mtimes(model_path)

    delete_last_commit(output)
    feed.deliver_lines(
        log_line(endpoint="/b", status=500, method="NEW"), log_line(endpoint="/c")
    )
    predictions = clusters.consume_clusters(
        spark, feed.topic, model_path, output, AVAILABLE_NOW
    )

    assert get_parquet_mtimes(model_path) == model_mtimes
    assert_rows(
        predictions.select(
            "msg_offset", "in_training", "method_index", "prediction", "centre_status"
        ),
        [
            (2000, True, 0, 0, 200.0),
            (2001, True, 0, 0, 200.0),
            (2002, True, 1, 1, 404.0),
            (3000, False, 2, 1, 404.0),
            (3001, False, 0, 0, 200.0),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{output}/endpoint_weekday"),
        [("Tuesday", "/a", 3, 2), ("Tuesday", "/b", 1, 3)],
    )
    assert_rows(spark.read.parquet(f"{output}/not_found_years"), [(2021, 1, 1, 2)])


def test_cluster_consumer_stops_on_eof_marker_before_any_request(
    spark, feed, tmp_path, output, in_background
):
    feed.deliver_lines(EOF_MARKER)
    model_path = str(tmp_path / "model")
    job = in_background(
        clusters.consume_clusters,
        spark,
        feed.topic,
        model_path,
        output,
        TRIGGER_INTERVAL,
    )
    assert job.result(TIMEOUT_SECONDS).isEmpty()
    assert not RequestModel.is_saved(spark, model_path)


def test_refresh_clusters_updates_centroids_as_traffic_drifts(spark, feed, output):
    feed.deliver_lines(*[log_line()] * 8)
    feed.deliver_lines("junk")
    feed.deliver_lines(
        *[log_line(status=206)] * 4, *[log_line(status=500, method="POST")] * 20
    )
    clusters.refresh_clusters(spark, feed.topic, output, AVAILABLE_NOW, k=2, decay=0.5)
    delete_last_commit(output)
    history = clusters.refresh_clusters(
        spark, feed.topic, output, AVAILABLE_NOW, k=2, decay=0.5
    )

    assert_rows(
        history,
        [
            (0, 0, 200.0, 0.0, 8, 0.0),
            (2, 0, 203.0, 0.0, 8, 72.0),
            (2, 1, 500.0, 1.0, 20, 0.0),
        ],
    )
    stale_cost = (4 * 6**2 + 20 * (300**2 + 1)) / 24
    assert_rows(
        clusters.cluster_drift(spark, output),
        [(2, stale_cost, stale_cost, 4 * 3**2 / 24)],
    )
    held_out = made_up.make_requests_df(spark, [log_line(status=503, method="POST")])
    assert (
        RequestModel.load(spark, f"{output}/models/batch_id=2")
        .label(held_out)
        .first()
        .centre_status
        == 500
    )


@pytest.fixture
def log_folder(tmp_path) -> str:
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "1 a.log").write_text(
        f"\xa0\t{log_line()}\x1f\n\n{EOF_MARKER}\n", encoding="utf-8"
    )
    (log_dir / "2+b.log.gz").write_bytes(
        gzip.compress(f"{log_line(status=404)}\n{log_line(endpoint='/é')}".encode())
    )
    return str(log_dir)


def test_publish_log_trims_lines_and_sends_eof_marker_last(spark, log_folder, output):
    topic = FolderTopic(output)
    publishing.publish_log(spark, log_folder, topic, instalments=5)
    payloads = [
        row.value.decode()
        for row in topic.read(spark).orderBy("partition_id", "msg_offset").collect()
    ]
    assert payloads == [
        log_line(),
        "",
        EOF_MARKER,
        log_line(status=404),
        log_line(endpoint="/é"),
        EOF_MARKER,
    ]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_publish_then_consume_saves_each_report_to_single_directory(
    spark, log_folder, tmp_path, output, files_per_batch
):
    topic = FolderTopic(str(tmp_path / "topic"), files_per_batch)
    reports = publishing.publish_then_consume(spark, log_folder, topic, output)
    assert_rows(
        reports.select("report", "count"),
        [("endpoint_weekday", 2), ("not_found_years", 1)],
    )
    assert plain.read_saved_column(f"{output}/endpoint_weekday", "endpoint") == [
        "/a",
        "/é",
    ]
    assert plain.read_saved_column(f"{output}/not_found_years", "year") == [2021]


@pytest.mark.parametrize("one_file", [False, True])
def test_consumer_runs_concurrently_with_publisher(
    spark, log_folder, tmp_path, output, monkeypatch, one_file
):
    if one_file:
        log_folder = str(tmp_path / "only.log")
        Path(log_folder).write_text(
            "\n".join([log_line(), log_line(), log_line(endpoint="/é")]),
            encoding="utf-8",
        )
    batch_saved = threading.Event()
    original_save = batch_reports.save_batch_reports

    def save_and_signal(*args):
        original_save(*args)
        batch_saved.set()

    class BlockingTopic(FolderTopic):
        def send(self, payloads):
            super().send(payloads)
            assert batch_saved.wait(TIMEOUT_SECONDS)

    monkeypatch.setattr(batch_reports, "save_batch_reports", save_and_signal)
    topic = BlockingTopic(str(tmp_path / "topic"))
    result = publishing.publish_while_consuming(
        spark, log_folder, topic, output, instalments=2
    )
    assert_rows(result.pair_counts, [("Tuesday", "/a", 2), ("Tuesday", "/é", 1)])
    assert len(list(Path(output, "endpoint_weekday").iterdir())) == 2
    assert result.seconds > 0
