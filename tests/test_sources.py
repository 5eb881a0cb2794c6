import gzip
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from logwright.operators.messages import encode_lines, list_payloads
from logwright.queries.quality import log_file_quality
from logwright.sources import scratch
from logwright.sources.file_streams import read_lines_stream
from logwright.sources.literals import create_literal_df
from logwright.sources.parquet import read_table_or_empty, overwrite_batch, save_table
from logwright.sources.text_files import (
    LARGE_FILE_BYTES,
    split_into_batches,
    list_files,
    read_lines,
    unpack_lines,
)
from logwright.sources.topics import MESSAGE_SCHEMA, FolderTopic, KafkaTopic, open_topic
from logwright.streaming.rankings import stream_top_words
from logwright.streaming.runner import AVAILABLE_NOW
from tests.support import made_up, plain
from tests.support.compare import assert_rows

FILES = made_up.make_edge_case_files(0)
FILE_LINES = [
    (name, line)
    for name, content in FILES.items()
    for line in plain.decode_file_lines(name, content)
]
FILE_SCHEMA = "file_name string, content binary"


@pytest.fixture
def log_folder(tmp_path) -> Path:
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    return tmp_path


@pytest.mark.parametrize("large_file_bytes", [LARGE_FILE_BYTES, 100])
def test_read_lines_from_directory(spark, log_folder, large_file_bytes):
    lines = read_lines(spark, str(log_folder), large_file_bytes)
    assert_rows(lines, FILE_LINES)
    assert sum(batch.count() for batch in split_into_batches(lines, 4)) == len(
        FILE_LINES
    )


def test_read_lines_from_path_list(spark, log_folder):
    names = ["unix.log", "members.log.gz"]
    lines = read_lines(spark, [str(log_folder / name) for name in names])
    assert_rows(lines, [row for row in FILE_LINES if row[0] in names])


@pytest.mark.parametrize("spread", [False, True])
def test_unpack_lines_from_binary_content(spark, spread):
    empty_file_rows = [
        (name, None) for name in ("empty.log", "empty.log.gz", "only-mark.log")
    ]
    files = create_literal_df(spark, FILES.items(), FILE_SCHEMA)
    assert_rows(unpack_lines(files, spread), FILE_LINES + empty_file_rows)


def test_large_gzip_file_is_split_across_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    content = gzip.compress(
        "".join(f"é{number}\r\n\r\n" for number in range(500_000)).encode()
    )
    (tmp_path / "large.log.gz").write_bytes(content)
    unpacked_lines = unpack_lines(
        create_literal_df(spark, [("large.log.gz", content)], FILE_SCHEMA), spread=True
    )
    for lines in (
        unpacked_lines,
        read_lines(spark, str(tmp_path), large_file_bytes=1000),
    ):
        with_partition_id = lines.withColumn("task", spark_partition_id())
        total, distinct, num_partitions = with_partition_id.agg(
            count("*"), count_distinct("value"), count_distinct("task")
        ).first()
        assert (total, distinct) == (1_000_000, 500_001)
        assert num_partitions > 1


def test_only_skewed_files_are_shuffled(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    line_counts = {f"{number}.log.gz": 100 for number in range(10)} | {
        "huge.log.gz": 50_000
    }
    for name, line_count in line_counts.items():
        (tmp_path / name).write_bytes(
            gzip.compress("\n".join(map(str, range(line_count))).encode())
        )
    lines = read_lines(spark, str(tmp_path), large_file_bytes=10).withColumn(
        "task", spark_partition_id()
    )
    file_stats = lines.groupBy("file_name").agg(count("*"), count_distinct("task") > 1)
    assert_rows(
        file_stats,
        [
            (name, line_count, name == "huge.log.gz")
            for name, line_count in line_counts.items()
        ],
    )


def test_log_file_quality(spark, data_dir):
    expected = []
    for name, lines in plain.read_log_file_lines(data_dir).items():
        requests = [plain.parse(line) for line in lines]
        invalid_count = sum(
            None in (request.time, request.endpoint, request.status)
            for request in requests
        )
        timestamps = [request.time for request in requests if request.time]
        expected.append(
            (
                name,
                len(lines),
                invalid_count,
                min(timestamps, default=None),
                max(timestamps, default=None),
            )
        )
    assert_rows(log_file_quality(spark, data_dir), expected)


SPECIAL_FILE_NAMES = [
    "a1.log",
    "_a.log",
    ".b.log.gz",
    "a[1].log",
    "12:30.log",
    "_k=v.log",
    "{x}*?\\.log",
    "_%41 é+#",
    "n" * 240,
]


def write_named_files(directory: Path, names: list[str]) -> str:
    directory.mkdir(exist_ok=True)
    for name in names:
        content = f"word{SPECIAL_FILE_NAMES.index(name)}".encode()
        (directory / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    for name in ("_SUCCESS", ".other.log.crc", "late.log._COPYING_"):
        (directory / name).write_text("bookkeeping")
    return str(directory)


def test_files_with_special_names_are_read_once(spark, tmp_path):
    input_dir = write_named_files(tmp_path / "odd names", SPECIAL_FILE_NAMES)
    expected = [
        (name, f"word{number}") for number, name in enumerate(SPECIAL_FILE_NAMES)
    ]
    assert_rows(read_lines(spark, input_dir), expected)
    assert_rows(
        list_files(spark, input_dir).select("file_name"),
        [(name,) for name in SPECIAL_FILE_NAMES],
    )
    assert_rows(
        read_lines(spark, [f"{input_dir}/{name}" for name in SPECIAL_FILE_NAMES[1:]]),
        expected[1:],
    )
    assert_rows(read_lines(spark, f"{input_dir}/12:30.log"), expected[4:5])
    assert sum(
        batch.count() for batch in split_into_batches(read_lines(spark, input_dir), 3)
    ) == len(SPECIAL_FILE_NAMES)


def test_glob_matches_hidden_files(spark, tmp_path):
    input_dir = write_named_files(tmp_path / "logs", SPECIAL_FILE_NAMES[:3])
    assert_rows(
        read_lines(spark, f"{input_dir}/*.log"),
        [("a1.log", "word0"), ("_a.log", "word1")],
    )
    assert read_lines(spark, f"{tmp_path}/lo*").count() == 3


def test_files_with_special_names_are_streamed_once_across_restarts(
    spark, tmp_path, output
):
    for new_files in (SPECIAL_FILE_NAMES[::2], SPECIAL_FILE_NAMES[1::2], []):
        input_dir = write_named_files(tmp_path / "odd names", new_files)
        top_words = stream_top_words(
            read_lines_stream(spark, input_dir, max_files_per_batch=1),
            output,
            AVAILABLE_NOW,
        )
    assert_rows(
        top_words.select("word", "count"),
        [(f"word{number}", 1) for number in range(len(SPECIAL_FILE_NAMES))],
    )


def test_overwrite_batch_replaces_only_its_own_partition(spark, output):
    assert read_table_or_empty(spark, output, "id bigint").isEmpty()
    for batch_id, row_count in [(0, 1), (1, 3), (1, 2)]:
        overwrite_batch(spark.range(row_count), output, "ids", batch_id)
    assert_rows(
        read_table_or_empty(spark, f"{output}/ids", "batch_id int, id bigint"),
        [(0, 0), (1, 0), (1, 1)],
    )


def test_save_table_does_not_overwrite_existing_directory(spark, log_folder):
    with pytest.raises(AnalysisException, match="already exists"):
        save_table(spark.range(1), str(log_folder))
    assert sorted(path.name for path in log_folder.iterdir()) == sorted(FILES)


def test_temporary_scratch_removes_only_paths_created_in_its_scope(spark):
    outer_df = scratch.materialize(spark.range(3), "outside")
    with scratch.temporary_scratch(spark):
        inner_path = Path(scratch.new_scratch_path(spark, "inside"))
        inner_path.mkdir()
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch.new_scratch_path(spark, "x")
    second = scratch.new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.new_scratch_path(spark, "x")


def test_folder_topic_partition_offset_pairs_are_unique_across_sends(spark, output):
    topic = FolderTopic(output)
    for _ in range(2):
        topic.send(encode_lines(made_up.make_lines_df(spark, ["a"] * 20)))
    assert (
        topic.read(spark).select("partition_id", "msg_offset").distinct().count() == 40
    )


def test_topic_round_trip_trims_lines(spark, output):
    topic = FolderTopic(output)
    topic.send(encode_lines(made_up.make_lines_df(spark, ["\t é  b\xa0", " ", None])))
    assert_rows(list_payloads(topic.read(spark)), [("é  b", 5), ("", 0), ("", 0)])


def test_open_topic_parses_uris():
    assert open_topic("hdfs://namenode/topics/logs", 5) == FolderTopic(
        "hdfs://namenode/topics/logs", 5
    )
    assert open_topic("kafka://a:9092,b:9092/logs", 5) == KafkaTopic(
        "a:9092,b:9092", "logs", 5
    )
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic("kafka://a:9092")


def test_kafka_options():
    default_options = {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "logs",
        "startingOffsets": "earliest",
    }
    assert KafkaTopic("a:9092", "logs").reader_options() == default_options
    rate_limited = KafkaTopic(
        "a:9092", "logs", max_messages_per_batch=5, group_id="reports"
    )
    assert rate_limited.reader_options() == default_options | {
        "maxOffsetsPerTrigger": "5",
        "kafka.group.id": "reports",
    }
    assert rate_limited.writer_options() == {
        "kafka.bootstrap.servers": "a:9092",
        "topic": "logs",
    }


def test_kafka_consumer_group_options():
    topic = open_topic(
        "kafka://a:9092/logs",
        None,
        "replay",
        {0: 5, 1: 7},
        {"kafka.security.protocol": "SSL"},
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "logs",
        "startingOffsets": '{"logs": {"0": 5, "1": 7}}',
        "kafka.group.id": "replay",
        "kafka.security.protocol": "SSL",
    }
    assert topic.writer_options()["kafka.security.protocol"] == "SSL"


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = KafkaTopic.as_messages(
        create_literal_df(
            spark, [(None, b"line", "logs", 2, 7, made_up.SENT_AT)], schema
        )
    )
    assert messages.dtypes == create_literal_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert_rows(messages, [(2, 7, made_up.SENT_AT, b"line")])
