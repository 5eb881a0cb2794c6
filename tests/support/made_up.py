"""Synthetic test data. All hosts, paths and texts are fictitious, and many records are deliberately malformed."""

import gzip
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logwright.functions.text import ENGLISH_STOP_WORDS
from logwright.operators.parsing import parse_lines
from logwright.sources.literals import create_literal_df

SENT_AT = datetime(2025, 1, 6, 9, tzinfo=timezone.utc)
NOON = datetime(2021, 3, 2, 12)

_UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_MESSAGE_SCHEMA = pa.schema(
    {
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "sent_at": _UTC_TIMESTAMP_TYPE,
        "value": pa.binary(),
    }
)
SCHEMAS = {
    "access_log": pa.schema(
        {"line_id": pa.int64(), "file_name": pa.string(), "value": pa.string()}
    ),
    "server_log": pa.schema({"line_id": pa.int64(), "value": pa.string()}),
    "log_messages": _MESSAGE_SCHEMA,
    "drifting_messages": _MESSAGE_SCHEMA,
    "log_files": pa.schema(
        {
            "file_name": pa.string(),
            "modified_at": _UTC_TIMESTAMP_TYPE,
            "content": pa.binary(),
        }
    ),
    "corpus_lines": pa.schema({"line_id": pa.int64(), "value": pa.string()}),
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "stop_words": pa.schema({"word": pa.string()}),
}

# Times shortly before midnight, a DST gap, the Unix epoch and the Gregorian cutover, plus both ends of the datetime range.
_BOUNDARY_TIMES = [
    datetime(2020, 12, 31, 23, 30),
    datetime(2021, 1, 31, 23, 59),
    datetime(2021, 3, 14, 1, 59),
    datetime(1969, 12, 31, 23, 59),
    datetime(1582, 10, 9, 23, 45),
    datetime(1, 1, 1),
    datetime(9999, 12, 30),
    *(datetime(year, 6, 1) for year in range(2001, 2010)),
]
_GAP_SECONDS = [0, 0, 0, 1, 1, 30, 59, 60, 900, 1799, 1800, 1801]
_HOSTS = ["proxy.example.com"] * 4 + [
    "a.example.com",
    "A.EXAMPLE.COM",
    "10.0.0.1",
    "é.example",
    "localhost",
    "::1",
]
_ENDPOINTS = [
    "/",
    "/",
    "/a",
    "/A",
    "/a?b=1",
    "/\uff5e",
    "/\U0001f30d",
    '/"quoted"',
    "/two words",
    "/x 404 y",
]
_METHODS = ["GET", "GET", "GET", "POST", "PUT", "get"]
_STATUSES = [200, 200, 200, 201, 304, 404, 404, 500, "007"]
_SIZES = [
    "-",
    0,
    1,
    198,
    199,
    6236,
    3_000_000_000,
    2**53 + 1,
    2**63 - 1,
    2**63,
    "0000000000000000000000042",
]
_INVALID_TIMESTAMPS = [
    "31/Feb/2021:10:00:00",
    "29/Feb/1900:10:00:00",
    "00/Jan/2021:10:00:00",
    "01/Jan/0000:10:00:00",
    "01/JAN/2021:10:00:00",
    "01/001/2021:10:00:00",
    "01/Jan/2021:24:00:00",
    "01/Jan/2021:10:60:00",
    "01/Jan/2021:10:00:60",
]
_NOISE = [
    " ",
    "  ",
    "\t",
    "\v",
    "\f",
    '"',
    '" "',
    "[",
    ".",
    "\xa0",
    "\x85",
    "\u2028",
    "\x1c",
    " 404 ",
    "４０４",
]
_TOKENS = (
    "The cat, CAT because, planet, planets well-known café İz \u212aelvin 42 --".split()
)


def log_line(
    host="a.example.com", time=NOON, endpoint="/a", status=200, size=10, method="GET"
) -> str:
    """Build a well-formed access log line. `time` is a datetime or a preformatted timestamp string."""
    timestamp = (
        time
        if isinstance(time, str)
        else f"{time:%d/%b}/{time.year:04d}:{time:%H:%M:%S}"
    )
    return (
        f'{host} - - [{timestamp} -0400] "{method} {endpoint} HTTP/1.1" {status} {size}'
    )


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return create_literal_df(spark, enumerate(lines), "line_id bigint, value string")


def make_requests_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return parse_lines(make_lines_df(spark, lines), keep=["line_id"])


def corrupt_line(line: str, rng: random.Random) -> str:
    split_index = rng.randrange(len(line) + 1)
    noise = rng.choice(_NOISE)
    head = line[:split_index]
    tail = line[split_index:]
    return rng.choice(
        [
            head,
            tail,
            head + line,
            head + noise + tail,
            head + tail[1:],
            noise + line,
            line + noise,
        ]
    )


def make_edge_case_log(seed: int) -> list[str | None]:
    """Generate shuffled log lines with timestamps clustered around every time boundary the reports use."""
    rng = random.Random(seed)
    lines = [
        None,
        None,
        "",
        "",
        "   ",
        "junk",
        "end_of_file",
        log_line(endpoint="/" + "long" * 500)[:-20],
    ]
    lines += [log_line(time=timestamp, status=404) for timestamp in _INVALID_TIMESTAMPS]
    for time in _BOUNDARY_TIMES:
        for _ in range(60):
            time += timedelta(seconds=rng.choice(_GAP_SECONDS))
            endpoint = rng.choice(
                [
                    *_ENDPOINTS,
                    f"/rare/{rng.randrange(40)}",
                    f"/rare/{rng.randrange(40)}",
                ]
            )
            host, status, size, method = map(
                rng.choice, (_HOSTS, _STATUSES, _SIZES, _METHODS)
            )
            line = log_line(host, time, endpoint, status, size, method) + rng.choice(
                ["", "", "", ' "-" "agent" 7']
            )
            lines += [
                corrupt_line(line, rng) if rng.random() < 0.2 else line
            ] * rng.choice([1, 1, 1, 1, 2])
    lines += [log_line("proxy.example.com", status=404)] * (len(lines) // 2)
    rng.shuffle(lines)
    return ["\ufeff" + log_line(), *lines]


def make_edge_case_texts(seed: int, separators: Sequence[str]) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = _TOKENS * 10 + [f"{'w' * rng.randrange(1, 8)}{i}" for i in range(300)]
    texts = [
        "".join(rng.choice(vocabulary) + rng.choice(separators) for _ in range(size))
        for size in range(90)
    ]
    return [None, "", " ", *texts, texts[-1]]


def make_edge_case_messages(seed: int) -> list[tuple]:
    """Generate messages with duplicates, offset gaps, mid-stream and near-miss EOF markers, and an EOF-only partition."""
    rng = random.Random(seed)
    offsets = {0: 3_000_000_000, 1: -70, 7: 65_500}
    messages = [(9, 0, SENT_AT, b"end_of_file")]
    for line in [
        *make_edge_case_log(seed),
        "END_OF_FILE",
        " end_of_file",
        "end_of_file",
    ]:
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 40 + [2, 70_000])
        sent_at = SENT_AT + timedelta(seconds=rng.choice([0, 9.999999, 10, 25, 61]))
        message = (
            partition,
            offsets[partition],
            sent_at,
            None if line is None else line.encode(),
        )
        messages += [message] * rng.choice([1] * 9 + [3])
    rng.shuffle(messages)
    return messages


def make_edge_case_files(seed: int) -> dict[str, bytes]:
    lines = [(line or "").encode() for line in make_edge_case_log(seed)]
    bom = "\ufeff".encode()
    return {
        "unix.log": b"\n".join(lines[:300]) + b"\n",
        "copy of unix.log": b"\n".join(lines[:300]) + b"\n",
        "windows+100%.log": bom + b"\r\n".join(lines[300:600]),
        "mac[é].log": b"\r".join(lines[600:700]) + b"\r\r",
        "members.log.gz": gzip.compress(bom + b"\n".join(lines[700:900]) + b"\r")
        + gzip.compress(b"\n" + lines[0]),
        "blank.log": b"\n",
        "empty.log": b"",
        "empty.log.gz": gzip.compress(b""),
        "only-mark.log": bom,
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    files = make_edge_case_files(4)
    documents = make_edge_case_texts(6, [" ", "\n", "\r\n", "\r", "\t"])
    return {
        "access_log": [
            (97 * n - 500, ["a.log", "b.log.gz"][n % 2], line)
            for n, line in enumerate(make_edge_case_log(1))
        ],
        "server_log": list(enumerate(make_edge_case_log(2))),
        "log_messages": make_edge_case_messages(3),
        "log_files": [
            (name, SENT_AT - timedelta(days=400 * n), files[name])
            for n, name in enumerate(files)
        ],
        "corpus_lines": list(
            enumerate(make_edge_case_texts(5, [" "] * 6 + ["  ", "\t", "\xa0"]))
        ),
        "documents": [
            (n, text, ["en", "EN", None][n % 3]) for n, text in enumerate(documents)
        ],
        "stop_words": [(word,) for word in ENGLISH_STOP_WORDS],
    }


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    schema = SCHEMAS[table_name]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_data_folder(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
