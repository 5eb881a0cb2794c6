"""Report tests on small synthetic logs, with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from logwright.operators.directories import directory_traffic
from logwright.operators.outages import server_outages
from logwright.operators.traffic import status_counts
from logwright.queries.catalog import discover_all_queries
from tests.support import made_up
from tests.support.compare import assert_rows
from tests.support.made_up import NOON, SENT_AT, log_line, make_requests_df

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
APRIL = NOON + 30 * DAY

LINES = [
    log_line("a.example", NOON, "/x", 200, 10),
    log_line("a.example", NOON, "/x", 200, 10),
    log_line("a.example", NOON + DAY, "/y", 404, "-"),
    log_line("a.example", APRIL, "/y", 200, 30),
    log_line("b.example", APRIL, "/y", 500, 60),
    "junk",
    None,
]
INTERVAL = int(SENT_AT.timestamp()) // 10
EXPECTED_MATCH_COUNTS = {
    "host": 5,
    "timestamp": 5,
    "request": 5,
    "status": 5,
    "content_size": 4,
}

EXPECTED = {
    "host_profiles": [
        ("a.example", 4, 2, 3, 1, 50, NOON, APRIL, "/x"),
        ("b.example", 1, 1, 1, 0, 60, APRIL, APRIL, "/y"),
    ],
    "endpoint_profiles": [
        ("/x", 2, 0.4, 1, 0, 0, 10.0, 10),
        ("/y", 3, 0.6, 2, 2, 1, 30.0, 60),
    ],
    "top_endpoints_per_month": [
        ("2021-03", "/x", 2, 1, 0),
        ("2021-03", "/y", 1, 2, 0),
        ("2021-04", "/y", 2, 1, 1),
    ],
    "new_and_returning_hosts": [("2021-03", 1, 1, 0, 0), ("2021-04", 2, 1, 1, 1)],
    "not_found_trend": [
        (date(2021, 3, 2), 2, 0, 0.0, None),
        (date(2021, 3, 3), 1, 1, 1.0, 0.0),
        (date(2021, 4, 1), 2, 0, 0.0, None),
    ],
    "repeated_lines": [(0, LINES[0], 2, 2)],
    "topic_delivery_audit": [(0, 6, 1, 1, 0, 0)],
    "parse_coverage": [
        *(
            ("access_log", pattern, match_count, 7 - match_count)
            for pattern, match_count in EXPECTED_MATCH_COUNTS.items()
        ),
        *(("server_log", pattern, 0, 0) for pattern in EXPECTED_MATCH_COUNTS),
    ],
    "log_table_shape": [("raw", 7, 1, 1), ("parsed", 7, 7, 2)],
    "top_words_per_language": [
        ("en", "all", "planets", 2, 1),
        ("en", "all", "cat", 1, 2),
        ("en", "long", "planets", 2, 1),
        ("de", "all", "katze", 1, 1),
    ],
    "stream_hourly_traffic": [(NOON, 2, 1, 0), (NOON + DAY, 2, 1, 2), (APRIL, 2, 2, 0)],
    "stream_status_once": [(200, 3), (404, 1), (500, 1)],
    "stream_interval_busiest_endpoint": [
        (INTERVAL, "Tuesday", "/x", 2),
        (INTERVAL + 1, "Thursday", "/y", 2),
    ],
    "stream_interval_not_found_years": [(INTERVAL, 2021, 2, 1)],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    messages = [
        (0, n, SENT_AT + timedelta(seconds=4 * n), line.encode())
        for n, line in enumerate(LINES[:5])
    ]
    tables = {
        "access_log": [(n, f"{n % 2}.log", line) for n, line in enumerate(LINES)],
        "log_messages": [*messages, messages[2], (0, 7, SENT_AT, b"end_of_file")],
        "documents": [(1, "The planets, the cat\nplanets", "en"), (2, "Katze", "de")],
        "stop_words": [("the",)],
    }
    data_dir = made_up.write_data_folder(tmp_path_factory.mktemp("worked"), tables)
    return lambda name: discover_all_queries()[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert_rows(run(name), EXPECTED[name])


def test_weekday_hour_traffic_includes_every_hour_of_week(run):
    active_hours = [
        ("Tuesday", 12, 2, 0, 0.0),
        ("Wednesday", 12, 1, 1, 1.0),
        ("Thursday", 12, 2, 1, 0.5),
    ]
    assert_rows(run("weekday_hour_traffic").where("requests > 0"), active_hours)
    assert run("weekday_hour_traffic").count() == 168


def test_status_counts_sorts_by_count_or_status(spark):
    requests = make_requests_df(
        spark, [log_line(status=status) for status in (500, 200, 500)]
    )
    assert [row.status for row in status_counts(requests).collect()] == [500, 200]
    assert [row.status for row in status_counts(requests, by="status").collect()] == [
        200,
        500,
    ]


def test_outage_spans_idle_hours_and_ends_when_error_rate_drops_to_half(spark):
    statuses = {0: [503, 500, 200], 30: [500, 503], 31: [500, 200], 32: [599]}
    lines = [
        log_line(f"h{n}.example", NOON + h * HOUR, "/", s)
        for h in statuses
        for n, s in enumerate(statuses[h])
    ]
    expected = [
        (NOON, NOON + 30 * HOUR, 2, 5, 4, 2, 1, 500),
        (NOON + 32 * HOUR, NOON + 32 * HOUR, 1, 1, 1, 1, 1, 599),
    ]
    assert_rows(server_outages(make_requests_df(spark, lines)), expected)


def test_directory_traffic_rolls_up_subdirectories(spark):
    endpoints = ["/a/", "/a/b?x=/y", "/a/b", "//", "relative/a"]
    lines = [log_line(endpoint=endpoint) for endpoint in endpoints] + [
        log_line("localhost", NOON, "/c", 404, "-")
    ]
    expected = [
        ("/", 0, 5, 1, 4, 1, 1, 40),
        ("/a/", 1, 3, 3, 2, 1, 0, 30),
        ("//", 1, 1, 1, 1, 1, 0, 10),
    ]
    assert_rows(directory_traffic(make_requests_df(spark, lines)), expected)
