import random
import time
from datetime import datetime

import pytest

from logwright.functions import calendar
from logwright.functions.log_fields import EXTENDED_LOG
from logwright.operators import parsing
from tests.support import made_up, plain
from tests.support.compare import assert_rows, collect_rows
from tests.support.made_up import NOON, make_lines_df, log_line, make_requests_df

LOG_LINE_PREFIX = "a.example.com - - [02/Mar/2021:12:00:00 +0530] "


def test_parses_all_fields_from_well_formed_line(spark):
    expected = (0, "a.example.com", "GET", "/a", "HTTP/1.1", 200, 10, NOON)
    assert collect_rows(make_requests_df(spark, [log_line()])) == [expected]


def test_unparseable_lines_are_retained_with_null_fields(spark):
    assert_rows(
        make_requests_df(spark, [None, "", "junk"]),
        [(n, *[None] * 7) for n in range(3)],
    )


def test_fields_match_reference_parser_on_corrupted_lines(spark):
    # These lines are synthetic and randomly corrupted.
    rng = random.Random(0)
    lines = made_up.make_edge_case_log(0)
    for _ in range(4):
        lines += [made_up.corrupt_line(line or "", rng) for line in lines]
    lines += [
        "".join(rng.choices('"" \t.1a', k=rng.randrange(14))) for _ in range(20_000)
    ]
    parsed_df = parsing.parse_lines(
        make_lines_df(spark, lines).repartition(4),
        plain.Request._fields,
        keep=["value"],
    )
    assert_rows(parsed_df, [(line, *plain.parse(line)) for line in lines])


@pytest.mark.parametrize(
    ("rest", "expected"),
    [
        ('"POST /b HTTP/1.1" 404 -', ("POST", "/b", "HTTP/1.1", 404, None)),
        ('"GET /a" 200 7', ("GET", "/a", None, 200, 7)),
        ('"GET /a 123 HTTP/1.0" 404 1', (None, None, None, 404, 1)),
        (
            '"GET /a HTTP/1.1" 200 3000000000',
            ("GET", "/a", "HTTP/1.1", 200, 3_000_000_000),
        ),
        (
            '"GET /a HTTP/1.1" 200 12 "-" "agent/1.0" 987',
            ("GET", "/a", "HTTP/1.1", 200, 12),
        ),
        ('"GET /a HTTP/1.1" 200 12 ', ("GET", "/a", "HTTP/1.1", 200, None)),
    ],
)
def test_extended_format_parses_status_and_size_after_request(spark, rest, expected):
    parsed_df = parsing.parse_lines(
        make_lines_df(spark, [LOG_LINE_PREFIX + rest]), log_format=EXTENDED_LOG
    )
    assert collect_rows(parsed_df) == [("a.example.com", *expected, NOON)]


def test_only_extended_format_accepts_dotless_hosts(spark):
    lines_df = make_lines_df(spark, [log_line("localhost")])
    assert collect_rows(parsing.parse_lines(lines_df, ["host"])) == [(None,)]
    assert collect_rows(
        parsing.parse_lines(lines_df, ["host"], log_format=EXTENDED_LOG)
    ) == [("localhost",)]


@pytest.mark.parametrize(
    "line",
    [LOG_LINE_PREFIX + '"GET /' + "a" * 300_000, "a." * 150_000],
    ids=["cut request", "dots"],
)
def test_long_malformed_lines_do_not_cause_catastrophic_backtracking(spark, line):
    start = time.monotonic()
    assert make_requests_df(spark, [line]).first().endpoint is None
    assert time.monotonic() - start < 10


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "Pacific/Apia", "Asia/Kolkata"]
)
def test_calendar_fields_ignore_session_time_zone(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    dst_gap_time = datetime(2021, 3, 14, 2, 30)
    skipped_day_time = datetime(2011, 12, 30, 0, 10)
    requests_df = make_requests_df(
        spark, [log_line(time=dst_gap_time), log_line(time=skipped_day_time), "junk"]
    ).select("time")
    calendar_df = parsing.with_calendar(requests_df).withColumn(
        "hour_start", calendar.hour_start("time")
    )
    assert collect_rows(calendar_df) == [
        (dst_gap_time, 2021, 14, 2, 1, "Sunday", datetime(2021, 3, 14, 2)),
        (skipped_day_time, 2011, 30, 0, 6, "Friday", datetime(2011, 12, 30)),
        (None,) * 7,
    ]


def test_parse_not_found_ignores_404_outside_status_field(spark):
    lines_df = make_lines_df(
        spark,
        [
            log_line(endpoint="/404"),
            log_line(size=404),
            log_line(endpoint="/gone", status=404),
        ],
    )
    assert collect_rows(parsing.parse_not_found(lines_df, ["endpoint"])) == [
        ("/gone", 404)
    ]


def test_filters_by_status_and_fills_null_content_size(spark):
    requests_df = make_requests_df(
        spark,
        [log_line(), log_line(status=201), log_line(status=404, size="-"), "junk"],
    )
    assert_rows(parsing.filter_not_ok(requests_df).select("status"), [(201,), (404,)])
    assert_rows(parsing.filter_status(requests_df, 201).select("line_id"), [(1,)])
    assert_rows(
        parsing.fill_content_size(requests_df, -1).select("content_size"),
        [(10,), (10,), (-1,), (-1,)],
    )


def test_request_pattern_matches_reference_parser_on_random_text(spark):
    rng = random.Random(7)
    lines = [
        "".join(rng.choices('""" \tab', k=rng.randrange(16))) for _ in range(30_000)
    ]
    expected = [
        (n, request.method, request.endpoint, request.protocol)
        for n, request in enumerate(map(plain.parse, lines))
    ]
    assert_rows(
        make_requests_df(spark, lines).select(
            "line_id", "method", "endpoint", "protocol"
        ),
        expected,
    )


@pytest.mark.parametrize("junk", ['"', '"a ', 'x"'])
def test_lines_with_many_quotes_parse_in_linear_time(spark, junk):
    start = time.monotonic()
    assert (
        make_requests_df(spark, [junk * 300_000, f'"{"a " * 300_000}'])
        .select("endpoint")
        .collect()
    )
    assert time.monotonic() - start < 10
