"""Edge-case tests for the reports, with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from logwright.operators import profiles, sizes, summary, traffic, trends, visits
from tests.support.compare import assert_rows, collect_rows
from tests.support.made_up import NOON, log_line, make_requests_df

HOST = "a.example.com"
MIDNIGHT = datetime(2021, 3, 3)


def at(seconds: int) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def test_daily_report_groups_by_day_of_month_unless_grain_is_date(spark):
    april = NOON.replace(month=4)
    requests = make_requests_df(
        spark, [log_line(), log_line(time=april), log_line("dotless", april)]
    )
    assert collect_rows(traffic.daily_requests_per_host(requests)) == [(2, 3, 1, 3.0)]
    by_date = traffic.daily_requests_per_host(requests, grain="date")
    assert_rows(by_date, [(date(2021, 3, 2), 1, 1, 1.0), (date(2021, 4, 2), 2, 1, 2.0)])


def test_daily_and_hourly_reports_are_sorted(spark):
    timestamps = [NOON.replace(day=i, hour=i) for i in (10, 2, 21, 1)]
    requests = make_requests_df(
        spark, [log_line(time=timestamp, status=404) for timestamp in timestamps]
    )
    reports = [
        traffic.daily_requests,
        traffic.daily_unique_hosts,
        traffic.daily_requests_per_host,
    ]
    for report in [*reports, traffic.not_found_by_hour]:
        assert [row[0] for row in report(requests).collect()] == [1, 2, 10, 21]


def test_ties_are_broken_by_code_point(spark):
    requests = make_requests_df(
        spark, [log_line(endpoint=path) for path in ("/\U0001f30d", "/～", "/a", "/B")]
    )
    assert [row.endpoint for row in traffic.top_endpoints(requests, n=3).collect()] == [
        "/B",
        "/a",
        "/～",
    ]
    assert collect_rows(
        summary.busiest_pairs(summary.endpoint_weekday_counts(requests))
    ) == [("Tuesday", "/B", 1)]


def test_years_without_404s_are_excluded(spark):
    events = [(2019, 200), (2020, 404), (2020, 404), (2022, 404), (1970, 404)]
    requests = make_requests_df(
        spark,
        [
            log_line(time=NOON.replace(year=year), status=status)
            for year, status in events
        ],
    )
    ranked_years = summary.fewest_not_found_years(
        summary.not_found_year_counts(requests)
    )
    assert collect_rows(ranked_years) == [(1970, 1, 1), (2022, 1, 2), (2020, 2, 3)]


def test_total_bytes_can_exceed_64_bits(spark):
    requests = make_requests_df(spark, [log_line(size=2**63 - 1)] * 3)
    assert {row.total_bytes for row in trends.traffic_rollup(requests).collect()} == {
        Decimal(3 * (2**63 - 1))
    }


def test_percentiles_are_exact_within_a_size_bucket(spark):
    base = 2**60
    requests = make_requests_df(spark, [log_line(size=base + i) for i in range(1, 201)])
    percentiles = sizes.content_size_percentiles(requests, percents=[1, 50, 100])
    assert collect_rows(percentiles) == [(200, 200, base + 2, base + 100, base + 200)]


def test_broken_endpoints_ignores_404_in_same_second_as_last_success(spark):
    responses = [
        ("/same", 0, 200),
        ("/same", 0, 404),
        ("/never", 0, 404),
        ("/gone", -1, 404),
        ("/gone", 0, 200),
    ]
    responses += [("/gone", 1, 404), ("/gone", 2, 404), ("/gone", 3, 304)]
    requests = make_requests_df(
        spark,
        [
            log_line(HOST, at(second), path, status)
            for path, second, status in responses
        ],
    )
    assert collect_rows(profiles.broken_endpoints(requests)) == [
        ("/gone", at(0), at(1), 2, 1)
    ]


def test_gap_equal_to_idle_timeout_does_not_split_session(spark):
    events = [(-900, "/z"), (-900, "/a"), (900, "/b"), (2701, "/c")]
    requests = make_requests_df(
        spark, [log_line(HOST, at(second), path) for second, path in events]
    )
    assert_rows(
        visits.host_sessions(requests),
        [
            (HOST, at(-900), at(900), 3, 0, "/z", "/b"),
            (HOST, at(2701), at(2701), 1, 0, "/c", "/c"),
        ],
    )
    assert_rows(
        visits.endpoint_transitions(requests),
        [("/z", "/a", 1, 0, 1.0), ("/a", "/b", 1, 0, 1.0)],
    )


def test_endpoint_steps_can_span_multiple_days(spark):
    requests = make_requests_df(
        spark, [log_line(HOST, at(day * 86400), f"/{day}") for day in (0, 3, 7)]
    )
    assert collect_rows(visits.endpoint_steps(requests, idle_seconds=3 * 86400)) == [
        ("/0", "/3", 200)
    ]


def test_peak_rate_window_can_span_midnight(spark):
    seconds = [-60, -59, -59, 0, 0, 500, 500, 500, 500]
    requests = make_requests_df(
        spark, [log_line(HOST, at(second)) for second in seconds]
    )
    assert collect_rows(visits.host_peak_rate(requests)) == [(HOST, 4, at(0), 9)]
