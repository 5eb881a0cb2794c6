"""Check the properties of executed physical plans that determine query scalability."""

import re

import pytest

from logwright.queries import (
    parsing,
    profiles,
    quality,
    sizes,
    summary,
    traffic,
    trends,
    visits,
    words,
)


@pytest.fixture
def executed_plan(spark, sample_data, capsys):
    def get_executed_plan(query) -> str:
        result_df = query(spark, sample_data)
        result_df.collect()
        capsys.readouterr()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize(
    ("query", "patterns"),
    [
        (parsing.parse_access_log, 5),
        (parsing.not_ok_requests, 4),
        (summary.busiest_endpoint_weekday, 2),
        (traffic.daily_requests_per_host, 2),
        (traffic.top_not_found_hosts, 2),
        (trends.traffic_rollup, 4),
        (trends.top_endpoints_per_month, 2),
        (trends.not_found_trend, 2),
        (sizes.content_size_percentiles, 2),
        (profiles.host_profiles, 5),
        (visits.host_sessions, 4),
        (visits.host_peak_rate, 2),
    ],
)
def test_log_is_scanned_once_and_each_field_is_extracted_once(
    executed_plan, query, patterns
):
    plan = executed_plan(query)
    assert plan.count("FileScan") == 1
    assert plan.count("regexp_extract(") == patterns
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [parsing.first_log_lines, traffic.top_hosts, summary.busiest_endpoint_weekday],
)
def test_top_n_queries_avoid_global_sort(executed_plan, query):
    plan = executed_plan(query)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        summary.busiest_endpoint_per_weekday,
        trends.top_endpoints_per_month,
        words.top_words_per_language,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(executed_plan, query):
    assert re.search("WindowGroupLimit .* Partial", executed_plan(query))


def test_scan_prunes_columns_and_pushes_down_404_filter(executed_plan):
    plan = executed_plan(traffic.top_not_found_endpoints)
    assert "StringContains(value,404)" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_duplicate_lines_are_prefiltered_before_shuffle_on_text(executed_plan):
    plan = executed_plan(quality.repeated_lines)
    assert plan.index("BroadcastHashJoin") > plan.rindex(
        "Exchange hashpartitioning(value"
    )


def test_words_are_normalised_after_pre_aggregation(executed_plan):
    plan = executed_plan(words.top_words_per_language)
    assert plan.count("regexp_replace") == 1
    assert plan.index("regexp_replace") < plan.rindex("Exchange hashpartitioning")
