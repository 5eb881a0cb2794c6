import gzip
import logging
from itertools import chain
from pathlib import Path

import pytest

from logwright.operators.visits import host_sessions
from logwright.plans.endpoint_report import EndpointReport
from logwright.plans.log_analysis import (
    analyse_log,
    save_malformed_lines,
    aggregate_log_lines,
)
from logwright.plans.log_archive import archive_log_files
from logwright.plans.log_summary import save_endpoint_weekday_report, summarise_logs
from logwright.plans.request_table import load_request_table
from logwright.plans.response_times import save_response_time_reports
from logwright.queries.summary import merge_endpoint_counts
from logwright.sources.literals import create_literal_df
from logwright.sources.running_table import IncrementalTable
from logwright.sources.text_files import read_lines, with_line_ids
from tests.support import made_up, plain
from tests.support.compare import assert_rows
from tests.support.made_up import NOON, make_lines_df, log_line

LINES = [
    log_line(),
    log_line(status=404, size="-"),
    log_line("b.example", NOON.replace(year=2020), "/b"),
    "junk",
    None,
]
TEXT = "".join(f"{line or ''}\n" for line in LINES).encode()


def test_analysis_profiles_gzip_log_and_builds_reports(spark, tmp_path):
    log_path = tmp_path / "access.log.gz"
    log_path.write_bytes(gzip.compress(TEXT))
    analysis = analyse_log(spark, str(log_path))

    assert (analysis.null_lines, analysis.malformed_lines) == (1, 3)
    assert {("host", 2, 2), ("content_size", 3, 0)} <= set(
        analysis.null_profile.collect()
    )
    reports = {(row.report, row.label): row.value for row in analysis.reports.collect()}
    expected = {
        ("totals", "lines"): 5,
        ("totals", "statuses"): 3,
        ("size", "mean"): 4,
        ("status", "null"): 2,
        ("top_hosts", "a.example.com"): 2,
        ("not_found_hours", "12"): 1,
        ("daily_hosts", "2"): 2,
        ("daily_average", "2"): 1.5,
    }
    assert expected.items() <= reports.items()


def test_summary_reads_plain_and_gzip_and_counts_rows(spark, tmp_path):
    # The invalid UTF-8 bytes are synthetic test data.
    (tmp_path / "a.log").write_bytes(TEXT + b"\xff\xfe not text\n")
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(TEXT))
    result = summarise_logs(
        spark, [str(tmp_path / "a.log"), str(tmp_path / "b.log.gz")]
    )
    assert (result.raw_rows, result.parsed_rows) == (11, 6)
    assert_rows(
        result.reports,
        [
            ("endpoint_weekday", 1, "Tuesday", "/a", None, 4),
            ("endpoint_weekday", 2, "Monday", "/b", None, 2),
            ("not_found_years", 1, None, None, 2021, 2),
        ],
    )


def test_malformed_line_count_is_returned_and_logged(spark, output, caplog):
    caplog.set_level(logging.INFO, "logwright")
    assert save_malformed_lines(make_lines_df(spark, LINES), output).total == 3
    assert "3 lines lack" in caplog.text


def test_saved_report_is_sorted_across_part_files(spark, output, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    save_endpoint_weekday_report(
        make_lines_df(spark, made_up.make_edge_case_log(0)), output
    )
    assert len(list(Path(output).glob("part-*"))) > 1
    counts = plain.read_saved_column(output, "count")
    assert counts == sorted(counts, reverse=True)


def test_reload_overwrites_request_table(spark, output):
    load_request_table(
        make_lines_df(spark, [log_line(time=NOON.replace(year=1999)), "old junk"]),
        output,
    )
    loaded = load_request_table(make_lines_df(spark, LINES), output)
    assert_rows(
        loaded.requests.select("line_id", "content_size", "year"),
        [(0, 10, 2021), (1, 0, 2021), (2, 10, 2020)],
    )
    assert_rows(loaded.quarantine, [(3, "junk"), (4, None)])
    assert sorted(
        path.name for path in Path(output, "log/part=requests").iterdir()
    ) == ["year=2020", "year=2021"]


def test_reports_run_on_request_table_loaded_from_files(spark, tmp_path, output):
    (tmp_path / "a.log").write_text(
        "\n".join(log_line(endpoint=endpoint) for endpoint in ("/c", "/a", "/b"))
    )
    loaded = load_request_table(
        with_line_ids(read_lines(spark, str(tmp_path / "a.log"))), output
    )
    assert_rows(
        host_sessions(loaded.requests),
        [("a.example.com", NOON, NOON, 3, 0, "/c", "/b")],
    )


def test_merged_counts_match_full_recomputation(spark, data_dir):
    archived_counts = plain.pair_counts(
        row["value"] for row in plain.table(data_dir, "access_log")
    )
    incoming_counts = plain.pair_counts(
        chain.from_iterable(plain.read_log_file_lines(data_dir).values())
    )
    change_types = {
        (True, False): "kept",
        (False, True): "inserted",
        (True, True): "updated",
    }
    total_counts = archived_counts + incoming_counts
    expected = [
        (*pair, count, change_types[pair in archived_counts, pair in incoming_counts])
        for pair, count in total_counts.items()
    ]
    assert_rows(merge_endpoint_counts(spark, data_dir), expected)


def make_log_files_df(spark, *file_names):
    content = f"{log_line()}\n{log_line(endpoint='/new')}".encode()
    return create_literal_df(
        spark,
        [(name, content) for name in file_names],
        "file_name string, content binary",
    )


@pytest.fixture
def report(spark, output) -> EndpointReport:
    endpoint_report = EndpointReport(spark, output)
    endpoint_report.store_archive(make_lines_df(spark, [log_line()]))
    return endpoint_report


def test_file_merge_is_idempotent(spark, output, report):
    report.merge_files(make_log_files_df(spark, "1.log"))
    EndpointReport(spark, output).merge_files(
        make_log_files_df(spark, "1.log", "2.log")
    )
    EndpointReport(spark, output).merge_files(
        make_log_files_df(spark, "2.log", "1.log")
    )
    assert_rows(
        report.read(),
        [("Tuesday", "/a", 3, "updated"), ("Tuesday", "/new", 2, "inserted")],
    )


def test_merge_can_be_retried_after_partial_failure(spark, output, report, monkeypatch):
    def fail_append(*_):
        raise OSError("made-up failure before the ledger is written")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(IncrementalTable, "append", fail_append)
        report.merge_files(make_log_files_df(spark, "1.log"))
    assert_rows(report.read(), [("Tuesday", "/a", 1, "kept")])

    EndpointReport(spark, output).merge_files(make_log_files_df(spark, "1.log"))
    assert_rows(
        report.read(),
        [("Tuesday", "/a", 2, "updated"), ("Tuesday", "/new", 1, "inserted")],
    )


def test_store_archive_raises_if_archive_exists(spark, report):
    with pytest.raises(FileExistsError):
        report.store_archive(make_lines_df(spark, LINES))


def test_analysis_scans_input_once_and_builds_reports_from_aggregates(
    spark, tmp_path, capsys
):
    (tmp_path / "access.log").write_bytes(TEXT * 100)
    aggregates_df = aggregate_log_lines(read_lines(spark, str(tmp_path)))
    aggregates_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange"), aggregates_df.count()) == (
        1,
        1,
        10,
    )
    assert all(
        "/tallies-" in path
        for path in analyse_log(spark, str(tmp_path)).reports.inputFiles()
    )


def test_merge_deduplicates_by_file_name_and_skips_processed_files(
    spark, tmp_path, output
):
    input_dirs = [tmp_path / "east", tmp_path / "west"]
    for input_dir in input_dirs:
        input_dir.mkdir()
        (input_dir / "same.log.gz").write_bytes(gzip.compress(log_line().encode()))
    EndpointReport(spark, output).merge_paths(list(map(str, input_dirs)))
    # Corrupt the processed file so that any attempt to read it again fails.
    (input_dirs[0] / "same.log.gz").write_bytes(b"not gzip")
    (input_dirs[0] / "_new.log").write_text(log_line())
    EndpointReport(spark, output).merge_paths(str(input_dirs[0]))
    assert_rows(
        EndpointReport(spark, output).read(), [("Tuesday", "/a", 2, "inserted")]
    )


def test_archive_deduplicates_files_and_is_overwritten_on_rerun(
    spark, tmp_path, output
):
    input_dir = tmp_path / "shipped"
    input_dir.mkdir()
    text = f"{log_line()}\n\n\ufeffjunk"
    (input_dir / "a.log").write_text(text, encoding="utf-8")
    (input_dir / "b.log.gz").write_bytes(
        gzip.compress(f"\ufeff{text}\n".replace("\n", "\r\n").encode())
    )
    (input_dir / "part.log").write_text(log_line())
    for _ in range(2):
        archive = archive_log_files(spark, str(input_dir), output)
        assert_rows(
            archive.lines,
            [("2021-03", log_line())] * 2
            + [("unknown", ""), ("unknown", "\ufeffjunk")],
        )
        assert archive.copies.collect() in ([("a.log", 3)], [("b.log.gz", 3)])
    assert all(
        path.suffix == ".gz" for path in Path(output).glob("lines/month=*/part-*")
    )


def test_response_time_reports_match_hand_computed_values(spark, tmp_path, output):
    lines = [
        f'{log_line(status=500)} "-" "robot" {response_time}'
        for response_time in (30_001, 30_000, 7, 2**63)
    ]
    (tmp_path / "server.log").write_text(
        "\n".join([*lines, f'{log_line(status="099")} "/from" ""', "junk"])
    )
    reports_df = save_response_time_reports(spark, str(tmp_path / "server.log"), output)
    assert reports_df.collect() == [
        ("agent", "robot", 4, 4, 3, 30_000, 30_001, 30_001),
        ("endpoint", "/a", 5, 4, 3, 30_000, 30_001, 30_001),
        ("referrer", "/from", 1, 0, 0, None, None, None),
        ("status", "99", 1, 0, 0, None, None, None),
        ("status", "500", 4, 4, 3, 30_000, 30_001, 30_001),
    ]
