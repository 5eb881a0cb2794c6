import pytest

from logwright import cli
from tests.support.compare import assert_rows
from tests.support.made_up import log_line


@pytest.fixture
def run(spark, tmp_path, odd_data, capsys):
    """Write a small log to `{dir}/logs` and provide a function that runs a CLI command and returns its stdout."""
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log").write_text(
        f"{log_line()}\n{log_line(status=404)}\n"
    )

    def run_command(command: str) -> str:
        cli.main([arg.format(dir=tmp_path, data=odd_data) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("query endpoint_profiles {data}", "mean_size"),
        ("top-words {dir}/logs --words 2 --min-length 7", "aexamplecom"),
        ("spread {dir}/logs --output {dir}/out --shards 2", "shard"),
        ("analyse {dir}/logs", "daily_average"),
        ("summarise {dir}/logs", "Tuesday"),
        ("load-requests {dir}/logs --output {dir}/out", "2021-03-02 12:00:00"),
        (
            "publish-then-consume {dir}/logs --topic {dir}/topic --output {dir}/out",
            "not_found_years",
        ),
        (
            "publish-while-consuming {dir}/logs --topic {dir}/topic --output {dir}/out",
            "Tuesday",
        ),
        ("response-time {dir}/logs --output {dir}/out", "server_errors"),
        ("archive {dir}/logs --output {dir}/out", "file_name"),
        (
            "cluster-files {dir}/logs --train {dir}/logs --model {dir}/model",
            "prediction",
        ),
        (
            "consume-group --topic {data}/log_messages.parquet --group late --output {dir}/out --format extended "
            '--starting-offsets {{"7":65600}} --option maxFilesPerTrigger=5',
            "late",
        ),
        (
            "watch-logs {dir}/logs --output {dir}/out --interval available-now",
            "a.example.com",
        ),
        (
            "watch-words {dir}/logs --output {dir}/out --interval available-now",
            "http11",
        ),
    ],
)
def test_commands_print_their_result(run, command, expected):
    assert expected in run(command)


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("analyse", "localhost"),
        ("summarise", "not_found_years"),
        ("load-requests --output {dir}/out", "localhost"),
    ],
)
def test_format_option_selects_extended_format(run, tmp_path, command, expected):
    numeric_user_line = log_line("localhost", status=404).replace("- -", "- 123")
    (tmp_path / "extended.log").write_text(numeric_user_line)
    assert expected not in run(command + " {dir}/extended.log")
    assert expected in run(command + " {dir}/extended.log --format extended")


def test_fitted_model_labels_log(spark, run, tmp_path):
    run("fit-clusters {dir}/logs --model {dir}/model --clusters 2")
    assert run("label {dir}/logs --model {dir}/model --save {dir}/labels") == ""
    assert_rows(
        spark.read.parquet(str(tmp_path / "labels")).select("status", "prediction"),
        [(200, 0), (404, 1)],
    )


def test_merge_report_is_idempotent(run):
    run("start-report {dir}/logs --output {dir}/report")
    for _ in range(2):
        assert "4|updated" in run("merge-report {dir}/logs --output {dir}/report")


def test_published_log_is_consumed(run):
    run("publish {dir}/logs --topic {dir}/topic")
    assert "Tuesday" in run(
        "consume --topic {dir}/topic --output {dir}/a --interval available-now --batch-limit 1"
    )
    stdout = run(
        "consume-clusters --topic {dir}/topic --model {dir}/model --output {dir}/b --interval available-now"
    )
    assert "404.0" in stdout


def test_consumer_trigger_interval_defaults_to_ten_seconds():
    assert (
        cli.build_parser()
        .parse_args(["consume", "--topic", "t", "--output", "o"])
        .interval
        == "10 seconds"
    )
