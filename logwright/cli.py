"""The command line: one subcommand per whole job. Each prints its result, or saves it with `--save`."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from logwright.clustering import behaviour_model
from logwright.clustering.request_model import RequestModel, fit_request_model
from logwright.functions.log_fields import LOG_FORMATS
from logwright.operators.parsing import parse_lines
from logwright.plans import (
    corpus,
    log_analysis,
    log_archive,
    log_summary,
    request_table,
    response_times,
)
from logwright.plans.endpoint_report import EndpointReport
from logwright.queries.catalog import discover_all_queries
from logwright.session import build_session
from logwright.sources.file_streams import read_lines_stream
from logwright.sources.scratch import temporary_scratch
from logwright.sources.text_files import read_lines, with_line_ids
from logwright.sources.topics import Topic, open_topic
from logwright.streaming import (
    activity,
    batch_reports,
    clusters,
    groups,
    ingest,
    intervals,
    publishing,
    rankings,
)
from logwright.streaming.runner import AVAILABLE_NOW, DEFAULT_INTERVAL

Job = Callable[[SparkSession, Namespace], DataFrame | None]


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _offsets(text: str) -> dict[int, int]:
    return {
        int(partition): int(offset)
        for partition, offset in dict(json.loads(text)).items()
    }


ARGUMENTS = {
    "paths": {"nargs": "+", "help": "text files, folders or globs, plain or gzip"},
    "source": {"help": "file or folder to read"},
    "name": {
        "choices": sorted(discover_all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data_dir": {"help": "folder of Parquet tables"},
    "--format": {
        "choices": LOG_FORMATS,
        "default": "common",
        "help": "layout of the log lines (%(default)s)",
    },
    "--topic": {"required": True, "help": "kafka://host:port/name, or a folder"},
    "--output": {"required": True, "help": "folder for the job's tables and progress"},
    "--model": {"required": True, "help": "folder of the cluster model"},
    "--interval": {
        "default": DEFAULT_INTERVAL,
        "help": f"time between batches (%(default)s), or {AVAILABLE_NOW}",
    },
    "--batch-limit": {"type": int, "help": "most Kafka messages or files per batch"},
    "--group": {"required": True, "help": "name of the consumer group"},
    "--starting-offsets": {
        "type": _offsets,
        "help": 'first offset of each partition, like {"0": 120} (earliest)',
    },
    "--option": {
        "type": _setting,
        "action": "append",
        "default": [],
        "help": "KEY=VALUE setting of the topic",
    },
    "--train": {
        "nargs": "+",
        "help": "log files to learn the model from, unless it is saved already",
    },
    "--words": {
        "type": int,
        "default": 100,
        "help": "number of words to list (%(default)s)",
    },
    "--min-length": {
        "type": int,
        "default": 1,
        "help": "least length of a word (%(default)s)",
    },
    "--shards": {"type": int, "default": 8, "help": "number of shards (%(default)s)"},
    "--clusters": {
        "type": int,
        "default": 4,
        "help": "number of clusters (%(default)s)",
    },
}
TOPIC_ARGUMENTS = ("--topic", "--option")
STREAM_ARGUMENTS = ("--output", "--interval", "--batch-limit")

TOPIC_CONSUMERS = {
    "consume": (
        batch_reports.consume_reports,
        "Save both summary reports for every batch of a topic.",
    ),
    "stream-requests": (
        ingest.stream_requests,
        "Append a topic's parsed lines to a request table.",
    ),
    "stream-statuses": (
        ingest.count_statuses_once,
        "Keep status counts that ignore redeliveries.",
    ),
    "stream-summary": (
        rankings.stream_summary,
        "Keep both summary reports over a whole topic.",
    ),
    "stream-hours": (activity.stream_hours, "Keep requests, hosts and 404s per hour."),
    "stream-visits": (activity.stream_visits, "Keep the visits of every host."),
    "interval-pairs": (
        intervals.busiest_pair_per_interval,
        "Save the busiest pair of every ten seconds.",
    ),
    "interval-years": (
        intervals.not_found_years_per_interval,
        "Save the 404 years of every ten seconds.",
    ),
    "refresh-clusters": (
        clusters.refresh_clusters,
        "Refit the request clusters after every batch.",
    ),
}


def _topic_from_args(args: Namespace) -> Topic:
    return open_topic(
        args.topic, getattr(args, "batch_limit", None), options=dict(args.option)
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    return discover_all_queries()[args.name](spark, args.data_dir)


def top_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the most frequent words of a corpus."""
    return corpus.most_frequent_words(spark, args.paths, args.words, args.min_length)


def spread(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deal the lines of a large input into even shards."""
    return (
        corpus.shard_lines(spark, args.source, args.output, args.shards)
        .groupBy("shard")
        .count()
        .orderBy("shard")
    )


def analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit an access log and report on sizes, statuses, hosts, endpoints and 404s."""
    return log_analysis.analyse_log(spark, args.paths, args.log_format).reports


def summarise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the busiest endpoint and weekday pairs and the years with fewest 404s."""
    return log_summary.summarise_logs(spark, args.paths, args.log_format).reports


def load_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse log files into a request table by year, setting unusable lines aside."""
    lines = with_line_ids(read_lines(spark, args.paths))
    return request_table.load_request_table(
        lines, args.output, args.log_format
    ).requests


def start_report(spark: SparkSession, args: Namespace) -> None:
    """Store the endpoint and weekday counts of an archive, to merge new files into later."""
    EndpointReport(spark, args.output).store_archive(read_lines(spark, args.paths))


def merge_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the log files that a stored report has not seen into it."""
    report = EndpointReport(spark, args.output)
    report.merge_paths(args.paths)
    for folder in report.superseded():
        logging.getLogger(__name__).info("No longer needed: %s", folder)
    return report.read()


def response_time(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report load, server errors and slowness per endpoint, status, referrer and agent."""
    return response_times.save_response_time_reports(spark, args.paths, args.output)


def archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Gather small log files into a monthly gzip archive, and list the copies that were left out."""
    return log_archive.archive_log_files(spark, args.source, args.output).copies


def cluster_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label log files with clusters by host, time, status and size."""
    return behaviour_model.cluster_log_files(
        spark, args.train, args.paths, args.model, args.clusters, args.log_format
    )


def fit_clusters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn request clusters from log files and save the model."""
    requests = parse_lines(
        read_lines(spark, args.paths), ["status", "method"], log_format=args.log_format
    )
    model = fit_request_model(requests, args.clusters)
    model.save(args.model)
    return model.describe()


def label(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label the requests of log files with a saved model."""
    requests = parse_lines(
        read_lines(spark, args.paths),
        ["host", "status", "method"],
        log_format=args.log_format,
    )
    return RequestModel.load(spark, args.model).label(requests)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish log files to a topic, followed by the end marker."""
    publishing.publish_log(spark, args.paths, _topic_from_args(args))


def publish_then_consume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish log files, then summarise the topic as one batch."""
    return publishing.publish_then_consume(
        spark, args.paths, _topic_from_args(args), args.output, args.log_format
    )


def publish_while_consuming(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish log files while the report consumer runs."""
    run = publishing.publish_while_consuming(
        spark,
        args.paths,
        _topic_from_args(args),
        args.output,
        log_format=args.log_format,
    )
    return run.pair_counts


def consume_clusters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn clusters from a topic's first requests, then label and report every batch."""
    return clusters.consume_clusters(
        spark,
        _topic_from_args(args),
        args.model,
        args.output,
        args.interval,
        args.clusters,
        log_format=args.log_format,
    )


def consume_group(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save both summary reports per batch for one consumer group, from chosen offsets on."""
    source = {
        "starting_offsets": args.starting_offsets,
        "source_options": dict(args.option),
    }
    return groups.consume_as_group(
        spark,
        args.topic,
        args.group,
        args.output,
        **source,
        interval=args.interval,
        log_format=args.log_format,
    )


def stream_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count a topic's lines and markers per partition."""
    return ingest.count_deliveries(
        spark, _topic_from_args(args), args.output, args.interval
    )


def watch_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the top 404 endpoints and hosts of the log files that appear in a folder."""
    lines = read_lines_stream(spark, args.source, args.batch_limit)
    return rankings.stream_not_found_leaders(
        lines, args.output, args.interval, log_format=args.log_format
    )


def watch_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the most frequent words of the text files that appear in a folder."""
    lines = read_lines_stream(spark, args.source, args.batch_limit)
    return rankings.stream_top_words(lines, args.output, args.interval, n=args.words)


def consume_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the `TOPIC_CONSUMERS`."""
    consumer, _ = TOPIC_CONSUMERS[args.command]
    return consumer(
        spark,
        _topic_from_args(args),
        args.output,
        args.interval,
        log_format=args.log_format,
    )


JOBS: dict[Job, Sequence[str]] = {
    query: ("name", "data_dir"),
    top_words: ("paths", "--words", "--min-length"),
    spread: ("source", "--output", "--shards"),
    analyse: ("paths", "--format"),
    summarise: ("paths", "--format"),
    load_requests: ("paths", "--output", "--format"),
    start_report: ("paths", "--output"),
    merge_report: ("paths", "--output"),
    response_time: ("paths", "--output"),
    archive: ("source", "--output"),
    cluster_files: ("paths", "--train", "--model", "--clusters", "--format"),
    fit_clusters: ("paths", "--model", "--clusters", "--format"),
    label: ("paths", "--model", "--format"),
    publish: ("paths", *TOPIC_ARGUMENTS),
    publish_then_consume: ("paths", *TOPIC_ARGUMENTS, "--output", "--format"),
    publish_while_consuming: ("paths", *TOPIC_ARGUMENTS, "--output", "--format"),
    watch_logs: ("source", *STREAM_ARGUMENTS, "--format"),
    watch_words: ("source", "--words", *STREAM_ARGUMENTS),
    consume_clusters: (
        *TOPIC_ARGUMENTS,
        "--model",
        "--clusters",
        *STREAM_ARGUMENTS,
        "--format",
    ),
    consume_group: (
        *TOPIC_ARGUMENTS,
        "--group",
        "--starting-offsets",
        "--output",
        "--interval",
        "--format",
    ),
    stream_deliveries: (*TOPIC_ARGUMENTS, *STREAM_ARGUMENTS),
}


def build_parser() -> ArgumentParser:
    """The parser for all subcommands."""
    parser = ArgumentParser(
        prog="logwright", description="Access-log and text analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add(name: str, purpose: str, job: Job, arguments: Sequence[str]) -> None:
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(job=job)
        for argument in arguments:
            command.add_argument(argument, **ARGUMENTS[argument])
        command.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of printing it",
        )
        command.add_argument(
            "--show", type=int, default=250, help="most rows to print (%(default)s)"
        )

    for job, arguments in JOBS.items():
        add(job.__name__.replace("_", "-"), job.__doc__, job, arguments)
    for name, (_, purpose) in TOPIC_CONSUMERS.items():
        add(
            name,
            purpose,
            consume_topic,
            (*TOPIC_ARGUMENTS, *STREAM_ARGUMENTS, "--format"),
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = build_parser().parse_args(argv)
    args.log_format = LOG_FORMATS[getattr(args, "format", "common")]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("logwright").setLevel(logging.INFO)
    spark = build_session(f"logwright {args.command}")
    with temporary_scratch(spark):
        result = args.job(spark, args)
        if result is None:
            return
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=100)
