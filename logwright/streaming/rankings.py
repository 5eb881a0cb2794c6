"""Cumulative top-N rankings over a stream, rewritten after every micro-batch.

Counts are kept in Spark's state store, and update mode emits only those changed by a batch. Counts never decrease, so
the new top N is a subset of the previous top N and the changed keys. The cost of a refresh therefore scales with the
batch size rather than the state size.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.functions.log_fields import COMMON_LOG, LogFormat
from logwright.functions.text import ENGLISH_STOP_WORDS
from logwright.operators import summary
from logwright.operators.parsing import parse_lines, parse_not_found
from logwright.operators.ranking import count_desc_order, top_rows_per_group
from logwright.operators.traffic import hosts_and_endpoints
from logwright.operators.words import top_word_lists, word_occurrences
from logwright.sources.running_table import IncrementalTable
from logwright.sources.topics import Topic
from logwright.streaming.runner import DEFAULT_INTERVAL, receive_lines, run_batches


def _refresh(
    leaders: IncrementalTable,
    rank: Callable[[DataFrame], DataFrame],
    changed: DataFrame,
    batch_id: int,
) -> None:
    ranked = rank(changed)
    if leaders.last_update(before=batch_id) is not None:
        candidates = ranked.unionByName(leaders.read(before=batch_id))
        ranked = rank(
            candidates.groupBy(*changed.drop("count").columns).agg(
                F.max("count").alias("count")
            )
        )
    # The ranking is small, so write it as a single file.
    leaders.replace(batch_id, ranked.coalesce(1))


def summary_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table maintained by `stream_summary`."""
    return IncrementalTable(spark, f"{output}/summary", summary.SUMMARY_SCHEMA)


def stream_summary(
    spark: SparkSession,
    topic: Topic,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Maintain the top ten (endpoint, weekday) pairs and the ten years with the fewest 404s."""
    candidates_table = IncrementalTable(
        spark, f"{output}/_leaders", summary.SUMMARY_SCHEMA
    )
    reports_table = summary_table(spark, output)

    def select_candidates(counts: DataFrame) -> DataFrame:
        # A year can enter the bottom ten without its count changing, so retain every year as its own group.
        return top_rows_per_group(
            counts, ["report", "year"], summary.pair_count_order(), summary.REPORT_ROWS
        )

    def refresh_summary(changed: DataFrame, batch_id: int) -> None:
        _refresh(candidates_table, select_candidates, changed, batch_id)
        reports_table.replace(
            batch_id, summary.rank_summary(candidates_table.read(before=batch_id + 1))
        )

    requests = parse_lines(
        receive_lines(spark, topic), summary.SUMMARY_FIELDS, log_format=log_format
    )
    run_batches(
        summary.summary_counts(requests),
        refresh_summary,
        output,
        interval,
        "update",
        topic,
    )
    return reports_table.read()


def not_found_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table maintained by `stream_not_found_leaders`."""
    return IncrementalTable(
        spark, f"{output}/leaders", "kind string, item string, count bigint, rank int"
    )


def stream_not_found_leaders(
    lines: DataFrame,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    n: int = 20,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Maintain the top `n` endpoints and hosts by 404 count in a log stream as `kind, item, count, rank`."""
    ranking_table = not_found_table(lines.sparkSession, output)

    def rank_items(counts: DataFrame) -> DataFrame:
        return top_rows_per_group(counts, ["kind"], count_desc_order("item"), n)

    not_found = parse_not_found(lines, ["host", "endpoint"], log_format=log_format)
    counts = hosts_and_endpoints(not_found).groupBy("kind", "item").count()
    run_batches(
        counts,
        partial(_refresh, ranking_table, rank_items),
        output,
        interval,
        mode="update",
    )
    return ranking_table.read()


def word_list_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table maintained by `stream_top_words`."""
    return IncrementalTable(
        spark,
        f"{output}/lists",
        "word_list string, word string, count bigint, rank int",
    )


def stream_top_words(
    lines: DataFrame,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
    n: int = 100,
) -> DataFrame:
    """Maintain the most frequent words and long words in a text stream as `word_list, word, count, rank`."""
    ranking_table = word_list_table(lines.sparkSession, output)
    counts = word_occurrences(lines, stop_words).groupBy("word").count()
    run_batches(
        counts,
        partial(_refresh, ranking_table, partial(top_word_lists, n=n)),
        output,
        interval,
        mode="update",
    )
    return ranking_table.read()
