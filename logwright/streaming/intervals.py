"""Summary reports over tumbling windows of send time, written to `<output>/report/interval_id=N`.

Unlike per-batch reports, these are deterministic across runs. Each batch stores its counts by window and re-ranks only
the affected windows. Messages may arrive arbitrarily late, and no state accumulates on the executors.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_seconds

from logwright.functions.log_fields import COMMON_LOG, LogFormat
from logwright.operators import summary
from logwright.operators.counts import add_up
from logwright.operators.parsing import parse_lines, parse_not_found
from logwright.operators.ranking import top_rows_per_group
from logwright.sources.parquet import read_table_or_empty, overwrite_partitions
from logwright.sources.running_table import IncrementalTable
from logwright.sources.scratch import cached
from logwright.sources.topics import Topic
from logwright.streaming.runner import DEFAULT_INTERVAL, receive_lines, run_batches

Transform = Callable[[DataFrame], DataFrame]

_GROUP_KEYS = ["interval_id"]


def busiest_pair_per_interval(
    spark: SparkSession,
    topic: Topic,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    seconds: int = 10,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Return the top (endpoint, weekday) pair per window of `seconds` as `interval_id, weekday, endpoint, count`."""

    def count_pairs(lines: DataFrame) -> DataFrame:
        return summary.endpoint_weekday_counts(
            parse_lines(lines, ["time", "endpoint"], _GROUP_KEYS, log_format),
            _GROUP_KEYS,
        )

    def rank_pairs(counts: DataFrame) -> DataFrame:
        return summary.top_pair_per_group(counts, "interval_id")

    _report_intervals(spark, topic, output, interval, seconds, count_pairs, rank_pairs)
    return read_table_or_empty(
        spark, f"{output}/report", f"interval_id bigint, {summary.PAIR_SCHEMA}"
    )


def not_found_years_per_interval(
    spark: SparkSession,
    topic: Topic,
    output: str,
    interval: str = DEFAULT_INTERVAL,
    seconds: int = 10,
    log_format: LogFormat = COMMON_LOG,
) -> DataFrame:
    """Return the ten years with the fewest 404s per window of `seconds` as `interval_id, year, count, rank`."""

    def count_not_found_by_year(lines: DataFrame) -> DataFrame:
        return summary.not_found_year_counts(
            parse_not_found(lines, ["time"], _GROUP_KEYS, log_format), _GROUP_KEYS
        )

    def rank_years(counts: DataFrame) -> DataFrame:
        return top_rows_per_group(
            counts, _GROUP_KEYS, summary.YEAR_COUNT_ORDER, summary.REPORT_ROWS
        )

    _report_intervals(
        spark, topic, output, interval, seconds, count_not_found_by_year, rank_years
    )
    return read_table_or_empty(
        spark, f"{output}/report", f"interval_id bigint, {summary.YEAR_SCHEMA}"
    )


def _report_intervals(
    spark: SparkSession,
    topic: Topic,
    output: str,
    interval: str,
    seconds: int,
    count_fn: Transform,
    rank_fn: Transform,
) -> None:
    interval_id = floor(unix_seconds("sent_at") / seconds)
    lines = receive_lines(spark, topic).select(
        interval_id.alias("interval_id"), "value"
    )
    schema = count_fn(lines).schema.toDDL()
    # Sort by window so that each batch can use Parquet statistics to skip windows outside its range.
    counts_table = IncrementalTable(
        spark, f"{output}/counts", schema, lambda df: add_up(df).orderBy(_GROUP_KEYS)
    )

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_fn(batch_df)) as counts:
            min_interval, max_interval = counts.agg(
                F.min("interval_id"), F.max("interval_id")
            ).first()
            if min_interval is None:
                return
            previous_counts = counts_table.read(before=batch_id).where(
                col("interval_id").between(min_interval, max_interval)
            )
            updated_counts = add_up(
                counts.unionByName(
                    previous_counts.join(
                        counts.select(_GROUP_KEYS).distinct(), _GROUP_KEYS, "left_semi"
                    )
                )
            )
            overwrite_partitions(
                rank_fn(updated_counts), output, "report", "interval_id"
            )
            counts_table.append(batch_id, counts)

    run_batches(lines, update_report, output, interval, topic=topic)
