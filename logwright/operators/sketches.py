"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from logwright.functions.calendar import calendar_date, explode_rollup_periods
from logwright.functions.rows import task_group
from logwright.functions.text import ENGLISH_STOP_WORDS
from logwright.operators.parsing import fill_content_size, drop_missing_fields
from logwright.operators.ranking import frequent_items
from logwright.operators.sizes import PERCENTS
from logwright.operators.traffic import hosts_and_endpoints
from logwright.operators.words import word_occurrences

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HOST_SKETCH_PRECISION = 14

# Gives a rank error of about 0.14%. Results are exact for groups of up to this many rows.
SIZE_SKETCH_CAPACITY = 2048


def approx_top_words(
    lines: DataFrame,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
    n: int = 100,
    error: float = 0.0001,
) -> DataFrame:
    """Return `word, estimate` for the `n` most frequent words, accurate to `error` times the total word count.

    Each task builds a Misra-Gries sketch of `1 / error` counters regardless of vocabulary size, and the sketches are
    then merged. Words whose counters reach 0 are retained, so the result is full even if frequencies are uniform.
    """
    capacity = max(n, math.ceil(1 / error))

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = pa.schema({"word": pa.string(), "count": pa.int64()}).empty_table()
        for batch in batches:
            merged = pa.concat_tables(
                [
                    sketch,
                    pa.table(
                        batch["word"].value_counts().flatten(), schema=sketch.schema
                    ),
                ]
            )
            counts = merged.group_by("word", use_threads=False).aggregate(
                [("count", "sum")]
            )
            decrement = 0
            if len(counts) > capacity:
                counts = counts.sort_by([("count_sum", "descending")])
                counts, decrement = counts[:capacity], counts["count_sum"][capacity]
            sketch = pa.table(
                [counts["word"], pc.subtract(counts["count_sum"], decrement)],
                schema=sketch.schema,
            )
        yield from sketch.to_batches()

    sketches = (
        word_occurrences(lines, stop_words)
        .select("word")
        .mapInArrow(build_sketch, "word string, count bigint")
    )
    estimates = sketches.groupBy("word").agg(
        greatest(F.sum("count"), lit(1)).alias("estimate")
    )
    return estimates.orderBy(desc("estimate"), "word").limit(n)


def heavy_hitters(
    requests: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return `kind, item, estimate` for each host and endpoint with at least `min_share` of the requests.

    Items with a true share below `min_share - error` are never returned.
    """
    if not 0 < 2 * error <= min_share:
        raise ValueError("error must be positive and at most half of share")
    max_items = math.ceil(1 / (min_share - error))
    estimates = frequent_items(hosts_and_endpoints(requests), max_items, error)
    return estimates.where(col("estimate") / col("total") >= min_share).drop("total")


def daily_host_sketches(requests: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the hosts for each `date`."""
    return (
        drop_missing_fields(requests, "host", "time")
        .withColumns({"date": calendar_date("time"), "task_group": task_group()})
        .groupBy("date", "task_group")
        .agg(hll_sketch_agg("host", HOST_SKETCH_PRECISION).alias("sketch"))
        .groupBy("date")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def unique_host_estimates(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into `level, period, estimate`: distinct hosts per date, month, year and overall."""
    periods = sketches.select("sketch", explode_rollup_periods("date")).groupBy(
        "level", "period"
    )
    return periods.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"))


def approx_size_percentiles(
    requests: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return approximate response size percentiles as `endpoint, count, p50, ...`, treating null sizes as 0.

    The KLL sketch stores sizes as 64-bit integers, so every estimate is an observed value.
    """
    partial_sketches = (
        fill_content_size(drop_missing_fields(requests, "endpoint"))
        .withColumn("task_group", task_group())
        .groupBy("endpoint", "task_group")
        .agg(
            count("*").alias("count"),
            kll_sketch_agg_bigint("content_size", SIZE_SKETCH_CAPACITY).alias("sketch"),
        )
    )
    sketch = kll_merge_agg_bigint("sketch", SIZE_SKETCH_CAPACITY)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit([percent / 100 for percent in percents])
    )
    per_endpoint = partial_sketches.groupBy("endpoint").agg(
        F.sum("count").alias("count"), quantiles.alias("sizes")
    )
    return per_endpoint.select(
        "endpoint",
        "count",
        *(
            col("sizes")[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ),
    )
