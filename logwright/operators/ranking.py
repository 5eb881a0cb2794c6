"""Distributed ranking operators that avoid sorting all rows in a single task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from logwright.functions.rows import task_group
from logwright.sources.scratch import materialize

Order = Sequence[Column | str]

# A frequent-items sketch with M counters overestimates by at most 3.5 / M of all occurrences.
_ERROR_TIMES_COUNTERS = 3.5


def count_desc_order(*tie_breakers: str) -> Order:
    """Return a sort order of `count` descending, breaking ties by the given columns."""
    return [desc("count"), *tie_breakers]


def top_rows(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `rank`.

    Each task keeps its local top `n`, and only the global top `n` rows are ranked.
    """
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def top_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `rank`.

    Spark limits each group to `n` rows per task before the shuffle, for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold` (1000), so a large group is never shuffled in full to one task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the `n` most frequent non-null values of a column, with `count` and `rank`."""
    counts = df.where(col(column).isNotNull()).groupBy(column).count()
    return top_rows(counts, count_desc_order(column), n)


def frequent_items(items: DataFrame, n: int, error: float) -> DataFrame:
    """Return `kind, item, estimate, total` for up to `n` of the most frequent `item` values per `kind`.

    Estimates never undercount, and overcount by at most `error * total`. Items with counts within that error bound
    may be omitted, even if fewer than `n` are returned.
    """
    capacity = lit(max(n, math.ceil(_ERROR_TIMES_COUNTERS / error)))
    partial_sketches = (
        items.withColumn("task_group", task_group())
        .groupBy("kind", "task_group")
        .agg(
            call_function("approx_top_k_accumulate", "item", capacity).alias("sketch"),
            count("*").alias("total"),
        )
    )
    merged_sketches = partial_sketches.groupBy("kind").agg(
        call_function("approx_top_k_combine", "sketch", capacity).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = inline(call_function("approx_top_k_estimate", "sketch", lit(n))).alias(
        "item", "estimate"
    )
    return merged_sketches.select("kind", top_items, "total")


def with_range_buckets(
    df: DataFrame, input_col: str, output_col: str, num_buckets: int | None = None
) -> DataFrame:
    """Bucket a column by approximate quantiles, giving similar row counts per bucket regardless of value spacing.

    The input should be materialized. Defaults to one bucket per shuffle partition.
    """
    num_buckets = max(
        2, num_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bounds = df.approxQuantile(
        input_col, [i / num_buckets for i in range(1, num_buckets)], 0.1 / num_buckets
    ) or [0.0]
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)


def rank_all(counts: DataFrame, order: Order) -> DataFrame:
    """Add a 1-based global `rank` and `coverage` (the cumulative share of `count`) to a DataFrame of any size.

    Rows are range-partitioned, ranked within each partition in parallel, then offset by the totals of the preceding
    partitions. The sort order must have no ties.
    """
    # Range boundaries are sampled, so materialize the result to give both reads below the same partitioning.
    ranges = materialize(
        counts.repartitionByRange(*order).withColumn("range_id", spark_partition_id()),
        "ranges",
    )

    # One row per shuffle partition is small enough for an unpartitioned window and a broadcast.
    totals = ranges.groupBy("range_id").agg(
        count("*").alias("rows"), F.sum("count").alias("count")
    )
    preceding_window = Window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "range_id",
        zeroifnull(F.sum("rows").over(preceding_window)).alias("rows_before"),
        zeroifnull(F.sum("count").over(preceding_window)).alias("count_before"),
        F.sum("count").over(Window.partitionBy()).alias("total"),
    )

    window = (
        Window.partitionBy("range_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranges.join(broadcast(offsets), "range_id").select(
        *counts.columns,
        (col("rows_before") + row_number().over(window)).alias("rank"),
        ((col("count_before") + F.sum("count").over(window)) / col("total")).alias(
            "coverage"
        ),
    )
