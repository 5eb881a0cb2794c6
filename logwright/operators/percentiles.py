"""Exact percentiles of non-negative integers for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, floor, lit, log1p, when

# Each log-scale bucket is 0.025% wide, so fewer than 180,000 buckets cover all 64-bit values.
_BUCKETS_PER_LOG_UNIT = 4096


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    few_groups: bool = False,
) -> DataFrame:
    """Return the keys and `count, p50, ...` for each group, given the `count` of each distinct value per group.

    Uses the nearest-rank method: the value at position `ceil(percent * count / 100)`, without interpolation. To avoid
    sorting entire groups, a histogram identifies the buckets containing the target ranks, and only those are sorted.
    Set `few_groups` if the keys are known to have low cardinality, so that the target buckets can be broadcast.
    """
    counts = counts.withColumn(
        "value_class", floor(log1p(value_col) * _BUCKETS_PER_LOG_UNIT)
    )
    bucket_keys = [*keys, "value_class"]
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("in_class").over(group_window.orderBy("value_class")) - col(
        "in_class"
    )
    target_buckets = (
        counts.groupBy(bucket_keys)
        .agg(F.sum("count").alias("in_class"))
        .withColumns(
            {"total": F.sum("in_class").over(group_window), "before": preceding_count}
        )
        .withColumn("percent", explode(lit(list(percents))))
        .withColumn("position", expr("(percent * total + 99) div 100 - before"))
        .where(col("position").between(1, col("in_class")))
        .withColumnsRenamed({name: f"wanted_{name}" for name in bucket_keys})
    )

    # A null-safe join stops Catalyst from adding a filter to just one side, so both sides can share a scan and shuffle.
    join_condition = [
        col(name).eqNullSafe(col(f"wanted_{name}")) for name in bucket_keys
    ]
    joined = counts.join(
        broadcast(target_buckets) if few_groups else target_buckets, join_condition
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy(value_col)
    )
    candidates = joined.withColumn("so_far", cumulative_count).where(
        "so_far >= position"
    )
    percentile_exprs = [
        F.min(when(col("percent") == percent, col(value_col))).alias(f"p{percent}")
        for percent in percents
    ]
    return candidates.groupBy(*keys, col("total").alias("count")).agg(*percentile_exprs)
