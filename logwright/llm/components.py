"""Connected components of a graph of any size, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from logwright.sources.scratch import materialize


def join_groups(
    df: DataFrame, aggregates: DataFrame, key: str | list[str]
) -> DataFrame:
    """Join `df` with its per-key aggregates, where one skewed key may account for a third of the rows.

    The aggregates are materialized first. Otherwise the join would reuse the aggregation's partitioning, which
    prevents adaptive query execution from splitting skewed partitions.
    """
    return df.join(materialize(aggregates, "groups"), key)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the values of `column` using a `node, label` mapping. Unmapped values are left unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("new_label"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("new_label", column))
        .select(df.columns)
    )


def compose_label_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose materialized `node, label` mappings into one that applies them in order. Each is relabelled once."""
    *earlier_mappings, result = mappings
    for labels in reversed(earlier_mappings):
        composed = relabel(labels, "label", result).unionByName(
            result.join(labels, "node", "left_anti")
        )
        result = materialize(composed, "labels")
    return result


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, label` for each node of the materialized edges `a, b`. The label is its component's minimum node.

    In each round, every node is relabelled to its lowest-priority neighbour, which may be itself. Random priorities
    contract long chains in a logarithmic number of rounds, and reusing them for two rounds collapses any star.
    Neighbours are partially aggregated before the shuffle, so nodes can have any degree.
    """
    pairs = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src in "ab"
        for dst in "ab"
    ]
    labels = None
    for round_number in itertools.count():
        new_label = min_by("other", xxhash64("other", lit(round_number // 2))).alias(
            "label"
        )
        mapping = materialize(
            edges.select(inline(array(*pairs))).groupBy("node").agg(new_label),
            "contraction",
        )
        labels = mapping if labels is None else relabel(labels, "label", mapping)
        contracted = relabel(relabel(edges, "a", mapping), "b", mapping).where(
            col("a") != col("b")
        )
        canonical_edges = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.distinct(), "links")
        if edges.isEmpty():
            break
    labels = materialize(labels, "contraction")
    min_nodes = labels.groupBy("label").agg(F.min("node").alias("least"))
    components = join_groups(labels, min_nodes, "label").select(
        "node", col("least").alias("label")
    )
    return materialize(components, "components")
