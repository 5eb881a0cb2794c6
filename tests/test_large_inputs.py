"""Exercise large-input code paths on small data by lowering size thresholds."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from logwright.clustering import request_model
from logwright.operators import lookup
from logwright.operators.deliveries import delivery_audit
from logwright.operators.ranking import count_desc_order, rank_all, with_range_buckets
from logwright.operators.visits import endpoint_transitions
from logwright.queries import quality, words
from logwright.sources.literals import create_literal_df
from logwright.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, set_conf):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)
    monkeypatch.setattr(request_model, "FEW_METHODS", 2)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("blocks", [2000, 200])
def test_delivery_audit_is_correct_across_block_boundaries(spark, odd_data, blocks):
    audit_df = delivery_audit(read_table(spark, odd_data, "log_messages"), blocks)
    assert_matches_sql(audit_df, quality.TOPIC_DELIVERY_AUDIT_SQL, odd_data)


def largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_large_lookup_distributes_skewed_key_across_partitions(spark):
    keys = (
        ["hot"] * 3000 + [None] * 1000 + ["unknown"] + [f"key{i}" for i in range(500)]
    )
    key_lengths = {key: len(key) for key in keys if key not in (None, "unknown")}
    lookup_table = lookup.Lookup(
        create_literal_df(spark, key_lengths.items(), "key string, length int"), "key"
    )
    joined_df = lookup_table.attach(
        create_literal_df(spark, enumerate(keys), "id int, key string")
    )
    assert_rows(
        joined_df,
        [(key, row_id, key_lengths.get(key)) for row_id, key in enumerate(keys)],
    )
    assert largest_partition_fraction(joined_df) < 0.45


def test_rank_all_distributes_tied_counts_across_partitions(spark):
    counts = [("first", 1000), *((f"rare{i:04}", 1) for i in range(3000))]
    ranked_df = rank_all(
        create_literal_df(spark, counts, "word string, count bigint"),
        count_desc_order("word"),
    )
    assert_rows(
        ranked_df,
        [(*row, rank, (999 + rank) / 4000) for rank, row in enumerate(counts, start=1)],
    )
    assert largest_partition_fraction(ranked_df) < 0.45


def test_identical_timestamps_with_sparse_line_ids_are_bucketed_evenly(spark):
    column_exprs = [
        "'proxy' AS host",
        "TIMESTAMP_NTZ '1970-01-01' AS time",
        "string(id % 2) AS endpoint",
        "200 AS status",
    ]
    requests_df = spark.range(20_001).selectExpr(
        "id * id * id * 100000 AS line_id", *column_exprs
    )
    bucket_sizes = [
        size
        for _, size in with_range_buckets(requests_df, "line_id", "run")
        .groupBy("run")
        .count()
        .collect()
    ]
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < 3500
    assert_rows(
        endpoint_transitions(requests_df),
        [("0", "1", 10_000, 0, 1.0), ("1", "0", 10_000, 0, 1.0)],
    )
