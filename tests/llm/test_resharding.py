import itertools
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, octet_length

from logwright.llm import queries
from logwright.llm.flow import FlowNetwork
from logwright.llm.resharding import plan_min_cost_moves, reshard
from logwright.operators import lookup
from tests.llm.support import EDGE_CASE_TEXTS, read_stored_rows
from tests.support.compare import assert_rows


def write_shards(spark, output_dir, row_counts):
    output_dir.mkdir()
    ids = itertools.count()
    for shard, num_rows in enumerate(row_counts):
        pq.write_table(
            pa.table({"id": list(itertools.islice(ids, num_rows))}),
            output_dir / f"{shard} a.parquet",
        )
    return spark.read.parquet(str(output_dir))


def group_rows_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_assignment(seed):
    rng, network = random.Random(seed), FlowNetwork()
    costs = {(worker, job): rng.randrange(6) for worker in range(5) for job in "abcde"}
    arcs = [network.add(*pair, 1, cost) for pair, cost in costs.items()]
    for worker, job in enumerate("abcde"):
        network.add("source", worker, 1)
        network.add(job, "sink", 1)
    assert network.solve("source", "sink") == 5
    min_cost = min(
        sum(map(costs.get, enumerate(assignment)))
        for assignment in itertools.permutations("abcde")
    )
    assert sum(arc.flow * arc.cost for arc in arcs) == min_cost


@pytest.mark.parametrize(("old", "new"), [(1, 16), (9, 4), (7, 7), (3000, 5000)])
def test_plan_minimizes_total_and_cross_zone_data_movement(old, new):
    rng = random.Random(old)
    sizes = {shard: rng.randrange(1000) for shard in range(old)}
    capacities = [sum(sizes.values()) // new + rng.randrange(1, 30) for _ in range(new)]
    moves = plan_min_cost_moves(sizes, capacities, zone_of=lambda shard: shard % 3)
    sent, received = Counter(), Counter()
    for move in moves:
        sent[move.source] += move.size
        received[move.target] += move.size
    assert sent == Counter(sizes) and received <= Counter(dict(enumerate(capacities)))
    surplus = Counter(sizes) - Counter(dict(enumerate(capacities)))
    assert (
        sum(move.size for move in moves if move.source != move.target)
        == surplus.total()
    )
    zone_surplus = [
        max(sum(list(sizes.values())[zone::3]) - sum(capacities[zone::3]), 0)
        for zone in range(3)
    ]
    assert sum(move.size for move in moves if (move.source - move.target) % 3) == sum(
        zone_surplus
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="cannot hold 10"):
        plan_min_cost_moves({0: 10}, [4, 5])


def test_reshard_rewrites_only_files_that_lose_rows_and_is_idempotent(
    spark, tmp_path, output
):
    source_df = write_shards(spark, tmp_path / "old", [4000, 10_000, 2000])
    result = reshard(source_df, lit(3), [1, 1, 1, 1], output)
    assert result.moved_bytes == 3 * 6000
    assert [file.shard for file in result.files if "/old/" in file.path] == [0, 2]
    shards = group_rows_by_shard(result.rows.collect())
    assert [row.id for row in shards[1]] == list(range(4000, 8000))
    assert sorted(row.id for rows in shards.values() for row in rows) == list(
        range(16_000)
    )
    assert {len(rows) for rows in shards.values()} == {4000}

    resharded_df = spark.read.parquet(
        *(file.path.replace("%20", " ") for file in result.files)
    )
    shard_by_path = {file.path: file.shard for file in result.files}
    assert (
        reshard(
            resharded_df, lit(3), [1, 1, 1, 1], f"{output}-again", shard_by_path
        ).moved_bytes
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        reshard(source_df, lit(3), [1], output)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_reshard_to_fewer_shards_of_unequal_capacity(
    spark, tmp_path, output, monkeypatch, set_conf, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = reshard(
        write_shards(spark, tmp_path / "old", [10] * 8), lit(1), [3, 1], output
    )
    assert {
        shard: len(rows)
        for shard, rows in group_rows_by_shard(result.rows.collect()).items()
    } == {0: 60, 1: 20}
    assert result.moved_bytes == 60


def test_reshard_preserves_columns_of_edge_case_rows(spark, tmp_path, output):
    texts = EDGE_CASE_TEXTS * 2
    extra_columns = ["path", "block", "file", "size", "first_slot", "_metadata"]
    pq.write_table(
        pa.table({name: texts for name in ["text", "shard", "slot", *extra_columns]}),
        tmp_path / "odd.parquet",
    )
    result = reshard(
        spark.read.parquet(str(tmp_path / "odd.parquet")),
        octet_length("text"),
        [1] * 4,
        output,
    )
    assert_rows(
        result.rows.select("text", *extra_columns), [(text,) * 7 for text in texts]
    )
    group_rows_by_shard(result.rows.collect())


def test_sample_documents_are_balanced_across_16_shards(spark, sample_data):
    rows = queries.resharded_documents(spark, sample_data).collect()
    texts = read_stored_rows(sample_data, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in sorted(texts)
    ]
    assert sorted(row[:3] for row in rows) == expected
    sizes = {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in group_rows_by_shard(rows).items()
    }
    assert sorted(sizes) == list(range(16))
    assert max(abs(size - sum(sizes.values()) / 16) for size in sizes.values()) <= max(
        row.size for row in rows
    )
